"""Exactly-once micro-batch writes from a stream to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.frames import create_empty_df
from airledger.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, Warehouse], None]


def start(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, triggered at an interval such as ``"5 minutes"`` or else ``availableNow``.

    The checkpoint is stored in the warehouse under the stream's name. On restart Spark replays the
    unfinished batch; each batch has its own run ID, so the tables it already published are skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch runs in a separate session, in which Spark disables adaptive query execution.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        # Clearing the checkpoint restarts batch IDs at 0, but the new query ID keeps run IDs unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch.persist()
        try:
            handler(
                batch,
                Warehouse(
                    batch.sparkSession,
                    warehouse.folder.location,
                    f"{name} {query_id} {batch_id}",
                ),
            )
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", warehouse.folder / f"_streams/{name}"
    )
    return writer.trigger(
        **({"processingTime": every} if every else {"availableNow": True})
    ).start()


def run_stream(
    table: str,
    stream: DataFrame,
    warehouse: Warehouse,
    handler: BatchHandler,
    every: str | None = None,
) -> DataFrame:
    """Run a stream, named after the table ``handler`` maintains, until it terminates and return that table."""
    start(table, stream, warehouse, handler, every).awaitTermination()
    if not warehouse.has(table):
        # No data has arrived yet. Process an empty batch to create the tables with their schemas.
        handler(create_empty_df(warehouse.spark, dict(stream.dtypes)), warehouse)
    return warehouse.read(table)
