"""Running small Python functions inside Spark tasks, with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.sources.folders import Folder
from airledger.sources.scratch import get_checkpoint_dir

_INPUT_BATCH_ROWS = 512
_OUTPUT_BATCH_ROWS = 8192
_OUTPUT_BATCH_ELEMENTS = 1 << 20
_ROW_OVERHEAD = 32

_package_shipped_to = WeakSet()


def map_partitions(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a function, as tuples. They travel in Arrow batches.

    Arrays are numpy arrays. Numbers passed in, and texts and arrays passed out, must not be null.
    """
    _ship_package(rows.sparkSession)
    result = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tuples_to_batches(function(_batches_to_tuples(batches)), result)

    # The name under which the step shows in query plans.
    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def map_rows(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, for a function from one row's values to any number of rows."""

    def run(partition: Iterator[tuple]) -> Iterator[tuple]:
        return chain.from_iterable(starmap(function, partition))

    run.__name__ = getattr(function, "func", function).__name__
    return map_partitions(rows, run, schema)


def batch_by_text_length(
    rows: Iterable[tuple], characters: int
) -> Iterator[list[tuple]]:
    """Consecutive rows whose last values, which are texts, just reach so many characters together."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[-1]) + _ROW_OVERHEAD
        if size >= characters:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _INPUT_BATCH_ROWS):
            columns = batch.slice(start, _INPUT_BATCH_ROWS).columns
            yield from zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
            )


def _tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    sized = [
        index
        for index, field in enumerate(schema)
        if not pa.types.is_primitive(field.type)
    ]
    rows = iter(rows)
    while True:
        held, elements = [], 0
        for row in rows:
            held.append(row)
            for index in sized:
                elements += len(row[index])
            if elements >= _OUTPUT_BATCH_ELEMENTS or len(held) == _OUTPUT_BATCH_ROWS:
                break
        if not held:
            return
        yield pa.record_batch(
            [pa.array(values, field.type) for values, field in zip(zip(*held), schema)],
            schema,
        )


def _ship_package(spark: SparkSession) -> None:
    """Send this library's code to the executors, once. A wheel given to ``spark-submit`` is there already."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    if context in _package_shipped_to or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = f"{package.name}-{uuid4().hex}.zip"
    folder.create(name, content.getvalue())
    context.addPyFile(folder / name)
    _package_shipped_to.add(context)
