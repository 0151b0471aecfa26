"""Size thresholds at which operators switch strategy. Each is a session setting, and none affects results."""

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.airledger.rowsPerTask"
BROADCAST_BYTES = "spark.airledger.broadcastBytes"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may sort or produce."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))
