"""Shared reader configuration for streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BYTES_PER_BATCH_CONF = "spark.treelens.bytesPerBatch"
DEFAULT_BATCH_BYTES = 256 << 30


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that picks up new files regardless of age and processes backlogs in size-limited batches.

    By default Spark ignores files over a week older than the newest one, and moved files keep their timestamps.
    """
    batch_bytes = spark.conf.get(BYTES_PER_BATCH_CONF, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)
