"""Parquet tables hash-bucketed by a key, so Spark can join them on that key without a shuffle.

Spark only reads bucketing metadata from its catalog. Each table is registered as an external table just long
enough to write or open it, so no metastore is needed and dropping the entry leaves the data files intact.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from treelens.session import changed_settings
from treelens.workspace import size_in_bytes_expr

BYTES_PER_TASK_CONF = "spark.treelens.bytesPerTask"
DEFAULT_BYTES_PER_TASK = 128 << 20
MAX_BUCKETS = 1 << 16

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def estimate_sort_tasks(df: DataFrame) -> int:
    """Estimate the tasks needed to hold `df` in memory. Uses row sizes, since files on disk can be much smaller."""
    bytes_per_task = int(
        df.sparkSession.conf.get(BYTES_PER_TASK_CONF, str(DEFAULT_BYTES_PER_TASK))
    )
    (n_bytes,) = df.selectExpr(size_in_bytes_expr(df.columns)).first()
    return max(math.ceil(n_bytes / bytes_per_task), 1)


def bucket_count(spark: SparkSession, tasks: int) -> int:
    """Return the number of buckets to use: one per task and at least one per core, capped at `MAX_BUCKETS`."""
    return min(max(tasks, spark.sparkContext.defaultParallelism), MAX_BUCKETS)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"treelens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """A bucketing layout: `count` buckets on the column `key`, with each file sorted by that column."""

    key: str
    count: int

    def as_shuffle_width(
        self, spark: SparkSession, tasks: int = 1
    ) -> AbstractContextManager:
        """Return a context that aligns shuffles on the key with the buckets, so writes need no extra shuffle.

        Scan and shuffle parallelism is sized for `tasks`. The shuffle partition count is a multiple of the bucket
        count, so a bucket too large for one task is written by several tasks, one file each.
        """
        settings = {
            "spark.sql.shuffle.partitions": str(
                self.count * math.ceil(tasks / self.count)
            )
        }
        if tasks > 1:
            # Spark splits files and coalesces shuffle partitions based on their compressed size.
            min_partitions = int(
                spark.conf.get(_MIN_PARTITIONS_CONF, None)
                or spark.sparkContext.defaultParallelism
            )
            settings[_MIN_PARTITIONS_CONF] = str(max(min_partitions, tasks))
            settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
        if tasks > self.count:
            # A join against a bucketed scan would fall back to one task per bucket.
            settings["spark.sql.sources.bucketing.enabled"] = "false"
        return changed_settings(spark, settings)

    def write(self, df: DataFrame, location: str) -> None:
        with _temp_catalog_table(df.sparkSession) as table_name:
            df.write.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=location
            )

    def read(self, spark: SparkSession, location: str, schema: str) -> DataFrame:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(spark) as table_name:
            layout = f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {layout} LOCATION '{escaped_location}'"
            )
            return spark.table(table_name)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the IDs of the buckets that the keys in `df` hash to."""
        return [
            bucket
            for (bucket,) in df.selectExpr(f"pmod(hash({self.key}), {self.count})")
            .distinct()
            .collect()
        ]


def filter_buckets(df: DataFrame, bucket_ids: Sequence[int]) -> DataFrame:
    """Return the rows in the given buckets. Prunes by file name, so other files are never opened."""
    if df.isLocal():
        return df
    bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).try_cast("int")
    return df.filter(bucket_id.isin(list(bucket_ids))).select(*df.columns)
