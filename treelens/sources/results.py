"""Publish job results atomically as named Parquet tables in an output folder.

Each run writes its tables to a new folder under `versions/`, then commits a numbered manifest to `published/`
with the current location of every table. Nothing is overwritten, so a failed run cannot corrupt earlier results
and readers keep seeing the version they opened. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from treelens.sources.folders import Folder
from treelens.workspace import ScratchScope, observe_metrics

TREE = "tree"
METRICS = "metrics"


class Version:
    """The tables staged by one run, invisible to readers until they are published."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self.path = f"versions/{uuid.uuid4().hex}"
        self.tables: dict[str, dict] = {}

    def save(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.parquet(
            f"{self._output}/{self.path}/{name}", partitionBy=list(partition_by) or None
        )
        return self.expose(name, name, df.schema)

    def save_and_count(
        self,
        df: DataFrame,
        name: str,
        where: str = "true",
        partition_by: Sequence[str] = (),
    ) -> tuple[DataFrame, int]:
        """Like `save`, but also return the number of rows matching `where`, counted during the write."""
        observed_df, observation = observe_metrics(df, n=f"count_if({where})")
        return self.save(observed_df, name, partition_by), observation.get["n"]

    def expose(self, name: str, subfolder: str, schema: StructType) -> DataFrame:
        """Register a subfolder, such as a single partition, as table `name` with the columns in `schema`."""
        Folder(self._spark, self._output).make_folder(f"{self.path}/{subfolder}")
        self.tables[name] = {
            "path": f"{self.path}/{subfolder}",
            "schema": schema.jsonValue(),
        }
        return _read_published_table(self._spark, self._output, self.tables[name])


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[Version]:
    """Atomically publish the tables saved in a `with` block, replacing existing tables with the same names.

    Intermediate results are deleted on exit. If the block fails, its staged tables are deleted too.
    """
    version = Version(spark, output)
    version_folder = Folder(spark, f"{output}/{version.path}")
    version_folder.delete_on_exit()
    try:
        with ScratchScope():
            yield version
    except BaseException:
        version_folder.delete()
        raise
    version_folder.keep()
    output_folder = Folder(spark, output)
    manifest_id, tables = _read_latest_manifest(output_folder)
    output_folder.write(
        _manifest_path(manifest_id + 1),
        json.dumps(tables | version.tables, indent=1).encode(),
    )


def save_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Publish a single table and return a DataFrame backed by the written files."""
    with publishing(df.sparkSession, output) as version:
        return version.save(df, name)


def load_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the published table `name`, falling back to plain Parquet at `<output>/<name>`."""
    _, tables = _read_latest_manifest(Folder(spark, output))
    return (
        _read_published_table(spark, output, tables[name])
        if name in tables
        else spark.read.parquet(f"{output}/{name}")
    )


def _read_published_table(spark: SparkSession, output: str, entry: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
        f"{output}/{entry['path']}"
    )


def _manifest_path(manifest_id: int) -> str:
    return f"published/{manifest_id:09d}.json"


def _read_latest_manifest(folder: Folder) -> tuple[int, dict[str, dict]]:
    """Return the latest manifest's ID and contents. IDs are contiguous, so a binary search avoids a listing."""
    upper_bound = 1
    while folder.exists(_manifest_path(upper_bound)):
        upper_bound *= 2
    latest_id = bisect_left(
        range(1, upper_bound), True, key=lambda i: not folder.exists(_manifest_path(i))
    )
    return latest_id, (
        json.loads(folder.read(_manifest_path(latest_id))) if latest_id else {}
    )
