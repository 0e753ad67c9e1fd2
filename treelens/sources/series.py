"""Numbered Parquet tables in one folder, which make a multi-step job safe to interrupt and retry."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from treelens.operators.frames import create_local_df
from treelens.sources.folders import Folder

_COMMIT_MARKER = ".finished"


def _write_parquet(rows: DataFrame, location: str) -> None:
    rows.write.parquet(location)


class TableSeries:
    """Stores one table per committed step, such as a batch or a tree level.

    Each attempt writes to its own folder and is committed by creating a marker file next to it. An
    interrupted step can simply be retried, and a single listing finds all committed steps.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._location = folder
        self._folder = Folder(spark, folder)
        self._finished: dict[int, str] = {}
        self.schema = schema

    def numbers(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        markers = self._folder.matching(f"*{_COMMIT_MARKER}")
        self._finished = {
            int(marker.partition("-")[0]): marker.removesuffix(_COMMIT_MARKER)
            for marker in markers
        }
        return sorted(self._finished)

    def last_number(self) -> int:
        """Return the latest committed step number, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def __contains__(self, step: int) -> bool:
        return step in self._finished or step in self.numbers()

    def add(
        self,
        step: int,
        rows: DataFrame,
        write_fn: Callable[[DataFrame, str], None] = _write_parquet,
    ) -> None:
        """Write and commit the table for a step."""
        if step in self:
            raise FileExistsError(
                f"Step {step} in {self._location} is already finished"
            )
        attempt_dir = f"{step:06d}-{uuid.uuid4().hex}"
        write_fn(rows, f"{self._location}/{attempt_dir}")
        self._folder.touch(attempt_dir + _COMMIT_MARKER)
        self._finished[step] = attempt_dir

    def location(self, step: int) -> str:
        """Return the path of a committed step's table."""
        if step not in self:
            raise FileNotFoundError(f"Step {step} in {self._location} is not finished")
        return f"{self._location}/{self._finished[step]}"

    def read(self, steps: Iterable[int]) -> DataFrame:
        """Read the given steps into a single DataFrame."""
        locations = list(map(self.location, steps))
        if not locations:
            return create_local_df(self._spark, [], self.schema)
        return self._spark.read.schema(self.schema).parquet(*locations)

    def read_all(self) -> DataFrame:
        """Read all committed steps."""
        return self.read(self.numbers())

    def latest(self) -> DataFrame:
        """Read the latest committed step, or return an empty DataFrame if there is none."""
        return self.read(self.numbers()[-1:])
