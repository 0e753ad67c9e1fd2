"""Replay stored tables in time order to backfill or catch up a streaming job."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from treelens.operators.frames import aggregate
from treelens.sources.streams import file_stream_reader

ROWS_PER_STATE_PARTITION = 5_000_000


def split_by_time(rows: DataFrame, time_col: str, num_slices: int) -> list[DataFrame]:
    """Split rows into `num_slices` equal time ranges on the non-null timestamp `time_col`, earliest first."""
    min_ts, max_ts = aggregate(rows, [], f"min({time_col})", f"max({time_col})").first()
    if min_ts is None:
        return [rows] * num_slices
    slices = []
    for index in range(1, num_slices):
        before_cutoff = expr(
            f"{time_col} < '{(min_ts + (max_ts - min_ts) * index / num_slices).isoformat()}'"
        )
        slices.append(rows.filter(before_cutoff))
        rows = rows.filter(~before_cutoff)
    return [*slices, rows]


def estimate_state_partitions(history_df: DataFrame) -> int:
    """Estimate the number of state partitions needed to hold all given rows, with at least one per core."""
    required_partitions = math.ceil(history_df.count() / ROWS_PER_STATE_PARTITION)
    return max(
        history_df.sparkSession.sparkContext.defaultParallelism, required_partitions
    )


class TableReplay:
    """Replays a stored table as a file stream by writing it to `folder` one time slice at a time."""

    def __init__(
        self, rows: DataFrame, time_col: str, folder: str, num_slices: int = 2
    ):
        self.rows = rows
        self.waiting = split_by_time(rows, time_col, num_slices)
        self._folder = folder

    def land_next(self) -> None:
        self.waiting.pop(0).write.mode("append").parquet(self._folder)

    def stream(self) -> DataFrame:
        return (
            file_stream_reader(self.rows.sparkSession)
            .schema(self.rows.schema)
            .parquet(self._folder)
        )


def run_replays(
    replays: Sequence[TableReplay], start_job: Callable[..., StreamingQuery]
) -> None:
    """Write the next slice of each table and run the job until it terminates, repeating until no slices remain."""
    while pending_replays := [replay for replay in replays if replay.waiting]:
        for replay in pending_replays:
            replay.land_next()
        start_job(*(replay.stream() for replay in replays)).awaitTermination()
