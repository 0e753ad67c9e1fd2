"""Storage for intermediate results that survives executor loss, and size-checked broadcast hints."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import NamedTuple, Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from treelens.functions.sql import as_text
from treelens.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.treelens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
FIELD_OVERHEAD_BYTES = 24

_SCOPED_FOLDERS: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if f"{urlparse(configured_dir).path.rstrip('/')}/" not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="treelens-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing `ScratchScope` exits, or else on application exit."""
    path = new_folder_path(spark, f"scratch-{prefix}")
    _register_for_cleanup(Folder(spark, path))
    return path


def _register_for_cleanup(folder: Folder) -> None:
    folder.delete_on_exit()
    if (scoped_folders := _SCOPED_FOLDERS.get()) is not None:
        scoped_folders.append(folder)


class ScratchScope:
    """Context manager that deletes the intermediate results created inside it, except those passed to `keep`."""

    def __enter__(self) -> Self:
        self._outer, self._made = _SCOPED_FOLDERS.get(), []
        _SCOPED_FOLDERS.set(self._made)
        return self

    def keep(self, rows: DataFrame) -> DataFrame:
        """Call `store` in the outer scope so the result outlives this one."""
        return self._outside(store, rows)

    def keep_measured(self, rows: DataFrame) -> "Measured":
        """Call `measure` in the outer scope so the result outlives this one."""
        return self._outside(measure, rows)

    def _outside[T](self, write_fn: Callable[[DataFrame], T], rows: DataFrame) -> T:
        _SCOPED_FOLDERS.set(self._outer)
        try:
            return write_fn(rows)
        finally:
            _SCOPED_FOLDERS.set(self._made)

    def __exit__(self, *error) -> None:
        _SCOPED_FOLDERS.set(self._outer)
        for folder in self._made:
            folder.delete()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _register_for_cleanup(Folder(rows.sparkSession, path))
    return checkpointed_df


def store(rows: DataFrame) -> DataFrame:
    """Like `materialize`, for results that scale with the input: Parquet is smaller and allows column pruning."""
    path = f"{new_scratch_path(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach an `Observation` that computes the named aggregate expressions on the next write of `rows`."""
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the named aggregate expressions in the same pass."""
    observed_df, observation = observe_metrics(rows, **metric_exprs)
    return materialize(observed_df), observation.get


def size_in_bytes_expr(columns: list[str], where: str = "true") -> str:
    """Return an aggregate expression estimating the hash table size of `columns` for rows matching `where`."""
    row_size_expr = " + ".join(
        f"coalesce(octet_length({as_text(name)}), 0L) + {FIELD_OVERHEAD_BYTES}"
        for name in columns
    )
    return f"coalesce(sum(IF({where}, {row_size_expr}, 0)), 0)"


class Measured(NamedTuple):
    """A stored DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def renamed(self, *names: str) -> Self:
        return self._replace(rows=self.rows.toDF(*names))


def measure(rows: DataFrame) -> Measured:
    """Store `rows` and compute the row count and estimated size in the same pass."""
    observed_df, observation = observe_metrics(
        rows, n_rows="count(*)", n_bytes=size_in_bytes_expr(rows.columns)
    )
    return Measured(store(observed_df), **observation.get)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def with_broadcast_hint_if_fits(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the broadcast threshold; otherwise the join shuffles."""
    return broadcast(rows) if fits_broadcast(rows.sparkSession, size_bytes) else rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if small enough, to avoid shuffling the large side of a join."""
    rows, metrics = materialize_with_metrics(
        rows, size=size_in_bytes_expr(rows.columns)
    )
    return with_broadcast_hint_if_fits(rows, metrics["size"])
