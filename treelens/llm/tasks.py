"""Helpers for running vectorised code in Spark tasks on size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from treelens.llm.arrays import python_values
from treelens.sources.folders import Folder
from treelens.workspace import new_folder_path

# Limit memory use: temporary arrays are many times larger than the input text, and some add a fixed cost per row.
SLICE_BYTES = 3 << 20
BYTES_PER_ROW = 2 << 10

_DISTRIBUTED_FILES: WeakKeyDictionary[SparkContext, set[str]] = WeakKeyDictionary()
_DISTRIBUTION_LOCK = Lock()


def distribute_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Distribute a file to all current and future executors, and return its name for `SparkFiles.get`."""
    sc = spark.sparkContext
    filename = f"treelens-{xxhash.xxh3_128_hexdigest(content)}{suffix}"
    with _DISTRIBUTION_LOCK:
        distributed_files = _DISTRIBUTED_FILES.setdefault(sc, set())
        if filename not in distributed_files:
            staging_dir = new_folder_path(spark, "distributed")
            folder = Folder(spark, staging_dir)
            folder.delete_on_exit()
            folder.write(filename, content)
            (sc.addPyFile if suffix == ".zip" else sc.addFile)(
                f"{staging_dir}/{filename}"
            )
            distributed_files.add(filename)
    return filename


@cache
def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package.parent))
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors when it runs from a directory rather than a submitted archive."""
    package = Path(__file__).parents[1]
    if package.is_dir():
        distribute_file(spark, ".zip", _zip_package(package))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into (start, stop) chunks whose total size, excluding the last item, is within `limit`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def _slice_batch(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
    row_sizes = np.full(len(columns[0]), BYTES_PER_ROW)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, stop in chunk_by_size(row_sizes, SLICE_BYTES):
        yield [column[start:stop] for column in columns]


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *input_columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF. It takes one array per input column and returns an array of the same length."""
    ship_library(SparkSession.active())

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _slice_batch(batch.flatten()):
                yield func(*columns)

    # Mark the UDF as nondeterministic so Spark does not evaluate it again when filtering on its result.
    return apply_to_slices.asNondeterministic()(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(input_columns)))
    )


def make_scalar_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF. All calls in a projection share one Python worker."""
    ship_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        results = (
            list(map(func, *map(python_values, chunk)))
            for chunk in _slice_batch(list(columns))
        )
        return pa.concat_arrays([pa.array(values, arrow_type) for values in results])

    return apply_to_rows


def map_arrow_batches(
    df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`. It takes one array per column and returns a batch with any number of rows."""
    ship_library(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _slice_batch(batch.columns):
                yield func(*columns)

    return df.mapInArrow(apply_to_slices, schema)
