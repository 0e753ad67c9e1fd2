"""Read folders of tab-separated review files line by line.

Spark's CSV reader is unsuitable because it skips blank lines and treats the first non-blank line as
the header. Here the header is always the very first line, and every other line must be accounted for.

A file may also be split into volumes using Spark's partition layout, with one part file per volume:
`file_name=<name>/volume=<zero-based index>/<part file>`.
"""

import re
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from treelens.operators.frames import aggregate
from treelens.reporting import report_problem
from treelens.sources.folders import Folder
from treelens.sources.streams import file_stream_reader

BLOCK_COLUMNS = ("file_name", "volume", "block_start")
POSITION_COLUMNS = (*BLOCK_COLUMNS, "line_in_block")
# Marks a folder that contains only volumes, so none of its files can have a hidden name.
RESTORED_MARKER = "_restored"

_VOLUME_PATH_PATTERN = re.compile(r"(?:^|/)file_name=([^/]+)/volume=(\d+)/[^/]+$")


def _line_position(folder_depth: int) -> Column:
    """Return a struct column with each line's file_name, volume and line_in_block.

    A task reads its blocks sequentially, so lines can be numbered within runs of equal block keys without a
    shuffle, and each path is parsed once per run instead of once per line. The line text stays in the JVM.
    """

    def parse_name_and_volume(url: str) -> tuple[str, int]:
        path = unquote(urlsplit(url).path)
        if volume_match := _VOLUME_PATH_PATTERN.search(path):
            return unquote(volume_match[1]), int(volume_match[2])
        return path.split("/", folder_depth + 1)[-1], 0

    @arrow_udf("file_name STRING, volume BIGINT, line_in_block BIGINT")
    def compute_positions(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        last_key, run_length = None, 0
        for block_keys, urls in batches:
            keys = block_keys.to_numpy()
            index = np.arange(len(keys))
            is_run_start = np.concatenate(
                [[keys[0] != last_key], keys[1:] != keys[:-1]]
            )
            positions = index - np.maximum.accumulate(
                np.where(is_run_start, index, -run_length)
            )
            last_key, run_length = keys[-1], positions[-1] + 1

            is_run_start[0] = True
            file_fields = zip(
                *map(parse_name_and_volume, urls.filter(is_run_start).to_pylist())
            )
            names, volumes = (
                pa.array(values).take(np.cumsum(is_run_start) - 1)
                for values in file_fields
            )
            yield pa.StructArray.from_arrays(
                [names, volumes, positions], ["file_name", "volume", "line_in_block"]
            )

    # Mark the UDF nondeterministic so filters are not pushed down below the line numbering.
    block_key = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    return compute_positions.asNondeterministic()(block_key, "_metadata.file_path")


def _with_line_positions(df: DataFrame, folder: str) -> DataFrame:
    position = _line_position(Folder(df.sparkSession, folder).depth())
    indexed_df = df.select(
        position.alias("place"),
        col("_metadata.file_block_start").alias("block_start"),
        "value",
    )
    lines = indexed_df.selectExpr("place.*", "block_start", "value AS line_text")
    return lines.selectExpr(
        *POSITION_COLUMNS,
        "line_text",
        "volume + block_start + line_in_block = 0 AS is_header",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each plain or compressed file under `folder` as rows of `POSITION_COLUMNS`, line_text and is_header.

    `file_name` is relative to the folder. Large files are read in parallel blocks; `block_start` is the block's
    byte offset, and `line_in_block` is zero-based. A file's first line is its header, regardless of content.
    """
    return _with_line_positions(
        spark.read.text(folder, recursiveFileLookup=True), folder
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files that land in `folder`, producing the same rows as `read_lines`."""
    return _with_line_positions(
        file_stream_reader(spark).text(folder, recursiveFileLookup=True), folder
    )


def with_line_numbers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add `line_no`, the zero-based position in the file. Only per-block counts of `all_lines` are shuffled."""
    offset_expr = "sum(n) OVER (PARTITION BY file_name ORDER BY volume, block_start) - n AS line_no"
    block_offsets = aggregate(all_lines, BLOCK_COLUMNS, "count(*) AS n").selectExpr(
        *BLOCK_COLUMNS, offset_expr
    )
    return lines.join(block_offsets, list(BLOCK_COLUMNS)).withColumn(
        "line_no", expr("line_no + line_in_block")
    )


def report_hidden_files(
    spark: SparkSession, folder: str, strict: bool = False
) -> list[str]:
    """Report the `.tsv` files that Spark skips because the file or folder name starts with `_` or `.`."""
    root, hidden_files, prefix = Folder(spark, folder), [], ""
    while not root.exists(RESTORED_MARKER) and root.has_any(f"{prefix}*"):
        hidden_files += root.matching(f"{prefix}[_.]*.tsv*") + root.matching(
            f"{prefix}[_.]*/*.tsv*"
        )
        prefix += "[^_.]*/"
    hidden_files = [name for name in hidden_files if not name.endswith(".crc")]
    if hidden_files:
        report_problem(
            len(hidden_files),
            f"files cannot be read until they are renamed, such as {hidden_files[0]}",
            strict,
        )
    return hidden_files
