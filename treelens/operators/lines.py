"""Parsing, validation, type casting and reporting for raw review lines.

Lines are split on every tab. Quotes and backslashes are ordinary characters and fields are not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from treelens.functions.sql import literal
from treelens.functions.text import parse_strict_date, parse_strict_integer
from treelens.operators.features import FEATURES, feature_exprs
from treelens.operators.frames import aggregate
from treelens.operators.ordering import running_totals, top_rows
from treelens.sources.tables import REVIEW_FIELDS
from treelens.workspace import broadcast_if_small

HEADER = "\t".join(REVIEW_FIELDS)

# A line must include every field through review_body, the last one used to derive a feature.
MIN_FIELDS = list(REVIEW_FIELDS).index("review_body") + 1
LINES_PER_CHUNK = 65_536
PREVIEW_ROWS = 50
LINES_PER_PREVIEW_STEP = 1024

IS_REJECTED = "status NOT IN ('header', 'empty', 'accepted')"


def _typed_field(name: str) -> str:
    raw_expr = f"coalesce(get(fields, {list(REVIEW_FIELDS).index(name)}), '')"
    sql_type = REVIEW_FIELDS[name]
    if sql_type == "STRING":
        return raw_expr
    return (
        parse_strict_date(raw_expr)
        if sql_type == "DATE"
        else parse_strict_integer(raw_expr, sql_type)
    )


_REJECTION_REASON = f"""
    CASE WHEN size(fields) < {MIN_FIELDS} THEN 'too_few_fields'
         WHEN {_typed_field("star_rating")} IS NULL THEN 'bad_star_rating'
         WHEN {_typed_field("helpful_votes")} IS NULL THEN 'bad_helpful_votes' END"""


def _with_fields(lines_df: DataFrame) -> DataFrame:
    # Wrap the split in a generator so it runs once; as a plain column, each pushed-down filter would re-evaluate it.
    return lines_df.selectExpr(
        "*",
        "explode(array(split(TRIM(TRAILING chr(9) FROM line_text), chr(9)))) AS fields",
    )


def extract_raw_fields(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each non-empty `line_text` into the 15 raw string fields. Missing trailing fields are null."""
    split_df = lines_df.filter("line_text <> ''").selectExpr(
        *keep, "split(line_text, chr(9)) AS fields"
    )
    return split_df.selectExpr(
        *keep,
        *(
            f"get(fields, {index}) AS {name}"
            for index, name in enumerate(REVIEW_FIELDS)
        ),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty `line_text`, adding n_fields, reason and the 15 typed review columns.

    `n_fields` excludes trailing empty fields. `reason` is null for a valid review, which requires
    enough fields and integer values for star_rating and helpful_votes. Other numbers and the date
    become null when they are malformed, and fields beyond the fifteenth are ignored.
    """
    return _with_parsed_columns(lines_df.filter("line_text <> ''"))


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse all lines and add `status`: header, empty, accepted or the rejection reason. Requires `is_header`."""
    status_expr = "CASE WHEN is_header THEN 'header' WHEN line_text = '' THEN 'empty' ELSE coalesce(reason, 'accepted') END"
    return _with_parsed_columns(lines_df).withColumn("status", expr(status_expr))


def _with_parsed_columns(lines_df: DataFrame) -> DataFrame:
    return _with_fields(lines_df).selectExpr(
        *lines_df.columns,
        "IF(fields = array(''), 0, size(fields)) AS n_fields",
        f"{_REJECTION_REASON} AS reason",
        *(f"{_typed_field(name)} AS {name}" for name in REVIEW_FIELDS),
    )


def drop_first_lines(archive_df: DataFrame) -> DataFrame:
    """Drop the first line of each archived file, whether or not it is a header."""
    first_lines_df = aggregate(archive_df, ["file_name"], "min(line_no) AS line_no")
    return archive_df.join(
        broadcast_if_small(first_lines_df), ["file_name", "line_no"], "left_anti"
    )


def with_row_index(
    lines_df: DataFrame, lines_per_stretch: int = LINES_PER_CHUNK
) -> DataFrame:
    """Add a contiguous, zero-based `row_index` ordered by file_name and line_no.

    Lines are ranked within small chunks of a file, and each chunk is offset by the row count of
    the preceding chunks, so a large file never has to fit in a single task.
    """
    chunk_keys = ["file_name", "stretch"]
    chunked_df = lines_df.withColumn(
        "stretch", expr(f"line_no DIV {lines_per_stretch}")
    )
    offsets_df, _ = running_totals(
        aggregate(chunked_df, chunk_keys, "count(*) AS n_lines"),
        chunk_keys,
        ["n_lines"],
    )
    rank_expr = "row_number() OVER (PARTITION BY file_name, stretch ORDER BY line_no)"
    return chunked_df.join(offsets_df, chunk_keys).selectExpr(
        *lines_df.columns, f"n_lines_before + {rank_expr} - 1 AS row_index"
    )


def preview(
    archive_df: DataFrame,
    count: int = PREVIEW_ROWS,
    first_step: int = LINES_PER_PREVIEW_STEP,
) -> DataFrame:
    """Return the position, key columns and features of the first `count` accepted lines, by file_name and line_no.

    The scan range is computed from the two key columns, so only the text of the leading lines is read.
    The range is widened until it contains enough accepted lines or covers the whole archive.
    """
    key_cols = ["file_name", "line_no"]
    chunked_df = archive_df.selectExpr(
        *key_cols, f"line_no DIV {first_step} AS stretch"
    )
    chunk_stats_df = aggregate(
        chunked_df, ["file_name", "stretch"], "count(*) AS n", "max(line_no) AS line_no"
    )
    chunk_stats_df, totals = running_totals(chunk_stats_df, key_cols, ["n"])
    scan_size = first_step
    while True:
        (end_key,) = aggregate(
            chunk_stats_df.filter(f"n_before < {scan_size}"),
            [],
            "max((file_name, line_no))",
        ).first()
        last_file, last_line = map(literal, end_key or ("", 0))
        head_df = archive_df.filter(
            f"file_name < {last_file} OR (file_name = {last_file} AND line_no <= {last_line})"
        )
        accepted_df = parse_lines(drop_first_lines(head_df)).filter("reason IS NULL")
        if scan_size >= totals["n"] or accepted_df.count() >= count:
            preview_df = top_rows(
                accepted_df.selectExpr(*key_cols, *feature_exprs(FEATURES)),
                key_cols,
                count,
            )
            return preview_df.select("position", *key_cols, *FEATURES)
        scan_size *= 16


def file_report(archive_df: DataFrame) -> DataFrame:
    """Report header_ok and n_lines per file, plus counts of empty, accepted and rejected lines after the first."""
    kind_codes = {"n_empty": 0, "n_accepted": 1, "n_rejected": 2}
    classified_df = _with_fields(archive_df).selectExpr(
        "file_name",
        "line_no",
        f"line_text = {literal(HEADER)} AS is_header",
        f"""CASE WHEN line_text = '' THEN {kind_codes["n_empty"]}
                 WHEN {_REJECTION_REASON} IS NULL THEN {kind_codes["n_accepted"]}
                 ELSE {kind_codes["n_rejected"]} END AS kind""",
    )
    return aggregate(
        classified_df,
        ["file_name"],
        "min_by(is_header, line_no) AS header_ok",
        "count(*) AS n_lines",
        *(
            f"count_if(kind = {code}) - IF(min_by(kind, line_no) = {code}, 1, 0) AS {name}"
            for name, code in kind_codes.items()
        ),
    )
