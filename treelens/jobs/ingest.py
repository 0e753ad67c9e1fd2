"""Ingest a folder of review files into a table, quarantining malformed lines.

All lines are written in one pass, partitioned by `outcome`. Line numbers for the quarantine are then derived
from the block sizes in that table, so the text is read only once.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from treelens.operators.features import FEATURES, FEATURE_EXPRESSIONS
from treelens.operators.lines import IS_REJECTED, classify_lines
from treelens.reporting import report_problem
from treelens.sources.results import Version, publishing
from treelens.sources.review_files import (
    POSITION_COLUMNS,
    read_lines,
    report_hidden_files,
    with_line_numbers,
)
from treelens.sources.tables import REVIEW_FIELDS

REVIEW_COLUMNS = {name: name for name in REVIEW_FIELDS}
FEATURE_COLUMNS = {
    "review_id": "review_id",
    **{name: FEATURE_EXPRESSIONS[name] for name in FEATURES},
}
QUARANTINE_COLUMNS = ("line_text", "n_fields", "reason")

_TABLE_COLUMNS = {"reviews": REVIEW_COLUMNS, "features": FEATURE_COLUMNS}


class LoadResult(NamedTuple):
    """Accepted and quarantined rows. Both schemas start with `file_name`, followed by `line_no` in the quarantine."""

    accepted: DataFrame
    quarantined: DataFrame


def with_parse_outcome(lines: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Parse accepted lines into the given columns and keep the raw text of rejected lines."""
    return classify_lines(lines).selectExpr(
        *POSITION_COLUMNS,
        *(
            f"IF(status = 'accepted', {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ),
        *(f"IF({IS_REJECTED}, {name}, NULL) AS {name}" for name in QUARANTINE_COLUMNS),
        "IF(status = 'accepted', 'accepted', 'other') AS outcome",
    )


def split_by_outcome(table: DataFrame) -> LoadResult:
    """Split a table written from `with_parse_outcome` into accepted and quarantined rows."""
    rejected = with_line_numbers(
        table.filter("outcome = 'other' AND reason IS NOT NULL"), table
    )
    return LoadResult(
        table.filter("outcome = 'accepted'").drop(
            "outcome", *POSITION_COLUMNS[1:], *QUARANTINE_COLUMNS
        ),
        rejected.select("file_name", "line_no", *QUARANTINE_COLUMNS),
    )


def load_files(
    spark: SparkSession, folder: str, version: Version, table_name: str, strict: bool
) -> LoadResult:
    """Load files into the `reviews` or `features` table of `version`, along with `<table_name>_quarantine`."""
    report_hidden_files(spark, folder, strict)
    parsed = with_parse_outcome(read_lines(spark, folder), _TABLE_COLUMNS[table_name])
    table, n_malformed = version.save_and_count(
        parsed, table_name, where="reason IS NOT NULL", partition_by=["outcome"]
    )
    report_problem(n_malformed, "lines are malformed", strict)
    accepted, quarantined = split_by_outcome(table)
    return LoadResult(
        version.expose(table_name, f"{table_name}/outcome=accepted", accepted.schema),
        version.save(
            quarantined if n_malformed else quarantined.limit(0),
            f"{table_name}_quarantine",
        ),
    )


def ingest_reviews(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> LoadResult:
    """Publish typed reviews from all files in `folder` as the `reviews` table in `output`.

    If `strict`, a malformed line or a file that Spark would skip fails the job, leaving the previous table intact.
    """
    with publishing(spark, output) as version:
        return load_files(spark, folder, version, "reviews", strict)


def ingest_features(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> LoadResult:
    """Like `ingest_reviews`, but publish only the review id and the five features, as the `features` table."""
    with publishing(spark, output) as version:
        return load_files(spark, folder, version, "features", strict)
