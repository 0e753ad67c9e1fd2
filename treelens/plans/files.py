"""Queries over the raw review files, which are archived line by line in the `review_lines` table.

Queries that run a job accept an `output` directory. If omitted, the output tables are kept until the application ends.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from treelens.jobs.audit import audit_files
from treelens.jobs.helpfulness import profile_files, train_from_files
from treelens.jobs.ingest import ingest_reviews
from treelens.operators import lines
from treelens.operators.features import SOURCE_COLUMNS
from treelens.sources.line_archive import restore_files
from treelens.sources.review_files import read_lines
from treelens.sources.tables import read_table
from treelens.trees.nodes import TREE_COLUMNS
from treelens.workspace import ScratchScope, new_scratch_path


def _restore_review_folder(spark: SparkSession, data_dir: str) -> str:
    review_dir = new_scratch_path(spark, "files")
    restore_files(read_table(spark, data_dir, "review_lines"), review_dir)
    return review_dir


def _run_on_restored_files[T](
    job: Callable[[SparkSession, str, str], T],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> T:
    """Restore the review files to a scratch directory, run `job` on them, then delete them."""
    output = output or new_scratch_path(spark, "output")
    with ScratchScope():
        return job(spark, _restore_review_folder(spark, data_dir), output)


def helpfulness_tree_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a tree from the raw files, and return its nodes with the tree's holdout accuracy."""
    training_run = _run_on_restored_files(train_from_files, spark, data_dir, output)
    holdout_metrics = training_run.metrics.selectExpr(
        "struct(n_test, n_correct, accuracy)"
    ).scalar()
    return training_run.tree.withColumn("result", holdout_metrics).select(
        *TREE_COLUMNS, "result.*"
    )


def review_profile_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the raw files: row count, entropies, information gain of review length and most frequent rating."""
    return _run_on_restored_files(profile_files, spark, data_dir, output)


def ingest_review_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw files into a typed review table and quarantine malformed lines."""
    return _run_on_restored_files(
        ingest_reviews, spark, data_dir, output
    ).accepted.drop("file_name")


def audit_review_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Number and validate every raw line. Also save a preview, the rejected lines and a per-file report."""
    return _run_on_restored_files(audit_files, spark, data_dir, output).lines


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 15 fields as raw, unvalidated strings for inspecting the source data."""
    data_lines = read_lines(spark, _restore_review_folder(spark, data_dir)).filter(
        "NOT is_header"
    )
    return lines.extract_raw_fields(data_lines, keep=["file_name"])


def skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each file's first line and add a global row index."""
    indexed_lines = lines.with_row_index(
        lines.drop_first_lines(read_table(spark, data_dir, "review_lines"))
    )
    return indexed_lines.select("file_name", "line_no", "row_index", "line_text")


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_lines(
        lines.drop_first_lines(read_table(spark, data_dir, "review_lines"))
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted line's file name, line number and the five typed columns used to derive features."""
    accepted_lines = _read_parsed_lines(spark, data_dir).filter("reason IS NULL")
    return accepted_lines.select("file_name", "line_no", *SOURCE_COLUMNS)


def rejected_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail validation, with their file name, line number and rejection reason."""
    rejected_lines = _read_parsed_lines(spark, data_dir).filter("reason IS NOT NULL")
    return rejected_lines.select(
        "file_name", "line_no", "line_text", "n_fields", "reason"
    )


def review_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and line counts by validation status for each file."""
    return lines.file_report(read_table(spark, data_dir, "review_lines"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the first 50 accepted lines in file order."""
    return lines.preview(read_table(spark, data_dir, "review_lines"))
