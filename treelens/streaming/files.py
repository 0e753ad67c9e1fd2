"""Streaming ingestion of review files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from treelens.jobs.ingest import (
    FEATURE_COLUMNS,
    LoadResult,
    split_by_outcome,
    with_parse_outcome,
)
from treelens.sources.review_files import report_hidden_files, stream_lines
from treelens.streaming.sinks import append_to_table

TABLE = "features"
SCHEMA = (
    "file_name STRING, volume BIGINT, block_start BIGINT, line_in_block BIGINT, review_id STRING, "
    "star_rating STRING, review_length STRING, vine BOOLEAN, verified_purchase BOOLEAN, helpful_vote STRING, "
    "line_text STRING, n_fields INT, reason STRING, outcome STRING"
)


def watch_review_files(
    spark: SparkSession, folder: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the features of each new file to `<output>/features` and quarantine its malformed lines.

    Files must appear atomically, for example by being moved into the folder. Hidden files, which Spark
    skips, are reported each time the query starts.
    """
    report_hidden_files(spark, folder)
    parsed_df = with_parse_outcome(stream_lines(spark, folder), FEATURE_COLUMNS)
    return append_to_table(parsed_df, output, TABLE, interval, partition_by=["outcome"])


def read_committed_batches(spark: SparkSession, output: str) -> LoadResult:
    """Read the accepted and quarantined rows from all committed batches."""
    return split_by_outcome(spark.read.schema(SCHEMA).parquet(f"{output}/{TABLE}"))
