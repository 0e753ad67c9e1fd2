"""Warehouse table schemas and readers. Explicit schemas avoid scanning Parquet footers for schema inference."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from treelens.sources.streams import file_stream_reader

# Review fields, in the column order of the review files.
REVIEW_FIELDS = {
    "marketplace": "STRING",
    "customer_id": "BIGINT",
    "review_id": "STRING",
    "product_id": "STRING",
    "product_parent": "BIGINT",
    "product_title": "STRING",
    "product_category": "STRING",
    "star_rating": "INT",
    "helpful_votes": "INT",
    "total_votes": "INT",
    "vine": "STRING",
    "verified_purchase": "STRING",
    "review_headline": "STRING",
    "review_body": "STRING",
    "review_date": "DATE",
}


def to_ddl_schema(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


SCHEMAS = {
    "reviews": to_ddl_schema(REVIEW_FIELDS),
    "review_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "review_feed": to_ddl_schema(
        {
            "delivery_id": "BIGINT",
            "changed_at": "TIMESTAMP_NTZ",
            "arrived_at": "TIMESTAMP_NTZ",
            **REVIEW_FIELDS,
        }
    ),
    "prediction_log": (
        "prediction_id BIGINT, run_id BIGINT, review_id STRING, prediction STRING, scored_at TIMESTAMP_NTZ"
    ),
    "declared_values": "attribute_name STRING, branch_no INT, attribute_value STRING",
    "saved_trees": "model_id BIGINT, node_path STRING, split_attribute STRING, prediction STRING",
    "fit_settings": "setting_id BIGINT, target_name STRING, attribute_names ARRAY<STRING>, threshold INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that land in `folder`, using the named table's schema."""
    return file_stream_reader(spark).schema(SCHEMAS[name]).parquet(folder)


def read_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared attribute values as (attribute, position, value)."""
    return read_table(spark, data_dir, "declared_values").toDF(
        "attribute", "position", "value"
    )


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved trees as a single node table: (model_id, path, split_attribute, prediction)."""
    return read_table(spark, data_dir, "saved_trees").withColumnRenamed(
        "node_path", "path"
    )
