"""Intermediate DataFrames shared by multiple queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from treelens.jobs.helpfulness import HOLDOUT_CONDITION
from treelens.operators.counts import combination_counts
from treelens.operators.features import multiway_features, review_features
from treelens.sources.tables import read_table
from treelens.trees.spec import HELPFULNESS_TREE, MULTIWAY_TREE
from treelens.trees.training import fit
from treelens.workspace import store

IS_TRAINING = f"NOT {HOLDOUT_CONDITION}"


def read_features(spark: SparkSession, data_dir: str, *extra_exprs: str) -> DataFrame:
    """Read the `reviews` table and return the review ID, the five features and any `extra_exprs`."""
    return review_features(
        read_table(spark, data_dir, "reviews"), ["review_id", *extra_exprs]
    )


def read_multiway_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `reviews` table and return the review ID and ten string attributes."""
    return multiway_features(read_table(spark, data_dir, "reviews"))


def split_and_materialize(features: DataFrame) -> DataFrame:
    """Add an `is_test` flag and materialize the features so training and scoring share one scan of the review text."""
    return store(features.selectExpr("*", f"{HOLDOUT_CONDITION} AS is_test"))


def counts_by_test_key(
    features: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize combination counts with holdout rows also grouped by `key`, which is null for training rows."""
    keyed_features = features.selectExpr(
        *columns, f"IF({HOLDOUT_CONDITION}, {key}, NULL) AS {key}"
    )
    return store(
        combination_counts(
            keyed_features, [key, *columns], held_out=f"{key} IS NOT NULL"
        )
    )


def multiway_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and holdout rows for each combination of the eight attributes and the label."""
    return combination_counts(
        read_multiway_features(spark, data_dir),
        MULTIWAY_TREE.columns,
        HOLDOUT_CONDITION,
    )


def helpfulness_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on the four binary attributes and return its node table with holdout counts."""
    return fit(
        read_features(spark, data_dir), HELPFULNESS_TREE, held_out=HOLDOUT_CONDITION
    )
