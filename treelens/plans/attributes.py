"""Queries for attribute selection, cut point search and drift detection."""

from pyspark.sql import DataFrame, SparkSession

from treelens.functions.reviews import HELPFUL
from treelens.functions.text import utf16_length
from treelens.operators import cuts, features, gain
from treelens.operators.features import (
    ATTRIBUTES,
    LABEL,
    LABELS,
    MULTIWAY_ATTRIBUTES,
    MULTIWAY_FEATURES,
)
from treelens.plans.inputs import read_features, read_multiway_features
from treelens.sources.tables import read_table

HIGH_CARDINALITY_COLUMNS = (
    "customer_id",
    "product_id",
    "product_parent",
    "product_title",
    "review_headline",
    "review_date",
)


def gain_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every attribute as a predictor of every other to identify useful and redundant attributes."""
    return gain.gain_matrix(read_multiway_features(spark, data_dir), MULTIWAY_FEATURES)


def high_cardinality_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gains of high-cardinality columns and the gain ratio, which corrects for cardinality bias."""
    features_df = read_features(spark, data_dir, *HIGH_CARDINALITY_COLUMNS)
    return gain.information_gain(
        features_df, HIGH_CARDINALITY_COLUMNS, LABEL, labels=LABELS
    ).selectExpr(
        "attribute",
        "n_values",
        "joint_gain",
        "conditional_gain",
        "try_divide(conditional_gain, attribute_entropy) AS gain_ratio",
    )


def attribute_pair_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute pair's gain on helpfulness and how much it exceeds the sum of the individual gains."""
    return gain.pair_gains(
        read_multiway_features(spark, data_dir), MULTIWAY_ATTRIBUTES, LABEL, LABELS
    )


def forward_attribute_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the attributes by incremental information gain using greedy forward selection."""
    return gain.forward_selection(
        read_multiway_features(spark, data_dir), MULTIWAY_ATTRIBUTES, LABEL, LABELS
    )


def rolling_monthly_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's gains per month over a rolling 12-month window."""
    gains_df = gain.rolling_gain(
        read_features(spark, data_dir, "review_date"), ATTRIBUTES, LABEL, "review_date"
    )
    return gains_df.select(
        "month", "attribute", "n_rows", "joint_gain", "conditional_gain"
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's distribution drift between the stored reviews and the feed."""
    incoming_df = features.multiway_features(read_table(spark, data_dir, "review_feed"))
    return gain.compute_drift(
        read_multiway_features(spark, data_dir), incoming_df, MULTIWAY_FEATURES
    )


def _read_labeled_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = read_features(
        spark, data_dir, f"{utf16_length('review_body')} AS body_length"
    )
    return features_df.selectExpr("body_length", f"{LABEL} = '{HELPFUL}' AS is_helpful")


def length_cut_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gain of every candidate cut point between short and long reviews, and flag the best one."""
    scored_df = cuts.search_cuts(
        _read_labeled_lengths(spark, data_dir), "body_length", "is_helpful"
    )
    return scored_df.withColumnsRenamed({"n_below": "n_short", "n_above": "n_long"})


def entropy_length_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretize review length into at most 16 bins that separate helpful from unhelpful reviews."""
    bins_df = cuts.entropy_bins(
        _read_labeled_lengths(spark, data_dir), "body_length", "is_helpful"
    )
    return bins_df.withColumnsRenamed(
        {
            "min_value": "min_length",
            "max_value": "max_length",
            "n_positive": "n_helpful",
        }
    )
