"""Row-level feature queries on the stored reviews. None of them shuffles, and each reads only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from treelens.functions.text import utf16_length
from treelens.operators import features, splits
from treelens.operators.features import FEATURES, LABEL
from treelens.operators.frames import unpivot
from treelens.plans.inputs import read_features, read_multiway_features
from treelens.sources.tables import read_table

UNVERIFIED_AND_LONG = {"verified_purchase": "false", "review_length": "long"}


def review_features(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return four binary attributes and the label per review. Report unusable reviews, or raise if `strict`."""
    features.report_unusable(read_table(spark, data_dir, "reviews"), strict)
    return read_features(spark, data_dir)


def multiway_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten string features per review, including the multi-valued ones."""
    return read_multiway_features(spark, data_dir)


def _feature_with_source(
    spark: SparkSession, data_dir: str, feature: str, source: str, name: str
) -> DataFrame:
    """Select a feature and its source value for every review. Null ratings and votes yield null bins and labels."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.selectExpr(
        "review_id", f"{source} AS {name}", *features.feature_exprs([feature])
    )


def bin_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's star rating and its bin."""
    return _feature_with_source(spark, data_dir, "star_rating", "star_rating", "stars")


def bin_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's length in UTF-16 code units and its bin."""
    return _feature_with_source(
        spark, data_dir, "review_length", utf16_length("review_body"), "body_length"
    )


def flag_vine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw `vine` value and the derived boolean flag."""
    return _feature_with_source(spark, data_dir, "vine", "vine", "mark")


def flag_verified_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's raw `verified_purchase` value and the derived boolean flag."""
    return _feature_with_source(
        spark, data_dir, "verified_purchase", "verified_purchase", "mark"
    )


def label_helpful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's helpful vote count and its label."""
    return _feature_with_source(
        spark, data_dir, LABEL, "helpful_votes", "helpful_votes"
    )


def select_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the five features into one row per review and attribute, with values as strings."""
    return unpivot(read_features(spark, data_dir), FEATURES, keep=["review_id"])


def filter_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the branch of long, unverified reviews."""
    return features.filter_branch(read_features(spark, data_dir), UNVERIFIED_AND_LONG)


def drop_null_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature source columns and drop reviews where all of them are null."""
    records = read_table(spark, data_dir, "reviews").select(
        "review_id", *features.SOURCE_COLUMNS
    )
    return features.drop_null_records(records)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to train or test with a deterministic 80/20 split on review id."""
    return splits.keyed_split(
        read_features(spark, data_dir).select("review_id"), "review_id"
    )


def random_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labeled row to train or test with a seeded random 80/20 split that needs no key."""
    return splits.random_split(
        read_features(spark, data_dir).selectExpr("review_id", f"{LABEL} AS label")
    )
