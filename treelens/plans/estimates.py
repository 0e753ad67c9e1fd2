"""Approximate queries based on sketches, sampling or resampling. Results are reproducible but not exact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from treelens.functions.draws import SEED
from treelens.functions.reviews import HELPFUL, NOT_HELPFUL
from treelens.functions.text import utf16_length
from treelens.jobs.helpfulness import HOLDOUT_CONDITION
from treelens.operators import metrics, sketches
from treelens.operators.features import (
    ATTRIBUTES,
    FEATURES,
    LABEL,
    LABELS,
    MULTIWAY_ATTRIBUTES,
    FEATURE_EXPRESSIONS,
    IS_USABLE,
)
from treelens.operators.gain import information_gain
from treelens.plans.inputs import (
    counts_by_test_key,
    read_features,
    read_multiway_features,
)
from treelens.sources.tables import read_table
from treelens.trees import experiments
from treelens.trees.numeric import predict_held_out_probabilities
from treelens.trees.scoring import score
from treelens.trees.spec import HELPFULNESS_TREE, MULTIWAY_TREE
from treelens.trees.training import fit_counts

BRANCHING_COLUMNS = (
    "customer_id",
    "product_id",
    "product_parent",
    "review_headline",
    "review_date",
)
FREQUENT_VALUE_COLUMNS = (
    "customer_id",
    "product_id",
    "product_title",
    "review_headline",
)
SAMPLE_SHARE = 0.1
BAGGED_TREES = 15


def _reviews_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").withColumn(
        "product_category", expr(FEATURE_EXPRESSIONS["product_category"])
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count (number of branches) of each high-cardinality column, per category."""
    return sketches.distinct_estimates(
        _reviews_by_category(spark, data_dir), BRANCHING_COLUMNS, ["product_category"]
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate review length deciles for each category."""
    reviews = _reviews_by_category(spark, data_dir)
    quantiles = sketches.quantile_cuts(
        reviews, utf16_length("review_body"), ["product_category"]
    )
    return quantiles.withColumnRenamed("position", "decile")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 0.5% of reviews, often enough to warrant their own branch."""
    return sketches.frequent_values(
        read_table(spark, data_dir, "reviews"), FREQUENT_VALUE_COLUMNS
    )


def sampled_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's conditional gain from a 10% sample of the reviews."""
    sample = read_multiway_features(spark, data_dir).sample(SAMPLE_SHARE, SEED)
    gains = information_gain(sample, MULTIWAY_ATTRIBUTES, LABEL, labels=LABELS)
    return gains.selectExpr(
        "attribute",
        "n_rows AS n_sample",
        "IF(n_rows > 0, conditional_gain, NULL) AS gain",
    )


def accuracy_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% interval for holdout accuracy, clustered by customer to account for repeat reviewers."""
    counts = counts_by_test_key(
        read_features(spark, data_dir, "customer_id"), "customer_id", FEATURES
    )
    scored = score(
        counts.filter("n_test > 0"),
        fit_counts(counts.filter("n > 0"), HELPFULNESS_TREE),
        ATTRIBUTES,
    )
    return metrics.bootstrap_interval(scored, LABEL, "customer_id", weight="n_test")


def bagged_id3_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout reviews by majority vote of 15 multiway trees, each trained on its own bootstrap sample."""
    counts = counts_by_test_key(
        read_multiway_features(spark, data_dir), "review_id", MULTIWAY_TREE.columns
    )
    forest = experiments.fit_bagged(counts, MULTIWAY_TREE, BAGGED_TREES)
    predictions = experiments.predict_majority_vote(
        counts.filter("n_test > 0"), forest, BAGGED_TREES, MULTIWAY_ATTRIBUTES, LABELS
    )
    return predictions.selectExpr(
        "review_id",
        f"{LABEL} AS label",
        "votes[0] AS votes_helpful",
        "votes[1] AS votes_not_helpful",
        "prediction",
    )


def numeric_split_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout reviews with a tree that learns its split thresholds, to measure the cost of fixed binning."""
    numeric_exprs = {
        "stars": "star_rating",
        "body_length": utf16_length("review_body"),
        "day": "unix_date(review_date)",
        "vine": FEATURE_EXPRESSIONS["vine"],
        "verified_purchase": FEATURE_EXPRESSIONS["verified_purchase"],
    }
    categorical_exprs = {
        name: FEATURE_EXPRESSIONS[name] for name in ("marketplace", "product_category")
    }
    reviews = read_table(spark, data_dir, "reviews").filter(IS_USABLE)
    probabilities = predict_held_out_probabilities(
        reviews,
        numeric_exprs,
        categorical_exprs,
        f"{FEATURE_EXPRESSIONS[LABEL]} = '{HELPFUL}'",
        HOLDOUT_CONDITION,
        "review_id",
    )
    return probabilities.distinct().selectExpr(
        "review_id",
        f"IF(is_positive, '{HELPFUL}', '{NOT_HELPFUL}') AS label",
        "chance AS p_helpful",
        f"IF(chance >= 0.5, '{HELPFUL}', '{NOT_HELPFUL}') AS prediction",
    )
