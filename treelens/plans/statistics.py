"""Count, mode, entropy and information gain queries over the stored reviews."""

from pyspark.sql import DataFrame, SparkSession

from treelens.functions.entropy import CRITERIA
from treelens.operators import counts, gain
from treelens.operators.features import (
    ATTRIBUTES,
    DOMAINS,
    FEATURES,
    LABEL,
    LABELS,
    MULTIWAY_FEATURES,
    FEATURE_EXPRESSIONS,
    IS_USABLE,
    feature_exprs,
)
from treelens.operators.frames import aggregate
from treelens.plans.inputs import read_features, read_multiway_features
from treelens.sources.tables import REVIEW_FIELDS, read_domains, read_table

MANY_VALUED_COLUMNS = (
    "customer_id",
    "product_id",
    "product_parent",
    "product_category",
    "review_headline",
)
TOP_VALUES = 10


def _feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.combination_counts(read_features(spark, data_dir), FEATURES)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored reviews and those that are valid for feature extraction."""
    return aggregate(
        read_table(spark, data_dir, "reviews"),
        [],
        "count(*) AS n_stored",
        f"count_if({IS_USABLE}) AS n",
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of reviews for each feature value."""
    frequencies = counts.value_counts(
        _feature_counts(spark, data_dir), FEATURES, weight="n"
    )
    return counts.with_attribute_totals(frequencies, "n").selectExpr(
        "*", "n / n_total AS share"
    )


def _contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.contingency_counts(
        _feature_counts(spark, data_dir), ATTRIBUTES, LABEL, weight="n"
    )


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by attribute value and label, including the total for each value."""
    return _contingency(spark, data_dir).selectExpr(
        "*", "sum(n) OVER (PARTITION BY attribute, value) AS n_value"
    )


def marginal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per attribute value, giving the branch sizes of each candidate root split."""
    return counts.marginal_counts(_contingency(spark, data_dir))


def attribute_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and observed attribute values to identify unused branches and values without a branch."""
    combinations = counts.combination_counts(
        read_multiway_features(spark, data_dir), MULTIWAY_FEATURES
    )
    observed_counts = counts.value_counts(combinations, MULTIWAY_FEATURES, weight="n")
    return counts.compare_domains(observed_counts, read_domains(spark, data_dir))


def most_common_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each feature per product, or `unknown` if the product has no usable reviews."""
    features = read_table(spark, data_dir, "reviews").selectExpr(
        "product_id", f"{IS_USABLE} AS usable", *feature_exprs(FEATURES)
    )
    frequencies = counts.declared_value_counts(
        features, DOMAINS, ["product_id"], weight="IF(usable, 1, 0)"
    )
    return counts.most_common_values(frequencies, ["product_id"])


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each high-cardinality column."""
    frequencies = counts.value_counts(
        read_table(spark, data_dir, "reviews"), MANY_VALUED_COLUMNS
    )
    return counts.top_values(frequencies, TOP_VALUES)


def entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy, in bits, of each of the five features."""
    return counts.column_profile(
        _feature_counts(spark, data_dir), FEATURES, weight="n"
    ).select("attribute", "entropy")


def column_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 15 raw columns: null count, distinct count, mode frequency and entropy."""
    return counts.column_profile(
        read_table(spark, data_dir, "reviews"), list(REVIEW_FIELDS)
    )


def entropy_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of star ratings and helpfulness labels for each customer."""
    features = read_features(
        spark,
        data_dir,
        "customer_id",
        f"{FEATURE_EXPRESSIONS['stars']} AS stars",
        f"{FEATURE_EXPRESSIONS[LABEL]} AS label",
    )
    return counts.entropy_by_group(features, ["stars", "label"], ["customer_id"])


def _entropy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    branch_totals = gain.branch_totals(
        _feature_counts(spark, data_dir), ATTRIBUTES, LABEL, weight="n", labels=LABELS
    )
    return gain.value_entropy_terms(branch_totals)


def value_entropy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute value's row count and its joint and conditional entropy terms."""
    return _entropy_terms(spark, data_dir).drop("n_total")


def join_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each value's entropy terms by its relative frequency to get its contribution to post-split entropy."""
    return _entropy_terms(spark, data_dir).selectExpr(
        "attribute",
        "value",
        "n",
        *(
            f"{criterion}_term * n / n_total AS {criterion}_part"
            for criterion in CRITERIA
        ),
    )


def _gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return gain.information_gain(
        _feature_counts(spark, data_dir), ATTRIBUTES, LABEL, weight="n", labels=LABELS
    )


def split_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label entropy after splitting on each attribute, under the joint and conditional criteria."""
    return _gains(spark, data_dir).select(
        "attribute", "joint_entropy", "conditional_entropy"
    )


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute information gain for the helpfulness label, with one row per attribute and criterion."""
    stack_args = ", ".join(
        f"'{criterion}', attribute, label_entropy, {criterion}_entropy, {criterion}_gain"
        for criterion in CRITERIA
    )
    return _gains(spark, data_dir).selectExpr(
        f"stack({len(CRITERIA)}, {stack_args}) AS (criterion, attribute, label_entropy, split_entropy, gain)"
    )
