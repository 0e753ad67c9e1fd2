"""Categorical feature extraction for reviews, and related row filters."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from treelens.functions.reviews import (
    HELPFUL,
    NOT_HELPFUL,
    bin_review_length,
    bin_star_rating,
    parse_flag,
    label_helpful,
    fill_missing,
)
from treelens.functions.sql import as_text, literal, array_literal
from treelens.operators.frames import require_columns
from treelens.reporting import report_problem

LABEL = "helpful_vote"
LABELS = (HELPFUL, NOT_HELPFUL)

# SQL expressions that derive each attribute from the raw review columns.
FEATURE_EXPRESSIONS = {
    "star_rating": bin_star_rating("star_rating"),
    "stars": "CAST(star_rating AS STRING)",
    "review_length": bin_review_length("review_body"),
    "vine": parse_flag("vine"),
    "verified_purchase": parse_flag("verified_purchase"),
    LABEL: label_helpful("helpful_votes"),
    "marketplace": fill_missing("marketplace"),
    "product_category": fill_missing("product_category"),
    "review_year": fill_missing("lpad(CAST(year(review_date) AS STRING), 4, '0')"),
    "review_month": fill_missing(
        f"element_at({array_literal(f'{month:02d}' for month in range(1, 13))}, month(review_date))"
    ),
}

# Binary features and their values, in branch order.
DOMAINS = {
    "star_rating": ("low", "high"),
    "review_length": ("short", "long"),
    "vine": ("true", "false"),
    "verified_purchase": ("true", "false"),
    LABEL: LABELS,
}

FEATURES = tuple(DOMAINS)
MULTIWAY_FEATURES = tuple(FEATURE_EXPRESSIONS)

# Predictors of helpfulness, in tie-breaking order.
ATTRIBUTES = tuple(name for name in FEATURES if name != LABEL)
MULTIWAY_ATTRIBUTES = tuple(
    name for name in MULTIWAY_FEATURES if name not in ("star_rating", LABEL)
)

SOURCE_COLUMNS = (
    "star_rating",
    "helpful_votes",
    "vine",
    "verified_purchase",
    "review_body",
)
IS_USABLE = "(star_rating IS NOT NULL AND helpful_votes IS NOT NULL)"


def report_unusable(reviews: DataFrame, strict: bool = False) -> int:
    """Count and report the reviews excluded from feature extraction. Only two integer columns are read."""
    n_unusable = reviews.filter(f"NOT {IS_USABLE}").count()
    report_problem(
        n_unusable, "reviews have no stars or no vote count and get no features", strict
    )
    return n_unusable


def feature_exprs(names: Iterable[str]) -> list[str]:
    """Return select expressions for the named attributes. Flags are booleans; all others are strings."""
    return [f"{FEATURE_EXPRESSIONS[name]} AS {name}" for name in names]


def review_features(
    reviews: DataFrame, keep: Iterable[str] = ("review_id",)
) -> DataFrame:
    """Select the `keep` expressions, then the four binary attributes and the label, for each usable review."""
    return reviews.filter(IS_USABLE).selectExpr(*keep, *feature_exprs(FEATURES))


def multiway_features(
    reviews: DataFrame, keep: Iterable[str] = ("review_id",)
) -> DataFrame:
    """Select the `keep` expressions, then all ten attributes as strings, for each usable review."""
    columns = [
        f"CAST({expr} AS STRING) AS {name}"
        for name, expr in FEATURE_EXPRESSIONS.items()
    ]
    return reviews.filter(IS_USABLE).selectExpr(*keep, *columns)


def filter_branch(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Keep the rows whose attributes, cast to strings, match all the given values."""
    require_columns(df, conditions)
    predicates = [
        f"{as_text(name)} = {literal(value)}" for name, value in conditions.items()
    ]
    return df.filter(" AND ".join(predicates) or "true")


def drop_null_records(
    df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Drop rows where all of `columns` are null; partially populated rows are kept."""
    require_columns(df, columns)
    return df.dropna(how="all", subset=list(columns))
