"""Helpfulness pipeline: profile the reviews, train and evaluate a tree, and save it with its accuracy."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from treelens.functions.draws import is_held_out
from treelens.functions.entropy import JOINT, array_entropy, snap_to_zero, table_entropy
from treelens.functions.sql import array_of, literal
from treelens.jobs.ingest import load_files
from treelens.operators.counts import combination_counts, array_mode_expr
from treelens.operators.features import DOMAINS, FEATURES, LABEL
from treelens.operators.frames import aggregate
from treelens.sources.results import METRICS, TREE, Version, publishing
from treelens.trees.analysis import summary
from treelens.trees.spec import HELPFULNESS_TREE, TreeSpec
from treelens.trees.training import fit_counts
from treelens.workspace import materialize

logger = logging.getLogger(__name__)

HOLDOUT_CONDITION = is_held_out("review_id")
PROFILE_TABLE = "profile"


class SavedRun(NamedTuple):
    """A node table and its one-row summary, as read back from the output folder."""

    tree: DataFrame
    metrics: DataFrame


def profile(features: DataFrame, weight: str = "1") -> DataFrame:
    """Compute summary statistics for feature rows in a single aggregation. `length_gain` is the joint gain."""

    def value_counts_expr(feature: str, row_filter: str = "true") -> str:
        conditions = (
            f"{row_filter} AND {feature} = {literal(value)}"
            for value in sorted(DOMAINS[feature])
        )
        return array_of(
            (
                f"coalesce(sum(IF({condition}, {weight}, 0)), 0)"
                for condition in conditions
            ),
            "BIGINT",
        )

    by_length = (
        value_counts_expr(LABEL, f"review_length = {literal(length)}")
        for length in DOMAINS["review_length"]
    )
    counts = aggregate(
        features,
        [],
        f"coalesce(sum({weight}), 0) AS n_rows",
        f"{value_counts_expr('review_length')} AS lengths",
        f"{value_counts_expr('star_rating')} AS ratings",
        f"{value_counts_expr(LABEL)} AS labels",
        f"array({', '.join(by_length)}) AS labels_by_length",
    )
    label_entropy = array_entropy("labels")
    gain = snap_to_zero(f"{label_entropy} - {table_entropy(JOINT, 'labels_by_length')}")
    return counts.selectExpr(
        "n_rows",
        f"{array_entropy('lengths')} AS length_entropy",
        f"{label_entropy} AS label_entropy",
        f"{gain} AS length_gain",
        f"{array_mode_expr(sorted(DOMAINS['star_rating']), 'ratings')} AS top_star_rating",
    )


def _save_profile(stats: DataFrame, version: Version) -> DataFrame:
    saved = version.save(stats, PROFILE_TABLE)
    if logger.isEnabledFor(logging.INFO):
        logger.info("Review profile: %s", saved.first().asDict())
    return saved


def save_run(nodes: DataFrame, version: Version) -> SavedRun:
    """Save a tree and its holdout accuracy to `version` as the `tree` and `metrics` tables."""
    tree = version.save(nodes, TREE)
    return SavedRun(tree, version.save(summary(tree), METRICS))


def profile_files(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Load the review files in `folder` and publish their `profile` together with their features."""
    with publishing(spark, output) as version:
        return _save_profile(
            profile(load_files(spark, folder, version, "features", strict).accepted),
            version,
        )


def train_from_files(
    spark: SparkSession,
    folder: str,
    output: str,
    spec: TreeSpec = HELPFULNESS_TREE,
    strict: bool = False,
) -> SavedRun:
    """Run the full pipeline and atomically publish the features, quarantine, profile, tree and metrics.

    The raw text and the features are each scanned once; everything else is derived from the feature counts.
    """
    unknown = [name for name in spec.columns if name not in FEATURES]
    if unknown:
        raise ValueError(
            f"Unknown attributes {unknown}; review files give {list(FEATURES)}"
        )
    with publishing(spark, output) as version:
        features = load_files(spark, folder, version, "features", strict).accepted
        counts = materialize(combination_counts(features, FEATURES, HOLDOUT_CONDITION))
        _save_profile(profile(counts, weight="n + n_test"), version)
        return save_run(fit_counts(counts, spec), version)
