"""Queries over saved or predefined trees and logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from treelens.functions.reviews import HELPFUL, label_helpful
from treelens.jobs.scoring import score_reviews
from treelens.operators import metrics
from treelens.operators.counts import combination_counts
from treelens.operators.features import ATTRIBUTES, FEATURES, LABEL, MULTIWAY_FEATURES
from treelens.operators.frames import aggregate
from treelens.operators.versions import latest
from treelens.plans.inputs import read_features, read_multiway_features
from treelens.sources.tables import read_models, read_table
from treelens.trees import catalogue
from treelens.trees.ready_made import PREDEFINED_LEAVES
from treelens.trees.scoring import score, tree_from_leaves
from treelens.workspace import new_scratch_path


def score_with_saved_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all stored reviews with the latest saved tree, write the predictions and read them back."""
    tree = catalogue.get_latest_model(read_models(spark, data_dir))
    return score_reviews(
        read_table(spark, data_dir, "reviews"),
        tree,
        output or new_scratch_path(spark, "output"),
    )


def fixed_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the predefined tree on the stored reviews."""
    counts = combination_counts(read_features(spark, data_dir), FEATURES)
    return metrics.accuracy(
        score(counts, tree_from_leaves(spark, PREDEFINED_LEAVES), ATTRIBUTES),
        LABEL,
        weight="n",
    )


def _load_counts_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    counts = combination_counts(
        read_multiway_features(spark, data_dir), MULTIWAY_FEATURES
    )
    return counts, read_models(spark, data_dir)


def saved_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved trees by their accuracy on the stored reviews."""
    return catalogue.build_leaderboard(
        *_load_counts_and_models(spark, data_dir), MULTIWAY_FEATURES, LABEL
    )


def saved_tree_node_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that reach each node of each saved tree, to identify unused and missing branches."""
    node_counts = catalogue.count_rows_per_node(
        *_load_counts_and_models(spark, data_dir), MULTIWAY_FEATURES, LABEL, HELPFUL
    )
    return node_counts.withColumnsRenamed(
        {"path": "node_path", "n_positive": "n_helpful"}
    )


def saved_tree_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of saved trees, count how often they agree and how often each is correct when they disagree."""
    return catalogue.pairwise_agreement(
        *_load_counts_and_models(spark, data_dir), MULTIWAY_FEATURES, LABEL
    )


def _load_predictions_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest prediction per run and review, and one label per review.

    Retried predictions and repeated reviews are deduplicated before the join.
    """
    latest_predictions = latest(
        read_table(spark, data_dir, "prediction_log"),
        ["run_id", "review_id"],
        ["scored_at", "prediction_id"],
    )
    valid_reviews = read_table(spark, data_dir, "reviews").filter(
        "review_id IS NOT NULL AND helpful_votes IS NOT NULL"
    )
    labels = aggregate(
        valid_reviews, ["review_id"], f"{label_helpful('max(helpful_votes)')} AS label"
    )
    return latest_predictions.select("run_id", "review_id", "prediction"), labels


def pair_label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to their ground-truth labels on `review_id`."""
    labeled_predictions = metrics.join_labels(
        *_load_predictions_and_labels(spark, data_dir), "review_id"
    )
    return labeled_predictions.select(
        "run_id", "review_id", "label", "prediction", "is_correct"
    )


def logged_run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and coverage of each logged scoring run."""
    return metrics.label_coverage(
        *_load_predictions_and_labels(spark, data_dir), "review_id", ["run_id"]
    )
