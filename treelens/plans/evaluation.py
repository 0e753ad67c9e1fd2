"""Queries that evaluate trained trees on unseen reviews."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from treelens.functions.reviews import HELPFUL
from treelens.jobs.helpfulness import HOLDOUT_CONDITION, save_run
from treelens.operators import metrics
from treelens.operators.counts import combination_counts, roll_up
from treelens.operators.features import (
    ATTRIBUTES,
    DOMAINS,
    FEATURES,
    LABEL,
    LABELS,
    MULTIWAY_ATTRIBUTES,
    IS_USABLE,
    feature_exprs,
)
from treelens.operators.ordering import top_per_group
from treelens.plans.inputs import (
    helpfulness_tree,
    multiway_counts,
    split_and_materialize,
    read_features,
    read_multiway_features,
)
from treelens.sources.results import publishing
from treelens.sources.tables import read_table
from treelens.trees import analysis, experiments
from treelens.trees.estimator import ID3Classifier
from treelens.trees.scoring import PREDICTION, route_rows, score
from treelens.trees.spec import HELPFULNESS_TREE, MULTIWAY_TREE
from treelens.trees.training import fit, fit_counts, create_level_grower
from treelens.workspace import materialize, new_scratch_path, store

PRODUCT_TREE = replace(HELPFULNESS_TREE, threshold=20)
SWEPT_THRESHOLDS = (20, 100, 500, 2500, 12500)
REVIEWS_PER_PRODUCT = 3

_TRIAL_COLUMNS = (
    "n_train",
    "n_nodes",
    "root_attribute",
    "n_test",
    "n_correct",
    "accuracy",
)


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored review with a `pyspark.ml` model; predict null if a split needs a missing star rating."""
    reviews = read_table(spark, data_dir, "reviews")
    features_df = split_and_materialize(
        reviews.selectExpr(
            "review_id", f"{IS_USABLE} AS usable", *feature_exprs(FEATURES)
        )
    )
    classifier = ID3Classifier(
        inputCols=ATTRIBUTES, labelCol=LABEL, domains=DOMAINS, handleInvalid="keep"
    )
    return (
        classifier.fit(features_df.filter("usable AND NOT is_test"))
        .transform(features_df)
        .select("review_id", "prediction")
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, leaf path and prediction for each holdout review."""
    features_df = split_and_materialize(read_features(spark, data_dir))
    scored = score(
        features_df.filter("is_test"),
        fit(features_df.filter("NOT is_test"), HELPFULNESS_TREE),
        ATTRIBUTES,
    )
    return scored.selectExpr(
        "review_id", f"{LABEL} AS label", "node_path AS leaf_path", "prediction"
    )


def write_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the helpfulness tree with its structure and holdout metrics, then read back and return the metrics."""
    with publishing(spark, output or new_scratch_path(spark, "output")) as version:
        return save_run(helpfulness_tree(spark, data_dir), version).metrics


def holdout_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split, train, evaluate and save in one pass over the stored reviews."""
    return write_results(spark, data_dir, output).select(
        "n_train", "n_test", "n_correct", "n_unknown", "accuracy"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the helpfulness tree's train and test accuracy; a large gap indicates overfitting."""
    counts = materialize(
        combination_counts(read_features(spark, data_dir), FEATURES, HOLDOUT_CONDITION)
    )
    scored = score(counts, fit_counts(counts, HELPFULNESS_TREE), ATTRIBUTES)
    split_counts = scored.selectExpr(
        LABEL, "prediction", "stack(2, 'train', n, 'test', n_test) AS (split, n)"
    )
    return metrics.accuracy(split_counts.filter("n > 0"), LABEL, ["split"], weight="n")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout confusion matrix, with recall and precision."""
    return analysis.confusion(helpfulness_tree(spark, data_dir), LABELS)


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tree's accuracy with the majority-class baseline, by category and year."""
    segments = {"product_category": "category", "review_year": "year"}
    features_df = read_features(spark, data_dir, *feature_exprs(segments))
    counts = materialize(
        combination_counts(features_df, [*segments, *FEATURES], HOLDOUT_CONDITION)
    )
    tree = materialize(fit_counts(roll_up(counts, FEATURES), HELPFULNESS_TREE))
    baseline = tree.filter("depth = 0").first()["majority"]
    return metrics.accuracy_by_segment(
        score(counts, tree, ATTRIBUTES), LABEL, segments, baseline, weight="n_test"
    )


def rank_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reviews per product, ranked by the fraction of helpful training rows in their leaf."""
    score_expr = f"{analysis.label_share(HELPFUL)} AS score"
    features_df = split_and_materialize(read_features(spark, data_dir, "product_id"))
    tree = fit(features_df.filter("NOT is_test"), HELPFULNESS_TREE).selectExpr(
        "path", "split_attribute", score_expr
    )
    candidates = (
        route_rows(features_df, tree, ATTRIBUTES)
        .select("product_id", "review_id", "node.score")
        .distinct()
    )
    top_reviews = top_per_group(
        candidates,
        ["product_id"],
        "score DESC NULLS LAST, review_id",
        REVIEWS_PER_PRODUCT,
    )
    return top_reviews.select("product_id", "position", "review_id", "score")


def unknown_leaf_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout reviews with the multiway tree; empty leaves and missing branches fall back to an ancestor."""
    features_df = split_and_materialize(read_multiway_features(spark, data_dir))
    nodes = analysis.with_fallback(
        fit(features_df.filter("NOT is_test"), MULTIWAY_TREE)
    )
    tree = materialize(
        nodes.select("path", "split_attribute", "prediction", "used_path", "fallback")
    )
    return route_rows(
        features_df.filter("is_test"), tree, MULTIWAY_ATTRIBUTES
    ).selectExpr(
        "review_id",
        f"{LABEL} AS label",
        f"{PREDICTION} AS plain_prediction",
        "node.used_path",
        "node.fallback AS prediction",
    )


def leaf_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multiway tree's holdout ROC curve and AUC, using each node's helpful fraction as the score."""
    tree = create_level_grower(
        multiway_counts(spark, data_dir), MULTIWAY_TREE
    ).reached_nodes()
    curve = metrics.roc_curve(analysis.held_out_scores(tree, HELPFUL))
    return curve.withColumnsRenamed(
        {"n_positive": "n_helpful", "n_negative": "n_not_helpful"}
    )


def attribute_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each attribute's importance in the multiway tree and the accuracy of a tree trained without it."""
    return experiments.feature_importance(
        multiway_counts(spark, data_dir), MULTIWAY_TREE
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multiway tree's size and holdout accuracy for five thresholds under both split criteria."""
    trials = experiments.sweep_hyperparameters(
        multiway_counts(spark, data_dir), MULTIWAY_TREE, SWEPT_THRESHOLDS
    )
    return trials.drop("n_train", "root_attribute", "n_unknown")


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the helpfulness tree's accuracy and structure per fold."""
    fold_metrics = experiments.cross_validate(
        read_features(spark, data_dir), HELPFULNESS_TREE, "review_id"
    )
    return fold_metrics.select("fold", *_TRIAL_COLUMNS)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year with a tree trained on all earlier years."""
    yearly_metrics = experiments.backtest(
        read_features(spark, data_dir, "review_date"), HELPFULNESS_TREE, "review_date"
    )
    return yearly_metrics.selectExpr("year AS review_year", *_TRIAL_COLUMNS)


def per_product_tree_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a small tree per product, and compare it with a single tree shared by all products."""
    group_cols = ["product_id"]
    counts = store(
        combination_counts(
            read_features(spark, data_dir, *group_cols),
            [*group_cols, *FEATURES],
            HOLDOUT_CONDITION,
        )
    )
    shared_tree = fit_counts(roll_up(counts, FEATURES), HELPFULNESS_TREE)
    shared_metrics = metrics.accuracy(
        score(counts, shared_tree, ATTRIBUTES), LABEL, group_cols, weight="n_test"
    )
    product_metrics = analysis.summary(
        fit_counts(counts, PRODUCT_TREE, group_cols), group_cols
    )
    return product_metrics.select(
        *group_cols, "n_train", "n_nodes", "n_test", "n_correct", "accuracy"
    ).join(
        shared_metrics.selectExpr(*group_cols, "n_correct AS n_correct_shared"),
        group_cols,
    )
