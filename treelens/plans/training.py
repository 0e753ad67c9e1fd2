"""Queries that train trees on the stored reviews or run individual training steps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from treelens.functions.entropy import CONDITIONAL
from treelens.jobs.requests import train_requested_trees
from treelens.operators.counts import combination_counts
from treelens.operators.features import FEATURES, LABEL, feature_exprs
from treelens.plans.inputs import (
    IS_TRAINING,
    helpfulness_tree,
    multiway_counts,
    read_features,
    read_multiway_features,
)
from treelens.sources.results import TREE, save_table
from treelens.sources.tables import read_domains, read_table
from treelens.trees import analysis, training
from treelens.trees.cube import Cube
from treelens.trees.levels import expand_nodes
from treelens.trees.nodes import TREE_COLUMNS
from treelens.trees.spec import HELPFULNESS_TREE, MULTIWAY_TREE
from treelens.workspace import ScratchScope, new_scratch_path

DEEP_TREE = replace(MULTIWAY_TREE, threshold=100)


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the attribute with the highest joint gain for each product's reviews."""
    features = read_features(spark, data_dir, "product_id", "1L AS n")
    return Cube(HELPFULNESS_TREE).best_root_splits(features, ["product_id"])


def leaf_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf flag, stop reason and majority label for each of the 81 possible nodes."""
    return Cube(HELPFULNESS_TREE).possible_nodes(
        combination_counts(read_features(spark, data_dir), FEATURES)
    )


def expand_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's reviews into one child node per declared `stars` value, including empty nodes."""
    features = read_features(spark, data_dir, "product_id", *feature_exprs(["stars"]))
    return expand_nodes(
        features, ["product_id"], "stars", LABEL, read_domains(spark, data_dir)
    )


def id3_fit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit the helpfulness tree, save it as a node table and read it back."""
    output = output or new_scratch_path(spark, "output")
    return save_table(helpfulness_tree(spark, data_dir), output, TREE).select(
        *TREE_COLUMNS
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the helpfulness tree to readable decision rules with their support and confidence."""
    return analysis.rules(helpfulness_tree(spark, data_dir))


def id3_fit_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the helpfulness tree using standard information gain (the conditional entropy criterion)."""
    spec = replace(HELPFULNESS_TREE, criterion=CONDITIONAL)
    return training.fit(
        read_features(spark, data_dir).filter(IS_TRAINING), spec
    ).select(*TREE_COLUMNS)


def id3_fit_multiway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiway tree on eight attributes, with a branch for each value observed in the training set."""
    return training.fit(
        read_multiway_features(spark, data_dir).filter(IS_TRAINING), MULTIWAY_TREE
    ).select(*TREE_COLUMNS)


def id3_fit_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate helpfulness tree for each product category."""
    group_cols = ["product_category"]
    train_df = read_features(spark, data_dir, *feature_exprs(group_cols)).filter(
        IS_TRAINING
    )
    return training.fit(train_df, HELPFULNESS_TREE, group_cols).select(
        *group_cols, *TREE_COLUMNS
    )


def id3_fit_settings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one tree per valid request in `fit_settings`. Invalid requests are reported before training starts."""
    train_df = read_multiway_features(spark, data_dir).filter(IS_TRAINING)
    requests = read_table(spark, data_dir, "fit_settings")
    trees = train_requested_trees(
        train_df,
        requests,
        read_domains(spark, data_dir),
        output or new_scratch_path(spark, "output"),
    )
    return trees.select("setting_id", *TREE_COLUMNS)


def resume_tree_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a deep tree in two runs: the first checkpoints two levels and the second resumes from the checkpoint."""
    output = output or new_scratch_path(spark, "output")
    train_df = read_multiway_features(spark, data_dir).filter(IS_TRAINING)
    counts = save_table(
        combination_counts(train_df, DEEP_TREE.columns), output, "counts"
    )
    with ScratchScope():
        training.fit_with_checkpoints(
            counts, DEEP_TREE, f"{output}/progress", most_levels=2
        )
        final_tree = training.fit_with_checkpoints(
            counts, DEEP_TREE, f"{output}/progress"
        )
        return save_table(final_tree, output, TREE).select(*TREE_COLUMNS)


def prune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the eight-attribute tree and prune splits that do not reduce holdout error."""
    tree = training.fit_counts(multiway_counts(spark, data_dir), MULTIWAY_TREE)
    return analysis.prune(tree).select(*TREE_COLUMNS, "n_test", "n_errors")
