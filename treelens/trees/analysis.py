"""Rule extraction, hold-out evaluation and pruning, computed from the node table alone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treelens.functions import paths
from treelens.functions.reviews import UNKNOWN
from treelens.functions.sql import literal, quoted
from treelens.operators.frames import aggregate, join_within_groups, create_local_df
from treelens.trees.scoring import replicate_per_key
from treelens.workspace import (
    with_broadcast_hint_if_fits,
    materialize,
    materialize_with_metrics,
    size_in_bytes_expr,
)

IS_LEAF = "split_attribute IS NULL"

# Number of held-out rows at a node that match its majority training label.
_CORRECT_AS_LEAF = "IF(n_rows > 0, coalesce(test_counts[majority], 0), 0)"


def label_share(label: str) -> str:
    """Return a SQL expression for the fraction of a node's training rows with `label`; null for an empty node."""
    return f"try_divide(coalesce(label_counts[{literal(label)}], 0), n_rows)"


def rules(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one human-readable rule per leaf, with its support and confidence."""
    return nodes.filter(IS_LEAF).selectExpr(
        *map(quoted, by),
        f"{paths.path_to_rule('path')} AS rule",
        "prediction",
        "n_rows",
        "try_divide(label_counts[prediction], n_rows) AS confidence",
    )


def summary(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize each tree's structure and hold-out metrics. `unknown` and missing branches count as errors."""
    n_test = "coalesce(sum(IF(depth = 0, n_test, 0)), 0)"
    n_correct = f"coalesce(sum(IF({IS_LEAF}, {_CORRECT_AS_LEAF}, 0)), 0)"
    return aggregate(
        nodes,
        by,
        "coalesce(sum(IF(depth = 0, n_rows, 0)), 0) AS n_train",
        "count(*) AS n_nodes",
        f"count_if({IS_LEAF}) AS n_leaves",
        "count_if(n_rows = 0) AS n_empty_leaves",
        "max(IF(depth = 0, split_attribute, NULL)) AS root_attribute",
        f"{n_test} AS n_test",
        f"{n_correct} AS n_correct",
        "coalesce(sum(IF(n_rows = 0, n_test, 0)), 0) AS n_unknown",
        f"try_divide({n_correct}, {n_test}) AS accuracy",
    )


def confusion(nodes: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the confusion matrix of held-out rows that reach a leaf, including pairs with a zero count.

    On the diagonal, `share_of_label` is the recall and `share_of_prediction` is the precision.
    """
    zero_counts = [
        (label, prediction, 0) for label in labels for prediction in (*labels, UNKNOWN)
    ]
    leaf_counts = nodes.filter(IS_LEAF).selectExpr(
        "explode(test_counts) AS (label, n)", "prediction"
    )
    padded_counts = leaf_counts.unionByName(
        create_local_df(
            nodes.sparkSession, zero_counts, "label STRING, prediction STRING, n BIGINT"
        )
    )
    return aggregate(padded_counts, ["label", "prediction"], "sum(n) AS n").selectExpr(
        "*",
        "try_divide(n, sum(n) OVER (PARTITION BY label)) AS share_of_label",
        "try_divide(n, sum(n) OVER (PARTITION BY prediction)) AS share_of_prediction",
    )


def with_fallback(nodes: DataFrame) -> DataFrame:
    """Add `used_path` and `fallback`: the node's path and majority label, or its parent's for an empty leaf."""
    used_path = f"IF(n_rows = 0 AND depth > 0, {paths.parent('path')}, path)"
    fallback = f"coalesce(max(IF(n_rows > 0, majority, NULL)) OVER (PARTITION BY {used_path}), '{UNKNOWN}')"
    return nodes.selectExpr("*", f"{used_path} AS used_path", f"{fallback} AS fallback")


def held_out_scores(nodes: DataFrame, positive_label: str) -> DataFrame:
    """Return (score, n_positive, n_negative) for held-out rows, grouped by their deepest node with training rows.

    The score is that node's fraction of `positive_label`. The count of rows that stop at a node is its
    own count minus those of its children, so no row has to be routed through the tree again.
    """
    signed_counts = nodes.filter("n_rows > 0 OR depth = 0").selectExpr(
        f"coalesce(test_counts[{literal(positive_label)}], 0) AS positives",
        "n_test",
        f"stack(2, path, 1, {label_share(positive_label)}, {paths.parent('path')}, -1, NULL) AS (stop, sign, share)",
    )
    terminal_counts = aggregate(
        signed_counts.filter("stop IS NOT NULL"),
        ["stop"],
        "coalesce(max(share), 0D) AS score",
        "sum(sign * positives) AS n_positive",
        "sum(sign * (n_test - positives)) AS n_negative",
    )
    return terminal_counts.filter("n_positive + n_negative > 0").drop("stop")


def _collapse_to_leaf_if(
    nodes: DataFrame, condition: str, columns: Sequence[str]
) -> DataFrame:
    leaf_values = {"split_attribute": "NULL", "prediction": "majority", "gain": "NULL"}
    override_exprs = {
        name: f"IF({condition}, {value}, {name}) AS {name}"
        for name, value in leaf_values.items()
    }
    return nodes.selectExpr(
        *(override_exprs.get(name, quoted(name)) for name in columns)
    )


def prune_by_thresholds(
    nodes: DataFrame, thresholds: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the trees that higher thresholds would have produced, keyed by a new `threshold` column.

    A threshold only determines where growth stops, so each result is a truncation of the given tree.
    """
    nodes = materialize(nodes)
    parents = nodes.filter(f"NOT {IS_LEAF}").selectExpr(
        *map(quoted, by), "path AS parent", "n_rows AS n_parent"
    )
    with_parent_counts = join_within_groups(
        nodes.selectExpr("*", f"{paths.parent('path')} AS parent"),
        parents,
        by,
        ["parent"],
        "left",
    )
    retained_nodes = replicate_per_key(
        with_parent_counts, "threshold", thresholds, "INT"
    ).filter("depth = 0 OR n_parent >= threshold")
    return _collapse_to_leaf_if(
        retained_nodes, "n_rows < threshold", ["threshold", *nodes.columns]
    )


def prune(nodes: DataFrame) -> DataFrame:
    """Apply reduced-error pruning to one tree (Quinlan, "Simplifying Decision Trees", 1987).

    Working bottom-up, a split becomes a leaf if that makes no more held-out errors than its pruned subtree.
    Adds `n_errors`, the pruned tree's error count among the held-out rows that reach the node.
    """
    nodes, tree_metrics = materialize_with_metrics(
        nodes, height="coalesce(max(depth), 0)"
    )
    splits, split_metrics = materialize_with_metrics(
        _evaluate_splits_for_pruning(nodes, tree_metrics["height"]),
        size=size_in_bytes_expr(["path"], "is_cut"),
    )
    pruned_paths = with_broadcast_hint_if_fits(
        splits.filter("is_cut").select("path"), split_metrics["size"]
    )
    ancestors = splits.selectExpr(
        "path AS parent", f"explode({paths.ancestor_paths('path')}) AS path"
    )
    pruned_parents = ancestors.join(pruned_paths, "path", "left_semi").select("parent")

    retained_nodes = nodes.selectExpr("*", f"{paths.parent('path')} AS parent").join(
        pruned_parents, "parent", "left_anti"
    )
    errors_expr = f"n_test - greatest({_CORRECT_AS_LEAF}, as_split) AS n_errors"
    evaluated_nodes = retained_nodes.join(splits, "path", "left").selectExpr(
        "*", errors_expr
    )
    return _collapse_to_leaf_if(evaluated_nodes, "is_cut", [*nodes.columns, "n_errors"])


def _evaluate_splits_for_pruning(nodes: DataFrame, height: int) -> DataFrame:
    """Return (path, as_split, is_cut) per split; `as_split` counts its pruned children's correct predictions.

    Leaves never change, so they are summed into their parents up front; splits are processed level by level.
    """
    correct_counts = nodes.selectExpr(
        f"IF({IS_LEAF}, {paths.parent('path')}, path) AS path",
        f"IF({IS_LEAF}, depth - 1, depth) AS depth",
        f"IF({IS_LEAF}, 0, {_CORRECT_AS_LEAF}) AS as_leaf",
        f"IF({IS_LEAF}, {_CORRECT_AS_LEAF}, 0) AS as_split",
    )
    splits = aggregate(
        correct_counts.filter("depth >= 0"),
        ["path", "depth"],
        "sum(as_leaf) AS as_leaf",
        "sum(as_split) AS as_split",
    )
    for depth in range(height - 1, 0, -1):
        parent_window = (
            f"PARTITION BY IF(depth = {depth}, {paths.parent('path')}, path)"
        )
        children_correct = f"sum(IF(depth = {depth}, greatest(as_leaf, as_split), 0)) OVER ({parent_window})"
        splits = splits.selectExpr(
            "path",
            "depth",
            "as_leaf",
            f"as_split + IF(depth = {depth - 1}, {children_correct}, 0) AS as_split",
        )
    return splits.selectExpr("path", "as_split", "as_leaf >= as_split AS is_cut")
