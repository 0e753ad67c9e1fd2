"""Node statistics and split selection, computed for any number of nodes at once.

The input is a table of cells: (by, path, steps, positions, label, n, n_test). A cell aggregates the
rows at node `path` that share the same label and attribute values. `steps` holds, in attribute order,
the path step those rows follow when split on each attribute. `positions` starts with 0, representing
the node itself, followed by the 1-based indexes of the attributes the node can still split on.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treelens.functions import paths
from treelens.functions.entropy import (
    CONDITIONAL,
    JOINT,
    TIE_TOLERANCE,
    entropy,
    n_log_n,
    snap_to_zero,
    split_entropy,
)
from treelens.functions.reviews import UNKNOWN
from treelens.functions.sql import array_of, as_text, array_literal, quoted
from treelens.operators.counts import mode_expr
from treelens.operators.frames import aggregate, require_columns, create_local_df
from treelens.trees.spec import TreeSpec

TREE_COLUMNS = ("path", "depth", "split_attribute", "prediction", "n_rows")

# Node table columns other than the group keys, path and depth, with their defaults for an empty leaf.
EMPTY_LEAF = {
    "split_attribute": "NULL",
    "prediction": f"'{UNKNOWN}'",
    "n_rows": "0L",
    "majority": f"'{UNKNOWN}'",
    "gain": "NULL",
    "label_counts": "map()",
    "n_test": "0L",
    "test_counts": "map()",
}

BEST_CANDIDATE = f"get(filter(candidates, one -> one.entropy <= array_min(candidates.entropy) + {TIE_TOLERANCE}), 0)"
_GAIN = snap_to_zero("label_entropy - best.entropy")


def unpack_node_or_empty_leaf(node_col: str) -> list[str]:
    """Return select expressions that flatten the `node_col` struct, using empty-leaf defaults if it is null."""
    return [
        f"IF({node_col} IS NULL, {default}, {node_col}.{name}) AS {name}"
        for name, default in EMPTY_LEAF.items()
    ]


def with_placeholder_row(counts: DataFrame) -> DataFrame:
    """Append a row with null values and zero counts so that empty input still produces a tree."""
    placeholder_df = create_local_df(
        counts.sparkSession, [(0, 0)], "n BIGINT, n_test BIGINT"
    )
    return counts.unionByName(placeholder_df, allowMissingColumns=True)


def train_test_count_exprs(counts: DataFrame, spec: TreeSpec) -> list[str]:
    """Select expressions for `n` and `n_test` that fail the job on a null or undeclared value in a training row."""

    def is_valid_expr(name: str) -> str:
        if spec.domains and name in spec.domains:
            return (
                f"array_contains({array_literal(spec.domains[name])}, {as_text(name)})"
            )
        return f"{quoted(name)} IS NOT NULL"

    valid_condition = " AND ".join(map(is_valid_expr, spec.columns))
    return [
        f"IF(n = 0 OR {valid_condition}, n, raise_error('A training row has a null or undeclared value')) AS n",
        (
            "coalesce(n_test, 0L) AS n_test"
            if "n_test" in counts.columns
            else "0L AS n_test"
        ),
    ]


def root_cell_exprs(steps_expr: str) -> list[str]:
    """Return select expressions for the path, steps and positions of a root cell."""
    return [
        "'' AS path",
        f"{steps_expr} AS steps",
        f"sequence(0, size({steps_expr})) AS positions",
    ]


def build_root_cells(
    counts: DataFrame, spec: TreeSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Convert the output of `combination_counts` into root cells."""
    require_columns(counts, [*by, *spec.columns])
    return counts.selectExpr(
        *map(quoted, by),
        *root_cell_exprs(array_of(map(paths.column_step, spec.attributes))),
        f"{as_text(spec.target)} AS label",
        *train_test_count_exprs(counts, spec),
    )


def count_branch_labels(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count labels per node and candidate branch: (by, path, position, step, label, n, n_test).

    Split candidates start at position 1. Position 0 holds the node's own label counts.
    """
    exploded_df = cells.selectExpr(
        "*", "explode_outer(IF(n > 0, positions, array(0))) AS position"
    )
    return aggregate(
        exploded_df.selectExpr("*", "get(steps, position - 1) AS step"),
        [*by, "path", "position", "step", "label"],
        "sum(n) AS n",
        "sum(n_test) AS n_test",
    )


def summarize_nodes(
    branch_counts: DataFrame, criterion: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per node, with label counts and `candidates` (split entropy and largest branch size)."""
    node_keys = [*by, "path"]
    named_counts = branch_counts.selectExpr(
        "*", f"IF(position = 0, label, {paths.step_attribute('step')}) AS name"
    )
    sum_exprs = ("sum(n) AS n", "sum(n_test) AS n_test")
    branch_stats = aggregate(
        named_counts,
        [*node_keys, "position", "name", "step"],
        *sum_exprs,
        f"sum({n_log_n('n')}) AS label_terms",
    )
    joint_expr, conditional_expr = (
        split_entropy(name, "n", "label_terms") for name in (JOINT, CONDITIONAL)
    )
    position_stats = aggregate(
        branch_stats,
        [*node_keys, "position", "name"],
        *sum_exprs,
        f"IF({criterion} = '{JOINT}', {joint_expr}, {conditional_expr}) AS entropy",
        "max(n) AS largest",
    )
    label_count_expr = "IF(position = 0, n, 0)"
    return aggregate(
        position_stats,
        node_keys,
        f"sum({label_count_expr}) AS n_rows",
        "sum(IF(position = 0, n_test, 0)) AS n_test",
        f"{mode_expr('name', label_count_expr)} AS majority",
        f"{entropy(label_count_expr)} AS label_entropy",
        f"{_label_count_map_expr('n')} AS label_counts",
        f"{_label_count_map_expr('n_test')} AS test_counts",
        "sort_array(collect_list(IF(position > 0, struct(position, name, entropy, largest), NULL))) AS candidates",
    )


def _label_count_map_expr(count_col: str) -> str:
    return f"map_from_entries(sort_array(collect_list(IF(position = 0 AND {count_col} > 0, struct(name, {count_col}), NULL))))"


def stop_reason(threshold: str) -> str:
    """Return an expression for the stopping criterion a summarized node meets, or null if it splits."""
    return f"""
        CASE WHEN n_rows < {threshold} THEN 'too_few_rows'
             WHEN size(candidates) = 0 THEN 'no_attributes'
             WHEN size(label_counts) <= 1 THEN 'pure' END"""


def select_best_splits(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the highest-gain attribute for each summarized node, ignoring the stopping criteria."""
    best_splits = summaries.selectExpr("*", f"{BEST_CANDIDATE} AS best")
    return best_splits.selectExpr(
        *map(quoted, by), "n_rows", "best.name AS attribute", f"{_GAIN} AS gain"
    )


def decide(
    summaries: DataFrame, threshold: str, select_exprs: Sequence[str]
) -> DataFrame:
    """Classify each summarized node as a leaf or a split.

    Returns `select_exprs`, which may reference the selected candidate `best`, and the node statistics.
    """
    best_splits = summaries.selectExpr(
        "*", f"IF({stop_reason(threshold)} IS NULL, {BEST_CANDIDATE}, NULL) AS best"
    )
    return best_splits.selectExpr(
        *select_exprs,
        "best.name AS split_attribute",
        "IF(best IS NULL, majority, NULL) AS prediction",
        "n_rows",
        "majority",
        f"{_GAIN} AS gain",
        "label_counts",
        "n_test",
        "test_counts",
    )
