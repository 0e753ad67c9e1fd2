"""Score rows by routing them through a decision tree.

The top levels are compiled into one CASE expression, which fully covers a small tree. Each deeper level
takes one join, broadcast if its measured size allows, to avoid shuffling the rows. Also supports streaming.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, get, lit
from pyspark.sql.types import ArrayType, DataType

from treelens.functions import paths
from treelens.functions.sql import array_of, as_text, literal, array_literal, quoted
from treelens.operators.frames import (
    aggregate,
    join_within_groups,
    require_columns,
    check_reserved_names,
    row_hash,
    create_local_df,
)
from treelens.workspace import (
    fits_broadcast,
    with_broadcast_hint_if_fits,
    size_in_bytes_expr,
)

INLINE_NODES = 64

# Expressions over the `node` column added by `route_rows`.
AT_LEAF = "(node IS NOT NULL AND node.split_attribute IS NULL)"
PREDICTION = f"IF({AT_LEAF}, node.prediction, NULL)"
STATUS = f"IF({AT_LEAF}, 'scored', 'no_branch')"

# Join keys that identify a branch, mapped to the expressions that compute them for a row at `node`.
_BRANCH_KEYS = {
    "from_path": "node.path",
    "by_index": "node.split_index",
    "with_value": "get(row_values, node.split_index)",
}


def route_rows(
    rows: DataFrame, nodes: DataFrame, attributes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `node`, the deepest node each row reaches, as a struct of the node table's columns.

    A row stops at an internal node that has no child for its value or splits on a column not in
    `attributes`. `node` is null if the tree has no root. With `by`, each row uses the tree with matching keys.
    A tree with more than `INLINE_NODES` nodes is read once per level, so store or materialize it first.
    """
    require_columns(rows, [*by, *attributes])
    check_reserved_names(
        rows.columns, ["node", "next_node", "row_values", *_BRANCH_KEYS]
    )
    branches = _build_branch_table(nodes, attributes, by)
    top_nodes, first_join_level = [], 0
    if not by:
        top_nodes_df = branches.orderBy("level").limit(INLINE_NODES + 1)
        top_nodes = top_nodes_df.selectExpr(
            "level", "branch.*", "child.path", "to_json(child) AS encoded"
        ).collect()
        first_join_level = (
            max(node["level"] for node in top_nodes)
            if len(top_nodes) > INLINE_NODES
            else None
        )
    inlined_nodes = [node for node in top_nodes if node["level"] != first_join_level]
    routed_df = rows.withColumn(
        "node",
        _inline_top_nodes(inlined_nodes, branches.schema["child"].dataType, attributes),
    )
    if first_join_level is None:
        return routed_df

    routed_df = routed_df.withColumn(
        "row_values", F.expr(array_of(map(as_text, attributes)))
    )
    next_level_exprs = [
        *(quoted(name) for name in routed_df.columns if name != "node"),
        "coalesce(next_node, node) AS node",
    ]
    level_sizes = aggregate(
        branches.filter(f"level >= {first_join_level}"),
        ["level"],
        size_in_bytes_expr([*by, "branch", "child"]),
    )
    for level, size_bytes in sorted(level_sizes.collect()):
        join_keys = _BRANCH_KEYS if level else {}
        level_branches = branches.filter(f"level = {level}").selectExpr(
            *map(quoted, by),
            *(f"branch.{name}" for name in join_keys),
            "child AS next_node",
        )
        if join_keys and not fits_broadcast(rows.sparkSession, size_bytes):
            # Rows at a leaf never match. Salt their join key, since a single key per leaf would skew the shuffle.
            join_keys = {
                **join_keys,
                "with_value": f"IF(node.split_index >= 0, {join_keys['with_value']}, hex({row_hash(rows)}))",
            }
        keyed_df = routed_df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in join_keys.items())
        )
        routed_df = join_within_groups(
            keyed_df,
            with_broadcast_hint_if_fits(level_branches, size_bytes),
            by,
            list(join_keys),
            "left",
        ).selectExpr(*next_level_exprs)
    return routed_df.drop("row_values")


def _build_branch_table(
    nodes: DataFrame, attributes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return (by, level, branch, child), keying each node by its parent path, branch attribute and value.

    Parsing the paths here avoids building a path string for every input row. Nodes with malformed or
    non-canonical paths are unreachable and are filtered out.
    """

    def attribute_index_expr(name_expr: str) -> str:
        return (
            f"CAST(array_position({array_literal(attributes)}, {name_expr}) AS INT) - 1"
        )

    attribute_expr = paths.step_attribute("'/' || substring_index(path, '/', -1)")
    value_expr = paths.unescape("substring_index(path, '=', -1)")
    node_fields = ", ".join(quoted(name) for name in nodes.columns if name not in by)
    branch_fields = zip(
        (paths.parent("path"), attribute_index_expr(attribute_expr), value_expr),
        _BRANCH_KEYS,
        strict=True,
    )
    canonical_path_expr = (
        f"concat({paths.parent('path')}, {paths.step(attribute_expr, value_expr)})"
    )
    return nodes.filter(f"path = '' OR path = {canonical_path_expr}").selectExpr(
        *map(quoted, by),
        f"{paths.depth('path')} AS level",
        f"struct({', '.join(f'{expr} AS {name}' for expr, name in branch_fields)}) AS branch",
        f"struct({node_fields}, {attribute_index_expr('split_attribute')} AS split_index) AS child",
    )


def _inline_top_nodes(
    top_nodes: list[Row], node_type: DataType, attributes: Sequence[str]
) -> Column:
    """Build a column that selects the deepest node a row reaches among the collected `top_nodes`."""
    top_nodes = sorted(top_nodes, key=lambda node: node["path"])
    children = defaultdict(list)
    for node_index, node in enumerate(top_nodes):
        children[node["from_path"], node["by_index"]].append(
            (node["with_value"], node_index)
        )

    def build_case_expr(node_index: int) -> str:
        split_index = json.loads(top_nodes[node_index]["encoded"]).get(
            "split_index", -1
        )
        branches = (
            children[top_nodes[node_index]["path"], split_index]
            if split_index >= 0
            else []
        )
        when_clauses = " ".join(
            f"WHEN {literal(value)} THEN {build_case_expr(child_index)}"
            for value, child_index in branches
        )
        return (
            f"CASE {as_text(attributes[split_index])} {when_clauses} ELSE {node_index} END"
            if when_clauses
            else str(node_index)
        )

    node_array = from_json(
        lit(f"[{', '.join(node['encoded'] for node in top_nodes)}]"),
        ArrayType(node_type),
    )
    return get(
        node_array,
        F.expr(
            build_case_expr(0) if top_nodes and top_nodes[0]["path"] == "" else "-1"
        ),
    )


def score(
    rows: DataFrame, nodes: DataFrame, attributes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add node_path, status (`scored` or `no_branch`) and prediction, which is null if no branch matches."""
    check_reserved_names(rows.columns, ["node_path", "status", "prediction"])
    routed_df = route_rows(
        rows,
        nodes.select(*map(quoted, by), "path", "split_attribute", "prediction"),
        attributes,
        by,
    )
    return routed_df.selectExpr(
        *map(quoted, rows.columns),
        "node.path AS node_path",
        f"{STATUS} AS status",
        f"{PREDICTION} AS prediction",
    )


def replicate_per_key(
    rows: DataFrame, name: str, keys: Sequence[int] | Sequence[str], key_type: str
) -> DataFrame:
    """Replicate each row once per key, stored in the new column `name`, so each key's tree receives all rows."""
    return rows.selectExpr(
        "*", f"explode({array_literal(keys, key_type)}) AS {quoted(name)}"
    )


def tree_from_leaves(spark: SparkSession, leaves: Mapping[str, str]) -> DataFrame:
    """Build a (path, split_attribute, prediction) node table from a mapping of leaf paths to labels."""
    nodes = {path: (None, label) for path, label in leaves.items()}
    for path in leaves:
        while path:
            path, _, step = path.rpartition("/")
            internal_node = (paths.unescape_constant(step.partition("=")[0]), None)
            if nodes.setdefault(path, internal_node) != internal_node:
                raise ValueError(f"The leaves disagree about the node {path!r}")
    rows = [(path, *node) for path, node in nodes.items()]
    return create_local_df(
        spark, rows, "path STRING, split_attribute STRING, prediction STRING"
    )
