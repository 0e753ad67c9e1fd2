"""Train trees over a few low-cardinality attributes with declared domains in a single query plan.

Such a tree has so few possible nodes (81 for four binary attributes) that all of them are evaluated at
once and those reachable from the root are kept. With values and labels known in advance, a node's whole
contingency table fits in one row of sums. Training millions of trees takes a single shuffle.

Each possible node has a mixed-radix number with one digit per attribute: 0 if the attribute is not on
the node's path, and otherwise the 1-based position of its value in the declared domain.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, product
from operator import mul

from pyspark.sql import DataFrame

from treelens.functions import paths
from treelens.functions.entropy import array_entropy, table_entropy
from treelens.functions.sql import array_of, as_text, literal, array_literal, quoted
from treelens.operators.counts import array_mode_expr
from treelens.operators.frames import (
    aggregate,
    require_columns,
    create_local_df,
    repartition_by_group,
)
from treelens.trees.nodes import (
    EMPTY_LEAF,
    select_best_splits,
    decide,
    unpack_node_or_empty_leaf,
    train_test_count_exprs,
    stop_reason,
)
from treelens.trees.spec import TreeSpec

MAX_POSSIBLE_NODES = 256
MAX_SUMS_PER_NODE = 48

_NODE_LOCATION_TYPE = "STRUCT<number: INT, path: STRING, depth: INT>"


def fits_cube(spec: TreeSpec) -> bool:
    """Return whether the declared domains are small enough for all of a tree's possible nodes to fit in one row."""
    if (
        not spec.attributes
        or spec.domains is None
        or not all(spec.domains.get(name) for name in spec.columns)
    ):
        return False
    cardinalities = [len(spec.domains[name]) for name in spec.attributes]
    sums_per_node = sum(cardinalities) * len(spec.domains[spec.target])
    return (
        math.prod(cardinality + 1 for cardinality in cardinalities)
        <= MAX_POSSIBLE_NODES
        and sums_per_node <= MAX_SUMS_PER_NODE
    )


class Cube:
    """Evaluates all possible nodes for a tree spec. Each public method takes `combination_counts`."""

    def __init__(self, spec: TreeSpec):
        if not fits_cube(spec):
            raise ValueError(
                "A cube takes a few attributes and a target, all with few declared values"
            )
        self._spec = spec
        self._labels = sorted(spec.domains[spec.target])
        self._values = [spec.domains[name] for name in spec.attributes]
        self._units = list(
            accumulate(
                (len(values) + 1 for values in self._values[:-1]), mul, initial=1
            )
        )
        self._every_subset = 2 ** len(spec.attributes) - 1

    def best_root_splits(self, counts: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return (by, n_rows, attribute, gain) for each group's highest-gain attribute, regardless of group size."""
        return select_best_splits(
            self._summaries(self._coded(counts, by), by, last_subset="0"), by
        )

    def possible_nodes(self, counts: DataFrame) -> DataFrame:
        """Return (path, n_rows, majority, stop_reason, is_leaf) per possible node, with paths in attribute order."""
        encoded = self._coded(counts, ())
        zero_counts = [
            (list(digits), 0, 0, 0)
            for digits in product(*(range(1, len(v) + 1) for v in self._values))
        ]
        padded_counts = encoded.union(
            create_local_df(counts.sparkSession, zero_counts, encoded.schema.toDDL())
        )
        step_exprs = [
            f"{array_literal(['', *self._steps(index)])}[number DIV {stride} % {len(self._values[index]) + 1}]"
            for index, stride in enumerate(self._units)
        ]
        reason_expr = stop_reason(self._spec.rule.threshold)
        return self._summaries(padded_counts, (), str(self._every_subset)).selectExpr(
            f"concat({', '.join(step_exprs)}) AS path",
            "n_rows",
            "majority",
            f"{reason_expr} AS stop_reason",
            f"{reason_expr} IS NOT NULL AS is_leaf",
        )

    def grow(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Train one tree per `by` group and return the node table."""
        group_cols = list(map(quoted, by))
        encoded = self._coded(counts, by)
        last_subset = str(self._every_subset)
        if by:
            # With many groups, most trees are too small to split, so only their root needs to be evaluated.
            tree_rows_expr = (
                f"sum(n) OVER (PARTITION BY {', '.join(group_cols)}) AS tree_rows"
            )
            encoded = repartition_by_group(encoded, by).selectExpr("*", tree_rows_expr)
            last_subset = f"IF(tree_rows < {self._spec.threshold}, 0, {last_subset})"
        split_decisions = decide(
            self._summaries(encoded, by, last_subset),
            self._spec.rule.threshold,
            [*group_cols, "number"],
        )
        node_map_expr = f"map_from_entries(collect_list(struct(number, struct({', '.join(EMPTY_LEAF)})))) AS possible"
        reachable_expr = f"transform({self._real_places()}, at -> struct(at.path, at.depth, possible[at.number]))"
        nodes = aggregate(split_decisions, by, node_map_expr).selectExpr(
            *group_cols, f"inline({reachable_expr}) AS (path, depth, node)"
        )
        return nodes.selectExpr(
            *group_cols, "path", "depth", *unpack_node_or_empty_leaf("node")
        )

    def _steps(self, index: int) -> list[str]:
        return [
            paths.constant_step(self._spec.attributes[index], value)
            for value in self._values[index]
        ]

    def _coded(self, counts: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return (by, digits, label, n, n_test), with values and labels encoded as 1-based ordinals."""
        require_columns(counts, [*by, *self._spec.columns])

        def ordinal_expr(name: str, values: Sequence[str]) -> str:
            when_clauses = " ".join(
                f"WHEN {literal(value)} THEN {ordinal}"
                for ordinal, value in enumerate(values, start=1)
            )
            return f"CASE {as_text(name)} {when_clauses} END"

        return counts.selectExpr(
            *map(quoted, by),
            f"array({', '.join(map(ordinal_expr, self._spec.attributes, self._values))}) AS digits",
            f"{ordinal_expr(self._spec.target, self._labels)} AS label",
            *train_test_count_exprs(counts, self._spec),
        )

    def _node_sums(
        self, encoded: DataFrame, by: Sequence[str], last_subset: str
    ) -> DataFrame:
        """Count each combination at every node that it can reach, for the subsets up to `last_subset`.

        A subset is a bitmask of the attributes on a node's path. `trained` and `tested` hold the training and
        held-out counts per label, and `tables` holds the training counts per attribute, value and label.
        """

        def label_counts_expr(count_col: str, condition: str = "true") -> str:
            sum_exprs = (
                f"sum(IF({condition} AND label = {label_index + 1}, {count_col}, 0L))"
                for label_index in range(len(self._labels))
            )
            return f"array({', '.join(sum_exprs)})"

        def contingency_table_expr(index: int) -> str:
            branch_exprs = (
                label_counts_expr("n", f"digits[{index}] = {value_index + 1}")
                for value_index in range(len(self._values[index]))
            )
            return f"array({', '.join(branch_exprs)})"

        node_number_expr = " + ".join(
            f"IF(bit_get(subset, {index}) = 1, digits[{index}] * {stride}, 0)"
            for index, stride in enumerate(self._units)
        )
        exploded = encoded.selectExpr(
            "*", f"explode(sequence(0, {last_subset})) AS subset"
        )
        return aggregate(
            exploded.selectExpr("*", f"{node_number_expr} AS number").filter(
                "number IS NOT NULL"
            ),
            [*by, "number", "subset"],
            "sum(n) AS n_rows",
            "sum(n_test) AS n_test",
            f"{label_counts_expr('n')} AS trained",
            f"{label_counts_expr('n_test')} AS tested",
            f"array({', '.join(map(contingency_table_expr, range(len(self._values))))}) AS tables",
        )

    def _summaries(
        self, encoded: DataFrame, by: Sequence[str], last_subset: str
    ) -> DataFrame:
        """Return `_node_sums` in the output format of `nodes.summarize_nodes`."""
        labels_expr = array_literal(self._labels)
        candidate_expr = (
            f"struct(i + 1 AS position, {array_literal(self._spec.attributes)}[i] AS name, "
            f"{table_entropy(self._spec.criterion, 'tables[i]')} AS entropy)"
        )
        unused_indices_expr = (
            f"filter(sequence(0, {len(self._values) - 1}), i -> bit_get(subset, i) = 0)"
        )
        return self._node_sums(encoded, by, last_subset).selectExpr(
            *map(quoted, by),
            "number",
            "n_rows",
            "n_test",
            f"{array_mode_expr(self._labels, 'trained')} AS majority",
            f"{array_entropy('trained')} AS label_entropy",
            f"map_filter(map_from_arrays({labels_expr}, trained), (label, n) -> n > 0) AS label_counts",
            f"map_filter(map_from_arrays({labels_expr}, tested), (label, n) -> n > 0) AS test_counts",
            f"transform({unused_indices_expr}, i -> {candidate_expr}) AS candidates",
        )

    def _real_places(self) -> str:
        """Return a SQL expression for the (number, path, depth) of nodes reachable from the root, breadth-first."""
        when_clauses = []
        for index, (name, stride) in enumerate(
            zip(self._spec.attributes, self._units, strict=True)
        ):
            children = (
                f"struct(at.number + {ordinal * stride}, at.path || {literal(step)}, level)"
                for ordinal, step in enumerate(self._steps(index), start=1)
            )
            when_clauses.append(
                f"WHEN {literal(name)} THEN {array_of(children, _NODE_LOCATION_TYPE)}"
            )
        children = f"CASE possible[at.number].split_attribute {' '.join(when_clauses)} ELSE array() END"
        next_level = f"flatten(transform(filter(places, at -> at.depth = level - 1), at -> {children}))"
        root = array_of(["struct(0, '', 0)"], _NODE_LOCATION_TYPE)
        return f"aggregate(sequence(1, {len(when_clauses)}), {root}, (places, level) -> concat(places, {next_level}))"
