"""Level-wise (breadth-first) training of decision trees of any width.

Each level takes one aggregation over the cells of all open nodes across all trees, and one join that
routes the cells to the child nodes. A node's cells are never collected into a single task, so a hot
node does not cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from treelens.functions import paths
from treelens.functions.sql import quoted
from treelens.operators.counts import mode_expr, contingency_counts
from treelens.operators.frames import aggregate, join_within_groups
from treelens.operators.joins import lookup_join
from treelens.sources.series import TableSeries
from treelens.trees.nodes import (
    EMPTY_LEAF,
    decide,
    unpack_node_or_empty_leaf,
    summarize_nodes,
    count_branch_labels,
)
from treelens.trees.spec import SplitRule
from treelens.workspace import (
    broadcast_if_small,
    with_broadcast_hint_if_fits,
    materialize,
    measure,
    new_scratch_path,
    size_in_bytes_expr,
    observe_metrics,
)

_ROUTING_COLUMNS = ("split_position", "positions_below")
_IS_SPLIT = "split_position IS NOT NULL"


class LevelGrower:
    """Grows one tree per `by` group of root cells.

    `domains` lists the (attribute, value) pairs that get a child node. Rows with other values are counted
    at their current node but not routed further. By default, every value in a tree's training rows gets a child.

    Each level is written as a table in `folder` (a new scratch path by default), and existing levels are
    not recomputed. Tables also give the planner accurate size statistics. With checkpoints, its size
    estimate would be squared at every level and eventually take longer to compute than the tree itself.
    """

    def __init__(
        self,
        cells: DataFrame,
        rule: SplitRule,
        by: Sequence[str] = (),
        domains: DataFrame | None = None,
        folder: str | None = None,
    ):
        self.roots = self._cells = materialize(cells)
        self._rule = rule
        self._by = list(by)
        self._keys = list(map(quoted, by))
        self._declared = None
        if domains is not None:
            step_expr = paths.step("attribute", "value")
            self._declared = broadcast_if_small(
                domains.selectExpr(
                    "attribute AS split_attribute", f"{step_expr} AS step"
                )
            )
        self._root_level = self.decide(self.roots)
        folder = folder or new_scratch_path(cells.sparkSession, "levels")
        self._levels = TableSeries(
            cells.sparkSession, folder, self._root_level.schema.toDDL()
        )
        self._depth, self._is_finished = 0, False

    def grow(self, max_levels: float = math.inf) -> bool:
        """Compute up to `max_levels` new levels and return whether the trees are complete."""
        size_expr = size_in_bytes_expr(
            [*self._by, "path", *_ROUTING_COLUMNS], where=_IS_SPLIT
        )
        while not self._is_finished:
            if self._depth in self._levels:
                (split_bytes,) = aggregate(
                    self._levels.read([self._depth]), [], size_expr
                ).first()
            elif max_levels > 0:
                level_df, observation = observe_metrics(
                    self._next_level(), size=size_expr
                )
                self._levels.add(self._depth, level_df)
                split_bytes = observation.get["size"]
                max_levels = max_levels - 1
            else:
                return False
            self._is_finished = split_bytes == 0
            if not self._is_finished:
                self._descend(split_bytes)
        return True

    def _next_level(self) -> DataFrame:
        if self._depth == 0:
            return self._root_level
        self._cells = materialize(self._cells)
        return self.decide(self._cells)

    def decide(self, cells: DataFrame) -> DataFrame:
        """Aggregate `cells` into one tree level, with a split or leaf decision for each node."""
        # A node has one count per candidate child and label regardless of its row count, so the rest needs one shuffle.
        branch_counts = count_branch_labels(cells, self._by).repartition(
            *self._keys, "path"
        )
        summaries = summarize_nodes(branch_counts, self._rule.criterion, self._by)
        # Skip counting split candidates for the children if none of them is large enough to split.
        remaining_positions = f"IF(best.largest < {self._rule.threshold}, array(), array_remove(candidates.position, best.position))"
        routing_exprs = [
            "best.position AS split_position",
            f"concat(array(0), {remaining_positions}) AS positions_below",
        ]
        node_key_exprs = [*self._keys, "path", f"{paths.depth('path')} AS depth"]
        return decide(
            summaries, self._rule.threshold, [*node_key_exprs, *routing_exprs]
        )

    def _descend(self, split_bytes: int) -> None:
        """Route cells from the current level's split nodes to their children, dropping cells at leaves."""
        splits = (
            self._levels.read([self._depth])
            .filter(_IS_SPLIT)
            .selectExpr(*self._keys, "path", *_ROUTING_COLUMNS)
        )
        routed_cells = join_within_groups(
            self._cells,
            with_broadcast_hint_if_fits(splits, split_bytes),
            self._by,
            ["path"],
        )
        routed_cells = routed_cells.selectExpr(
            "*", "get(steps, split_position - 1) AS step"
        )
        if self._declared is not None:
            routed_cells = routed_cells.join(self._declared, "step", "left_semi")
        self._cells = routed_cells.filter(
            "step IS NOT NULL AND n + n_test > 0"
        ).selectExpr(
            *self._keys,
            "concat(path, step) AS path",
            "IF(size(positions_below) > 1, steps, NULL) AS steps",
            "positions_below AS positions",
            "label",
            "n",
            "n_test",
        )
        self._depth += 1

    def reached_nodes(self) -> DataFrame:
        """Finish training and return the nodes reached by any row, which is enough to count correct predictions."""
        self.grow()
        return self._levels.read(range(self._depth + 1)).drop(*_ROUTING_COLUMNS)

    def node_table(self) -> DataFrame:
        """Finish training and return the node table with exactly one child per branch, including empty leaves."""
        reached_df = self.reached_nodes()
        if self._declared is None:
            steps = (
                self.roots.filter("n > 0")
                .selectExpr(*self._keys, "explode(steps) AS step")
                .distinct()
            )
            branches = steps.selectExpr(
                "*", f"{paths.step_attribute('step')} AS split_attribute"
            )
            # Wrap the join key in a struct so that null group keys match.
            join_key_expr = (
                f"struct({', '.join([*self._keys, 'split_attribute'])}) AS `node test`"
            )
            splits = reached_df.filter("split_attribute IS NOT NULL").selectExpr(
                *self._keys, "path", "depth", join_key_expr
            )
            edges = lookup_join(
                splits,
                measure(branches.selectExpr(join_key_expr, "step")),
                ["node test"],
                "inner",
            )
        else:
            edges = reached_df.join(self._declared, "split_attribute")
        children = edges.selectExpr(
            *self._keys, "concat(path, step) AS path", "depth + 1 AS depth"
        )
        node_keys = children.unionByName(
            self._levels.read([0]).selectExpr(*self._keys, "path", "depth")
        )
        node_stats = reached_df.selectExpr(
            *self._keys, "path", f"struct({', '.join(EMPTY_LEAF)}) AS node"
        )
        nodes = join_within_groups(node_keys, node_stats, self._by, ["path"], "left")
        return nodes.selectExpr(
            *self._keys, "path", "depth", *unpack_node_or_empty_leaf("node")
        )


def expand_nodes(
    rows: DataFrame, by: Sequence[str], attribute: str, label: str, domains: DataFrame
) -> DataFrame:
    """Split each `by` group on one attribute, producing one child per declared (attribute, position, value).

    Output columns: by, value, position, n_rows, majority, n_parent. Rows with an undeclared value are
    counted only in `n_parent`.
    """
    # Filter nulls up front so neither join infers its own filter and both sides reuse one scan and shuffle.
    counts = contingency_counts(rows, [attribute], label, by).filter(
        "attribute IS NOT NULL"
    )
    parent_counts = aggregate(counts, [*by, "attribute"], "sum(n) AS n_parent")
    child_stats = aggregate(
        counts,
        [*by, "value"],
        "sum(n) AS n_rows",
        f"{mode_expr('label', 'n')} AS majority",
    )
    children = join_within_groups(
        parent_counts.join(broadcast_if_small(domains), "attribute"),
        child_stats,
        [*by, "value"],
        [],
        "left",
    )
    return children.selectExpr(
        *map(quoted, by),
        "value",
        "position",
        *(
            f"coalesce({name}, {EMPTY_LEAF[name]}) AS {name}"
            for name in ("n_rows", "majority")
        ),
        "n_parent",
    )
