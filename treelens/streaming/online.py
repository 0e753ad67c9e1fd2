"""A Hoeffding tree trained in a single pass (Domingos and Hulten, "Mining High-Speed Data Streams", 2000).

Input rows are not retained. Each leaf holds label counts per attribute value, and splits once the Hoeffding bound
shows that more rows are unlikely to change the best attribute. State size scales with the tree, not the feed.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from treelens.functions import paths
from treelens.functions.entropy import CONDITIONAL, ZERO_TOLERANCE
from treelens.operators.counts import combination_counts, mode_expr
from treelens.operators.features import ATTRIBUTES, LABEL
from treelens.operators.frames import aggregate
from treelens.operators.joins import lookup_join
from treelens.sources.series import TableSeries
from treelens.streaming.sinks import start_foreach_batch
from treelens.trees.nodes import (
    BEST_CANDIDATE,
    build_root_cells,
    stop_reason,
    summarize_nodes,
    count_branch_labels,
)
from treelens.trees.scoring import route_rows
from treelens.trees.spec import TreeSpec
from treelens.workspace import Measured, ScratchScope, measure, store

ONLINE_TREE_SPEC = TreeSpec(LABEL, ATTRIBUTES, threshold=200, criterion=CONDITIONAL)

_COUNTS_SCHEMA = "path STRING, position INT, step STRING, label STRING, n BIGINT, split_attribute STRING"
_NODES_SCHEMA = "path STRING, depth INT, split_attribute STRING, prediction STRING, n_rows BIGINT, n_seen BIGINT"

_COUNT_KEYS = ("path", "position", "step", "label", "split_attribute")

# Sentinel position for counts of rows that belong to a node but were observed at its parent or children.
_INHERITED_POSITION = -1


@dataclass(frozen=True)
class SplitConfidence:
    """Confidence thresholds for splitting a leaf.

    A leaf splits once its top attribute is the true best with probability `1 - risk`, or once no other
    attribute can be better by more than `tie_margin` bits.
    """

    risk: float = 0.05
    tie_margin: float = 0.05


class OnlineTree:
    """An incrementally trained tree whose nodes and label counts are saved under `folder` after each batch.

    A branch is created when its value is first seen. In the node table, `n_seen` counts the rows assigned to a
    node at the end of their batch, and `n_rows` also includes inherited counts. Predictions use both kinds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TreeSpec = ONLINE_TREE_SPEC,
        confidence: SplitConfidence = SplitConfidence(),
    ):
        self._spec = spec
        self._confidence = confidence
        self._tallies = TableSeries(spark, f"{folder}/tallies", _COUNTS_SCHEMA)
        self._trees = TableSeries(spark, f"{folder}/trees", _NODES_SCHEMA)

    def nodes(self) -> DataFrame:
        """Return the node table as of the latest committed batch."""
        return self._trees.latest()

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        """Train on a batch, splitting leaves until none qualifies.

        Batch IDs increase from 1, and replaying a committed batch has no effect. When a leaf splits, the
        current batch's counts propagate to its children, so a large batch can add many levels.
        """
        self._publish()
        if batch_id in self._tallies:
            return
        with ScratchScope():
            cells, counts = self._leaf_cells(
                batch_df
            ), self._tallies.latest().selectExpr("*", "0L AS n_new")
            while True:
                cells = store(cells)
                combined = counts.unionByName(
                    count_branch_labels(cells).selectExpr("*", "n AS n_new"),
                    allowMissingColumns=True,
                )
                counts = store(
                    aggregate(
                        combined,
                        _COUNT_KEYS,
                        "sum(n) AS n",
                        "sum(n_new) AS n_new",
                        "0L AS n_test",
                    )
                )
                splits = measure(self._ready_leaves(counts))
                if not splits.n_rows:
                    break
                counts, cells = _propagate_counts_to_children(
                    counts, splits
                ), _route_cells_to_children(cells, splits)
            self._tallies.add(batch_id, counts.drop("n_new", "n_test"))
        self._publish()

    def _publish(self) -> None:
        """Write the node table for the latest counts if missing. Also recovers from a crash between the two writes."""
        batch_id = self._tallies.last_number()
        if batch_id and batch_id not in self._trees:
            self._trees.add(batch_id, _build_node_table(self._tallies.read([batch_id])))

    def _leaf_cells(self, df: DataFrame) -> DataFrame:
        counts = combination_counts(df, self._spec.columns)
        routed = route_rows(
            counts,
            self.nodes().select("path", "split_attribute"),
            self._spec.attributes,
        )
        new_branch = f"filter(steps, step -> {paths.step_attribute('step')} = node.split_attribute)"
        cells = build_root_cells(routed, self._spec, ["node"]).selectExpr(
            f"concat_ws('', node.path, {new_branch}) AS path",
            "steps",
            "label",
            "n",
            "n_test",
        )
        is_unused = (
            "position = 0 OR NOT contains(path || '/', get(steps, position - 1) || '/')"
        )
        return cells.selectExpr(
            "*",
            f"filter(sequence(0, size(steps)), position -> {is_unused}) AS positions",
        )

    def _ready_leaves(self, counts: DataFrame) -> DataFrame:
        observed_counts = counts.filter(
            f"split_attribute IS NULL AND position <> {_INHERITED_POSITION}"
        )
        hoeffding_bound = f"log2(size(label_counts)) * sqrt({math.log(1 / self._confidence.risk)}D / (2 * n_rows))"
        leaves = summarize_nodes(
            observed_counts.repartition("path"), self._spec.rule.criterion
        ).selectExpr(
            "*",
            f"{BEST_CANDIDATE} AS best",
            "coalesce(get(sort_array(candidates.entropy), 1), label_entropy) AS second_best",
            f"{hoeffding_bound} AS bound",
        )
        leaves_to_split = leaves.filter(
            f"""{stop_reason(self._spec.rule.threshold)} IS NULL
                AND label_entropy - best.entropy > {ZERO_TOLERANCE}
                AND (second_best - best.entropy > bound OR bound < {self._confidence.tie_margin})"""
        )
        return leaves_to_split.selectExpr(
            "path", "best.position AS split_position", "best.name AS new_split"
        )


def _propagate_counts_to_children(counts: DataFrame, splits: Measured) -> DataFrame:
    """Move each splitting leaf's prior counts for the split attribute to its children; drop other attributes' counts.

    The current batch's rows will be observed at the children, so the parent keeps them only as inherited counts.
    """
    inherited = f"{_INHERITED_POSITION}, CAST(NULL AS STRING)"
    locations = f"""
        CASE WHEN new_split IS NULL THEN array({_location_struct("path, position, step, split_attribute, n, n_new")})
             WHEN position = split_position THEN array({_location_struct(f"path || step, {inherited}, NULL, n - n_new, 0")})
             WHEN position <= 0 THEN array(
                 {_location_struct("path, position, step, new_split, n - n_new, 0")},
                 {_location_struct(f"path, {inherited}, new_split, n_new, 0")}) END"""
    return (
        lookup_join(counts, splits, ["path"])
        .selectExpr("label", f"inline({locations})")
        .filter("n > 0")
    )


def _location_struct(fields: str) -> str:
    schema = "path STRING, position INT, step STRING, split_attribute STRING, n BIGINT, n_new BIGINT"
    return f"CAST(struct({fields}) AS STRUCT<{schema}>)"


def _route_cells_to_children(cells: DataFrame, splits: Measured) -> DataFrame:
    """Return the cells of the splitting leaves, reassigned to their child nodes."""
    return lookup_join(cells, splits, ["path"], "inner").selectExpr(
        "path || steps[split_position - 1] AS path",
        "array_remove(positions, split_position) AS positions",
        *("steps", "label", "n", "n_test"),
    )


def _build_node_table(counts: DataFrame) -> DataFrame:
    node_keys = ["path", "split_attribute"]
    node_counts = counts.filter("position <= 0").repartition("path")
    label_counts = aggregate(
        node_counts,
        [*node_keys, "label"],
        "sum(n) AS n",
        "sum(IF(position = 0, n, 0)) AS n_seen",
    )
    return aggregate(
        label_counts,
        node_keys,
        f"{paths.depth('path')} AS depth",
        f"IF(split_attribute IS NULL, {mode_expr('label', 'n')}, NULL) AS prediction",
        "sum(n) AS n_rows",
        "sum(n_seen) AS n_seen",
    )


def train_online_tree(
    features: DataFrame,
    output: str,
    spec: TreeSpec = ONLINE_TREE_SPEC,
    confidence: SplitConfidence = SplitConfidence(),
    interval: str | None = None,
) -> StreamingQuery:
    """Train the `OnlineTree` in `output` on a stream of feature rows."""

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        OnlineTree(batch_df.sparkSession, output, spec, confidence).learn(
            batch_df, batch_id
        )

    return start_foreach_batch(
        features, train_on_batch, output, "online_tree", interval
    )
