"""Champion/challenger retraining: promote a new tree only if it outperforms the current one."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from treelens.jobs.helpfulness import HOLDOUT_CONDITION
from treelens.operators.counts import combination_counts
from treelens.operators.features import MULTIWAY_FEATURES
from treelens.operators.metrics import accuracy
from treelens.sources.series import TableSeries
from treelens.trees.analysis import summary
from treelens.trees.catalogue import list_model_ids
from treelens.trees.scoring import score
from treelens.trees.spec import MULTIWAY_TREE, TreeSpec
from treelens.trees.training import create_level_grower
from treelens.workspace import ScratchScope, store

_NODE_COLUMNS = ("model_id", "path", "split_attribute", "prediction")
_EVALUATION_TYPE = "STRUCT<n_train BIGINT, n_test BIGINT, n_correct_old BIGINT, n_correct_new BIGINT, promoted BOOLEAN>"
_SCHEMA = f"model_id BIGINT, path STRING, split_attribute STRING, prediction STRING, trial {_EVALUATION_TYPE}"


class ChallengerEvaluation(NamedTuple):
    """Challenger and champion metrics on the same holdout set. With no champion, the challenger is promoted."""

    n_train: int
    n_test: int
    n_correct_old: int | None
    n_correct_new: int
    promoted: bool

    def beside(self, df: DataFrame) -> DataFrame:
        """Add these metrics to `df` as the `trial` struct column."""
        return df.withColumn("trial", struct(*map(lit, self)).cast(_EVALUATION_TYPE))


class ModelStore:
    """Single-writer registry of trees under `folder`. The tree with the highest `model_id` is the champion.

    A promoted tree and its evaluation metrics are written as one table, so they are committed atomically and
    earlier models are never modified.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._additions = TableSeries(spark, folder, _SCHEMA)

    def start_from(self, models: DataFrame) -> None:
        """Initialize the store from (model_id, path, split_attribute, prediction) rows. No-op if already initialized."""
        if not self._additions.numbers():
            self._additions.add(0, models.select(*_NODE_COLUMNS))

    def models(self) -> DataFrame:
        """Return the nodes of all trees. `trial` is null for the initial models."""
        return self._additions.read_all()

    def challenge(
        self, features: DataFrame, spec: TreeSpec = MULTIWAY_TREE
    ) -> ChallengerEvaluation:
        """Train a challenger on the ten review attributes and promote it if its holdout accuracy is strictly higher.

        Training is deterministic, so rerunning with the same reviews ends in a tie and adds no model.
        """
        champion_id = max(list_model_ids(self.models()), default=None)
        with ScratchScope():
            counts = store(
                combination_counts(features, MULTIWAY_FEATURES, HOLDOUT_CONDITION)
            )
            grower = create_level_grower(counts, spec)
            metrics, n_correct_old = summary(grower.reached_nodes()).first(), None
            if champion_id is not None:
                champion_nodes = self.models().filter(f"model_id = {champion_id}")
                scored = score(
                    counts.filter("n_test > 0"), champion_nodes, MULTIWAY_FEATURES
                )
                n_correct_old = accuracy(scored, spec.target, weight="n_test").first()[
                    "n_correct"
                ]
            promoted = n_correct_old is None or metrics["n_correct"] > n_correct_old
            evaluation = ChallengerEvaluation(
                metrics["n_train"],
                metrics["n_test"],
                n_correct_old,
                metrics["n_correct"],
                promoted,
            )
            if promoted:
                nodes = grower.node_table().withColumn(
                    "model_id", lit((champion_id or 0) + 1).cast("long")
                )
                self._additions.add(
                    self._additions.last_number() + 1,
                    evaluation.beside(nodes.select(*_NODE_COLUMNS)),
                )
        return evaluation
