"""Incremental retraining, equivalent to a full retrain on the latest version of every review."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from treelens.jobs.feature_counts import FeatureCounts
from treelens.sources.results import TREE, save_table
from treelens.streaming.sinks import start_foreach_batch
from treelens.trees.spec import HELPFULNESS_TREE, TreeSpec
from treelens.trees.training import fit_counts


def keep_tree_current(
    feed: DataFrame,
    output: str,
    spec: TreeSpec = HELPFULNESS_TREE,
    interval: str | None = None,
) -> StreamingQuery:
    """For each micro-batch, update the stored feature counts, retrain, and save the `tree` table in `output`."""

    def retrain(batch_df: DataFrame, batch_number: int) -> None:
        counts = FeatureCounts(batch_df.sparkSession, f"{output}/feature_counts")
        counts.apply(batch_number, batch_df)
        save_table(fit_counts(counts.current(), spec), output, TREE)

    return start_foreach_batch(feed, retrain, output, TREE, interval)
