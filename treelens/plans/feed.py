"""Queries that run incremental and streaming jobs over the stored feed history.

The history is replayed in arrival order, and each job is restarted between batches to simulate
scheduled runs. Each query returns its job's final results from `output`. If `output` is omitted,
results go to a scratch directory that lasts until the application exits.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from treelens.jobs.feature_counts import FeatureCounts
from treelens.jobs.promotion import ModelStore
from treelens.operators.features import (
    MULTIWAY_FEATURES,
    IS_USABLE,
    feature_exprs,
    review_features,
)
from treelens.operators.versions import latest
from treelens.sources.line_archive import restore_files
from treelens.sources.results import TREE, load_table
from treelens.sources.tables import REVIEW_FIELDS, read_models, read_table
from treelens.sources.versioned import KEY, VERSION_FIELDS, VersionedTable
from treelens.streaming import files, gain, online, pairing, retraining, scoring
from treelens.streaming.replay import (
    TableReplay,
    run_replays,
    estimate_state_partitions,
    split_by_time,
)
from treelens.trees.catalogue import get_latest_model
from treelens.trees.nodes import TREE_COLUMNS
from treelens.workspace import ScratchScope, new_scratch_path

BATCHES = 2

_ARRIVAL_TIMES = {"review_feed": "arrived_at", "prediction_log": "scored_at"}


def _apply_feed(
    spark: SparkSession, data_dir: str, apply: Callable[[int, DataFrame], object]
) -> None:
    """Apply the feed in batches, then replay the last batch to simulate a job restart."""
    batches = list(
        enumerate(
            split_by_time(
                read_table(spark, data_dir, "review_feed"), "arrived_at", BATCHES
            ),
            start=1,
        )
    )
    for batch_id, batch_df in [*batches, batches[-1]]:
        apply(batch_id, batch_df)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    start_job: Callable[..., StreamingQuery],
    tables: tuple[str, ...] = ("review_feed",),
    **settings,
) -> str:
    """Replay the given tables through a streaming job and return its output directory."""
    output = output or new_scratch_path(spark, "output")
    with ScratchScope():
        replays = [
            TableReplay(
                read_table(spark, data_dir, name),
                _ARRIVAL_TIMES[name],
                new_scratch_path(spark, name),
                BATCHES,
            )
            for name in tables
        ]
        run_replays(
            replays, lambda *streams: start_job(*streams, output=output, **settings)
        )
    return output


def merge_review_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored reviews and return the latest version of each review."""
    table = VersionedTable(
        spark, output or new_scratch_path(spark, "output"), REVIEW_FIELDS
    )
    table.start_from(read_table(spark, data_dir, "reviews"))
    _apply_feed(spark, data_dir, table.upsert)
    return table.current().drop("changed_at")


def refresh_feature_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the feature counts of all current reviews, without a full recompute."""
    counts = FeatureCounts(spark, output or new_scratch_path(spark, "output"))
    counts.start_from(read_table(spark, data_dir, "reviews"))
    _apply_feed(spark, data_dir, counts.apply)
    return counts.current()


def promote_retrained_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the saved trees, adding one retrained on current reviews if it beats the latest on the holdout set."""
    reviews, feed = (
        read_table(spark, data_dir, name) for name in ("reviews", "review_feed")
    )
    # Project to feature columns before deduplicating versions to avoid shuffling review text.
    versions = reviews.unionByName(feed, allowMissingColumns=True).selectExpr(
        KEY,
        *VERSION_FIELDS,
        f"{IS_USABLE} AS usable",
        *feature_exprs(MULTIWAY_FEATURES),
    )
    model_store = ModelStore(spark, output or new_scratch_path(spark, "output"))
    model_store.start_from(read_models(spark, data_dir))
    trial = model_store.challenge(
        latest(versions, [KEY], list(VERSION_FIELDS)).filter("usable")
    )
    nodes = trial.beside(model_store.models())
    return nodes.selectExpr(
        "model_id", "path AS node_path", "split_attribute", "prediction", "trial.*"
    )


def stream_review_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest review files as they arrive in a landing directory and return their features."""
    output = output or new_scratch_path(spark, "output")
    archive = read_table(spark, data_dir, "review_lines")
    with ScratchScope():
        landing_dir = new_scratch_path(spark, "files")
        for batch_filter in ("hash(file_name) < 0", "hash(file_name) >= 0"):
            restore_files(archive.filter(batch_filter), landing_dir)
            files.watch_review_files(spark, landing_dir, output).awaitTermination()
    return files.read_committed_batches(spark, output).accepted


def stream_score_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every feed record with the latest saved tree."""
    output = _run_streaming_job(
        spark,
        data_dir,
        output,
        scoring.score_feed,
        nodes=get_latest_model(read_models(spark, data_dir)),
    )
    return load_table(spark, output, scoring.PREDICTIONS_TABLE)


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the latest saved tree's daily accuracy on the feed, tracking late-arriving records separately."""
    tree = get_latest_model(read_models(spark, data_dir))
    output = _run_streaming_job(
        spark, data_dir, output, scoring.track_daily_accuracy, nodes=tree
    )
    return load_table(spark, output, scoring.DAILY_ACCURACY_TABLE)


def stream_information_gain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each attribute's information gains over the deduplicated review versions in the feed."""
    num_partitions = estimate_state_partitions(
        read_table(spark, data_dir, "review_feed")
    )
    return load_table(
        spark,
        _run_streaming_job(
            spark, data_dir, output, gain.track_gains, state_partitions=num_partitions
        ),
        gain.GAINS_TABLE,
    )


def stream_pair_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join logged predictions to the votes their reviews receive in the following week."""
    output = _run_streaming_job(
        spark,
        data_dir,
        output,
        pairing.pair_predictions,
        ("prediction_log", "review_feed"),
    )
    return pairing.read_committed_pairs(spark, output)


def stream_retrain_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the helpfulness tree on the feed's current reviews after every batch and return the final tree."""
    return load_table(
        spark,
        _run_streaming_job(spark, data_dir, output, retraining.keep_tree_current),
        TREE,
    ).select(*TREE_COLUMNS)


def stream_online_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a helpfulness tree online in a single pass over the feed."""
    output = _run_streaming_job(
        spark,
        data_dir,
        output,
        lambda feed, output: online.train_online_tree(review_features(feed), output),
    )
    return online.OnlineTree(spark, output).nodes()
