"""Tests for the streaming jobs, verifying output after each micro-batch and across restarts."""

import os
import random
import time
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, fetch
from tests.made_up import (
    START_TIME,
    make_feed_row,
    make_dataframe,
    make_review_line,
    make_edge_case_tables,
    write_review_file,
    write_tables,
)
from treelens.cli import main
from treelens.operators.features import ATTRIBUTES, LABEL, review_features
from treelens.operators.frames import create_local_df
from treelens.operators.joins import ROWS_PER_SLICE_CONF
from treelens.operators.lines import HEADER
from treelens.operators.metrics import accuracy
from treelens.plans.feed import stream_online_tree
from treelens.plans.inputs import read_features
from treelens.sources.results import TREE, load_table
from treelens.sources.streams import BYTES_PER_BATCH_CONF
from treelens.sources.tables import read_table, stream_table
from treelens.streaming import files, gain, pairing, retraining, scoring
from treelens.streaming.online import OnlineTree
from treelens.streaming.replay import split_by_time
from treelens.trees.scoring import score, tree_from_leaves
from treelens.trees.spec import TreeSpec


def backdate(file, days: int) -> None:
    os.utime(file, (timestamp := time.time() - days * 86_400, timestamp))


class LandingZone:
    """A streaming source directory to which tests append batches for a single table."""

    def __init__(self, spark, parent_dir, table: str):
        self._spark = spark
        self._table = table
        self.folder = parent_dir / table
        self.folder.mkdir()

    def add(self, *rows, days_old: int = 0) -> None:
        existing_files = set(self.folder.iterdir())
        make_dataframe(self._spark, self._table, rows).write.mode("append").parquet(
            str(self.folder)
        )
        for file in set(self.folder.iterdir()) - existing_files:
            backdate(file, days_old)

    def stream(self):
        return stream_table(self._spark, str(self.folder), self._table)


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path, "review_feed")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_time_slices_are_complete_and_ordered(spark):
    feed_df = make_dataframe(
        spark, "review_feed", [make_feed_row(hour, hour) for hour in range(10)]
    )
    slices = [
        sorted(row.delivery_id for row in df.collect())
        for df in split_by_time(feed_df, "arrived_at", 3)
    ]
    assert slices == [[0, 1, 2], [3, 4, 5], [6, 7, 8, 9]]


def test_files_are_ingested_exactly_once_when_batch_is_replayed(
    spark, tmp_path, output
):
    input_dir = write_review_file(
        tmp_path / "inbox",
        "a.tsv",
        HEADER,
        make_review_line(review_id="A"),
        make_review_line(review_id="A"),
        "junk",
    )
    files.watch_review_files(spark, input_dir, output).awaitTermination()
    # Simulate a crash just before the batch is committed to the checkpoint.
    for commit_file in (
        tmp_path / "out" / "checkpoints" / files.TABLE / "commits"
    ).iterdir():
        commit_file.unlink()
    write_review_file(
        tmp_path / "inbox",
        "b.tsv",
        make_review_line(review_id="taken for a header"),
        make_review_line(review_id=""),
    )
    for _ in range(2):
        files.watch_review_files(spark, input_dir, output).awaitTermination()
    result = files.read_committed_batches(spark, output)
    assert_same_rows(
        result.accepted.select("file_name", "review_id"),
        [("a.tsv", "A"), ("a.tsv", "A"), ("b.tsv", "")],
    )
    assert_same_rows(result.quarantined, [("a.tsv", 3, "junk", 1, "too_few_fields")])


def test_query_with_trigger_interval_keeps_running(spark, feed, output):
    tree = tree_from_leaves(spark, {"/stars=5": "Helpful"})
    query = scoring.score_feed(feed.stream(), tree, output, interval="100 milliseconds")
    try:
        for delivery_id, stars in enumerate([5, 1, None]):
            feed.add(make_feed_row(delivery_id, 0, star_rating=stars))
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (0, "R1", "scored", "Helpful"),
        (1, "R1", "no_branch", None),
        (2, "R1", "invalid", None),
    ]
    assert_same_rows(load_table(spark, output, scoring.PREDICTIONS_TABLE), expected)


def test_late_delivery_updates_its_event_date_regardless_of_time_zone(
    spark, feed, output, with_settings
):
    tree = tree_from_leaves(spark, {"": "Not Helpful"})
    batches = [
        [
            make_feed_row(1, 0),
            make_feed_row(2, 23.9, late=48, helpful_votes=1),
            make_feed_row(3, 24 * 30),
        ],
        [make_feed_row(4, 0, late=48.001), make_feed_row(5, 24, late=2000)],
    ]
    expected = [
        [(date(2024, 3, 8), 0, 2, 1, 0.5), (date(2024, 4, 7), 0, 1, 1, 1.0)],
        [
            (date(2024, 3, 8), 1, 2, 1, 0.5),
            (date(2024, 3, 9), 1, 0, 0, None),
            (date(2024, 4, 7), 0, 1, 1, 1.0),
        ],
    ]
    with with_settings({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        for batch, expected_rows in zip(batches, expected, strict=True):
            feed.add(*batch)
            scoring.track_daily_accuracy(feed.stream(), tree, output).awaitTermination()
            assert_same_rows(
                load_table(spark, output, scoring.DAILY_ACCURACY_TABLE), expected_rows
            )


def test_redeliveries_are_deduplicated_and_distinct_versions_are_counted(
    spark, feed, output
):
    initial_rows = [make_feed_row(1, 0), make_feed_row(2, 0, review_headline=None)]
    duplicates = [
        make_feed_row(delivery_id, 0, late=9000) for delivery_id in range(10, 300)
    ]
    later_timestamp = START_TIME + timedelta(microseconds=1)
    new_versions = [
        make_feed_row(3, 0, review_headline=""),
        {**make_feed_row(4, 0), "changed_at": later_timestamp},
    ]
    for batch, n_rows in ((initial_rows, 2), (duplicates + new_versions, 4)):
        feed.add(*batch)
        gain.track_gains(feed.stream(), output).awaitTermination()
        assert {
            row.n_rows for row in load_table(spark, output, gain.GAINS_TABLE).collect()
        } == {n_rows}


def test_unbounded_state_uses_rocksdb_and_session_conf_is_unchanged(
    spark, feed, output
):
    feed.add(make_feed_row(1, 0))
    original_conf = spark.conf.getAll
    query = gain.track_gains(feed.stream(), output, state_partitions=2)
    query.awaitTermination()
    for state_operator in query.lastProgress["stateOperators"]:
        assert state_operator["numShufflePartitions"] == 2
        assert any(
            metric.startswith("rocksdb") for metric in state_operator["customMetrics"]
        )
    assert spark.conf.getAll == original_conf


def test_month_old_file_arriving_after_restart_is_ingested_exactly_once(
    spark, tmp_path, feed, output
):
    prediction_log = LandingZone(spark, tmp_path, "prediction_log")
    tree = tree_from_leaves(spark, {"": "Helpful"})
    prediction_log.add((1, 1, "R1", "Helpful", START_TIME))
    for delivery_id, days_old in ((1, 0), (2, 30), (None, None)):
        if delivery_id:
            write_review_file(
                tmp_path / "inbox", f"{delivery_id}.tsv", HEADER, make_review_line()
            )
            backdate(tmp_path / "inbox" / f"{delivery_id}.tsv", days_old)
            feed.add(make_feed_row(delivery_id, 1), days_old=days_old)
        files.watch_review_files(
            spark, str(tmp_path / "inbox"), output
        ).awaitTermination()
        scoring.score_feed(feed.stream(), tree, output).awaitTermination()
        pairing.pair_predictions(
            prediction_log.stream(), feed.stream(), output
        ).awaitTermination()
    assert_same_rows(
        files.read_committed_batches(spark, output).accepted.select("file_name"),
        [("1.tsv",), ("2.tsv",)],
    )
    for df in (
        load_table(spark, output, scoring.PREDICTIONS_TABLE),
        pairing.read_committed_pairs(spark, output),
    ):
        assert_same_rows(df.select("delivery_id"), [(1,), (2,)])


def test_backlog_is_fully_processed_in_bounded_batches(
    spark, feed, output, with_settings
):
    for delivery_id in range(3):
        feed.add(make_feed_row(delivery_id, 0))
    with with_settings({BYTES_PER_BATCH_CONF: "1"}):
        query = scoring.score_feed(
            feed.stream(), tree_from_leaves(spark, {"": "Helpful"}), output
        )
    query.awaitTermination()
    assert [progress["numInputRows"] for progress in query.recentProgress] == [1, 1, 1]


def test_salted_join_emits_pairs_exactly_once_regardless_of_arrival_order(
    spark, tmp_path, feed, output, with_settings
):
    hours = [0, 1, 84, 167, 168, 169, 336]
    events = list(
        enumerate(
            (review_id, hour)
            for review_id in ("R1", "R1", "R1", "R2", "R3")
            for hour in hours
        )
    )
    predictions = [
        (event_id, 1, review_id, "Helpful", START_TIME + timedelta(hours=hour))
        for event_id, (review_id, hour) in events
    ]
    deliveries = [
        make_feed_row(event_id, hour, review_id=review_id)
        for event_id, (review_id, hour) in events
    ]
    prediction_log = LandingZone(spark, tmp_path, "prediction_log")
    for batch_index in (0, 1):
        prediction_log.add(*predictions[batch_index::2])
        feed.add(*deliveries[1 - batch_index :: 2])
        with with_settings({ROWS_PER_SLICE_CONF: "2"}):
            pairing.pair_predictions(
                prediction_log.stream(), feed.stream(), output
            ).awaitTermination()
        if batch_index == 0:
            # Simulate a crash after the batch is written to the history but before its pairs are committed.
            for commit_file in [
                *tmp_path.glob("out/checkpoints/pairs/commits/*"),
                *tmp_path.glob("out/pairs/*.finished"),
            ]:
                commit_file.unlink()
    expected = [
        (prediction_id, delivery_id)
        for prediction_id, (scored_review_id, scored_hour) in events
        for delivery_id, (changed_review_id, changed_hour) in events
        if scored_review_id == changed_review_id
        and 0 < changed_hour - scored_hour <= 168
    ]
    assert_same_rows(
        pairing.read_committed_pairs(spark, output).select(
            "prediction_id", "delivery_id"
        ),
        expected,
    )
    with pytest.raises(ValueError, match="horizon of 168 hours"):
        pairing.pair_predictions(
            prediction_log.stream(), feed.stream(), output, horizon_hours=24
        )


def test_join_key_that_becomes_skewed_is_spread_across_tasks(
    spark, tmp_path, feed, output, with_settings
):
    prediction_log = LandingZone(spark, tmp_path, "prediction_log")
    feed.add(make_feed_row(1, 1))
    salted_join_conf = {
        ROWS_PER_SLICE_CONF: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for prediction_ids in (range(1), range(1, 400)):
        prediction_log.add(
            *(
                (prediction_id, 1, "R1", "Helpful", START_TIME)
                for prediction_id in prediction_ids
            )
        )
        with with_settings(salted_join_conf):
            main(
                [
                    "stream",
                    "pairs",
                    str(prediction_log.folder),
                    str(feed.folder),
                    output,
                ]
            )
    pairs_df = pairing.read_committed_pairs(spark, output)
    assert_same_rows(
        pairs_df.select("prediction_id"),
        [(prediction_id,) for prediction_id in range(400)],
    )
    assert (
        max(
            row["count"]
            for row in pairs_df.groupBy(col("_metadata.file_path")).count().collect()
        )
        < 200
    )


def test_retraining_excludes_superseded_review_versions(spark, feed, output):
    batches = [
        (
            [
                make_feed_row(1, 5, helpful_votes=1),
                make_feed_row(2, 5, review_id="R2", helpful_votes=1),
            ],
            ("Helpful", 2),
        ),
        (
            [
                make_feed_row(3, 6),
                make_feed_row(4, 6, review_id="R2", star_rating=None),
            ],
            ("Not Helpful", 1),
        ),
        ([make_feed_row(5, 1, late=99, helpful_votes=1)], ("Not Helpful", 1)),
    ]
    for batch, expected_root in batches:
        feed.add(*batch)
        retraining.keep_tree_current(feed.stream(), output).awaitTermination()
        assert_same_rows(
            load_table(spark, output, TREE).select("prediction", "n_rows"),
            [expected_root],
        )


ONLINE_SPEC = TreeSpec("y", ["noise", "a", "b"], threshold=50, criterion="conditional")


def make_labeled_rows(spark, seed: int, count: int, values: str = "01"):
    """Generate rows labeled `a AND b`, where `a` is about three times as informative as `b`."""
    rng = random.Random(seed)
    rows = [
        (rng.choice("01"), rng.choice(values), rng.choice("0111")) for _ in range(count)
    ]
    labeled_rows = [(*row, "yes" if row[1:] == ("1", "1") else "no") for row in rows]
    return create_local_df(
        spark, labeled_rows, "noise STRING, a STRING, b STRING, y STRING"
    )


def test_online_tree_defers_splits_until_enough_samples_then_converges(spark, tmp_path):
    batch_sizes, snapshots = [20, 600, 600, 600], []
    for batch_id, batch_size in enumerate(batch_sizes, start=1):
        tree = OnlineTree(spark, str(tmp_path), ONLINE_SPEC)
        for _ in range(2):
            tree.learn(make_labeled_rows(spark, batch_id, batch_size), batch_id)
        nodes = tree.nodes().collect()
        assert sum(node.n_seen for node in nodes) == sum(batch_sizes[:batch_id])
        snapshots.append(
            {node.path: node.split_attribute or node.prediction for node in nodes}
        )
    assert snapshots[0] == {"": "no"}
    assert (
        snapshots[1]
        == snapshots[3]
        == {"": "a", "/a=0": "no", "/a=1": "b", "/a=1/b=0": "no", "/a=1/b=1": "yes"}
    )

    tree.learn(make_labeled_rows(spark, 5, 7, values="/"), 5)
    assert ("/a=%2F", 1, None, "no", 7, 7) in tree.nodes().collect()


@pytest.mark.parametrize("deliveries", [0, 1, 1400])
def test_online_tree_processes_each_valid_delivery_exactly_once(
    spark, tmp_path, deliveries
):
    rows = make_edge_case_tables()["review_feed"][:deliveries]
    valid_rows = [
        row for row in rows if None not in (row["star_rating"], row["helpful_votes"])
    ]
    nodes = stream_online_tree(
        spark, write_tables(tmp_path, review_feed=rows)
    ).collect()
    assert sum(node.n_seen for node in nodes) == len(valid_rows)


def test_online_tree_beats_majority_class_baseline_on_holdout_reviews(
    spark, large_sample_tables
):
    nodes_df = stream_online_tree(spark, large_sample_tables)
    valid_filter = "WHERE star_rating IS NOT NULL AND helpful_votes IS NOT NULL"
    [(baseline,)] = fetch(
        large_sample_tables,
        f"SELECT avg((helpful_votes <= 0)::INT) FROM reviews {valid_filter}",
    )
    result = accuracy(
        score(read_features(spark, large_sample_tables), nodes_df, ATTRIBUTES), LABEL
    ).first()
    assert result.accuracy > max(baseline, 1 - baseline)


def test_online_tree_grows_multiple_levels_from_single_backlog_batch(
    spark, large_sample_tables, tmp_path
):
    features_df = review_features(read_table(spark, large_sample_tables, "review_feed"))
    tree = OnlineTree(spark, str(tmp_path))
    tree.learn(features_df, 1)
    nodes = tree.nodes().collect()
    assert max(node.depth for node in nodes) >= 3
    assert (
        sum(node.n_seen for node in nodes)
        == max(node.n_rows for node in nodes)
        == features_df.count()
    )
