"""Tests for the versioned review table, incremental feature counts and the model store."""

import random
import re
from collections import Counter
from itertools import chain

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import make_feed_row, make_dataframe, make_review, write_tables
from tests.test_plan_shapes import get_explain_output
from treelens.jobs.feature_counts import FeatureCounts
from treelens.jobs.promotion import ModelStore
from treelens.operators.features import LABEL, multiway_features
from treelens.sources.buckets import BYTES_PER_TASK_CONF, BucketSpec
from treelens.sources.series import TableSeries
from treelens.sources.tables import REVIEW_FIELDS, read_table
from treelens.sources.versioned import VersionedTable
from treelens.trees.spec import TreeSpec

INITIAL_REVIEWS = [
    make_review(review_id=f"R{i}", star_rating=[1, 5, None][i % 3]) for i in range(20)
] * 2


def random_batches(seed: int) -> list[list[dict]]:
    """Generate batches of out-of-order review updates with tied timestamps and some null ratings."""
    rng = random.Random(seed)
    feed = [
        make_feed_row(
            delivery_id,
            changed=rng.randrange(4),
            review_id=f"R{rng.randrange(10, 40)}",
            star_rating=rng.choice([1, 5, None]),
            helpful_votes=rng.randrange(2),
        )
        for delivery_id in range(90)
    ]
    rng.shuffle(feed)
    return [feed[:30], [], feed[30:]]


def get_latest_versions(batches: list[list[dict]]) -> list[dict]:
    sorted_rows = sorted(
        chain(*batches), key=lambda row: (row["changed_at"], row["delivery_id"])
    )
    return list(
        {row["review_id"]: row for row in [*INITIAL_REVIEWS, *sorted_rows]}.values()
    )


def expected_table(batches: list[list[dict]]) -> list[tuple]:
    columns = [*REVIEW_FIELDS, "changed_at", "delivery_id"]
    return [tuple(map(row.get, columns)) for row in get_latest_versions(batches)]


def expected_counts(batches: list[list[dict]]) -> list[tuple]:
    ratings = {1: "low", 5: "high"}
    labels = {0: "Not Helpful", 1: "Helpful"}
    counts = Counter(
        (
            ratings[row["star_rating"]],
            "short",
            False,
            True,
            labels[row["helpful_votes"]],
        )
        for row in get_latest_versions(batches)
        if row["star_rating"] is not None
    )
    return [(*features, n) for features, n in counts.items()]


@pytest.mark.parametrize("compacts", [False, True])
def test_table_has_latest_versions_after_each_batch(spark, tmp_path, compacts):
    batches = random_batches(1)
    VersionedTable(spark, str(tmp_path), REVIEW_FIELDS).start_from(
        make_dataframe(spark, "reviews", INITIAL_REVIEWS)
    )
    for batch_id, batch in enumerate(batches, start=1):
        table = VersionedTable(spark, str(tmp_path), REVIEW_FIELDS)
        table.upsert(batch_id, make_dataframe(spark, "review_feed", batch))
        if compacts:
            table.compact()
        assert_same_rows(table.current(), expected_table(batches[:batch_id]))

    assert table.upsert(9, make_dataframe(spark, "review_feed", batches[0])).isEmpty()
    assert_same_rows(table.current(), expected_table(batches))


def test_upsert_returns_inserted_and_updated_rows(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), REVIEW_FIELDS, remembered=["helpful_votes"]
    )
    table.start_from(make_dataframe(spark, "reviews", [make_review(helpful_votes=3)]))
    deliveries = make_dataframe(
        spark,
        "review_feed",
        [make_feed_row(1, 5, helpful_votes=4), make_feed_row(2, 5, review_id="new")],
    )
    for _ in range(2):
        changes = table.upsert(1, deliveries).select(
            "review_id", "helpful_votes", "replaced.helpful_votes"
        )
        assert_same_rows(changes, [("R1", 4, 3), ("new", 0, None)])
    assert table.upsert(
        3, make_dataframe(spark, "review_feed", [make_feed_row(3, 4, helpful_votes=9)])
    ).isEmpty()
    with pytest.raises(ValueError, match="out of order"):
        table.upsert(2, deliveries)


def test_incremental_counts_match_full_recount_and_are_idempotent(spark, tmp_path):
    batches = random_batches(2)
    counts = FeatureCounts(spark, str(tmp_path), batches_per_snapshot=2)
    counts.start_from(make_dataframe(spark, "reviews", INITIAL_REVIEWS))
    assert_same_rows(counts.current(), expected_counts([]))
    for batch_id, batch in enumerate(batches, start=1):
        for _ in range(2):
            counts.apply(batch_id, make_dataframe(spark, "review_feed", batch))
        assert_same_rows(counts.current(), expected_counts(batches[:batch_id]))
    counts.apply(4, make_dataframe(spark, "review_feed", batches[2]))
    assert_same_rows(counts.current(), expected_counts(batches))


def test_recovers_from_failure_between_review_and_count_writes(
    spark, tmp_path, monkeypatch
):
    batches = random_batches(3)
    counts = FeatureCounts(spark, str(tmp_path))
    counts.start_from(make_dataframe(spark, "reviews", INITIAL_REVIEWS))
    original_add = TableSeries.add

    def fail_on_counts_write(series, batch_id, df, *args):
        if "n" in df.columns:
            raise InterruptedError
        original_add(series, batch_id, df, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableSeries, "add", fail_on_counts_write)
        counts.apply(1, make_dataframe(spark, "review_feed", batches[0]))
    assert_same_rows(counts.current(), expected_counts([]))

    counts.apply(2, make_dataframe(spark, "review_feed", batches[2]))
    assert_same_rows(counts.current(), expected_counts(batches))


@pytest.fixture
def bucketed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "it's here"), REVIEW_FIELDS, buckets=3)
    table.start_from(make_dataframe(spark, "reviews", INITIAL_REVIEWS))
    table.upsert(1, make_dataframe(spark, "review_feed", random_batches(4)[0]))
    return table


def test_snapshot_avoids_shuffle_and_sort_with_broadcast_disabled(
    bucketed, with_settings
):
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_explain_output(bucketed.current(), "simple")
    assert re.search(
        r"ShuffledHashJoin .*LeftAnti.*\n[ :+-]*FileScan parquet .*Bucketed: true", plan
    )


def test_single_review_upsert_reads_only_one_bucket(spark, bucketed, tmp_path):
    batch_df = make_dataframe(
        spark, "review_feed", [make_feed_row(999, 99, review_id="R12")]
    )
    (bucket,) = batch_df.selectExpr("pmod(hash(review_id), 3)").first()
    other_bucket_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if f"_{bucket:05d}." not in file.name
    ]
    assert len(other_bucket_files) == 4
    for file in other_bucket_files:
        file.write_text("broken on purpose, so that opening it would fail")
    assert bucketed.upsert(2, batch_df).first().replaced is not None


def max_text_chars_per_task(spark, directory) -> int:
    """Return the most review text characters written by any task, using the task number in each file name."""
    df = spark.read.parquet(*map(str, directory.rglob("*.parquet")))
    sizes = df.selectExpr(
        "split(_metadata.file_name, '-')[1] AS task", "length(review_body) AS n"
    )
    return max(n for _, n in sizes.groupBy("task").sum("n").collect())


@pytest.mark.parametrize(
    ("n_stored", "buckets"),
    [(400, None), (400, 3), (5, None)],
    ids=["large start", "few buckets", "small start"],
)
def test_task_write_size_is_bounded_for_highly_compressible_text(
    spark, tmp_path, with_settings, n_stored, buckets
):
    # The synthetic text compresses well, so it is far larger in memory than on disk.
    stored = [
        make_review(review_id=f"R{n}", review_body="a" * 10_000)
        for n in range(n_stored)
    ]
    feed = [
        make_feed_row(n, 0, review_id=f"R{n}", review_body="b" * 10_000)
        for n in range(0, 800, 2)
    ]
    tables = write_tables(tmp_path, reviews=[*stored, *stored[:3]], review_feed=feed)
    table = VersionedTable(
        spark, str(tmp_path / "store"), REVIEW_FIELDS, buckets=buckets
    )
    limit = 300_000
    with with_settings(
        {BYTES_PER_TASK_CONF: str(limit), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        table.start_from(read_table(spark, tables, "reviews"))
        table.upsert(1, read_table(spark, tables, "review_feed"))
        for layer in ("snapshots", "changes"):
            assert (
                max_text_chars_per_task(spark, tmp_path / "store" / layer) < 2 * limit
            )

        expected = list(
            {
                row["review_id"]: row.get("delivery_id") for row in [*stored, *feed]
            }.items()
        )
        assert_same_rows(table.current().select("review_id", "delivery_id"), expected)
        table.compact()
        assert_same_rows(table.current().select("review_id", "delivery_id"), expected)


def test_scan_partitions_match_requested_task_count(spark, tmp_path):
    spark.range(1200, numPartitions=12).write.parquet(str(tmp_path / "rows"))
    with BucketSpec("id", 3).as_shuffle_width(spark, tasks=12):
        assert spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() == 12
    assert spark.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() == 4


def test_challenger_is_promoted_with_metrics_only_if_more_accurate(spark, tmp_path):
    reviews = [
        make_review(review_id=f"R{n}", vine="YN"[n % 2], helpful_votes=n % 2)
        for n in range(60)
    ]
    features = multiway_features(make_dataframe(spark, "reviews", reviews))
    spec = TreeSpec(LABEL, ["vine"], threshold=10)
    store = ModelStore(spark, str(tmp_path))
    store.start_from(
        make_dataframe(
            spark, "saved_trees", [(4, "", None, "Helpful")]
        ).withColumnRenamed("node_path", "path")
    )
    first, second = (store.challenge(features, spec) for _ in range(2))
    assert first.promoted and first.n_correct_old < first.n_correct_new == first.n_test
    assert second == first._replace(n_correct_old=first.n_test, promoted=False)
    expected = [
        (4, "", None),
        *((5, path, first) for path in ("", "/vine=false", "/vine=true")),
    ]
    assert (
        sorted(store.models().select("model_id", "path", "trial").collect()) == expected
    )
