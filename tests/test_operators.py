"""Tests for operator behaviour not covered by the predefined queries."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import make_dataframe, make_review, write_tables
from treelens import workspace
from treelens.operators import cuts, features
from treelens.operators.counts import combination_counts
from treelens.operators.frames import create_local_df, unpivot
from treelens.operators.gain import forward_selection, pair_gains
from treelens.operators.metrics import roc_curve
from treelens.operators.ordering import most_frequent, running_totals
from treelens.operators.splits import keyed_split
from treelens.plans.features import review_features
from treelens.reporting import BadInputError


def test_unknown_attributes_are_rejected_before_any_job_runs(spark):
    features_df = features.review_features(make_dataframe(spark, "reviews", []))
    for call in (
        lambda: unpivot(features_df, ["vine", "Vine"]),
        lambda: features.filter_branch(features_df, {"Vine": "true"}),
        lambda: combination_counts(features_df, ["Vine"]),
    ):
        with pytest.raises(ValueError, match="Unknown attributes..'Vine'"):
            call()


def test_output_column_name_collisions_are_rejected(spark):
    with pytest.raises(ValueError, match="rename"):
        combination_counts(spark.range(1).toDF("N"), ["N"])


def test_invalid_reviews_are_logged_or_raise_in_strict_mode(spark, tmp_path, caplog):
    tables = write_tables(
        tmp_path,
        reviews=[
            make_review(),
            make_review(star_rating=None),
            make_review(helpful_votes=None),
        ],
    )
    assert review_features(spark, tables).count() == 1
    assert "2 reviews have no stars or no vote count" in caplog.text
    with pytest.raises(BadInputError, match="2 reviews"):
        review_features(spark, tables, strict=True)


def test_keyed_split_ignores_partitioning_and_keeps_duplicate_keys_together(spark):
    keys_df = spark.range(3000).selectExpr("id % 1000 AS key")
    assignments = [
        set(keyed_split(df, "key").collect())
        for df in (keys_df, keys_df.repartition(7))
    ]
    assert assignments[0] == assignments[1]
    assert len(assignments[0]) == 1000


def test_running_totals_accumulate_across_partitions(spark, with_settings):
    amounts = random.Random(1).choices(range(2**40), k=500)
    df = create_local_df(
        spark, enumerate(amounts), "key INT, amount BIGINT"
    ).repartition(3)
    with with_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    ):
        cumulative_df, totals = running_totals(df, ["key"], ["amount"])
        assert_same_rows(
            cumulative_df,
            zip(range(500), amounts, accumulate(amounts, initial=0), strict=False),
        )
    assert totals == {"amount": sum(amounts)}


@pytest.fixture
def exclusive_or(spark):
    """XOR data: neither column predicts the label alone. Two value pairs would collide if naively concatenated."""
    rows = [
        (a, b, None, (a == "x") != (b == "y")) for a in ("x", "x/") for b in ("y", "/y")
    ]
    return create_local_df(spark, rows, "a STRING, b STRING, c STRING, y BOOLEAN")


def test_pair_gain_detects_feature_interaction(exclusive_or):
    expected = [
        ("a", "b", 4, 1.0, 1.0),
        ("a", "c", 2, 0.0, 0.0),
        ("b", "c", 2, 0.0, 0.0),
    ]
    assert_same_rows(pair_gains(exclusive_or, ["a", "b", "c"], "y"), expected)


def test_forward_selection_breaks_ties_by_input_order(exclusive_or):
    expected = [(1, "b", 2, 1.0), (2, "a", 4, 0.0), (3, "c", 4, 0.0)]
    assert_same_rows(forward_selection(exclusive_or, ["b", "c", "a"], "y"), expected)


def test_ties_select_smallest_cut_point_and_pure_bins_are_not_split(spark):
    df = create_local_df(
        spark, [(1, True), (2, False), (3, False), (4, True)], "x INT, y BOOLEAN"
    )
    cuts_df = cuts.search_cuts(df, "x", "y").drop("gain")
    assert_same_rows(cuts_df, [(2, 1, 3, True), (3, 2, 2, False), (4, 3, 1, False)])
    fine_bins_df, coarse_bins_df = (
        cuts.entropy_bins(df, "x", "y", threshold=threshold) for threshold in (2, 4)
    )
    assert_same_rows(fine_bins_df, [(1, 1, 1, 1, 1), (2, 2, 3, 2, 0), (3, 4, 4, 1, 1)])
    assert_same_rows(coarse_bins_df, [(1, 1, 1, 1, 1), (2, 2, 4, 3, 1)])


def test_roc_auc_gives_ties_half_credit_and_requires_both_classes(spark):
    schema = "score DOUBLE, n_positive BIGINT, n_negative BIGINT"
    roc_df = roc_curve(
        create_local_df(
            spark, [(0.9, 1, 0), (0.5, 1, 0), (0.5, 0, 1), (0.0, 0, 1)], schema
        )
    )
    expected = [(1, 0.5, 0.0, 0.875), (2, 1.0, 0.5, 0.875), (3, 1.0, 1.0, 0.875)]
    assert_same_rows(roc_df.select("position", "tpr", "fpr", "auc"), expected)
    assert_same_rows(
        roc_curve(create_local_df(spark, [(0.5, 2, 0)], schema)),
        [(1, 0.5, 2, 0, 1.0, None, None)],
    )


def mock_cluster_session(settings: dict):
    """Return a mock cluster session whose SparkContext has no checkpoint directory set yet."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: next(reversed(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        workspace.get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session({}))


def test_configured_checkpoint_dir_overrides_previously_set_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    session.sparkContext.setCheckpointDir("file:/local/scratch")
    assert workspace.get_shared_folder(session) == "hdfs:///shared"


def test_work_dirs_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_folder_path(
        spark, "work"
    )


@pytest.mark.parametrize("count", [0, 1, 40, 1000])
def test_most_frequent_returns_exact_top_n_with_ties(spark, count):
    counts_df = spark.range(300).selectExpr("id", "1 + 5000 DIV (1 + id % 70) AS n")
    assert (
        most_frequent(counts_df, "id", count).collect()
        == sorted(counts_df.collect(), key=lambda row: -row.n)[:count]
    )
