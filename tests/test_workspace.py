"""Tests for scratch space cleanup, atomic publishing and skewed joins."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows
from treelens.operators.joins import ROWS_PER_SLICE_CONF, grid_join, salted_join
from treelens.plans.index import all_queries
from treelens.sources.results import load_table, publishing, save_table
from treelens.workspace import ScratchScope, materialize, get_shared_folder, store

LARGE_SCALE_CONF = {
    ROWS_PER_SLICE_CONF: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def list_scratch_paths(spark) -> set[Path]:
    return set(Path(urlparse(get_shared_folder(spark)).path).iterdir())


def test_scratch_scope_deletes_its_data_unless_retained(spark):
    unscoped_df = store(spark.range(1))
    initial_paths = list_scratch_paths(spark)
    with ScratchScope():
        with ScratchScope() as inner_scope:
            retained_df = inner_scope.keep(store(materialize(spark.range(5))))
        assert (
            retained_df.count() == 5
            and len(list_scratch_paths(spark) - initial_paths) == 1
        )
    assert list_scratch_paths(spark) <= initial_paths and unscoped_df.count() == 1


@pytest.mark.parametrize(
    "name", ["helpfulness_tree_job", "merge_review_feed", "stream_score_reviews"]
)
def test_job_cleans_up_scratch_data_and_keeps_output(
    spark, sample_tables, tmp_path, name
):
    initial_paths = list_scratch_paths(spark)
    result = all_queries()[name](spark, sample_tables, output=str(tmp_path))
    assert list_scratch_paths(spark) <= initial_paths and not result.isEmpty()


def test_publishing_is_atomic_with_snapshot_isolation(spark, tmp_path):
    output = str(tmp_path)
    get_row_counts = lambda: [
        load_table(spark, str(tmp_path), name).count() for name in "abc"
    ]
    original_dfs = [save_table(spark.range(1), output, name) for name in "abc"]
    with pytest.raises(InterruptedError), publishing(spark, output) as version:
        version.save(spark.range(9), "a")
        raise InterruptedError
    with publishing(spark, output) as version:
        version.save(spark.range(2), "a")
        assert get_row_counts() == [1, 1, 1]
        version.save(spark.range(2), "b")
    assert get_row_counts() == [2, 2, 1] and original_dfs[0].count() == 1
    assert len(list((tmp_path / "versions").iterdir())) == 4


def max_partition_rows(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_balanced_partitions(
    spark, with_settings, how
):
    left = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    right = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    expected = left.join(right, "key", how).collect()
    with with_settings(LARGE_SCALE_CONF):
        joined = salted_join(left, right, ["key"], how)
        assert_same_rows(joined, expected)
        assert max_partition_rows(joined) < 400


def test_grid_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, with_settings
):
    left, right = (
        spark.range(200).selectExpr("IF(id < 100, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    expected = left.join(right, "key").collect()
    with with_settings(LARGE_SCALE_CONF):
        joined = grid_join(left, right, ["key"])
        assert_same_rows(joined, expected)
        assert max_partition_rows(joined) < len(expected) / 3
