"""Tests for physical plan properties that matter on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.comparison import assert_same_rows
from treelens.operators.features import ATTRIBUTES, MULTIWAY_FEATURES
from treelens.plans.index import all_queries
from treelens.plans.inputs import multiway_counts, read_features, read_multiway_features
from treelens.sources.tables import read_models
from treelens.trees.catalogue import get_latest_model
from treelens.trees.ready_made import PREDEFINED_LEAVES
from treelens.trees.scoring import score, tree_from_leaves
from treelens.trees.spec import MULTIWAY_TREE
from treelens.trees.training import create_level_grower
from treelens.workspace import BROADCAST_BYTES_KEY, broadcast_if_small

# HotSpot interprets methods larger than this instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def get_explain_output(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.fixture
def plan_of(spark, sample_tables):
    return lambda name: get_explain_output(all_queries()[name](spark, sample_tables))


@pytest.mark.parametrize(
    "name",
    [
        "review_features",
        "multiway_features",
        "select_attribute",
        "filter_branch",
        "holdout_predictions",
    ],
)
def test_row_wise_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "tree_rules",
        "confusion_matrix",
        "cross_validation",
        "id3_fit_per_category",
        "information_gain",
        "gain_matrix",
        "rolling_monthly_gain",
        "column_entropy",
        "leaf_decision",
        "review_file_report",
    ],
)
def test_queries_use_one_scan_without_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_nodes(plan, "Scan parquet") == 1
    assert not re.search("Join|Cartesian|Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name", ["best_split", "most_common_value", "review_file_report"]
)
def test_grouped_aggregations_use_one_shuffle(plan_of, name):
    assert count_nodes(plan_of(name), "Exchange") == 1


@pytest.mark.parametrize(
    "name",
    [
        "train_test_split",
        "entropy_by_customer",
        "high_cardinality_gain",
        "pair_label_prediction",
    ],
)
def test_unused_review_body_is_pruned_and_filters_are_pushed_down(plan_of, name):
    plan = plan_of(name)
    assert "review_body" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(helpful_votes\)", plan)


@pytest.mark.parametrize("name", ["top_values", "rank_product_reviews"])
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "expand_node",
        "saved_tree_agreement",
        "logged_run_accuracy",
        "value_counts",
        "feed_drift",
    ],
)
def test_all_joins_are_equi_joins(plan_of, name):
    assert not re.search("NestedLoop|Cartesian", plan_of(name))


@pytest.mark.parametrize(
    ("name", "scans"), [("expand_node", 1), ("value_counts", 1), ("feed_drift", 2)]
)
def test_self_joins_reuse_scans(plan_of, with_settings, name, scans):
    with with_settings({"spark.sql.adaptive.enabled": "false"}):
        assert count_nodes(plan_of(name), "Scan parquet") == scans


def test_growing_a_tree_level_uses_two_shuffles(spark, sample_tables):
    grower = create_level_grower(multiway_counts(spark, sample_tables), MULTIWAY_TREE)
    assert count_nodes(get_explain_output(grower.decide(grower.roots)), "Exchange") == 2


def test_line_numbering_avoids_single_partition_shuffle(plan_of):
    assert "SinglePartition" not in plan_of("skip_header")


def test_small_tree_scoring_avoids_joins_and_shuffles(spark, sample_tables):
    scored_df = score(
        read_features(spark, sample_tables),
        tree_from_leaves(spark, PREDEFINED_LEAVES),
        ATTRIBUTES,
    )
    assert not re.search("Join|Exchange", get_explain_output(scored_df))


def test_large_tree_scoring_avoids_shuffles_and_stays_under_jit_limit(
    spark, sample_tables, with_settings
):
    with with_settings({"spark.sql.adaptive.enabled": "false"}):
        tree = get_latest_model(read_models(spark, sample_tables))
        scored_df = score(
            read_multiway_features(spark, sample_tables), tree, MULTIWAY_FEATURES
        )
        assert count_nodes(get_explain_output(scored_df), "Exchange") == 0
        method_sizes = map(
            int,
            re.findall(
                r"maxMethodCodeSize:(\d+)", get_explain_output(scored_df, "codegen")
            ),
        )
    assert max(method_sizes) < MAX_JIT_METHOD_BYTES


def test_skewed_branch_uses_skew_join_when_level_cannot_be_broadcast(
    spark, with_settings
):
    tree = tree_from_leaves(spark, {f"/a={value}": "yes" for value in range(200)})
    df = spark.range(90_000, numPartitions=12).selectExpr(
        "md5(string(id)) AS t", "IF(id % 3 = 0, 0, id % 200) AS a"
    )
    skew_join_conf = {
        BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with with_settings(skew_join_conf):
        scored_df = score(df, tree, ["a"])
        assert scored_df.toArrow()["prediction"].to_pylist() == ["yes"] * 90_000
        assert "skew=true" in get_explain_output(scored_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000_000, True), (1000, False)])
def test_join_side_is_broadcast_only_if_measured_size_is_within_limit(
    spark, with_settings, limit, is_broadcast
):
    with with_settings(
        {BROADCAST_BYTES_KEY: str(limit), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = spark.range(10**6).join(broadcast_if_small(spark.range(1000)), "id")
        assert ("BroadcastHashJoin" in get_explain_output(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "name", ["skip_header", "sampled_information_gain", "accuracy_bootstrap_interval"]
)
def test_result_is_unchanged_after_all_shuffle_output_is_lost(
    spark, sample_tables, name
):
    result_df = all_queries()[name](spark, sample_tables)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)
