"""Tests that sketch, sampling and bootstrap estimates match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, fetch
from tests.made_up import make_edge_case_tables, make_review, write_tables
from treelens.operators.features import MULTIWAY_ATTRIBUTES
from treelens.operators.frames import create_local_df
from treelens.operators.sketches import distinct_estimates, frequent_values
from treelens.plans import common_sql as sql
from treelens.plans import estimates, evaluation_sql
from treelens.plans.features import random_row_split
from treelens.trees.experiments import fit_bagged, predict_majority_vote
from treelens.trees.spec import TreeSpec


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, sample_tables, tmp_path_factory):
    return (
        sample_tables
        if request.param == "sample"
        else write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
    )


def query_features(tables_dir: str, select_sql: str) -> list[tuple]:
    return fetch(tables_dir, sql.query(sql.features(), select_sql))


def test_random_split_is_complete_proportional_and_deterministic(spark, tables):
    rows = random_row_split(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        query_features(tables, "SELECT review_id, helpful_vote FROM features"),
    )
    for labels in ({"Helpful"}, {"Not Helpful"}, {"Helpful", "Not Helpful"}):
        splits = [row.split for row in rows if row.label in labels]
        assert abs(splits.count("train") - 0.8 * len(splits)) <= 2 * math.sqrt(
            len(splits)
        )
    assert random_row_split(spark, tables).collect() == rows


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    exact_counts = fetch(
        tables,
        f"""SELECT coalesce(product_category, 'missing'), attribute, count(value), count(DISTINCT value)
            FROM {sql.unpivot_sql("reviews", estimates.BRANCHING_COLUMNS)} GROUP BY ALL""",
    )
    approx_counts = {
        row[:3]: row.n_values
        for row in estimates.approx_distinct_values(spark, tables).collect()
    }
    assert approx_counts == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2 if row[2] else 0)
        for row in exact_counts
    }


def test_approx_length_deciles_are_within_tolerance(spark, tables):
    lengths = {}
    for category, body in fetch(
        tables, "SELECT coalesce(product_category, 'missing'), review_body FROM reviews"
    ):
        lengths.setdefault(category, []).append(
            len((body or "").encode("utf-16-be")) // 2
        )
    rows = sorted(estimates.approx_length_quantiles(spark, tables).collect())
    expected = [
        (name, decile, len(lengths[name]))
        for name in sorted(lengths)
        for decile in range(1, 10)
    ]
    assert [row[:3] for row in rows] == expected
    assert rows == sorted(rows, key=lambda row: (row.product_category, row.cut))
    for category, decile, n_rows, cut_point in rows:
        sorted_lengths = sorted(lengths[category])
        assert cut_point in sorted_lengths
        assert bisect_left(sorted_lengths, cut_point) <= (decile / 10 + 0.01) * n_rows
        assert bisect_right(sorted_lengths, cut_point) >= (decile / 10 - 0.01) * n_rows


def assert_frequent_values(rows, exact_counts: dict, n_rows: int) -> None:
    approx_counts = {row[:2]: row.n_estimate for row in rows}
    assert {key for key, n in exact_counts.items() if n >= 0.005 * n_rows} <= set(
        approx_counts
    )
    assert all(
        exact_counts[key] >= 0.004 * n_rows
        and abs(n - exact_counts[key]) <= 0.001 * n_rows
        for key, n in approx_counts.items()
    )


def test_approx_frequent_values_finds_all_heavy_hitters(spark, tables):
    unpivoted_sql = sql.unpivot_sql("reviews", estimates.FREQUENT_VALUE_COLUMNS)
    exact_counts = Counter(
        fetch(
            tables,
            f"SELECT attribute, value FROM {unpivoted_sql} WHERE value IS NOT NULL",
        )
    )
    [(n_rows,)] = fetch(tables, "SELECT count(*) FROM reviews")
    assert_frequent_values(
        estimates.approx_frequent_values(spark, tables).collect(), exact_counts, n_rows
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 251 = 1 THEN 'rare' WHEN id % 9 = 2 THEN NULL ELSE string(id) END"
    df = spark.range(300_000, numPartitions=6).selectExpr(
        f"{value_expr} AS v", "NULL AS nothing", "'all' AS part"
    )
    exact_counts = Counter(("v", row.v) for row in df.filter("v IS NOT NULL").collect())
    assert_frequent_values(
        frequent_values(df, ["v", "nothing"]).collect(), exact_counts, 300_000
    )
    distinct_counts = {
        row.attribute: row.n_values
        for row in distinct_estimates(df, ["v", "nothing"], ["part"]).collect()
    }
    assert distinct_counts == {
        "v": pytest.approx(len(exact_counts), rel=0.03),
        "nothing": 0,
    }


def test_sampled_information_gain_is_within_tolerance(spark, tables):
    columns = [*MULTIWAY_ATTRIBUTES, "helpful_vote"]
    values = query_features(tables, f"SELECT {', '.join(columns)} FROM features")
    rows = [dict(zip(columns, row, strict=True)) for row in values]
    label_entropy = brute_force.entropy(row["helpful_vote"] for row in rows)
    sampled_gains = estimates.sampled_information_gain(spark, tables).collect()
    assert sorted(row.attribute for row in sampled_gains) == sorted(MULTIWAY_ATTRIBUTES)
    (n_sample,) = {row.n_sample for row in sampled_gains}
    assert abs(n_sample - 0.1 * len(rows)) <= 1.5 * math.sqrt(len(rows))
    for attribute, _, gain in sampled_gains:
        exact_gain = label_entropy - brute_force.split_entropy(
            rows, attribute, "helpful_vote", "conditional"
        )
        assert gain >= 0
        assert (
            abs(gain - exact_gain)
            <= 2 / math.sqrt(n_sample)
            + len({row[attribute] for row in rows}) / n_sample
        )


def test_bootstrap_interval_matches_clustered_standard_error(spark, tables):
    per_customer_sql = (
        "SELECT count(*), count(*) FILTER (is_right) FROM scored GROUP BY customer_id"
    )
    customer_counts = fetch(
        tables,
        sql.query(
            sql.features(),
            sql.binary_trees_sql(),
            sql.score_trees_sql(),
            per_customer_sql,
        ),
    )
    n_test, n_correct = map(sum, zip(*customer_counts, strict=True))
    accuracy = n_correct / n_test
    std_error = (
        math.hypot(*(correct - accuracy * n for n, correct in customer_counts)) / n_test
    )
    (result,) = estimates.accuracy_bootstrap_interval(spark, tables).collect()
    assert result[:3] == (n_test, n_correct, pytest.approx(accuracy))
    assert result[3:] == pytest.approx(
        (accuracy - 1.96 * std_error, accuracy + 1.96 * std_error),
        abs=std_error + 1 / n_test,
    )


def compute_accuracy(pairs) -> float:
    is_correct = [label == prediction for label, prediction in pairs]
    return sum(is_correct) / len(is_correct)


def test_bagging_accuracy_is_comparable_to_single_tree(spark, tables):
    single_tree_rows = {
        row[:3] for row in fetch(tables, evaluation_sql.UNKNOWN_LEAF_FALLBACK)
    }
    rows = estimates.bagged_id3_vote(spark, tables).collect()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in single_tree_rows])
    for _, _, pos_votes, neg_votes, prediction in rows:
        assert 0 <= pos_votes + neg_votes <= estimates.BAGGED_TREES
        assert prediction == (
            "unknown"
            if pos_votes + neg_votes == 0
            else "Helpful" if pos_votes >= neg_votes else "Not Helpful"
        )
    assert any(row.votes_helpful and row.votes_not_helpful for row in rows)
    assert (
        compute_accuracy((row.label, row.prediction) for row in rows)
        >= compute_accuracy(row[1:] for row in single_tree_rows) - 0.03
    )


def test_bootstrap_sample_sizes_vary_around_training_size_and_ignore_test_rows(spark):
    schema = "a STRING, y STRING, n BIGINT, n_test BIGINT"
    train_counts = [
        (str(i), str(i % 2), n, 0) for i, n in enumerate([1] * 400 + [30, 70, 500])
    ]
    train_and_test_counts = [(*row[:3], 5) for row in train_counts] + [
        ("new", "1", 0, 900)
    ]
    spec = TreeSpec("y", ["a"], threshold=5000)
    sample_sizes = [
        sorted(
            fit_bagged(create_local_df(spark, counts, schema), spec, 8)
            .select("tree_no", "n_rows")
            .collect()
        )
        for counts in (train_counts, train_and_test_counts[::-1])
    ]
    assert sample_sizes[0] == sample_sizes[1]
    assert len({n_rows for _, n_rows in sample_sizes[0]}) > 4
    assert all(
        abs(n_rows - 1000) < 4 * math.sqrt(1000) for _, n_rows in sample_sizes[0]
    )


def test_majority_vote_breaks_ties_by_label_order_and_allows_abstentions(spark):
    leaves = [
        (0, "tie", "yes"),
        (1, "tie", "no"),
        (0, "one", "unknown"),
        (1, "one", "no"),
    ]
    nodes = [
        (0, "", "a", None),
        (1, "", "a", None),
        *((tree_no, f"/a={a}", None, label) for tree_no, a, label in leaves),
    ]
    forest_df = create_local_df(
        spark,
        nodes,
        "tree_no INT, path STRING, split_attribute STRING, prediction STRING",
    )
    df = create_local_df(spark, [("tie",), ("one",), ("none",), (None,)], "a STRING")
    assert_same_rows(
        predict_majority_vote(df, forest_df, 2, ["a"], ["yes", "no"]),
        [
            ("tie", [1, 1], "yes"),
            ("one", [0, 1], "no"),
            ("none", [0, 0], "unknown"),
            (None, [0, 0], "unknown"),
        ],
    )


def numeric_accuracy_gap(spark, tables_dir: str) -> float:
    rows = estimates.numeric_split_tree(spark, tables_dir).collect()
    held_out_rows = query_features(
        tables_dir,
        "SELECT DISTINCT review_id, helpful_vote FROM features WHERE is_test",
    )
    assert_same_rows([row[:2] for row in rows], held_out_rows)
    assert all(
        0 <= row.p_helpful <= 1
        and (row.prediction == "Helpful") == (row.p_helpful >= 0.5)
        for row in rows
    )
    [(*_, binned_accuracy)] = fetch(tables_dir, evaluation_sql.HOLDOUT_ACCURACY)
    return (
        compute_accuracy((row.label, row.prediction) for row in rows) - binned_accuracy
    )


def test_learned_split_accuracy_is_comparable_to_fixed_bins(spark, tables):
    assert numeric_accuracy_gap(spark, tables) >= -0.03


def test_learned_splits_outperform_fixed_bins_on_large_sample(
    spark, large_sample_tables
):
    assert numeric_accuracy_gap(spark, large_sample_tables) > 0


EMPTY_INPUT_RESULTS = {
    "approx_distinct_values": [],
    "approx_length_quantiles": [],
    "approx_frequent_values": [],
    "sampled_information_gain": [(name, 0, None) for name in MULTIWAY_ATTRIBUTES],
    "accuracy_bootstrap_interval": [(0, 0, None, None, None)],
    "bagged_id3_vote": [],
    "numeric_split_tree": [],
}


@pytest.mark.parametrize("name", EMPTY_INPUT_RESULTS)
def test_handles_empty_input(spark, tmp_path, name):
    assert_same_rows(
        getattr(estimates, name)(spark, write_tables(tmp_path)),
        EMPTY_INPUT_RESULTS[name],
    )


def test_handles_empty_training_set(spark, tmp_path, sample_tables):
    [(review_id,)] = query_features(
        sample_tables, "SELECT min(review_id) FROM features WHERE is_test"
    )
    tables_dir = write_tables(tmp_path, reviews=[make_review(review_id=review_id)] * 2)
    assert_same_rows(
        estimates.bagged_id3_vote(spark, tables_dir),
        [(review_id, "Not Helpful", 0, 0, "unknown")],
    )
    assert_same_rows(
        estimates.numeric_split_tree(spark, tables_dir),
        [(review_id, "Not Helpful", 0.0, "Not Helpful")],
    )
    assert_same_rows(
        estimates.accuracy_bootstrap_interval(spark, tables_dir),
        [(2, 0, 0.0, 0.0, 0.0)],
    )
