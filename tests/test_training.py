"""Tests for tree training on arbitrary tables, checked against a brute-force reference implementation."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests import brute_force
from tests.comparison import assert_same_rows
from treelens.operators.counts import combination_counts
from treelens.operators.frames import create_local_df
from treelens.trees import analysis
from treelens.trees.cube import fits_cube
from treelens.trees.nodes import TREE_COLUMNS
from treelens.trees.scoring import score
from treelens.trees.spec import TreeSpec
from treelens.trees.training import validate_requests, fit, fit_with_checkpoints
from treelens.workspace import BROADCAST_BYTES_KEY, materialize

DOMAINS = {
    "a/b": ("", "x=y", "it's"),
    "dotted.name": ("0", "1"),
    "value": ("%2F", "/", "\\"),
    "label": ("red", "green", "blue"),
}
ATTRIBUTES = tuple(DOMAINS)[:3]
SPEC = TreeSpec("label", ATTRIBUTES, threshold=6)


def random_rows(seed: int, count: int) -> list[dict]:
    """Generate rows from a random subset of each domain, so that ties and empty branches are common."""
    rng = random.Random(seed)
    subsets = {
        name: rng.sample(values, rng.randint(2, len(values)))
        for name, values in DOMAINS.items()
    }
    return [
        {
            "group": seed,
            **{name: rng.choice(values) for name, values in subsets.items()},
        }
        for _ in range(count)
    ]


def make_dataframe(spark, rows: list[dict]):
    schema = "group INT, " + ", ".join(f"`{name}` STRING" for name in DOMAINS)
    return create_local_df(spark, [tuple(row.values()) for row in rows], schema)


@pytest.mark.parametrize("criterion", ["joint", "conditional"])
@pytest.mark.parametrize(
    ("domains", "uses_cube"),
    [
        (DOMAINS, True),
        ({name: DOMAINS[name] for name in ATTRIBUTES}, False),
        (None, False),
    ],
    ids=["cube", "levels with declared values", "levels with observed values"],
)
def test_random_trees_match_brute_force(spark, criterion, domains, uses_cube):
    spec = replace(SPEC, criterion=criterion, domains=domains)
    assert fits_cube(spec) == uses_cube
    groups = {seed: random_rows(seed, 1 + seed % 70) for seed in range(140)}
    df = make_dataframe(spark, [row for group in groups.values() for row in group])
    expected = [
        (seed, *node)
        for seed, group in groups.items()
        for node in brute_force.grow(group, spec)
    ]
    assert_same_rows(fit(df, spec, ["group"]).select("group", *TREE_COLUMNS), expected)


@pytest.mark.parametrize("domains", [DOMAINS, None], ids=["cube", "levels"])
def test_fit_supports_null_group_key(spark, domains):
    spec = replace(SPEC, domains=domains)
    rows = random_rows(3, 60)
    nodes = fit(
        make_dataframe(spark, [{**row, "group": None} for row in rows]), spec, ["group"]
    )
    assert_same_rows(nodes.select(*TREE_COLUMNS), brute_force.grow(rows, spec))


def test_fits_prunes_and_scores_deep_tree(spark):
    attributes = [f"a{i}" for i in range(28)]
    rows = [{**dict.fromkeys(attributes, "0"), "y": "no"}]
    rows += [{**rows[0], name: "1", "y": "yes"} for name in attributes]
    df = create_local_df(
        spark,
        [tuple(row.values()) for row in rows],
        ", ".join(f"{name} STRING" for name in rows[0]),
    )
    spec = TreeSpec("y", attributes, threshold=1, criterion="conditional")
    nodes = fit(
        df.selectExpr("*", "explode(array(false, true)) AS is_test"),
        spec,
        held_out="is_test",
    )
    pruned = materialize(analysis.prune(nodes))
    assert_same_rows(pruned.select(*TREE_COLUMNS), brute_force.grow(rows, spec))
    assert all(
        row.prediction == row.y for row in score(df, pruned, attributes).collect()
    )


def test_tree_is_unchanged_with_broadcast_disabled(spark, with_settings):
    rows = random_rows(5, 300)
    with with_settings(
        {BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        nodes = (
            fit(make_dataframe(spark, rows).repartition(7), SPEC)
            .select(*TREE_COLUMNS)
            .collect()
        )
    assert_same_rows(nodes, brute_force.grow(rows, SPEC))


@pytest.mark.parametrize("domains", [DOMAINS, None], ids=["cube", "levels"])
def test_held_out_rows_are_evaluated_without_affecting_training(spark, domains):
    spec = replace(SPEC, domains=domains)
    train_rows = random_rows(1, 80)
    test_rows = random_rows(2, 200) + [
        {**random_rows(2, 1)[0], name: "unheard of"} for name in DOMAINS
    ]
    expected = brute_force.grow(train_rows, spec)
    nodes = fit(
        make_dataframe(spark, train_rows + test_rows), spec, held_out="group = 2"
    )
    assert_same_rows(nodes.select(*TREE_COLUMNS), expected)

    predictions = [
        (brute_force.find_terminal_node(expected, row)[3], row["label"])
        for row in test_rows
    ]
    result = analysis.summary(nodes).first()
    assert result.n_test == len(test_rows)
    assert result.n_correct == sum(
        prediction == label for prediction, label in predictions
    )
    assert result.n_unknown == sum(
        prediction == "unknown" for prediction, _ in predictions
    )


@pytest.mark.parametrize("domains", [DOMAINS, None], ids=["declared", "observed"])
def test_degenerate_inputs_produce_single_leaf(spark, domains):
    spec = replace(SPEC, domains=domains, threshold=0)
    rows = [
        {**row, "label": label}
        for row, label in zip(random_rows(1, 4), ["red", "green"] * 2, strict=True)
    ]
    cases = [
        ([], spec, ("unknown", 0)),
        (rows[::2], spec, ("red", 2)),
        (rows, replace(spec, attributes=()), ("green", 4)),
    ]
    for case_rows, case_spec, leaf in cases:
        assert_same_rows(
            fit(make_dataframe(spark, case_rows), case_spec).select(*TREE_COLUMNS),
            [("", 0, None, *leaf)],
        )


@pytest.mark.parametrize(
    ("domains", "change"),
    [
        (DOMAINS, {"value": "undeclared"}),
        (DOMAINS, {"label": None}),
        (None, {"value": None}),
        (None, {"label": None}),
    ],
)
def test_null_or_undeclared_training_value_raises(spark, domains, change):
    rows = random_rows(1, 20)
    with pytest.raises(PySparkException, match="null or undeclared"):
        fit(
            make_dataframe(spark, [*rows, {**rows[0], **change}]),
            replace(SPEC, domains=domains),
        ).collect()


def test_invalid_spec_fails_fast(spark):
    with pytest.raises(ValueError, match="Label"):
        fit(make_dataframe(spark, []), TreeSpec("Label", ATTRIBUTES))
    with pytest.raises(ValueError, match="photo_count"):
        TreeSpec("label", ["photo_count"], domains=DOMAINS)
    with pytest.raises(ValueError, match="gini"):
        TreeSpec("label", ATTRIBUTES, criterion="gini")


def test_validate_requests_flags_invalid_requests(spark):
    requests = [
        (1, "a", ["b", "b", "a"], 0, None),
        (2, "a", [], 5, None),
        (3, "A", ["b"], 5, "unknown_target"),
        (4, "a", ["b", None], 5, "unknown_attribute"),
        (5, "a", ["c"], 5, "unknown_attribute"),
        (6, "a", ["b"], None, "incomplete"),
    ]
    schema = "setting_id BIGINT, target_name STRING, attribute_names ARRAY<STRING>, threshold INT"
    assert_same_rows(
        validate_requests(
            create_local_df(spark, [row[:-1] for row in requests], schema), ["a", "b"]
        ),
        requests,
    )


def test_pruning_by_threshold_matches_retraining(spark):
    rows = random_rows(5, 200)
    thresholds = (6, 17, 70, 200, 201)
    pruned = analysis.prune_by_thresholds(
        fit(make_dataframe(spark, rows), SPEC), thresholds
    ).select("threshold", *TREE_COLUMNS)
    expected = [
        (size, *node)
        for size in thresholds
        for node in brute_force.grow(rows, replace(SPEC, threshold=size))
    ]
    assert_same_rows(pruned, expected)


def _files(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_training_resumes_from_checkpoints_without_recomputing_levels(spark, tmp_path):
    rows = random_rows(5, 200)
    counts = combination_counts(make_dataframe(spark, rows), SPEC.columns)
    expected = brute_force.grow(rows, SPEC)
    checkpoint_mtimes, n_runs, nodes = {}, 0, None
    while nodes is None:
        nodes = fit_with_checkpoints(counts, SPEC, str(tmp_path), most_levels=1)
        assert checkpoint_mtimes.items() < _files(tmp_path).items()
        checkpoint_mtimes = _files(tmp_path)
        n_runs = n_runs + 1
    assert n_runs == 1 + max(node[1] for node in expected)
    assert_same_rows(nodes.select(*TREE_COLUMNS), expected)

    assert_same_rows(
        fit_with_checkpoints(counts, SPEC, str(tmp_path)).select(*TREE_COLUMNS),
        expected,
    )
    assert _files(tmp_path) == checkpoint_mtimes


def test_partially_written_level_is_recomputed(spark, tmp_path):
    rows = random_rows(5, 200)
    counts = combination_counts(make_dataframe(spark, rows), SPEC.columns)
    fit_with_checkpoints(counts, SPEC, str(tmp_path), most_levels=1)
    # Simulate the partial output left by a crash during a write.
    (tmp_path / "levels" / "000001").mkdir()
    (tmp_path / "levels" / "000001" / "part-0.parquet").write_text("half a file")
    assert_same_rows(
        fit_with_checkpoints(counts, SPEC, str(tmp_path)).select(*TREE_COLUMNS),
        brute_force.grow(rows, SPEC),
    )


def test_rejects_checkpoints_from_different_data_or_spec(spark, tmp_path):
    counts, other_counts = (
        combination_counts(make_dataframe(spark, random_rows(seed, 50)), SPEC.columns)
        for seed in (5, 6)
    )
    fit_with_checkpoints(counts, SPEC, str(tmp_path), most_levels=1)
    for input_counts, spec in (
        (other_counts, SPEC),
        (counts, replace(SPEC, threshold=7)),
    ):
        with pytest.raises(ValueError, match="other rows or settings"):
            fit_with_checkpoints(input_counts, spec, str(tmp_path))
