"""Tests for decision tree scoring and the `pyspark.ml` estimator."""

import random
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer

from tests import brute_force
from tests.comparison import assert_same_rows
from tests.made_up import make_dataframe, make_review
from treelens import ID3Classifier, ID3Model, TreeSpec, score
from treelens.jobs.scoring import PREDICTIONS_TABLE, score_reviews
from treelens.operators.frames import create_local_df
from treelens.reporting import BadInputError
from treelens.sources.results import load_table
from treelens.trees import scoring
from treelens.trees.ready_made import PREDEFINED_LEAVES
from treelens.workspace import BROADCAST_BYTES_KEY

COLUMN_NAMES = ("a", "b=c", "path", "y")
VALUES = ("", "/", "%2F", "=", "it's", "\U0001f600")
SCHEMA = ", ".join(f"`{name}` STRING" for name in COLUMN_NAMES)
NODE_SCHEMA = (
    "path STRING, depth INT, split_attribute STRING, prediction STRING, n_rows BIGINT"
)


def random_rows(seed: int, count: int) -> list[dict]:
    rng = random.Random(seed)
    return [{name: rng.choice(VALUES) for name in COLUMN_NAMES} for _ in range(count)]


def make_tree_with_missing_nodes(seed: int) -> list[tuple]:
    """Build a tree of a hundred or more nodes and drop about 10% of them to create orphans and missing branches."""
    rng = random.Random(seed)
    nodes = brute_force.grow(
        random_rows(seed, 600), TreeSpec("y", COLUMN_NAMES[:3], threshold=15)
    )
    return [node for node in nodes if node[0] == "" or rng.random() > 0.1]


def expected_score(nodes: list[tuple], row: dict) -> tuple:
    path, _, attribute, prediction, _ = brute_force.find_terminal_node(nodes, row) or (
        None,
        0,
        "no root",
        None,
        0,
    )
    return (*row.values(), path, "no_branch" if attribute else "scored", prediction)


@pytest.mark.parametrize(
    ("inline_nodes", "broadcast_bytes"),
    [(1000, 10**6), (8, 10**6), (1, 2000), (1, -1)],
    ids=[
        "one expression",
        "expression and broadcasts",
        "broadcasts and shuffles",
        "shuffles",
    ],
)
def test_all_scoring_strategies_match_reference_traversal(
    spark, monkeypatch, with_settings, inline_nodes, broadcast_bytes
):
    monkeypatch.setattr(scoring, "INLINE_NODES", inline_nodes)
    nodes = make_tree_with_missing_nodes(1)
    rows = random_rows(2, 400)
    with with_settings(
        {
            BROADCAST_BYTES_KEY: str(broadcast_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        input_df = create_local_df(spark, [tuple(row.values()) for row in rows], SCHEMA)
        scored_rows = score(
            input_df, create_local_df(spark, nodes, NODE_SCHEMA), COLUMN_NAMES[:3]
        ).collect()
    assert_same_rows(scored_rows, [expected_score(nodes, row) for row in rows])


def test_rows_are_scored_with_the_tree_for_their_group(spark):
    trees = {
        1: make_tree_with_missing_nodes(1),
        None: make_tree_with_missing_nodes(2),
        3: [],
    }
    rows = random_rows(3, 100)
    nodes_df = create_local_df(
        spark,
        [(key, *node) for key, tree in trees.items() for node in tree],
        f"g INT, {NODE_SCHEMA}",
    )
    input_df = create_local_df(
        spark,
        [(key, *row.values()) for key in trees for row in rows],
        f"g INT, {SCHEMA}",
    )
    expected = [
        (key, *expected_score(tree, row)) for key, tree in trees.items() for row in rows
    ]
    assert_same_rows(score(input_df, nodes_df, COLUMN_NAMES[:3], ["g"]), expected)


def test_predefined_tree_is_complete(spark):
    nodes = scoring.tree_from_leaves(spark, PREDEFINED_LEAVES).collect()
    labels = [node.prediction for node in nodes]
    assert [
        labels.count(label) for label in (None, "Helpful", "Not Helpful", "unknown")
    ] == [15, 7, 6, 3]


def test_leaves_with_conflicting_ancestor_splits_are_rejected(spark):
    with pytest.raises(ValueError, match="disagree"):
        scoring.tree_from_leaves(spark, {"/a=1": "yes", "/b=1": "no"})


def test_scoring_job_logs_missing_branches_or_raises_in_strict_mode(
    spark, tmp_path, caplog
):
    tree = scoring.tree_from_leaves(spark, {"/stars=5": "Helpful"})
    reviews_df = make_dataframe(
        spark,
        "reviews",
        [
            make_review(),
            make_review(review_id="R2", star_rating=1),
            make_review(star_rating=None),
        ],
    )
    expected = [("R1", "/stars=5", "scored", "Helpful"), ("R2", "", "no_branch", None)]
    assert_same_rows(score_reviews(reviews_df, tree, str(tmp_path)), expected)
    assert "1 reviews have a value for which the tree has no branch" in caplog.text
    with pytest.raises(BadInputError):
        score_reviews(reviews_df, tree, str(tmp_path), strict=True)
    assert_same_rows(load_table(spark, str(tmp_path), PREDICTIONS_TABLE), expected)


@pytest.fixture
def weather(spark):
    conditions = product(("sun", "rain"), (True, False), (5.0, 25.0))
    rows = [
        (sky, windy, heat, sky == "sun" and not windy)
        for sky, windy, heat in conditions
    ]
    return create_local_df(
        spark, rows, "sky STRING, windy BOOLEAN, heat DOUBLE, label BOOLEAN"
    )


def test_estimator_supports_pipeline_save_and_load(weather, tmp_path):
    stages = [
        Bucketizer(splits=[-50, 0, 20, 50], inputCol="heat", outputCol="band"),
        ID3Classifier(
            inputCols=["band", "sky", "windy"],
            threshold=1,
            criterion="conditional",
            predictionCol="guess",
        ),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "untrained"))
    Pipeline.load(str(tmp_path / "untrained")).fit(weather).save(
        str(tmp_path / "trained")
    )
    model = PipelineModel.load(str(tmp_path / "trained"))
    predictions_df = model.transform(weather)
    assert predictions_df.columns == [*weather.columns, "band", "guess"]
    assert [row.guess for row in predictions_df.collect()] == [
        str(row.label).lower() for row in weather.collect()
    ]
    assert isinstance(model.stages[1], ID3Model)
    assert ("sky = sun AND windy = false", "true", 2, 1.0) in model.stages[
        1
    ].rules.collect()


@pytest.mark.parametrize("sky", ["'snow'", "CAST(NULL AS STRING)"])
def test_unseen_value_raises_or_predicts_null_per_handle_invalid(weather, sky):
    model = ID3Classifier(inputCols=["sky"], threshold=1).fit(weather)
    unseen_df = weather.selectExpr(f"{sky} AS sky")
    with pytest.raises(PySparkException, match="no branch for sky"):
        model.transform(unseen_df).collect()
    assert {
        row.prediction
        for row in model.transform(unseen_df, {model.handleInvalid: "keep"}).collect()
    } == {None}
