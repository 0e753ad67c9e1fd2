"""Tests against independently computed values, to catch formulas that are wrong in both Spark and SQL."""

from dataclasses import replace

import pytest

from tests.comparison import assert_same_rows
from treelens.operators.counts import most_common_values, value_counts
from treelens.operators.features import ATTRIBUTES, FEATURES, LABEL
from treelens.operators.frames import create_local_df
from treelens.operators.gain import information_gain
from treelens.trees.analysis import rules
from treelens.trees.spec import HELPFULNESS_TREE
from treelens.trees.training import fit_counts, create_level_grower

# The feature counts of a worked example with 49 reviews.
EXAMPLE = [
    ("high", "long", False, False, "Helpful", 1),
    ("high", "long", False, False, "Not Helpful", 2),
    ("high", "long", False, True, "Helpful", 3),
    ("high", "long", False, True, "Not Helpful", 4),
    ("high", "long", True, False, "Not Helpful", 1),
    ("high", "short", False, False, "Helpful", 2),
    ("high", "short", False, True, "Helpful", 3),
    ("high", "short", False, True, "Not Helpful", 26),
    ("low", "long", False, True, "Helpful", 1),
    ("low", "long", False, True, "Not Helpful", 2),
    ("low", "short", False, True, "Helpful", 2),
    ("low", "short", False, True, "Not Helpful", 2),
]

VERIFIED_RULE_PREFIX = "verified_purchase = true AND "
RULES_AT_THRESHOLD_10 = {
    "joint": [
        (VERIFIED_RULE_PREFIX + "star_rating = low", "Not Helpful", 7),
        (
            VERIFIED_RULE_PREFIX
            + "star_rating = high AND review_length = short AND vine = true",
            "unknown",
            0,
        ),
        (
            VERIFIED_RULE_PREFIX
            + "star_rating = high AND review_length = short AND vine = false",
            "Not Helpful",
            29,
        ),
        (
            VERIFIED_RULE_PREFIX + "star_rating = high AND review_length = long",
            "Not Helpful",
            7,
        ),
        ("verified_purchase = false", "Helpful", 6),
    ],
    "conditional": [
        (
            VERIFIED_RULE_PREFIX + "review_length = short AND star_rating = low",
            "Helpful",
            4,
        ),
        (
            VERIFIED_RULE_PREFIX
            + "review_length = short AND star_rating = high AND vine = true",
            "unknown",
            0,
        ),
        (
            VERIFIED_RULE_PREFIX
            + "review_length = short AND star_rating = high AND vine = false",
            "Not Helpful",
            29,
        ),
        (
            VERIFIED_RULE_PREFIX + "review_length = long AND star_rating = low",
            "Not Helpful",
            3,
        ),
        (
            VERIFIED_RULE_PREFIX + "review_length = long AND star_rating = high",
            "Not Helpful",
            7,
        ),
        ("verified_purchase = false", "Helpful", 6),
    ],
}


@pytest.fixture
def counts(spark):
    df = create_local_df(
        spark, EXAMPLE, "a STRING, b STRING, c BOOLEAN, d BOOLEAN, e STRING, n BIGINT"
    )
    return df.toDF(*FEATURES, "n")


@pytest.mark.parametrize("weight", ["n", "n * 100000000000"])
def test_entropies_and_gains_match_known_values_at_any_weight_scale(counts, weight):
    expected = {
        "star_rating": (0.591672779, 0.791513051, 0.011577925, 0.019833879),
        "review_length": (0.863120569, 0.840294624, -0.037203648, 0.018774920),
        "vine": (0.143726170, 0.809386667, -0.006295691, 0.008369548),
        "verified_purchase": (0.536359651, 0.775525929, 0.027565047, 0.031125204),
    }
    gains = information_gain(counts, ATTRIBUTES, LABEL, weight=weight).collect()
    assert {row.attribute for row in gains} == set(expected)
    for row in gains:
        actual = (
            row.attribute_entropy,
            row.joint_entropy,
            row.joint_gain,
            row.conditional_gain,
        )
        assert actual == pytest.approx(expected[row.attribute], abs=1e-9)
        assert row.label_entropy == pytest.approx(0.803090976, abs=1e-9)


def test_joint_split_entropy_for_another_target(counts):
    (row,) = information_gain(
        counts, ["review_length"], "star_rating", weight="n"
    ).collect()
    assert row.joint_entropy == pytest.approx(0.717983672393802, abs=1e-14)
    assert row.conditional_entropy == pytest.approx(0.580391, abs=1e-6)


def test_most_common_value_per_feature(counts):
    assert_same_rows(
        most_common_values(value_counts(counts, FEATURES, weight="n")),
        zip(
            FEATURES,
            ["high", "short", "false", "true", "Not Helpful"],
            [42, 35, 48, 43, 37],
            strict=True,
        ),
    )


@pytest.mark.parametrize("criterion", RULES_AT_THRESHOLD_10)
def test_fit_counts_and_level_grower_produce_expected_trees(counts, criterion):
    spec = replace(HELPFULNESS_TREE, threshold=10, criterion=criterion)
    for nodes_df in (
        fit_counts(counts, spec),
        create_level_grower(counts, spec).node_table(),
    ):
        assert_same_rows(
            rules(nodes_df).drop("confidence"), RULES_AT_THRESHOLD_10[criterion]
        )


def test_row_count_below_threshold_produces_single_leaf(counts):
    assert_same_rows(
        rules(fit_counts(counts, HELPFULNESS_TREE)), [("", "Not Helpful", 49, 37 / 49)]
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        pytest.param("aY bN", (1, 0.5, 1), id="perfect"),
        pytest.param("aY aN", (1, 0, 0), id="constant"),
        pytest.param("aY aN bY bN cY cN dY dN", (1, 0.25, 0), id="unrelated"),
        pytest.param(
            "aY aN aN aN bY bN bN bN",
            (0.811278124, -0.094360938, 0),
            id="unrelated and skewed",
        ),
    ],
)
def test_joint_gain_differs_from_mutual_information(spark, pairs, expected):
    df = create_local_df(spark, map(tuple, pairs.split()), "x STRING, y STRING")
    (row,) = information_gain(df, ["x"], "y", labels=["Y", "N"]).collect()
    assert (row.label_entropy, row.joint_gain, row.conditional_gain) == pytest.approx(
        expected, abs=1e-9
    )
