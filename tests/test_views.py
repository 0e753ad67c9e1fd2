"""Tests for per-review queries on reviews with null ratings or vote counts."""

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import make_review, write_tables
from treelens.plans.index import all_queries

INCOMPLETE_REVIEWS = [
    make_review(
        review_id="no stars",
        star_rating=None,
        helpful_votes=2,
        vine="Y",
        review_body=None,
    ),
    make_review(
        review_id="no votes", star_rating=1, helpful_votes=None, verified_purchase=None
    ),
]


@pytest.mark.parametrize(
    ("name", "without_stars", "without_votes"),
    [
        ("bin_star_rating", (None, None), (1, "low")),
        ("bin_review_length", (0, "short"), (6, "short")),
        ("flag_vine", ("Y", True), ("N", False)),
        ("flag_verified_purchase", ("Y", True), (None, False)),
        ("label_helpful", (2, "Helpful"), (None, None)),
        ("tree_predict", (None,), ("Helpful",)),
    ],
)
def test_returns_one_row_per_review(
    spark, tmp_path, name, without_stars, without_votes
):
    complete = [
        make_review(review_id=f"R{n}", star_rating=5 - 4 * (n % 2), helpful_votes=n % 2)
        for n in range(800)
    ]
    rows = all_queries()[name](
        spark, write_tables(tmp_path, reviews=complete + INCOMPLETE_REVIEWS)
    ).collect()
    assert len(rows) == 802
    expected = [("no stars", *without_stars), ("no votes", *without_votes)]
    assert_same_rows([row for row in rows if row.review_id.startswith("no")], expected)
