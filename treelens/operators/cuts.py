"""Entropy-based cut points for discretizing an integer column against a binary label.

Rows are aggregated into a histogram with running totals, so the counts on either side of a cut can be derived by
subtraction (Fayyad and Irani, "Multi-Interval Discretization of Continuous-Valued Attributes", 1993).
"""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from treelens.functions.entropy import TIE_TOLERANCE, binary_entropy, snap_to_zero
from treelens.operators.frames import aggregate
from treelens.operators.ordering import running_totals
from treelens.workspace import materialize

# The number of bins can double with each pass; this limit keeps the edges few enough to inline in the query plan.
MAX_PASSES = 10


class _BinEdge(NamedTuple):
    """A boundary between two values, identified by the total and positive row counts below it."""

    rows: int
    positives: int


def _build_histogram(
    df: DataFrame, value_expr: str, positive_expr: str
) -> tuple[DataFrame, list[_BinEdge]]:
    """Return counts and running totals per distinct value, along with the two outer bin edges."""
    labelled_df = df.selectExpr(
        f"{value_expr} AS value", f"{positive_expr} AS positive"
    )
    counts = materialize(
        aggregate(
            labelled_df, ["value"], "count(*) AS n", "count_if(positive) AS positives"
        )
    )
    histogram, totals = running_totals(counts, ["value"], ["n", "positives"])
    return materialize(histogram), [
        _BinEdge(0, 0),
        _BinEdge(totals["n"], totals["positives"]),
    ]


def _assign_bins(
    histogram: DataFrame, bins: list[tuple[_BinEdge, _BinEdge]]
) -> DataFrame:
    """Keep the histogram rows that fall in one of `bins` and add a `bin` struct describing that bin."""
    bin_structs = ", ".join(
        f"struct({number} AS number, {low.rows}L AS n_before, {low.positives}L AS positives_before, "
        f"{high.rows - low.rows}L AS n, {high.positives - low.positives}L AS positives)"
        for number, (low, high) in enumerate(bins, start=1)
    )
    in_bin_predicate = (
        "one -> n_before >= one.n_before AND n_before < one.n_before + one.n"
    )
    return histogram.selectExpr(
        "*", f"explode(filter(array({bin_structs}), {in_bin_predicate})) AS bin"
    )


def _candidate_cuts(
    histogram: DataFrame, bins: list[tuple[_BinEdge, _BinEdge]]
) -> DataFrame:
    """Return every value except each bin's minimum as a candidate cut, with the split's row-weighted entropy."""
    split_counts = _assign_bins(histogram, bins).selectExpr(
        "*",
        "n_before - bin.n_before AS n_below",
        "positives_before - bin.positives_before AS positives_below",
    )
    entropy_below = f"n_below * {binary_entropy('positives_below', 'n_below')}"
    entropy_above = f"(bin.n - n_below) * {binary_entropy('bin.positives - positives_below', 'bin.n - n_below')}"
    return split_counts.filter("n_below > 0").selectExpr(
        "*", "bin.number", f"({entropy_below} + {entropy_above}) / bin.n AS entropy"
    )


def _find_best_edges(candidates: DataFrame) -> list[_BinEdge]:
    """Return the minimum-entropy cut for each bin. Ties go to the smallest cut."""
    min_entropy_df = aggregate(candidates, ["number"], "min(entropy) AS lowest")
    tied_cuts = candidates.join(broadcast(min_entropy_df), "number").filter(
        f"entropy <= lowest + {TIE_TOLERANCE}"
    )
    best_cuts = aggregate(
        tied_cuts,
        ["number"],
        "min(n_before) AS rows",
        "min(positives_before) AS positives",
    )
    return [_BinEdge(row["rows"], row["positives"]) for row in best_cuts.collect()]


def search_cuts(df: DataFrame, value_expr: str, positive_expr: str) -> DataFrame:
    """Score every cut point of `value_expr` by its information gain for the binary label `positive_expr`.

    Columns: cut, n_below (rows below the cut), n_above (remaining rows), gain, is_best.
    """
    histogram, edges = _build_histogram(df, value_expr, positive_expr)
    candidates = _candidate_cuts(histogram, list(pairwise(edges)))
    is_best = (
        " OR ".join(f"n_before = {edge.rows}" for edge in _find_best_edges(candidates))
        or "false"
    )
    gain = snap_to_zero(f"{binary_entropy('bin.positives', 'bin.n')} - entropy")
    return candidates.selectExpr(
        "value AS cut",
        "n_below",
        "bin.n - n_below AS n_above",
        f"{gain} AS gain",
        f"{is_best} AS is_best",
    )


def entropy_bins(
    df: DataFrame,
    value_expr: str,
    positive_expr: str,
    passes: int = 4,
    threshold: int = 500,
) -> DataFrame:
    """Discretize `value_expr` by splitting every impure bin with at least `threshold` rows once per pass.

    Columns: bin_no (1-based, in ascending value order), min_value, max_value, n_rows, n_positive.
    """
    if not 0 <= passes <= MAX_PASSES:
        raise ValueError(f"passes must lie between 0 and {MAX_PASSES}, not {passes}")
    histogram, edges = _build_histogram(df, value_expr, positive_expr)
    for _ in range(passes):
        splittable_bins = [
            (low, high)
            for low, high in pairwise(edges)
            if high.rows - low.rows >= threshold
            and 0 < high.positives - low.positives < high.rows - low.rows
        ]
        if not splittable_bins:
            break
        edges = sorted(
            edges + _find_best_edges(_candidate_cuts(histogram, splittable_bins))
        )
    return aggregate(
        _assign_bins(histogram, list(pairwise(edges))).selectExpr(
            "*", "bin.number AS bin_no"
        ),
        ["bin_no"],
        "min(value) AS min_value",
        "max(value) AS max_value",
        "sum(n) AS n_rows",
        "sum(positives) AS n_positive",
    )
