"""One-pass estimates from fixed-size sketches, for columns with too many distinct values to shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from treelens.functions.sql import quoted
from treelens.operators.frames import aggregate, require_columns, unpivot

# Merge sketches in two tiers so that no single task receives a sketch from every partition of a large scan.
_TIER = "spark_partition_id() DIV 1024 AS tier"

# The count error of a frequent-items sketch with M entries over N rows is at most this factor times N / M.
_FREQUENT_ITEMS_ERROR = 3.5


def distinct_estimates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return (by, attribute, n_rows, n_values) with exact non-null counts and HyperLogLog distinct counts.

    The standard error is about `1.04 / sqrt(2 ** precision)`, or 0.8% by default.
    """
    require_columns(df, columns)
    # Hash the values first because the sketch ignores empty strings and does not support dates.
    hash_exprs = {
        name: f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in columns
    }
    sketch_exprs = [
        f"struct(count({quoted(name)}) AS n, hll_sketch_agg({expr}, {precision}) AS sketch) AS summary_{index}"
        for index, (name, expr) in enumerate(hash_exprs.items())
    ]
    partials_df = aggregate(df.selectExpr("*", _TIER), [*by, "tier"], *sketch_exprs)
    summaries_df = unpivot(
        partials_df,
        {name: f"summary_{index}" for index, name in enumerate(hash_exprs)},
        map(quoted, by),
    )
    estimate_expr = "hll_sketch_estimate(hll_union_agg(value.sketch))"
    return aggregate(
        summaries_df,
        [*by, "attribute"],
        "sum(value.n) AS n_rows",
        f"least({estimate_expr}, sum(value.n)) AS n_values",
    )


def quantile_cuts(
    df: DataFrame,
    value_expr: str,
    by: Sequence[str],
    n_bins: int = 10,
    relative_error: float = 0.001,
) -> DataFrame:
    """Return (by, position, n_rows, cut), the approximate quantiles that split each group into equal-frequency bins.

    Each cut point is an observed value whose rank error is at most `relative_error` times the group's row count.
    """
    probabilities = ", ".join(f"{position / n_bins}D" for position in range(1, n_bins))
    cuts_expr = f"percentile_approx({value_expr}, array({probabilities}), {math.ceil(1 / relative_error)}) AS cuts"
    quantiles_df = aggregate(df, by, "count(*) AS n_rows", cuts_expr)
    exploded_df = quantiles_df.selectExpr("*", "posexplode(cuts) AS (index, cut)")
    return exploded_df.selectExpr(
        *map(quoted, by), "index + 1 AS position", "n_rows", "cut"
    )


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    support: float = 0.005,
    relative_error: float = 0.001,
) -> DataFrame:
    """Return (attribute, value, n_estimate) for non-null values whose relative frequency is at least `support`.

    There are no false negatives, no value below `support - relative_error` is returned, and the count error
    is less than `relative_error` times the row count.
    """
    if not 0 < relative_error < support <= 1:
        raise ValueError(
            f"Expected 0 < error < share <= 1, not error {relative_error} and share {support}"
        )
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (relative_error / 2))
    top_k = math.ceil(1 / (support - relative_error))
    partials_df = aggregate(
        unpivot(df.selectExpr(*map(quoted, columns), _TIER), columns, keep=["tier"]),
        ["attribute", "tier"],
        "count(*) AS n_rows",
        f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch",
    )
    combine_expr = f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"
    merged_df = aggregate(
        partials_df, ["attribute"], "sum(n_rows) AS n_rows", combine_expr
    )
    items_df = merged_df.selectExpr(
        "attribute", "n_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    frequent_df = items_df.filter(
        f"item IS NOT NULL AND count >= {support - relative_error / 2}D * n_rows"
    )
    return frequent_df.selectExpr("attribute", "item AS value", "count AS n_estimate")
