"""Ranks and running totals that avoid shuffling a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, spark_partition_id

from treelens.functions.sql import array_literal, quoted
from treelens.operators.frames import aggregate
from treelens.workspace import materialize


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group in the given SQL order, with a one-based `position`.

    Spark applies the limit in every task before the shuffle, so skewed groups are truncated map-side.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, by))} ORDER BY {order_by})"
    return df.withColumn("position", expr(rank_expr)).filter(f"position <= {limit}")


def top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows in ascending order of the `order_by` expressions, with a one-based `position`."""
    keyed_df = df.selectExpr(
        f"struct({', '.join(order_by)}) AS sort_key", "struct(*) AS entry"
    )
    top_df = aggregate(
        keyed_df.orderBy("sort_key").limit(limit),
        [],
        "sort_array(collect_list(struct(*))) AS entries",
    )
    exploded_df = top_df.selectExpr("posexplode(entries.entry) AS (index, entry)")
    return exploded_df.selectExpr("entry.*", "index + 1 AS position")


def most_frequent(counts_df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Return the `limit` rows of a stored table with the highest positive `n`, breaking ties by ascending key.

    A sort with a limit sends every task's top rows to a single task, which is too expensive when `limit` is large.
    A log-scale histogram of `n`, with 16 bins per doubling, is used to prune rows that cannot qualify first.
    """
    bin_expr = "floor(16 * log2(n))"
    bins = sorted(counts_df.groupBy(expr(bin_expr)).count().collect(), reverse=True)
    cumulative_bins = zip(bins, accumulate(size for _, size in bins), strict=True)
    cutoff_bin = next(
        (bin_id for (bin_id, _), total in cumulative_bins if total >= limit), 0
    )
    return (
        counts_df.filter(f"{bin_expr} >= {cutoff_bin}")
        .orderBy(desc("n"), key_col)
        .limit(limit)
    )


def running_totals(
    df: DataFrame, order_by: Sequence[str], sum_cols: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Add `<column>_before`, the sum over all preceding rows, for each of `sum_cols`. Also return the grand totals.

    `order_by` must uniquely identify a row. Each range partition is summed independently and offset by the
    totals of the preceding partitions; only one subtotal per partition is collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    subtotals_df = aggregate(
        partitioned_df,
        ["range_no"],
        *(f"sum({column}) AS {column}" for column in sum_cols),
    )
    subtotals = {row["range_no"]: row for row in subtotals_df.collect()}
    partition_ids = range(max(subtotals, default=0) + 1)
    window_spec = f"PARTITION BY range_no ORDER BY {', '.join(map(quoted, order_by))} ROWS UNBOUNDED PRECEDING"

    cumulative_exprs, totals = [], {}
    for column in sum_cols:
        partition_sums = [
            subtotals[pid][column] if pid in subtotals else 0 for pid in partition_ids
        ]
        *offsets, totals[column] = accumulate(partition_sums, initial=0)
        offset_expr = (
            f"{array_literal(offsets, dict(subtotals_df.dtypes)[column])}[range_no]"
        )
        cumulative_exprs.append(
            f"{offset_expr} + sum({column}) OVER ({window_spec}) - {column} AS {column}_before"
        )
    return (
        partitioned_df.selectExpr(*map(quoted, df.columns), *cumulative_exprs),
        totals,
    )
