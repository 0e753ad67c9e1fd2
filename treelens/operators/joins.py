"""Skew-aware joins for data in which a few hot keys may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from treelens.functions.sql import quoted
from treelens.operators.frames import (
    aggregate,
    row_hash,
    create_local_df,
    get_shuffle_partitions,
)
from treelens.workspace import Measured, fits_broadcast

ROWS_PER_SLICE_CONF = "spark.treelens.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 10_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def lookup_join(
    df: DataFrame,
    lookup: Measured,
    join_keys: Sequence[str],
    how: str = "left",
    load: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key. Broadcast it if it fits, otherwise use `salted_join`."""
    if fits_broadcast(df.sparkSession, lookup.n_bytes):
        return df.join(broadcast(lookup.rows), list(join_keys), how)
    return salted_join(df, lookup.rows, join_keys, how, load)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    load: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `left_df` and replicates the matching rows of `right_df`.

    `how` must be a join type that drops unmatched rows of `right_df`. `load` holds the join keys and their
    workload `n`; without it `left_df` is counted by key, so it should be cheap to scan twice. The salt is a
    row hash, so it is deterministic across task retries.
    """
    hot_keys = (
        _find_hot_keys(left_df, join_keys)
        if load is None
        else _find_hot_keys(load, join_keys, weight="n")
    )
    left_df, right_df, salt_cols = _salt_hot_keys(
        left_df, right_df, join_keys, hot_keys, "row salt"
    )
    return left_df.join(right_df, [*join_keys, *salt_cols], how).drop(*salt_cols)


def grid_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run an inner join that salts hot keys on both sides. Each pair of left and right slices is joined once."""
    left_hot_keys = _find_hot_keys(left_df, join_keys)
    right_hot_keys = _find_hot_keys(right_df, join_keys)
    left_df, right_df, left_salts = _salt_hot_keys(
        left_df, right_df, join_keys, left_hot_keys, "left salt"
    )
    right_df, left_df, right_salts = _salt_hot_keys(
        right_df, left_df, join_keys, right_hot_keys, "right salt"
    )
    return left_df.join(right_df, [*join_keys, *left_salts, *right_salts]).drop(
        *left_salts, *right_salts
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: list[tuple[int, int]],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add the join column `salt_col` if there are hot keys. Return both DataFrames and the added column names."""
    if not hot_keys:
        return skewed_df, replicated_df, []

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        hot_keys_df = broadcast(
            create_local_df(
                df.sparkSession, hot_keys, "`hot key` BIGINT, `hot slices` BIGINT"
            )
        )
        joined_df = df.join(
            hot_keys_df, xxhash64(*map(quoted, join_keys)) == col("hot key"), "left"
        )
        return joined_df.withColumn(salt_col, expr(salt_expr)).drop(
            "hot key", "hot slices"
        )

    n_slices = "coalesce(`hot slices`, 1L)"
    hashed_salt = f"pmod({row_hash(skewed_df)}, {n_slices})"
    exploded_salt = f"explode(sequence(0L, {n_slices} - 1))"
    return (
        with_salt(skewed_df, hashed_salt),
        with_salt(replicated_df, exploded_salt),
        [salt_col],
    )


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[str], weight: str = "1"
) -> list[tuple[int, int]]:
    """Return (key hash, slice count) for the keys whose load is too large for a single task."""
    spark = df.sparkSession
    rows_per_slice = int(
        spark.conf.get(ROWS_PER_SLICE_CONF, str(DEFAULT_ROWS_PER_SLICE))
    )
    hashed_df = df.select(
        xxhash64(*map(quoted, join_keys)).alias("key_hash"), expr(f"{weight} AS n")
    )
    hot_keys_df = aggregate(hashed_df, ["key_hash"], "sum(n) AS n").filter(
        f"n > {rows_per_slice}"
    )
    top_keys_df = hot_keys_df.orderBy(desc("n")).limit(MAX_HOT_KEYS)
    return top_keys_df.selectExpr(
        "key_hash",
        f"least(ceil(n / {rows_per_slice}), {4 * get_shuffle_partitions(spark)})",
    ).collect()
