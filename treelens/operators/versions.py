"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from treelens.functions.sql import quoted
from treelens.operators.frames import aggregate


def latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to `order_by`, with nulls sorting first.

    Uses an aggregate instead of a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = ", ".join(quoted(name) for name in df.columns if name not in key_cols)
    latest_df = aggregate(
        df,
        key_cols,
        f"max_by(struct({value_cols}), struct({', '.join(map(quoted, order_by))})) AS newest",
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in key_cols else f"newest.{quoted(name)}"
            for name in df.columns
        )
    )
