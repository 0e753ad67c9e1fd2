"""Train/test splits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from treelens.functions.draws import SEED, TRAIN_FRACTION, is_held_out
from treelens.functions.sql import quoted


def keyed_split(
    df: DataFrame,
    key_col: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` (`train` or `test`) by key, so rows with the same key share a split regardless of partitioning."""
    return df.withColumn(
        "split",
        expr(
            f"IF({is_held_out(quoted(key_col), train_fraction, seed)}, 'test', 'train')"
        ),
    )


def random_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`, sampled independently for each row, for tables without a key.

    The assignment depends on the row's position in its partition. Apply this to a stored table, where a retried
    task reads its rows in the same order, and not to the output of a shuffle.
    """
    return df.withColumn(
        "split", expr(f"IF(rand({seed}) < {train_fraction}D, 'train', 'test')")
    )
