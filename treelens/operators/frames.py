"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treelens.functions.sql import as_text, literal, quoted


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise on missing columns before any job runs. Case-sensitive, because names are used in node paths."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"Unknown attributes {missing}; the table has {available}")


def check_reserved_names(columns: Iterable[str], reserved: Iterable[str]) -> None:
    """Raise if any column would be shadowed or overwritten by an operator's reserved columns."""
    conflicts = {name.lower() for name in columns}.intersection(reserved)
    if conflicts:
        raise ValueError(
            f"The column names {sorted(conflicts)} are needed here; rename those columns"
        )


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by the named columns and compute aggregate expressions such as `sum(n) AS n`."""
    return df.groupBy(*(F.expr(quoted(key)) for key in keys)).agg(
        *map(F.expr, agg_exprs)
    )


def join_within_groups(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on the `on` keys within each `by` group. The `by` keys are null-safe, as in grouping."""
    if not by:
        return left.join(right, list(on), how)
    right_aliases = {name: f"right {name}" for name in [*by, *on]}
    join_conditions = (
        f"{quoted(name)} {'<=>' if name in by else '='} {quoted(alias)}"
        for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases),
        F.expr(" AND ".join(join_conditions)),
        how,
    ).drop(*right_aliases.values())


def attribute_exprs(
    df: DataFrame, attributes: Sequence[str] | Mapping[str, str]
) -> Mapping[str, str]:
    """Map each attribute to its column cast to string. A mapping of expressions is returned unchanged."""
    if isinstance(attributes, Mapping):
        return attributes
    require_columns(df, attributes)
    return {name: as_text(name) for name in attributes}


def unpivot(
    df: DataFrame,
    attributes: Sequence[str] | Mapping[str, str],
    keep: Iterable[str] = (),
) -> DataFrame:
    """Return one row per input row and attribute: the `keep` expressions followed by (attribute, value).

    Unlike `DataFrame.unpivot`, this preserves the input partitioning for downstream aggregations.
    """
    exprs = attribute_exprs(df, attributes)
    if not exprs:
        raise ValueError("Name at least one attribute")
    stack_args = ", ".join(f"{literal(name)}, {expr}" for name, expr in exprs.items())
    return df.selectExpr(
        *keep, f"stack({len(exprs)}, {stack_args}) AS (attribute, value)"
    )


def row_hash(df: DataFrame) -> str:
    """Build a row hash expression over all columns that Spark can hash."""
    hashable_columns = (
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return f"xxhash64({', '.join(hashable_columns)})"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count: at least the configured value, even while few executors have started."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition across all cores before a step that multiplies rows, since Spark sizes tasks by their input."""
    hash_expr = F.expr(f"hash({', '.join(map(quoted, df.columns))})")
    return df.repartition(get_shuffle_partitions(df.sparkSession), hash_expr)


def repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like `repartition_evenly`, but co-locate each group so aggregations within it need no further shuffle.

    Use only when the number of rows per group is bounded.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *map(quoted, by))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, inlined in the query plan so it starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
