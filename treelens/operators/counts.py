"""Frequency tables. All counts use map-side partial aggregation, so hot keys do not cause skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from treelens.functions.entropy import entropy
from treelens.functions.reviews import UNKNOWN
from treelens.functions.sql import as_text, literal, array_literal, quoted
from treelens.operators.frames import (
    aggregate,
    require_columns,
    check_reserved_names,
    create_local_df,
    unpivot,
)
from treelens.operators.ordering import top_per_group

_DIGEST_BYTES = 32


def combination_counts(
    df: DataFrame, columns: Sequence[str], held_out: str | None = None
) -> DataFrame:
    """Return one row per combination of values, with its row count `n`.

    This is the only pass over the data that counts, gains and trees need. If a `held_out`
    predicate is given, matching rows are counted in `n_test` instead.
    """
    require_columns(df, columns)
    check_reserved_names(columns, ["n", "n_test"])
    if held_out is None:
        return aggregate(df, columns, "count(*) AS n")
    flagged_df = df.selectExpr(*map(quoted, columns), f"IF({held_out}, 1, 0) AS n_test")
    return aggregate(
        flagged_df, columns, "count(*) - sum(n_test) AS n", "sum(n_test) AS n_test"
    )


def roll_up(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Re-aggregate `combination_counts` to a subset of its columns without rescanning the source data."""
    return aggregate(
        counts,
        columns,
        *(
            f"sum({name}) AS {name}"
            for name in ("n", "n_test")
            if name in counts.columns
        ),
    )


def value_counts(
    df: DataFrame,
    attributes: Sequence[str] | Mapping[str, str],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return (by, attribute, value, n) for each observed value, including null."""
    unpivoted_df = unpivot(df, attributes, keep=[*map(quoted, by), f"{weight} AS n"])
    return aggregate(unpivoted_df, [*by, "attribute", "value"], "sum(n) AS n")


def declared_value_counts(
    df: DataFrame,
    domains: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute `value_counts` for the declared values only, including zero counts.

    Each group is shuffled as a single row of sums, which is much cheaper when there are many small groups.
    """
    require_columns(df, domains)
    entries = ", ".join(
        f"struct({literal(name)} AS attribute, {literal(value)} AS value, "
        f"coalesce(sum(IF({as_text(name)} = {literal(value)}, {weight}, 0)), 0) AS n)"
        for name, values in domains.items()
        for value in values
    )
    return aggregate(df, by, f"array({entries}) AS entries").selectExpr(
        *map(quoted, by), "inline(entries)"
    )


def with_attribute_totals(counts: DataFrame, *columns: str) -> DataFrame:
    """Add `<column>_total`, each column's sum per attribute. The broadcast totals have one row per attribute."""
    totals = aggregate(
        counts,
        ["attribute"],
        *(f"sum({column}) AS {column}_total" for column in columns),
    )
    return counts.join(broadcast(totals), "attribute")


def contingency_counts(
    df: DataFrame,
    attributes: Sequence[str] | Mapping[str, str],
    label: str,
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return (by, attribute, value, label, n) for each observed pair of value and label."""
    require_columns(df, [label])
    unpivoted_df = unpivot(
        df,
        attributes,
        keep=[*map(quoted, by), f"{as_text(label)} AS label", f"{weight} AS n"],
    )
    return aggregate(unpivoted_df, [*by, "attribute", "value", "label"], "sum(n) AS n")


def marginal_counts(contingency: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum contingency counts over the labels, returning (by, attribute, value, n)."""
    return aggregate(contingency, [*by, "attribute", "value"], "sum(n) AS n")


def mode_expr(value: str, count: str) -> str:
    """Build a mode aggregate over one row per value. Ties go to the smallest value; empty input gives `unknown`."""
    return f"coalesce(min_by({value}, IF({count} > 0, struct(-({count}), {value}), NULL)), '{UNKNOWN}')"


def array_mode_expr(values: Sequence[str], counts: str) -> str:
    """Build a row-level `mode_expr` from an array of per-value counts. Ties go to the first value."""
    max_count = f"array_max({counts})"
    return f"IF({max_count} > 0, {array_literal(values)}[array_position({counts}, {max_count}) - 1], '{UNKNOWN}')"


def most_common_values(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each attribute's most frequent value and its count from `value_counts` output."""
    return aggregate(
        counts, [*by, "attribute"], f"{mode_expr('value', 'n')} AS value", "max(n) AS n"
    )


def top_values(counts: DataFrame, limit: int) -> DataFrame:
    """Return each attribute's most frequent non-null values from `value_counts`, with ties in code point order."""
    ranked_df = top_per_group(
        counts.filter("value IS NOT NULL"), ["attribute"], "n DESC, value", limit
    )
    return ranked_df.select("attribute", "position", "value", "n")


def compare_domains(counts: DataFrame, domains: DataFrame) -> DataFrame:
    """Merge `value_counts` output with the declared (attribute, position, value) rows.

    Undeclared values have a null position, and declared values that never occur have a count of 0.
    """
    combined_df = counts.unionByName(domains, allowMissingColumns=True)
    return aggregate(
        combined_df,
        ["attribute", "value"],
        "max(position) AS position",
        "coalesce(sum(n), 0) AS n",
    )


def column_profile(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Profile each column: n_null, plus the n_distinct, n_top and entropy of its non-null values.

    Long strings are shuffled as the SHA-256 digest of the full value, which distinguishes them just as well.
    """
    require_columns(df, columns)

    def hash_if_long(name: str) -> str:
        binary_expr = f"CAST({as_text(name)} AS BINARY)"
        return f"IF(length({binary_expr}) < {_DIGEST_BYTES}, {binary_expr}, unhex(sha2({binary_expr}, 256)))"

    counts = value_counts(
        df, {name: hash_if_long(name) for name in columns}, weight=weight
    )
    zero_counts = create_local_df(
        df.sparkSession, [(name, 0) for name in columns], "attribute STRING, n BIGINT"
    )
    non_null_count = "IF(value IS NULL, 0, n)"
    return aggregate(
        counts.unionByName(zero_counts, allowMissingColumns=True),
        ["attribute"],
        "sum(IF(value IS NULL, n, 0)) AS n_null",
        "count(value) AS n_distinct",
        f"max({non_null_count}) AS n_top",
        f"{entropy(non_null_count)} AS entropy",
    )


def entropy_by_group(
    df: DataFrame, attributes: Sequence[str], by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return one row per group, with n_rows and an `<attribute>_entropy` column for each attribute."""
    count_exprs = {
        name: f"IF(attribute = {literal(name)}, n, 0)" for name in attributes
    }
    return aggregate(
        value_counts(df, attributes, by, weight),
        by,
        f"sum({count_exprs[attributes[0]]}) AS n_rows",
        *(
            f"{entropy(count)} AS {quoted(name + '_entropy')}"
            for name, count in count_exprs.items()
        ),
    )
