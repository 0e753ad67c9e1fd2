"""Information gain of attributes against a label and against each other. See `functions.entropy` for the formulas."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from treelens.functions.entropy import (
    CONDITIONAL,
    JOINT,
    TIE_TOLERANCE,
    entropy,
    n_log_n,
    snap_to_zero,
    split_entropy,
)
from treelens.functions.paths import escape
from treelens.functions.sql import as_text, literal, array_literal, quoted
from treelens.operators.counts import (
    combination_counts,
    contingency_counts,
    with_attribute_totals,
)
from treelens.operators.frames import (
    aggregate,
    require_columns,
    create_local_df,
    repartition_evenly,
    attribute_exprs,
    unpivot,
)
from treelens.workspace import materialize

# Sentinel name for a constant attribute; no real column uses it. Splitting on a constant leaves the label
# entropy unchanged, so scoring it with the real attributes yields that entropy without a second pass.
_NO_SPLIT = ""


def branch_totals(
    df: DataFrame,
    attributes: Sequence[str] | Mapping[str, str],
    label_col: str,
    by: Sequence[str] = (),
    weight: str = "1",
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Return (by, attribute, value, n, label_terms), the per-branch inputs to the entropy formulas.

    Passing the complete list of `labels` saves one shuffle, which matters for high-cardinality attributes.
    """
    branch_cols = [*by, "attribute", "value"]
    if labels is None:
        counts_df = contingency_counts(df, attributes, label_col, by, weight)
        return aggregate(
            counts_df, branch_cols, "sum(n) AS n", f"sum({n_log_n('n')}) AS label_terms"
        )
    require_columns(df, [label_col])
    predicates = {
        f"n_{index}": f"{as_text(label_col)} = {literal(name)}"
        for index, name in enumerate(labels)
    }
    keep_exprs = [
        *map(quoted, by),
        *(f"IF({expr}, {weight}, 0) AS {name}" for name, expr in predicates.items()),
    ]
    sums = [f"sum({name})" for name in predicates]
    terms = " + ".join(map(n_log_n, sums))
    return aggregate(
        unpivot(df, attributes, keep_exprs),
        branch_cols,
        f"{' + '.join(sums)} AS n",
        f"{terms} AS label_terms",
    )


def value_entropy_terms(branches_df: DataFrame) -> DataFrame:
    """Sum -p * log2(p) over the labels of each attribute value, given ungrouped `branch_totals` output.

    For `joint_term`, p is relative to all `n_total` rows; for `conditional_term`, to the value's own `n` rows.
    """
    return with_attribute_totals(materialize(branches_df), "n").selectExpr(
        "attribute",
        "value",
        "n",
        "n_total",
        "greatest((n * log2(n_total) - label_terms) / n_total, 0D) AS joint_term",
        f"greatest(({n_log_n('n')} - label_terms) / n, 0D) AS conditional_term",
    )


def information_gain(
    df: DataFrame,
    attributes: Sequence[str] | Mapping[str, str],
    label_col: str,
    by: Sequence[str] = (),
    weight: str = "1",
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each attribute's joint and conditional gain in one pass, treating null as a distinct value.

    Returns one row per group and attribute with n_rows, n_values, label_entropy, attribute_entropy, the
    post-split `<criterion>_entropy` and `<criterion>_gain`. Empty input yields zeros.
    """
    value_exprs = attribute_exprs(df, attributes)
    metric_exprs = {
        "n_rows": "sum(n)",
        "n_values": "count(*)",
        "attribute_entropy": entropy("n"),
        "joint_entropy": split_entropy(JOINT, "n", "label_terms"),
        "conditional_entropy": split_entropy(CONDITIONAL, "n", "label_terms"),
    }
    branches_df = branch_totals(
        df, {**value_exprs, _NO_SPLIT: "NULL"}, label_col, by, weight, labels
    )
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in metric_exprs.items()
    )
    splits_df = aggregate(
        branches_df, [*by, "attribute"], f"struct({struct_fields}) AS figures"
    )
    grouped_df = aggregate(
        splits_df,
        by,
        "map_from_entries(collect_list(struct(attribute, figures))) AS splits",
    )
    scored_df = grouped_df.selectExpr(
        "*", f"explode({array_literal(value_exprs)}) AS attribute"
    ).selectExpr(
        *map(quoted, by),
        "attribute",
        f"coalesce(splits[{literal(_NO_SPLIT)}].conditional_entropy, 0) AS label_entropy",
        *(f"coalesce(splits[attribute].{name}, 0) AS {name}" for name in metric_exprs),
    )
    return scored_df.selectExpr(
        "*",
        f"{snap_to_zero('label_entropy - joint_entropy')} AS joint_gain",
        f"{snap_to_zero('label_entropy - conditional_entropy')} AS conditional_gain",
    )


def gain_matrix(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return (target, attribute, joint_gain, conditional_gain) for every ordered pair of distinct attributes."""
    counts_df = repartition_evenly(combination_counts(df, attributes))
    targets_df = unpivot(counts_df, attributes, keep=["*"]).withColumnsRenamed(
        {"attribute": "target", "value": "outcome"}
    )
    gains_df = information_gain(
        targets_df, attributes, "outcome", by=["target"], weight="n"
    )
    default_rows = [
        (target, name, 0.0, 0.0)
        for target in attributes
        for name in attributes
        if name != target
    ]
    schema = (
        "target STRING, attribute STRING, joint_gain DOUBLE, conditional_gain DOUBLE"
    )
    defaults_df = create_local_df(df.sparkSession, default_rows, schema)
    return aggregate(
        gains_df.filter("target <> attribute")
        .select(*defaults_df.columns)
        .unionByName(defaults_df),
        ["target", "attribute"],
        "sum(joint_gain) AS joint_gain",
        "sum(conditional_gain) AS conditional_gain",
    )


def _escaped_counts(
    df: DataFrame, attributes: Sequence[str], label_col: str
) -> DataFrame:
    """Count combinations and escape their values, reserving `/` as the `_composite_key` delimiter and `=` for null."""
    escaped_exprs = (
        f"coalesce({escape(as_text(name))}, '=') AS {quoted(name)}"
        for name in attributes
    )
    return repartition_evenly(
        combination_counts(df, [*attributes, label_col]).selectExpr(
            *escaped_exprs, quoted(label_col), "n"
        )
    )


def _composite_key(columns: Sequence[str]) -> str:
    return f"concat_ws('/', {', '.join(map(quoted, columns))})"


def pair_gains(
    df: DataFrame,
    attributes: Sequence[str],
    label_col: str,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each attribute pair's conditional gain and interaction (the pair gain minus both individual gains)."""
    pairs = list(combinations(attributes, 2))
    keys = {
        names: str(index)
        for index, names in enumerate([*combinations(attributes, 1), *pairs])
    }
    counts_df = _escaped_counts(df, attributes, label_col)
    grouping_exprs = {key: _composite_key(names) for names, key in keys.items()}
    gains_df = information_gain(
        counts_df, grouping_exprs, label_col, weight="n", labels=labels
    )
    lookup_df = aggregate(
        gains_df,
        [],
        "map_from_entries(collect_list(struct(attribute, struct(*)))) AS gains",
    )
    stack_args = ", ".join(
        literal(text)
        for a, b in pairs
        for text in (a, b, keys[a,], keys[b,], keys[a, b])
    )
    pairs_df = lookup_df.selectExpr(
        "gains",
        f"stack({len(pairs)}, {stack_args}) AS (attribute_a, attribute_b, a, b, pair)",
    )
    interaction_expr = "gains[pair].conditional_gain - gains[a].conditional_gain - gains[b].conditional_gain"
    return pairs_df.selectExpr(
        "attribute_a",
        "attribute_b",
        "gains[pair].n_values AS n_groups",
        "gains[pair].conditional_gain AS pair_gain",
        f"{snap_to_zero(interaction_expr)} AS interaction",
    )


def forward_selection(
    df: DataFrame,
    attributes: Sequence[str],
    label_col: str,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Rank attributes by greedy forward selection, minimizing the remaining label entropy at each step.

    The input is scanned once. Each step aggregates the materialized counts and collects one score per candidate;
    ties go to the attribute listed first.
    """
    counts_df = materialize(_escaped_counts(df, attributes, label_col))
    entropy_expr = (
        f"{snap_to_zero(split_entropy(CONDITIONAL, 'n', 'label_terms'))} AS remaining"
    )
    selected, steps = [], []
    while candidates := [name for name in attributes if name not in selected]:
        grouping_exprs = {
            name: _composite_key([*selected, name]) for name in candidates
        }
        branches_df = branch_totals(
            counts_df, grouping_exprs, label_col, weight="n", labels=labels
        )
        scores = dict.fromkeys(candidates, (0, 0.0))
        for name, n_groups, score in aggregate(
            branches_df, ["attribute"], "count(*) AS n_groups", entropy_expr
        ).collect():
            scores[name] = (n_groups, score)
        min_score = min(score for _, score in scores.values())
        selected.append(
            next(
                name
                for name, (_, score) in scores.items()
                if score <= min_score + TIE_TOLERANCE
            )
        )
        steps.append((len(selected), selected[-1], *scores[selected[-1]]))
    schema = "step INT, attribute STRING, n_groups BIGINT, remaining_entropy DOUBLE"
    return create_local_df(df.sparkSession, steps, schema)


def rolling_gain(
    df: DataFrame,
    attributes: Sequence[str],
    label_col: str,
    date_col: str,
    months: int = 12,
) -> DataFrame:
    """Compute `information_gain` over a rolling window of calendar months ending at each `month` that has rows."""
    dated_df = df.filter(f"{quoted(date_col)} IS NOT NULL").selectExpr(
        "*", f"trunc({quoted(date_col)}, 'MM') AS own_month"
    )
    counts_df = combination_counts(dated_df, ["own_month", *attributes, label_col])
    exploded_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {months - 1})) AS age"
    )
    windows_df = exploded_df.selectExpr("*", "add_months(own_month, age) AS month")
    active_months_df = windows_df.selectExpr(
        "*", "min(age) OVER (PARTITION BY month) = 0 AS has_rows"
    ).filter("has_rows")
    return information_gain(
        active_months_df, attributes, label_col, by=["month"], weight="n"
    )


def compute_drift(
    stored_df: DataFrame, incoming_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compare each attribute's distribution between the stored and incoming data.

    Returns both entropies and the Jensen-Shannon divergence in bits (all null if either input is empty), and
    the number of values that appear only in the incoming data.
    """
    values_df = unpivot(
        combination_counts(stored_df, attributes),
        attributes,
        keep=["n AS stored", "0 AS feed"],
    ).unionByName(
        unpivot(
            combination_counts(incoming_df, attributes),
            attributes,
            keep=["0 AS stored", "n AS feed"],
        )
    )
    counts_df = aggregate(
        values_df, ["attribute", "value"], "sum(stored) AS stored", "sum(feed) AS feed"
    )
    attributes_df = create_local_df(
        stored_df.sparkSession, [(name,) for name in attributes], "attribute STRING"
    )
    distributions_df = (
        with_attribute_totals(counts_df, "stored", "feed")
        .selectExpr(
            "attribute",
            "try_divide(stored, stored_total) AS p",
            "try_divide(feed, feed_total) AS q",
        )
        .unionByName(attributes_df, allowMissingColumns=True)
    )
    stored_entropy, feed_entropy, mixture_entropy = (
        f"-sum(IF(p + q IS NULL, NULL, {n_log_n(probability)}))"
        for probability in ("p", "q", "(p + q) / 2")
    )
    return aggregate(
        distributions_df,
        ["attribute"],
        f"{snap_to_zero(stored_entropy)} AS stored_entropy",
        f"{snap_to_zero(feed_entropy)} AS feed_entropy",
        f"{snap_to_zero(f'{mixture_entropy} - ({stored_entropy} + {feed_entropy}) / 2')} AS divergence",
        "count_if(q > 0 AND coalesce(p, 0) = 0) AS n_new_values",
    )
