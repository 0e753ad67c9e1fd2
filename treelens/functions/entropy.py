"""Entropy expressions in bits, written as sums so that they need only a single aggregation pass.

For N rows, of which n_v have value v and n_tv also have label t, the entropy after a split is

    joint:        sum over (v, t) of  -(n_v / N) * (n_tv / N)   * log2(n_tv / N)
    conditional:  sum over (v, t) of  -(n_v / N) * (n_tv / n_v) * log2(n_tv / n_v)

and the gain is the label entropy minus the split entropy. The conditional gain is standard information gain
(Quinlan, "Induction of Decision Trees", 1986). The joint gain is not mutual information: it can be negative,
and it can favour an attribute that is independent of the label.
"""

JOINT = "joint"
CONDITIONAL = "conditional"
CRITERIA = (JOINT, CONDITIONAL)

TIE_TOLERANCE = 1e-12
ZERO_TOLERANCE = 1e-9


def n_log_n(count: str) -> str:
    """Compute `count * log2(count)`, or 0 when the count is 0."""
    return f"coalesce(({count}) * log2({count}), 0D)"


def entropy(count: str) -> str:
    """Compute entropy by aggregating over one row per value. The result is exactly 0 for fewer than two values."""
    total = f"sum({count})"
    return (
        f"coalesce(try_divide({n_log_n(total)} - sum({n_log_n(count)}), {total}), 0D)"
    )


def split_entropy(criterion: str, count: str, label_terms: str) -> str:
    """Compute the entropy after a split by aggregating over one row per branch.

    `count` is n_v, and `label_terms` is the sum of `n_log_n` over the branch's label counts.
    """
    total = f"CAST(sum({count}) AS DOUBLE)"
    if criterion == CONDITIONAL:
        return (
            f"coalesce(try_divide(sum({n_log_n(count)} - {label_terms}), {total}), 0D)"
        )
    if criterion == JOINT:
        terms = f"log2({total}) * sum(power({count}, 2)) - sum({count} * {label_terms})"
        return f"greatest(try_divide({terms}, power({total}, 2)), 0D)"
    raise ValueError(f"Unknown criterion {criterion!r}; choose one of {CRITERIA}")


def table_entropy(criterion: str, table: str, total: str = "n_rows") -> str:
    """Compute `split_entropy` per row from a contingency table with one array of label counts per branch."""
    n_v = "aggregate(branch, 0L, (rows, count) -> rows + count)"
    normalizer = {JOINT: total, CONDITIONAL: n_v}[criterion]
    terms = f"aggregate(branch, 0D, (bits, count) -> IF(count = 0, bits, bits + count * log2({normalizer} / count)))"
    weight = f"{n_v} / {total}" if criterion == JOINT else "1"
    return f"IF({total} = 0, 0D, aggregate({table}, 0D, (sum, branch) -> sum + {weight} * {terms}) / {total})"


def array_entropy(counts: str, total: str = "n_rows") -> str:
    """Compute `entropy` per row from an array of counts."""
    return table_entropy(CONDITIONAL, f"array({counts})", total)


def binary_entropy(positives: str, count: str) -> str:
    """Compute the entropy of a binary label that is positive in `positives` out of `count` rows."""
    probabilities = (
        f"try_divide({positives}, {count})",
        f"try_divide(({count}) - ({positives}), {count})",
    )
    return f"(0D - {n_log_n(probabilities[0])} - {n_log_n(probabilities[1])})"


def snap_to_zero(value: str) -> str:
    """Round values within `ZERO_TOLERANCE` of zero to 0 to remove floating-point noise."""
    return f"IF(abs({value}) <= {ZERO_TOLERANCE}, 0D, {value})"
