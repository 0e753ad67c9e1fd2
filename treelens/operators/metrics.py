"""Evaluation metrics. A prediction is correct only if it equals the label exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from treelens.functions.draws import SEED, poisson
from treelens.functions.reviews import UNKNOWN, fill_missing
from treelens.functions.sql import as_text, literal, quoted
from treelens.operators.frames import aggregate, repartition_evenly
from treelens.operators.ordering import running_totals
from treelens.workspace import materialize, materialize_with_metrics


def accuracy(
    df: DataFrame, label_col: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return (by, n_rows, n_correct, n_unknown, accuracy) for `prediction`. Accuracy is null for empty input."""
    n_rows = f"coalesce(sum({weight}), 0)"
    n_correct = f"coalesce(sum(IF(prediction = {label_col}, {weight}, 0)), 0)"
    return aggregate(
        df,
        by,
        f"{n_rows} AS n_rows",
        f"{n_correct} AS n_correct",
        f"coalesce(sum(IF(prediction = '{UNKNOWN}', {weight}, 0)), 0) AS n_unknown",
        f"try_divide({n_correct}, {n_rows}) AS accuracy",
    )


def accuracy_by_segment(
    df: DataFrame,
    label_col: str,
    segments: Mapping[str, str],
    baseline: str,
    weight: str = "1",
) -> DataFrame:
    """Compute accuracy over a cube of the segment columns, along with the accuracy of always predicting `baseline`.

    `segments` maps each column to its alias in `level`. Columns that a level does not group by are set to `all`.
    """
    level_parts = ", ".join(
        f"IF(grouping({quoted(name)}) = 0, {literal(alias)}, NULL)"
        for name, alias in segments.items()
    )
    agg_exprs = [
        f"coalesce(nullif(concat_ws('_', {level_parts}), ''), 'total') AS level",
        f"sum({weight}) AS n_test",
        f"sum(IF(prediction = {label_col}, {weight}, 0)) AS n_correct",
        f"sum(IF({literal(baseline)} = {label_col}, {weight}, 0)) AS n_baseline",
    ]
    filled_df = df.withColumns(
        {name: expr(fill_missing(as_text(name))) for name in segments}
    )
    cube_df = filled_df.cube(*map(quoted, segments)).agg(*map(expr, agg_exprs))
    return cube_df.filter("n_test > 0").selectExpr(
        "level",
        *(f"coalesce({quoted(name)}, 'all') AS {quoted(name)}" for name in segments),
        "n_test",
        "n_correct",
        "n_correct / n_test AS accuracy",
        "n_baseline / n_test AS baseline_accuracy",
    )


def bootstrap_interval(
    df: DataFrame,
    label_col: str,
    cluster_col: str,
    weight: str = "1",
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute accuracy with a percentile confidence interval by resampling whole clusters, such as customers.

    A Poisson bootstrap samples each cluster independently. Clusters with equal totals are interchangeable,
    so they are sampled together and the resampling cost does not grow with the data.
    """
    histogram_df = aggregate(
        accuracy(df, label_col, [cluster_col], weight),
        ["n_rows", "n_correct"],
        "count(*) AS n_clusters",
    )
    # Resample 0 is the original data.
    replicated_df = repartition_evenly(histogram_df).selectExpr(
        "*", f"explode(sequence(0, {n_resamples})) AS resample"
    )
    poisson_weight = poisson(
        "n_clusters", f"xxhash64({seed}, resample, n_rows, n_correct)"
    )
    totals_df = aggregate(
        replicated_df.selectExpr(
            "*", f"IF(resample = 0, n_clusters, {poisson_weight}) AS times"
        ),
        ["resample"],
        "sum(times * n_rows) AS n_rows",
        "sum(times * n_correct) AS n_correct",
    ).selectExpr("*", "try_divide(n_correct, n_rows) AS share")
    tail_probability = (1 - confidence) / 2
    return aggregate(
        totals_df,
        [],
        "coalesce(max(n_rows) FILTER (WHERE resample = 0), 0) AS n_test",
        "coalesce(max(n_correct) FILTER (WHERE resample = 0), 0) AS n_correct",
        "max(share) FILTER (WHERE resample = 0) AS accuracy",
        f"percentile(share, {tail_probability}D) FILTER (WHERE resample > 0) AS lower_bound",
        f"percentile(share, {1 - tail_probability}D) FILTER (WHERE resample > 0) AS upper_bound",
    )


def join_labels(
    predictions_df: DataFrame, labels_df: DataFrame, join_key: str
) -> DataFrame:
    """Add `label` and `is_correct` from a table with one row per key. Both are null for unlabeled predictions."""
    joined_df = predictions_df.join(labels_df, join_key, "left")
    return joined_df.selectExpr(
        "*", "IF(label IS NULL, NULL, prediction <=> label) AS is_correct"
    )


def label_coverage(
    predictions_df: DataFrame, labels_df: DataFrame, join_key: str, by: Sequence[str]
) -> DataFrame:
    """Report matched and unmatched predictions, unscored labels and accuracy for each group of predictions."""
    counts_df = aggregate(
        join_labels(predictions_df, labels_df, join_key),
        by,
        "count(label) AS n_paired",
        "count_if(label IS NULL) AS n_unpaired",
        "count_if(is_correct) AS n_correct",
    )
    return counts_df.withColumn(
        "n_labels", aggregate(labels_df, [], "count(label)").scalar()
    ).selectExpr(
        *by,
        "n_paired",
        "n_unpaired",
        "n_labels - n_paired AS n_unscored",
        "n_correct",
        "try_divide(n_correct, n_paired) AS accuracy",
    )


def roc_curve(scores_df: DataFrame) -> DataFrame:
    """Compute the exact ROC curve from (score, n_positive, n_negative) counts, with one row per distinct score.

    Adds a one-based `position` by descending score, plus tpr, fpr and auc, each null if a class it needs is absent.
    """
    points_df = aggregate(
        scores_df,
        ["score"],
        "sum(n_positive) AS n_positive",
        "sum(n_negative) AS n_negative",
        "1 AS points",
        "-score AS falling",
    )
    curve_df, totals = running_totals(
        materialize(points_df), ["falling"], ["n_positive", "n_negative", "points"]
    )
    u_statistic_expr = (
        "coalesce(sum(n_negative * (n_positive_before + n_positive / 2)), 0)"
    )
    curve_df, metrics = materialize_with_metrics(curve_df, wins=u_statistic_expr)
    total_positives = totals["n_positive"]
    total_negatives = totals["n_negative"]
    return curve_df.selectExpr(
        "CAST(points_before + 1 AS INT) AS position",
        "score",
        "n_positive",
        "n_negative",
        f"try_divide(n_positive_before + n_positive, {total_positives}D) AS tpr",
        f"try_divide(n_negative_before + n_negative, {total_negatives}D) AS fpr",
        f"try_divide({metrics['wins']}D, {total_positives * total_negatives}D) AS auc",
    )
