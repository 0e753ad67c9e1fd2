"""A catalogue of saved trees: one node table keyed by `model_id`, where higher IDs are newer.

The comparisons take `combination_counts`, so each tree is traversed once per combination of values and
their cost does not grow with the number of rows.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from treelens.functions import paths
from treelens.functions.reviews import UNKNOWN
from treelens.functions.sql import array_of, as_text, literal
from treelens.operators.frames import aggregate, repartition_evenly
from treelens.operators.ordering import top_rows
from treelens.trees.nodes import with_placeholder_row
from treelens.trees.scoring import replicate_per_key, score


def list_model_ids(models: DataFrame) -> list[int]:
    """Return the distinct model IDs, from oldest to newest."""
    return sorted(
        row["model_id"] for row in models.select("model_id").distinct().collect()
    )


def get_latest_model(models: DataFrame) -> DataFrame:
    """Return the node table of the latest model, or an empty DataFrame if the catalogue is empty."""
    (latest_id,) = aggregate(models, [], "max(model_id)").first()
    return models.filter(
        "false" if latest_id is None else f"model_id = {latest_id}"
    ).drop("model_id")


def _score_with_all_models(
    counts: DataFrame,
    models: DataFrame,
    model_ids: Sequence[int],
    attributes: Sequence[str],
) -> DataFrame:
    return score(
        replicate_per_key(
            repartition_evenly(with_placeholder_row(counts)),
            "model_id",
            model_ids,
            "BIGINT",
        ),
        models,
        attributes,
        ["model_id"],
    )


def build_leaderboard(
    counts: DataFrame, models: DataFrame, attributes: Sequence[str], label_col: str
) -> DataFrame:
    """Return each model's accuracy, error breakdown and rank (`position`). Ties go to the newer model."""
    model_ids = list_model_ids(models)
    metrics = aggregate(
        _score_with_all_models(counts, models, model_ids, attributes),
        ["model_id"],
        "sum(n) AS n_rows",
        f"sum(IF(prediction = {as_text(label_col)}, n, 0)) AS n_correct",
        f"sum(IF(prediction = '{UNKNOWN}', n, 0)) AS n_unknown",
        "sum(IF(status = 'no_branch', n, 0)) AS n_no_branch",
    )
    with_accuracy = metrics.selectExpr("*", "try_divide(n_correct, n_rows) AS accuracy")
    return top_rows(with_accuracy, ["-n_correct", "-model_id"], len(model_ids))


def count_rows_per_node(
    counts: DataFrame,
    models: DataFrame,
    attributes: Sequence[str],
    label_col: str,
    positive_label: str,
) -> DataFrame:
    """Count the rows that reach each saved node: in total, with `positive_label`, and with no matching branch."""
    count_exprs = {
        "n_rows": "n",
        "n_positive": f"IF({as_text(label_col)} = {literal(positive_label)}, n, 0)",
        "n_no_branch": "IF(status = 'no_branch', n, 0)",
    }
    scored = _score_with_all_models(counts, models, list_model_ids(models), attributes)
    sum_exprs = (f"sum({expr}) AS {name}" for name, expr in count_exprs.items())
    terminal_counts = aggregate(scored, ["model_id", "node_path"], *sum_exprs)
    ancestor_counts = terminal_counts.selectExpr(
        "*", f"explode({paths.ancestor_paths('node_path')}) AS path"
    ).selectExpr(
        "model_id",
        "path",
        "n_rows",
        "n_positive",
        "IF(path = node_path, n_no_branch, 0) AS n_no_branch",
    )
    padded_counts = ancestor_counts.unionByName(
        models.select("model_id", "path"), allowMissingColumns=True
    )
    return aggregate(
        padded_counts,
        ["model_id", "path"],
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs),
    )


def pairwise_agreement(
    counts: DataFrame, models: DataFrame, attributes: Sequence[str], label_col: str
) -> DataFrame:
    """For each pair of models, count the rows where they agree, both are correct, or only one is correct.

    Rows are first aggregated into distinct prediction patterns, and only those are compared.
    """
    model_ids = list_model_ids(models)
    predictions = aggregate(
        _score_with_all_models(counts, models, model_ids, attributes).selectExpr(
            "*", f"{as_text(label_col)} AS truth"
        ),
        [*attributes, "truth", "n"],
        "sort_array(collect_list(struct(model_id, prediction))).prediction AS predictions",
    )
    patterns = aggregate(predictions, ["truth", "predictions"], "sum(n) AS n")
    model_pairs = combinations(enumerate(model_ids), 2)
    pairs_expr = array_of(
        (
            f"struct({a}L, {b}L, predictions[{i}], predictions[{j}])"
            for (i, a), (j, b) in model_pairs
        ),
        "STRUCT<model_a: BIGINT, model_b: BIGINT, a: STRING, b: STRING>",
    )
    return aggregate(
        patterns.selectExpr("truth", "n", f"inline({pairs_expr})"),
        ["model_a", "model_b"],
        "sum(n) AS n_rows",
        "sum(IF(a <=> b, n, 0)) AS n_agree",
        "sum(IF(a <=> truth AND b <=> truth, n, 0)) AS n_both_right",
        "sum(IF(a <=> truth AND NOT b <=> truth, n, 0)) AS n_only_a_right",
        "sum(IF(b <=> truth AND NOT a <=> truth, n, 0)) AS n_only_b_right",
    )
