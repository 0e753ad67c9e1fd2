"""Train multiple trees together from one counts table for validation, tuning, ablation and bagging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from treelens.functions import draws
from treelens.functions.entropy import CRITERIA, snap_to_zero
from treelens.functions.sql import array_of, literal, array_literal, quoted
from treelens.operators.counts import combination_counts, array_mode_expr
from treelens.operators.frames import aggregate, repartition_evenly
from treelens.operators.joins import lookup_join
from treelens.trees.analysis import IS_LEAF, prune_by_thresholds, summary
from treelens.trees.levels import LevelGrower
from treelens.trees.nodes import build_root_cells, with_placeholder_row
from treelens.trees.scoring import replicate_per_key, score
from treelens.trees.spec import SplitRule, TreeSpec
from treelens.trees.training import build_domain_table, fit_counts
from treelens.workspace import materialize, measure


def cross_validate(
    df: DataFrame,
    spec: TreeSpec,
    key_col: str,
    num_folds: int = 5,
    seed: int = draws.SEED,
) -> DataFrame:
    """Return the `summary` of one tree per `fold`, trained on the other folds. Rows with equal keys share a fold."""
    with_fold = df.withColumn(
        "own_fold", expr(draws.fold(quoted(key_col), num_folds, seed))
    )
    counts = with_placeholder_row(
        combination_counts(with_fold, ["own_fold", *spec.columns])
    )
    replicated_counts = replicate_per_key(counts, "fold", range(num_folds), "INT")
    return _evaluate_folds(replicated_counts, spec, "fold", held_out="own_fold = fold")


def backtest(df: DataFrame, spec: TreeSpec, date_col: str) -> DataFrame:
    """Return the `summary` of one tree per `year` in the data, trained on all earlier years."""
    with_year = df.withColumn("own_year", expr(f"year({quoted(date_col)})")).filter(
        f"{quoted(date_col)} IS NOT NULL"
    )
    counts = materialize(combination_counts(with_year, ["own_year", *spec.columns]))
    calendar_years = [
        row["own_year"] for row in counts.select("own_year").distinct().collect()
    ]
    replicated_counts = replicate_per_key(counts, "year", calendar_years, "INT").filter(
        "own_year <= year"
    )
    return _evaluate_folds(replicated_counts, spec, "year", held_out="own_year = year")


def _evaluate_folds(
    replicated_counts: DataFrame, spec: TreeSpec, fold_col: str, held_out: str
) -> DataFrame:
    count_exprs = (
        f"sum(IF({held_out}, 0, n)) AS n",
        f"sum(IF({held_out}, n, 0)) AS n_test",
    )
    return summary(
        fit_counts(
            aggregate(replicated_counts, [fold_col, *spec.columns], *count_exprs),
            spec,
            [fold_col],
        ),
        [fold_col],
    )


def _cells(counts: DataFrame, spec: TreeSpec) -> DataFrame:
    return build_root_cells(repartition_evenly(with_placeholder_row(counts)), spec)


def sweep_hyperparameters(
    counts: DataFrame,
    spec: TreeSpec,
    thresholds: Sequence[int],
    criteria: Sequence[str] = CRITERIA,
) -> DataFrame:
    """Return the `summary` per criterion and threshold. Trains at the lowest threshold and prunes for the rest."""
    cells = replicate_per_key(_cells(counts, spec), "criterion", criteria, "STRING")
    rule = SplitRule(literal(min(thresholds)), "criterion")
    nodes = LevelGrower(
        cells, rule, ["criterion"], build_domain_table(counts.sparkSession, spec)
    ).node_table()
    return summary(
        prune_by_thresholds(nodes, thresholds, ["criterion"]),
        ["criterion", "threshold"],
    )


def feature_importance(counts: DataFrame, spec: TreeSpec) -> DataFrame:
    """Return each attribute's split count and row-weighted gain, and the hold-out metrics of a tree without it."""
    # Tree i excludes the attribute at position i; tree 0 is the baseline with all attributes.
    replicated_cells = replicate_per_key(
        _cells(counts, spec), "without", range(len(spec.attributes) + 1), "INT"
    )
    cells = replicated_cells.withColumn(
        "positions",
        expr("IF(without = 0, positions, array_remove(positions, without))"),
    )
    nodes = LevelGrower(
        cells, spec.rule, ["without"], build_domain_table(counts.sparkSession, spec)
    ).reached_nodes()

    splits = nodes.filter(f"without = 0 AND NOT {IS_LEAF}").withColumnRenamed(
        "split_attribute", "attribute"
    )
    split_stats = aggregate(
        splits,
        ["attribute"],
        "count(*) AS n_splits",
        "sum(gain * n_rows) AS total_gain",
    )
    ablations = summary(nodes.filter("without > 0"), ["without"])
    ablations_by_attribute = ablations.selectExpr(
        "*", f"get({array_literal(spec.attributes)}, without - 1) AS attribute"
    )
    return ablations_by_attribute.join(split_stats, "attribute", "left").selectExpr(
        "attribute",
        "coalesce(n_splits, 0) AS n_splits",
        f"coalesce({snap_to_zero('try_divide(total_gain, n_train)')}, 0D) AS weighted_gain",
        "n_correct AS n_correct_without",
        "accuracy AS accuracy_without",
    )


def fit_bagged(
    counts: DataFrame, spec: TreeSpec, num_trees: int, seed: int = draws.SEED
) -> DataFrame:
    """Train trees on bootstrap samples (Breiman, "Bagging Predictors", 1996), keyed by `tree_no`.

    The rows in a cell are identical, so each sample draws one Poisson count per cell instead of one per row.
    Empty leaves are omitted because, like missing branches, they contribute no vote.
    """
    keyed_cells = build_root_cells(
        repartition_evenly(counts.filter("n > 0")), spec
    ).selectExpr("*", f"xxhash64({seed}, label, steps) AS key")
    bootstrap_cols = {
        "n": expr(draws.poisson("n", "xxhash64(key, tree_no)")),
        "n_test": expr("0L"),
    }
    cells = (
        replicate_per_key(keyed_cells, "tree_no", range(num_trees), "INT")
        .withColumns(bootstrap_cols)
        .drop("key")
    )
    return LevelGrower(
        cells, spec.rule, ["tree_no"], build_domain_table(counts.sparkSession, spec)
    ).reached_nodes()


def predict_majority_vote(
    df: DataFrame,
    forest: DataFrame,
    num_trees: int,
    attributes: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    """Add `votes`, an array in `labels` order, and the top-voted `prediction`. Ties go to the earlier label.

    Each distinct combination of values is scored once, and the result is joined back to the input rows.
    """
    combinations = df.select(*map(quoted, attributes)).distinct()
    tree_predictions = score(
        replicate_per_key(
            repartition_evenly(combinations), "tree_no", range(num_trees), "INT"
        ),
        forest,
        attributes,
        ["tree_no"],
    )
    votes_expr = array_of(
        (f"count_if(prediction = {literal(label)})" for label in labels), "INT"
    )
    vote_counts = aggregate(tree_predictions, attributes, f"{votes_expr} AS votes")
    return lookup_join(df, measure(vote_counts), attributes).selectExpr(
        *map(quoted, df.columns),
        f"coalesce(votes, array_repeat(0, {len(labels)})) AS votes",
        f"{array_mode_expr(labels, 'votes')} AS prediction",
    )
