"""An MLlib binary decision tree with learned split thresholds, used as a baseline for the fixed bins."""

from collections.abc import Mapping

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelens.functions.draws import SEED
from treelens.functions.sql import array_of, literal
from treelens.operators.frames import aggregate, unpivot
from treelens.workspace import (
    with_broadcast_hint_if_fits,
    materialize_with_metrics,
    store,
    size_in_bytes_expr,
    observe_metrics,
)

# Sentinel for missing values. It sorts below all real values, so a single split can isolate it.
_MISSING_NUMBER = "-1E15D"

# Smoothing weight, in rows, that shrinks the rates of rare categories toward the overall rate.
_PRIOR_ROWS = 20


def predict_held_out_probabilities(
    rows: DataFrame,
    numeric_features: Mapping[str, str],
    categorical_features: Mapping[str, str],
    positive_condition: str,
    held_out: str,
    key_col: str,
    max_depth: int = 7,
    min_leaf_rows: int = 100,
) -> DataFrame:
    """Train on rows not matching `held_out` and predict the probability of `positive_condition` for the rest.

    `numeric_features` and `categorical_features` map feature names to expressions. Categories are target
    encoded by their positive rate in the training set, which orders them optimally for a binary split (Breiman
    et al., "Classification and Regression Trees", 1984) and supports any cardinality.
    Output columns: `key_col`, is_positive, chance.
    """
    input_df = rows.selectExpr(
        key_col,
        f"{positive_condition} AS is_positive",
        f"{held_out} AS is_held_out",
        *(
            f"coalesce(CAST({expr} AS DOUBLE), {_MISSING_NUMBER}) AS {name}"
            for name, expr in numeric_features.items()
        ),
        *(
            f"CAST({expr} AS STRING) AS {name}"
            for name, expr in categorical_features.items()
        ),
    )
    observed_df, observation = observe_metrics(
        input_df, rate="avg(IF(is_held_out, NULL, CAST(is_positive AS INT)))"
    )
    input_df = store(observed_df)
    positive_rate = observation.get["rate"]
    if positive_rate in (None, 0, 1):
        return input_df.filter("is_held_out").selectExpr(
            key_col, "is_positive", f"{positive_rate or 0}D AS chance"
        )

    encoded_df = (
        _target_encode_categories(input_df, list(categorical_features), positive_rate)
        if categorical_features
        else input_df
    )
    features_df = encoded_df.withColumns(
        {
            "features": array_to_vector(
                F.expr(array_of([*numeric_features, *categorical_features], "DOUBLE"))
            ),
            "label": F.expr("CAST(is_positive AS DOUBLE)"),
        }
    )
    classifier = DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=min_leaf_rows,
        seed=SEED,
    )
    predictions = classifier.fit(features_df.filter("NOT is_held_out")).transform(
        features_df.filter("is_held_out")
    )
    return predictions.select(
        key_col, "is_positive", vector_to_array("probability")[1].alias("chance")
    )


def _target_encode_categories(
    input_df: DataFrame, categorical_cols: list[str], overall_rate: float
) -> DataFrame:
    unpivoted_df = unpivot(
        input_df.filter("NOT is_held_out"), categorical_cols, keep=["is_positive"]
    )
    smoothed_rate_expr = f"(count_if(is_positive) + {_PRIOR_ROWS * overall_rate}D) / (count(*) + {_PRIOR_ROWS}) AS rate"
    rates = aggregate(unpivoted_df, ["attribute", "value"], smoothed_rate_expr)
    rates, metrics = materialize_with_metrics(
        rates, size=size_in_bytes_expr(rates.columns)
    )
    for name in categorical_cols:
        lookup_df = rates.filter(f"attribute = {literal(name)}").selectExpr(
            f"value AS {name}", "rate"
        )
        joined_df = input_df.join(
            with_broadcast_hint_if_fits(lookup_df, metrics["size"]), name, "left"
        )
        input_df = joined_df.withColumn(
            name, F.expr(f"coalesce(rate, {overall_rate}D)")
        ).drop("rate")
    return input_df
