"""Score incoming reviews with a saved tree and monitor its accuracy.

Each job materializes its own copy of the tree, so the saved tree can be replaced while the job runs.
The new tree takes effect on the next restart.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from treelens.operators.features import (
    LABEL,
    MULTIWAY_FEATURES,
    IS_USABLE,
    feature_exprs,
    multiway_features,
)
from treelens.operators.frames import aggregate
from treelens.sources.results import save_table
from treelens.streaming.sinks import (
    append_to_table,
    start_foreach_batch,
    state_store_conf,
)
from treelens.trees.scoring import score
from treelens.workspace import materialize

PREDICTIONS_TABLE = "predictions"
DAILY_ACCURACY_TABLE = "daily_accuracy"
LATE_AFTER_HOURS = 48


def score_feed(
    feed: DataFrame, nodes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append (delivery_id, review_id, status, prediction) for every delivery to `<output>/predictions`.

    A delivery without a star rating or a vote count gets the status `invalid`. The query is stateless.
    """
    features = feed.selectExpr(
        "delivery_id",
        "review_id",
        f"{IS_USABLE} AS usable",
        *feature_exprs(MULTIWAY_FEATURES),
    )
    predictions = score(features, materialize(nodes), MULTIWAY_FEATURES).selectExpr(
        "delivery_id",
        "review_id",
        "IF(usable, status, 'invalid') AS status",
        "IF(usable, prediction, NULL) AS prediction",
    )
    return append_to_table(predictions, output, PREDICTIONS_TABLE, interval)


def track_daily_accuracy(
    feed: DataFrame,
    nodes: DataFrame,
    output: str,
    late_after_hours: int = LATE_AFTER_HOURS,
    interval: str | None = None,
    state_partitions: int = 4,
) -> StreamingQuery:
    """Maintain `daily_accuracy` in `output`: (day, n_late, n_scored, n_correct, accuracy) per `changed_at` date.

    Lateness is computed from each delivery's own timestamps. A watermark would make it depend on batch
    boundaries and drop the late rows that must be counted. Even without one, state is only one row per day.
    """
    extra_exprs = [
        "to_date(changed_at) AS day",
        f"arrived_at > changed_at + INTERVAL {late_after_hours} HOURS AS is_late",
    ]
    daily_accuracy = aggregate(
        score(
            multiway_features(feed, extra_exprs), materialize(nodes), MULTIWAY_FEATURES
        ),
        ["day"],
        "count_if(is_late) AS n_late",
        "count_if(NOT is_late) AS n_scored",
        f"count_if(NOT is_late AND prediction = {LABEL}) AS n_correct",
    ).selectExpr("*", "try_divide(n_correct, n_scored) AS accuracy")

    def write_daily_accuracy(accuracy_df: DataFrame, _batch_number: int) -> None:
        save_table(accuracy_df, output, DAILY_ACCURACY_TABLE)

    with state_store_conf(feed.sparkSession, state_partitions, on_disk=False):
        return start_foreach_batch(
            daily_accuracy,
            write_daily_accuracy,
            output,
            DAILY_ACCURACY_TABLE,
            interval,
            mode="complete",
        )
