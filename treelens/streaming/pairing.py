"""Join predictions with the votes that their reviews receive afterwards.

Late data must never cause a missed pair, so both sides are retained indefinitely. Spark's stream-stream join
would keep each review in a single state partition, regardless of skew. Instead, events are appended to a table
partitioned by period, and each batch joins only its new rows, salting the hot review keys in the affected periods.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from treelens.functions.reviews import label_helpful
from treelens.operators.joins import grid_join, lookup_join
from treelens.sources.folders import Folder
from treelens.sources.series import TableSeries
from treelens.streaming.sinks import start_foreach_batch
from treelens.workspace import measure, store

PAIRS_TABLE = "pairs"
HISTORY_TABLE = "history"
HORIZON_HOURS = 168

_PAIRS_SCHEMA = "prediction_id BIGINT, delivery_id BIGINT, review_id STRING, prediction STRING, label STRING, is_correct BOOLEAN"
_EVENTS_SCHEMA = "is_vote BOOLEAN, id BIGINT, review_id STRING, time TIMESTAMP_NTZ, verdict STRING, period BIGINT, batch BIGINT"


def pair_predictions(
    predictions: DataFrame,
    feed: DataFrame,
    output: str,
    horizon_hours: int = HORIZON_HOURS,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each prediction to every version of its review in the next `horizon_hours`; see `read_committed_pairs`.

    IDs must be unique on each side. The horizon defines the period partitions, so it cannot change after the first run.
    """
    stored_horizon = int(
        Folder(feed.sparkSession, output).first_written(
            "horizon_hours", str(horizon_hours)
        )
    )
    if stored_horizon != horizon_hours:
        raise ValueError(
            f"The job in {output} was started with a horizon of {stored_horizon} hours"
        )
    prediction_events = predictions.selectExpr(
        "false", "prediction_id", "review_id", "scored_at", "prediction"
    )
    vote_events = feed.selectExpr(
        "true", "delivery_id", "review_id", "changed_at", label_helpful("helpful_votes")
    )
    events = (
        prediction_events.union(vote_events)
        .toDF("is_vote", "id", "review_id", "time", "verdict")
        .filter("time IS NOT NULL AND (verdict IS NOT NULL OR NOT is_vote)")
        .selectExpr(
            "*",
            f"floor((unix_date(to_date(time)) * 24L + hour(time)) / {horizon_hours}) AS period",
        )
    )

    def pair_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs = _pair_tables(batch_df.sparkSession, output)
        if batch_id not in pairs:
            new_df = store(batch_df.withColumn("batch", lit(batch_id).cast("long")))
            history_df = store(
                _find_join_candidates(new_df, batch_id, f"{output}/{HISTORY_TABLE}")
            )
            new_df.write.mode("append").parquet(
                f"{output}/{HISTORY_TABLE}", partitionBy="period"
            )
            pairs.add(
                batch_id,
                match(new_df, new_df.union(history_df), horizon_hours).union(
                    match(history_df, new_df, horizon_hours)
                ),
            )

    return start_foreach_batch(events, pair_batch, output, PAIRS_TABLE, interval)


def read_committed_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read (prediction_id, delivery_id, review_id, prediction, label, is_correct) from all committed batches."""
    return _pair_tables(spark, output).read_all()


def _pair_tables(spark: SparkSession, output: str) -> TableSeries:
    return TableSeries(spark, f"{output}/{PAIRS_TABLE}", _PAIRS_SCHEMA)


def _find_join_candidates(
    new_df: DataFrame, batch_id: int, history_path: str
) -> DataFrame:
    """Return events from earlier batches that could match a new one: same review, opposite side, nearby period."""
    periods_expr = "explode(array(period, period + IF(is_vote, -1, 1))) AS period"
    join_keys = measure(
        new_df.selectExpr(
            "review_id", "NOT is_vote AS is_vote", periods_expr
        ).distinct()
    )
    folder = Folder(new_df.sparkSession, history_path)
    # Safe to collect: there is only one period per horizon-length time window.
    partitions = (
        f"period={period}"
        for (period,) in join_keys.rows.select("period").distinct().collect()
    )
    locations = [
        f"{history_path}/{partition}"
        for partition in partitions
        if folder.exists(partition)
    ]
    if not locations:
        return new_df.limit(0)
    history_df = (
        new_df.sparkSession.read.schema(_EVENTS_SCHEMA)
        .option("basePath", history_path)
        .parquet(*locations)
    )
    candidates = lookup_join(
        history_df.filter(f"batch < {batch_id}"),
        join_keys,
        join_keys.rows.columns,
        "left_semi",
    )
    # Deduplicate, since a retried batch may have appended its rows twice.
    return candidates.select(*new_df.columns).distinct()


def match(
    left_events: DataFrame, right_events: DataFrame, horizon_hours: int
) -> DataFrame:
    """Join the predictions in `left_events` to the votes in `right_events` that follow within the horizon."""
    predictions = left_events.filter("NOT is_vote").selectExpr(
        "id AS prediction_id",
        "review_id",
        "verdict AS prediction",
        "time AS scored_at",
        "explode(array(period, period + 1)) AS period",
    )
    votes = right_events.filter("is_vote").selectExpr(
        "id AS delivery_id",
        "review_id",
        "verdict AS label",
        "time AS changed_at",
        "period",
    )
    joined = grid_join(predictions, votes, ["review_id", "period"])
    return joined.filter(
        f"changed_at > scored_at AND changed_at <= scored_at + INTERVAL {horizon_hours} HOURS"
    ).selectExpr(
        "prediction_id",
        "delivery_id",
        "review_id",
        "prediction",
        "label",
        "prediction <=> label AS is_correct",
    )
