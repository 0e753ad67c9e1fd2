"""Running information gain over all records received from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from treelens.operators.counts import combination_counts
from treelens.operators.features import (
    ATTRIBUTES,
    DOMAINS,
    FEATURES,
    LABEL,
    review_features,
)
from treelens.operators.gain import information_gain
from treelens.sources.results import save_table
from treelens.sources.tables import REVIEW_FIELDS
from treelens.streaming.sinks import start_foreach_batch, state_store_conf

GAINS_TABLE = "gains"
N_SALTS = 64

# JSON distinguishes nulls from empty strings and preserves field boundaries; the cast preserves microseconds.
_VERSION_HASH = f"unhex(sha2(to_json(struct(CAST(changed_at AS STRING), {', '.join(REVIEW_FIELDS)})), 256))"


def track_gains(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the `gains` table in `output`: (attribute, n_rows, joint_gain, conditional_gain).

    Redelivered versions are deduplicated however late they arrive, so the state store holds a 32-byte digest
    of every version. Streaming deduplication has no map-side aggregation, so it runs in two stages: first with
    a salt, to avoid skew from heavily redelivered versions, and then on the few remaining duplicates.
    """
    dedup_columns = [
        f"{_VERSION_HASH} AS version",
        f"pmod(hash(delivery_id), {N_SALTS}) AS salt",
    ]
    versions = (
        review_features(feed, dedup_columns)
        .dropDuplicates(["version", "salt"])
        .dropDuplicates(["version"])
    )

    def publish_gains(counts: DataFrame, _batch_id: int) -> None:
        gains = information_gain(
            counts, ATTRIBUTES, LABEL, weight="n", labels=DOMAINS[LABEL]
        )
        save_table(
            gains.select("attribute", "n_rows", "joint_gain", "conditional_gain"),
            output,
            GAINS_TABLE,
        )

    with state_store_conf(feed.sparkSession, state_partitions, on_disk=True):
        return start_foreach_batch(
            combination_counts(versions, FEATURES),
            publish_gains,
            output,
            GAINS_TABLE,
            interval,
            mode="complete",
        )
