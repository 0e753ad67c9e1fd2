"""Helpers for configuring and starting streaming queries with a Parquet or foreachBatch sink."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from treelens.session import changed_settings
from treelens.workspace import ScratchScope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def state_store_conf(
    spark: SparkSession, num_partitions: int | None, on_disk: bool
) -> AbstractContextManager:
    """Configure the state store for queries started in a `with` block. A checkpoint keeps its initial settings.

    Spark cannot resize state partitions later; `num_partitions` defaults to the session's shuffle partitions.
    Set `on_disk` for state that grows with the feed. It uses RocksDB unless the session configures a provider.
    """
    settings = (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
    if on_disk:
        settings[_STATE_STORE_PROVIDER_KEY] = spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    return changed_settings(spark, settings)


def _start_query(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{output}/checkpoints/{name}"
    ).start()


def append_to_table(
    stream_df: DataFrame,
    output: str,
    name: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append to the Parquet table `<output>/<name>`. The sink's metadata log gives exactly-once semantics."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", f"{output}/{name}")
        .partitionBy(*partition_by)
    )
    return _start_query(writer, output, name, interval)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its 1-based number, then delete its intermediate results.

    The last batch may be reprocessed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchScope():
            batch_handler(batch_df, batch_id + 1)

    return _start_query(
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        output,
        name,
        interval,
    )
