"""Read and write a corpus as a single stream of token ids, stored in patched frame-of-reference (PFOR) blocks.

The output directory contains two Parquet tables, so Spark can commit them on any file system and retried tasks
leave no partial output:

    segments   runs of whole documents: their token ids encoded by `patched_blocks`, and each document's length
    shards     the stream offset of each task's first segment; written last, so it acts as the completion marker
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treelens.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    python_values,
)
from treelens.llm.patched_blocks import PERCENTILE, pack, unpack
from treelens.llm.pretokens import (
    ID_TYPE,
    Vocabulary,
    encode_texts,
    library_ids,
    split_pretokens,
)
from treelens.llm.tasks import apply_arrow_udf, map_arrow_batches, chunk_by_size
from treelens.llm.words import sanitize_text
from treelens.operators.frames import aggregate, create_local_df

END_OF_DOCUMENT_ID = 2
SEGMENT_TOKENS = 1 << 16
ROW_GROUP_BYTES = 16 << 20

_SEGMENT_SCHEMA = (
    "shard INT, start_in_shard BIGINT, stop_in_shard BIGINT, "
    "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, blocks BINARY"
)
_SHARD_SCHEMA = "shard INT, shard_start BIGINT"


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eod_token_id: int = END_OF_DOCUMENT_ID,
    percentile: float = PERCENTILE,
) -> None:
    """Encode `docs` with the tokenizers library and write them to a new directory in ascending `doc_id` order.

    Every row is written in full and followed by `eod_token_id`, so null or empty text produces one token. Null
    document ids sort first, ties are broken by a hash of the text, and other columns are ignored.
    """
    spark = docs.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))
    tokens_written = 0

    def encode_segments(
        shard_ids: pa.Array, doc_ids: pa.Array, texts: pa.Array
    ) -> pa.RecordBatch:
        nonlocal tokens_written  # Each task gets its own copy, so this counter is per shard.
        data, offsets = flatten_bytes(
            encode_texts(
                split_pretokens(vocabulary, texts), partial(library_ids, vocabulary)
            )
        )
        offsets = offsets // ID_TYPE.itemsize
        token_ids, lengths = (
            np.insert(data.view(ID_TYPE), offsets[1:], eod_token_id),
            np.diff(offsets) + 1,
        )
        doc_starts = lengths_to_offsets(lengths)
        segments = [
            {
                "shard": shard_ids[start],
                "start_in_shard": tokens_written + doc_starts[start],
                "stop_in_shard": tokens_written + doc_starts[stop],
                "doc_ids": doc_ids[start:stop].to_pylist(),
                "lengths": lengths[start:stop].tolist(),
                "blocks": pack(
                    token_ids[doc_starts[start] : doc_starts[stop]], percentile
                ),
            }
            for start, stop in chunk_by_size(lengths, SEGMENT_TOKENS)
        ]
        tokens_written += len(token_ids)
        return pa.RecordBatch.from_pylist(segments, schema)

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    segments = map_arrow_batches(
        sorted_df.select(spark_partition_id(), "doc_id", "text"),
        encode_segments,
        _SEGMENT_SCHEMA,
    )
    writer = segments.write.option("parquet.block.size", ROW_GROUP_BYTES).option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(f"{path}/segments", compression="none")

    stored_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    shard_sizes = dict(
        sorted(aggregate(stored_df, ["shard"], "max(stop_in_shard)").collect())
    )
    shard_offsets = zip(
        shard_sizes, lengths_to_offsets(np.array(list(shard_sizes.values()))).tolist()
    )
    create_local_df(spark, shard_offsets, _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, stream offset `start` and packed `ids`, including the end-of-document token."""

    def decode_documents(
        segment_starts: pa.Array, doc_ids: pa.Array, lengths: pa.Array, blocks: pa.Array
    ) -> pa.RecordBatch:
        token_ids = np.concatenate(
            [unpack(data) for data in python_values(blocks)]
        ).astype(ID_TYPE, copy=False)
        segments = zip(segment_starts.to_pylist(), lengths.to_pylist())
        doc_starts = np.concatenate(
            [
                start + lengths_to_offsets(doc_lengths)[:-1]
                for start, doc_lengths in segments
            ]
        )
        packed_ids = unflatten_bytes(
            token_ids.view(np.uint8),
            lengths_to_offsets(lengths.flatten().to_numpy()) * ID_TYPE.itemsize,
        )
        return pa.record_batch(
            [doc_ids.flatten(), doc_starts, packed_ids], ["doc_id", "start", "ids"]
        )

    segments = _read_segments(spark, path).select(
        "start", "doc_ids", "lengths", "blocks"
    )
    return map_arrow_batches(
        segments, decode_documents, "doc_id BIGINT, start BIGINT, ids BINARY"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`) as one (start, packed ids) row per overlapping segment.

    Only overlapping row groups are read, and only overlapping blocks are decoded.
    """

    def decode_range(segment_starts: pa.Array, blocks: pa.Array) -> pa.Array:
        segments = zip(segment_starts.to_pylist(), python_values(blocks))
        chunks = (
            unpack(data, max(start - segment_start, 0), stop - segment_start)
            for segment_start, data in segments
        )
        return pa.array(
            [chunk.astype(ID_TYPE).tobytes() for chunk in chunks], pa.binary()
        )

    bound_exprs = (
        f"max((shard, {offset} - shard_start)) FILTER (WHERE shard_start <= {offset})"
        for offset in (start, stop)
    )
    lower_bound, upper_bound = (
        bound or (-1, 0)
        for bound in aggregate(_read_shards(spark, path), [], *bound_exprs).first()
    )
    overlapping_df = _read_segments(spark, path).where(
        f"""{start < stop}
            AND (shard > {lower_bound[0]} OR (shard = {lower_bound[0]} AND stop_in_shard > {lower_bound[1]}))
            AND (shard < {upper_bound[0]} OR (shard = {upper_bound[0]} AND start_in_shard < {upper_bound[1]}))"""
    )
    packed_ids = apply_arrow_udf(decode_range, "BINARY", col("start"), col("blocks"))
    return overlapping_df.select(
        greatest("start", lit(start)).alias("start"), packed_ids.alias("ids")
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    # The shards table is safe to broadcast: it has one 12-byte row per write task.
    joined_df = segments.join(broadcast(_read_shards(spark, path)), "shard")
    return joined_df.withColumn("start", expr("shard_start + start_in_shard"))
