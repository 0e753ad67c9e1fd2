"""Byte-level BPE encoding and decoding, with a lexicon of frequent words to speed up encoding.

Spark counts pre-tokens across the corpus, and the most frequent are compiled with their ids into a
transducer that every executor memory-maps. Other words fall back to pairwise merging, so the lexicon
affects only performance: the ids always match those of the tokenizers library.

Rows are encoded independently regardless of length, so duplicate rows are preserved. Null or empty text yields
no ids. Special tokens in the text map to their ids. Output columns overwrite existing columns of the same name.
"""

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from treelens.llm.arrays import (
    flatten_bytes,
    concat_runs,
    lengths_to_offsets,
    python_values,
)
from treelens.llm.merges import Merges
from treelens.llm.pretokens import ID_TYPE, Vocabulary, encode_texts, split_pretokens
from treelens.llm.tasks import apply_arrow_udf, map_arrow_batches, distribute_file
from treelens.llm.transducer import Transducer, compile_transducer
from treelens.llm.words import sanitize_text
from treelens.operators.frames import aggregate
from treelens.operators.ordering import most_frequent
from treelens.workspace import ScratchScope, store

MAX_LEXICON_WORDS = 150_000
MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary and the name of its transducer file on the executors."""

    vocabulary: Vocabulary
    transducer_file: str


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, n_words: int = MAX_LEXICON_WORDS
) -> Lexicon:
    """Compile a lexicon of the `n_words` most frequent pre-tokens in `docs`, excluding those seen only once."""

    def count_pretokens(texts: pa.Array) -> pa.RecordBatch:
        return pa.record_batch(
            split_pretokens(vocabulary, texts).values.value_counts().flatten(),
            ["word", "n"],
        )

    partial_counts = map_arrow_batches(
        docs.select(sanitize_text()), count_pretokens, "word STRING, n BIGINT"
    )
    counts = aggregate(
        partial_counts.filter(f"octet_length(word) <= {MAX_LEXICON_WORD_LENGTH}"),
        ["word"],
        "sum(n) AS n",
    )
    with ScratchScope():
        top_words = (
            most_frequent(store(counts.filter("n > 1")), "word", n_words)
            .toArrow()["word"]
            .combine_chunks()
        )
    ids = python_values(
        _unpack_ids(_load_merges(vocabulary.tokenizer_file).encode(top_words))
    )
    entries = {
        word.encode(): tuple(token_ids.tolist())
        for word, token_ids in zip(python_values(top_words), ids)
    }
    return Lexicon(
        vocabulary,
        distribute_file(docs.sparkSession, ".arrow", compile_transducer(entries)),
    )


def encode(docs: DataFrame, lexicon: Lexicon, packed: bool = False) -> DataFrame:
    """Add an `ids` column of token ids: an array, or a binary value of little-endian uint32s if `packed`."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _encode(lexicon, texts)
        return ids if packed else _unpack_ids(ids)

    return docs.withColumn(
        "ids", apply_arrow_udf(encode_batch, _ids_type(packed), sanitize_text())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` (array or packed) into a `decoded` text column, keeping special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    return df.withColumn(
        "decoded", apply_arrow_udf(partial(_decode, vocabulary), "STRING", col("ids"))
    )


def round_trip(docs: DataFrame, lexicon: Lexicon, packed: bool = False) -> DataFrame:
    """Encode and decode in a single UDF to avoid serializing the ids back to Python."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(lexicon, texts)
        columns = [
            ids if packed else _unpack_ids(ids),
            _decode(lexicon.vocabulary, ids),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    result = docs.withColumn(
        "ids",
        apply_arrow_udf(
            encode_and_decode,
            f"ids {_ids_type(packed)}, decoded STRING",
            sanitize_text(),
        ),
    )
    return result.withColumns({name: col("ids")[name] for name in ("ids", "decoded")})


def _ids_type(packed: bool) -> str:
    return "BINARY" if packed else "ARRAY<INT>"


def _unpack_ids(ids: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(ids)
    return pa.ListArray.from_arrays(
        offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
    )


def _encode(lexicon: Lexicon, texts: pa.Array) -> pa.BinaryArray:
    def encode_distinct(words: pa.Array) -> pa.Array:
        ids, in_lexicon = _load_transducer(lexicon.transducer_file).translate(words)
        is_missing = pa.array(~in_lexicon)
        fallback_ids = _load_merges(lexicon.vocabulary.tokenizer_file).encode(
            words.filter(is_missing)
        )
        return pc.replace_with_mask(ids, is_missing, fallback_ids)

    return encode_texts(split_pretokens(lexicon.vocabulary, texts), encode_distinct)


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.StringArray:
    tokens = _load_merges(vocabulary.tokenizer_file).token_bytes
    id_lists = ids if pa.types.is_nested(ids.type) else _unpack_ids(ids)
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    texts = concat_runs(
        token_bytes,
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
    )
    return pa.array(
        [text.decode(errors="replace") for text in python_values(texts)], pa.string()
    )


@lru_cache(maxsize=1)
def _load_merges(name: str) -> Merges:
    return Merges(SparkFiles.get(name))


@lru_cache(maxsize=1)
def _load_transducer(name: str) -> Transducer:
    return Transducer(SparkFiles.get(name))
