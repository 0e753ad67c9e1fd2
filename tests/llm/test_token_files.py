"""Round-trip tests for patched frame-of-reference blocks and the token files built from them."""

import random
import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, expected_ids, generate_prose
from tests.test_plan_shapes import get_explain_output
from treelens.llm.patched_blocks import BLOCK_SIZE, read_block_index, pack, unpack
from treelens.llm.pretokens import pack_ids
from treelens.llm.queries import packed_token_stream
from treelens.llm.tables import read_table
from treelens.llm.token_files import read_documents, read_range, write_tokens
from treelens.operators.frames import create_local_df

VALUES = (
    st.integers(0, 3)
    | st.integers(1000, 1100)
    | st.integers(0, 2**32 - 1)
    | st.just(2**32 - 1)
)
RUNS = st.lists(
    st.tuples(VALUES, st.sampled_from([1, 1, 1, 5, BLOCK_SIZE])), max_size=60
)


@given(
    RUNS, st.sampled_from([0.1, 50, 90, 100]), st.integers(0, 600), st.integers(0, 600)
)
@settings(max_examples=300, deadline=None)
def test_pack_round_trips_full_arrays_and_slices(runs, percentile, start, stop):
    values = [value for value, length in runs for _ in range(length)]
    packed = pack(np.array(values, np.uint32), percentile)
    assert unpack(packed).tolist() == values
    assert unpack(packed, start, stop).tolist() == values[start:stop]


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 70_000 + np.arange(2 * BLOCK_SIZE) % 8
    values[[3, 90]] = 4_000_000_000
    first_block_bytes = 3 * BLOCK_SIZE // 8 + 2 * (1 + 4)
    assert read_block_index(pack(values)).tolist() == [
        (0, 70_000, 3, 2, 4),
        (first_block_bytes, 70_000, 3, 0, 0),
    ]
    assert read_block_index(pack(values, percentile=100))["width"].tolist() == [32, 3]


def test_documents_and_ranges_are_read_back_in_id_order(
    spark, vocabulary, tmp_path, with_settings
):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed, seed) for seed in range(40))]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((7 * n, text) for n, text in enumerate(texts)),
    ]
    docs_df = create_local_df(
        spark, random.Random(1).sample(rows, len(rows)), "doc_id BIGINT, text STRING"
    )
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with with_settings(small_batch_conf):
        write_tokens(docs_df, output_dir := str(tmp_path), vocabulary)
    token_ids = [[*expected_ids(text), 2] for _, text in rows]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, token_ids), initial=0),
        map(pack_ids, token_ids),
    )
    assert_same_rows(read_documents(spark, output_dir), expected)

    token_stream = list(chain(*token_ids))
    for start, stop in ((130, 131), (9, 9), (1000, len(token_stream) + 50)):
        chunks = sorted(read_range(spark, output_dir, start, stop).collect())
        assert b"".join(chunk.ids for chunk in chunks) == pack_ids(
            token_stream[start:stop]
        )
    assert "GreaterThan(stop_in_shard,130)" in get_explain_output(
        read_range(spark, output_dir, 130, 131)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, output_dir, vocabulary)


def test_empty_corpus_produces_empty_token_stream(spark, vocabulary, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), vocabulary)
    assert read_documents(spark, str(tmp_path)).collect() == []


def test_token_stream_offsets_and_checksums_on_sample_data(spark, sample_tables):
    docs = sorted(read_table(spark, sample_tables, "documents").collect())
    token_ids = [[*expected_ids(doc.text), 2] for doc in docs]
    docs_with_offsets = zip(docs, accumulate(map(len, token_ids), initial=0), token_ids)
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(pack_ids(ids)))
        for doc, start, ids in docs_with_offsets
    ]
    assert_same_rows(packed_token_stream(spark, sample_tables), expected)
