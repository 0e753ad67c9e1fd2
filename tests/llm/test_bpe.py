"""Tests for pre-tokenization, the transducer and BPE, using the tokenizers library as the reference."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_FRAGMENTS,
    documents,
    expected_ids,
    library_tokenizer,
    generate_prose,
    generate_edge_case_text,
)
from treelens.llm import bpe
from treelens.llm.pretokens import (
    encode_texts,
    library_ids,
    load_vocabulary,
    pack_ids,
    split_pretokens,
)
from treelens.llm.transducer import Transducer, compile_transducer
from treelens.operators.frames import create_local_df

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


@given(st.lists(TEXTS, min_size=1, max_size=6))
@settings(max_examples=300, deadline=None)
def test_pretokenization_is_lossless_and_matches_full_text_encoding(vocabulary, texts):
    pretokens = split_pretokens(vocabulary, pa.array(["cut off", *texts])[1:])
    assert list(map("".join, pretokens.to_pylist())) == texts
    ids = encode_texts(pretokens, lambda words: library_ids(vocabulary, words))
    assert ids.to_pylist() == [pack_ids(expected_ids(text)) for text in texts]


def make_transducer(tmp_path, entries) -> Transducer:
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(tmp_path / "lexicon"))


@pytest.mark.parametrize("n_known", [0, 1, 300])
def test_transducer_accepts_exactly_the_compiled_words(tmp_path, n_known):
    rng = random.Random(n_known)
    words = [bytes(rng.choices(b"\x00ab\xff", k=rng.randrange(7))) for _ in range(600)]
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randrange(4)))
        for word in words[:n_known]
    }
    ids, known_mask = make_transducer(tmp_path, entries).translate(pa.array(words))
    matches = {
        word: packed
        for word, packed, is_known in zip(words, ids.to_pylist(), known_mask)
        if is_known
    }
    assert matches == {word: pack_ids(output) for word, output in entries.items()}


def test_transducer_shares_suffix_states(tmp_path):
    stems = {b"jump": 1, b"walk": 2, b"talk": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    entries = {
        stem + suffix: (first, last)
        for stem, first in stems.items()
        for suffix, last in suffixes.items()
    }
    # States: initial (1), "ump" (3), "alk" (3), end of stem (1), within "ed" (1), within "ing" (2), final (1).
    assert make_transducer(tmp_path, entries).n_states == 12


@pytest.mark.parametrize("n_words", [0, 50, 100_000])
def test_token_ids_match_library_for_any_lexicon_size(spark, vocabulary, n_words):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(2, 500).replace(" ", ""),
        *(generate_edge_case_text(rng, 40) for _ in range(200)),
    ]
    docs = documents(spark, texts)
    rows = bpe.round_trip(docs, bpe.build_lexicon(docs, vocabulary, n_words)).collect()
    assert [(row.ids, row.decoded) for row in rows] == [
        (expected_ids(text), text or "") for text in texts
    ]


def test_lexicon_contains_most_frequent_words_across_partitions(spark, vocabulary):
    docs = documents(
        spark,
        [
            f" often{' once' * (n == 0)}{' twice' * (n in (1, 8))} w{n}"
            for n in range(9)
        ],
    )
    lexicon = bpe.build_lexicon(docs.repartition(4), vocabulary, n_words=3)
    _, known_mask = Transducer(SparkFiles.get(lexicon.transducer_file)).translate(
        pa.array([" often", " twice", " once"])
    )
    assert known_mask.tolist() == [True, True, False]
    decoded_df = bpe.decode(bpe.encode(docs, lexicon, packed=True), vocabulary)
    assert all(row.decoded == row.text for row in decoded_df.collect())


def test_decoding_arbitrary_ids_matches_library(spark, vocabulary):
    rng = random.Random(2)
    id_lists = [
        [],
        [50256, 99_999],
        *([rng.randrange(400) for _ in range(6)] for _ in range(300)),
    ]
    ids_df = create_local_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids ARRAY<INT>"
    )
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
