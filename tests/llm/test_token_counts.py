"""Test incremental token counts against a full re-encoding of the edited text."""

import random

from pyspark.sql.functions import expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    expected_ids,
    generate_prose,
    generate_edge_case_text,
)
from treelens.llm.token_counts import apply_edits, count_tokens
from treelens.operators.frames import create_local_df

SCHEMA = "text STRING, token_tree BINARY, edits ARRAY<STRUCT<start BIGINT, length BIGINT, replacement STRING>>"


def apply_text_edits(text: str, edits: list[tuple[int, int, str]]) -> str:
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


def test_token_counts_match_library_on_edge_case_texts(spark, vocabulary):
    counts_df = count_tokens(documents(spark, EDGE_CASE_TEXTS), vocabulary)
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(expected_ids(text)) for text in EDGE_CASE_TEXTS
    ]


def test_incremental_counts_remain_exact_after_random_edits(spark, vocabulary):
    rng = random.Random(1)
    states = [(generate_edge_case_text(rng, 300), None) for _ in range(300)]
    for _ in range(3):
        edits = [
            [
                (
                    rng.randint(0, len(text)),
                    rng.choice([0, 0, 1, 2, 90]),
                    generate_edge_case_text(rng, 3),
                )
                for _ in range(12)
            ]
            for text, _ in states
        ]
        input_df = create_local_df(
            spark,
            [(*state, doc_edits) for state, doc_edits in zip(states, edits)],
            SCHEMA,
        )
        expected = [
            apply_text_edits(text, doc_edits)
            for (text, _), doc_edits in zip(states, edits)
        ]
        rows = apply_edits(input_df, vocabulary).collect()
        assert [(row.text, row.n_tokens) for row in rows] == [
            (text, len(expected_ids(text))) for text in expected
        ]
        states = [(row.text, row.token_tree) for row in rows]


def test_small_edit_to_long_text_reencodes_few_characters(spark, vocabulary):
    text = generate_prose(1, 50_000)
    edit = (123_456, 4, "n't 42")
    (row,) = apply_edits(
        create_local_df(spark, [(text, None, [edit])], SCHEMA), vocabulary
    ).collect()
    assert (row.n_tokens_before, row.n_tokens) == (
        len(expected_ids(text)),
        len(expected_ids(apply_text_edits(text, [edit]))),
    )
    assert row.encoded_chars < 400


def test_apply_edits_handles_edge_cases(spark, vocabulary):
    cases = [
        (None, [(0, 0, "new")], "new"),
        ("same", None, "same"),
        ("same", [None, (None, 2, "x")], "same"),
        (
            "abc def",
            [(-9, 1, "X"), (99, 5, "!"), (1, -3, "y"), (2, None, None)],
            "Xybc def!",
        ),
        (generate_prose(2, 99), [(0, 10**6, None), (0, 0, "back")], "back"),
        (
            "short",
            [(2, 0, generate_prose(3, 3000)), (0, 2, "")],
            generate_prose(3, 3000) + "ort",
        ),
    ]
    edited_df = apply_edits(
        create_local_df(
            spark, [(text, None, edits) for text, edits, _ in cases], SCHEMA
        ),
        vocabulary,
    )
    assert edited_df.select("text", "n_tokens").collect() == [
        (new, len(expected_ids(new))) for *_, new in cases
    ]


def test_stale_token_tree_is_rebuilt(spark, vocabulary):
    stale_df = count_tokens(documents(spark, ["the the"]), vocabulary).withColumn(
        "text", lit("q,z;j#x")
    )
    edits = expr("array(struct(0 AS start, 0 AS length, '' AS replacement))")
    assert (
        apply_edits(stale_df.withColumn("edits", edits), vocabulary)
        .first()
        .n_tokens_before
        == 7
    )
