"""Tests that Merkle roots match only for equal texts and that applying a diff reproduces the new text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from treelens.llm.merkle import (
    DIGEST_BYTES,
    build_tree,
    compare,
    compare_trees,
    merkle_tree,
    merkle_root,
)

TEXT_FRAGMENTS = [*"abcdefg.。", "\n", "\n", "\n", "\r\n", " ", "\U0001f600"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join)


@given(TEXTS, TEXTS, TEXTS, TEXTS)
@settings(max_examples=400, deadline=None)
def test_applying_diff_reproduces_new_text(prefix, old_middle, new_middle, suffix):
    old = prefix + old_middle + suffix
    new = prefix + new_middle + suffix
    trees = build_tree(old), build_tree(new)
    similarity, edits = compare(*trees)
    assert (
        (old == new)
        == (trees[0][:DIGEST_BYTES] == trees[1][:DIGEST_BYTES])
        == (similarity == 1)
        == (not edits)
    )
    assert 0 <= similarity <= 1
    for old_start, old_end, new_start, new_end in reversed(edits):
        old = old[:old_start] + new[new_start:new_end] + old[old_end:]
    assert old == new


def test_diff_isolates_changed_paragraphs():
    lines = generate_prose(1, 5000).splitlines(keepends=True)
    edited_lines = [
        "added\n",
        *lines[:50],
        "other\n",
        *lines[51:120],
        *lines[121:150],
        lines[120],
        *lines[150:],
    ]
    old, new = "".join(lines), "".join(edited_lines)
    similarity, edits = compare(build_tree(old), build_tree(new))
    changes = [
        (old[old_start:old_end], new[new_start:new_end])
        for old_start, old_end, new_start, new_end in edits
    ]
    assert changes == [
        ("", "added\n"),
        (lines[50], "other\n"),
        (lines[120], ""),
        ("", lines[120]),
    ]
    assert similarity == 1 - sum(len(text) for pair in changes for text in pair) / (
        len(old) + len(new)
    )


def test_diff_isolates_changed_sentences_within_paragraph():
    old, new = (
        f"First one. {middle} Last one. 好。{end}。"
        for middle, end in (("Is it 3.5?", "是"), ("No!", "不"))
    )
    similarity, edits = compare(build_tree(old), build_tree(new))
    changes = [
        (old[old_start:old_end], new[new_start:new_end])
        for old_start, old_end, new_start, new_end in edits
    ]
    assert changes == [("Is it 3.5? ", "No! "), ("是。", "不。")] and similarity > 0.7


def test_similarity_detects_overlap_without_punctuation():
    words = [f"word{i}" for i in range(2000)]
    old = " ".join(words[:1000])
    new = " ".join(words[:500] + words[1500:])
    assert 0.4 < compare(build_tree(old), build_tree(new))[0] < 0.5


def test_diff_finds_single_insertion_among_many_identical_lines():
    half = "same\n" * 20_000
    _, edits = compare(build_tree(half + half), build_tree(half + "new\n" + half))
    assert edits == [(len(half), len(half), len(half), len(half) + 4)]


def test_column_functions_handle_edge_case_texts(spark):
    trees_df = documents(spark, EDGE_CASE_TEXTS).select(
        merkle_tree("text").alias("tree")
    )
    pairs_df = trees_df.selectExpr("tree", "CAST(NULL AS BINARY) AS missing")
    rows = pairs_df.select(
        merkle_root("tree"),
        compare_trees("tree", "tree"),
        compare_trees("tree", "missing"),
    ).collect()
    assert rows == [
        (build_tree(text or "")[:DIGEST_BYTES].hex(), (1.0, []), None)
        for text in EDGE_CASE_TEXTS
    ]
    assert len({root for root, *_ in rows}) == len(
        {text or "" for text in EDGE_CASE_TEXTS}
    )
