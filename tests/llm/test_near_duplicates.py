"""Test BagMinHash and near-duplicate clustering against a brute-force pairwise comparison in Python."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    generate_prose,
)
from treelens.llm import near_duplicates
from treelens.llm.bag_minhash import (
    build_shingle_bags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from treelens.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from treelens.operators.frames import create_local_df


def bag(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_classes(texts: list[str | None]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(map(bag, texts)), 2)
    class_ids = brute_force_components(
        (a, b)
        for (a, left), (b, right) in pairs
        if weighted_jaccard(left, right) >= 0.8
    )
    return [(doc_id, class_ids.get(doc_id, doc_id)) for doc_id in range(len(texts))]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(1000)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "weights",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [7]),
        ([1000, 1], [300, 50]),
        ([5, 6] * 200, [6, 3] * 200),
        ([2, 0], [0, 9]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(weights):
    texts = [
        " ".join(
            f"w{word}" for word, weight in enumerate(counts) for _ in range(weight)
        )
        for counts in weights
    ]
    left, right = compute_signatures(
        build_shingle_bags(pa.array(texts), 1), n_slots := 8192
    )
    expected = sum(map(min, *weights)) / sum(map(max, *weights))
    assert np.mean(left == right) == pytest.approx(
        expected, abs=4 * (expected * (1 - expected) / n_slots) ** 0.5
    )


def test_signatures_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 64)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 64), unbatched
    )


def test_pairwise_jaccard_within_block_is_exact():
    rng = random.Random(2)
    texts = [
        "",
        "a",
        *(" ".join(rng.choices("abc", k=rng.randrange(300))) for _ in range(12)),
    ]
    expected = [
        [weighted_jaccard(bag(left), bag(right)) for right in texts] for left in texts
    ]
    assert (
        pairwise_weighted_jaccard(
            build_shingle_bags(pa.array(texts), 5), columns_at_once=7
        ).tolist()
        == expected
    )


def test_clusters_match_brute_force_on_edge_cases_chains_and_threshold(spark):
    rng = random.Random(3)
    words = generate_prose(9, 104).split()
    chain = [generate_prose(8, 200)]
    for _ in range(6):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    # Sharing 80 of 100 shingles meets the threshold; 79 does not. Repeated shingles are weighted by frequency.
    borderline = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "a b c d e " * 10,
        "a b c d e " * 30,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        apply_random_edits(rng, EDGE_CASE_TEXTS[7], 500),
        "ONE\n",
        *chain[::2],
        *chain[1::2],
        *borderline,
    ]
    assert_same_rows(
        assign_duplicate_classes(documents(spark, texts)).drop("text"),
        brute_force_classes(texts),
    )


def test_splitting_skewed_group_into_blocks_preserves_matches(spark, either_join):
    rng = random.Random(4)
    base = generate_prose(5, 150)
    variants = [apply_random_edits(rng, base, rng.randrange(1, 9)) for _ in range(70)]
    texts = [
        *variants,
        *(apply_random_edits(rng, variant, 3) for variant in variants[:30]),
        *[variants[0]] * 50,
    ]
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert 10 < len({class_id for _, class_id in expected}) < 90
    assert_same_rows(
        assign_duplicate_classes(
            documents(spark, texts), MatchConfig(block_documents=4)
        ).drop("text"),
        expected,
    )


def test_deduplication_handles_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_prose(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a),
        (7, text_b),
        (None, text_b),
        (None, text_b),
        (3, text_c),
        (3, "a lesser text"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id BIGINT, text STRING")
    )
    assert_same_rows(
        deduplicated_df,
        [
            (5, text_a),
            (7, text_b),
            (None, text_b),
            (None, text_b),
            (3, "a lesser text"),
        ],
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of texts passed to each verification step."""
    counts = []
    verify = near_duplicates._verified_links

    def count_and_verify(tiles, *args):
        counts.append(tiles.count())
        return verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)
    return counts


def test_verification_scales_linearly_for_near_duplicates_of_first_text(
    spark, compared
):
    texts = [
        generate_prose(0, 300),
        *(f"{generate_prose(0, 300)} copy{i}" for i in range(1500)),
    ]
    clustered_df = assign_duplicate_classes(
        documents(spark, texts), MatchConfig(block_documents=50)
    )
    assert clustered_df.select("class_id").distinct().collect() == [(0,)]
    assert sum(compared) < 2 * len(texts)


def test_shared_boilerplate_does_not_trigger_blockwise_comparison(spark, compared):
    texts = [
        f"{generate_prose(0, 150)} {generate_prose(seed, 45)}" for seed in range(1, 600)
    ]
    texts.append(texts[7] + " more")
    duplicates_df = assign_duplicate_classes(
        documents(spark, texts), MatchConfig(block_documents=20)
    ).filter("class_id != doc_id")
    assert duplicates_df.drop("text").collect() == [(599, 7)]
    assert sum(compared) < len(texts)
