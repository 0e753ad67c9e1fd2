"""Test source targets against SQL, and Pareto sampling against its definition and inclusion probabilities."""

import random
from collections import defaultdict

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_columns_match_sql, write_table
from tests.test_plan_shapes import get_explain_output
from treelens.functions.draws import SEED, uniform
from treelens.llm.mixing import SourceMixture, named_weights, round_robin_weights
from treelens.llm.queries import source_mix
from treelens.llm.queries_sql import SOURCE_TARGETS
from treelens.operators.frames import create_local_df

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def group_by_source(rows) -> dict[str | None, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            "w " * rng.choice([1, 4, 16, 400]),
            rng.choice(["hot"] * 6 + ["b", "c", None]),
        )
        for n in range(6000)
    ]
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return SourceMixture(docs, named_weights({"hot": 0.45, "b": 0.3, None: 0.25}))


def test_targets_match_sql_when_sources_successively_reach_capacity(spark, tmp_path):
    rng = random.Random(2)
    counts = {"": 2, "B": 25, "a": 300, "é": 40, "￮": 90, "\U0001f600": 5, None: 60}
    texts = [
        (source, "w\n" * rng.randrange(60))
        for source, count in counts.items()
        for _ in range(count)
    ]
    texts += [("wordless", None), ("wordless", " "), ("a", "long " * 3000)]
    rows = [(n, text, None, source, None) for n, (source, text) in enumerate(texts)]
    result_df = source_mix(
        spark, data_dir := write_table(spark, tmp_path, "documents", rows)
    )
    assert_columns_match_sql(result_df, data_dir, "documents", SOURCE_TARGETS)
    for group in group_by_source(result_df.collect()).values():
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(row.size for row in group) / 2
        )
        assert all(0 <= row.taken <= 3 * row.size for row in group)


def test_sample_is_pareto_ranked_prefix_closest_to_target(docs, mix):
    draws_df = docs.selectExpr(
        "doc_id", f"{uniform(str(SEED), 'doc_id', 'text')} AS draw"
    )
    for group in group_by_source(
        mix.allocation().join(draws_df, "doc_id").collect()
    ).values():
        full_copies, remaining = divmod(group[0].target, group[0].source_size)
        assert sum(row.chance * row.size for row in group) == pytest.approx(remaining)
        if remaining:
            group.sort(
                key=lambda row: row.draw
                / (1 - row.draw)
                * (1 - row.chance)
                / row.chance
            )
        for row in group:
            assert row.copies == full_copies + (remaining >= row.size / 2)
            remaining -= row.size


def test_sampling_rates_match_unequal_inclusion_probabilities(mix):
    rows = group_by_source(mix.allocation().collect())["hot"]
    assert len({row.chance for row in rows}) == 4
    for probability in {row.chance for row in rows}:
        copies = [row.copies for row in rows if row.chance == probability]
        assert sum(copies) / len(copies) == pytest.approx(
            probability, abs=4 * (probability / len(copies)) ** 0.5
        )


def test_mix_repeats_rows_as_allocated_without_shuffle_or_python_udfs(mix):
    expected = [
        (row.doc_id,) for row in mix.allocation().collect() for _ in range(row.copies)
    ]
    assert_same_rows(mix.documents().select("doc_id"), expected)
    plan = get_explain_output(mix.documents()).replace("BroadcastExchange", "")
    assert "Exchange" not in plan and "Python" not in plan


def test_allocation_is_independent_of_partitioning_and_join_strategy(
    docs, mix, either_join
):
    repartitioned_mix = SourceMixture(
        docs.repartition(7), named_weights({"hot": 0.45, "b": 0.3, None: 0.25})
    )
    assert_same_rows(repartitioned_mix.allocation(), mix.allocation().collect())


def test_high_preference_document_is_always_sampled(spark):
    input_df = create_local_df(spark, [(n, "a b c", "s") for n in range(20)], SCHEMA)
    allocation_df = SourceMixture(
        input_df,
        round_robin_weights([1]),
        budget=0.25,
        preference="IF(doc_id = 7, 1000, 1)",
    ).allocation()
    sampled_probabilities = {
        row.doc_id: row.chance for row in allocation_df.collect() if row.copies
    }
    assert len(sampled_probabilities) == 5 and sampled_probabilities.pop(7) == 1
    assert list(sampled_probabilities.values()) == pytest.approx([4 / 19] * 4)
