"""Test the corpus pipeline end to end, and each stage and operator on edge-case and empty inputs."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, expected_ids, generate_prose
from treelens.llm import near_duplicates, quality, queries, token_counts
from treelens.llm.tables import SCHEMAS, read_table
from treelens.operators.frames import create_local_df

# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMN_NAMES = """
    score features label probability prediction row kept n_words class_id digest count n size step draw stratum
    rank copies target chance ids decoded n_tokens token_tree col with.dot
""".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (n, text, "en", ["a", None][n % 2], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, generate_prose(2, 70), None, "a", 1),
        *[(50, generate_prose(3, 70), "en", "b", 2)] * 2,
        (None,) * 5,
    ]
    return create_local_df(spark, rows, SCHEMAS["documents"]).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="module", autouse=True)
def one_toxicity_model(spark, sample_tables):
    """Train the toxicity model once per module, since every test would otherwise retrain the same model."""
    model = queries.toxicity_model(spark, sample_tables)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "toxicity_model", lambda *_: model)
        yield


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, odd_docs, sample_tables, name, stage
):
    result_df = stage(spark, odd_docs, sample_tables)
    assert result_df.dtypes == odd_docs.dtypes
    assert set() < set(result_df.collect()) <= set(odd_docs.collect())


def test_last_stage_encodes_all_edge_case_rows(spark, odd_docs, sample_tables):
    rows = corpus_pipeline.encode(spark, odd_docs, sample_tables).collect()
    assert [row.ids for row in rows] == [
        expected_ids(doc.text) for doc in odd_docs.collect()
    ]
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, sample_tables, name, stage):
    assert (
        stage(
            spark, create_local_df(spark, [], SCHEMAS["documents"]), sample_tables
        ).collect()
        == []
    )


def test_operators_overwrite_only_their_output_columns(
    spark, odd_docs, vocabulary, sample_tables
):
    results = {
        ("kept", "n_words"): quality.assess(odd_docs),
        ("class_id",): near_duplicates.assign_duplicate_classes(odd_docs),
        ("n_tokens", "token_tree"): token_counts.count_tokens(odd_docs, vocabulary),
        ("score",): queries.toxicity_model(spark, sample_tables).score(odd_docs),
    }
    for overwritten_columns, result_df in results.items():
        rows = result_df.collect()
        assert len(rows) == odd_docs.count() and len(set(result_df.columns)) == len(
            result_df.columns
        )
        assert {
            name for name in CONFLICTING_COLUMN_NAMES if rows[0][name] != name
        } == set(overwritten_columns)


def test_pipeline_applies_all_stages(spark, sample_tables):
    rows = corpus_pipeline.run(spark, sample_tables).collect()
    copy_counts = Counter(row.doc_id for row in rows)
    texts = dict(
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    toxic_df = queries.toxicity_scores(spark, sample_tables).filter("predicted = 1")
    low_quality_df = queries.quality_report(spark, sample_tables).filter("NOT kept")
    for rejected in (toxic_df.collect(), low_quality_df.collect()):
        assert rejected and not any(row.doc_id in copy_counts for row in rejected)
    assert (
        len({texts[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(texts) / 3
    )
    assert 1 < max(copy_counts.values()) <= 3
    weights = dict(zip(sorted({row.source for row in rows}), cycle([5, 2, 1])))
    word_counts = Counter()
    for row in rows:
        word_counts[weights[row.source]] += len(texts[row.doc_id].split())
    for weight, n_sources in Counter(weights.values()).items():
        assert word_counts[weight] / word_counts.total() == pytest.approx(
            weight * n_sources / sum(weights.values()), abs=0.01
        )
    assert all(row.ids == expected_ids(texts[row.doc_id]) for row in rows)
