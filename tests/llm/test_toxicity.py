"""Tests for the toxicity model on held-out texts. The insults in these tests are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from treelens.llm import toxicity
from treelens.llm.queries import toxicity_scores
from treelens.llm.tables import read_table
from treelens.llm.toxicity_features import FEATURES, NO_FOLD, Lexicons, dense_features
from treelens.operators.frames import create_local_df

INSULTS = ["grobnik", "zazzlefut", "quibbet", "plonxer"]


def insulting(seed: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(insults))
    return " ".join(words)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, toxic INT")


def scores(model, spark, texts) -> list[float]:
    return [row.score for row in model.score(documents(spark, texts)).collect()]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on noisy labels: 20% of the texts are toxic, and 20% of those are mislabeled as clean."""
    texts = [insulting(n) if n % 5 == 0 else generate_prose(n, 83) for n in range(2000)]
    label_rows = [(n, int(n % 5 == 0 and n % 25 > 0)) for n in range(2000)]
    label_rows += [(5, 1), (1, None), (None, 1)]
    return toxicity.fit(
        documents(spark, texts), labels(spark, label_rows), sample_rows=1500
    )


def test_scores_are_calibrated_on_unseen_texts(spark, model):
    assert np.mean(
        scores(model, spark, map(insulting, range(5000, 5200)))
    ) == pytest.approx(0.8, abs=0.1)
    assert (
        np.mean(
            scores(model, spark, (generate_prose(n, 83) for n in range(5000, 5200)))
        )
        < 0.03
    )


def test_filter_drops_obfuscated_insults_and_keeps_edge_case_texts(spark, model):
    obfuscated_texts = [
        insulting(1, [word]) for word in ("GR0BN1K!!", "q.u.i.b.b.e.t", "ploooonxer")
    ]
    clean_df = model.keep_clean(documents(spark, [*EDGE_CASE_TEXTS, *obfuscated_texts]))
    assert [row.text for row in clean_df.collect()] == EDGE_CASE_TEXTS


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(str(tmp_path))
    texts = [None, insulting(1), generate_prose(1, 30)]
    assert scores(
        toxicity.ToxicityModel.load(spark, str(tmp_path)), spark, texts
    ) == scores(model, spark, texts)


def test_features_account_for_proximity_capitalization_obfuscation_and_held_out_fold():
    lexicons = Lexicons(pa.array(["grobnik"]), np.array([[0, 2, 2, 2, 2]], np.int8))
    texts = [
        "you utter grobnik",
        "grobnik a b c d e you",
        "grobnik",
        "GR0BNIK NOW!",
        "you grobnik",
        "",
    ]
    vectors = dense_features(
        lexicons, pa.array(texts), pa.array([NO_FOLD] * 4 + [0, 0])
    ).to_pylist()
    nonzero_rows = {
        name: [i for i, row in enumerate(vectors) if row[column]]
        for column, name in enumerate(FEATURES)
    }
    assert (
        nonzero_rows["word_grade_2_density"] == [0, 1, 2, 3]
        and nonzero_rows["word_grade_3_count"] == []
    )
    assert nonzero_rows["second_person"] == [0, 1, 4] and nonzero_rows[
        "aimed_at_reader"
    ] == [0]
    assert all(
        nonzero_rows[name] == [3]
        for name in ("capitals", "shouted_words", "exclamations", "obfuscated_terms")
    )


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], 0.0), ([(0, 0), (1, 0), (99, 1)], 0.0), ([(0, 1), (0, 0)], 1.0)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, expected):
    model = toxicity.fit(documents(spark, ["a", None]), labels(spark, marks))
    assert scores(model, spark, ["a", "b", None]) == [expected] * 3


def test_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_sample_tables
):
    scored_df = toxicity_scores(spark, large_sample_tables).filter("held_out")
    rows = scored_df.join(
        read_table(spark, large_sample_tables, "labels"), "doc_id"
    ).collect()
    # Some low-quality texts are labeled toxic even though they no longer contain any toxic terms.
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) > 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
