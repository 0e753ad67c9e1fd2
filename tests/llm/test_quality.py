"""Tests for the quality rules. The low-quality examples are synthetic."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    documents,
    generate_prose,
    write_table,
)
from tests.test_plan_shapes import count_nodes, get_explain_output
from treelens.llm.quality import QualityRule, assess, keep_good
from treelens.llm.queries import quality_report
from treelens.llm.queries_sql import TEXT_COUNTS
from treelens.llm.tables import read_table


def test_counts_match_sql_on_edge_case_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \r\n",
        "#é\U0001f600 ",
        "\u00a0",
        "\x0b",
        "\x1c",
        "<|> ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        *("".join(rng.choices(fragments, k=size)) for size in range(250)),
    ]
    data_dir = write_table(
        spark,
        tmp_path,
        "documents",
        [(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    assert_columns_match_sql(
        quality_report(spark, data_dir), data_dir, "documents", TEXT_COUNTS
    )


def test_report_matches_sql_counts_and_labels_on_sample_data(spark, sample_tables):
    report_df = quality_report(spark, sample_tables)
    assert_columns_match_sql(report_df, sample_tables, "documents", TEXT_COUNTS)
    rows = report_df.join(
        read_table(spark, sample_tables, "labels"), "doc_id"
    ).collect()
    assert all(row.kept == (row.quality == 1 and not row.base_failed) for row in rows)


def test_each_rule_flags_only_its_target_violation(spark):
    words = generate_prose(1, 120).split()
    cases = {
        generate_prose(1, 120): [],
        "the nine words here are not quite enough words": ["too_short"],
        " ".join(words + words[:20]): ["repeated_phrases"],
        " ".join(word * 4 if len(word) > 3 else word for word in words): [
            "word_length"
        ],
        " ".join(words + ["###"] * 5): ["symbols"],
        " ".join(words) + "!" * 40: ["exclamations"],
        " ".join(word for word in words if len(word) > 4): ["stop_words"],
        "\n".join(
            f"{generate_prose(n, 25)}\nadvertisement\nadvertisement" for n in range(5)
        ): ["repeated_lines"],
        "\n".join([*map(str, range(20)), generate_prose(1, 120)]): ["short_lines"],
    }
    docs = documents(spark, cases)
    assert {row.text: row.failed_rules for row in assess(docs).collect()} == cases
    assert keep_good(docs).collect() == [(0, generate_prose(1, 120))]


def test_bounds_are_inclusive_and_zero_denominator_passes(spark):
    docs = documents(spark, [None, "a b c d #", "a b c #", "a b c d e f g h i j #"])
    rule = QualityRule("some_symbols", "n_symbols", per="n_words", least=0.1, most=0.2)
    assert [row.kept for row in assess(docs, [rule]).collect()] == [
        True,
        True,
        False,
        False,
    ]
    assert keep_good(docs, []).count() == 4


@pytest.mark.parametrize("operator", [assess, keep_good])
def test_text_is_tokenized_once_without_shuffle_or_python_udfs(
    spark, sample_tables, with_settings, operator
):
    with with_settings({"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_explain_output(
            operator(read_table(spark, sample_tables, "documents"))
        )
    assert count_nodes(plan, "(Exchange|ArrowEvalPython|BatchEvalPython)") == 0
    assert plan.count("+, 0)") == 1
