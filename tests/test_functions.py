"""Tests that compare scalar SQL expressions with reference results computed in Python."""

import hashlib
import math
import statistics
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from treelens.functions import draws, paths, text
from treelens.functions.sql import literal
from treelens.operators.frames import create_local_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
EDGE_CASE_TEXTS = st.lists(
    st.text("ab%/=23FD5 '\\${}\né€\U0001f600", max_size=12), min_size=20, max_size=40
)


def evaluate(spark, expression: str, values: list) -> list:
    return [
        row[0]
        for row in create_local_df(spark, [(v,) for v in values], "t STRING")
        .selectExpr(expression)
        .collect()
    ]


@HYPOTHESIS_SETTINGS
@given(texts=EDGE_CASE_TEXTS, units=st.integers(1, 12))
def test_lengths_count_utf16_code_units(spark, texts, units):
    lengths = [len(value.encode("utf-16-be")) // 2 for value in texts] + [0]
    assert evaluate(spark, text.utf16_length("t"), [*texts, None]) == lengths
    assert evaluate(spark, text.shorter_than("t", units), [*texts, None]) == [
        length < units for length in lengths
    ]


@HYPOTHESIS_SETTINGS
@given(texts=EDGE_CASE_TEXTS)
def test_literals_round_trip_through_sql_parser(spark, texts):
    assert (
        spark.sql(f"SELECT array({', '.join(map(literal, texts))})").first()[0] == texts
    )


@HYPOTHESIS_SETTINGS
@given(texts=EDGE_CASE_TEXTS)
def test_escaping_encodes_separators_and_round_trips(spark, texts):
    escaped = evaluate(spark, paths.escape("t"), texts)
    assert escaped == [paths.escape_constant(value) for value in texts]
    assert not set("".join(escaped)) & set("/=")
    assert evaluate(spark, paths.unescape("t"), escaped) == texts
    assert [paths.unescape_constant(value) for value in escaped] == texts


def test_path_structure(spark):
    node_paths = ["", "/a=1", "/a=x%2Fy/b%3D="]
    assert evaluate(spark, paths.depth("t"), node_paths) == [0, 1, 2]
    assert evaluate(spark, paths.parent("t"), node_paths) == [None, "", "/a=x%2Fy"]
    assert evaluate(spark, paths.ancestor_paths("t"), node_paths) == [
        [""],
        ["", "/a=1"],
        ["", "/a=x%2Fy", "/a=x%2Fy/b%3D="],
    ]
    assert evaluate(spark, paths.path_to_rule("t"), node_paths) == [
        "",
        "a = 1",
        "a = x/y AND b= = ",
    ]


def test_strict_integer_parsing(spark):
    valid = {"5": 5, "+4": 4, "-0": 0, "0" * 30 + "2": 2, "-2147483648": -(2**31)}
    invalid = ["", " 5", "5 ", "5\n", "5.0", "+", "1e3", "٥", "2147483648", None]
    assert evaluate(spark, text.parse_strict_integer("t"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_strict_date_parsing(spark):
    invalid = [
        "2019-02-29",
        "2018-3-4",
        "2018",
        "2018-03-04 ",
        "2018-03-04T00",
        "0000-01-01",
        "03/04/2018",
        "",
    ]
    assert evaluate(spark, text.parse_strict_date("t"), ["2020-02-29", *invalid]) == [
        date(2020, 2, 29),
        *[None] * len(invalid),
    ]


def test_split_and_fold_assignments_match_md5_digest(spark):
    keys = [f"é{i}" for i in range(300)]
    digests = [
        int(hashlib.md5(f"12345:{key}".encode()).hexdigest()[:8], 16) for key in keys
    ]
    assert evaluate(spark, draws.is_held_out("t"), keys) == [
        digest >= 0xCCCCCCCD for digest in digests
    ]
    assert evaluate(spark, draws.is_held_out("t", 0.5), keys) == [
        digest >= 0x80000000 for digest in digests
    ]
    assert evaluate(spark, draws.fold("t", 5), keys) == [
        digest % 5 for digest in digests
    ]


def test_split_rejects_train_share_of_one():
    with pytest.raises(ValueError, match="train_share"):
        draws.is_held_out("t", 1)


@pytest.mark.parametrize("mean", [1, 7, 64, 65, 10**10])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    sample = [
        row[0]
        for row in spark.range(5000)
        .selectExpr(draws.poisson(f"(id * 0 + {mean})", "id"))
        .collect()
    ]
    assert statistics.fmean(sample) == pytest.approx(
        mean, abs=4 * (mean / len(sample)) ** 0.5
    )
    assert statistics.variance(sample) == pytest.approx(mean, rel=0.1)


@pytest.mark.parametrize("mean", [1, 2, 64, 65, 10_000])
def test_poisson_samples_match_theoretical_distribution(spark, mean):
    sample_size = 400_000
    sample_df = spark.range(sample_size).selectExpr(
        f"{draws.poisson(f'(id * 0 + {mean})', 'id')} AS k"
    )
    observed = dict(sample_df.groupBy("k").count().collect())
    expected = {
        k: sample_size * math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(2 * mean + 30)
    }
    chi_square_terms = [
        (observed.get(k, 0) - n) ** 2 / n for k, n in expected.items() if n >= 10
    ]
    assert sum(chi_square_terms) < len(chi_square_terms) + 4 * math.sqrt(
        2 * len(chi_square_terms)
    )
    skewness = (
        sum(n * (k - mean) ** 3 for k, n in observed.items()) / sample_size / mean**1.5
    )
    assert skewness == pytest.approx(mean**-0.5, abs=0.04)
