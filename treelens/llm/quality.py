"""Threshold-based text quality rules, compiled into a single projection of built-in Spark functions.

Each row is evaluated independently on its full text, so there is no shuffle and duplicate rows get the same
result. A null or empty text has no words and fails `too_short`. The cost is O(n log n) in a text's word count.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from treelens.llm.words import WORD_PATTERN, sanitize_text

WINDOW_WORDS = 5
SHORT_LINE_CHARS = 10
SYMBOL = r"[#*$%&|<>]"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it not of on or she that the they
    this to was we were which with you
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas pour que qui se sur un une
    als auch auf das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von wir zu
    al como con de del el en es la las lo los más no para pero por que se su un una y
    """.split())


class QualityRule(NamedTuple):
    """Bounds on a count, or on its ratio to the `per` count. Texts with fewer than `from_words` words are exempt.

    Bounds are inclusive, and a ratio with a zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0


BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length", "word_chars", per="n_words", least=2.5, most=12, from_words=20
    ),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", most=0.3),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.03, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("short_lines", "n_short_lines", per="n_lines", most=0.7),
)


def assess(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the per-text counts, `failed_rules` and `kept`, replacing any existing columns with those names."""
    evaluated = docs.withColumn("kept", _evaluate_rules(rules, stop_words))
    return evaluated.withColumns(
        {name: col("kept")[name] for name in evaluated.schema["kept"].dataType.names}
    )


def keep_good(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    return docs.filter(_evaluate_rules(rules, stop_words)["kept"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it inside every array function."""
    return transform(array(value), body)[0]


def _evaluate_rules(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        violations = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = array_compact(violations)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return _let(
        _let(sanitize_text(), lambda text: _counts(text, stop_words)), apply_rules
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (counts["n_words"] >= rule.from_words) & (
        (value < lit(rule.least)) | (value > lit(rule.most))
    )


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize, str.upper)
        }
    )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_short_lines": size(
                F.filter(lines, lambda line: length(line) < SHORT_LINE_CHARS)
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        struct(all_words.alias("words"), lines_with_words.alias("lines")), build_counts
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows (word n-grams). Texts without repeats skip the sort."""

    def count_repeated_words(windows: Column) -> Column:
        has_repeats = size(array_distinct(windows)) < size(windows)
        indexed = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("at")),
        )
        return when(
            has_repeats,
            _let(
                _let(sort_array(indexed), _repeated_window_starts), _count_covered_words
            ),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    all_windows = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + k] for k in range(WINDOW_WORDS))),
    )
    return when(
        size(words) > WINDOW_WORDS, _let(all_windows, count_repeated_words)
    ).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            get(ordered, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: F.least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)
