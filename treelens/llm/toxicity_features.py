"""Dense features for the toxicity model and the lexicons used to compute them.

Lexicons are learned from the labelled texts, regardless of language. A term is a word or a stem, and its
grade is the bucketed likelihood ratio of it occurring in a toxic text versus a clean one. Featurizing a training
text with lexicons learned from that same text would leak its label and make the trees overfit. The texts are
therefore split into folds, and each term also has an out-of-fold grade for each fold.
"""

import re
from collections.abc import Collection
from string import ascii_lowercase, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from treelens.llm.arrays import (
    flatten_bytes,
    matrix_to_list_array,
    lengths_to_offsets,
    python_values,
)
from treelens.llm.tasks import map_arrow_batches
from treelens.llm.words import split_words
from treelens.operators.frames import aggregate
from treelens.operators.ordering import most_frequent
from treelens.workspace import store

N_FOLDS = 4
NO_FOLD = N_FOLDS
STEM_LETTERS = 5
NEARBY_WORDS = 5

# Minimum likelihood ratios for grade 1, 2 and so on.
GRADE_RATIOS = (8, 20, 40, 80, 320, 1280)

# Second-person words in English, French, German and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur tu toi ton ta tes vous votre du dich dir dein deine euch tú ti tus usted
""".split()

# Maps digits and symbols to the letters they replace in leetspeak.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")
_PUNCTUATION_TO_STRIP = punctuation + "«»“”‘’„¿¡…"
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
# Sentinel term counted once per text to get the text totals. It cannot collide, as words contain no spaces.
_ANY_TEXT = " "

_GRADED_FEATURE_NAMES = [
    f"{kind}_grade_{grade}"
    for kind in ("word", "stem")
    for grade in range(1, len(GRADE_RATIOS) + 1)
]
FEATURES = (
    *(
        f"{name}_{measure}"
        for name in _GRADED_FEATURE_NAMES
        for measure in ("density", "count")
    ),
    *(
        "second_person",
        "aimed_at_reader",
        "capitals",
        "shouted_words",
        "punctuation",
        "exclamations",
    ),
    *("obfuscated", "obfuscated_terms", "length"),
)


class Lexicons(NamedTuple):
    """Terms and their grades: one column per held-out fold, plus a final column learned from all folds."""

    terms: pa.StringArray
    grades: np.ndarray


class _NormalizedTerms(NamedTuple):
    words: pa.StringArray
    stems: pa.StringArray
    obfuscated: np.ndarray


def _normalize_terms(raw_words: pa.Array) -> _NormalizedTerms:
    """Lowercase each word, strip its punctuation and undo obfuscation such as `1d10t`, `i.d.i.o.t` or `idiooot`."""
    words = pc.utf8_trim(pc.utf8_lower(raw_words), _PUNCTUATION_TO_STRIP)
    has_non_letters = pc.and_not(
        pc.utf8_is_lower(words), pc.utf8_is_alpha(pc.replace_substring(words, "'", ""))
    )
    is_obfuscated = pc.or_(
        has_non_letters, pc.match_substring_regex(words, _TRIPLE_LETTER_PATTERN)
    )
    obfuscated_words = python_values(words.filter(is_obfuscated))
    deobfuscated = [
        _REPEATED_CHARS.sub(r"\1", _NOT_LETTERS.sub("", word.translate(_LEETSPEAK_MAP)))
        for word in obfuscated_words
    ]
    words = pc.replace_with_mask(
        words, is_obfuscated, pa.array(deobfuscated, pa.string())
    )
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), "-", ""
    )
    return _NormalizedTerms(words, stems, _to_numpy(is_obfuscated))


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(N_FOLDS)
]


def _count_terms(texts: pa.Array, folds: pa.Array, labels: pa.Array) -> pa.RecordBatch:
    """Compute each term's document frequency per label and fold."""
    words = split_words(texts)
    terms = _normalize_terms(words.distinct)
    label_fold_ids = labels.to_numpy() * N_FOLDS + folds.to_numpy()
    term_arrays = [pa.array([_ANY_TEXT])]
    counts = [np.bincount(label_fold_ids, minlength=len(_LABEL_FOLD_COLUMNS))]
    for encoded in (terms.words.dictionary_encode(), terms.stems.dictionary_encode()):
        term_text_keys = np.sort(
            encoded.indices.to_numpy().astype(np.int64)[words.codes] * len(texts)
            + words.owners
        )
        term_ids, text_ids = np.divmod(
            term_text_keys[np.diff(term_text_keys, prepend=-1) > 0], len(texts)
        )
        term_arrays.append(encoded.dictionary)
        counts.append(
            np.bincount(
                term_ids * len(_LABEL_FOLD_COLUMNS) + label_fold_ids[text_ids],
                minlength=len(encoded.dictionary) * len(_LABEL_FOLD_COLUMNS),
            )
        )
    count_columns = np.concatenate(counts).reshape(-1, len(_LABEL_FOLD_COLUMNS)).T
    return pa.record_batch(
        [pa.concat_arrays(term_arrays), *count_columns], ["term", *_LABEL_FOLD_COLUMNS]
    )


def learn_lexicons(
    labelled_df: DataFrame, max_terms: int, known_terms: Collection[str] = ()
) -> Lexicons:
    """Learn lexicons from (text, fold, label) rows, keeping the `max_terms` most frequent terms with a nonzero grade.

    Words in `known_terms` are assigned the highest grade.
    """
    schema = ", ".join(
        ["term STRING", *(f"{column} BIGINT" for column in _LABEL_FOLD_COLUMNS)]
    )
    partial_counts = map_arrow_batches(
        labelled_df.select("text", "fold", "label"), _count_terms, schema
    )
    term_counts = aggregate(
        partial_counts,
        ["term"],
        *(f"sum({column}) AS {column}" for column in _LABEL_FOLD_COLUMNS),
    )

    def sum_folds(source, label: str, held_out_fold: int = NO_FOLD):
        return sum(
            source[f"{label}_{fold}"]
            for fold in range(N_FOLDS)
            if fold != held_out_fold
        )

    counts = store(term_counts.filter(sum_folds(term_counts, "toxic") > 1))
    n_texts = counts.filter(col("term") == _ANY_TEXT).first() or dict.fromkeys(
        _LABEL_FOLD_COLUMNS, 0
    )

    def grade_expr(held_out_fold: int):
        toxic, clean = (
            sum_folds(counts, label, held_out_fold) for label in ("toxic", "clean")
        )
        n_toxic, n_clean = (
            max(sum_folds(n_texts, label, held_out_fold), 1)
            for label in ("toxic", "clean")
        )
        ratio = (toxic / n_toxic) / ((clean + 0.5) / n_clean)
        return sum(
            ((toxic > 1) & (ratio >= min_ratio)).cast("tinyint")
            for min_ratio in GRADE_RATIOS
        )

    graded_df = counts.select(
        "term", sum_folds(counts, "toxic"), array(*map(grade_expr, range(N_FOLDS + 1)))
    )
    toxic_terms = graded_df.toDF("term", "n", "grades").filter("array_max(grades) > 0")
    learned_terms = most_frequent(toxic_terms, "term", max_terms).toArrow()
    known_words = _normalize_terms(pa.array(sorted(known_terms), pa.string())).words
    grades = [[len(GRADE_RATIOS)] * (N_FOLDS + 1)] * len(known_words) + learned_terms[
        "grades"
    ].to_pylist()
    terms = pa.array(
        known_words.to_pylist() + learned_terms["term"].to_pylist(), pa.string()
    )
    return Lexicons(terms, np.array(grades, np.int8).reshape(-1, N_FOLDS + 1))


def dense_features(
    lexicons: Lexicons, texts: pa.Array, folds: pa.Array
) -> pa.ListArray:
    """Compute `FEATURES` over each full text. Rates are per thousand words.

    Values are quantized on a log scale with four steps per doubling, so a tree can evaluate every split point.
    """
    words = split_words(texts)
    terms = _normalize_terms(words.distinct)
    n_words = np.bincount(words.owners, minlength=len(texts))
    per_thousand = 1000 / np.maximum(n_words, 1)

    def find_positions(vocab_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocab_mask.take(words.codes))

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[positions], minlength=len(texts))

    def compute_rate(word_weights: np.ndarray) -> np.ndarray:
        positions = find_positions(word_weights > 0)
        return (
            np.bincount(
                words.owners[positions],
                word_weights[words.codes[positions]],
                len(texts),
            )
            * per_thousand
        )

    columns, match_positions = [], []
    for term_array in (terms.words, terms.stems):
        lexicon_indices = (
            pc.index_in(term_array, lexicons.terms).fill_null(-1).to_numpy()
        )
        positions = find_positions(lexicon_indices >= 0)
        grades = lexicons.grades[
            lexicon_indices[words.codes[positions]],
            folds.to_numpy()[words.owners[positions]],
        ]
        match_positions.append(positions[grades > 0])
        for grade in range(len(GRADE_RATIOS)):
            match_counts = count_per_text(positions[grades > grade])
            columns += [match_counts * per_thousand, match_counts]

    toxic_positions = match_positions[0]
    second_person_positions = find_positions(
        _to_numpy(pc.is_in(terms.words, pa.array(SECOND_PERSON_WORDS)))
    )
    columns += [
        count_per_text(second_person_positions) * per_thousand,
        count_per_text(
            _filter_nearby_positions(
                toxic_positions, second_person_positions, words.owners
            )
        )
        * per_thousand,
        compute_rate(_count_bytes(words.distinct, ascii_lowercase.upper())),
        compute_rate(
            _to_numpy(pc.utf8_is_upper(words.distinct))
            & (_to_numpy(pc.utf8_length(terms.words)) > 1)
        ),
        compute_rate(_count_bytes(words.distinct, punctuation)),
        compute_rate(_count_bytes(words.distinct, "!?")),
        compute_rate(terms.obfuscated),
        count_per_text(toxic_positions[terms.obfuscated[words.codes[toxic_positions]]])
        * per_thousand,
        n_words,
    ]
    return matrix_to_list_array(np.ceil(4 * np.log2(1 + np.column_stack(columns))))


def _filter_nearby_positions(
    positions: np.ndarray, other_positions: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the positions within `NEARBY_WORDS` words of any of `other_positions` in the same text."""
    shifted, other_shifted = (
        indices + text_ids[indices] * NEARBY_WORDS
        for indices in (positions, other_positions)
    )
    return positions[
        np.searchsorted(other_shifted, shifted - NEARBY_WORDS)
        < np.searchsorted(other_shifted, shifted + NEARBY_WORDS, "right")
    ]


def _count_bytes(words: pa.Array, characters: str) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    byte_mask = np.bincount(list(characters.encode()), minlength=256).astype(np.uint8)
    return np.diff(lengths_to_offsets(byte_mask.take(data))[offsets])
