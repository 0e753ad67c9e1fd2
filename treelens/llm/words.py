"""Text sanitization and word tokenization shared by the corpus operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


class Words(NamedTuple):
    """The words of a batch of texts, in order and dictionary-encoded so each distinct word is processed once."""

    distinct: pa.StringArray
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split `texts` into words, recording each word's dictionary index and the index of its source text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    text_ids = pc.list_parent_indices(word_lists).to_numpy()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], text_ids[is_word]
    )
