"""Pre-tokenization for byte-level BPE tokenizers.

Tokens never cross pre-token boundaries, so each distinct pre-token in a batch is encoded only once. Token ids
are passed in packed form: one binary value of little-endian unsigned 32-bit integers per text.
"""

import json
import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Regex, Tokenizer, normalizers

from treelens.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    concat_runs,
    lengths_to_offsets,
    python_values,
)
from treelens.llm.tasks import distribute_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# About 150 MB per Python worker.
MAX_CACHED_PRETOKENS = 1_000_000
MAX_CACHED_PRETOKEN_LENGTH = 32

Encoder = Callable[[pa.Array], pa.BinaryArray]
"""Maps each pre-token in an array to its packed token ids."""

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _BLANK: r"\s"}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Vocabulary:
    """A handle to a tokenizer distributed to the executors, identified by its `SparkFiles` file names."""

    tokenizer_file: str
    classes_file: str
    special_tokens: tuple[str, ...]

    @property
    def context(self) -> int:
        """The maximum distance at which a character can affect a pre-token boundary."""
        return max(map(len, ("'ll", *self.special_tokens))) + 1


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Distribute a byte-level BPE `tokenizers` file to the executors. Defaults to the one in `$TOKENIZER_DIR`."""
    content = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_bytes()
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported = (
        config["normalizer"],
        (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if any(unsupported):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    classes_file = distribute_file(spark, ".classes", _character_classes())
    return Vocabulary(
        distribute_file(spark, ".json", content), classes_file, tuple(special_tokens)
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _character_classes() -> bytes:
    """Classify every code point using the `tokenizers` library, whose Unicode version differs from Python's."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    for plane in np.arange(len(classes), dtype="<u4").reshape(-1, 0x10000):
        characters = plane.tobytes().decode("utf-32-le", errors="ignore")
        for char_class, pattern in _CLASS_PATTERNS.items():
            matched_chars = normalizers.Replace(
                Regex(f"[^{pattern}]+"), ""
            ).normalize_str(characters)
            classes[_code_points(matched_chars)] = char_class
    return classes.tobytes()


@cache
def _load_classes(name: str) -> np.ndarray:
    return np.fromfile(SparkFiles.get(name), np.uint8)


def split_pretokens(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Split each text into pre-tokens.

    A pre-token is a special token, a contraction, a run of whitespace, or a run of letters, numbers or other
    characters with an optional leading space. A whitespace run before a word excludes its last character.
    """
    data, _ = flatten_bytes(texts)
    joined_text = data.tobytes().decode()
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    special_spans = _find_special_token_spans(vocabulary, joined_text, text_offsets)
    is_hard_boundary = np.zeros(len(joined_text) + 1, bool)
    is_hard_boundary[text_offsets] = is_hard_boundary[special_spans] = True

    code_points = _code_points(joined_text)
    char_classes = _load_classes(vocabulary.classes_file).take(code_points)
    is_whitespace = char_classes == _BLANK
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_boundary[:-2] |= (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )

    match_starts, match_ends = (
        np.array([match.span() for match in _CONTRACTION.finditer(joined_text)], int)
        .reshape(-1, 2)
        .T
    )
    is_contraction = (
        is_boundary[match_starts]
        & ~is_hard_boundary[match_starts + 1]
        & ~is_hard_boundary[match_ends - 1]
    )
    is_boundary[match_starts[is_contraction] + 1] = False
    is_boundary[match_ends[is_contraction]] = True
    for start, stop in special_spans:
        is_boundary[start + 1 : stop] = False

    boundaries = np.flatnonzero(is_boundary)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    pretokens = unflatten_bytes(data, byte_offsets[boundaries]).view(pa.string())
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets).astype(np.int32), pretokens
    )


def _find_special_token_spans(
    vocabulary: Vocabulary, joined_text: str, text_offsets: np.ndarray
) -> np.ndarray:
    spans = []
    if any(token in joined_text for token in vocabulary.special_tokens):
        pattern = re.compile("|".join(map(re.escape, vocabulary.special_tokens)))
        spans = [
            match.span()
            for bounds in pairwise(text_offsets)
            for match in pattern.finditer(joined_text, *bounds)
        ]
    return np.array(spans, int).reshape(-1, 2)


def pack_ids(ids: list[int] | tuple[int, ...]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_texts(pretokens: pa.ListArray, encoder: Encoder) -> pa.BinaryArray:
    """Return the packed token ids for each text, encoding each distinct pre-token once."""
    dict_encoded = pretokens.values.dictionary_encode()
    return concat_runs(
        encoder(dict_encoded.dictionary).take(dict_encoded.indices),
        pretokens.offsets.to_numpy(),
    )


def with_special_ids(
    ids: pa.Array, pretokens: pa.Array, special_ids: dict[str, int]
) -> pa.BinaryArray:
    """Replace the packed BPE ids of each special token with its reserved token id."""
    for token, token_id in special_ids.items():
        ids = pc.if_else(pc.equal(pretokens, token), pack_ids([token_id]), ids)
    return ids


def _with_cache(encode: Encoder, max_entries: int) -> Encoder:
    """Wrap `encode` in a cache that is cleared when full. Long pre-tokens are not cached, to bound memory use."""
    cached_ids: dict[str, bytes] = {}

    def encode_cached(pretokens: pa.Array) -> pa.BinaryArray:
        if len(cached_ids) > max_entries:
            cached_ids.clear()
        ids = pa.array(list(map(cached_ids.get, python_values(pretokens))), pa.binary())
        misses = pretokens.filter(ids.is_null())
        new_ids = encode(misses)
        is_cacheable = pc.less_equal(
            pc.binary_length(misses), MAX_CACHED_PRETOKEN_LENGTH
        )
        cached_ids.update(
            zip(
                python_values(misses.filter(is_cacheable)),
                python_values(new_ids.filter(is_cacheable)),
            )
        )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    return encode_cached


def library_ids(vocabulary: Vocabulary, pretokens: pa.Array) -> pa.BinaryArray:
    """Encode each pre-token to packed token ids using the `tokenizers` library."""
    return _library_encoder(vocabulary.tokenizer_file)(pretokens)


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


@lru_cache(maxsize=1)
def _library_encoder(name: str) -> Encoder:
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    special_ids = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    byte_to_unicode = _code_points("".join(byte_characters()))

    def encode(pretokens: pa.Array) -> pa.BinaryArray:
        data, offsets = flatten_bytes(pretokens)
        # No byte maps to a space, so it is safe to use as the word delimiter.
        words = (
            np.insert(byte_to_unicode[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-32-le")
            .split(" ")[:-1]
        )
        flat_ids = []
        id_offsets = [0]
        tokenize = tokenizer.model.tokenize
        get_id = attrgetter("id")
        for word in words:
            flat_ids += map(get_id, tokenize(word))
            id_offsets.append(len(flat_ids))
        ids = unflatten_bytes(
            np.array(flat_ids, ID_TYPE).view(np.uint8),
            np.array(id_offsets) * ID_TYPE.itemsize,
        )
        return with_special_ids(ids, pretokens, special_ids)

    return _with_cache(encode, MAX_CACHED_PRETOKENS)
