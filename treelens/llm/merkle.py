"""Merkle trees over a text's paragraphs and sections: equal roots mean equal texts, and differing branches
locate the edits without the texts at hand.

A paragraph runs up to and including its line breaks. A section ends at a blank line, or after a paragraph
picked by its own digest, so that an insertion changes one section and does not shift the later ones. Below a
paragraph hang its sentences, so that a text of one long paragraph still resembles an edited copy.

The functions map columns to columns, row by row. A null text has the tree of the empty text.
"""

import re
import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import accumulate, chain, islice, pairwise, starmap
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, substring

from treelens.llm.tasks import make_scalar_udf
from treelens.llm.words import sanitize_text

DIGEST_BYTES = 16
MEAN_SECTION_PARAGRAPHS = 8
# Text without full stops, such as a list or code, is cut after this many words.
MAX_SENTENCE_WORDS = 24

_PARAGRAPH = re.compile(r"[^\n]+\n*(?:\r\n)*|\n+")
_SENTENCE = re.compile(
    rf"(?=.)(?:[^\s。！？]*+(?<![.!?])\s++){{0,{MAX_SENTENCE_WORDS - 1}}}[^\s。！？]*[。！？]*\s*",
    re.DOTALL,
)
_BLANK_LINE = ("\n\n", "\n\r\n")
# A node is a digest and a size: the number of its children, or of a sentence's code points.
_NODE = struct.Struct(f"<{DIGEST_BYTES}sI")
_N_LEVELS = 4
_COMPARISON_SCHEMA = "likeness DOUBLE, edits ARRAY<STRUCT<old_start BIGINT, old_end BIGINT, new_start BIGINT, new_end BIGINT>>"


def merkle_tree(text: Column | str) -> Column:
    """The tree as a binary value: its root, then its sections, its paragraphs and its sentences."""
    return make_scalar_udf(build_tree, "BINARY")(sanitize_text(text))


def merkle_root(tree: Column | str) -> Column:
    """The fingerprint of the whole text, in lower-case hex."""
    return lower(F.hex(substring(tree, 1, DIGEST_BYTES)))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """A struct of `likeness` and `edits`; null if a tree is null.

    Each edit is a range of whole sentences in the old text and the range that takes its place in the new one,
    in code points. `likeness` is the share of both texts' characters outside the edits; it is 1 only for
    equal texts.
    """
    return make_scalar_udf(compare, _COMPARISON_SCHEMA)(old, new)


def _digest(level: bytes, content: bytes) -> bytes:
    return blake2b(level + content, digest_size=DIGEST_BYTES).digest()


def _build_parent_node(
    level: bytes, children: Sequence[tuple[bytes, int]]
) -> tuple[bytes, int]:
    return _digest(level, b"".join([digest for digest, _ in children])), len(children)


def build_tree(text: str) -> bytes:
    """`merkle_tree` for one text."""
    lines = _PARAGRAPH.findall(text)
    sentences = [
        [
            (_digest(b"l", piece.encode()), len(piece))
            for piece in _SENTENCE.findall(line)
        ]
        for line in lines
    ]
    paragraphs = [_build_parent_node(b"p", leaves) for leaves in sentences]
    ends = [
        at
        for at, (line, (digest, _)) in enumerate(zip(lines, paragraphs), start=1)
        if digest[0] % MEAN_SECTION_PARAGRAPHS == 0
        or line.endswith(_BLANK_LINE)
        or at == len(lines)
    ]
    sections = [
        _build_parent_node(b"s", paragraphs[start:end])
        for start, end in pairwise([0, *ends])
    ]
    return b"".join(
        starmap(
            _NODE.pack,
            chain(
                [_build_parent_node(b"r", sections)], sections, paragraphs, *sentences
            ),
        )
    )


class _Level(NamedTuple):
    """The digests of one level, and where each node begins in the level below."""

    digests: list[bytes]
    offsets: list[int]


def _levels(tree: bytes) -> Iterator[_Level]:
    nodes, width = _NODE.iter_unpack(tree), 1
    for _ in range(_N_LEVELS):
        level = list(islice(nodes, width))
        offsets = [0, *accumulate([size for _, size in level])]
        yield _Level([digest for digest, _ in level], offsets)
        width = offsets[-1]


def compare(
    old: bytes | None, new: bytes | None
) -> tuple[float, list[tuple[int, int, int, int]]] | None:
    """`compare_trees` for one pair. Only the children of nodes that differ are looked at."""
    if old is None or new is None:
        return None
    differing = [(0, 1, 0, 1)]
    for before, after in zip(_levels(old), _levels(new)):
        differing = [
            (
                *(before.offsets[old_start + at] for at in gap[:2]),
                *(after.offsets[new_start + at] for at in gap[2:]),
            )
            for old_start, old_end, new_start, new_end in differing
            for gap in _find_unmatched_ranges(
                before.digests[old_start:old_end], after.digests[new_start:new_end]
            )
        ]
    changed = sum(
        old_end - old_start + new_end - new_start
        for old_start, old_end, new_start, new_end in differing
    )
    return 1 - changed / max(before.offsets[-1] + after.offsets[-1], 1), differing


def _find_unmatched_ranges(
    old: Sequence[bytes], new: Sequence[bytes]
) -> Iterator[tuple[int, int, int, int]]:
    """The ranges of both sequences that lie between their matching items."""
    for (old_at, new_at), (old_next, new_next) in pairwise(
        [(-1, -1), *_match_digests(old, new), (len(old), len(new))]
    ):
        if old_next > old_at + 1 or new_next > new_at + 1:
            yield old_at + 1, old_next, new_at + 1, new_next


def _match_digests(old: Sequence[bytes], new: Sequence[bytes]) -> list[tuple[int, int]]:
    """Pair the k-th occurrences of each digest, and keep the longest chain that is in order. O(n log n).

    A common ending is paired first, so that an inserted repeat does not put the later ones out of step.
    """
    ending = 0
    while ending < min(len(old), len(new)) and old[-1 - ending] == new[-1 - ending]:
        ending += 1
    places = defaultdict(list)
    for at in reversed(range(len(new) - ending)):
        places[new[at]].append(at)

    chain_ends, chains = [], [None]
    for old_at in range(len(old) - ending):
        if free := places.get(old[old_at]):
            new_at = free.pop()
            length = bisect_left(chain_ends, new_at)
            chain_ends[length : length + 1] = [new_at]
            chains[length + 1 : length + 2] = [((old_at, new_at), chains[length])]
    backwards = [(len(old) - back, len(new) - back) for back in range(1, ending + 1)]
    link = chains[-1]
    while link:
        pair, link = link
        backwards.append(pair)
    return backwards[::-1]
