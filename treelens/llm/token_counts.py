"""Update token counts incrementally after edits, without re-encoding the whole document.

Each document has a segment tree over its pre-tokens. A leaf covers a short run of pre-tokens, and every node
stores the character and token counts of its subtree. An edit locates the affected leaves by character offset,
re-encodes only those plus the surrounding context that could shift a boundary, and updates the sums up to the root.

Rows are processed independently, so duplicates are preserved. Null or empty text has no tokens. Output columns
overwrite existing columns with the same names.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from treelens.llm.arrays import lengths_to_offsets, python_values
from treelens.llm.pretokens import ID_TYPE, Vocabulary, library_ids, split_pretokens
from treelens.llm.tasks import apply_arrow_udf
from treelens.llm.words import sanitize_text

PRETOKENS_PER_LEAF = 16
# Leaves grow as text is inserted. The tree is rebuilt once they exceed this many pre-tokens per leaf.
MAX_PRETOKENS_PER_LEAF = 1024

_SUM_TYPE = np.dtype("<u4")
_CHECKSUM_BYTES = 8


class SegmentTree:
    """Character and token sums in heap order: node 1 is the root, and node i has children 2i and 2i + 1."""

    def __init__(self, char_counts: list[int], token_counts: list[int]):
        self._chars = char_counts
        self._tokens = token_counts
        self._n_leaves = len(char_counts) // 2

    @classmethod
    def empty(cls, n_leaves: int) -> "SegmentTree":
        """Create a zero-filled tree with at least `n_leaves` leaves."""
        n_nodes = 2 << max(n_leaves - 1, 0).bit_length()
        return cls([0] * n_nodes, [0] * n_nodes)

    @classmethod
    def load(cls, data: bytes | None, text: str) -> "SegmentTree | None":
        """Deserialise a tree written by `dump`. Return None if it is missing or its checksum does not match `text`."""
        if not data or data[:_CHECKSUM_BYTES] != xxhash.xxh3_64_digest(text.encode()):
            return None
        return cls(
            *np.frombuffer(data, _SUM_TYPE, offset=_CHECKSUM_BYTES)
            .reshape(2, -1)
            .tolist()
        )

    def dump(self, text: str) -> bytes:
        return (
            xxhash.xxh3_64_digest(text.encode())
            + np.array(self._chars + self._tokens, _SUM_TYPE).tobytes()
        )

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (leaf index, start offset, stop offset) for the leaf containing the character at `position`."""
        node, start = 1, 0
        while node < self._n_leaves:
            node *= 2
            if position >= start + self._chars[node]:
                node, start = node + 1, start + self._chars[node]
        return node - self._n_leaves, start, start + self._chars[node]

    def assign(
        self, first_leaf: int, char_counts: list[int], token_counts: list[int]
    ) -> None:
        """Set the counts of consecutive leaves starting at `first_leaf`, and update their ancestors' sums."""
        first = self._n_leaves + first_leaf
        last = self._n_leaves + first_leaf + len(char_counts) - 1
        self._chars[first : last + 1], self._tokens[first : last + 1] = (
            char_counts,
            token_counts,
        )
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._chars[node] = self._chars[2 * node] + self._chars[2 * node + 1]
                self._tokens[node] = self._tokens[2 * node] + self._tokens[2 * node + 1]


@dataclass
class _Document:
    text: str
    tree: SegmentTree | None
    encoded_chars: int = 0


class _EditRegion(NamedTuple):
    """The leaves affected by an edit, and their character range in the edited text."""

    leaf: int
    n_leaves: int
    start: int
    stop: int


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens` and `token_tree`, a serialised segment tree to store with the text for later edits."""

    def count_batch(texts: pa.Array) -> pa.Array:
        documents = [_Document(text, None) for text in python_values(texts)]
        _build_trees(vocabulary, documents)
        return pa.StructArray.from_arrays(
            _tree_columns(documents), ["n_tokens", "token_tree"]
        )

    counted_df = docs.withColumn(
        "n_tokens",
        apply_arrow_udf(
            count_batch, "n_tokens BIGINT, token_tree BINARY", sanitize_text()
        ),
    )
    return counted_df.withColumns(
        {name: col("n_tokens")[name] for name in ("n_tokens", "token_tree")}
    )


def apply_edits(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply each row's `edits` to `text`, update `n_tokens` and `token_tree`, and drop `edits`.

    `edits` is an array of (start, length, replacement), applied in order. Positions are zero-based code point
    offsets into the result of the previous edit, clamped to its bounds. Null edits and edits with a null start are
    skipped; a null length or replacement is treated as empty. A missing or stale tree is rebuilt first.
    Also adds `n_tokens_before` and `encoded_chars`, the number of characters re-encoded because of the edits.
    """
    result_fields = {
        "text": "STRING",
        "n_tokens_before": "BIGINT",
        "encoded_chars": "BIGINT",
        "n_tokens": "BIGINT",
        "token_tree": "BINARY",
    }

    def edit_documents(
        texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        text_tree_pairs = zip(python_values(texts), python_values(trees))
        documents = [
            _Document(text, SegmentTree.load(tree, text))
            for text, tree in text_tree_pairs
        ]
        _build_trees(vocabulary, documents)
        n_tokens_before = [document.tree.n_tokens for document in documents]
        # Batch the next pending edit of every document into a single encoding call.
        pending = [
            (document, edits[::-1])
            for document, edits in zip(documents, edit_lists.to_pylist())
            if edits
        ]
        while pending:
            _apply_edit_batch(
                vocabulary, [(document, edits.pop()) for document, edits in pending]
            )
            pending = [(document, edits) for document, edits in pending if edits]
        new_texts = [doc.text for doc in documents]
        encoded_chars = [doc.encoded_chars for doc in documents]
        return pa.StructArray.from_arrays(
            [new_texts, n_tokens_before, encoded_chars, *_tree_columns(documents)],
            list(result_fields),
        )

    tree_column = (
        col("token_tree")
        if ("token_tree", "binary") in docs.dtypes
        else lit(None).cast("binary")
    )
    valid_edits = transform(
        F.filter("edits", lambda edit: edit["start"].isNotNull()),
        lambda edit: edit.withField("replacement", sanitize_text(edit["replacement"])),
    )
    result = apply_arrow_udf(
        edit_documents,
        ", ".join(map(" ".join, result_fields.items())),
        sanitize_text(),
        tree_column,
        valid_edits,
    )
    return (
        docs.withColumn("edits", result)
        .withColumns({name: col("edits")[name] for name in result_fields})
        .drop("edits")
    )


def _tree_columns(documents: Sequence[_Document]) -> list[list]:
    return [
        [doc.tree.n_tokens for doc in documents],
        [doc.tree.dump(doc.text) for doc in documents],
    ]


def _compute_prefix_sums(vocabulary: Vocabulary, texts: list[str]) -> list[np.ndarray]:
    """Return character (row 0) and token (row 1) prefix sums over each text's pre-tokens, from 0 to the total."""
    pretokens = split_pretokens(vocabulary, pa.array(texts, pa.string()))
    dict_encoded = pretokens.values.dictionary_encode()
    char_counts = pc.utf8_length(dict_encoded.dictionary).to_numpy()
    token_counts = (
        pc.binary_length(library_ids(vocabulary, dict_encoded.dictionary)).to_numpy()
        // ID_TYPE.itemsize
    )
    prefix_sums = np.stack(
        [
            lengths_to_offsets(counts[dict_encoded.indices.to_numpy()])
            for counts in (char_counts, token_counts)
        ]
    )
    offsets = pretokens.offsets.to_numpy().tolist()
    return [
        prefix_sums[:, first : last + 1] - prefix_sums[:, first, None]
        for first, last in zip(offsets, offsets[1:])
    ]


def _build_leaves(prefix_sums: np.ndarray, n_leaves: int) -> list[list[int]]:
    """Split pre-tokens evenly across `n_leaves` leaves, and return the per-leaf character and token counts."""
    boundaries = prefix_sums[
        :, np.arange(n_leaves + 1) * (prefix_sums.shape[1] - 1) // n_leaves
    ]
    return (boundaries[:, 1:] - boundaries[:, :-1]).tolist()


def _build_trees(vocabulary: Vocabulary, documents: Sequence[_Document]) -> None:
    if docs_without_tree := [
        document for document in documents if document.tree is None
    ]:
        for document, prefix_sums in zip(
            docs_without_tree,
            _compute_prefix_sums(
                vocabulary, [document.text for document in docs_without_tree]
            ),
        ):
            n_leaves = -(-prefix_sums.shape[1] // PRETOKENS_PER_LEAF)
            document.tree = SegmentTree.empty(n_leaves)
            document.tree.assign(0, *_build_leaves(prefix_sums, n_leaves))


def _splice(document: _Document, edit: dict, context_chars: int) -> _EditRegion:
    """Edit the text and return the affected region, padded by at least `context_chars` so its ends stay boundaries."""
    old_text, tree = document.text, document.tree
    start = min(max(edit["start"], 0), len(old_text))
    stop = min(start + max(edit["length"] or 0, 0), len(old_text))
    document.text = old_text[:start] + edit["replacement"] + old_text[stop:]
    first_leaf, region_start, _ = tree.leaf_at(max(start - context_chars, 0))
    last_leaf, _, region_stop = tree.leaf_at(
        max(min(stop + context_chars, len(old_text) - 1), 0)
    )
    return _EditRegion(
        first_leaf,
        last_leaf - first_leaf + 1,
        region_start,
        region_stop + len(document.text) - len(old_text),
    )


def _apply_edit_batch(
    vocabulary: Vocabulary, document_edits: Sequence[tuple[_Document, dict]]
) -> None:
    context_chars = vocabulary.context
    regions = [
        (document, _splice(document, edit, context_chars))
        for document, edit in document_edits
    ]
    # Whitespace splitting depends on the following characters, so include lookahead context after each region.
    texts = [
        document.text[region.start : region.stop + context_chars]
        for document, region in regions
    ]
    for (document, region), text, prefix_sums in zip(
        regions, texts, _compute_prefix_sums(vocabulary, texts)
    ):
        region_sums = prefix_sums[:, prefix_sums[0] <= region.stop - region.start]
        document.encoded_chars += len(text)
        if region_sums.shape[1] <= MAX_PRETOKENS_PER_LEAF * region.n_leaves:
            document.tree.assign(
                region.leaf, *_build_leaves(region_sums, region.n_leaves)
            )
        else:
            document.tree = None
            document.encoded_chars += len(document.text)
    _build_trees(vocabulary, [document for document, _ in document_edits])
