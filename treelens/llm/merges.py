"""Exact BPE merging: within each word, the lowest-rank pair is merged first, with ties broken left to right."""

import heapq
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from treelens.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    python_values,
)
from treelens.llm.pretokens import ID_TYPE, byte_characters, pack_ids, with_special_ids

# Size limit for vectorized merging, which merges one pair per word per step. Longer words would need too many steps.
SHORT_WORD_BYTES = 48


class Merges:
    """The vocabulary and ranked merge rules loaded from a tokenizer file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        vocab = config["model"]["vocab"]
        byte_chars = byte_characters()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array([vocab[character] for character in byte_chars])
        self._merged_ids = np.array([vocab[left + right] for left, right in pairs])
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        sorted_merges = sorted(
            (left << 32 | right, rank) for (left, right), rank in self._ranks.items()
        )
        self._sorted_keys, self._sorted_ranks = np.array(
            [*sorted_merges, (2**63 - 1, len(pairs))]
        ).T.copy()

        to_latin1 = {ord(character): byte for byte, character in enumerate(byte_chars)}
        bytes_by_id = {
            token_id: token.translate(to_latin1).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self.token_bytes = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.binary(),
        )

    def encode(self, words: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids for each pre-token."""
        is_long = pc.greater(pc.binary_length(words), SHORT_WORD_BYTES)
        ids = self._merge_side_by_side(pc.if_else(is_long, "", words))
        long_ids = [
            pack_ids(self._merge_by_heap(word.encode()))
            for word in python_values(words.filter(is_long))
        ]
        ids = pc.replace_with_mask(ids, is_long, pa.array(long_ids, pa.binary()))
        return with_special_ids(ids, words, self._special_ids)

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merge rules if no rule matches."""
        keys = left_ids << 32 | right_ids
        indices = np.searchsorted(self._sorted_keys, keys)
        return self._sorted_ranks[
            np.where(self._sorted_keys[indices] == keys, indices, -1)
        ]

    def _merge_side_by_side(self, words: pa.Array) -> pa.BinaryArray:
        data, offsets = flatten_bytes(words)
        # Terminate each word with a -1 sentinel, which never merges.
        ids = np.insert(self._byte_ids[data], offsets[1:], -1)
        lengths = np.diff(offsets) + 1
        ranks = self._ranks_of(ids, np.roll(ids, -1))
        while len(ids):
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), lengths_to_offsets(lengths)[:-1]
            )
            can_merge = best_pairs >> 32 < len(self._merged_ids)
            if not can_merge.any():
                break
            pos = best_pairs[can_merge] & 0xFFFFFFFF
            ids[pos] = merged = self._merged_ids[ranks[pos]]
            ranks[pos - 1], ranks[pos] = self._ranks_of(
                ids[pos - 1], merged
            ), self._ranks_of(merged, ids[pos + 2])
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            lengths = lengths - can_merge
        return unflatten_bytes(
            ids[ids >= 0].astype(ID_TYPE).view(np.uint8),
            lengths_to_offsets(lengths - 1) * ID_TYPE.itemsize,
        )

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Merge one word in O(n log n) using a heap and a linked list. None marks both ends and removed tokens."""
        ids = [None, *self._byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        get_rank = self._ranks.get
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(ids, ids[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = int(self._merged_ids[rank]), None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (new_rank := get_rank((ids[left], ids[next_pos[left]]))) is not None:
                    heapq.heappush(heap, (new_rank, left))
        return [token_id for token_id in ids if token_id is not None]
