"""A minimal acyclic finite-state transducer (FST) that maps a word's bytes to its token ids.

Each id is emitted on the earliest arc that determines it, which lets words with common suffixes share
states. The file is an Arrow table of arcs sorted by state and symbol. It is memory-mapped and traversed in
place, so all workers on a machine share one copy.
"""

from collections.abc import Mapping
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from treelens.llm.arrays import flatten_bytes, concat_runs
from treelens.llm.pretokens import pack_ids

_END_OF_WORD = 256
_SYMBOLS = 257
_ARCS = pa.schema([("key", pa.int64()), ("target", pa.int32()), ("ids", pa.binary())])


def compile_transducer(word_to_ids: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build a transducer for exactly these words and serialize it as an Arrow IPC file. The start state is last."""
    states: dict[tuple, int] = {}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        """Build or reuse the state reached after the `depth` bytes and `n_emitted` ids that `words` share."""
        arcs = []
        for symbol, group in groupby(
            words, lambda word: word[depth] if depth < len(word) else _END_OF_WORD
        ):
            branch = list(group)
            prefix_ids = (
                word_to_ids[branch[0]]
                if len(branch) == 1
                else commonprefix([word_to_ids[word] for word in branch])
            )
            target = (
                0
                if symbol == _END_OF_WORD
                else build_state(branch, depth + 1, len(prefix_ids))
            )
            arcs.append((symbol, target, prefix_ids[n_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    build_state(sorted(word_to_ids), 0, 0)
    keys = [
        state * _SYMBOLS + symbol
        for arcs, state in states.items()
        for symbol, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [pack_ids(ids) for arcs in states for _, _, ids in arcs]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARCS) as writer:
        writer.write(pa.record_batch([keys, targets, outputs], _ARCS))
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled, memory-mapped transducer."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._ids = arcs["ids"]
        self.n_states = int(self._keys[-1]) // _SYMBOLS + 1 if len(arcs) else 0

    def translate(self, words: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Look up a batch of words. Return their packed ids and a known-word mask; ids of unknown words are invalid."""
        data, offsets = flatten_bytes(words)
        symbols = np.insert(data.astype(np.int64), offsets[1:], _END_OF_WORD)
        symbol_offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(symbols), -1)

        cursors = symbol_offsets[:-1] if self.n_states else symbol_offsets[:0]
        states = np.full(len(cursors), self.n_states - 1)
        while len(cursors):
            keys = states * _SYMBOLS + symbols[cursors]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            has_arc = self._keys[arcs] == keys
            matched_arcs[cursors[has_arc]] = arcs[has_arc]
            is_active = has_arc & (symbols[cursors] != _END_OF_WORD)
            cursors = cursors[is_active] + 1
            states = self._targets[arcs[is_active]].astype(np.int64)

        outputs = self._ids.take(pa.array(matched_arcs, mask=matched_arcs < 0))
        return (
            concat_runs(outputs, symbol_offsets),
            matched_arcs[symbol_offsets[1:] - 1] >= 0,
        )
