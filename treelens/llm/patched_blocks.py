"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Each block of 128 values is stored as deltas from its minimum, bit-packed at the width needed for a chosen
percentile. The high bits of larger deltas go into the block's exception list. All numbers are little-endian:

    number of values   4 bytes
    index              per block: body offset, minimum, bit width, exception count, bytes per exception
    bodies             per block: one 16-byte bit plane per bit of width (bit k of all 128 values),
                       the position of each exception, and the high bits of each exception
"""

import math

import numpy as np

from treelens.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 128
PERCENTILE = 90

_PLANE_BYTES = BLOCK_SIZE // 8
_COUNT_DTYPE = np.dtype("<u4")
_INDEX_DTYPE = np.dtype(
    [
        ("start", "<u4"),
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("upper_bytes", "u1"),
    ]
)


def pack(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode `values`, padding the final block with its last value."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"The percentile must be above 0 and at most 100, not {percentile}"
        )
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    deltas = blocks - minima[:, None]
    widths = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minima
    )
    high_bits = deltas >> widths[:, None]
    exception_indices = np.flatnonzero(high_bits)

    index = np.zeros(len(blocks), _INDEX_DTYPE)
    index["minimum"], index["width"] = minima, widths
    index["exceptions"] = np.bincount(
        exception_indices // BLOCK_SIZE, minlength=len(blocks)
    )
    index["upper_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - minima) - widths + 7
    ) // 8
    layout = _BlockLayout(index)
    offsets = lengths_to_offsets(layout.sizes.sum(axis=1))
    index["start"] = offsets[:-1]

    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & (1 << bit) != 0, bitorder="little"
        ).reshape(-1, _PLANE_BYTES)
    bodies = np.empty(offsets[-1], np.uint8)
    bodies[layout.planes] = planes[layout.has_plane].ravel()
    bodies[layout.positions] = exception_indices % BLOCK_SIZE
    bodies[layout.upper] = (
        high_bits.ravel()[exception_indices]
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[layout.has_byte]
    )
    return (
        np.array(len(values), _COUNT_DTYPE).tobytes()
        + index.tobytes()
        + bodies.tobytes()
    )


def unpack(encoded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in `[start, stop)`, using the index to read only the blocks that contain them."""
    count = int(np.frombuffer(encoded, _COUNT_DTYPE, 1)[0])
    start, stop, _ = slice(start, stop).indices(count)
    full_index = read_block_index(encoded)
    index = full_index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)]
    layout = _BlockLayout(index)
    body_offset = (
        _COUNT_DTYPE.itemsize + full_index.nbytes + int(index["start"][:1].sum())
    )
    bodies = np.frombuffer(encoded, np.uint8, layout.sizes.sum(), body_offset)

    planes = np.zeros((*layout.has_plane.shape, _PLANE_BYTES), np.uint8)
    planes[layout.has_plane] = bodies[layout.planes].reshape(-1, _PLANE_BYTES)
    blocks = np.zeros((len(index), BLOCK_SIZE), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        blocks <<= 1
        blocks |= np.unpackbits(planes[:, bit], bitorder="little").reshape(
            -1, BLOCK_SIZE
        )

    high_bits = np.zeros(layout.has_byte.shape, np.uint8)
    high_bits[layout.has_byte] = bodies[layout.upper]
    block_ids = np.repeat(np.arange(len(index)), index["exceptions"])
    blocks[block_ids, bodies[layout.positions]] |= (
        high_bits.view("<u4").ravel() << index["width"][block_ids]
    )
    blocks += index["minimum"][:, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: max(stop - start, 0)]


def read_block_index(encoded: bytes) -> np.ndarray:
    """Return one index record per block: start, minimum, width, exceptions, upper_bytes."""
    count = int(np.frombuffer(encoded, _COUNT_DTYPE, 1)[0])
    return np.frombuffer(
        encoded, _INDEX_DTYPE, -(-count // BLOCK_SIZE), _COUNT_DTYPE.itemsize
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint32)


class _BlockLayout:
    """Sizes and byte masks for the bit planes, exception positions and exception high bits of consecutive blocks."""

    def __init__(self, index: np.ndarray):
        widths, n_exceptions, upper_bytes = (
            index[name].astype(int) for name in ("width", "exceptions", "upper_bytes")
        )
        self.sizes = np.column_stack(
            [_PLANE_BYTES * widths, n_exceptions, n_exceptions * upper_bytes]
        )
        section_ids = np.repeat(
            np.tile(np.arange(3, dtype=np.uint8), len(index)), self.sizes.ravel()
        )
        self.planes, self.positions, self.upper = (
            section_ids == section_id for section_id in range(3)
        )
        self.has_plane = np.arange(widths.max(initial=0)) < widths[:, None]
        self.has_byte = np.arange(4) < np.repeat(upper_bytes, n_exceptions)[:, None]
