"""BagMinHash (Ertl, 2018): signatures whose fraction of matching slots estimates weighted Jaccard similarity.

Weights are discretized into integer levels. Each level of each element has a unit-rate Poisson process whose
points are assigned to random slots. A slot's value is its earliest arrival time among the levels covered by
the bag's weights. Two bags match in a slot if and only if the earliest point of their union lies in their
intersection, so the estimate is unbiased.

Levels are not enumerated individually. They are the leaves of a hierarchy of ranges, (0, 1], (1, 2], (2, 4],
(4, 8] and so on. Each range has one process with the combined rate, whose points are routed to a leaf using one
random bit per binary split. A process is pruned once its time passes the largest slot value of its bag. Most
draw a single point, so a bag of n elements costs about n + m log m points for m slots instead of n * m hashes.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from treelens.llm.arrays import (
    lengths_to_offsets,
    positions_in_sequences,
    python_values,
)
from treelens.llm.words import split_words

# The increment and multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Bags(NamedTuple):
    """A batch of sorted multisets of 64-bit hashes. An element's multiplicity is its weight."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and run length (weight) of each distinct element in each bag."""
        is_boundary = np.ones(len(self.elements) + 1, bool)
        is_boundary[1:-1] = self.elements[1:] != self.elements[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary)
        return starts[:-1], np.diff(starts)

    def digests(self) -> list[bytes]:
        return [
            xxhash.xxh3_128_digest(self.elements[start:stop])
            for start, stop in pairwise(self.offsets)
        ]

    def part(self, start: int, stop: int) -> "Bags":
        offsets = self.offsets[start : stop + 1]
        return Bags(self.elements[offsets[0] : offsets[-1]], offsets - offsets[0])


def _splitmix64(values: np.ndarray) -> np.ndarray:
    mixed = values ^ (values >> 30)
    mixed *= _SPLITMIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Hash each text's shingles of `shingle_size` lowercased words. A shorter text yields a single shingle."""
    words = split_words(texts)
    word_bytes = python_values(pc.utf8_lower(words.distinct).cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]
    word_counts = np.bincount(words.owners, minlength=len(texts))
    lengths = np.maximum(word_counts, shingle_size)
    padded = np.insert(
        hashes, np.repeat(np.cumsum(word_counts), lengths - word_counts), 0
    )

    n_windows = len(padded) - shingle_size + 1
    window_hashes = padded[:n_windows].copy()
    for shift in range(1, shingle_size):
        window_hashes *= _SPLITMIX_INCREMENT
        window_hashes += padded[shift : shift + n_windows]
    starts = lengths_to_offsets(lengths).tolist()
    sizes = lengths - shingle_size + 1
    bags = [
        np.sort(window_hashes[start : start + size])
        for start, size in zip(starts, sizes.tolist())
    ]
    return Bags(np.concatenate(bags), lengths_to_offsets(sizes))


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return a signature matrix with one row of `n_slots` values per bag. Bags must be non-empty."""
    starts, weights = bags.runs()
    n_ranges = np.frexp(weights - 1)[1] + 1
    depths = positions_in_sequences(n_ranges)
    lower_bounds = (1 << depths) >> 1
    widths, covered_levels = (
        np.maximum(lower_bounds, 1),
        np.repeat(weights, n_ranges) - lower_bounds,
    )
    element_indices = np.repeat(starts, n_ranges)
    seeds = (
        _splitmix64(bags.elements[element_indices])
        + depths.astype(np.uint64) * _SPLITMIX_MULTIPLIERS[0]
    )
    bag_ids, last_times = bags.owners[element_indices], np.zeros(len(element_indices))

    min_times = np.full((len(bags.sizes), n_slots), np.inf)
    n_drawn = 0
    while len(seeds):
        # All processes use the same increasing batch sizes, so their arrival times are independent of the bag.
        draw_indices = np.arange(
            n_drawn, n_drawn := n_drawn + 1 + n_drawn // 2, dtype=np.uint64
        )
        gap_bits = _splitmix64(seeds + (draw_indices * _SPLITMIX_INCREMENT)[:, None])
        times = (
            last_times
            - np.cumsum(
                np.log(((gap_bits >> 11).view(np.int64) + 1) * 2.0**-53), axis=0
            )
            / widths
        )
        choice_bits = _splitmix64(gap_bits)
        slots = ((choice_bits >> 32).view(np.int64) * n_slots) >> 32
        is_covered = choice_bits.view(np.int64) & (widths - 1) < covered_levels
        np.minimum.at(
            min_times.ravel(),
            (bag_ids * n_slots + slots).ravel(),
            np.where(is_covered, times, np.inf).ravel(),
        )

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        seeds, bag_ids, widths, covered_levels, last_times = (
            array[active]
            for array in (seeds, bag_ids, widths, covered_levels, times[-1])
        )
    return min_times.view(np.uint64)


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per signature and LSH band. Equal hashes indicate the same band and slot values."""
    hashes = np.arange(n_bands, dtype=np.uint64)
    for band_row in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        hashes = _splitmix64(_splitmix64(hashes) + band_row)
    return hashes.view(np.int64)


def pairwise_weighted_jaccard(bags: Bags, columns_at_once: int = 1024) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity for every pair of bags in a block.

    Numbering each element's occurrences converts multisets to sets. Intersection sizes are the product of an
    incidence matrix and its transpose, computed in column chunks over elements shared by at least two bags.
    """
    occurrence_indices = positions_in_sequences(bags.runs()[1]).astype(np.uint64)
    set_elements = _splitmix64(bags.elements) + occurrence_indices
    order = np.argsort(set_elements)
    bag_counts = Bags(set_elements[order], np.array([0, len(order)])).runs()[1]
    bag_ids = bags.owners[order[np.repeat(bag_counts > 1, bag_counts)]]
    bag_counts = bag_counts[bag_counts > 1]
    offsets = lengths_to_offsets(bag_counts)

    intersections = np.zeros((len(bags.sizes),) * 2)
    for start in range(0, len(bag_counts), columns_at_once):
        chunk = bag_counts[start : start + columns_at_once]
        chunk_bag_ids, row_indices = np.unique(
            bag_ids[offsets[start] : offsets[start + len(chunk)]], return_inverse=True
        )
        incidence = np.zeros((len(chunk_bag_ids), len(chunk)), np.float32)
        incidence[row_indices, np.repeat(np.arange(len(chunk)), chunk)] = 1
        intersections[np.ix_(chunk_bag_ids, chunk_bag_ids)] += incidence @ incidence.T
    np.fill_diagonal(intersections, bags.sizes)
    return intersections / (bags.sizes[:, None] + bags.sizes - intersections)
