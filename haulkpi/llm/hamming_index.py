"""Sliding-window SimHash fingerprints and an index for Hamming distance search.

The index uses multi-index hashing; see Norouzi, Punjani and Fleet, "Fast search in Hamming space
with multi-index hashing" (2012).
"""

from collections.abc import Iterator

import numpy as np

from haulkpi.llm.batches import lengths_to_offsets, concat_ranges

# Each per-bit count must fit in one byte.
MAX_WINDOW = 255

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_LOWEST_BITS = np.uint64(0x0101010101010101)

# Approximate number of candidates compared per batch.
_CANDIDATES_PER_BATCH = 2**15


def cumulative_bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Compute exclusive prefix sums over the hashes for each of the 64 bit positions.

    Eight counters are packed into each uint64. They overflow into each other, but the difference
    between two positions is exact as long as they are at most ``MAX_WINDOW`` apart.
    """
    bit_counts = np.zeros((8, len(hashes) + 1), np.uint64)
    for bit, plane in enumerate(bit_counts):
        np.cumsum((hashes >> bit) & _LOWEST_BITS, out=plane[1:])
    return bit_counts


def window_fingerprints(bit_counts: np.ndarray, size: int) -> np.ndarray:
    """Compute the SimHash (strict bitwise majority) of each window of ``size`` hashes."""
    fingerprints = np.zeros(max(bit_counts.shape[1] - size, 0), np.uint64)
    # Adding this bias sets a counter's high bit exactly when its count is a majority.
    bias = _LOWEST_BITS * np.uint64(127 - size // 2)
    for bit, plane in enumerate(bit_counts):
        counts = plane[size:] - plane[: len(fingerprints)]
        counts += bias
        counts &= _LOWEST_BITS << 7
        counts >>= 7 - bit
        fingerprints |= counts
    return fingerprints


class HammingIndex:
    """Finds every stored 64-bit fingerprint within ``radius`` bits of a query.

    The bits are split into four blocks whose radii sum to ``radius - 3``. Fingerprints that exceed
    the block radius in every block must differ in more than ``radius`` bits. Each block has a
    lookup table mapping its values to the fingerprints within that block's radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        all_values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block, values in enumerate(_split_into_blocks(fingerprints)):
            flip_masks = all_values[
                np.bitwise_count(all_values) < (radius - block) // _BLOCKS + 1
            ]
            neighbours = (values[:, None] ^ flip_masks).ravel()
            entries = np.argsort(neighbours, kind="stable") // max(len(flip_masks), 1)
            bucket_sizes = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            self._tables.append(
                (
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, stored indices) for pairs within the radius. Pairs may repeat."""
        for (offsets, entries), values in zip(
            self._tables, _split_into_blocks(queries)
        ):
            batch_size = (
                _CANDIDATES_PER_BATCH // (len(entries) // _BLOCK_VALUES + 1) + 1
            )
            for batch_start in range(0, len(queries), batch_size):
                buckets = values[batch_start : batch_start + batch_size].astype(np.intp)
                starts = offsets.take(buckets)
                bucket_sizes = offsets[1:].take(buckets) - starts
                hits = np.flatnonzero(bucket_sizes > 0)
                bucket_sizes = bucket_sizes.take(hits)
                query_indices = np.repeat(hits + batch_start, bucket_sizes)
                stored_indices = entries.take(
                    concat_ranges(starts.take(hits), bucket_sizes)
                )
                differences = queries.take(query_indices) ^ self._fingerprints.take(
                    stored_indices
                )
                within_radius = np.flatnonzero(
                    np.bitwise_count(differences) <= self._radius
                )
                yield query_indices[within_radius], stored_indices[within_radius]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, _BLOCKS).T
