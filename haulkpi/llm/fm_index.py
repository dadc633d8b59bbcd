"""An FM-index over the passages of one shard, with search vectorised across query texts.

See Ferragina and Manzini, "Indexing compressed text" (2005); Claude, Navarro and Ordóñez, "The
wavelet matrix" (2015); and Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal
exact matches on compressed full-text indexes" (2010).
"""

import numpy as np

from haulkpi.llm.batches import lengths_to_offsets


class WaveletTree:
    """A sequence of small integers stored as one packed bit vector per level, with rank counts.

    Each level's nodes are stored contiguously, zeros first, so traversal needs no pointers.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_set = (values >> bit & 1).astype(bool)
            padded = np.pad(is_set, (0, 32 - len(values) % 32))
            bits = np.packbits(padded, bitorder="little").view("<u4")
            ones_before = lengths_to_offsets(np.bitwise_count(bits)).astype(np.uint32)
            self._levels.append(
                (bit, bits, ones_before, len(values) - int(ones_before[-1]))
            )
            values = np.concatenate([values[~is_set], values[is_set]])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before its position) plus a per-value constant."""
        positions = positions.astype(np.uint32)
        for bit, bits, ones_before, num_zeros in self._levels:
            rank1 = _rank(bits, ones_before, positions)
            positions = np.where(
                values >> bit & 1, num_zeros + rank1, positions - rank1
            )
        return positions

    def smallest(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty interval, given as rows of starts and ends."""
        intervals, min_values = intervals.astype(np.uint32), np.zeros(
            intervals.shape[1], np.int32
        )
        for _, bits, ones_before, num_zeros in self._levels:
            rank1 = _rank(bits, ones_before, intervals)
            rank0 = intervals - rank1
            has_no_zero = rank0[0] == rank0[1]
            intervals = np.where(has_no_zero, num_zeros + rank1, rank0)
            min_values = 2 * min_values + has_no_zero
        return min_values


def _rank(
    bits: np.ndarray, ones_before: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_idx = (positions >> 5).astype(np.intp)
    low_mask = (np.uint32(1) << (positions & 31)) - 1
    return ones_before.take(word_idx) + np.bitwise_count(bits.take(word_idx) & low_mask)


class FMIndex:
    """The Burrows-Wheeler transform (BWT) of a set of passages, stored in a wavelet tree.

    Passage ``i`` is ``symbols[bounds[i]:bounds[i + 1]]`` and belongs to ``owners[i]``. Symbols and
    owners are small non-negative integers. The index stores only the BWT, the owner of each suffix
    and the longest common prefix (LCP) intervals, not the text or its suffix array.
    """

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, owners: np.ndarray
    ) -> None:
        text = np.insert(symbols.astype(np.int32) + 1, bounds[1:], 0)
        suffix_array, self._common = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(np.repeat(owners, np.diff(bounds) + 1)[suffix_array])
        self._previous_smaller = _previous_smaller(self._common)
        self._next_smaller = self._size - _previous_smaller(self._common[::-1])[::-1]

        first_rows = lengths_to_offsets(np.bincount(text))[:-1]
        alphabet = np.arange(len(first_rows))
        self._shift = first_rows - self._transform.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owner_limits: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Compute the length of the longest match starting at each position of each query text.

        Text ``i`` is ``symbols[starts[i]:ends[i]]``, and is matched against the passages whose
        owner is below ``owner_limits[i]``. Returns one row per text, padded with zeros. Lengths
        below ``min_length`` may be reported as 0.
        """
        statistics = np.zeros((len(starts), (ends - starts).max(initial=0)), np.int32)
        text_indices = np.flatnonzero(ends - starts >= min_length)
        pos = (ends - starts)[text_indices] - 1
        length = np.zeros(len(text_indices), np.int64)
        intervals = np.repeat([[0], [self._size]], len(text_indices), axis=1)
        while len(text_indices):
            # Extend each match to the left by backward search, or else shorten it on the right.
            extended = self._step_back(
                intervals, symbols[starts[text_indices] + pos] + 1
            )
            is_match = extended[0] < extended[1]
            is_match &= self._owners.smallest(extended) < owner_limits[text_indices]
            parent_intervals, parent_length = self._enclosing(intervals)
            should_advance = is_match | (length == 0)
            intervals = np.where(is_match, extended, parent_intervals)
            length = np.where(is_match, length + 1, parent_length)
            statistics[text_indices, pos] = length * is_match
            pos = pos - should_advance
            active = np.flatnonzero((pos >= 0) & (pos + 1 + length >= min_length))
            text_indices = text_indices[active]
            pos = pos[active]
            length = length[active]
            intervals = intervals.take(active, 1)
        return statistics

    def _step_back(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the suffix array intervals after prepending a symbol (a backward search step)."""
        in_alphabet = symbols < len(self._shift)
        symbols = symbols * in_alphabet
        return (
            self._transform.descend(symbols, intervals) + self._shift[symbols]
        ) * in_alphabet

    def _enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each interval and its common prefix length."""
        left_lcp, right_lcp = self._common.take(intervals)
        boundary = np.where(left_lcp > right_lcp, *intervals)
        length = np.maximum(left_lcp, right_lcp)
        return (
            np.stack([self._previous_smaller[boundary], self._next_smaller[boundary]]),
            length,
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array.

    Each 0 is treated as a unique sentinel that ends a passage. The LCP array starts and ends with 0.
    """
    size, is_sentinel = len(text), text == 0
    rank = np.where(
        is_sentinel, np.cumsum(is_sentinel), text + is_sentinel.sum()
    ).astype(np.int32)
    order, rank_history = np.argsort(rank), []
    while True:
        next_rank = rank.take(order + 2 ** len(rank_history), mode="clip")
        keys = rank[order].astype(np.int64) << 32 | next_rank
        rank_history.append(rank)
        permutation = np.argsort(keys, kind="stable")
        order = order[permutation]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(keys[permutation], prepend=-1) > 0)
        if rank[order[-1]] == size:
            break

    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(rank_history))):
        same_rank = rank[order[:-1] + lcp] == rank[order[1:] + lcp]
        lcp += same_rank.astype(np.int32) << level
    return order, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value by pointer jumping, or 0 if there is none."""
    nearest = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
