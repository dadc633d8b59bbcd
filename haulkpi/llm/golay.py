"""Fuzzy matching keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and its close neighbours gives a few codeword indices, and two close words always have one in
common: that of a word halfway between them. See Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing" (2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101

# Fingerprint bits remaining after two 23-bit words.
_SPARE_BITS = 64 - 2 * WORD_BITS


def generate_bit_masks(num_bits: int, max_set_bits: int) -> np.ndarray:
    """Generate all masks of width ``num_bits`` with at most ``max_set_bits`` bits set."""
    bit_sets = (
        bits
        for count in range(max_set_bits + 1)
        for bits in combinations(range(num_bits), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


def _build_syndrome_table() -> np.ndarray:
    errors = generate_bit_masks(WORD_BITS, 3).astype(np.uint32)
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the codeword nearest to the low 23 bits of each value."""
    words = (words & (2**WORD_BITS - 1)).astype(np.uint32)
    return ((words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS).astype(
        np.uint64
    )


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return blocking keys and the source fingerprint of each key.

    Fingerprints within ``max_distance`` bits share at least one key, because one of
    ``max_distance + 1`` disjoint segments must match exactly. For each choice of that segment, a
    key combines its bits with the codeword indices of two other 23-bit segments, which tolerate
    the bit errors. At distance 2 a fingerprint has about 29 keys of 42 bits.
    """
    num_segments = max_distance + 1
    stride = 64 // num_segments
    flip_masks = generate_bit_masks(2 * WORD_BITS, (max_distance + 1) // 2)
    source_fingerprints, keys = [], []
    for segment in range(num_segments):
        rotation = segment * stride
        rotated = fingerprints >> rotation | fingerprints << (-rotation % 64)
        exact_bits = (
            rotated & (2 ** min(stride, _SPARE_BITS) - 1) | segment << _SPARE_BITS
        )
        neighbours = (rotated >> _SPARE_BITS)[:, None] ^ flip_masks
        indices = np.sort(
            decode(neighbours >> WORD_BITS) << INDEX_BITS | decode(neighbours), axis=1
        )
        is_distinct = np.diff(indices.view(np.int64), axis=1, prepend=-1) > 0
        rows = np.nonzero(is_distinct)[0]
        source_fingerprints.append(fingerprints[rows])
        keys.append(exact_bits[rows] << 2 * INDEX_BITS | indices[is_distinct])
    return np.concatenate(keys), np.concatenate(source_fingerprints)
