"""Executor-side text utilities: size-bounded Arrow batches and vectorised tokenisation."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Target amount of text that a task processes at once. A larger document is never split.
SLICE_BYTES = 8 * 2**20

# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    ``codes`` holds each word's index into ``vocabulary``. The words of text ``i`` are
    ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls._from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def _from_lists(cls, word_lists: pa.ListArray) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_positions = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        bounds = offsets - np.searchsorted(empty_positions, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_positions), bounds)

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.vocabulary_hashes()[self.codes]

    def tokens(self) -> tuple["Words", np.ndarray]:
        """Return lowercase alphanumeric tokens and the position of each token's source word."""
        casefolded = pc.utf8_lower(pc.utf8_upper(self.vocabulary))
        casefolded = pc.replace_substring(casefolded, "ß", "ss")
        parts = self._from_lists(
            pc.split_pattern_regex(casefolded, _TOKEN_SEPARATOR_PATTERN)
        )
        counts = parts.lengths[self.codes]
        codes = parts.codes[concat_ranges(parts.bounds[self.codes], counts)]
        token_to_word = np.repeat(np.arange(len(counts)), counts)
        return (
            Words(parts.vocabulary, codes, lengths_to_offsets(counts)[self.bounds]),
            token_to_word,
        )

    def joined(self, positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with single spaces into texts delimited by ``bounds``."""
        selected = self.vocabulary.take(self.codes[positions]).cast(pa.string())
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds.astype(np.int32), selected), " "
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, using the same splitting rules as ``Words.of``."""
    return np.diff(_find_word_spans(texts)[-1])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and the text boundaries as in ``Words.bounds``.

    This is several times faster than ``Words.hashes`` when no vocabulary is needed.
    """
    data, starts, sizes, bounds = _find_word_spans(texts)
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return (
            uint64_view[offsets] << 64 - 8 * np.minimum(remaining, 8)
        ) + remaining * _MIX_FIRST

    hashes = hash_chunk(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    consumed = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = mix_bits(
        hash_chunk(starts[word_idx] + consumed, sizes[word_idx] - consumed)
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return mix_bits(hashes), bounds


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete shingle of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:count].copy()
    for offset in range(1, width):
        combined *= _MIX_SECOND
        combined += word_hashes[offset : offset + count]
    return mix_bits(combined)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each ``text`` column holds at most about ``SLICE_BYTES``."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def apply_text_udf(
    func: Callable[..., pa.StructArray], schema: StructType, *columns: Column | str
) -> Column:
    """Apply ``func`` to the columns as an Arrow UDF that returns a struct.

    The first column must be the text. Each call receives Arrow arrays with at most about
    ``SLICE_BYTES`` of text.
    """

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        slices = [slice(*bounds) for bounds in _slice_bounds(arrays[0])]
        return pa.concat_arrays(
            [func(*(array[rows] for array in arrays)) for rows in slices]
        )

    return F.arrow_udf(apply_in_slices, schema)(*columns)


def _find_word_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pad each text with eight spaces; return the bytes, word starts, word sizes and bounds."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b" " * 8, b""
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return data, starts, ends - starts, np.searchsorted(starts, offsets)


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    )
    return pairwise([0, *split_points.tolist(), len(texts)])
