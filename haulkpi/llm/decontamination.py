"""Detect benchmark contamination in documents.

Item-sized windows slide over each document one word at a time. A Hamming index returns all items
whose SimHash is within a given radius of the window's. Each candidate is then verified using the
exact weighted Jaccard similarity between the item's and the passage's shingles, with shingles
weighted by frequency.

To keep the cost independent of the number of distinct item lengths, window sizes are rounded down
to buckets about 25% apart. Each item is indexed with enough windows of that size to cover it, and
is always verified at full length. An item shorter than a shingle is hashed as a single shingle and
matched exactly. Matching ignores case and punctuation.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from haulkpi.llm.batches import (
    Words,
    apply_text_udf,
    mix_bits,
    concat_ranges,
    hash_shingles,
)
from haulkpi.llm.columns import with_struct_fields
from haulkpi.llm.hamming_index import (
    MAX_WINDOW,
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)
from haulkpi.scratch import materialize

# Benchmark characters to broadcast per pass; larger benchmarks take multiple passes.
BLOCK_CHARS = 1_000_000

# Minimum length counted per item when sizing blocks, which bounds the number of indexed windows.
_MIN_ITEM_CHARS = 200

# Windows are fingerprinted in chunks that fit the CPU cache and looked up in batches of many
# chunks, so that each index table stays cached while in use.
_WINDOWS_PER_CHUNK = 2**13
_WINDOWS_PER_BATCH = 2**18

_MATCH_SCHEMA = (
    StructType()
    .add("item_id", LongType())
    .add("similarity", DoubleType())
    .add("first_word", LongType())
    .add("last_word", LongType())
)
_RESULT_SCHEMA = StructType().add("matches", ArrayType(_MATCH_SCHEMA))


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: a passage must be within ``radius`` bits and reach ``min_similarity``.

    The SimHash distance is about 10 bits at similarity 0.8, and 0 for exact copies.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 13

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"unusable settings: {self}")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``matches`` column of the ``benchmark`` items (``item_id``, ``text``) in each text.

    Each match has the ``similarity`` of the best passage (the earliest on ties) and that passage's
    zero-based ``first_word`` and ``last_word``. Matches are sorted by item.

    Returns one row per input row without a shuffle, so duplicates are preserved and empty input
    gives empty output. Texts are never truncated. A null or empty text has no matches. Items with
    no words never match, and items shorter than a shingle require an exact match. Duplicate items
    count once, and a null ``item_id`` is reported as null. An existing ``matches`` column is
    replaced; all other columns pass through.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    total_chars = F.sum(F.greatest(F.length("text"), F.lit(_MIN_ITEM_CHARS)))
    num_blocks = math.ceil((items.select(total_chars).first()[0] or 1) / block_chars)

    def search_block(block: int) -> Column:
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
        )
        return _build_search_column(block_items.distinct(), config)

    result = with_struct_fields(docs, search_block(0), _RESULT_SCHEMA)
    for block in range(1, num_blocks):
        merged = F.array_sort(F.concat("matches", search_block(block)["matches"]))
        result = with_struct_fields(
            materialize(result), F.struct(merged.alias("matches")), _RESULT_SCHEMA
        )
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_benchmark_items`` finds a match, preserving all input columns."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    with_matches = find_benchmark_items(wrapped, benchmark, config)
    return with_matches.where(F.size("matches") == 0).select("row.*")


def _build_search_column(items: DataFrame, config: MatchConfig) -> Column:
    item_rows = [tuple(item) for item in items.orderBy("item_id", "text").collect()]
    broadcast_items = items.sparkSession.sparkContext.broadcast(item_rows)
    matcher_cache: list[BenchmarkMatcher] = []

    def search(texts: pa.Array) -> pa.StructArray:
        if not matcher_cache:
            matcher_cache.append(BenchmarkMatcher(broadcast_items.value, config))
        matches = pa.array(
            matcher_cache[0].matches(texts), to_arrow_type(ArrayType(_MATCH_SCHEMA))
        )
        return pa.StructArray.from_arrays([matches], _RESULT_SCHEMA.names)

    return apply_text_udf(search, _RESULT_SCHEMA, "text")


def window_size(num_shingles: int) -> int:
    """Round a shingle count down to a window size bucket. Sizes are odd to avoid SimHash ties."""
    size = 1
    while (next_size := max(size + 2, (size * 5 // 4 - 1) | 1)) <= min(
        num_shingles, MAX_WINDOW
    ):
        size = next_size
    return size


class BenchmarkMatcher:
    """Matches texts against the indexed windows of benchmark items, given as (item_id, text)."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], config: MatchConfig
    ) -> None:
        self._matching = config
        self._item_ids = [item_id for item_id, _ in items]
        tokens, _ = Words.of(
            pa.array([text for _, text in items], pa.string())
        ).tokens()
        hashes_by_item = np.split(tokens.hashes(), tokens.bounds[1:-1])
        self._shingles = [
            hash_shingles(hashes, config.shingle_words) for hashes in hashes_by_item
        ]

        # Items shorter than a shingle, keyed by token count and then by hash.
        self._short_items: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for item_idx, hashes in enumerate(hashes_by_item):
            if 0 < len(hashes) < config.shingle_words:
                item_hash = hash_shingles(hashes, len(hashes)).item()
                self._short_items[len(hashes)].setdefault(item_hash, []).append(
                    item_idx
                )

        windows = defaultdict(list)
        for item_idx, shingles in enumerate(self._shingles):
            size = window_size(len(shingles))
            fingerprints = window_fingerprints(cumulative_bit_counts(shingles), size)
            last_offset = len(fingerprints) - 1
            offsets = (
                {*range(0, last_offset, size), last_offset} if last_offset >= 0 else ()
            )
            windows[size] += [
                (fingerprints[offset], item_idx, offset) for offset in offsets
            ]
        self._indexes = {
            size: (
                HammingIndex(np.array([entry[0] for entry in entries]), config.radius),
                np.array([entry[1:] for entry in entries]),
            )
            for size, entries in windows.items()
            if entries
        }
        # An item may extend past a document boundary by as many words as the threshold tolerates.
        max_window_size = max(self._indexes, default=0)
        self._margin = math.ceil(max_window_size * (1 - config.min_similarity))

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Return the verified matches for each text."""
        words = Words.of(texts)
        tokens, token_to_word = words.tokens()
        shingles, starts = self._shingles_with_margins(tokens)
        width = self._matching.shingle_words
        ends = starts + tokens.lengths - width + 1

        def build_match(
            text_idx: int, item_idx: int, similarity: float, span: np.ndarray
        ) -> dict:
            first_word, last_word = token_to_word[span] - words.bounds[text_idx]
            fields = (self._item_ids[item_idx], similarity, first_word, last_word)
            return dict(zip(_MATCH_SCHEMA.names, fields))

        best_matches = {
            (text_idx, item_idx): build_match(text_idx, item_idx, 1.0, span)
            for text_idx, item_idx, span in self._short_copies(tokens)
        }
        for text_idx, item_idx, start in sorted(
            set(self._candidates(shingles, starts, ends))
        ):
            item_shingles = self._shingles[item_idx]
            start, end = max(start, starts[text_idx]), min(
                start + len(item_shingles), ends[text_idx]
            )
            similarity = weighted_jaccard(
                item_shingles, shingles[start : max(start, end)]
            )
            is_better = similarity > best_matches.get((text_idx, item_idx), {}).get(
                "similarity", 0
            )
            if similarity >= self._matching.min_similarity and is_better:
                span = (
                    np.array([start, end + width - 2])
                    - starts[text_idx]
                    + tokens.bounds[text_idx]
                )
                best_matches[text_idx, item_idx] = build_match(
                    text_idx, item_idx, similarity, span
                )

        matches_by_text: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_idx, item_idx in sorted(best_matches):
            matches_by_text[text_idx].append(best_matches[text_idx, item_idx])
        return matches_by_text

    def _short_copies(self, tokens: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the first exact match of each short item in each text.

        Each match is (text index, item index, inclusive token span).
        """
        for width, items_by_hash in self._short_items.items():
            shingles = hash_shingles(tokens.hashes(), width)
            item_hashes = pa.array(list(items_by_hash), pa.uint64())
            positions = np.flatnonzero(
                pc.is_in(shingles, item_hashes).to_numpy(zero_copy_only=False)
            )
            positions = positions[
                tokens.text_of(positions) == tokens.text_of(positions + width - 1)
            ]
            hits = np.stack(
                [tokens.text_of(positions).astype(np.uint64), shingles[positions]],
                axis=1,
            )
            hits, first_indices = np.unique(hits, axis=0, return_index=True)
            for (text_idx, shingle), position in zip(
                hits.tolist(), positions[first_indices]
            ):
                for item_idx in items_by_hash[shingle]:
                    yield text_idx, item_idx, np.array([position, position + width - 1])

    def _shingles_with_margins(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Add fixed padding around each text; return the shingle hashes and text start offsets."""
        margin = self._margin
        num_texts = len(tokens.lengths)
        pad_starts = tokens.bounds + np.arange(num_texts + 1) * margin
        hashes = np.empty(pad_starts[-1] + margin, np.uint64)
        hashes[pad_starts[:, None] + np.arange(margin)] = mix_bits(
            np.arange(margin, dtype=np.uint64) + 1
        )
        starts = pad_starts[:-1] + margin
        hashes[concat_ranges(starts, tokens.lengths)] = tokens.hashes()
        return hash_shingles(hashes, self._matching.shingle_words), starts

    def _candidates(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied item start) for each window within the radius."""
        for batch_start in range(0, len(shingles), _WINDOWS_PER_BATCH):
            fingerprints = defaultdict(list)
            for start in range(
                batch_start,
                min(batch_start + _WINDOWS_PER_BATCH, len(shingles)),
                _WINDOWS_PER_CHUNK,
            ):
                bit_counts = cumulative_bit_counts(
                    shingles[start : start + _WINDOWS_PER_CHUNK + MAX_WINDOW]
                )
                for size in self._indexes:
                    fingerprints[size].append(
                        window_fingerprints(bit_counts, size)[:_WINDOWS_PER_CHUNK]
                    )
            for size, (index, windows) in self._indexes.items():
                for query_indices, stored_indices in index.search(
                    np.concatenate(fingerprints[size])
                ):
                    if not len(query_indices):
                        continue
                    positions, (item_indices, offsets) = (
                        query_indices + batch_start,
                        windows[stored_indices].T,
                    )
                    text_indices = (
                        np.searchsorted(starts, positions + self._margin, side="right")
                        - 1
                    )
                    in_bounds = positions + size <= ends[text_indices] + self._margin
                    candidates = np.stack(
                        [text_indices, item_indices, positions - offsets], axis=1
                    )
                    yield from map(tuple, candidates[in_bounds].tolist())


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the multiset Jaccard similarity: sum of minimum counts over sum of maximum counts."""
    intersection_size = (Counter(left.tolist()) & Counter(right.tolist())).total()
    return intersection_size / (len(left) + len(right) - intersection_size)
