from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulkpi.llm.decontamination import (
    BenchmarkMatcher,
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from haulkpi.llm.hamming_index import (
    HammingIndex,
    cumulative_bit_counts,
    window_fingerprints,
)
from tests.llm.corpus import apply_random_edits, prose
from tests.llm.frames import frame

BENCHMARK_ITEMS = [
    (n, prose(1000 + n, length))
    for n, length in enumerate([5, 14, 30, 61, 90, 150, 700])
]


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


def max_window_similarity(text, item):
    def make_shingles(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    item_shingles = Counter(make_shingles(item.split()))
    text_shingles = make_shingles(text.split())
    if not item_shingles.keys() & text_shingles:
        return 0
    size = item_shingles.total()
    windows = (
        Counter(text_shingles[max(i, 0) : i + size])
        for i in range(1 - size, len(text_shingles))
    )
    return max(
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )


@pytest.mark.parametrize("size", [1, 8, 37, 255])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.append(random_hashes(size, 900), np.full(300, 2**64 - 2, np.uint64))
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majority_bits = [
        bits[i : i + size].sum(axis=0) * 2 > size for i in range(1201 - size)
    ]
    expected = [
        sum(int(is_set) << bit for bit, is_set in enumerate(row))
        for row in majority_bits
    ]
    assert window_fingerprints(cumulative_bit_counts(hashes), size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 7, 13])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = random_hashes(1, 50)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 17]) for n in range(3000)
    ]
    queries = rng.choice(indexed, 3000) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for batch in HammingIndex(indexed, radius).search(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


def test_edited_and_truncated_items_against_brute_force():
    texts = []
    for seed in range(120):
        item = BENCHMARK_ITEMS[2 + seed % 4][1]
        texts.append(
            f"{prose(seed, seed % 40)} {apply_random_edits(item, seed, seed % 3)} {prose(-seed, 9)}"
        )
        texts.append(" ".join(item.split()[seed % 7 : -1 - seed % 5]))
    matches = BenchmarkMatcher(BENCHMARK_ITEMS, MatchConfig()).matches(pa.array(texts))
    actual = {
        (i, hit["item_id"]): hit["similarity"]
        for i, hits in enumerate(matches)
        for hit in hits
    }
    max_similarity = {
        (i, item_id): max_window_similarity(text, item)
        for i, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS
    }
    expected = {
        pair for pair, similarity in max_similarity.items() if similarity >= 0.8
    }
    assert all(
        0.8 <= similarity <= max_similarity[pair] for pair, similarity in actual.items()
    )
    assert all(actual[pair] == 1 for pair in expected if max_similarity[pair] == 1)
    assert len(actual) >= 0.95 * len(expected) > 150


@pytest.mark.parametrize("block_chars", [10**6, 4000])
def test_locates_matches_ignoring_case_and_punctuation(spark, block_chars):
    texts = [f"{prose(n, 20)} {item} {prose(-n, 5)}" for n, item in BENCHMARK_ITEMS]
    texts += [
        prose(7, 60_000) + "\n" + "!! ".join(BENCHMARK_ITEMS[1][1].upper().split()),
        prose(8, 300),
    ]
    texts += [
        f"{BENCHMARK_ITEMS[3][1]} | {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[2][1]}"
    ]
    docs_df = frame(spark, list(enumerate(texts)), "doc_id bigint, text string")
    benchmark_df = frame(spark, BENCHMARK_ITEMS, "item_id bigint, text string")
    rows = find_benchmark_items(
        docs_df, benchmark_df, block_chars=block_chars
    ).collect()
    assert [list(map(tuple, row.matches)) for row in sorted(rows)] == [
        *([(n, 1.0, 20, 19 + len(item.split()))] for n, item in BENCHMARK_ITEMS),
        [(1, 1.0, 60_000, 60_013)],
        [],
        [(2, 1.0, 62, 91), (3, 1.0, 0, 60)],
    ]


def test_item_does_not_match_across_document_boundaries():
    words = BENCHMARK_ITEMS[2][1].split()
    halves = pa.array([" ".join(words[:15]), " ".join(words[15:])])
    assert BenchmarkMatcher(BENCHMARK_ITEMS, MatchConfig()).matches(halves) == [[], []]


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_finds_exact_matches_for_items_shorter_than_a_shingle(length):
    words = ["seven", "times", "eight", "is"][:length]
    item = " ".join(words)
    truncated = " ".join(words[:-1])
    texts = [
        item,
        f"{BENCHMARK_ITEMS[1][1]} {', '.join(words).upper()}? {item}",
        truncated,
        words[-1],
        None,
    ]
    matcher = BenchmarkMatcher(
        [BENCHMARK_ITEMS[1], (7, item), (8, f"{item}!"), (9, "?")], MatchConfig()
    )
    actual = [
        [tuple(hit.values()) for hit in hits]
        for hits in matcher.matches(pa.array(texts))
    ]
    standalone, embedded = (
        [(n, 1.0, start, start + length - 1) for n in (7, 8)] for start in (0, 14)
    )
    assert actual == [
        standalone,
        [(1, 1.0, 0, 13), *embedded],
        [],
        standalone if length == 1 else [],
        [],
    ]
    assert matcher.matches(pa.array([""])) == [[]]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    item = BENCHMARK_ITEMS[1][1]
    rows = [
        (None, item, 1),
        (1, None, 2),
        (2, "", None),
        (3, item, 4),
        (3, item, 4),
        (4, "a b", 5),
    ]
    docs_df = frame(spark, rows, "doc_id bigint, text string, matches int")
    items = [(None, item), (None, item), (1, None), (2, ""), (3, "a b")]
    benchmark_df = frame(spark, items, "item_id bigint, text string")
    actual = (
        find_benchmark_items(docs_df, benchmark_df).select("matches.item_id").collect()
    )
    assert [row.item_id for row in actual] == [[None], [], [], [None], [None], [3]]
    assert (
        list(map(tuple, drop_contaminated(docs_df, benchmark_df).collect()))
        == rows[1:3]
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []
