from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from haulkpi.llm import near_duplicates
from haulkpi.llm.golay import generate_bit_masks, decode, fuzzy_keys
from haulkpi.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import documents, apply_random_edits, prose, split
from tests.llm.frames import frame
from tests.measuring import track_broadcast_rows

TEXTS = [
    apply_random_edits(prose(seed % 3, 300), seed, seed % 4) for seed in range(150)
]
TEXTS += [
    None,
    "",
    " \n",
    "One",
    "oNE",
    "É b",
    "é b",
    "a b c",
    "a\tb  c",
    prose(9, 30_000),
]


def plain_simhash(text):
    words = [word.encode().lower() for word in split(text)]
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@pytest.fixture(scope="module")
def fingerprints():
    return list(map(plain_simhash, TEXTS))


def reference_components(fingerprints, max_distance):
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(labels)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance:
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def test_golay_code_is_perfect():
    assert set(
        np.bincount(decode(np.arange(2**23, dtype=np.uint32)).astype(int))
    ) == {2048}
    assert not decode(generate_bit_masks(23, 3)).any()


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    flip_masks = generate_bit_masks(64, distance)
    for centre in rng.integers(0, 2**64, 4, dtype=np.uint64):
        neighbours = centre ^ (
            flip_masks if distance <= 2 else rng.choice(flip_masks, 150)
        )
        keys, key_fingerprints = fuzzy_keys(neighbours, distance)
        is_shared = np.isin(keys, fuzzy_keys(np.array([centre]), distance)[0])
        assert set(key_fingerprints[is_shared]) == set(neighbours)


@pytest.mark.parametrize(
    "distance, paired, links", [(2, 1000, 10**6), (2, 1, 60), (1, 3, 10**6)]
)
def test_groups_match_brute_force(
    spark, monkeypatch, fingerprints, distance, paired, links
):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", links)
    rows = sorted(
        find_near_duplicate_groups(
            documents(spark, TEXTS), 3, distance, paired
        ).collect()
    )
    expected = reference_components(fingerprints, distance)
    members = defaultdict(set)
    for label, fingerprint in zip(expected, fingerprints):
        members[label].add(fingerprint)
    assert max(map(len, members.values())) > 3
    assert [row.simhash % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == expected
    assert all(row.is_first == (row.doc_id == row.component_id) for row in rows)


def test_large_cluster_broadcast_size_is_bounded_by_fingerprint_count(
    spark, monkeypatch
):
    broadcast_rows = track_broadcast_rows(monkeypatch, near_duplicates)
    cluster = [
        (0x1234_5678_9ABC_DEF0 ^ mask,) for mask in generate_bit_masks(30, 2).tolist()
    ]
    edges_df = near_duplicates.materialize(
        find_near_duplicate_edges(frame(spark, cluster, "simhash bigint"), 2, 1)
    )
    assert {(vertex,) for edge in edges_df.collect() for vertex in edge} == set(cluster)
    assert max(broadcast_rows, default=0) <= len(cluster)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (5, "A B C"), (None, "alone")]
    rows += [(2, None), (3, ""), (5, "something else")]
    docs_df = frame(spark, rows, "doc_id bigint, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["simhash", "identity", "row"], F.lit("x"))
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert len(deduplicated_rows) == 4 and all(
        row[2:] == ("x", "x", "x") for row in deduplicated_rows
    )
    assert {
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_rows
    } == {
        (5, "a b c"),
        (None, "alone"),
        (2, None),
        (5, "something else"),
    }
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
