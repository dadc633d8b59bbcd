"""Group documents whose SimHash fingerprints are within a small Hamming distance.

Fingerprints are deduplicated first, so exact copies add no further cost. Each distinct fingerprint
is assigned several bucket keys derived from the Golay code. A self-join on the key produces
candidate pairs, which are then filtered by distance. Skewed buckets, such as those from a large
cluster of near duplicates, skip the self-join: their members are connected through shared midpoints
in Hamming space, which keeps the work linear and produces the same groups.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.columns import ascii_lower, text_hash, words
from haulkpi.llm.golay import generate_bit_masks, fuzzy_keys
from haulkpi.operators.components import with_connected_component
from haulkpi.operators.relational import join_dimension
from haulkpi.scratch import materialize

MAX_DISTANCE = 4

# Maximum number of fingerprints per bucket key for pairwise comparison.
PAIRED_PER_KEY = 16

_LINKS_PER_TASK = 1_000_000
_FINGERPRINTS_PER_BATCH = 1024


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit ``simhash`` for each distinct ID and text.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, after
    ASCII lowercasing. A text with fewer than ``shingle_words`` words forms a single shingle, and a
    text with no words has fingerprint 0.
    """
    tokens, start = F.col("words"), F.col("start")
    last_start = F.greatest(F.size(tokens) - shingle_words, F.lit(0))
    starts = F.when(F.size(tokens) > 0, F.sequence(F.lit(0), last_start))
    shingle = F.concat_ws(
        " ", *(F.get(tokens, start + offset) for offset in range(shingle_words))
    )
    # Pack two bit counters into each sum, one in the upper 32 bits and one in the lower 32.
    bit_pairs = (F.shiftright("hash", bit).bitwiseAND(2**32 + 1) for bit in range(32))

    def append_majority_bits(acc: Column, votes: Column) -> Column:
        upper, lower = (
            (2 * count > F.col("shingles")).cast("bigint")
            for count in (F.shiftright(votes, 32), votes.bitwiseAND(2**32 - 1))
        )
        return F.shiftleft(acc, 1).bitwiseOR(F.shiftleft(upper, 32)).bitwiseOR(lower)

    fingerprint = F.aggregate(
        F.reverse("votes"), F.lit(0).cast("bigint"), append_majority_bits
    )
    return (
        docs.select("doc_id", text_hash(), words(ascii_lower("text")).alias("words"))
        .withColumn("start", F.explode_outer(starts))
        .withColumn("hash", F.xxhash64(shingle))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count(start).alias("shingles"),
            F.array(*map(F.sum, bit_pairs)).alias("votes"),
        )
        .withColumn("simhash", F.when(F.col("shingles") > 0, fingerprint).otherwise(0))
        .select("doc_id", "text_hash", "simhash")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_pairwise_size: int = PAIRED_PER_KEY,
) -> DataFrame:
    """Return the ``simhash`` output with each document's near-duplicate group.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the minimum ``doc_id`` in the connected component. ``is_first`` flags one
    row per group: the one with the lowest ID, with ties broken by the lowest text hash.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any
    other. Rows are deduplicated by ID and text. A null ``doc_id`` sorts last, so it becomes the
    ``component_id`` only if the group has no other ID. Empty input returns no rows. Other columns
    are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {MAX_DISTANCE}"
        )
    hashed = materialize(simhash(docs, shingle_words))
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    distinct = materialize(
        hashed.groupBy("simhash").agg(F.min(sort_key).alias("first"))
    )

    edges = find_near_duplicate_edges(
        distinct.select("simhash"), max_distance, max_pairwise_size
    )
    components = _with_connected_components(distinct, edges)
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    group_lookup = join_dimension(
        components.drop("first"), representatives, "component", "inner"
    )
    return join_dimension(hashed, group_lookup, "simhash", "inner").select(
        *hashed.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, with all input columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    first_keys = groups.filter("is_first").select(
        F.struct("doc_id", "text_hash").alias("identity")
    )
    return (
        docs.select(
            F.struct("doc_id", text_hash()).alias("identity"),
            F.struct("*").alias("row"),
        )
        .dropDuplicates(["identity"])
        .join(first_keys, "identity")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_pairwise_size: int = PAIRED_PER_KEY
) -> DataFrame:
    """Return edges (``simhash``, ``other``) between distinct fingerprints within ``max_distance``.

    Some matching pairs may be omitted, but the connected components are the same as with all pairs.
    """

    def add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["simhash"].to_numpy().view(np.uint64)
            for start in range(0, len(values), _FINGERPRINTS_PER_BATCH):
                columns = fuzzy_keys(
                    values[start : start + _FINGERPRINTS_PER_BATCH], max_distance
                )
                yield pa.record_batch(
                    [col.view(np.int64) for col in columns], ["key", "simhash"]
                )

    keyed = fingerprints.mapInArrow(add_bucket_keys, "key bigint, simhash bigint")
    bucket_sizes = (
        keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    )
    # Force a sort-merge join: Spark assumes one key per fingerprint and would broadcast all keys.
    collisions = materialize(
        join_dimension(keyed.hint("merge"), bucket_sizes, "key", "inner")
    )
    is_skewed = F.col("members") > max_pairwise_size

    unskewed = collisions.filter(~is_skewed).select("key", "simhash").hint("merge")
    pairs = (
        unskewed.join(unskewed.toDF("key", "other"), "key")
        .filter("simhash > other")
        .drop("key")
    )
    skewed = collisions.filter(is_skewed).select("simhash").distinct()
    distance = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other")))
    candidates = pairs.unionByName(_find_hub_edges(skewed, max_distance))
    return candidates.filter(distance.between(1, max_distance)).distinct()


def _find_hub_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair each fingerprint with the hub of every point within half of ``max_distance`` of it.

    The radius is rounded up, and a point's hub is its nearest fingerprint. Any two fingerprints
    within ``max_distance`` share such a point, and both are within ``max_distance`` of its hub.
    """
    bit_masks = F.lit(generate_bit_masks(64, (max_distance + 1) // 2).view(np.int64))
    points = fingerprints.select(
        "simhash", F.explode(bit_masks).alias("flip")
    ).withColumn("point", F.col("simhash").bitwiseXOR(F.col("flip")))
    nearest = F.min(F.struct(F.bit_count("flip"), "simhash"))["simhash"]
    hubs = points.groupBy("point").agg(
        nearest.alias("other"), F.count("*").alias("members")
    )
    # Force a sort-merge join: Spark ignores the explode fan-out and would broadcast all points.
    return (
        points.hint("merge")
        .join(hubs.filter("members > 1"), "point")
        .select("simhash", "other")
    )


def _with_connected_components(fingerprints: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying each fingerprint's connected component.

    Components are first computed within each partition. The global pass then runs on a much smaller
    graph that connects the local roots assigned to the same fingerprint in different partitions.
    """
    edges = materialize(edges)
    partitioned = edges.repartition(max(math.ceil(edges.count() / _LINKS_PER_TASK), 1))
    roots = materialize(
        partitioned.mapInArrow(_find_local_roots, "simhash bigint, leader bigint")
    )
    min_roots = roots.groupBy("simhash").agg(F.min("leader").alias("chosen"))
    labeled = fingerprints.join(min_roots, "simhash", "left")
    labeled = labeled.withColumn("chosen", F.coalesce("chosen", "simhash"))
    root_edges = roots.join(min_roots, "simhash").select("leader", "chosen")
    return materialize(
        with_connected_component(labeled, "chosen", root_edges).drop("chosen")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each fingerprint to the minimum of its partition-local component using union-find."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    parent, (src, dst) = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    yield pa.record_batch([nodes, nodes[parent]], ["simhash", "leader"])
