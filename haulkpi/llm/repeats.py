"""Remove passages that also occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so data is partitioned by content.
Each window of words has an anchor: the minimum hash of its short shingles. Identical windows have
the same anchor, and adjacent windows usually do too. Documents are split into passages (runs of
consecutive windows with the same anchor), which are sharded by anchor. Each shard indexes its
passages and then queries the index with each of them. Words are removed wherever the matching
statistics against earlier documents reach the window length.

Only hashes are shuffled until it is known which passages share an anchor with another document,
and a passage that occurs in many documents is shuffled only once. Skewed anchors with many distinct
passages, as in boilerplate, are salted across several shards. Their windows that match no earlier
document in the same shard then go through a second pass, in which each window is its own anchor.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from haulkpi.llm.batches import (
    Words,
    apply_text_udf,
    split_batches,
    interval_mask,
    lengths_to_offsets,
    concat_ranges,
    hash_shingles,
)
from haulkpi.llm.columns import (
    columns_not_in_schema,
    join_on_doc_id,
    get_shuffle_partitions,
    text_hash,
)
from haulkpi.llm.fm_index import FMIndex
from haulkpi.llm.parcels import (
    PARCEL_SCHEMA,
    pack_by_shard,
    shuffle_by_shard,
    unpack_by_shard,
)
from haulkpi.operators.relational import join_dimension
from haulkpi.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_PASSAGE_KEY = ["anchor", "digest"]

_OCCURRENCE_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint, anchor bigint, digest bigint"
_SPAN_SCHEMA = StructType().add("start", LongType()).add("end", LongType())
_RESULT_SCHEMA = (
    StructType()
    .add("text", StringType())
    .add("n_words", LongType())
    .add("n_removed", LongType())
    .add("removed", ArrayType(_SPAN_SCHEMA))
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which affect performance but never the result.

    ``anchor_words`` is the shingle size for anchors. Anchors with more than ``anchor_passages``
    distinct passages are salted. ``shard_words`` is the target number of words per shard.
    """

    anchor_words: int = 8
    anchor_passages: int = 256
    shard_words: int = 500_000


def remove_duplicate_passages(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input, not the deduplicated text. ``text`` is replaced
    by the remaining words joined by single spaces. ``n_words`` and ``n_removed`` are word counts,
    and ``removed`` lists the removed spans as zero-based word offsets ``[start, end)``.

    Returns one row per input row, so empty input returns no rows. Texts are never truncated; a null
    text has no words and becomes an empty string. Repeats within a text or between rows with the
    same ``doc_id``, identical or not, are not removed. Rows with a null ``doc_id`` are excluded
    from matching. Other columns pass through unless their names collide with the added columns.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spans = find_duplicate_spans(docs, window, sharding)
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    passthrough = F.struct(*columns_not_in_schema(docs, _RESULT_SCHEMA)).alias("others")
    return (
        join_dimension(
            docs.select("doc_id", text_hash(), "text", passthrough),
            spans_by_doc,
            _DOCUMENT_KEY,
        )
        .select(
            "others",
            apply_text_udf(_remove_spans, _RESULT_SCHEMA, "text", "spans").alias("cut"),
        )
        .select("others.*", "cut.*")
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return the word spans to remove as rows of ``doc_id``, ``text_hash``, ``start`` and ``end``."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_hash(), "text").dropna()
    anchor_words = min(sharding.anchor_words, window)
    occurrences = _filter_shared_anchors(
        _split_into_passages(texts, window, anchor_words)
    )
    passages = _deduplicate_passages(occurrences)
    (total_words,) = passages.select(F.sum(F.col("end") - F.col("start"))).first()
    num_shards = max(
        get_shuffle_partitions(docs),
        math.ceil((total_words or 0) / sharding.shard_words),
    )

    num_salts = F.ceil(F.count("*") / sharding.anchor_passages).alias("salts")
    skewed_anchors = passages.groupBy("anchor").agg(num_salts).filter("salts > 1")
    matches = materialize(
        _find_passage_overlaps(
            texts,
            join_dimension(passages, skewed_anchors, "anchor"),
            window,
            num_shards,
        )
    )
    spans = _spans(occurrences, matches)
    unresolved = matches.filter(F.isnotnull("text"))
    if unresolved.isEmpty():
        return spans

    # Second pass: treat each unresolved passage as a document with its first occurrence's doc_id.
    passage_docs = unresolved.withColumnsRenamed(
        {"first_doc_id": "doc_id", "digest": "text_hash"}
    )
    windows = materialize(
        _find_cross_shard_duplicates(passage_docs, window, num_shards)
    )
    unsalted = _deduplicate_passages(windows).withColumn(
        "salts", F.lit(None).cast("bigint")
    )
    window_matches = _find_passage_overlaps(
        passage_docs.select(*_DOCUMENT_KEY, "text"), unsalted, window, num_shards
    )
    passage_spans = _spans(windows, window_matches).select(
        *_DOCUMENT_KEY, F.struct(*_SPAN_SCHEMA.names).alias("span")
    )
    occurrence_spans = occurrences.join(
        passage_spans.withColumnRenamed("text_hash", "digest"), ["doc_id", "digest"]
    )
    return spans.unionByName(_to_document_spans(occurrence_spans, F.col("span")))


def _spans(occurrences: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the document span to remove for each passage occurrence, if any."""
    overlaps = matches.select(*_PASSAGE_KEY, "first_doc_id", "in_first", "in_later")
    span = F.when(F.col("doc_id") == F.col("first_doc_id"), F.col("in_first"))
    return _to_document_spans(
        join_dimension(occurrences, overlaps, _PASSAGE_KEY, "inner"),
        span.otherwise(F.col("in_later")),
    )


def _to_document_spans(occurrences: DataFrame, span: Column) -> DataFrame:
    """Convert passage-relative spans to document offsets, dropping empty spans."""
    bounds = ((F.col("start") + span[name]).alias(name) for name in _SPAN_SCHEMA.names)
    return occurrences.select(*_DOCUMENT_KEY, *bounds).filter(
        F.col("start") < F.col("end")
    )


def _split_into_passages(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Split texts into passages and return each one's position, anchor and content digest."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            hashes = words.hashes()
            has_window = words.lengths >= window
            shingles = hash_shingles(hashes, anchor_words)
            anchors = _sliding_minima(shingles, window - anchor_words + 1)
            text_starts = words.bounds[:-1][has_window]
            ends = words.bounds[1:][has_window]
            is_window = interval_mask(text_starts, ends - window + 1, len(anchors))
            starts, last_starts = _find_anchor_runs(anchors, is_window, longest=window)
            ends, rows = last_starts + window, words.text_of(starts)
            yield pa.RecordBatch.from_pydict(
                {name: batch[name].take(rows) for name in _DOCUMENT_KEY}
                | {
                    "start": starts - words.bounds[rows],
                    "end": ends - words.bounds[rows],
                }
                | {"anchor": anchors[starts].view(np.int64)}
                | {"digest": _hash_passages(hashes, starts, ends)}
            )

    return texts.mapInArrow(split_texts, _OCCURRENCE_SCHEMA)


def _find_cross_shard_duplicates(
    passage_docs: DataFrame, window: int, num_shards: int
) -> DataFrame:
    """Return the occurrences of ``unmatched`` windows whose hash appears more than once.

    Within a shard, a window is only unmatched in the earliest document containing it, so hashes are
    not skewed. Nearly all are unique, so they are shuffled as packed arrays rather than as rows.
    """

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            offsets = batch["unmatched"].flatten().to_numpy()
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["unmatched"])
            )
            hashes = words.hashes()
            starts = words.bounds[rows] + offsets
            anchors = hash_shingles(hashes, window)[starts].view(np.int64)
            doc_keys = (batch[name].to_numpy()[rows] for name in _DOCUMENT_KEY)
            columns = [
                anchors,
                _hash_passages(hashes, starts, starts + window),
                *doc_keys,
                offsets,
            ]
            yield pack_by_shard(0, anchors % num_shards, columns)

    def select_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, _, parcels in unpack_by_shard(batches):
            anchors, digests, doc_ids, text_hashes, starts = map(
                np.concatenate, zip(*parcels)
            )
            _, inverse, counts = np.unique(
                anchors, return_inverse=True, return_counts=True
            )
            columns = [doc_ids, text_hashes, starts, starts + window, anchors, digests]
            occurrences = pa.record_batch(
                columns, [*_DOCUMENT_KEY, *_SPAN_SCHEMA.names, *_PASSAGE_KEY]
            )
            yield occurrences.filter(counts[inverse] > 1)

    packed = passage_docs.select(*_DOCUMENT_KEY, "text", "unmatched").mapInArrow(
        pack_windows, PARCEL_SCHEMA
    )
    return shuffle_by_shard(packed, num_shards).mapInArrow(
        select_duplicates, _OCCURRENCE_SCHEMA
    )


def _hash_passages(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    digests = (
        xxhash.xxh3_64_intdigest(hashes[start:end]) for start, end in zip(starts, ends)
    )
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(
    anchors: np.ndarray, is_window: np.ndarray, longest: int
) -> tuple[np.ndarray, ...]:
    """Return the first and last index of each run of same-anchor windows, split at ``longest``."""
    continues_run = is_window[:-1] & is_window[1:] & (anchors[:-1] == anchors[1:])
    run_starts = np.flatnonzero(is_window & ~np.append(False, continues_run))
    run_ends = np.flatnonzero(is_window & ~np.append(continues_run, False))
    num_chunks = (run_ends - run_starts) // longest + 1
    run_starts = (
        np.repeat(run_starts, num_chunks)
        + concat_ranges(np.zeros_like(num_chunks), num_chunks) * longest
    )
    return run_starts, np.minimum(
        run_starts + longest - 1, np.repeat(run_ends, num_chunks)
    )


def _word_positions(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the starts and ends of each text's spans as offsets into the flattened word array."""
    text_starts = np.repeat(words.bounds[:-1], pc.list_value_length(spans).fill_null(0))
    return tuple(
        text_starts + spans.flatten().field(name).to_numpy()
        for name in _SPAN_SCHEMA.names
    )


def _filter_shared_anchors(occurrences: DataFrame) -> DataFrame:
    """Keep occurrences whose anchor appears in multiple documents; only these can have duplicates."""
    occurrences = materialize(occurrences)
    anchor_flags = occurrences.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_anchors = anchor_flags.filter("is_shared").select("anchor")
    return materialize(
        join_dimension(occurrences, shared_anchors, "anchor", "left_semi")
    )


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each passage and whether it recurs in a later document."""
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEY, *_SPAN_SCHEMA.names)).alias(
        "first"
    )
    recurs = (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    passages = occurrences.groupBy(*_PASSAGE_KEY).agg(first_occurrence, recurs)
    return materialize(passages.select(*_PASSAGE_KEY, "first.*", "recurs"))


def _join_texts_with_occurrences(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Join each distinct text to an array of its occurrences, dropping texts that have none."""
    occurrence = F.struct(
        *(name for name in occurrences.columns if name not in _DOCUMENT_KEY)
    )
    occurrences_by_doc = occurrences.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(occurrence).alias("places")
    )
    matched_texts = join_on_doc_id(
        texts, occurrences.select("doc_id").distinct(), "left_semi"
    )
    return matched_texts.dropDuplicates(_DOCUMENT_KEY).join(
        occurrences_by_doc, _DOCUMENT_KEY
    )


def _find_passage_overlaps(
    texts: DataFrame, passages: DataFrame, window: int, num_shards: int
) -> DataFrame:
    """For each passage, find the spans to remove from its first document and from later ones.

    If the anchor is salted, an earlier match may be in another shard. In that case, a passage with
    unmatched windows is returned with its ``text`` and their offsets in ``unmatched``.
    """
    key_schema = "anchor bigint, digest bigint, first_doc_id bigint"
    span_type = _SPAN_SCHEMA.simpleString()
    match_schema = f"in_first {span_type}, in_later {span_type}, unmatched array<bigint>, text string"
    shard_id = F.pmod(
        F.xxhash64("anchor", F.pmod("digest", "salts")), F.lit(num_shards)
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    return (
        _join_texts_with_occurrences(texts, passages)
        .mapInArrow(
            _extract_passage_words,
            f"{key_schema}, recurs boolean, salts bigint, text string",
        )
        .withColumn("shard", shard_id.cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(search, f"{key_schema}, {match_schema}")
    )


def _extract_passage_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, occurrences = Words.of(batch["text"]), batch["places"].flatten()
        starts, ends = _word_positions(words, batch["places"])
        yield pa.RecordBatch.from_pydict(
            {name: occurrences.field(name) for name in _PASSAGE_KEY}
            | {"first_doc_id": batch["doc_id"].take(words.text_of(starts))}
            | {name: occurrences.field(name) for name in ("recurs", "salts")}
            | {
                "text": words.joined(
                    concat_ranges(starts, ends - starts),
                    lengths_to_offsets(ends - starts),
                )
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index the shard's passages, then query each for its first document and for any later ones."""
    words = Words.of(shard["text"].combine_chunks())
    _, doc_ranks = np.unique(shard["first_doc_id"].to_numpy(), return_inverse=True)
    index = FMIndex(words.codes, words.bounds, doc_ranks)

    recurring_rows = np.flatnonzero(shard["recurs"].to_numpy())
    query_rows = np.concatenate([np.arange(len(shard)), recurring_rows])
    is_later = (np.arange(len(query_rows)) >= len(shard)).astype(np.int64)
    starts = words.bounds[query_rows]
    ends = words.bounds[query_rows + 1]
    rank_limits = doc_ranks[query_rows] + is_later
    match_lengths = index.matching_statistics(
        words.codes, starts, ends, rank_limits, window
    )

    # All windows in a passage overlap, so its full-window matches merge into a single span.
    is_match = match_lengths >= window
    spans = np.zeros((2, 2, len(shard)), np.int64)
    spans[is_later, 0, query_rows] = is_match.argmax(axis=1)
    spans[is_later, 1, query_rows] = (
        (match_lengths + np.arange(match_lengths.shape[1])) * is_match
    ).max(axis=1)
    result = shard.select([*_PASSAGE_KEY, "first_doc_id"])
    for name, bounds in zip(("in_first", "in_later"), spans):
        result = result.append_column(
            name, pa.StructArray.from_arrays(list(bounds), _SPAN_SCHEMA.names)
        )

    num_salted_windows = (words.lengths - window + 1) * shard[
        "salts"
    ].is_valid().to_numpy()
    is_unmatched = ~is_match[: len(shard)] & (
        np.arange(match_lengths.shape[1]) < num_salted_windows[:, None]
    )
    list_offsets = lengths_to_offsets(is_unmatched.sum(axis=1)).astype(np.int32)
    unmatched = pa.ListArray.from_arrays(list_offsets, np.nonzero(is_unmatched)[1])
    text = pc.if_else(is_unmatched.any(axis=1), shard["text"], None)
    return result.append_column("unmatched", unmatched).append_column("text", text)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    is_removed = interval_mask(*_word_positions(words, spans), len(words.codes))
    kept_indices = np.flatnonzero(~is_removed)
    kept_bounds = np.searchsorted(kept_indices, words.bounds)

    rows = np.repeat(np.arange(len(texts), dtype=np.int32), words.lengths)
    run_starts, run_ends = _find_anchor_runs(rows, is_removed, longest=len(rows) + 1)
    text_starts = words.bounds[rows[run_starts]]
    runs = pa.StructArray.from_arrays(
        [run_starts - text_starts, run_ends + 1 - text_starts], _SPAN_SCHEMA.names
    )
    removed = pa.ListArray.from_arrays(
        np.searchsorted(run_starts, words.bounds).astype(np.int32), runs
    )

    counts = [words.lengths, words.lengths - np.diff(kept_bounds)]
    fields = [words.joined(kept_indices, kept_bounds), *counts, removed]
    return pa.StructArray.from_arrays(fields, _RESULT_SCHEMA.names)
