"""A word trigram model with interpolated modified Kneser-Ney smoothing, backed by DataFrames.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998),
and for sharding, Brants et al., "Large language models in machine translation" (2007).

A word's log-probability is that of an unseen word, plus a backoff term for each of its observed
contexts, plus a gain for each observed n-gram that ends in it. The counts needed to score a trigram
all share its middle word, so one shuffle on that word co-locates counts and texts. Nearly all
trigrams are unique, so a trigram table would be larger than the corpus. They are instead recounted
during scoring and shuffled as arrays. This runs in waves, each a pass over the texts that handles
one hash bucket of middle words.

N-grams are identified by 64-bit hashes. Regardless of vocabulary size, the driver only collects a
few totals and the hot keys (words that need more than one shard).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.llm.batches import (
    split_batches,
    hash_words,
    lengths_to_offsets,
    count_words,
)
from haulkpi.operators.relational import union_all
from haulkpi.scratch import materialize
from haulkpi.session import session_defaults

# Marks the start and end of each text. It is the hash of a space, which is never a word.
_BOUNDARY_HASH = xxhash.xxh3_64_intdigest(b" ") >> 1

# Discounts for counts 0, 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Weights are fixed-point integers so that their sums do not depend on row order.
_UNITS_PER_NAT = 1e6

_EVENTS_PER_SHARD = 2**21

# Each wave rescans the texts and frees its shuffle files before the next one starts.
_MOST_FITTING_WAVES, _MOST_SCORING_WAVES = 3, 10

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Record kinds, in the order a shard receives them during scoring.
_WORDS, _PAIRS, _TRIPLES, _EVENTS = range(4)
_COLUMNS = {
    _WORDS: ["second", "count"],
    _PAIRS: ["second", "third", "count", "third_count"],
    _TRIPLES: ["first", "second", "third", "count"],
    _EVENTS: ["first", "second", "third", "doc_id"],
}

_Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class _SmoothingParams:
    """The ``discounts`` by n-gram order and count, and the ``total`` unigram count.

    ``share`` is the discounted unigram mass redistributed to each word, seen or unseen.
    """

    discounts: np.ndarray
    share: float
    total: int

    def taken(self, kind: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[kind][np.minimum(counts, 3)]


@dataclass(frozen=True)
class _Wave:
    """One scoring pass, over the trigrams whose middle word hash modulo ``waves`` is ``number``.

    Trigrams are partitioned into ``shards``. To limit skew, those with a hot middle word are salted
    by their first word, across the number of shards given in ``spans``.
    """

    number: int
    waves: int
    shards: int
    spans: pd.Series

    def salted(self, trigrams: _Arrays) -> np.ndarray:
        salt = trigrams["first"] % _lookup(self.spans, trigrams["second"], 1)
        return (trigrams["second"] // self.waves + salt) % self.shards

    def triples(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            trigrams = _count_trigrams(
                _extract_trigrams(batch["text"], "second", self.number, self.waves)[0]
            )
            yield _group_by_shard(self.salted(trigrams), trigrams)

    def events(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            trigrams, row_indices = _extract_trigrams(
                batch["text"], "second", self.number, self.waves
            )
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            yield _group_by_shard(self.salted(trigrams), trigrams | {"doc_id": doc_ids})

    def for_every_salt(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salt_counts = _lookup(self.spans, batch["second"].to_numpy(), 1)
            indices = np.repeat(np.arange(len(salt_counts)), salt_counts)
            replicas = _to_numpy_arrays(batch.take(indices))
            salt = np.arange(len(indices)) % salt_counts[indices]
            yield _group_by_shard(
                (replicas["second"] // self.waves + salt) % self.shards, replicas
            )


@dataclass(frozen=True)
class TrigramModel:
    """A fitted model: the materialized training ``texts``, their event count and n-gram tables.

    ``words`` holds the unigrams and ``pairs`` the bigrams. Their ``count`` column is the
    continuation count, i.e. the number of distinct preceding words.
    """

    texts: DataFrame
    events: int
    words: DataFrame
    pairs: DataFrame
    smoothing: _SmoothingParams

    @property
    def unseen(self) -> float:
        """The log-probability of an unseen word in an unseen context."""
        return math.log(self.smoothing.share / self.smoothing.total)

    def log_likelihoods(self, docs: DataFrame, waves: int | None = None) -> DataFrame:
        """Return the ``log_likelihood`` and ``events`` (word count plus one) for each ``doc_id``.

        The extra event is the end-of-text marker. Rows with the same id are summed, and rows with a
        null id are dropped. More ``waves`` take longer but use less disk, with the same result.
        """
        texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(
            subset="doc_id"
        )
        event_counts = _stored(
            texts.mapInArrow(_count_events, "doc_id bigint, events bigint")
        )
        num_events = self.events + _total(event_counts)
        waves = waves or _wave_count(num_events, _MOST_SCORING_WAVES)
        shards = _shard_count(texts, num_events / waves)
        salt_counts = self._spans(num_events, waves, shards)
        partial_sums = [
            _stored(
                self._summed_weights(texts, _Wave(wave_id, waves, shards, salt_counts))
            )
            for wave_id in range(waves)
        ]
        terms = union_all([event_counts, *partial_sums]).fillna(0)
        log_likelihood = (
            F.sum("events") * self.unseen + F.sum("weight") / _UNITS_PER_NAT
        )
        return terms.groupBy("doc_id").agg(
            F.sum("events").alias("events"), log_likelihood.alias("log_likelihood")
        )

    def _spans(self, num_events: int, waves: int, shards: int) -> pd.Series:
        """Return the number of salts for each hot key. There are fewer hot keys than shards.

        A word's bigrams are replicated for every salt, so the count is capped to keep the replicas
        from outnumbering the word's occurrences.
        """
        frequency = F.col("uses") / max(self.events, 1)
        capped_span = F.least(
            frequency * waves * shards,
            frequency * num_events / F.col("count"),
            F.lit(shards),
        )
        salt_counts = self.words.select(
            "second", F.ceil(capped_span).alias("span")
        ).where("span > 1")
        hot_keys = _to_numpy_arrays(salt_counts.toArrow())
        return pd.Series(hot_keys["span"], hot_keys["second"])

    def _summed_weights(self, texts: DataFrame, wave: _Wave) -> DataFrame:
        """Sum one wave's weights by ``doc_id``.

        Each task holds one shard's counts in memory and streams the events to be scored.
        """
        smoothing = self.smoothing
        in_wave = F.pmod("second", F.lit(wave.waves)) == wave.number

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, slices in groupby(_iter_shard_slices(batches), itemgetter(0)):
                counts = {kind: [] for kind in (_WORDS, _PAIRS, _TRIPLES)}
                weights = None
                for _, kind, batch in slices:
                    if kind == _EVENTS:
                        weights = weights or _ShardWeights(smoothing, counts)
                        yield from weights.summed(
                            _flatten_batches(kind, [batch])
                        ).to_batches()
                    else:
                        counts[kind].append(batch)

        sources = {
            _WORDS: (
                self.words.where(in_wave).select(_COLUMNS[_WORDS]),
                wave.for_every_salt,
            ),
            _PAIRS: (
                self.pairs.where(in_wave).select(_COLUMNS[_PAIRS]),
                wave.for_every_salt,
            ),
            _TRIPLES: (self.texts, wave.triples),
            _EVENTS: (texts, wave.events),
        }
        sharded = union_all(
            df.mapInArrow(shard_fn, _shard_schema(kind)).withColumn("kind", F.lit(kind))
            for kind, (df, shard_fn) in sources.items()
        )
        return (
            sharded.repartitionById(wave.shards, "shard")
            .sortWithinPartitions("shard", "kind")
            .mapInArrow(score_partition, "doc_id bigint, weight bigint")
            .groupBy("doc_id")
            .agg(F.sum("weight").alias("weight"))
        )


def fit_trigram_model(training_docs: DataFrame) -> TrigramModel:
    """Fit a trigram model on every word in the ``text`` column, treating nulls as empty strings.

    Texts are tokenized on whitespace, preserving case and punctuation.
    """
    texts = _stored(training_docs.select("text"))
    num_events = _total(texts.mapInArrow(_count_events, "events bigint"))
    waves = _wave_count(num_events, _MOST_FITTING_WAVES)
    shards = _shard_count(texts, num_events / waves)
    bigrams = union_all(
        [
            _stored(_count_bigrams(texts, wave_id, waves, shards))
            for wave_id in range(waves)
        ]
    )
    agg_exprs = F.count("*").alias("count"), F.sum("uses").alias("uses")
    unigrams = _stored(bigrams.groupBy(F.col("third").alias("second")).agg(*agg_exprs))

    trigram_spectrum = F.array(
        *(F.coalesce(F.sum(F.get("spectrum", i)), F.lit(0)) for i in range(4))
    )
    vocab_size, total, unigram_spectrum = unigrams.select(
        F.count("*"), F.sum("count"), _counts_of_counts()
    ).first()
    spectra = [
        unigram_spectrum,
        *bigrams.select(_counts_of_counts(), trigram_spectrum).first(),
    ]
    discounts = np.array([_estimate_discounts(spectrum) for spectrum in spectra])
    discount_mass = float(
        discounts[_WORDS][1:]
        @ [*unigram_spectrum[:2], vocab_size - sum(unigram_spectrum[:2])]
    )
    # Spread the discounted mass uniformly over seen words, the end marker and the unseen word.
    smoothing = _SmoothingParams(
        discounts, (discount_mass or 1) / (max(vocab_size, 1) + 1), total or 1
    )
    return TrigramModel(texts, num_events, unigrams, bigrams, smoothing)


def _count_bigrams(
    texts: DataFrame, wave_id: int, waves: int, shards: int
) -> DataFrame:
    """Count the bigrams whose last word belongs to the given wave.

    ``count`` is the continuation count, ``uses`` the number of occurrences, and ``third_count`` the
    last word's continuation count. One row per shard also carries the ``spectrum`` (counts of
    counts) of that shard's trigrams.
    """

    def shard_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            trigrams = _count_trigrams(
                _extract_trigrams(batch["text"], "third", wave_id, waves)[0]
            )
            yield _group_by_shard(_hash_ngrams(trigrams)[1] // waves % shards, trigrams)

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        trigrams = _sum_by_key(_flatten_batches(_TRIPLES, rows.to_batches()), "count")
        spectrum = np.bincount(
            np.minimum(trigrams["count"].to_numpy(), 5), minlength=5
        )[1:5]
        groups = trigrams.group_by(["second", "third"], use_threads=False)
        bigrams = groups.aggregate([([], "count_all"), ("count", "sum")])
        bigrams = bigrams.rename_columns({"count_all": "count", "count_sum": "uses"})
        spectrum_row = pa.array([spectrum.tolist()])
        spectra = pa.concat_arrays(
            [spectrum_row, pa.nulls(len(bigrams) - 1, spectrum_row.type)]
        )
        return bigrams.append_column("spectrum", spectra)

    schema = (
        "second bigint, third bigint, count bigint, uses bigint, spectrum array<bigint>"
    )
    sharded = texts.mapInArrow(shard_trigrams, _shard_schema(_TRIPLES)).repartitionById(
        shards, "shard"
    )
    bigrams = sharded.groupBy("shard").applyInArrow(aggregate_shard, schema)
    return bigrams.withColumn(
        "third_count", F.count("*").over(Window.partitionBy("third"))
    )


class _ShardWeights:
    """The gain and backoff terms for one shard, in millionths of a nat."""

    def __init__(
        self, smoothing: _SmoothingParams, counts: dict[int, list[pa.RecordBatch]]
    ) -> None:
        unigrams, bigrams, trigrams = (
            _flatten_batches(kind, batches) for kind, batches in counts.items()
        )
        self._smoothing = smoothing
        self._gains = {}
        self._back_offs = {}
        discounted_counts = unigrams["count"] - smoothing.taken(
            _WORDS, unigrams["count"]
        )
        self._gains[_WORDS] = _to_fixed_point(
            np.log1p(discounted_counts / smoothing.share), unigrams["second"]
        )

        discounted_counts = bigrams["third_count"] - smoothing.taken(
            _WORDS, bigrams["third_count"]
        )
        lower_probs = (discounted_counts + smoothing.share) / smoothing.total
        ngrams = _key(bigrams["second"], bigrams["third"], 2)
        lower_probs = self._interpolate(
            _PAIRS, bigrams["second"], ngrams, bigrams["count"], lower_probs
        )

        trigrams = _to_numpy_arrays(_sum_by_key(trigrams, "count"))
        contexts, suffixes, ngrams = _hash_ngrams(trigrams)
        lower_probs = lower_probs[self._gains[_PAIRS].index.get_indexer(suffixes)]
        self._interpolate(_TRIPLES, contexts, ngrams, trigrams["count"], lower_probs)

    def summed(self, events: _Arrays) -> pa.Table:
        """Return the total ``weight`` for each ``doc_id``.

        The unigram gain is applied to the middle word. This also covers the end of a text, since
        the same boundary marker is the middle word of its first trigram.
        """
        (context, suffix, trigram), word = _hash_ngrams(events), events["second"]
        gains = zip(self._gains.values(), (word, suffix, trigram))
        backoffs = zip(self._back_offs.values(), (word, context))
        weight = sum(_lookup(terms, ngrams, 0) for terms, ngrams in (*gains, *backoffs))
        return _sum_by_key({"doc_id": events["doc_id"], "weight": weight}, "weight")

    def _interpolate(
        self,
        kind: int,
        contexts: np.ndarray,
        ngrams: np.ndarray,
        count: np.ndarray,
        lower_probs: np.ndarray,
    ) -> np.ndarray:
        """Store the gain and backoff terms for bigrams or trigrams.

        Return their probabilities, interpolated with the lower-order ones in ``lower_probs``.
        """
        discounts, (context_ids, unique_contexts) = self._smoothing.taken(
            kind, count
        ), pd.factorize(contexts)
        total = np.bincount(context_ids, count)
        discount_mass = np.bincount(context_ids, discounts)
        discounted_counts = count - discounts
        backoff_mass = discount_mass[context_ids] * lower_probs
        self._gains[kind] = _to_fixed_point(
            np.log1p(discounted_counts / backoff_mass), ngrams
        )
        self._back_offs[kind] = _to_fixed_point(
            np.log(discount_mass / total), unique_contexts
        )
        return (discounted_counts + backoff_mass) / total[context_ids]


def _stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with zstd compression and eager shuffle file cleanup."""
    with session_defaults(rows.sparkSession, _LOW_DISK_CONF):
        return materialize(rows)


def _wave_count(num_events: int, max_waves: int) -> int:
    return min(num_events // _EVENTS_PER_SHARD + 1, max_waves)


def _shard_count(rows: DataFrame, num_events: float) -> int:
    """Return the shard count for one wave's events, rounded up to a multiple of the core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(num_events / (cores * _EVENTS_PER_SHARD)), 1)


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        event_counts = pa.array(count_words(batch["text"]) + 1)
        yield batch.append_column("events", event_counts).drop_columns("text")


def _total(event_counts: DataFrame) -> int:
    return event_counts.select(F.sum("events")).first()[0] or 0


def _extract_trigrams(
    texts: pa.Array, key_col: str, wave_id: int, waves: int
) -> tuple[_Arrays, np.ndarray]:
    """Return the trigrams whose ``key_col`` (second or third) is in the wave, with row indices."""
    hashes, offsets = hash_words(texts)
    words = np.insert(hashes.view(np.int64), offsets, _BOUNDARY_HASH)
    wave_keys = words[:-1] if key_col == "second" else words[1:]
    # In NumPy, division by a constant is several times faster than modulo.
    positions = np.flatnonzero(wave_keys - wave_keys // waves * waves == wave_id)
    first = np.where(
        words[positions] == _BOUNDARY_HASH, _BOUNDARY_HASH, words[positions - 1]
    )
    counts = np.diff(np.searchsorted(positions, offsets + np.arange(len(offsets))))
    row_indices = np.repeat(np.arange(len(texts)), counts)
    return {
        "first": first,
        "second": words[positions],
        "third": words[positions + 1],
    }, row_indices


def _key(context: np.ndarray, suffix: np.ndarray, order: int) -> np.ndarray:
    """Hash an n-gram by combining the hashes of its first and last n - 1 words."""
    return (context << order - 1) ^ suffix


def _hash_ngrams(trigrams: _Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the leading bigram, the trailing bigram and the full trigram."""
    context = _key(trigrams["first"], trigrams["second"], 2)
    suffix = _key(trigrams["second"], trigrams["third"], 2)
    return context, suffix, _key(context, suffix, 3)


def _count_trigrams(columns: _Arrays) -> _Arrays:
    """Return each distinct trigram with its ``count``."""
    return _to_numpy_arrays(
        _sum_by_key(columns | {"count": np.ones_like(columns["second"])}, "count")
    )


def _sum_by_key(columns: _Arrays, value_col: str) -> pa.Table:
    """Sum ``value_col``, grouping by all other columns."""
    keys = [name for name in columns if name != value_col]
    sums = (
        pa.table(columns)
        .group_by(keys, use_threads=False)
        .aggregate([(value_col, "sum")])
    )
    return sums.select([*keys, f"{value_col}_sum"]).rename_columns([*keys, value_col])


def _to_numpy_arrays(rows: pa.Table | pa.RecordBatch) -> _Arrays:
    return {name: rows[name].to_numpy() for name in rows.column_names}


def _lookup(values: pd.Series, keys: np.ndarray, default: int) -> np.ndarray:
    return values.reindex(keys, fill_value=default).to_numpy()


def _to_fixed_point(nats: np.ndarray, ngrams: np.ndarray) -> pd.Series:
    return pd.Series(np.rint(nats * _UNITS_PER_NAT).astype(np.int64), ngrams)


def _shard_schema(kind: int) -> str:
    return ", ".join(
        ["shard int", *(f"{name} array<bigint>" for name in _COLUMNS[kind])]
    )


def _group_by_shard(shards: np.ndarray, columns: _Arrays) -> pa.RecordBatch:
    """Return one row per ``shard``, collecting each column's values into an array."""
    sizes = np.bincount(shards)
    order = np.argsort(shards.astype(np.min_scalar_type(len(sizes))), kind="stable")
    shard_ids = np.flatnonzero(sizes).astype(np.int32)
    offsets = lengths_to_offsets(sizes[shard_ids]).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in columns.values()
    ]
    return pa.record_batch([shard_ids, *list_arrays], ["shard", *columns])


def _iter_shard_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split sorted batches into slices that each have a single ``shard`` and ``kind``."""
    for batch in batches:
        shard = batch["shard"].to_numpy()
        kind = batch["kind"].to_numpy()
        starts = np.flatnonzero(np.diff(shard, prepend=-1) | np.diff(kind, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield shard[start], kind[start], batch.slice(start, end - start)


def _flatten_batches(kind: int, batches: list[pa.RecordBatch]) -> _Arrays:
    """Flatten batches of one record kind into a single NumPy array per column."""
    return {
        name: pa.chunked_array(
            [batch[name].flatten() for batch in batches], pa.int64()
        ).to_numpy()
        for name in _COLUMNS[kind]
    }


def _counts_of_counts() -> Column:
    """Return the number of n-grams with a ``count`` of 1, 2, 3 and 4, as an array."""
    return F.array(*(F.count_if(F.col("count") == count) for count in range(1, 5)))


def _estimate_discounts(spectrum: list[int]) -> list[float]:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the counts of counts."""
    freqs = np.array(spectrum, float)
    counts = np.arange(1, 4)
    if freqs.all():
        estimates = (
            counts
            - (counts + 1)
            * freqs[0]
            / (freqs[0] + 2 * freqs[1])
            * freqs[1:]
            / freqs[:-1]
        )
        if (estimates > 0).all():
            return [0.0, *estimates.tolist()]
    return list(_FALLBACK_DISCOUNTS)
