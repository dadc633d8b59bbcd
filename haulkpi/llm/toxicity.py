"""Detect toxic passages and use them to score documents.

Each token is scored by its log-odds of occurring in toxic versus clean text, smoothed with a
Dirichlet prior. A linear scan finds all maximal-scoring segments of a document, so a short passage
is not diluted by long clean text around it. The best segment score of a clean text follows an
extreme-value (Gumbel) distribution whose location shifts with the log of the text length. That
distribution gives the significance of each passage and the combined significance of a document's
passages, which logistic regression maps to a probability.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from haulkpi.llm.batches import Words, apply_text_udf, split_batches, lengths_to_offsets
from haulkpi.llm.columns import (
    WORD_PATTERN,
    join_on_doc_id,
    text_hash,
    with_struct_fields,
)
from haulkpi.llm.segments import Segment, combined_significance, find_maximal_segments
from haulkpi.operators.relational import join_dimension, split_by_key_bitmap
from haulkpi.scratch import materialize

THRESHOLD = 0.7

# A passage is reported if its E-value is below this limit. The E-value is the expected number of
# segments that score at least as high in a clean text of the same length.
MAX_E_VALUE = 0.05

_PASSAGE_SCHEMA = (
    StructType()
    .add("start", LongType())
    .add("end", LongType())
    .add("log_odds", DoubleType())
    .add("p_value", DoubleType())
)
_RESULT_SCHEMA = (
    StructType().add("score", DoubleType()).add("passages", ArrayType(_PASSAGE_SCHEMA))
)
_SEGMENTS_SCHEMA = (
    StructType().add("tokens", LongType()).add("scores", ArrayType(DoubleType()))
)

# Temporary column, present only during the scan.
_RARE_SCORES_COLUMN = "_toxicity_rare_scores"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for learning token scores.

    The prior adds ``prior_tokens`` pseudo-counts to each class, distributed by token frequency in
    all labelled text, plus ``flat_prior`` per token. A token gets its own score if it is more than
    ``min_ratio`` times as frequent in toxic documents, with a z-score of at least ``min_z``. All
    other tokens share a background score.

    ``min_rate`` does not affect scores. Tokens below that share of the toxic text stay in a
    DataFrame, so at most ``1 / min_rate`` scores are collected and broadcast.
    """

    prior_tokens: float = 500.0
    flat_prior: float = 0.1
    min_ratio: float = 2.0
    min_z: float = 3.0
    min_rate: float = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores and calibration parameters. The default model has no toxic tokens.

    A clean text of n tokens has about ``rate * n * exp(-s)`` segments that score s or more, and
    the log-odds of a toxic document are ``intercept + slope * ln(1 + combined_significance)``.

    ``token_scores`` holds the frequent tokens. Any other individually scored tokens are in
    ``rare_scores``, which has the columns ``token`` and ``score``.
    """

    token_scores: dict[str, float]
    background: float = 0.0
    rate: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0
    rare_scores: DataFrame | None = None

    def segments(self, tokens: Words) -> list[list[Segment]]:
        """Return each text's maximal segments, with token positions relative to the whole batch."""
        vocabulary = tokens.vocabulary.to_numpy(zero_copy_only=False)
        scores = np.array([self.token_scores.get(token, 0.0) for token in vocabulary])
        positions = np.flatnonzero((scores > 0)[tokens.codes])
        hits = list(zip(positions.tolist(), scores[tokens.codes[positions]].tolist()))
        offsets = np.searchsorted(positions, tokens.bounds).tolist()
        return [
            find_maximal_segments(hits[a:b], self.background)
            for a, b in zip(offsets, offsets[1:])
        ]

    def normalised(self, score: float, num_tokens: int) -> float:
        """Return the negative log E-value of a segment score, given the text length."""
        return score - math.log(self.rate * num_tokens)

    def evidence(self, scores: list[float], num_tokens: int) -> float:
        """Combine a text's segment scores into a non-negative measure of toxicity evidence."""
        return math.log1p(
            combined_significance(
                self.normalised(score, num_tokens) for score in scores
            )
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and significant ``passages`` of each text."""
        words = Words.of(texts)
        tokens, word_indices = words.tokens()
        results = []
        for i, (segments, length) in enumerate(
            zip(self.segments(tokens), tokens.lengths)
        ):
            evidence = self.evidence([segment.score for segment in segments], length)
            passages, spans = [], []
            for first, last, score in segments:
                e_value = math.exp(-self.normalised(score, length))
                if e_value < MAX_E_VALUE:
                    spans = spans or [
                        word.span()
                        for word in re.finditer(WORD_PATTERN, texts[i].as_py())
                    ]
                    start, end = word_indices[[first, last]] - words.bounds[i]
                    passages.append(
                        (spans[start][0], spans[end][1], score, -math.expm1(-e_value))
                    )
            results.append((_sigmoid(self.intercept + self.slope * evidence), passages))
        return pa.array(results, to_arrow_type(_RESULT_SCHEMA))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``toxic``) marks as 0 or 1.

    Null ids and labels are ignored, and an id with several labels gets the maximum. Without
    examples of both classes no token is scored, so every text gets the smoothed fraction of toxic
    examples, or 0.5 if there are no examples at all.
    """
    doc_labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    examples = join_on_doc_id(docs.select("doc_id", "text"), doc_labels).select(
        "text", "toxic"
    )
    model = _learn_token_scores(examples, config)
    df, segments_col = _scan_texts(examples, model, _segment_scores, _SEGMENTS_SCHEMA)
    segments = materialize(df.select("toxic", segments_col.alias("of")))
    model = replace(model, rate=_fit_gumbel_rate(segments))
    intercept, slope = _fit_logistic_regression(_evidence_counts(segments, model))
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and its significant ``passages``.

    A passage spans the zero-based code point offsets from ``start`` to ``end`` (exclusive).

    Returns one row per input row, so duplicates are preserved and empty input gives empty output.
    Only rows that may contain one of the model's rare tokens are shuffled. Texts are never
    truncated. A null or empty text has no passages and the lowest score. Existing ``score`` and
    ``passages`` columns are replaced; other columns pass through unchanged.
    """
    df, result = _scan_texts(docs, model, ToxicityModel.judge, _RESULT_SCHEMA)
    return with_struct_fields(df, result, _RESULT_SCHEMA).drop(_RARE_SCORES_COLUMN)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all their columns."""
    df, result = _scan_texts(docs, model, ToxicityModel.judge, _RESULT_SCHEMA)
    return df.where(result["score"] < threshold).drop(_RARE_SCORES_COLUMN)


def _scan_texts(
    docs: DataFrame,
    model: ToxicityModel,
    scan_fn: Callable[[ToxicityModel, pa.Array], pa.StructArray],
    schema: StructType,
) -> tuple[DataFrame, Column]:
    """Return ``docs`` with any rare token scores attached, and a column that applies ``scan_fn``."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        vars(replace(model, rare_scores=None))
    )

    def scan_batch(
        texts: pa.Array, rare_scores: pa.ListArray | None = None
    ) -> pa.StructArray:
        batch_model = ToxicityModel(**broadcast_params.value)
        if rare_scores is not None and len(entries := rare_scores.flatten()):
            scores = zip(
                entries.field("token").to_pylist(), entries.field("score").to_pylist()
            )
            batch_model = replace(
                batch_model, token_scores=batch_model.token_scores | dict(scores)
            )
        return scan_fn(batch_model, texts)

    if model.rare_scores is None:
        return docs, apply_text_udf(scan_batch, schema, "text")
    enriched = _with_rare_scores(docs, model.rare_scores)
    return enriched, apply_text_udf(scan_batch, schema, "text", _RARE_SCORES_COLUMN)


def _with_rare_scores(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Add an array of the ``(token, score)`` entries whose token occurs in each row's text."""
    texts = docs.select("text", text_hash())
    inverted_index = texts.mapInArrow(
        _build_inverted_index, "token string, holders array<bigint>"
    )
    candidate_tokens, _ = split_by_key_bitmap(
        inverted_index, ["token"], scores.select("token")
    )
    postings = join_dimension(candidate_tokens, scores, "token", "inner").withColumn(
        "text_hash", F.explode("holders")
    )
    score_set = F.collect_set(F.struct("token", "score")).alias(_RARE_SCORES_COLUMN)
    scores_by_text = materialize(postings.groupBy("text_hash").agg(score_set))

    keyed_docs = docs.select(text_hash(), F.struct("*").alias("row"))
    candidate_docs, unmatched = split_by_key_bitmap(
        keyed_docs, ["text_hash"], scores_by_text.select("text_hash")
    )
    joined = join_dimension(candidate_docs, scores_by_text, "text_hash").unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select("row.*", _RARE_SCORES_COLUMN)


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch, map every token to the hashes of the texts that contain it."""
    for batch in split_batches(batches):
        tokens, _ = Words.of(batch["text"]).tokens()
        num_rows = len(batch)
        row_indices = np.repeat(np.arange(len(batch)), tokens.lengths)
        occurrences = np.sort(tokens.codes.astype(np.int64) * num_rows + row_indices)
        codes, text_indices = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) > 0], num_rows
        )
        offsets = lengths_to_offsets(
            np.bincount(codes, minlength=len(tokens.vocabulary))
        ).astype(np.int32)
        postings = pa.ListArray.from_arrays(
            offsets, batch["text_hash"].take(text_indices)
        )
        yield pa.record_batch(
            [tokens.vocabulary.cast(pa.string()), postings], ["token", "holders"]
        )


def _segment_scores(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    tokens, _ = Words.of(texts).tokens()
    scores = (
        [segment.score for segment in segments] for segments in model.segments(tokens)
    )
    return pa.array(
        list(zip(tokens.lengths.tolist(), scores)), to_arrow_type(_SEGMENTS_SCHEMA)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, count every token's term and document frequency in toxic and clean texts."""
    for batch in split_batches(batches):
        tokens, _ = Words.of(batch["text"]).tokens()
        vocab_size = len(tokens.vocabulary)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        occurrences = np.sort(
            np.repeat(np.arange(len(batch)), tokens.lengths) * vocab_size + tokens.codes
        )
        counts = {"token": tokens.vocabulary.cast(pa.string())}
        for unit, pairs in (
            ("uses", occurrences),
            ("texts", occurrences[np.diff(occurrences, prepend=-1) > 0]),
        ):
            text_indices, codes = np.divmod(pairs, vocab_size)
            counts[f"toxic_{unit}"] = np.bincount(
                codes[is_toxic[text_indices]], minlength=vocab_size
            )
            counts[f"clean_{unit}"] = np.bincount(
                codes[~is_toxic[text_indices]], minlength=vocab_size
            )
        yield pa.RecordBatch.from_pydict(counts)


def _learn_token_scores(examples: DataFrame, config: TrainingConfig) -> ToxicityModel:
    count_columns = ["toxic_uses", "clean_uses", "toxic_texts", "clean_texts"]
    sums = [F.sum(name).alias(name) for name in count_columns]
    schema = ", ".join(["token string", *(f"{name} bigint" for name in count_columns)])
    counts = materialize(
        examples.mapInArrow(_count_tokens, schema).groupBy("token").agg(*sums)
    )
    totals = counts.agg(*sums).first()
    if not (totals.toxic_uses and totals.clean_uses):
        return ToxicityModel({})

    # Run the likelihood-ratio test on document frequencies, so one repetitive text cannot skew it.
    odds = config.min_ratio * totals.toxic_texts / totals.clean_texts
    toxic = F.col("toxic_texts")
    clean = F.col("clean_texts")
    expected_clean = (toxic + clean) / (1 + odds)
    deviance = 2 * (
        _times_log_ratio(toxic, expected_clean * odds)
        + _times_log_ratio(clean, expected_clean)
    )
    is_significant = (clean < expected_clean) & (deviance >= config.min_z**2)
    significant = counts.where(is_significant)
    is_frequent = F.col("toxic_uses") >= config.min_rate * totals.toxic_uses
    vocab_sizes = F.count("*").alias("tokens"), F.count_if(~is_frequent).alias("rare")
    significant_totals = significant.agg(*sums, *vocab_sizes).fillna(0).first()

    # All remaining tokens are pooled into one extra vocabulary entry.
    prior_mass = config.prior_tokens + config.flat_prior * (
        significant_totals.tokens + 1
    )

    def smoothed_ratio(
        toxic_count: Column | int, clean_count: Column | int
    ) -> Column | float:
        frequency = (toxic_count + clean_count) / (
            totals.toxic_uses + totals.clean_uses
        )
        prior = config.flat_prior + config.prior_tokens * frequency
        toxic_rate = (toxic_count + prior) / (totals.toxic_uses + prior_mass)
        return toxic_rate / ((clean_count + prior) / (totals.clean_uses + prior_mass))

    background_ratio = smoothed_ratio(
        totals.toxic_uses - significant_totals.toxic_uses,
        totals.clean_uses - significant_totals.clean_uses,
    )
    score = F.log(smoothed_ratio(F.col("toxic_uses"), F.col("clean_uses"))).alias(
        "score"
    )
    frequent = (
        significant.where(is_frequent).select("token", score).toArrow().sort_by("token")
    )
    scores = dict(zip(frequent["token"].to_pylist(), frequent["score"].to_pylist()))
    rare = (
        materialize(significant.where(~is_frequent).select("token", score))
        if significant_totals.rare
        else None
    )
    return ToxicityModel(scores, min(math.log(background_ratio), 0.0), rare_scores=rare)


def _times_log_ratio(count: Column, expected: Column) -> Column:
    return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)


def _fit_gumbel_rate(segments: DataFrame) -> float:
    """Estimate the rate by maximum likelihood from the best segment score of each clean text.

    The Gumbel scale parameter is fixed at 1, because token scores are log-odds against clean text.
    """
    max_score = F.coalesce(F.array_max("of.scores"), F.lit(0.0))
    exposure = (F.col("of.tokens") * F.exp(-max_score)).cast("decimal(28, 9)")
    clean = segments.where(~F.col("toxic"))
    num_texts, total_exposure = clean.select(F.count("*"), F.sum(exposure)).first()
    return (num_texts + 1) / (float(total_exposure or 0) + 1)


def _evidence_counts(segments: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Collect (evidence, toxic, count) rows. Rounded log-scale evidence has low cardinality."""
    calibrated = ToxicityModel({}, rate=model.rate)

    @F.arrow_udf(DoubleType())
    def evidence(scores: pa.Array, token_counts: pa.Array) -> pa.Array:
        values = map(calibrated.evidence, scores.to_pylist(), token_counts.to_pylist())
        return pa.array(list(values), pa.float64())

    rounded = F.round(evidence("of.scores", "of.tokens"), 2).alias("evidence")
    counts = segments.select(rounded, "toxic").groupBy("evidence", "toxic").count()
    return np.array(sorted(counts.collect()), dtype=float).reshape(-1, 3)


def _fit_logistic_regression(
    counts: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, float]:
    """Fit the intercept and slope with Newton's method.

    The L2 penalty keeps them finite when the classes are perfectly separable.
    """
    evidence, labels, num_texts = counts.T
    features = np.stack([np.ones_like(evidence), evidence], axis=1)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            num_texts @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * weights @ weights / 2
        )

    weights, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (num_texts * (predicted - labels)) + l2_penalty * weights
        )
        hessian = (features.T * (num_texts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(2), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -log_odds))
