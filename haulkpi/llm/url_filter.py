"""Allow or block URLs by rule, falling back to a classifier trained on the rule-matched URLs.

Two character-level language models are trained, one on allowed and one on blocked URLs. Both are
variable-order Markov models with Witten-Bell smoothing, which weights longer contexts by how well
they have been observed. A URL's score is its per-character log-likelihood ratio. URLs that match no
rule are scored with counts from all labelled examples. Labelled examples are scored out of fold,
and those scores are used for probability calibration. Everything runs in Spark SQL, and the models
remain DataFrames.
"""

import math
from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.columns import ascii_lower, null_to_empty
from haulkpi.operators.relational import first_match, join_dimension
from haulkpi.scratch import materialize

_VERDICTS = ("allow", "block")
_START, _END = "\x02", "\x03"

# The shortest context backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 128

# Labelled examples are hashed into folds 0 to _NUM_FOLDS - 1; unlabelled URLs get fold _NUM_FOLDS.
_NUM_FOLDS = 5

# Variance floor for calibration, in case a small sample has near-identical scores.
_MIN_VARIANCE = 1e-3


class Rule(NamedTuple):
    """Matches a host and all its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame, rules: Iterable[Rule], order: int = 6, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    Returns ``page_id``, ``url``, ``host`` (ASCII-lowercased), ``path``, the longest matching
    ``rule``, the ``verdict``, and the models' ``log_ratio`` and ``block_probability``. Ties between
    rules go to the longer host, then to the blocking rule. If no rule matches, a URL is blocked when
    its probability exceeds the threshold. Training needs both allowed and blocked URLs; if the
    rules do not yield both, the probability is 0.

    There is one output row per input row, so duplicates are preserved and each counts in training,
    and empty input gives empty output. URLs are never truncated. A URL that is null or lacks
    ``://`` has an empty host and path, and a null URL is scored as an empty string. A null
    ``page_id`` passes through. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    url_pattern = r"://([^/?#]*)([^?#]*)"
    urls = pages.select(
        "page_id",
        "url",
        ascii_lower(F.regexp_extract(null_to_empty("url"), url_pattern, 1)).alias(
            "host"
        ),
        F.regexp_extract(null_to_empty("url"), url_pattern, 2).alias("path"),
        url_shape("url").alias("shape"),
    ).withColumn("by_rule", _longest_matching_rule(rules))

    label_counts = [
        F.count_if(F.col("by_rule.verdict") == verdict).alias(verdict)
        for verdict in _VERDICTS
    ]
    scores = score_shapes(urls.groupBy("shape").agg(*label_counts), order)
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return join_dimension(urls, scores, "shape").select(
        "page_id",
        "url",
        "host",
        "path",
        "by_rule.rule",
        F.coalesce("by_rule.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def url_shape(url: Column | str) -> Column:
    """Normalise a URL for the models: lowercase it, replace digits with 0 and strip the scheme."""
    normalised = F.translate(F.lower(null_to_empty(url)), "123456789", "0" * 9)
    return F.regexp_replace(normalised, "^[a-z]+://", "")


def score_shapes(shapes: DataFrame, order: int) -> DataFrame:
    """Compute ``log_ratio`` and ``block_probability`` for each distinct ``shape``.

    The input columns ``allow`` and ``block`` hold the shape's example count for each verdict.
    """
    hash_bucket = F.crc32(F.col("shape").cast("binary")) % _NUM_FOLDS
    fold = F.when(F.col("allow") + F.col("block") > 0, hash_bucket).otherwise(
        _NUM_FOLDS
    )
    shapes = materialize(shapes.withColumn("fold", fold.cast("int")))
    padded = F.concat(F.lit(_START * (order - 1)), "shape", F.lit(_END))
    ngram_pattern = F.lit(f"(?s)(?=(.{{{order}}})).")
    ngrams = shapes.withColumn(
        "gram", F.explode(F.regexp_extract_all(padded, ngram_pattern, 1))
    )

    ngram_counts = ngrams.groupBy("fold", "gram").agg(
        *(F.sum(verdict).alias(verdict) for verdict in _VERDICTS)
    )
    log_ratios = _ngram_log_ratios(materialize(ngram_counts), order)
    # Shuffle a hash instead of the full shape, since a long shape has one n-gram per character.
    shape_hash = F.xxhash64("shape").alias("identity")
    means = join_dimension(
        ngrams.select(shape_hash, "fold", "gram"), log_ratios, ["fold", "gram"]
    )
    means = means.groupBy("identity").agg(
        F.round(F.avg("log_ratio"), 9).alias("log_ratio")
    )
    scored = materialize(shapes.select("*", shape_hash).join(means, "identity"))
    return scored.select(
        "shape", "log_ratio", _calibrate_scores(scored).alias("block_probability")
    )


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    def matches(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        return host_matches & F.col("path").startswith(rule.path)

    def to_struct(rule: Rule) -> Column:
        if rule.verdict not in _VERDICTS:
            raise ValueError(f"a rule must allow or block: {rule}")
        return F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    longest_match = first_match(
        (matches(rule), to_struct(rule)) for rule in reversed(ranked)
    )
    return longest_match.cast("struct<rule: string, verdict: string>")


def _ngram_log_ratios(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character, per fold.

    Each fold's ratios are estimated from the counts of all other folds.
    """
    length = F.explode(F.sequence(F.lit(1), F.lit(order))).alias("length")
    suffixes = ngram_counts.select("*", length).withColumn(
        "ending", F.right("gram", "length")
    )
    counts = _out_of_fold_counts(suffixes)
    counts = counts.withColumn("context", F.left("ending", F.length("ending") - 1))
    contexts = counts.groupBy("fold", "context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in _VERDICTS),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in _VERDICTS
        ),
    )
    model = join_dimension(counts, contexts, ["fold", "context"]).drop("context")

    def log_probability(verdict: str) -> Column:
        def interpolate(backoff_prob: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            num_distinct = level[f"{verdict}_kinds"]
            return F.coalesce(
                F.try_divide(
                    level[verdict] + num_distinct * backoff_prob, total + num_distinct
                ),
                backoff_prob,
            )

        return F.log(F.aggregate("levels", F.lit(1 / _ALPHABET_SIZE), interpolate))

    level = F.struct("length", *model.drop("fold", "ending").columns)
    return (
        join_dimension(suffixes.drop(*_VERDICTS), model, ["fold", "ending"])
        .groupBy("fold", "gram")
        .agg(F.array_sort(F.collect_list(level)).alias("levels"))
        .withColumn("log_ratio", log_probability("block") - log_probability("allow"))
        .drop("levels")
    )


def _out_of_fold_counts(suffixes: DataFrame) -> DataFrame:
    """For each suffix and fold, sum the allow and block counts from all other folds."""

    def sum_excluding_fold(fold: int) -> Column:
        is_other_fold = (F.col("fold") != fold).cast("int")
        sums = (
            F.sum(F.col(verdict) * is_other_fold).alias(verdict)
            for verdict in _VERDICTS
        )
        return F.struct(F.lit(fold).alias("fold"), *sums)

    per_fold = F.array(*map(sum_excluding_fold, range(_NUM_FOLDS + 1))).alias(
        "per_fold"
    )
    return (
        suffixes.groupBy("ending").agg(per_fold).select("ending", F.inline("per_fold"))
    )


def _calibrate_scores(scored: DataFrame) -> Column:
    """Return the block probability, assuming Gaussian scores per verdict with a pooled variance."""
    log_ratio = F.col("log_ratio")

    def summarise(verdict: str) -> Column:
        moments = (
            F.try_divide(F.sum(F.col(verdict) * log_ratio**n), F.sum(verdict))
            for n in (1, 2)
        )
        return F.struct(F.sum(verdict), F.array(*moments))

    (allow_count, allow_moments), (block_count, block_moments) = scored.agg(
        *map(summarise, _VERDICTS)
    ).first()
    if not (allow_count and block_count):
        return F.lit(0.0)
    (allow_mean, allow_mean_sq), (block_mean, block_mean_sq) = (
        allow_moments,
        block_moments,
    )
    sum_squares = allow_count * (allow_mean_sq - allow_mean**2) + block_count * (
        block_mean_sq - block_mean**2
    )
    slope = max(block_mean - allow_mean, 0) / max(
        sum_squares / (allow_count + block_count), _MIN_VARIANCE
    )
    log_odds = math.log(block_count / allow_count) + slope * (
        log_ratio - (allow_mean + block_mean) / 2
    )
    return F.round(1 / (1 + F.exp(-log_odds)), 9)
