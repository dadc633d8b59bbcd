"""Weighted MinHash document fingerprints using consistent weighted sampling in Spark SQL.

Each sample in a fingerprint identifies a term and a quantised level of its weight. Two documents
agree on a sample with probability equal to their generalised Jaccard similarity: the sum of the
per-term minimum weights divided by the sum of the maximum weights. See Ioffe, "Improved consistent
sampling, weighted minhash and L1 sketching" (2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.columns import words

NUM_SAMPLES = 64
SAMPLE_DIGITS = 8

# Samples drawn per row. More would make the generated code too large to compile efficiently.
_BAND = 8

# A sample's minimum key is exponentially distributed with the document's total weight as its rate,
# so it exceeds this multiple of its mean with probability below 1e-13.
_PRUNE_THRESHOLD = 30.0


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """Return the ``keys`` and ``fingerprint`` of each document, using lowercased words as terms.

    Terms are weighted by frequency in the full, untruncated text. Null and empty texts get the same
    all-zero fingerprint. Rows are deduplicated on keys (including null keys) and text. Empty input
    gives empty output. Other columns are ignored.
    """
    hashes = F.sort_array(
        F.transform(words(F.lower("text")), lambda word: F.xxhash64(word))
    )
    terms, ends = F.col("terms"), F.col("run_ends")
    run_ends = F.filter(
        F.sequence(F.lit(0), F.size(terms)),
        lambda i: F.get(terms, i).isNotNull()
        & ~terms[i].eqNullSafe(F.get(terms, i + 1)),
    )
    # Equal terms are adjacent once sorted, so they are counted within the row, without a shuffle.
    term_count = F.col("end") - F.coalesce(F.get(ends, F.col("run") - 1), F.lit(-1))
    key_aliases = [f"key_{i}" for i in range(len(keys) + 1)]
    weighted_terms = (
        docs.select(*keys, F.xxhash64(F.nullif("text", F.lit(""))), hashes)
        .toDF(*key_aliases, "terms")
        .withColumn("run_ends", run_ends)
        .select("*", F.posexplode_outer(ends).alias("run", "end"))
        .select(
            *key_aliases,
            F.get(terms, "end").alias("term"),
            term_count.cast("double").alias("weight"),
            F.size(terms).cast("double").alias("total_weight"),
        )
    )
    return (
        compute_weighted_minhash(weighted_terms, key_aliases, samples)
        .drop(key_aliases[-1])
        .toDF(*keys, "fingerprint")
    )


def compute_weighted_minhash(
    terms: DataFrame, keys: Sequence[str], samples: int = NUM_SAMPLES
) -> DataFrame:
    """Compute a hex-encoded ``fingerprint`` for each set of weighted terms.

    ``terms`` has one row per set and ``term``, with a positive ``weight`` and the set's
    ``total_weight``. Each task partially aggregates its rows to one value per set and sample.
    """
    if samples < 1 or samples % _BAND:
        raise ValueError(f"samples must be a positive multiple of {_BAND}")
    cutoff = F.try_divide(F.lit(_PRUNE_THRESHOLD), "total_weight").alias("cutoff")
    hashed = terms.select(*keys, "weight", cutoff, F.xxhash64("term").alias("term"))
    banded = hashed.withColumn("band", F.explode(F.lit(list(range(samples // _BAND)))))
    min_key_cols = [f"least_{draw}" for draw in range(_BAND)]
    min_keys = banded.groupBy(*keys, "band").agg(
        *(
            F.min(_sample_key(draw)).alias(name)
            for draw, name in enumerate(min_key_cols)
        )
    )
    band = F.struct(
        "band", F.concat(*map(_sample_digits, min_key_cols)).alias("digits")
    )
    digits = F.array_sort(F.collect_list(band))["digits"]
    return min_keys.groupBy(*keys).agg(F.array_join(digits, "").alias("fingerprint"))


def minhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of samples that match between two fingerprints."""

    def samples_match(start: Column) -> Column:
        return F.substring(left, start, SAMPLE_DIGITS) == F.substring(
            right, start, SAMPLE_DIGITS
        )

    starts = F.sequence(F.lit(1), F.length(left), F.lit(SAMPLE_DIGITS))
    return F.size(F.filter(starts, samples_match)) / F.size(starts)


def _sample_key(draw: int) -> Column:
    """Compute a term's key for one draw; the term with the minimum key is sampled.

    With r and c from Gamma(2, 1) and b uniform, the weight w is at level t = floor(ln(w) / r + b),
    and its key is c / exp(r * (t - b + 1)). Here r = -ln(u1 * u2) and b = -ln(u1) / r for two
    uniform variates, so level 0 covers weights in ``[u1, 1 / u2)``. Most weights are at that level,
    and most keys can be pruned without computing a logarithm.
    """
    sample_idx = (F.col("band") * _BAND + draw).cast("bigint")
    seed = F.xxhash64(F.col("term").bitwiseXOR(sample_idx))
    (u1, u2), (u3, u4) = _two_uniforms(seed), _two_uniforms(F.xxhash64(seed))
    weight = F.col("weight")

    at_level_zero = (u1 <= weight) & (weight * u2 < 1)
    level = F.floor(F.log(weight / u1) / -F.log(u1 * u2))
    scale = F.when(at_level_zero, u2).otherwise(u2 * F.pow(u1 * u2, level))
    min_scale = F.when(at_level_zero, u2).otherwise(u1 * u2 / weight)
    is_candidate = (1 - u3 * u4) * min_scale < F.col("cutoff")
    return F.when(is_candidate, -F.log(u3 * u4) * scale)


def _two_uniforms(bits: Column) -> tuple[Column, Column]:
    upper = F.shiftrightunsigned(bits, 32)
    lower = bits.bitwiseAND(2**32 - 1)
    return (upper + 0.5) * 2.0**-32, (lower + 0.5) * 2.0**-32


def _sample_digits(least_key: str) -> Column:
    """Hash a sample's minimum key to a fixed-width hex string.

    A key depends only on its draw, term and level, so its hash identifies the sample.
    """
    bits = F.shiftrightunsigned(F.xxhash64(least_key), 64 - 4 * SAMPLE_DIGITS)
    digits = F.lower(F.hex(F.when(F.isnotnull(least_key), bits).otherwise(0)))
    return F.lpad(digits, SAMPLE_DIGITS, "0")
