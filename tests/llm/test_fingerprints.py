import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulkpi.llm.fingerprints import (
    fingerprint_documents,
    minhash_similarity,
    compute_weighted_minhash,
)
from tests.llm.corpus import VOCABULARY, documents, apply_random_edits, prose
from tests.llm.frames import frame

SAMPLES = 2048


def generalised_jaccard(left, right):
    left, right = Counter(left), Counter(right)
    return (left & right).total() / (left | right).total()


def assert_collision_rates(fingerprints_df, expected):
    reference = F.lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    rates = fingerprints_df.select(
        "doc_id", minhash_similarity(reference, F.col("fingerprint"))
    ).collect()
    assert len(rates) == len(expected)
    for doc_id, rate in rates:
        prob = expected[doc_id]
        assert rate == pytest.approx(
            prob, abs=4 * math.sqrt(prob * (1 - prob) / SAMPLES)
        )


def test_weighted_minhash_collision_rate_matches_generalised_jaccard(spark):
    rng = random.Random(1)
    base = {term: rng.lognormvariate(0, 1.5) for term in range(150)}
    sets = [
        base,
        {term: weight * 3 for term, weight in base.items()},
        {term: weight / 10 for term, weight in base.items()},
        {term: weight * rng.uniform(0.5, 1.5) for term, weight in base.items()},
        {term + 50: 1.0 for term in base},
        {term + 500: weight for term, weight in base.items()},
    ]
    rows = [
        (n, *entry, sum(weights.values()))
        for n, weights in enumerate(sets)
        for entry in weights.items()
    ]
    terms_df = frame(
        spark, rows, "doc_id bigint, term bigint, weight double, total_weight double"
    )
    expected = [generalised_jaccard(base, weights) for weights in sets]
    assert_collision_rates(
        compute_weighted_minhash(terms_df, ["doc_id"], SAMPLES), expected
    )


def test_document_collision_rate_matches_word_count_similarity(spark):
    base = prose(1, 400, VOCABULARY[:150])
    texts = [
        base,
        base.upper(),
        f"{base}\n{base}",
        apply_random_edits(base, 1, 100),
        base + " ba" * 300,
    ]
    expected = [
        generalised_jaccard(base.split(), text.lower().split()) for text in texts
    ]
    fingerprints_df = fingerprint_documents(documents(spark, texts), samples=SAMPLES)
    assert_collision_rates(fingerprints_df, expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = prose(1, 30_000)
    rows = [
        (None, "a"),
        (1, None),
        (2, " \n"),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, long_text),
    ]
    rows += [(5, long_text + " end" * 30_000)]
    docs_df = frame(spark, rows, "doc_id bigint, text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["fingerprint", "terms", "band"], F.lit(1))
    )
    result = fingerprint_documents(docs_df).collect()
    by_id = dict(result)
    assert len(result) == 7 and by_id[1] == by_id[2] == "0" * 512
    assert (3, by_id[None]) in result and by_id[4] != by_id[5]
    assert fingerprint_documents(docs_df.limit(0)).collect() == []
