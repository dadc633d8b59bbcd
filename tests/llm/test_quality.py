import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haulkpi.llm import kneser_ney
from haulkpi.llm.batches import hash_words
from haulkpi.llm.kneser_ney import fit_trigram_model
from haulkpi.llm.parcels import pack_by_shard, unpack_by_shard
from haulkpi.llm.quality import classify_quality
from haulkpi.llm.queries import document_quality
from haulkpi.llm.tables import is_held_out, read_corpus_table
from haulkpi.scratch import materialize
from tests.llm.corpus import VOCABULARY, documents, prose, split
from tests.llm.frames import frame

ZIPF_WORDS = [
    word for rank, word in enumerate(VOCABULARY[:900], 1) for _ in range(900 // rank)
]
TRUSTED_TEXTS = [prose(seed, seed % 90, ZIPF_WORDS) for seed in range(120)] + [
    None,
    "of the " * 2000,
]


def fit_reference_model(texts):
    """Fit a textbook recursive Kneser-Ney model and return its log-likelihood function."""
    vocab = {word for text in texts for word in split(text)}

    def trigrams(text):
        tokens = [
            "<s>",
            "<s>",
            *(word if word in vocab else "<unk>" for word in split(text)),
            "</s>",
        ]
        return zip(tokens, tokens[1:], tokens[2:])

    counts = {3: Counter(ngram for text in texts for ngram in trigrams(text))}
    counts_by_context = defaultdict(dict)
    discounts = {}
    for order in (3, 2, 1):
        counts[order - 1] = Counter(ngram[1:] for ngram in counts[order])
        for ngram, count in counts[order].items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        n, discounts[order] = Counter(counts[order].values()), [0, 0.5, 1, 1.5]
        if all(n[count] for count in (1, 2, 3, 4)):
            base = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * base * n[k + 1] / n[k] for k in (1, 2, 3)]
            discounts[order] = (
                [0, *estimates] if min(estimates) > 0 else discounts[order]
            )

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(vocab) + 2)
        )
        next_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in next_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())

    return lambda text: sum(math.log(probability(ngram)) for ngram in trigrams(text))


def test_pack_and_unpack_by_shard_round_trip():
    rng = np.random.default_rng(1)
    ids = rng.choice([-(2**63), -1, 0, 7, 2**63 - 1], 500)
    columns = [ids, rng.integers(0, 3, 500), rng.integers(0, 2**40, 500)]
    shards = rng.choice([0, 3, 700], 500)
    unpacked_rows = [
        (shard, *row)
        for shard, _, blocks in unpack_by_shard([pack_by_shard(0, shards, columns)])
        for block in blocks
        for row in zip(*block)
    ]
    assert sorted(unpacked_rows) == sorted(zip(shards, *columns))


@pytest.mark.parametrize("waves", [3, 1])
def test_log_likelihoods_match_reference(spark, waves):
    texts = [
        *TRUSTED_TEXTS[60:70],
        *(prose(500 + n, 40, ZIPF_WORDS) for n in range(10)),
        prose(1, 9),
        "",
        None,
    ]
    model = fit_trigram_model(documents(spark, TRUSTED_TEXTS))
    rows = sorted(model.log_likelihoods(documents(spark, texts), waves).collect())
    expected = list(map(fit_reference_model(TRUSTED_TEXTS), texts))
    assert [row.events for row in rows] == [len(split(text)) + 1 for text in texts]
    assert [row.log_likelihood for row in rows] == pytest.approx(expected, abs=1e-3)


def test_does_not_materialize_one_row_per_trigram(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(kneser_ney, "materialize", materialize_spy)
    texts = [prose(seed, 1000, VOCABULARY[:30]) for seed in range(10)]
    docs_df = documents(spark, texts)
    rows = sorted(fit_trigram_model(docs_df).log_likelihoods(docs_df).collect())
    expected = list(map(fit_reference_model(texts), texts))
    assert [row.log_likelihood for row in rows] == pytest.approx(expected, abs=1e-3)
    trigrams = {
        ngram
        for words in map(split, texts)
        for ngram in zip(words, words[1:], words[2:])
    }
    assert sum(df.count() for df in materialized_dfs) < len(trigrams) / 4


def test_multi_pass_fit_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_EVENTS_PER_SHARD", 1000)
    texts = [*TRUSTED_TEXTS[-4:], prose(500, 200, ZIPF_WORDS)]
    model = fit_trigram_model(documents(spark, TRUSTED_TEXTS))
    rows = sorted(model.log_likelihoods(documents(spark, texts), waves=1).collect())
    expected = [
        log_prob / row.events
        for log_prob, row in zip(map(fit_reference_model(TRUSTED_TEXTS), texts), rows)
    ]
    assert [row.log_likelihood / row.events for row in rows] == pytest.approx(
        expected, abs=3e-6
    )


def test_distinct_words_of_any_length_have_distinct_hashes():
    # The edge-case words are synthetic test data.
    edge_cases = [
        f"{'a' * prefix_len}{char}{'a' * suffix_len}"
        for prefix_len in range(20)
        for char in "\0é"
        for suffix_len in (0, 9)
    ]
    texts = [
        " ".join(edge_cases),
        None,
        "",
        " \t",
        "\v\r\n".join(reversed(edge_cases)),
        "a\x1cb\xa0c",
    ]
    hashes, offsets = hash_words(pa.array(texts))
    words = [word for text in texts for word in split(text)]
    assert np.diff(offsets).tolist() == [len(split(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(hashes)) == len(set(words))


def test_gibberish_scores_lowest_with_millions_of_rare_words(spark):
    # The rare words and the gibberish are synthetic test data.
    rare_texts = [" ".join(f"w{n}x{i}" for i in range(2**13)) for n in range(2**8)]
    gibberish = " ".join(f"zq{i}" for i in range(60))
    model = fit_trigram_model(documents(spark, TRUSTED_TEXTS + rare_texts))
    texts = [
        prose(500, 60, ZIPF_WORDS),
        " ".join(rare_texts[7].split()[:60]),
        gibberish,
    ]
    rows = sorted(model.log_likelihoods(documents(spark, texts)).collect())
    clean_score, rare_score, gibberish_score = (
        row.log_likelihood / row.events for row in rows
    )
    assert gibberish_score < min(clean_score, rare_score)


def test_applies_per_language_thresholds_and_handles_edge_case_rows(spark):
    rows = [
        (n, prose(500 + n, 300, ZIPF_WORDS) + " ???" * 30 * n, "near")
        for n in range(10)
    ]
    rows += [
        (10 + n, prose(n, 400, ZIPF_WORDS) + " ???" * 400 * n**2, None)
        for n in range(4)
    ]
    rows += [(20, None, "odd"), (21, "", "odd"), (21, "", "odd"), (None, "ba", "odd")]
    rows += [(30, prose(1, 50_000, ZIPF_WORDS), "long")]
    docs_df = frame(spark, rows, "doc_id bigint, text string, lang string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["perplexity", "shard", "events"], F.lit("x"))
    )
    model = fit_trigram_model(documents(spark, TRUSTED_TEXTS))
    results = classify_quality(docs_df, model, keep_quantile=0.5).collect()
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    for row in results:
        perplexities = [
            r.perplexity for r in results if r.lang == row.lang and r.perplexity
        ]
        if row.doc_id is None:
            assert (row.perplexity, row.percentile, row.keep) == (None, None, False)
        else:
            assert row.percentile == sum(
                p < row.perplexity for p in perplexities
            ) / len(perplexities)
            assert row.keep == (row.percentile < 0.5)
    assert classify_quality(docs_df.limit(0), model).collect() == []


def test_empty_training_set_gives_equal_perplexities(spark):
    model = fit_trigram_model(documents(spark, []))
    docs_df = documents(spark, ["a b", "", "c"]).withColumn("lang", F.lit("en"))
    results = classify_quality(docs_df, model).collect()
    assert [(round(row.perplexity, 3), row.keep) for row in results] == [(2, True)] * 3


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(is_held_out())
    labeled_df = document_quality(spark, data_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.4
