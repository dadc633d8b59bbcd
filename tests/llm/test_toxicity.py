"""The insults in this module are synthetic nonsense words used as test data."""

import random

import pytest
from pyspark.sql import functions as F

from haulkpi.llm.queries import toxicity_scores
from haulkpi.llm.segments import combined_significance, find_maximal_segments
from haulkpi.llm.tables import read_corpus_table
from haulkpi.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import VOCABULARY, documents, prose
from tests.llm.frames import frame

INSULTS = ["grobnik", "snurfle", "blargh"]
TOXIC_VOCABULARY = VOCABULARY[:600] + INSULTS * 12
LABEL_SCHEMA = "doc_id bigint, toxic int"


def non_toxic_text(seed, length):
    return prose(seed, length, VOCABULARY[:600])


def reference_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best_segment = (a, b - 1, sum(scores[a:b]))
    return [
        *reference_segments(scores, start, a),
        best_segment,
        *reference_segments(scores, b, end),
    ]


def fit_model(spark, config=TrainingConfig()):
    texts = [
        prose(n, 150, TOXIC_VOCABULARY) if n % 5 == 0 else non_toxic_text(n, 150)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, texts), frame(spark, labels, LABEL_SCHEMA), config
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark)


def test_finds_all_maximal_segments():
    for seed in range(200):
        scores = random.Random(seed).choices([-2, 1, 2, 3, 7], [8, 1, 1, 1, 1], k=30)
        positive_scores = [(i, score) for i, score in enumerate(scores) if score > 0]
        assert find_maximal_segments(positive_scores, -2) == reference_segments(
            scores, 0, len(scores)
        )


def test_combined_significance_counts_only_significant_segments():
    assert combined_significance([]) == combined_significance([-3, -1]) == 0
    assert combined_significance([6]) == combined_significance([6, 0.1, -2]) == 6
    assert 6 < combined_significance([6, 6]) < 12


def test_insults_have_highest_token_scores(model):
    ranked_tokens = sorted(model.token_scores, key=model.token_scores.get, reverse=True)
    assert set(ranked_tokens[:3]) == set(INSULTS) and model.background < 0


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Grobnik, bababa SNURFLE blargh!"
    second = "blargh snurfle bababa grobnik"
    text = " ".join(
        [non_toxic_text(1, 30_000), first, non_toxic_text(2, 30_000), second]
    )
    toxic_row, clean_row = score_toxicity(
        documents(spark, [text, non_toxic_text(3, 60_000)]), model
    ).collect()
    assert [text[span.start : span.end] for span in toxic_row.passages] == [
        first,
        second,
    ]
    assert toxic_row.score > 0.7 and clean_row.score < 0.1 and clean_row.passages == []


def test_tokens_too_rare_to_broadcast_keep_their_scores(spark, model):
    join_model = fit_model(spark, TrainingConfig(min_rate=0.5))
    toxic_text = f"{non_toxic_text(1, 200)} Grobnik, SNURFLE blargh!"
    rows = [
        (None, toxic_text, "x"),
        (1, None, None),
        (2, "", "x"),
        (3, non_toxic_text(2, 200), "x"),
    ]
    rows += [(4, "blargh " * 3, "x")] * 2
    docs_df = frame(spark, rows, "doc_id bigint, text string, row string")
    actual, expected = (
        score_toxicity(docs_df, m).orderBy("doc_id").collect()
        for m in (join_model, model)
    )
    assert join_model.token_scores == {} and actual[0].score > 0.7
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in expected]
    )
    assert [toxic_text[span.start : span.end] for span in actual[0].passages] == [
        "Grobnik, SNURFLE blargh!"
    ]
    assert list(actual[0].asDict()) == [*docs_df.columns, "score", "passages"]
    assert sorted(map(tuple, drop_toxic(docs_df, join_model).collect())) == rows[1:4]
    assert score_toxicity(docs_df.limit(0), join_model).collect() == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scores_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    toxic_text = " ".join(INSULTS)
    rows = [
        (None, None, "x"),
        (1, "", None),
        (2, toxic_text, "x"),
        (2, toxic_text, "x"),
        (3, "?!", "x"),
    ]
    docs_df = frame(spark, rows, "doc_id bigint, text string, score string")
    null, empty, toxic, duplicate, punctuation = (
        row.score for row in score_toxicity(docs_df, model).collect()
    )
    assert 0 < null == empty == punctuation < 0.1 and 0.7 < toxic == duplicate <= 1
    assert list(map(tuple, drop_toxic(docs_df, model).collect())) == [
        *rows[:2],
        rows[4],
    ]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_model_without_labels_returns_neutral_scores(spark):
    docs_df = documents(spark, [" ".join(INSULTS), None])
    untrained_model = fit_toxicity(docs_df, frame(spark, [], LABEL_SCHEMA))
    assert [
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [0.5, 0.5]
