"""Tests for the corpus pipeline. All personal data is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from haulkpi.llm import near_duplicates
from haulkpi.llm.queries import SECRET_CONF_KEY
from haulkpi.llm.tables import SCHEMAS
from haulkpi.scratch import materialize
from haulkpi.session import session_defaults
from tests.llm.corpus import prose
from tests.llm.frames import frame
from tests.measuring import track_broadcast_rows

BENCHMARK_ITEM = prose(999, 30)
CLEAN_DOCS = [(n, prose(n, 80)) for n in range(60)]
TOXIC_DOCS = [
    (100 + n, f"{prose(100 + n, 40)} grobnik snurfle grobnik") for n in range(30)
]
EDGE_CASE_DOCS = [
    (200, prose(3, 80).replace(" ", "\n")),
    (201, f"{prose(201, 20_000)} {BENCHMARK_ITEM}"),
    (202, f"{prose(202, 30)} write to someone@example.com before 1 May 2020"),
    (203, None),
    (204, ""),
    (None, prose(205, 30)),
    CLEAN_DOCS[0],
]
ROWS = [
    (n, text, None, ["a", None][(n or 0) % 2], 0)
    for n, text in CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, int(n >= 100)) for n, _ in CLEAN_DOCS + TOXIC_DOCS]
    for name, rows in {
        "documents": ROWS,
        "labels": labels,
        "benchmark": [(0, BENCHMARK_ITEM)],
    }.items():
        pq.write_table(
            frame(spark, rows, SCHEMAS[name]).toArrow(), path / f"{name}.parquet"
        )
    with session_defaults(spark, {SECRET_CONF_KEY: "test secret"}):
        yield str(path)


def test_each_stage_drops_or_updates_expected_documents(spark, folder):
    docs_df, remaining_ids = frame(spark, ROWS, SCHEMAS["documents"]), Counter(
        row[0] for row in ROWS
    )
    dropped_ids_by_stage = [[n for n, _ in TOXIC_DOCS], [200, 204, 0], [201], []]
    colliding_columns = dict.fromkeys(
        ["score", "row", "matches", "replaced", "shard"], F.lit("x")
    )
    for (_, stage), dropped_ids in zip(STAGES, dropped_ids_by_stage):
        docs_df = materialize(
            stage(spark, docs_df.withColumns(colliding_columns), folder)
        )
        remaining_ids -= Counter(dropped_ids)
        assert docs_df.columns == DOCUMENT_COLUMNS
        assert Counter(row.doc_id for row in docs_df.collect()) == remaining_ids

    (changed_row,) = (row for row in docs_df.collect() if tuple(row) not in ROWS)
    assert "someone@" not in changed_row.text and "1 May 2020" not in changed_row.text
    assert (changed_row.doc_id, changed_row.n_chars) == (202, len(changed_row.text))


def test_run_returns_training_mix_of_retained_documents(spark, folder):
    mix_rows = corpus_pipeline.run(spark, folder).collect()
    sample_counts = Counter(row.doc_id for row in mix_rows)
    assert set(sample_counts) <= {*range(60), 202, 203, None} and set(
        sample_counts.values()
    ) <= {1, 2}
    word_count = sum(len((row.text or "").split()) for row in mix_rows)
    assert word_count == pytest.approx(1.5 * (60 * 80 + 37 + 30), abs=80)


def test_stages_return_empty_output_for_empty_input(spark, folder):
    for _, stage in STAGES:
        assert (
            stage(spark, frame(spark, [], SCHEMAS["documents"]), folder).collect() == []
        )


def test_deduplication_broadcast_size_is_bounded_by_document_count(spark, monkeypatch):
    broadcast_rows = track_broadcast_rows(monkeypatch, near_duplicates)
    rows = [(n, f"{prose(n // 2, 2000)} {n}", None, "a", 0) for n in range(40)]
    docs_df = frame(spark, rows, SCHEMAS["documents"])
    assert corpus_pipeline.keep_one_of_each_group(spark, docs_df, "").count() < len(
        rows
    )
    assert max(broadcast_rows, default=0) <= len(rows)
