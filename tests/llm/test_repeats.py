import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulkpi.llm.batches import lengths_to_offsets
from haulkpi.llm.fm_index import FMIndex
from haulkpi.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from haulkpi.llm.repeats import ShardingConfig, remove_duplicate_passages
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import apply_random_edits, prose, split
from tests.llm.frames import frame

SCHEMA = "doc_id bigint, text string"


def reference_result(rows, window_size):
    def sliding_windows(text):
        words = split(text)
        return enumerate(
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, words in sliding_windows(text):
            first_doc_ids.setdefault(words, doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, words in sliding_windows(text)
            if doc_id is not None and first_doc_ids[words] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(split(text)) if i not in removed_positions
        )
        yield doc_id, deduped_text, len(split(text)), len(removed_positions), frozenset(
            removed_positions
        )


def assert_matches_reference(result_df, rows, window_size):
    def expand_spans(spans):
        return frozenset(i for span in spans for i in range(*span))

    actual = [
        (r.doc_id, r.text, r.n_words, r.n_removed, expand_spans(r.removed))
        for r in result_df.collect()
    ]
    assert Counter(actual) == Counter(reference_result(rows, window_size))


@pytest.mark.parametrize("alphabet", [1, 2, 5, 40])
def test_matching_statistics_against_brute_force(alphabet):
    rng = random.Random(alphabet)
    passages = [
        bytes(rng.choices(range(alphabet), k=rng.randint(0, 40))) for _ in range(25)
    ]
    texts = [
        bytes(rng.choices(range(alphabet + 1), k=20)) for _ in range(10)
    ] + passages
    doc_ids, doc_id_limits = (
        [rng.randrange(9) for _ in sequences] for sequences in (passages, texts)
    )

    def flatten(sequences):
        return np.array(list(b"".join(sequences))), lengths_to_offsets(
            np.array(list(map(len, sequences)))
        )

    symbols, offsets = flatten(texts)
    index = FMIndex(*flatten(passages), np.array(doc_ids))
    match_lengths = index.matching_statistics(
        symbols, offsets[:-1], offsets[1:], np.array(doc_id_limits)
    )
    for text, limit, lengths in zip(texts, doc_id_limits, match_lengths):
        earlier_text = b"\xff".join(
            passage for passage, doc_id in zip(passages, doc_ids) if doc_id < limit
        )
        assert lengths[: len(text)].tolist() == [
            max(n for n in range(len(text) - i + 1) if text[i : i + n] in earlier_text)
            for i in range(len(text))
        ]


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(3, anchor_passages=4, shard_words=9000)],
)
def test_passage_deduplication_matches_reference(spark, sharding):
    original = prose(1, 400)
    boilerplate = prose(2, 70)
    long_text = prose(3, 40_000)
    texts = [original, original, original.upper(), original.replace(" ", " \t\n")]
    texts += [apply_random_edits(original, seed, 3) for seed in range(12)]
    texts += [
        f"{prose(10 + n, 5 * n)} {boilerplate} {prose(50 + n, 30)}" for n in range(15)
    ]
    texts += [
        prose(4, 49),
        prose(4, 49),
        prose(5, 50),
        prose(5, 51),
        f"{prose(6, 60)} " * 3,
    ]
    texts += [
        "la " * 400,
        "la " * 70,
        "la di " * 90,
        "di la " * 30,
        "x\xa0y " * 55,
        "x\xa0y " * 55,
    ]
    texts += [long_text, long_text[-900:], None, "", " "]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    rows = [
        *zip(ids, texts),
        (None, original),
        (ids[1], original),
        (ids[0], boilerplate),
    ]
    docs_df = frame(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["n_words", "spans"], F.lit("x"))
    )
    result_df = remove_duplicate_passages(docs_df, 50, sharding)
    assert result_df.columns == [
        "doc_id",
        "spans",
        "text",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert_matches_reference(result_df, rows, 50)


def test_short_windows_with_small_vocabulary(spark):
    rows = [(n, prose(n, 60, ["a", "b", "c"])) for n in range(40)]
    result_df = remove_duplicate_passages(
        frame(spark, rows, SCHEMA), 7, ShardingConfig(2, anchor_passages=40)
    )
    assert_matches_reference(result_df, rows, 7)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(frame(spark, [], SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = run_sql(REPEATED_PASSAGES_SQL, data_dir)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_passages(spark, str(data_dir)), expected)
