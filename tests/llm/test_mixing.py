import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulkpi.llm.mixing import MixSettings, plan_mix
from haulkpi.llm.queries import build_training_mix
from haulkpi.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.corpus import prose, split
from tests.llm.frames import frame

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["Z"] * 20 + ["a"] * 300 + ["b"] * 90 + ["é"] * 150 + [None] * 60
ROWS = [
    (n, prose(n, random.Random(n).randint(0, 30)), name)
    for n, name in enumerate(SOURCES)
]


def reference_targets(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining_budget = budget - sum(max_epochs * sizes[name] for name in capped)
        scale = remaining_budget / sum(
            weights[name] for name in sizes if name not in capped
        )
        over_cap = {
            name for name in sizes if scale * weights[name] > max_epochs * sizes[name]
        }
        if over_cap <= capped:
            return {
                name: min(scale * weights[name], max_epochs * sizes[name])
                for name in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return build_training_mix(frame(spark, ROWS, SCHEMA))


def test_sources_meet_redistributed_targets(mix):
    sizes = Counter()
    sampled_words = Counter()
    usage = mix.usage().collect()
    for _, text, source in ROWS:
        sizes[source] += len(split(text))
    weights = {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert sorted(row.doc_id for row in usage) == list(range(len(ROWS)))
    for row in usage:
        assert (row.size, row.source_size) == (
            len(split(ROWS[row.doc_id][1])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.draws * row.size and row.draws <= 2
        assert abs(row.draws - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[name] - targets[name]) <= 15 for name in sizes)


def test_sharding_keeps_blocks_intact_and_is_balanced_and_deterministic(spark, mix):
    columns = ["doc_id", "epoch", "source", "block", "shard", "position"]
    placements = mix.placements.filter("epoch is not null").select(columns).collect()
    shard_assignments = {(row.source, row.block, row.shard) for row in placements}
    assert len(shard_assignments) == len(
        {(source, block) for source, block, _ in shard_assignments}
    )
    block_counts = Counter(shard for _, _, shard in shard_assignments)
    assert (
        sorted(block_counts) == list(range(16))
        and max(block_counts.values()) - min(block_counts.values()) <= 1
    )

    reordered_mix = build_training_mix(frame(spark, ROWS[::-1], SCHEMA).repartition(5))
    assert set(
        reordered_mix.placements.filter("epoch is not null").select(columns).collect()
    ) == set(placements)


def test_shards_are_written_as_shuffled_files(spark, mix, tmp_path):
    mix.write(frame(spark, ROWS, SCHEMA), str(tmp_path / "mix"))
    rows = (
        spark.read.parquet(str(tmp_path / "mix"))
        .select("*", "_metadata.file_name")
        .collect()
    )
    files = {(row.file_name, row.shard) for row in rows}
    assert len(files) == len(dict(files)) == 16
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert all((row.doc_id, row.text, row.source) == ROWS[row.doc_id] for row in rows)
    sources = [row.source for row in rows if row.shard == 0]
    assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 4


@pytest.mark.parametrize("shards", [1, 67])
def test_split_quotas_covers_each_quota_without_gaps_or_overlaps(spark, shards):
    quotas = [(0, 5_000_000), (1, 3), (2, 0), (3, 1_000)]
    slot_ranges_df = split_quotas(
        frame(spark, quotas, "source_number int, quota bigint"), shards, seed=1
    )
    per_source, per_shard = Counter(), Counter()
    for slot_range in sorted(slot_ranges_df.collect()):
        assert slot_range.first_slot == per_source[slot_range.source_number]
        per_source[slot_range.source_number] += slot_range.slots
        per_shard[slot_range.shard] += slot_range.slots
    assert per_source == Counter(dict(quotas))
    assert (
        len(per_shard) == shards
        and max(per_shard.values()) - min(per_shard.values()) <= 1
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (
        F.lit(number).cast("bigint") for number in (20, 13, 10)
    )
    counts_df = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(population, successes, draws, F.col("id")))
        .count()
    )
    frequencies = {outcome: count / 20_000 for outcome, count in counts_df.collect()}
    expected = {
        k: math.comb(13, k) * math.comb(7, 10 - k) / math.comb(20, 10)
        for k in range(3, 11)
    }
    assert frequencies == pytest.approx(expected, abs=0.01)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = prose(0, 50_000)
    rows = [
        (None, "a b", "s"),
        (1, "c", "s"),
        (1, "c", "s"),
        (2, None, "empty"),
        (3, long_text, None),
    ]
    rows += [(4, "not wanted", "unlisted")]
    docs_df = frame(spark, rows, SCHEMA).withColumns(
        {"shard": F.lit("x"), "size": F.lit(-1)}
    )
    edge_case_mix = plan_mix(
        docs_df, {"s": 1, "empty": 1, None: 1}, MixSettings(volume=9, max_epochs=2)
    )
    usage_counts = Counter(
        (row.doc_id, row.taken) for row in edge_case_mix.usage().collect()
    )
    assert usage_counts == {
        (None, 4): 1,
        (1, 2): 2,
        (2, 0): 1,
        (3, 100_000): 1,
        (4, 0): 1,
    }
    sample_counts = Counter(
        (row.doc_id, row.size) for row in edge_case_mix.rows(docs_df).collect()
    )
    assert sample_counts == {(None, -1): 2, (1, -1): 4, (3, -1): 2}
    assert build_training_mix(docs_df.limit(0)).usage().collect() == []
