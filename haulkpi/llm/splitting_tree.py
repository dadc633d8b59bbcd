"""Allocate exact quotas across shards as a uniform shuffle would, without moving any records.

The root node covers all shards and holds each source's full quota. Each node gives half of its
shards, and a proportional share of its slots, to each of its two children. The slot counts per
source are sampled from a multivariate hypergeometric distribution. As a result, quotas are met
exactly, shard sizes differ by at most one slot, and each source has one contiguous run per shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.columns import eval_once, uniform

# Sampling only considers outcomes within this multiple of (standard deviation + 1) of the mean.
# The remaining probability mass is smaller than rounding error.
_MAX_STDDEVS = 12

# Number of tree levels to expand before repartitioning the nodes across the cluster.
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split the ``quota`` of each ``source_number`` across the shards.

    Returns ``shard``, ``source_number``, ``first_slot`` and ``slots`` for each non-empty run of
    slots. Each node is a single row with one entry per source, so the source count must be small.
    """
    zero = F.lit(0).cast("bigint")
    run = F.struct(
        "source_number", zero.alias("first_slot"), F.col("quota").alias("slots")
    )
    nodes = quotas.agg(F.array_sort(F.collect_list(run)).alias("runs")).select(
        F.lit(0).alias("shard"), F.lit(num_shards).alias("shards"), "runs"
    )
    children = _split_node(seed)
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(2**level, 4096), "shard")
    return nodes.select("shard", F.inline("runs")).filter(F.col("slots") > 0)


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes when drawing ``draws`` of ``total`` items without replacement.

    Uses weighted reservoir sampling: each outcome is selected with its share of the cumulative
    probability so far, computed from the ratio between consecutive probabilities.
    """
    success_rate = F.coalesce(F.try_divide(successes, total), F.lit(0.0))
    margin = _MAX_STDDEVS * (F.sqrt(draws * success_rate * (1 - success_rate)) + 1)
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(draws * success_rate - margin)
    )
    upper_bound = F.least(successes, draws, F.ceil(draws * success_rate + margin))

    def make_state(selected: Column, probability: Column) -> Column:
        return F.struct(selected.alias("kept"), probability.alias("share"))

    def update_state(acc: Column, outcome: Column) -> Column:
        numerator = (successes - outcome + 1.0) * (draws - outcome + 1.0)
        odds = (
            acc["share"]
            * numerator
            / (outcome * (total - successes - draws + outcome + 0.0))
        )
        probability = F.when(acc["kept"].isNull(), 1.0).otherwise(odds / (1 + odds))
        selected = F.when(uniform(seed, outcome) < probability, outcome).otherwise(
            acc["kept"]
        )
        return make_state(selected, probability)

    initial_state = make_state(F.lit(None).cast("bigint"), F.lit(1.0))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["kept"]


def _split_node(seed: int) -> Column:
    """Return an array of a node's two children, or of the node itself if it covers one shard."""
    shard = F.col("shard")
    num_shards = F.col("shards")
    runs = F.col("runs")
    left_shards = F.shiftright(num_shards, 1)

    def make_node(first_shard: Column, count: Column, node_runs: Column) -> Column:
        return F.struct(
            first_shard.alias("shard"), count.alias("shards"), node_runs.alias("runs")
        )

    def make_left_run(run: Column, left_count: Column) -> Column:
        return run.withField("slots", left_count)

    def make_right_run(run: Column, left_count: Column) -> Column:
        shifted_run = run.withField("first_slot", run["first_slot"] + left_count)
        return shifted_run.withField("slots", run["slots"] - left_count)

    def make_children(left_counts: Column) -> Column:
        return F.array(
            make_node(shard, left_shards, F.zip_with(runs, left_counts, make_left_run)),
            make_node(
                shard + left_shards,
                num_shards - left_shards,
                F.zip_with(runs, left_counts, make_right_run),
            ),
        )

    total_slots = F.aggregate(
        runs["slots"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    left_slots = F.call_function("div", total_slots * left_shards, num_shards)
    node_seed = F.xxhash64(F.lit(seed), shard, num_shards)
    left_counts = _sample_multivariate_hypergeometric(
        runs["slots"], total_slots, left_slots, node_seed
    )
    return F.when(num_shards > 1, eval_once(left_counts, make_children)).otherwise(
        F.array(make_node(shard, num_shards, runs))
    )


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of items drawn from each category, conditioned on the preceding ones."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            remaining_items.alias("items"),
            remaining_draws.alias("draws"),
            samples.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        category_seed = F.xxhash64(seed, F.size(acc["taken"]))
        return eval_once(
            sample_hypergeometric(acc["items"], count, acc["draws"], category_seed),
            lambda sample: make_state(
                acc["items"] - count,
                acc["draws"] - sample,
                F.array_append(acc["taken"], sample),
            ),
        )

    initial_state = make_state(total, draws, F.array().cast("array<bigint>"))
    return F.aggregate(counts, initial_state, sample_category)["taken"]
