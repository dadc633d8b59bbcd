"""Mix sources by target weight into training-ready shards, entirely in Spark SQL.

1. Each source gets a target word count based on its weight, capped by the epoch limit.
2. Its documents are sampled in a seeded random order, cycling until the target is met. Consecutive
   draws are grouped into blocks, giving each source an exact block quota.
3. A splitting tree distributes the quotas across shards as slot ranges. A per-source permutation
   maps slots to blocks, so every block is used exactly once.
4. Rows are randomly ordered within each shard.

Only ids and sizes are shuffled until the texts are requested.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.llm.columns import WORD_PATTERN, null_to_empty
from haulkpi.llm.splitting_tree import split_quotas
from haulkpi.operators.relational import first_match, join_dimension
from haulkpi.scratch import materialize

# Capped because each source adds a broadcast row and an entry in every splitting tree node.
MAX_SOURCES = 100_000

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = 2**61 - 1

# Maps a source's name and index to its weight. Indices start at 0, ordered by name, nulls last.
WeightFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixSettings:
    """Sampling and sharding settings for a mix.

    ``volume`` is the mix size as a multiple of the input size, and ``max_epochs`` caps the number
    of passes over any source. The shard count targets ``shard_words`` words per shard and is at
    least ``min_shards``. Draws are assigned to shards in blocks of ``block_documents``.
    """

    volume: float = 1.0
    max_epochs: float = 4.0
    min_shards: int = 16
    shard_words: int = 2**23
    block_documents: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.min_shards, self.shard_words, self.block_documents) < 1:
            raise ValueError("shards and blocks must have a positive size")
        if min(self.volume, self.max_epochs) < 0:
            raise ValueError("volume and max_epochs cannot be negative")


@dataclass(frozen=True)
class MixPlan:
    """The assignment of sampled documents to shards.

    ``placements`` has one row per document draw, with its ``epoch``, ``shard`` and ``position`` in
    that shard. An unsampled document has a single row in which those columns are null.
    """

    placements: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, and words sampled (``taken``)."""
        doc_cols = ["doc_id", "size", "source_size", "target", "source"]
        return (
            self.placements.groupBy("rank", *doc_cols)
            .agg(F.count("shard").alias("draws"))
            .select(
                *doc_cols[:-1], F.expr("size * draws").alias("taken"), "source", "draws"
            )
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return sampled documents with ``epoch`` and ``shard``, one shuffled partition per shard."""
        # Deduplicate before the join, since each duplicate row already has its own placements.
        keyed_docs = docs.drop("epoch", "shard").select(
            _document_key(), F.struct("*").alias("row")
        )
        sampled = self.placements.filter(F.isnotnull("shard"))
        return (
            join_dimension(
                sampled, keyed_docs.dropDuplicates(["identity"]), "identity", "inner"
            )
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("shard", "position")
            .select("row.*", "epoch", "shard")
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the mix to a new directory, with one Parquet file per shard."""
        self.rows(docs).write.parquet(path)


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | WeightFn,
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Compute how many times each document is sampled and assign each draw to a shard.

    Any part of a target above the epoch limit is redistributed to the other sources by weight.
    Documents are sampled whole, so a source misses its target by at most half a document. The
    result is deterministic for the same rows and settings, regardless of partitioning.

    A null ``source`` is treated as its own source, and sources without a positive weight are not
    sampled. Null or empty texts have size 0, and a source with only such texts is not sampled.
    Duplicate rows and rows with a null or duplicate ``doc_id`` each count as a document; rows with
    the same id, source and text are interchangeable. Empty input gives an empty mix. Other columns
    do not affect the plan and pass through ``MixPlan.rows``, except that ``epoch`` and ``shard``
    are overwritten.
    """
    word_count = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count, _document_key())
    )
    source_stats = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
    )
    source_count, total_size = source_stats.select(
        F.count("*"), F.sum("source_size")
    ).first()
    if source_count > MAX_SOURCES:
        raise ValueError(f"a mix takes up to {MAX_SOURCES} sources, not {source_count}")
    budget = settings.volume * (total_size or 0)
    num_shards = max(settings.min_shards, round(budget / settings.shard_words))

    weight_fn = weights if callable(weights) else _make_weight_fn(weights)
    targets = _with_targets(source_stats, weight_fn, budget, settings.max_epochs)
    joined = doc_sizes.join(
        F.broadcast(targets.withColumnRenamed("source", "name")),
        F.expr("source <=> name"),
    )
    draw_counts = materialize(_with_draw_counts(joined.drop("name"), settings.seed))
    return MixPlan(_assign_shards(draw_counts, num_shards, settings), num_shards)


def _document_key() -> Column:
    content_hash = F.xxhash64(F.isnull("text"), "text", F.isnull("source"), "source")
    return F.struct("doc_id", content_hash.alias("content")).alias("identity")


def _make_weight_fn(weights: Mapping[str | None, float]) -> WeightFn:
    return lambda source, _: first_match(
        (source.eqNullSafe(name), F.lit(float(weight)))
        for name, weight in weights.items()
    )


def _with_targets(
    source_stats: DataFrame, weight_fn: WeightFn, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``source_number`` and compute each source's ``target`` by water-filling.

    Sources saturate in order of their limit-to-weight ratio. Each prefix of saturated sources gives
    a candidate level, in words per unit of weight, at which the others share the remaining budget.
    The final level is the maximum of these candidates.
    """
    source_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    raw_weight = weight_fn(F.col("source"), F.col("source_number")).cast("double")
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_epochs)
    saturation_level = F.try_divide(limit, weight)
    saturated_words = (
        F.sum(limit).over(
            Window.orderBy(saturation_level.asc_nulls_last(), "source_number")
        )
        - limit
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(saturation_level.desc_nulls_first(), F.desc("source_number"))
    )
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return (
        source_stats.withColumn("source_number", source_number)
        .withColumn("weight", F.greatest(raw_weight, F.lit(0.0)))
        .withColumn("level", F.try_divide(budget - saturated_words, remaining_weight))
        .withColumn("target", F.least(limit, level * weight))
        .drop("weight", "level")
    )


def _with_draw_counts(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's random ``rank`` within its source and its number of ``draws``.

    A source with n documents is sorted in about sqrt(n) buckets, so no task sorts a whole source.
    """
    random_key = F.xxhash64(F.lit(seed), "identity")
    bucketed = docs.withColumn(
        "bucket", F.pmod(random_key, F.ceil(F.sqrt("documents")))
    )
    bucket_cols = ["source_number", "bucket"]

    source_window = Window.partitionBy("source_number").orderBy("bucket")
    bucket_offsets = (
        bucketed.groupBy(*bucket_cols)
        .agg(F.count("*").alias("members"), F.sum("size").alias("words"))
        .select(
            *bucket_cols,
            (F.sum("members").over(source_window) - F.col("members")).alias(
                "ranks_before"
            ),
            (F.sum("words").over(source_window) - F.col("words")).alias("words_before"),
        )
    )

    bucket_window = Window.partitionBy(*bucket_cols).orderBy(random_key, "identity")
    bucket_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    rank = F.col("ranks_before") + F.row_number().over(bucket_window) - 1
    midpoint = (
        F.col("words_before") + F.sum("size").over(bucket_window) - F.col("size") / 2
    )
    target = F.col("target")
    source_size = F.col("source_size")
    full_epochs = F.coalesce(F.floor(F.try_divide(target, source_size)), F.lit(0))
    draw_count = full_epochs + (midpoint < target - full_epochs * source_size).cast(
        "bigint"
    )
    return bucketed.join(bucket_offsets, bucket_cols).select(
        *docs.columns, rank.alias("rank"), draw_count.cast("int").alias("draws")
    )


def _assign_shards(
    draw_counts: DataFrame, num_shards: int, settings: MixSettings
) -> DataFrame:
    """Assign each draw to a block and each block to a shard."""
    block_size = F.lit(settings.block_documents)
    seed = F.lit(settings.seed)
    quotas = draw_counts.groupBy("source_number").agg(
        F.ceil(F.sum("draws") / block_size).alias("quota")
    )
    last_slot = F.col("first_slot") + F.col("slots") - 1
    permuted_slot = F.col("slot").cast("decimal(18, 0)") * _STRIDE + F.xxhash64(
        seed, "source_number"
    )
    blocks = (
        split_quotas(quotas, num_shards, settings.seed)
        .join(F.broadcast(quotas), "source_number")
        .withColumn("slot", F.explode(F.sequence("first_slot", last_slot)))
        .select(
            "source_number",
            F.pmod(permuted_slot, "quota").cast("bigint").alias("block"),
            "shard",
        )
    )

    epochs = F.when(F.col("draws") > 0, F.sequence(F.lit(0), F.col("draws") - 1))
    draw_index = F.col("epoch") * F.col("documents") + F.col("rank")
    draws = draw_counts.withColumn("epoch", F.explode_outer(epochs)).withColumn(
        "block", F.call_function("div", draw_index, block_size)
    )
    position = F.when(
        F.isnotnull("shard"), F.xxhash64(seed, "source_number", draw_index)
    )
    return (
        join_dimension(draws, blocks, ["source_number", "block"])
        .withColumn("position", position)
        .drop("documents", "draws")
    )
