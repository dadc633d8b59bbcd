"""Small relational building blocks shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of 64-bit words in a key bitmap. Only nonzero words are broadcast, as (index, bits) pairs.
BITMAP_WORDS = 2**21


def optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, hiding the lineage of ``columns`` (default: all) from the optimizer.

    The columns pass through a single-row generator that blocks predicate pushdown and column
    pruning, which avoids repeating expensive work. Otherwise Spark would inline a JSON parse into
    every filter on its result, and optimize the plan separately for each consumer, preventing
    shuffle reuse.
    """
    barrier_columns = columns or df.columns
    other_columns = [name for name in df.columns if name not in barrier_columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*barrier_columns))))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension with one row per join key, tolerating key skew.

    Adaptive query execution broadcasts a small dimension and otherwise splits skewed partitions.
    Splitting requires both sides to be shuffled for this join. The optimizer barrier forces that
    shuffle, which Spark would skip for a dimension already aggregated by the join key.
    """
    return facts.join(optimizer_barrier(dimension), keys, how)


def split_by_key_bitmap(
    df: DataFrame,
    key_columns: Sequence[Column | str],
    lookup_keys: DataFrame,
    num_words: int = BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``lookup_keys`` and non-matches, without shuffling it.

    Only a bitmap of key hashes is broadcast, so its size is bounded regardless of the key count.
    The false positive rate grows with that count, reaching 7% at ten million keys. Rows with the
    same key always go to the same output, and matching is null-safe.
    """

    def hash_to_bit(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*columns)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
        )
        return F.pmod(F.shiftright(key_hash, 6), num_words), bit_mask

    word_index, bit_mask = hash_to_bit(lookup_keys.columns)
    bitmap = F.broadcast(
        lookup_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    word_index, bit_mask = hash_to_bit(key_columns)
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the greatest row per key by ``order_by``, with nulls sorting lowest.

    Partial aggregation reduces each task's rows before the shuffle, even for skewed keys.
    """
    max_row = F.max(F.struct(*dict.fromkeys([*order_by, *columns])))
    aggregated = df.groupBy(*keys).agg(max_row.alias("winner"))
    return aggregated.select(*keys, *(f"winner.{name}" for name in columns))


def with_range_number(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition rows about evenly and add the partition id as ``range_number``.

    Boundaries are sampled, so they are consistent within one evaluation of the result but may
    differ between evaluations.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.repartitionByRange(num_partitions, *order_by)
    return partitioned.withColumn("range_number", F.spark_partition_id())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the value of the first ``(condition, value)`` whose condition is true, else null."""
    case_expr = F.when(F.lit(False), None)
    for condition, value in cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer recognize it as empty."""
    return spark.createDataFrame([], schema).limit(0)


def names_to_dataframe(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create one row per name in a short list, such as the configured entities."""
    names_array = F.array(*map(F.lit, names)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(names_array).alias(column))
