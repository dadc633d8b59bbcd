"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Row limit for broadcasting ids and a few numeric columns instead of shuffling the documents.
MAX_BROADCAST_IDS = 2_000_000


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into an array of words, which is empty for null input."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_hash() -> Column:
    """Return a ``text_hash`` column that distinguishes different texts with the same id."""
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def uniform(*seeds: Column) -> Column:
    """Return a pseudo-random number in [0, 1) determined solely by the seeds."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / 2.0**53


def columns_not_in_schema(df: DataFrame, schema: StructType) -> list[str]:
    """Return the quoted names of the columns that are not in the schema, ignoring case."""
    field_names = {name.lower() for name in schema.names}
    return [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]


def with_struct_fields(
    df: DataFrame, struct_col: Column, schema: StructType
) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    A generator expression ensures the struct is evaluated once, even when filtering on its fields.
    """
    return df.select(*columns_not_in_schema(df, schema), F.inline(F.array(struct_col)))


def join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow table on ``doc_id``, broadcasting it if small to avoid shuffling documents."""
    is_small = ids.count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(ids) if is_small else ids, "doc_id", how)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
