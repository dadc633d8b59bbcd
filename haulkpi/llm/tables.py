"""Read corpus tables from a folder that stores each as ``NAME.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.session import apply_defaults

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation split (a third of all documents)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for training, excluding the held-out split."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())
