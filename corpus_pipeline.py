"""Five-stage pipeline from raw documents to a shuffled training mix. Part of ``haulkpi.llm``.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` is the full output of the previous stage, and
``sf_dir`` is the directory of corpus tables, which supplies the labels and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm.decontamination import drop_contaminated
from haulkpi.llm.near_duplicates import drop_near_duplicates
from haulkpi.llm.pseudonyms import pseudonymize
from haulkpi.llm.queries import (
    get_pseudonym_secret,
    train_toxicity_model,
    build_training_mix,
)
from haulkpi.llm.tables import read_corpus_table
from haulkpi.llm.toxicity import drop_toxic
from haulkpi.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    Text is never truncated, and null or empty text is kept. Duplicate rows are kept or dropped
    together, and nulls in other columns have no effect. Extra columns are dropped, and empty input
    produces empty output.
    """
    return drop_toxic(
        docs.select(DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster.

    Documents are linked by SimHash (3-word shingles, Hamming distance of at most 2). Text is never
    truncated, and null and empty texts form one cluster. Duplicate rows collapse to one, and null
    IDs sort last. Extra columns are dropped, and empty input produces empty output.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Text is never truncated, and null or empty text is kept. Duplicate rows are kept or dropped
    together, and nulls in other columns have no effect. Extra columns are dropped, and empty input
    produces empty output.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` for the affected rows.

    All rows are kept, including duplicates, and null or empty text is unchanged. Text is never
    truncated. Extra columns are dropped, and empty input produces empty output.
    """
    pseudonymized = pseudonymize(
        docs.select(DOCUMENT_COLUMNS), get_pseudonym_secret(spark)
    )
    n_chars = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document sample, with its ``epoch`` and ``shard``, shuffled within shards.

    A null source is treated as its own source, and null or empty text has zero words. Long
    documents are sampled whole, and duplicate rows count separately. Extra columns are dropped,
    and empty input produces empty output.
    """
    documents = docs.select(DOCUMENT_COLUMNS)
    return build_training_mix(documents).rows(documents)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", reject_contaminated),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` documents, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
