"""Queries that run each corpus operator with production settings on a folder of corpus tables.

Constants ending in ``_SQL`` are plain DuckDB reference implementations of the corresponding
queries. They expect views named after the tables.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm.columns import join_on_doc_id
from haulkpi.llm.decontamination import find_benchmark_items
from haulkpi.llm.kneser_ney import fit_trigram_model
from haulkpi.llm.main_text import extract_main_text
from haulkpi.llm.mixing import MixPlan, MixSettings, plan_mix
from haulkpi.llm.near_duplicates import find_near_duplicate_groups
from haulkpi.llm.pseudonyms import pseudonymize
from haulkpi.llm.quality import classify_quality
from haulkpi.llm.repeats import remove_duplicate_passages
from haulkpi.llm.tables import is_held_out, read_corpus_table, read_training_labels
from haulkpi.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from haulkpi.llm.url_filter import Rule, filter_urls

SECRET_CONF_KEY = "spark.haulkpi.pseudonyms.secret"

# Public placeholder for trying things out. Never use it in production.
_SAMPLE_SECRET = "sample secret"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(volume=1.5, max_epochs=2.0)

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the Spark config, or warn and fall back to the public sample one."""
    if secret := spark.conf.get(SECRET_CONF_KEY, None):
        return secret
    warnings.warn(
        f"{SECRET_CONF_KEY} is not set, so anyone can reverse pseudonyms", stacklevel=2
    )
    return _SAMPLE_SECRET


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the held-out set."""
    documents = read_corpus_table(spark, folder, "documents")
    return fit_toxicity(documents, read_training_labels(spark, folder))


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan the training mix, assigning ``SOURCE_WEIGHTS`` round-robin to sources sorted by name."""

    def get_source_weight(_: Column, source_number: Column) -> Column:
        return F.lit(list(SOURCE_WEIGHTS))[source_number % len(SOURCE_WEIGHTS)]

    return plan_mix(docs, get_source_weight, MIX_SETTINGS)


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the number of replacements."""
    documents = read_corpus_table(spark, folder, "documents")
    return pseudonymize(documents, get_pseudonym_secret(spark)).select(
        "doc_id", "text", F.size("replaced").cast("bigint").alias("n_replaced")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page with boilerplate removed."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_corpus_table(spark, folder, "documents")).usage()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    documents = read_corpus_table(spark, folder, "documents")
    doc_matches = find_benchmark_items(
        documents, read_corpus_table(spark, folder, "benchmark")
    )
    max_similarity = F.array_max("matches.similarity")
    closest = F.get(
        F.filter("matches", lambda match: match["similarity"] == max_similarity), 0
    )
    return doc_matches.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("bigint").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        F.coalesce(max_similarity, F.lit(0.0)).alias("similarity"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic passages."""
    documents = read_corpus_table(spark, folder, "documents")
    return score_toxicity(documents, train_toxicity_model(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").cast("bigint").alias("n_passages"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts and text hashes after removing 50-word passages seen in earlier documents."""
    return remove_duplicate_passages(
        read_corpus_table(spark, folder, "documents")
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
  SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS passage
  FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
  SELECT *, size = 50 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
  FROM windows
), marked AS (
  SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule, if any."""
    verdicts = filter_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)
    return verdicts.drop("url")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model fit on those labelled good."""
    documents = read_corpus_table(spark, folder, "documents")
    high_quality_ids = (
        read_training_labels(spark, folder)
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    return classify_quality(
        documents,
        fit_trigram_model(join_on_doc_id(documents, high_quality_ids, "left_semi")),
    )
