"""Score document quality by perplexity under a language model trained on trusted text.

The model fits some languages better than others, so documents are only ranked within their own
language. See Wenzek et al., "CCNet" (2020).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.llm.kneser_ney import TrigramModel
from haulkpi.operators.relational import join_dimension
from haulkpi.scratch import materialize

# Log perplexity is ranked in buckets of width 0.001, which yields a few thousand buckets per
# language regardless of the number of documents.
_STEPS_PER_NAT = 1000


def classify_quality(
    docs: DataFrame, model: TrigramModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``percentile`` and ``keep`` for every row.

    ``percentile`` is the fraction of rows in the same language with a lower perplexity, and
    ``keep`` is true if it is below ``keep_quantile``. Perplexities within 0.1% of each other may
    tie, and tied rows get the same ``keep`` value.

    Texts are never truncated; a null or empty text is scored by the probability of an immediate
    end of text. Rows with a null ``lang`` form their own group. Rows with the same ``doc_id`` get
    the combined perplexity of their texts, so exact duplicates score the same as a single row. A
    row with a null ``doc_id`` has a null perplexity and is not kept. Empty input returns no rows.
    Other columns are ignored.
    """
    entropy = -F.col("log_likelihood") / F.col("events")
    bucket = F.floor(entropy * _STEPS_PER_NAT).alias("step")
    scored = materialize(
        join_dimension(
            docs.select("doc_id", "lang"), model.log_likelihoods(docs), "doc_id"
        ).select(
            "doc_id",
            F.struct("lang", bucket).alias("place"),
            F.exp(entropy).alias("perplexity"),
        )
    )

    lang_window = Window.partitionBy("place.lang")
    lower_count = F.sum("count").over(lang_window.orderBy("place.step")) - F.col(
        "count"
    )
    bucket_counts = scored.filter(F.isnotnull("perplexity")).groupBy("place").count()
    ranked = bucket_counts.select(
        "place", (lower_count / F.sum("count").over(lang_window)).alias("percentile")
    )
    keep = F.coalesce(F.col("percentile") < keep_quantile, F.lit(False))
    return join_dimension(scored, ranked, "place").select(
        "doc_id", "place.lang", "perplexity", "percentile", keep.alias("keep")
    )
