"""Quality filter that rejects documents with high perplexity under a model of trusted text.

Perplexity varies far more between languages than within them, so each language has its own
threshold, as in Wenzek et al., "CCNet: Extracting High Quality Monolingual Datasets" (LREC 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from shelfmark.llm import kneser_ney
from shelfmark.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    sample_labelled_documents,
)
from shelfmark.workspace import materialize, settle

# Bucket log10 perplexity into thousandths so that an exact quantile needs little memory.
RANK_STEPS = 1000


def train_on_trusted(
    docs: DataFrame,
    labels: DataFrame,
    max_trusted_docs: int | None = None,
    order: int = 3,
) -> kneser_ney.KneserNeyModel:
    """Train a model on the distinct texts of documents whose ``quality`` in ``labels`` is 1.

    For quick experiments, ``max_trusted_docs`` samples that many documents by id hash.
    """
    trusted_df = sample_labelled_documents(
        docs, labels.filter("quality = 1"), "quality", max_trusted_docs
    )
    return kneser_ney.train(trusted_df.select("text"), order)


def classify_documents(
    docs: DataFrame, model: kneser_ney.KneserNeyModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for each row.

    Each language's threshold is the lowest log10 perplexity bucket that retains ``keep_quantile``
    of all its rows; ties at the threshold are kept. Null ``lang`` forms its own group. Null or
    empty text is scored as a single end token, and text without words is always rejected. Long text
    is never truncated. Duplicate rows are counted separately, other columns are ignored, and empty
    input produces an empty result.
    """
    texts_df = select_id_and_text(docs, "lang").withColumn(
        "id", xxhash64("doc_id", "text")
    )
    log_probs_df = kneser_ney.log_probabilities(texts_df.select("id", "text"), model)
    scored_df = settle(
        texts_df.withColumn("has_words", col("text").rlike(r"\S"))
        .join(log_probs_df, "id")
        .selectExpr(
            "doc_id",
            "has_words",
            "struct(lang) AS language",
            "power(10, -log10_prob / n_tokens) AS perplexity",
            f"ceil(round(-log10_prob / n_tokens * {RANK_STEPS}, 6)) AS step",
        )
    )
    quantile_expr = (
        f"percentile_disc({keep_quantile}) WITHIN GROUP (ORDER BY step) AS last_step"
    )
    thresholds_df = scored_df.groupBy("language").agg(expr(quantile_expr))
    return scored_df.join(
        broadcast_if_small(materialize(thresholds_df)), "language"
    ).selectExpr(
        "doc_id",
        "language.lang",
        "perplexity",
        f"power(10, last_step / {RANK_STEPS}) AS threshold",
        "has_words AND step <= last_step AS kept",
    )
