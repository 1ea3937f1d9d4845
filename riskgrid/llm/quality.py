"""Quality filter: how surprising a text is to a language model of trusted texts.

An interpolated modified Kneser-Ney model of character n-grams is estimated
from texts known to be good. A text's perplexity is compared with those of
trusted texts in its own language that the model has not seen: beyond a high
quantile of them, the text is rejected. Symbol noise, shouting, broken tables
and wrong encodings are all unlike trusted prose and come out far above it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import ngrams
from riskgrid.llm.tables import join_ids, read, stored

ORDER = 5
QUANTILE = 0.99     # of trusted texts in a language
SLACK = 1.15        # a threshold lies this factor above that quantile
UNSEEN = math.log(1e-6)
PRIOR = 100         # characters of ordinary text that every text is taken to have besides its own


def score_quality(documents: DataFrame, trusted: DataFrame, order: int = ORDER, quantile: float = QUANTILE,
                  slack: float = SLACK, keep_text: bool = True) -> DataFrame:
    """Add ``perplexity``, ``threshold`` and ``kept`` to ``documents``.

    ``documents`` needs ``text`` and ``lang``; ``trusted`` has the same two
    columns. One trusted text in five, picked by its hash so that copies go
    together, sets the thresholds and is kept out of the model. A language
    without such texts gets the threshold of all languages together. Empty and
    null texts have no perplexity and are rejected. A few words say little about
    a text, so every text counts as if ``PRIOR`` ordinary characters came with it. If no text is trusted,
    nothing can be judged and all texts that aren't empty are kept. Other
    columns pass through, ``text`` only if asked for; the new ones replace
    columns of the same names.
    """
    documents = documents.drop("perplexity", "threshold", "kept")
    trusted = trusted.select("text", "lang").where("text <> ''")
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    model = stored(ngrams.kneser_ney(stored(ngrams.count_grams(trusted.where(~aside), order), "gram_counts"), order),
                   "trusted_model")

    def surprise(texts: DataFrame, keep_text: bool = False) -> DataFrame:
        return ngrams.score_texts(texts, model, order, UNSEEN, keep_text).withColumn("total", -F.col("total"))

    unseen = stored(surprise(trusted.where(aside)), "trusted_surprise")
    usual = unseen.agg(F.percentile_approx(F.col("total") / F.col("symbols"), 0.5)).first()[0] or 0.0
    perplexity = F.when(F.col("symbols") > 0,
                        F.exp((F.col("total") + PRIOR * usual) / (F.col("symbols") + PRIOR)))
    limit = F.percentile_approx(perplexity, quantile, 10000) * slack
    by_lang = unseen.groupBy(F.col("lang").alias("_lang")).agg(limit.alias("own"))
    overall = unseen.agg(limit).first()[0]
    names = [c for c in documents.columns if keep_text or c != "text"]
    return (surprise(documents, keep_text).withColumn("perplexity", perplexity)
            .join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .withColumn("threshold", F.coalesce("own", F.lit(overall).cast("double")))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.col("perplexity").isNotNull()))
            .select(*names, "perplexity", "threshold", "kept"))


def trusted_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the documents that a reviewer marked as good."""
    return join_ids(documents, labels.where("quality = 1").select("doc_id"), "left_semi").select("text", "lang")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every document: doc_id, lang, perplexity, threshold, kept."""
    documents = read(spark, folder, "documents")
    scored = score_quality(documents.select("doc_id", "lang", "text"),
                           trusted_texts(documents, read(spark, folder, "labels")), keep_text=False)
    return scored.select("doc_id", "lang", "perplexity", "threshold", "kept")
