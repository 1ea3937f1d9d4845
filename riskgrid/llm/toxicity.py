"""Toxicity scores from two class-conditional Kneser-Ney models.

One model of character n-grams is estimated from toxic texts and one from
ordinary texts. Both back off to the counts of all labelled texts together, so
a rare expression says nothing unless one class really uses it more. The
log-likelihoods of each passage under the two models are compared per
character, and a text is as toxic as its most toxic passage: a few insults
stand out in a long text as they do in a short one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import ngrams
from riskgrid.llm.tables import join_ids, map_texts, read, stored

ORDER = 5
PASSAGE = 10           # characters over which likelihoods are compared
BINS = 400             # classes of the ratio to which the final curve is fitted


def ratio_model(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Log-likelihood ratio of toxic to ordinary text per n-gram, from counts (gram, toxic, n)."""
    pooled = stored(counts.groupBy("gram").agg(F.sum("n").alias("n")), "shared_counts")
    shared = (ngrams.kneser_ney(pooled, order).where(F.length("gram") == order)
              .select("gram", F.exp("value").alias("p"), F.col("n").alias("n_both")))
    shares = stored(ngrams.discounted(counts, ("toxic",)), "class_shares")

    def of(toxic: int, column: str, absent: float):
        return F.coalesce(F.max(F.when(F.col("toxic") == toxic, F.col(column))), F.lit(absent))

    contexts = shares.groupBy("context").agg(of(1, "left", 1.0).alias("left1"), of(0, "left", 1.0).alias("left0"))
    return (shares.groupBy("gram", "context").agg(of(1, "share", 0.0).alias("share1"), of(0, "share", 0.0).alias("share0"))
            .join(contexts, "context").join(shared, "gram")
            .select("gram", F.log((F.col("share1") + F.col("left1") * F.col("p"))
                                  / (F.col("share0") + F.col("left0") * F.col("p"))).alias("value"),
                    F.col("n_both").alias("n")))


def with_rare_values(texts: DataFrame, rare: DataFrame, order: int) -> DataFrame:
    """Add ``own``: the n-grams of ``text`` that are among the ``rare`` ones, with their values.

    The model's rare n-grams stay distributed; a bit table of fixed size keeps
    most other n-grams out of the join. Equal texts have equal hashes, and a
    value belongs to its n-gram alone, so texts that share a hash by chance
    only get entries they don't need.
    """
    rare = stored(rare.select("gram", "value"), "rare_ratios")
    marks = texts.sparkSession.sparkContext.broadcast(ngrams.rare_marks(rare))
    texts = texts.withColumn("_text", F.xxhash64("text"))

    def candidates(part):
        found = [set() for _ in range(part.num_rows)]
        for codes, owner, ends in ngrams.blocks(part.column("text").to_pylist(), order, ngrams.SCORE_BLOCK):
            for end in ends[ngrams.is_marked(marks.value, ngrams.keys(codes, order)[-1][ends])]:
                found[owner[end]].add(codes[end + 1 - order:end + 1].tobytes().decode("utf-32-le", "surrogatepass"))
        return [pa.array([list(grams) for grams in found], pa.list_(pa.string()))]

    own = (map_texts(texts.select("_text", "text"), candidates, ["_text"], "grams array<string>")
           .select("_text", F.explode("grams").alias("gram")).distinct().join(rare, "gram")
           .groupBy("_text").agg(F.collect_list(F.struct("gram", "value")).alias("own")))
    return texts.join(own, "_text", "left").drop("_text")


def peak_ratios(texts: DataFrame, model: DataFrame, order: int = ORDER, passage: int = PASSAGE,
                head_grams: int = ngrams.HEAD_GRAMS) -> DataFrame:
    """Add ``ratio``: the highest log-likelihood ratio per character of any passage in ``text``.

    Upper and lower case are alike. Empty and null texts have ratio 0. Every
    n-gram of the model counts: up to ``head_grams`` frequent ones are sent to
    all tasks, the others are joined to the texts that hold them.
    """
    frequent, rare = ngrams.frequent_grams(model, head_grams)
    shared = texts.sparkSession.sparkContext.broadcast(ngrams.lookup(frequent))
    kept = [c for c in texts.columns if c not in ("text", "ratio")]
    texts = texts.select(*kept, F.lower("text").alias("text"))
    rare_joined = rare is not None
    if rare_joined:
        texts = with_rare_values(texts, rare, order)

    def score(part):
        known, peak = shared.value, np.full(part.num_rows, -np.inf)
        own = None
        if rare_joined:
            entries = part.column("own").flatten()
            grams, values = (entries.field(i).to_pylist() for i in (0, 1))
            key, first = np.unique(ngrams.gram_keys(grams), return_index=True)
            own = ngrams.Lookup(key, np.array(values, np.float32)[first], np.zeros(len(key), np.float32))
        for codes, owner, ends in ngrams.blocks(part.column("text").to_pylist(), order, ngrams.SCORE_BLOCK):
            key = ngrams.keys(codes, order)[-1][ends]
            gain = known.get(key)[:, 0].astype(float)
            if own is not None:
                gain = np.where(np.isnan(gain), own.get(key)[:, 0], gain)
            gain = np.nan_to_num(gain)
            if not len(gain):
                continue
            _, first, size = np.unique(owner[ends], return_index=True, return_counts=True)
            so_far = np.concatenate([[0.0], np.cumsum(gain)])
            at = np.arange(len(gain))
            begin = np.maximum(at + 1 - passage, np.repeat(first, size))
            best = np.maximum.reduceat((so_far[at + 1] - so_far[begin]) / passage, first)
            np.maximum.at(peak, owner[ends][first], best)
        return [np.where(np.isfinite(peak), peak, 0.0)]

    return map_texts(texts, score, kept, "ratio double")


def fit_curve(ratios: pd.DataFrame) -> tuple[float, float]:
    """Intercept and slope of the logistic curve from ``ratio`` to the share of ``toxic`` among ``n`` texts."""
    x, n, toxic = (ratios[c].to_numpy(float) for c in ("ratio", "n", "toxic"))
    x = np.stack([np.ones(len(x)), x], 1)
    w, ridge = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + ridge, x.T @ (toxic - n * p) - ridge @ w)
        w += step * min(1.0, 2 / max(1e-9, np.abs(step).max()))
    return float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, labelled: DataFrame, order: int = ORDER) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to ``documents``, judged by ``text`` alone.

    ``labelled`` has ``text`` and ``toxic`` (1, 0; rows with null there are left
    out). One labelled text in five, picked by its hash, fits the curve from
    ratios to probabilities; the others give the counts. Empty and null texts
    get the score of a text that speaks for neither class. Without any labelled
    text every score is 0.5. ``text`` is dropped. Other columns pass through; the
    new ones replace columns of the same names.
    """
    documents = documents.drop("score", "predicted", "ratio")
    labelled = labelled.select(F.lower("text").alias("text"), F.col("toxic").cast("int")).where("toxic is not null")
    aside = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = stored(ngrams.count_grams(labelled.where(~aside), order, ("toxic",)), "class_counts")
    model = stored(ratio_model(counts, order), "toxicity_model")
    # The curve is fitted to the counts of a few hundred classes; the texts stay where they are.
    known = peak_ratios(labelled.where(aside), model, order)
    bins = (known.groupBy((F.round(F.greatest(F.least("ratio", F.lit(4.0)), F.lit(-4.0)) * (BINS / 8)) / (BINS / 8)).alias("ratio"))
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas())
    start, slope = fit_curve(bins)
    return (peak_ratios(documents, model, order)
            .withColumn("score", 1 / (1 + F.exp(-(start + slope * F.col("ratio")))))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("ratio"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    Documents whose ``held_out`` is true (one id in five, by checksum) were not
    used for learning, so their labels can measure the scores.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(documents, join_ids(documents, labels, "inner").select("text", "toxic"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
