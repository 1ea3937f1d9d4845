"""Classification metrics as aggregates over a confusion table.

Every metric comes from one ``groupBy(group..., true, predicted).count()``,
whose size is bounded by groups x 3 x 3, so metrics for any number of rows,
models, schemes, splits or thresholds cost one partial aggregate over the
scored rows. Zero denominators give 0, as in common metric libraries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.functions.numeric import round_half_even


def argmax_level(p_low: str = "p_low", p_medium: str = "p_medium", p_high: str = "p_high") -> Column:
    """Most probable class; ties go to the first of high, low, medium."""
    lo, me, hi = F.col(p_low), F.col(p_medium), F.col(p_high)
    return (F.when((hi >= lo) & (hi >= me), F.lit("high"))
            .when(lo >= me, F.lit("low"))
            .otherwise(F.lit("medium")))


def threshold_level(t, p_low: str = "p_low", p_medium: str = "p_medium", p_high: str = "p_high") -> Column:
    """``high`` when P(high) >= t, else the larger of low and medium (low wins ties)."""
    tc = t if isinstance(t, Column) else F.lit(t)
    return (F.when(F.col(p_high) >= tc, F.lit("high"))
            .when(F.col(p_low) >= F.col(p_medium), F.lit("low"))
            .otherwise(F.lit("medium")))


def _classes() -> Column:
    return F.array(*[F.lit(c) for c in P.LEVELS])


def confusion(df: DataFrame, group: list[str], true: str, pred: str, times: str | None = None) -> DataFrame:
    """``group`` x true x predicted counts over the three levels, zero cells included.

    ``times`` names a column that says how many equal rows a row stands for.
    """
    counts = df.groupBy(*group, true, pred).agg((F.sum(times) if times else F.count(F.lit(1))).alias("rows"))
    groups = df.select(*group).distinct() if group else df.sparkSession.range(1).select()
    cells = (groups.select(*group, F.explode(_classes()).alias("true_level"))
             .select(*group, "true_level", F.explode(_classes()).alias("predicted_level")))
    c = counts.withColumnRenamed(true, "true_level").withColumnRenamed(pred, "predicted_level")
    return (cells.join(c, group + ["true_level", "predicted_level"], "left")
            .select(*group, "true_level", "predicted_level",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def class_stats(conf: DataFrame, group: list[str]) -> DataFrame:
    """Per group and class: support, predicted, true positives, precision, recall, F1."""
    by_true = conf.groupBy(*group, F.col("true_level").alias("class_name")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("true_level") == F.col("predicted_level"), F.col("rows")).otherwise(0)).alias("tp"))
    by_pred = conf.groupBy(*group, F.col("predicted_level").alias("class_name")).agg(
        F.sum("rows").alias("predicted"))
    s = by_true.join(by_pred, group + ["class_name"], "inner")
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    s = s.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return s.withColumn("f1", f1).select(*group, "class_name", F.col("support").cast("bigint").alias("support"),
                                         F.col("predicted").cast("bigint").alias("predicted"),
                                         F.col("tp").cast("bigint").alias("tp"), "precision", "recall", "f1")


def summary(stats: DataFrame, group: list[str], high: bool = False) -> DataFrame:
    """Accuracy, macro F1 (classes seen in truth or prediction) and weighted F1 per group.

    With ``high`` the precision, recall and F1 of class high are added.
    """
    present = (F.col("support") > 0) | (F.col("predicted") > 0)
    aggs = [
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.coalesce(F.try_divide(F.sum(F.when(present, F.col("f1")).otherwise(0.0)),
                                F.count_if(present).cast("double")), F.lit(0.0)).alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    ]
    if high:
        hi = F.col("class_name") == F.lit("high")
        aggs += [F.max(F.when(hi, F.col("precision"))).alias("high_precision"),
                 F.max(F.when(hi, F.col("recall"))).alias("high_recall"),
                 F.max(F.when(hi, F.col("f1"))).alias("high_f1")]
    return stats.groupBy(*group).agg(*aggs)


def report(stats: DataFrame, group: list[str]) -> DataFrame:
    """Per-class rows plus 'macro avg' (mean of the three) and 'weighted avg' (by support)."""
    per = stats.select(*group, "class_name", "precision", "recall", "f1", "support")
    tot = F.sum("support")
    macro = stats.groupBy(*group).agg(
        F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), tot.cast("bigint").alias("support"))
    weighted = stats.groupBy(*group).agg(
        F.lit("weighted avg").alias("class_name"),
        F.coalesce(F.try_divide(F.sum(F.col("precision") * F.col("support")), tot), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.sum(F.col("recall") * F.col("support")), tot), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), tot), F.lit(0.0)).alias("f1"),
        tot.cast("bigint").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def metrics(df: DataFrame, group: list[str], true: str, pred: str, high: bool = False, times: str | None = None) -> DataFrame:
    """Summary metrics of ``pred`` against ``true`` per ``group``; for ``times`` see :func:`confusion`."""
    return summary(class_stats(confusion(df, group, true, pred, times), group), group, high)


def calibration(df: DataFrame, group: list[str], true: str = "risk_level", bins: int = 10) -> DataFrame:
    """Stated confidences against how often they were right, in ``bins`` classes of equal width.

    Each row counts once per level. Bin 0 holds what is no probability, which has
    no mean. ``observed_share`` is the part of a bin's rows that truly have the level.
    """
    values = F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(f"p_{lv}").alias("p")) for lv in P.LEVELS]))
    rows = df.select(*group, true, values.alias("v")).select(*group, true, "v.level", "v.p")
    valid = F.coalesce(F.col("p").between(0, 1) & ~F.isnan("p"), F.lit(False))
    above = sum(((F.col("p") >= F.lit(k / bins)).cast("int") for k in range(1, bins)), F.lit(1))
    return (rows.withColumn("bin", F.when(valid, above).otherwise(0).cast("int")).groupBy(*group, "level", "bin")
            .agg(F.count("*").alias("rows"), F.avg(F.when(valid, F.col("p"))).alias("mean_confidence"),
                 F.avg(F.coalesce(F.col(true) == F.col("level"), F.lit(False)).cast("int")).alias("observed_share")))


def sweep(df: DataFrame, thresholds: list[float], true: str = "risk_level", dp: int = 6, times: str | None = None) -> DataFrame:
    """Metrics at each high-class threshold, rounded half-even to ``dp``.

    The thresholds are exploded from a literal array, so every threshold is
    evaluated in the same scan and the same aggregate. For ``times`` see :func:`confusion`.
    """
    t = df.select(true, "p_low", "p_medium", "p_high", *([times] if times else []),
                  F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold"))
    t = t.withColumn("predicted_level", threshold_level(F.col("threshold")))
    m = metrics(t, ["threshold"], true, "predicted_level", high=True, times=times)
    cols = ["accuracy", "macro_f1", "weighted_f1", "high_precision", "high_recall", "high_f1"]
    return m.select("threshold", *[round_half_even(F.col(c), dp).alias(c) for c in cols])


def choose_threshold(sweep_df: DataFrame, baseline: float = P.BASELINE_THRESHOLD,
                     max_drop: float = P.MAX_MACRO_F1_DROP) -> DataFrame:
    """The tuned threshold: best macro F1 among rows with higher high-recall than the
    baseline and macro F1 at most ``max_drop`` below it; else the best recall."""
    from pyspark.sql import Window
    w = Window.partitionBy(F.lit(1))
    is_base = F.abs(F.col("threshold") - F.lit(baseline)) < F.lit(1e-9)
    s = (sweep_df.withColumn("_b_rec", F.max(F.when(is_base, F.col("high_recall"))).over(w))
         .withColumn("_b_f1", F.max(F.when(is_base, F.col("macro_f1"))).over(w)))
    cand = (F.col("high_recall") > F.col("_b_rec")) & (F.col("macro_f1") >= F.col("_b_f1") - F.lit(max_drop))
    s = s.withColumn("_cand", F.coalesce(cand, F.lit(False)))
    s = s.withColumn("_any", F.max(F.col("_cand").cast("int")).over(w))
    s = s.where((F.col("_any") == 0) | F.col("_cand"))
    key = F.when(F.col("_any") == 1, F.col("macro_f1")).otherwise(F.col("high_recall"))
    best = s.orderBy(F.desc(key), F.asc("threshold")).limit(1)
    return best.select("threshold", "macro_f1", "high_recall",
                       F.when(F.col("_any") == 1, F.lit("constrained")).otherwise(F.lit("fallback")).alias("rule"))
