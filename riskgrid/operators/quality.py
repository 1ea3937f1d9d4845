"""Data-quality checks. Each returns a table of violations (empty when clean).

``require`` turns a violation table into a stage gate: it counts the
violations, logs a bounded sample and raises only when asked to.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("riskgrid.quality")


class ValidationError(RuntimeError):
    """A stage gate found violations and was told to stop."""


@dataclass
class CheckResult:
    name: str
    violations: int
    sample: list = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return self.violations == 0


def require(violations: DataFrame, name: str, strict: bool = False,
            results: list | None = None, sample_rows: int = 10) -> CheckResult:
    """Count violations; log them, record them in ``results``, raise if ``strict``."""
    n = violations.count()
    sample = [r.asDict() for r in violations.limit(sample_rows).collect()] if n else []
    res = CheckResult(name, n, sample)
    if results is not None:
        results.append(res)
    if n:
        log.warning("check %s: %d violation(s), e.g. %s", name, n, sample[:3])
        if strict:
            raise ValidationError(f"check {name} failed with {n} violation(s): {sample[:3]}")
    return res


def check_cardinality(df: DataFrame, expected_rows: Column | int, keys: list[str]) -> DataFrame:
    """One row: expected_rows, actual_rows, distinct_keys and ok (all three equal)."""
    exp = expected_rows if isinstance(expected_rows, Column) else F.lit(expected_rows)
    key = F.struct(*[F.col(k) for k in keys])
    agg = df.agg(F.count(F.lit(1)).alias("actual_rows"), F.count_distinct(key).alias("distinct_keys"))
    return agg.select(exp.cast("bigint").alias("expected_rows"), "actual_rows", "distinct_keys",
                      ((F.col("actual_rows") == exp) & (F.col("distinct_keys") == exp)).alias("ok"))


def check_unique_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once, with their occurrences."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_domain(df: DataFrame, col: str, expected: list, as_text: bool = True) -> DataFrame:
    """Both set differences between observed non-null values and the expected domain.

    Rows ``(column_name, value, issue)`` with issue 'unexpected' or 'missing'.
    """
    observed = df.select(F.col(col).cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    spark = df.sparkSession
    domain = spark.createDataFrame([(str(v),) for v in expected], T.StructType([T.StructField("value", T.StringType())]))
    unexpected = observed.join(domain, "value", "left_anti").withColumn("issue", F.lit("unexpected"))
    missing = domain.join(observed, "value", "left_anti").withColumn("issue", F.lit("missing"))
    return (unexpected.unionByName(missing)
            .select(F.lit(col).alias("column_name"), "value", "issue"))


def check_group_completeness(df: DataFrame, group: str, member: str,
                             groups: DataFrame, members: DataFrame) -> DataFrame:
    """Per group, expected members without a row ('absent') and unexpected ones ('extra').

    ``groups`` and ``members`` are one-column tables of the expected values.
    The expected pairs come from exploding the list of members per group.
    """
    mem = members.select(F.col(member)).distinct()
    arr = mem.agg(F.collect_list(F.col(member)).alias("m")).scalar()
    expected = groups.select(group).distinct().select(group, F.explode(arr).alias(member))
    observed = df.select(group, member).distinct()
    absent = expected.join(observed, [group, member], "left_anti").withColumn("issue", F.lit("absent"))
    extra = observed.join(expected, [group, member], "left_anti").withColumn("issue", F.lit("extra"))
    return absent.unionByName(extra)


def blank(c: Column) -> Column:
    """NULL, empty or all-white-space text."""
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s+", "") == F.lit(""))


def check_not_missing(df: DataFrame, cols: list[str] | None = None,
                      text_keys: list[str] | None = None) -> DataFrame:
    """Per column: NULL cells (and, for ``text_keys``, empty strings) with ok flag.

    One aggregate over the table, then an unpivot of the per-column counts.
    """
    cols = cols or df.columns
    text_keys = set(text_keys or [])
    counts = df.agg(*[
        F.count_if(blank(F.col(c)) if c in text_keys else F.col(c).isNull()).alias(c) for c in cols
    ])
    long = counts.unpivot([], cols, "column_name", "violations")
    return long.select("column_name", F.col("violations").cast("bigint").alias("violations"),
                       (F.col("violations") == 0).alias("ok"))


def check_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column, non-null values that do not parse as numbers."""
    counts = df.agg(*[
        F.count_if(F.col(c).isNotNull() & F.col(c).cast("string").try_cast("double").isNull()).alias(c)
        for c in cols
    ])
    return counts.unpivot([], cols, "column_name", "violations").where(F.col("violations") > 0)
