"""Jobs that explain scenarios with rule-based factors and list their context facts.

Explanations depend only on the grid row, never on a model, and no rule looks
at the day. So the factors are found on the grid without its day axis, a
seventh of its rows, and then repeated for every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.operators import explain as X
from riskgrid.operators import scenarios as S
from riskgrid.operators import serving as SV
from riskgrid.plans import requests as RQ
from riskgrid.plans import scenarios as SC


def explained_grid(base: DataFrame, rules: list[tuple[str, list]], partitions: int | None = None) -> DataFrame:
    """The three factor lists of every scenario of the city x category table ``base``."""
    g = S.scored_without_days(base, partitions).withColumn(
        "street_light_available", F.when(F.col("street_light_count_2km") > 0, F.lit(1)).otherwise(F.lit(0)))
    found = X.explain(g, rules, [c for c in SC.GRID_KEY if c != "day_of_week"])
    return S.expand_days(found).select(*SC.GRID_KEY, *X.KINDS.values())


def explain_factors(spark: SparkSession, base: str) -> DataFrame:
    """Per scenario: risk, mitigating and limitation factors of the serving rule set."""
    return explained_grid(SC.base_df(spark, base), X.SERVING_RULES, SC.default_partitions(spark))


def explain_factors_brief(spark: SparkSession, base: str) -> DataFrame:
    """Per scenario: the same three lists from the batch rule set (other cut-offs and order)."""
    return explained_grid(SC.base_df(spark, base), X.BRIEF_RULES, SC.default_partitions(spark))


def context_facts(spark: SparkSession, base: str) -> DataFrame:
    """The facts shown beside each request that names a scenario, whatever its case: 18 for one client, 16 for the other."""
    asked = RQ.lookup_case_insensitive(spark, base).where(F.col("city").isNotNull())
    found = SV.lookup_scenarios(asked, SC.base_df(spark, base)).where("_found")
    return X.context_facts(found.withColumnRenamed("street_light_available", "lighting_data_available"), ["request_id"])
