"""Jobs over the request log and raw tables: intake, lookups, profiling, checks.

Requests name a scenario by its five grid keys. Retried requests are stored
more than once with the same request_id; intake and lookups keep one row
per request_id. A request matches the grid exactly when each key lies in
its dimension's domain, so lookups are semi-joins against the small
dimension tables instead of joins against the expanded grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.operators.reports import STRIP_PATTERN
from riskgrid.operators import profiling as PR
from riskgrid.operators import quality as Q
from riskgrid.operators.ranking import top_k_per_group
from riskgrid.operators.spatial import broadcast_if_bounded
from riskgrid.plans.common import Tables, store

KEY_TEXT = ["city", "day_of_week", "area_context", "complaint_type_clean"]
REQUEST_KEYS = ["city", "day_of_week", "hour", "area_context", "complaint_type_clean"]
REQUEST_COLUMNS = ["request_id", "sent_at", "received_at"] + REQUEST_KEYS


# Dimension tables (anchor cities, leaf categories) up to this many rows are
# broadcast to the request scan; larger ones are joined by shuffle.
DIMENSION_BROADCAST_MAX = 1_000_000


def bounded(df: DataFrame) -> DataFrame:
    return broadcast_if_bounded(df, DIMENSION_BROADCAST_MAX)


def requests(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).risk_requests


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request_id: the first received (retries are identical copies).

    One hash aggregate keyed by request_id; a retried id never meets more
    than its own copies, so no key can grow large.
    """
    cols = [c for c in df.columns if c != "request_id"]
    first = df.groupBy("request_id").agg(
        F.min_by(F.struct(*cols), F.struct("received_at", *cols)).alias("r"))
    return first.select("request_id", *[F.col("r")[c].alias(c) for c in cols])


def anchor_city_names(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).city_anchors.select("city").distinct()


def leaf_keys(spark: SparkSession, base: str) -> DataFrame:
    return (Tables(spark, base).offence_catalog.where(~F.col("is_rollup"))
            .select("complaint_type_clean").distinct())


def _values(spark: SparkSession, name: str, values: list) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def _strip(c: str) -> Column:
    """The value without white space of any kind around it."""
    return F.regexp_replace(F.col(c), STRIP_PATTERN, "")


def _norm(c: str) -> Column:
    return F.lower(_strip(c))


def checked(spark: SparkSession, base: str, r: DataFrame) -> DataFrame:
    """Requests ``r``, a table or a stream, normalised, with ``accepted`` and the first failing ``reason``.

    ``anchor_city`` is the stored spelling of the requested city, if it is known.
    """
    # Anchor cities keyed by lower-cased name; the smallest spelling wins on a case clash.
    cities = (anchor_city_names(spark, base).groupBy(F.lower("city").alias("_city_key"))
              .agg(F.min("city").alias("_anchor_city")))
    leaves = leaf_keys(spark, base).select(F.col("complaint_type_clean").alias("_leaf"))
    n = r.select(
        "request_id", "sent_at", "received_at",
        _strip("city").alias("_city_in"), _norm("day_of_week").alias("_day"), "hour",
        _norm("area_context").alias("area_context"), _norm("complaint_type_clean").alias("complaint_type_clean"),
        _norm("city").alias("_city_key"),
        (F.col("city").isNull() | F.col("day_of_week").isNull() | F.col("hour").isNull()
         | F.col("area_context").isNull() | F.col("complaint_type_clean").isNull()).alias("_missing"))
    n = (n.join(bounded(cities), "_city_key", "left")
         .join(bounded(leaves), F.col("complaint_type_clean") == F.col("_leaf"), "left"))
    day = F.initcap(F.col("_day"))
    reason = (F.when(F.col("_missing"), F.lit("missing_field"))
              .when(F.col("_anchor_city").isNull(), F.lit("unknown_city"))
              .when(~day.isin(P.DAYS), F.lit("bad_day"))
              .when(~F.col("hour").isin(P.HOURS), F.lit("off_grid_hour"))
              .when(~F.col("area_context").isin(P.AREAS), F.lit("bad_area"))
              .when(F.col("_leaf").isNull(), F.lit("unknown_category")))
    return n.select("request_id", "sent_at", "received_at",
                    F.coalesce(F.col("_anchor_city"), F.col("_city_in")).alias("city"),
                    day.alias("day_of_week"), "hour", "area_context", "complaint_type_clean",
                    reason.isNull().alias("accepted"), reason.alias("reason"), F.col("_anchor_city").alias("anchor_city"))


def intake_df(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, normalised requests with ``accepted`` and the first failing ``reason``."""
    return checked(spark, base, distinct_requests(requests(spark, base))).drop("sent_at", "anchor_city")


def request_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per week of arrival and request key: do accepted requests still ask for what they used to?

    A model's threshold is tuned for a mix of scenarios. A stability index over
    0.25 is commonly read as a shift that calls for a new look at it.
    """
    accepted = intake_df(spark, base).where("accepted").withColumn("week", F.to_date(F.date_trunc("week", "received_at")))
    return PR.drift(accepted, "week", REQUEST_KEYS)


def exact_lookup_df(spark: SparkSession, base: str, reqs: DataFrame | None = None) -> DataFrame:
    """``request_id``, the five keys and ``found``: every key exactly in its dimension."""
    r = reqs if reqs is not None else distinct_requests(requests(spark, base))
    cities = anchor_city_names(spark, base).select(F.col("city").alias("_c"), F.lit(True).alias("_c_ok"))
    leaves = leaf_keys(spark, base).select(F.col("complaint_type_clean").alias("_l"), F.lit(True).alias("_l_ok"))
    j = (r.join(bounded(cities.distinct()), F.col("city") == F.col("_c"), "left")
         .join(bounded(leaves.distinct()), F.col("complaint_type_clean") == F.col("_l"), "left"))
    found = (F.coalesce(F.col("_c_ok"), F.lit(False)) & F.coalesce(F.col("_l_ok"), F.lit(False))
             & F.coalesce(F.col("day_of_week").isin(P.DAYS), F.lit(False))
             & F.coalesce(F.col("hour").isin(P.HOURS), F.lit(False))
             & F.coalesce(F.col("area_context").isin(P.AREAS), F.lit(False)))
    return j.select(*r.columns, found.alias("found"))


# ----------------------------------------------------------------------------- jobs

def request_intake(spark: SparkSession, base: str) -> DataFrame:
    """Validated requests; accepted and quarantined rows are written to separate tables."""
    out = intake_df(spark, base)
    stored = store(out, "request_intake", partition_by=["accepted"])
    return stored.select("request_id", "received_at", "city", "day_of_week", "hour", "area_context",
                         "complaint_type_clean", "accepted", "reason")


def lookup_exact(spark: SparkSession, base: str) -> DataFrame:
    """Whether each distinct request names a grid scenario exactly."""
    return exact_lookup_df(spark, base).select("request_id", "found")


def lookup_case_insensitive(spark: SparkSession, base: str) -> DataFrame:
    """Grid key matching each request when case is ignored (hour exact); NULL keys otherwise."""
    r = distinct_requests(requests(spark, base))

    def dim(df: DataFrame, col: str, tag: str) -> DataFrame:
        return (df.groupBy(F.lower(col).alias(f"_{tag}_k")).agg(F.min(col).alias(f"_{tag}")))

    cities = dim(anchor_city_names(spark, base), "city", "city")
    leaves = dim(leaf_keys(spark, base), "complaint_type_clean", "cat")
    days = dim(_values(spark, "day_of_week", P.DAYS), "day_of_week", "day")
    areas = dim(_values(spark, "area_context", P.AREAS), "area_context", "area")
    j = r
    for d, col, tag in [(cities, "city", "city"), (days, "day_of_week", "day"), (areas, "area_context", "area"),
                        (leaves, "complaint_type_clean", "cat")]:
        j = j.join(bounded(d), F.lower(F.col(col)) == F.col(f"_{tag}_k"), "left")
    hit = (F.col("_city").isNotNull() & F.col("_day").isNotNull() & F.col("_area").isNotNull()
           & F.col("_cat").isNotNull() & F.coalesce(F.col("hour").isin(P.HOURS), F.lit(False)))
    return j.select("request_id",
                    F.when(hit, F.col("_city")).alias("city"), F.when(hit, F.col("_day")).alias("day_of_week"),
                    F.when(hit, F.col("hour")).alias("hour"), F.when(hit, F.col("_area")).alias("area_context"),
                    F.when(hit, F.col("_cat")).alias("complaint_type_clean"))


def request_value_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of each exact value of the request key columns (all stored rows)."""
    return PR.value_distribution(requests(spark, base), REQUEST_KEYS)


def missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """NULL cells per request-log column, largest first."""
    return PR.missing_counts(requests(spark, base))


def categorical_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per text column of the request log: distinct values, top value and its count."""
    r = requests(spark, base)
    return PR.categorical_summary(r, PR.string_columns(r))


def frequent_values(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """The ``k`` most frequent values of every text column of the request log."""
    r = requests(spark, base)
    long = PR.as_text_long(r, PR.string_columns(r)).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    top = top_k_per_group(counts, ["column_name"], [F.desc("rows"), F.col("value").cast("binary").asc()], k)
    return top.select("column_name", "rank", "value", F.col("rows").cast("bigint").alias("rows"))


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count and exact distinct non-null values of every anchor and request column."""
    t = Tables(spark, base)
    return PR.distinct_counts(t.city_anchors, "city_anchors").unionByName(
        PR.distinct_counts(t.risk_requests, "risk_requests"))


def duplicate_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Total and duplicate rows (identical in every column) of each raw table."""
    t = Tables(spark, base)
    out = None
    for name in ["city_anchors", "map_features", "report_pages", "risk_requests", "model_outputs"]:
        d = PR.duplicate_row_count(getattr(t, name), name)
        out = d if out is None else out.unionByName(d)
    return out


def duplicate_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Identifying keys that occur more than once in the raw tables."""
    t = Tables(spark, base)
    specs = [("city_anchors", t.city_anchors, ["city"]),
             ("map_features", t.map_features, ["feature_id", "version"]),
             ("risk_requests", t.risk_requests, ["request_id"]),
             ("model_outputs", t.model_outputs, ["model", "scheme", "scenario_id"])]
    out = None
    for name, df, keys in specs:
        d = Q.check_unique_key(df, keys).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]).alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences"))
        out = d if out is None else out.unionByName(d)
    return out


def request_domain_check(spark: SparkSession, base: str) -> DataFrame:
    """Unexpected and never-seen values of the day, hour and area request fields."""
    r = requests(spark, base)
    return (Q.check_domain(r, "day_of_week", P.DAYS)
            .unionByName(Q.check_domain(r, "hour", [str(h) for h in P.HOURS]))
            .unionByName(Q.check_domain(r, "area_context", P.AREAS)))


# ----------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the profiling jobs above return.

_REQUEST_KEYS_LONG = """
    SELECT 'city' AS column_name, city AS value FROM risk_requests
    UNION ALL SELECT 'day_of_week', day_of_week FROM risk_requests
    UNION ALL SELECT 'hour', CAST(hour AS VARCHAR) FROM risk_requests
    UNION ALL SELECT 'area_context', area_context FROM risk_requests
    UNION ALL SELECT 'complaint_type_clean', complaint_type_clean FROM risk_requests
"""

_REQUEST_TEXT_LONG = """
    SELECT 'city' AS column_name, city AS value FROM risk_requests
    UNION ALL SELECT 'day_of_week', day_of_week FROM risk_requests
    UNION ALL SELECT 'area_context', area_context FROM risk_requests
    UNION ALL SELECT 'complaint_type_clean', complaint_type_clean FROM risk_requests
"""

MISSING_COUNTS_SQL = """
SELECT column_name, missing FROM (
    SELECT 'request_id' AS column_name, count(*) - count(request_id) AS missing FROM risk_requests
    UNION ALL SELECT 'sent_at', count(*) - count(sent_at) FROM risk_requests
    UNION ALL SELECT 'received_at', count(*) - count(received_at) FROM risk_requests
    UNION ALL SELECT 'city', count(*) - count(city) FROM risk_requests
    UNION ALL SELECT 'day_of_week', count(*) - count(day_of_week) FROM risk_requests
    UNION ALL SELECT 'hour', count(*) - count(hour) FROM risk_requests
    UNION ALL SELECT 'area_context', count(*) - count(area_context) FROM risk_requests
    UNION ALL SELECT 'complaint_type_clean', count(*) - count(complaint_type_clean) FROM risk_requests
) ORDER BY missing DESC, column_name
"""

REQUEST_VALUE_DISTRIBUTION_SQL = f"""
WITH counts AS (
    SELECT column_name, value, count(*) AS rows
    FROM ({_REQUEST_KEYS_LONG}) WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, value, rows,
       round_even(100.0::DOUBLE * rows / sum(rows) OVER (PARTITION BY column_name) * 100, 0) / 100 AS percent
FROM counts
"""

CATEGORICAL_SUMMARY_SQL = f"""
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM ({_REQUEST_TEXT_LONG}) WHERE value IS NOT NULL GROUP BY column_name, value
)
SELECT column_name, count(*) AS distinct_values,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM counts GROUP BY column_name
"""

FREQUENT_VALUES_SQL = f"""
WITH counts AS (
    SELECT column_name, value, count(*) AS rows
    FROM ({_REQUEST_TEXT_LONG}) WHERE value IS NOT NULL GROUP BY column_name, value
), ranked AS (
    SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS INTEGER)
           AS rank, value, rows
    FROM counts
)
SELECT column_name, rank, value, rows FROM ranked WHERE rank <= 15
"""

_DISTINCT_REQUESTS = """
    SELECT DISTINCT request_id, city, day_of_week, hour, area_context, complaint_type_clean FROM risk_requests
"""
_DAYS_SQL = "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"
_HOURS_SQL = "[6, 9, 12, 15, 18, 21, 23]"
_AREAS_SQL = "['residential', 'commercial', 'market', 'industrial', 'transit', 'educational', 'mixed']"

LOOKUP_EXACT_SQL = f"""
SELECT request_id,
       coalesce(city IN (SELECT city FROM city_anchors), false)
       AND coalesce(list_contains({_DAYS_SQL}, day_of_week), false)
       AND coalesce(list_contains({_HOURS_SQL}, hour), false)
       AND coalesce(list_contains({_AREAS_SQL}, area_context), false)
       AND coalesce(complaint_type_clean IN (SELECT complaint_type_clean FROM offence_catalog WHERE NOT is_rollup),
                    false) AS found
FROM ({_DISTINCT_REQUESTS})
"""

LOOKUP_CASE_INSENSITIVE_SQL = f"""
WITH r AS ({_DISTINCT_REQUESTS}),
cities AS (SELECT lower(city) AS k, min(city) AS v FROM city_anchors GROUP BY lower(city)),
days AS (SELECT lower(d) AS k, min(d) AS v FROM (SELECT unnest({_DAYS_SQL}) AS d) GROUP BY lower(d)),
areas AS (SELECT lower(a) AS k, min(a) AS v FROM (SELECT unnest({_AREAS_SQL}) AS a) GROUP BY lower(a)),
cats AS (SELECT lower(complaint_type_clean) AS k, min(complaint_type_clean) AS v
         FROM offence_catalog WHERE NOT is_rollup GROUP BY lower(complaint_type_clean)),
j AS (
    SELECT r.request_id, r.hour, c.v AS city, d.v AS day_of_week, a.v AS area_context, k.v AS complaint_type_clean,
           c.v IS NOT NULL AND d.v IS NOT NULL AND a.v IS NOT NULL AND k.v IS NOT NULL
           AND coalesce(list_contains({_HOURS_SQL}, r.hour), false) AS hit
    FROM r
    LEFT JOIN cities c ON c.k = lower(r.city)
    LEFT JOIN days d ON d.k = lower(r.day_of_week)
    LEFT JOIN areas a ON a.k = lower(r.area_context)
    LEFT JOIN cats k ON k.k = lower(r.complaint_type_clean)
)
SELECT request_id,
       CASE WHEN hit THEN city END AS city, CASE WHEN hit THEN day_of_week END AS day_of_week,
       CASE WHEN hit THEN hour END AS hour, CASE WHEN hit THEN area_context END AS area_context,
       CASE WHEN hit THEN complaint_type_clean END AS complaint_type_clean
FROM j
"""

REQUEST_INTAKE_SQL = f"""
WITH r AS (
    SELECT request_id, received_at, city, day_of_week, hour, area_context, complaint_type_clean,
           row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS k
    FROM risk_requests
),
cities AS (SELECT lower(city) AS key, min(city) AS anchor FROM city_anchors GROUP BY lower(city)),
leaves AS (SELECT DISTINCT complaint_type_clean AS leaf FROM offence_catalog WHERE NOT is_rollup),
n AS (
    SELECT r.request_id, r.received_at, regexp_replace(r.city, '^\\s+|\\s+$', '', 'g') AS city_in, c.anchor,
           upper(left(lower(regexp_replace(r.day_of_week, '^\\s+|\\s+$', '', 'g')), 1)) || substr(lower(regexp_replace(r.day_of_week, '^\\s+|\\s+$', '', 'g')), 2) AS day_of_week,
           r.hour, lower(regexp_replace(r.area_context, '^\\s+|\\s+$', '', 'g')) AS area_context,
           lower(regexp_replace(r.complaint_type_clean, '^\\s+|\\s+$', '', 'g')) AS complaint_type_clean,
           r.city IS NULL OR r.day_of_week IS NULL OR r.hour IS NULL OR r.area_context IS NULL
           OR r.complaint_type_clean IS NULL AS missing
    FROM r LEFT JOIN cities c ON c.key = lower(regexp_replace(r.city, '^\\s+|\\s+$', '', 'g'))
    WHERE r.k = 1
),
checked AS (
    SELECT n.*,
           CASE WHEN missing THEN 'missing_field'
                WHEN anchor IS NULL THEN 'unknown_city'
                WHEN NOT list_contains({_DAYS_SQL}, day_of_week) THEN 'bad_day'
                WHEN NOT list_contains({_HOURS_SQL}, hour) THEN 'off_grid_hour'
                WHEN NOT list_contains({_AREAS_SQL}, area_context) THEN 'bad_area'
                WHEN complaint_type_clean NOT IN (SELECT leaf FROM leaves) THEN 'unknown_category'
           END AS reason
    FROM n
)
SELECT request_id, received_at, coalesce(anchor, city_in) AS city, day_of_week, hour, area_context,
       complaint_type_clean, reason IS NULL AS accepted, reason
FROM checked
"""

REQUEST_DRIFT_SQL = f"""
WITH long AS (
    UNPIVOT (SELECT date_trunc('week', received_at)::DATE AS week, city, day_of_week, hour::VARCHAR AS hour, area_context,
                    complaint_type_clean FROM ({REQUEST_INTAKE_SQL}) WHERE accepted)
    ON city, day_of_week, hour, area_context, complaint_type_clean INTO NAME column_name VALUE value
),
weeks AS (SELECT DISTINCT column_name, week FROM long),
cells AS (
    SELECT w.column_name, w.week, l.value, count(*) FILTER (WHERE l.week = w.week) AS n,
           count(*) FILTER (WHERE l.week < w.week) AS before
    FROM weeks w JOIN long l ON l.column_name = w.column_name AND l.week <= w.week GROUP BY ALL
),
totals AS (
    SELECT column_name, week, sum(n) AS rows, sum(before) AS earlier_rows, count(*) AS kinds FROM cells GROUP BY ALL
),
shares AS (
    SELECT column_name, week, value, rows::BIGINT AS rows, earlier_rows::BIGINT AS earlier_rows,
           (n + 0.5::DOUBLE) / (rows + 0.5::DOUBLE * kinds) AS now, (before + 0.5::DOUBLE) / (earlier_rows + 0.5::DOUBLE * kinds) AS past
    FROM cells JOIN totals USING (column_name, week) WHERE earlier_rows > 0
)
SELECT column_name, week, rows, earlier_rows, sum((now - past) * ln(now / past)) AS stability_index,
       first(value ORDER BY now - past DESC, value) AS top_value, max(now - past) AS top_growth
FROM shares GROUP BY ALL
"""
