"""Jobs over the annual report pages: typed totals, category counts, checks.

Builders (``*_df``) return lazy plans; job functions with the query names
validate, write the table where the stage owns one, and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid import profile as P
from riskgrid.operators import quality as Q
from riskgrid.operators import reports as R
from riskgrid.operators.ranking import top_k, top_k_per_group
from riskgrid.plans.common import Tables, store

CATEGORY_COUNT_COLUMNS = ["city", "complaint_type_original", "complaint_type_clean",
                          "complaint_type_count", "complaint_type_share"]
CITY_TOTAL_COLUMNS = ["city", "region", "printed_name", "offences_2021", "offences_2022", "offences_2023",
                      "population_lakhs", "offence_rate_2023", "chargesheet_rate_2023", "offence_growth_21_23"]


def lines_df(spark: SparkSession, base: str) -> DataFrame:
    return R.page_lines(Tables(spark, base).report_pages)


def city_totals_df(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    recs = R.extract_city_records(lines_df(spark, base))
    return R.city_totals(recs, t.city_anchors).select(*CITY_TOTAL_COLUMNS)


def category_counts_df(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    catalog = t.offence_catalog
    rows = R.extract_numeric_rows(lines_df(spark, base), catalog)
    cells = R.unpivot_strided(rows, catalog)
    dense = R.densify_counts(cells, t.city_anchors, catalog)
    return R.share_of_total(dense, city_totals_df(spark, base)).select(*CATEGORY_COUNT_COLUMNS)


def leaf_counts_df(spark: SparkSession, base: str) -> DataFrame:
    """Category counts of leaf categories only (rollups removed by anti join)."""
    rollups = Tables(spark, base).offence_catalog.where(F.col("is_rollup")).select("complaint_type_clean")
    return category_counts_df(spark, base).join(rollups, "complaint_type_clean", "left_anti").select(
        *CATEGORY_COUNT_COLUMNS)


def anchor_cities(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).city_anchors.select("city").distinct()


# ----------------------------------------------------------------------------- jobs

def report_page_lines(spark: SparkSession, base: str) -> DataFrame:
    """Ordered, stripped lines of every report page."""
    return lines_df(spark, base)


def city_totals_extract(spark: SparkSession, base: str, results: list | None = None,
                        strict: bool = False) -> DataFrame:
    """Typed city-wise totals; reports missing anchor cities and repeated cities; writes the table."""
    # Checks read the written table, so the extraction runs once.
    totals = store(city_totals_df(spark, base), "city_totals")
    missing = anchor_cities(spark, base).join(totals, "city", "left_anti")
    Q.require(missing, "city_totals.anchor_cities_missing", False, results)
    Q.require(Q.check_unique_key(totals, ["city"]), "city_totals.unique_city", strict, results)
    return totals


def category_counts_extract(spark: SparkSession, base: str, results: list | None = None,
                            strict: bool = False) -> DataFrame:
    """Counts per city and catalog category with share of the city total; writes the table."""
    counts = store(category_counts_df(spark, base), "category_counts")
    t = Tables(spark, base)
    gaps = Q.check_group_completeness(counts, "city", "complaint_type_clean",
                                      anchor_cities(spark, base), t.offence_catalog)
    Q.require(gaps, "category_counts.every_city_every_category", strict, results)
    return counts


def leaf_counts(spark: SparkSession, base: str, results: list | None = None,
                strict: bool = False) -> DataFrame:
    """Leaf-category counts for the scenario grid; nulls are reported, rows kept; writes the table."""
    leaves = store(leaf_counts_df(spark, base), "leaf_counts")
    t = Tables(spark, base)
    nulls = leaves.where(F.col("complaint_type_count").isNull() | F.col("complaint_type_share").isNull())
    Q.require(nulls, "leaf_counts.no_null_count_or_share", strict, results)
    gaps = Q.check_group_completeness(leaves, "city", "complaint_type_clean", anchor_cities(spark, base),
                                      t.offence_catalog.where(~F.col("is_rollup")))
    Q.require(gaps, "leaf_counts.every_city_every_leaf", strict, results)
    return leaves


def reconcile_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cities whose grand-total category count differs from the city-wise 2023 total."""
    cat = (category_counts_df(spark, base).where(F.col("complaint_type_clean") == F.lit(P.GRAND_TOTAL_KEY))
           .select("city", F.col("complaint_type_count").alias("category_total")))
    tot = city_totals_df(spark, base).select("city", F.col("offences_2023").alias("report_total"))
    cities = anchor_cities(spark, base)
    j = cities.join(cat, "city", "left").join(tot, "city", "left")
    return (j.where(~F.col("category_total").eqNullSafe(F.col("report_total"))
                    | F.col("category_total").isNull() | F.col("report_total").isNull())
            .select("city", "category_total", "report_total"))


def category_cardinality_check(spark: SparkSession, base: str) -> DataFrame:
    """Densified counts have anchors x catalog rows and unique (city, category) keys."""
    t = Tables(spark, base)
    n_cities = anchor_cities(spark, base).agg(F.count(F.lit(1))).scalar()
    n_cats = t.offence_catalog.select("complaint_type_clean").distinct().agg(F.count(F.lit(1))).scalar()
    return Q.check_cardinality(category_counts_df(spark, base), n_cities * n_cats,
                               ["city", "complaint_type_clean"])


def category_completeness_check(spark: SparkSession, base: str) -> DataFrame:
    """Per city, leaf categories without a parsed count ('missing_count') or without a row ('absent')."""
    t = Tables(spark, base)
    leaves = leaf_counts_df(spark, base)
    missing = (leaves.where(F.col("complaint_type_count").isNull())
               .select("city", "complaint_type_clean", F.lit("missing_count").alias("issue")))
    absent = (Q.check_group_completeness(leaves, "city", "complaint_type_clean", anchor_cities(spark, base),
                                         t.offence_catalog.where(~F.col("is_rollup")))
              .where(F.col("issue") == "absent").select("city", "complaint_type_clean", "issue"))
    return missing.unionByName(absent)


def missing_value_check(spark: SparkSession, base: str) -> DataFrame:
    """Null cells per column of the city totals (blank text for city and region)."""
    return Q.check_not_missing(city_totals_df(spark, base), CITY_TOTAL_COLUMNS, ["city", "region"])


def top_cities_by_rate(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest 2023 offence rate."""
    t = city_totals_df(spark, base).where(F.col("offence_rate_2023").isNotNull())
    return top_k(t.select("city", "offence_rate_2023"),
                 [F.desc("offence_rate_2023"), F.asc("city")], k).select("rank", "city", "offence_rate_2023")


def top_categories(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with most cases over all cities (grand totals excluded)."""
    c = category_counts_df(spark, base).where(~F.col("complaint_type_clean").startswith("total_"))
    s = c.groupBy("complaint_type_original").agg(F.sum("complaint_type_count").alias("total_count"))
    s = s.where(F.col("total_count").isNotNull())
    return top_k(s, [F.desc("total_count"), F.asc("complaint_type_original")], k).select(
        "rank", "complaint_type_original", F.col("total_count").cast("bigint").alias("total_count"))


def top_cities_per_category(spark: SparkSession, base: str, categories=None, k: int = 5) -> DataFrame:
    """For each chosen category, the ``k`` cities with the most cases."""
    cats = categories or P.TOP_CATEGORY_KEYS
    c = (category_counts_df(spark, base)
         .where(F.col("complaint_type_clean").isin(cats) & F.col("complaint_type_count").isNotNull()))
    r = top_k_per_group(c, ["complaint_type_clean"], [F.desc("complaint_type_count"), F.asc("city")], k)
    return r.select("complaint_type_clean", "rank", "city", "complaint_type_count")


# ----------------------------------------------------------------------------- DuckDB statements

REPORT_PAGE_LINES_SQL = r"""
WITH pages AS (SELECT DISTINCT doc_id, page_no, text FROM report_pages WHERE text IS NOT NULL),
parts AS (SELECT doc_id, page_no, string_split_regex(text, '\r?\n') AS parts FROM pages),
numbered AS (SELECT doc_id, page_no, unnest(generate_series(1, len(parts))) AS i, parts FROM parts),
stripped AS (SELECT doc_id, page_no, i, regexp_replace(parts[i], '^\s+|\s+$', '', 'g') AS line FROM numbered)
SELECT doc_id, page_no, CAST(row_number() OVER (PARTITION BY doc_id, page_no ORDER BY i) AS INTEGER) AS line_no,
       line
FROM stripped WHERE line <> ''
"""

_CITY_LINE_RE2 = (r"^(\d{1,2})\s+([\pL\pN\pM\p{Pc}\s\-]+?)\s+(\d+)\s+(\d+)\s+(\d+)\s+"
                  r"(\d+(?:\.\d*)?|\.\d+)\s+(\d+(?:\.\d*)?|\.\d+)\s+(\d+(?:\.\d*)?|\.\d+)$")

CITY_TOTALS_EXTRACT_SQL = rf"""
WITH lines AS ({REPORT_PAGE_LINES_SQL}),
matched AS (
    SELECT doc_id, page_no, line_no,
           regexp_extract(line, '{_CITY_LINE_RE2}', ['s', 'n', 'y1', 'y2', 'y3', 'pop', 'rate', 'cs']) AS g
    FROM lines WHERE starts_with(doc_id, 'citywise-') AND regexp_full_match(line, '{_CITY_LINE_RE2}')
),
records AS (
    SELECT doc_id, page_no, line_no, CAST(g.s AS INTEGER) AS serial,
           regexp_replace(g.n, '^\s+|\s+$', '', 'g') AS printed_name,
           TRY_CAST(g.y1 AS BIGINT) AS offences_2021, TRY_CAST(g.y2 AS BIGINT) AS offences_2022,
           TRY_CAST(g.y3 AS BIGINT) AS offences_2023, TRY_CAST(g.pop AS DOUBLE) AS population_lakhs,
           TRY_CAST(g.rate AS DOUBLE) AS offence_rate_2023, TRY_CAST(g.cs AS DOUBLE) AS chargesheet_rate_2023
    FROM matched
),
first_lines AS (
    SELECT *, regexp_extract(doc_id, '^citywise-(.*)-\d{{4}}$', 1) AS region_slug,
           row_number() OVER (PARTITION BY doc_id, serial ORDER BY page_no, line_no) AS k
    FROM records WHERE NOT starts_with(upper(printed_name), 'TOTAL')
),
anchors AS (
    SELECT DISTINCT city, region, serial, replace(lower(region), ' ', '-') AS region_slug FROM city_anchors
)
SELECT a.city, a.region, f.printed_name, f.offences_2021, f.offences_2022, f.offences_2023,
       f.population_lakhs, f.offence_rate_2023, f.chargesheet_rate_2023,
       CASE WHEN f.offences_2021 = 0 THEN NULL
            ELSE round_even((f.offences_2023 - f.offences_2021)::DOUBLE / f.offences_2021 * 1e4, 0) / 1e4
       END AS offence_growth_21_23
FROM first_lines f JOIN anchors a ON a.region_slug = f.region_slug AND a.serial = f.serial
WHERE f.k = 1
"""

CATEGORY_COUNTS_EXTRACT_SQL = rf"""
WITH lines AS ({REPORT_PAGE_LINES_SQL}),
catalog AS (SELECT DISTINCT page_no, position, complaint_type_clean, complaint_type_original FROM offence_catalog),
layout AS (SELECT page_no, count(DISTINCT complaint_type_clean) AS n FROM catalog GROUP BY page_no),
numbered AS (
    SELECT l.doc_id, l.page_no, l.line_no, y.n, regexp_extract_all(l.line, '\d+(?:\.\d+)?') AS nums
    FROM lines l JOIN layout y USING (page_no)
    WHERE starts_with(l.doc_id, 'headwise-')
),
valid AS (
    SELECT doc_id, page_no, line_no, nums, CAST(nums[1] AS INTEGER) AS serial,
           regexp_extract(doc_id, '^headwise-(.*)-\d{{4}}$', 1) AS region_slug
    FROM numbered
    WHERE len(nums) > 0 AND NOT contains(nums[1], '.') AND TRY_CAST(nums[1] AS INTEGER) BETWEEN 1 AND 34
      AND len(nums) - 1 = 3 * n
),
first_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, page_no, serial ORDER BY line_no) AS k FROM valid
    ) WHERE k = 1
),
cells AS (
    SELECT f.region_slug, f.serial, c.complaint_type_clean,
           CAST(floor(CAST(f.nums[2 + 3 * c.position] AS DOUBLE)) AS BIGINT) AS complaint_type_count
    FROM first_rows f JOIN catalog c USING (page_no)
),
anchors AS (
    SELECT DISTINCT city, serial, replace(lower(region), ' ', '-') AS region_slug FROM city_anchors
),
totals AS ({CITY_TOTALS_EXTRACT_SQL})
SELECT a.city, k.complaint_type_original, k.complaint_type_clean, x.complaint_type_count,
       CASE WHEN t.offences_2023 IS NULL OR t.offences_2023 = 0 OR x.complaint_type_count IS NULL THEN NULL
            ELSE round_even(x.complaint_type_count::DOUBLE / t.offences_2023 * 1e6, 0) / 1e6
       END AS complaint_type_share
FROM anchors a
CROSS JOIN (SELECT DISTINCT complaint_type_clean, complaint_type_original FROM catalog) k
LEFT JOIN cells x ON x.region_slug = a.region_slug AND x.serial = a.serial
                 AND x.complaint_type_clean = k.complaint_type_clean
LEFT JOIN totals t ON t.city = a.city
"""

LEAF_COUNTS_SQL = f"""
SELECT c.* FROM ({CATEGORY_COUNTS_EXTRACT_SQL}) c
WHERE c.complaint_type_clean NOT IN (SELECT complaint_type_clean FROM offence_catalog WHERE is_rollup)
"""

TOP_CITIES_BY_RATE_SQL = f"""
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY offence_rate_2023 DESC, city) AS INTEGER) AS rank, city,
           offence_rate_2023
    FROM ({CITY_TOTALS_EXTRACT_SQL}) WHERE offence_rate_2023 IS NOT NULL
) WHERE rank <= 10
"""

TOP_CATEGORIES_SQL = f"""
WITH sums AS (
    SELECT complaint_type_original, sum(complaint_type_count) AS total_count
    FROM ({CATEGORY_COUNTS_EXTRACT_SQL}) WHERE NOT starts_with(complaint_type_clean, 'total_')
    GROUP BY complaint_type_original HAVING sum(complaint_type_count) IS NOT NULL
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_count DESC, complaint_type_original) AS INTEGER) AS rank,
           complaint_type_original, CAST(total_count AS BIGINT) AS total_count
    FROM sums
) WHERE rank <= 10
"""

TOP_CITIES_PER_CATEGORY_SQL = f"""
SELECT * FROM (
    SELECT complaint_type_clean,
           CAST(row_number() OVER (PARTITION BY complaint_type_clean
                                   ORDER BY complaint_type_count DESC, city) AS INTEGER) AS rank,
           city, complaint_type_count
    FROM ({CATEGORY_COUNTS_EXTRACT_SQL})
    WHERE complaint_type_count IS NOT NULL
      AND complaint_type_clean IN ('homicide_of_women', 'acid_attack', 'sexual_assault_total', 'abduction_total',
                                   'human_trafficking', 'online_offences_total', 'child_protection_total',
                                   'cruelty_by_spouse_or_family')
) WHERE rank <= 5
"""

RECONCILE_TOTALS_SQL = f"""
WITH cities AS (SELECT DISTINCT city FROM city_anchors),
cat AS (SELECT city, complaint_type_count AS category_total FROM ({CATEGORY_COUNTS_EXTRACT_SQL})
        WHERE complaint_type_clean = 'total_offences_against_women'),
tot AS (SELECT city, offences_2023 AS report_total FROM ({CITY_TOTALS_EXTRACT_SQL}))
SELECT c.city, cat.category_total, tot.report_total
FROM cities c LEFT JOIN cat USING (city) LEFT JOIN tot USING (city)
WHERE cat.category_total IS DISTINCT FROM tot.report_total OR cat.category_total IS NULL
   OR tot.report_total IS NULL
"""
