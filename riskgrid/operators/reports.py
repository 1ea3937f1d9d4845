"""Report text to typed tables.

Pages of any number of documents are split into ordered lines, lines are
matched against the table layouts, and the matches become typed rows. All
steps are native column expressions; the only shuffles are the page
de-duplication and the first-valid-line aggregates, both keyed by page or
document and serial, so they spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.functions.numeric import round_half_even, safe_ratio
from riskgrid.operators.spatial import broadcast_if_bounded

LINE_BREAK = r"\r?\n"
# Python's str.strip() strips Unicode white space; (?U) gives Java the same set.
STRIP_PATTERN = r"(?U)^\s+|\s+$"

# City-wise table line: serial, name, three integers, three decimals.
CITY_LINE_PATTERN = (
    r"(?U)^([0-9]{1,2})\s+([\w\s\-]+?)\s+([0-9]+)\s+([0-9]+)\s+([0-9]+)\s+"
    r"([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s+([0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
)
# Unsigned numbers on a head-wise table line.
NUMBER_PATTERN = r"\d+(?:\.\d+)?"
MAX_SERIAL = 34
# Catalog tables up to this many rows are broadcast; larger ones are shuffled.
CATALOG_BROADCAST_MAX = 100_000
TRIPLET = 3


def region_slug(region):
    """Region name as used in document ids: lower case, spaces as hyphens."""
    return F.regexp_replace(F.lower(region), " ", "-")


def doc_region_slug(doc_id, prefix: str):
    """``<prefix><slug>-<year>`` -> slug."""
    return F.regexp_extract(doc_id, rf"^{prefix}(.*)-\d{{4}}$", 1)


def page_lines(pages: DataFrame) -> DataFrame:
    """Split page text into ordered, stripped, non-empty lines.

    Input ``(doc_id, page_no, text)``; a page stored more than once yields its
    lines once and pages without text yield nothing. ``line_no`` counts kept
    lines from 1 within a page. Splitting and numbering are one narrow
    projection (no window, no sort).
    """
    distinct_pages = (pages.select("doc_id", "page_no", "text")
                      .where(F.col("text").isNotNull())
                      .dropDuplicates(["doc_id", "page_no", "text"]))
    kept = F.filter(
        F.transform(F.split(F.col("text"), LINE_BREAK), lambda s: F.regexp_replace(s, STRIP_PATTERN, "")),
        lambda s: s != F.lit(""),
    )
    return (distinct_pages
            .select("doc_id", "page_no", F.posexplode(kept).alias("pos", "line"))
            .select("doc_id", "page_no", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def extract_city_records(lines: DataFrame, doc_prefix: str = "citywise-") -> DataFrame:
    """Typed city-wise records: the first qualifying line per (document, serial).

    A line qualifies if it is wholly serial, name (word characters of any
    script, spaces, hyphens), three integers and three decimals; names that
    start with TOTAL in any case are dropped.
    """
    src = lines.where(F.col("doc_id").startswith(doc_prefix) & F.col("line").rlike(CITY_LINE_PATTERN))

    def g(i):
        return F.regexp_extract(F.col("line"), CITY_LINE_PATTERN, i)

    rec = src.select(
        "doc_id", "page_no", "line_no",
        g(1).cast("int").alias("serial"),
        F.regexp_replace(g(2), STRIP_PATTERN, "").alias("printed_name"),
        g(3).try_cast("bigint").alias("offences_2021"),
        g(4).try_cast("bigint").alias("offences_2022"),
        g(5).try_cast("bigint").alias("offences_2023"),
        g(6).try_cast("double").alias("population_lakhs"),
        g(7).try_cast("double").alias("offence_rate_2023"),
        g(8).try_cast("double").alias("chargesheet_rate_2023"),
    ).where(~F.upper(F.col("printed_name")).startswith("TOTAL"))
    fields = ["printed_name", "offences_2021", "offences_2022", "offences_2023",
              "population_lakhs", "offence_rate_2023", "chargesheet_rate_2023"]
    first = (rec.groupBy("doc_id", "serial")
             .agg(F.min_by(F.struct(*fields), F.struct("page_no", "line_no")).alias("r")))
    return first.select("doc_id", doc_region_slug(F.col("doc_id"), doc_prefix).alias("region_slug"),
                        "serial", *[F.col("r")[f].alias(f) for f in fields])


def growth_rate(start, end):
    """(end - start) / start, half-even to 4 dp; NULL when start is 0 or NULL."""
    return round_half_even(safe_ratio(end - start, start), 4)


def city_totals(records: DataFrame, anchors: DataFrame) -> DataFrame:
    """Attach the anchor city of each (region, serial) and derive growth.

    Serials without an anchor in that region are dropped.
    """
    a = (anchors.select("city", "region", "serial").distinct()
         .withColumn("region_slug", region_slug(F.col("region"))))
    joined = records.join(a, ["region_slug", "serial"], "inner")
    return joined.select(
        "city", "region", "printed_name", "offences_2021", "offences_2022", "offences_2023",
        "population_lakhs", "offence_rate_2023", "chargesheet_rate_2023",
        growth_rate(F.col("offences_2021"), F.col("offences_2023")).alias("offence_growth_21_23"),
    )


def page_layout(catalog: DataFrame) -> DataFrame:
    """Categories per report page: ``(page_no, n_types)`` with n = max(position) + 1."""
    return catalog.groupBy("page_no").agg((F.max("position") + 1).alias("n_types"))


def extract_numeric_rows(lines: DataFrame, catalog: DataFrame, doc_prefix: str = "headwise-") -> DataFrame:
    """First valid numeric row per (document, page, serial).

    All unsigned numbers of a line are taken; the line is valid when the first
    has no dot, lies in 1..34, and exactly 3 x (categories on that page)
    numbers follow. An earlier invalid line never blocks a later valid one.
    Pages without a layout are skipped.
    """
    layout = broadcast_if_bounded(page_layout(catalog), CATALOG_BROADCAST_MAX)
    nums = F.regexp_extract_all(F.col("line"), F.lit(NUMBER_PATTERN), 0)
    src = (lines.where(F.col("doc_id").startswith(doc_prefix))
           .join(layout, "page_no", "inner")
           .select("doc_id", "page_no", "line_no", "n_types", nums.alias("nums")))
    first_num = F.get(F.col("nums"), 0)
    valid = (src.where(
        (F.size("nums") > 0)
        & ~first_num.contains(".")
        & (first_num.try_cast("int").between(1, MAX_SERIAL))
        & (F.size("nums") - 1 == F.lit(TRIPLET) * F.col("n_types")))
        .withColumn("serial", first_num.cast("int")))
    return (valid.groupBy("doc_id", "page_no", "serial")
            .agg(F.min_by(F.col("nums"), F.col("line_no")).alias("nums"))
            .withColumn("region_slug", doc_region_slug(F.col("doc_id"), doc_prefix)))


def unpivot_strided(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Name the first value of each triplet by the catalog category at that position.

    The count is the integer part of the number (cast through double).
    """
    cat = broadcast_if_bounded(catalog.select("page_no", "position", "complaint_type_clean"), CATALOG_BROADCAST_MAX)
    cells = rows.join(cat, "page_no", "inner")
    value = F.get(F.col("nums"), F.lit(1) + F.lit(TRIPLET) * F.col("position"))
    return cells.select("region_slug", "serial", "complaint_type_clean",
                        value.try_cast("double").cast("bigint").alias("complaint_type_count"))


def catalog_keys(catalog: DataFrame, leaves_only: bool = False):
    """The distinct catalog entries as one array column (a scalar subquery).

    The array holds ``struct(complaint_type_clean, complaint_type_original)``
    sorted by key.
    """
    c = catalog.where(~F.col("is_rollup")) if leaves_only else catalog
    arr = F.sort_array(F.collect_set(F.struct("complaint_type_clean", "complaint_type_original")))
    return c.agg(arr.alias("cats")).scalar()


def densify_counts(cells: DataFrame, anchors: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per distinct anchor city x catalog category; unparsed cells stay NULL.

    The entity comes from the anchor's serial in its region, not the printed
    name. The catalog is expanded with ``explode`` from a scalar
    subquery, so no join produces the product.
    """
    a = (anchors.select("city", "region", "serial").distinct()
         .withColumn("region_slug", region_slug(F.col("region"))))
    grid = (a.select("city", "region_slug", "serial", F.explode(catalog_keys(catalog)).alias("c"))
            .select("city", "region_slug", "serial",
                    F.col("c.complaint_type_original").alias("complaint_type_original"),
                    F.col("c.complaint_type_clean").alias("complaint_type_clean")))
    return grid.join(cells, ["region_slug", "serial", "complaint_type_clean"], "left").select(
        "city", "complaint_type_original", "complaint_type_clean", "complaint_type_count")


def share_of_total(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Count / the city's 2023 total from the city-wise table, half-even 6 dp.

    NULL when either is NULL or the total is 0.
    """
    t = totals.select("city", "offences_2023")
    return (counts.join(t, "city", "left")
            .withColumn("complaint_type_share",
                        round_half_even(safe_ratio(F.col("complaint_type_count"), F.col("offences_2023")), 6))
            .drop("offences_2023"))


def canonicalize_keys(df: DataFrame, col: str, aliases: DataFrame | None) -> DataFrame:
    """Replace known aliases ``(alias, canonical)`` in ``col``; others pass through."""
    if aliases is None:
        return df
    m = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    return (df.join(m, df[col] == m["_alias"], "left")
            .withColumn(col, F.coalesce(F.col("_canonical"), F.col(col)))
            .drop("_alias", "_canonical"))
