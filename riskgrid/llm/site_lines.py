"""Removal of lines that many pages of one site share.

A line is boilerplate on a site if it stands on more than a given share of the
site's pages: menus, licence notes, share buttons. The same line may be content
elsewhere. Copies of a page count as one page, so a page that a site repeats
often keeps its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm.tables import read, stored

MAX_SHARE = 0.01        # of a site's pages
MIN_PAGES = 3           # pages with a line before its share says anything


def boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Hashes of the boilerplate lines of each ``site``: site, lines.

    A site has at most (lines per page / ``max_share``) of them, so the list
    stays short however many pages the site has. Pages with the same lines,
    empty ones aside, count as one.
    """
    distinct = stored(pages.select("site", _line_keys().alias("keys")).withColumn("page", F.xxhash64("keys"))
                      .dropDuplicates(["site", "page"]), "site_pages")
    totals = distinct.groupBy("site").agg(F.count("*").alias("pages"))
    line = F.explode(F.array_distinct("keys")).alias("line")
    shared = (distinct.select("site", line).groupBy("site", "line").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_pages))
    frequent = (shared.join(totals, shared["site"].eqNullSafe(totals["site"])).select(shared["site"], "line", "n", "pages")
                .where(F.col("n") > F.col("pages") * max_share))
    return frequent.groupBy("site").agg(F.collect_list("line").alias("lines"))


def _line_keys():
    """Hashes of the non-empty lines of ``text``; outer white space and case don't count."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    return F.transform(lines, lambda x: F.xxhash64(F.lower(F.trim(x))))


def drop_site_lines(pages: DataFrame, site: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Drop boilerplate lines from ``text``; ``site`` names the column to group by.

    Adds ``lines_dropped``. Other lines, empty ones included, stay as they are
    and in order. Null texts stay null with 0 lines dropped; rows without a
    site form one of their own. Sites whose lines occur on fewer than
    ``min_pages`` pages lose nothing.
    """
    names = [c for c in pages.columns if c != "lines_dropped"]
    found = stored(boilerplate(pages.select(F.col(site).alias("site"), "text"), max_share, min_pages), "site_lines")
    found = found.select(F.col("site").alias("_site"), F.col("lines").alias("_lines"))
    joined = pages.select(*names).join(found, F.col(site).eqNullSafe(F.col("_site")), "left")
    lines = F.split("text", "\n")
    left = F.when(F.col("_lines").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("_lines", F.xxhash64(F.lower(F.trim(x))))))
    return (joined.withColumn("_left", left)
            .withColumn("lines_dropped", F.coalesce(F.size(lines) - F.size("_left"), F.lit(0)))
            .withColumn("text", F.when(F.col("text").isNotNull(), F.array_join("_left", "\n")))
            .select(*names, "lines_dropped"))


def document_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the boilerplate of their source: doc_id, source, text, lines_dropped."""
    documents = read(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_site_lines(documents, "source")
