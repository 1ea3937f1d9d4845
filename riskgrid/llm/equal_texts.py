"""Exact duplicates by sorting texts until equal ones are neighbours.

Texts without their white space are dealt into ranges of their leading bytes,
with splitters that Spark samples, and sorted there. Equal texts then stand one
behind the other, where a window compares neighbours in full. A text with very
many copies is cut into parts that are sorted in different tasks; what the parts
found is put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgrid.llm.tables import read, stored

WHITE_SPACE = r"[ \x09-\x0D]+"
LEAD = 16               # leading characters by which ranges are chosen, before a hash of the text
PART_ROWS = 512         # copies of one text that are sorted in one place, at least
PART_BYTES = 8 << 20    # the same in bytes
MOST_PARTED = 100_000   # a text is only cut if it makes up more than one in so many rows or bytes
ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def crowded(texts: DataFrame, part_rows: int, part_bytes: int) -> DataFrame:
    """Keys of texts with too many copies for one place, and in how many parts they go: key, parts.

    At most twice ``MOST_PARTED`` keys, however large the table is.
    """
    sizes = stored(texts.groupBy("key").agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes")).where("rows > 1"),
                   "text_copies")
    rows, total = texts.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    most = max(part_rows, rows // MOST_PARTED), max(part_bytes, total // MOST_PARTED)
    parts = F.ceil(F.greatest(F.col("rows") / most[0], F.col("bytes") / most[1])).cast("int")
    return sizes.select("key", parts.alias("parts")).where("parts > 1")


def exact_duplicates(documents: DataFrame, part_rows: int = PART_ROWS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Group ``documents`` (doc_id, text, ...) whose texts are equal apart from white space.

    Adds ``keep_id``, the doc_id of the row that stays; ``group_size``;
    ``kept``, true on that row alone; and ``text_sha256`` of the text without
    white space. The row with the most characters stays, then the one with the
    smallest doc_id; a row without doc_id only stays if no other is as long. Null
    texts are empty, and empty texts equal each other. Of repeated rows one is
    kept. ``text`` is dropped, other columns pass through; the new ones replace
    columns of the same names.
    """
    text = F.coalesce("text", F.lit(""))
    passed = F.struct(*[c for c in documents.columns if c not in ("text", *ADDED)]).alias("row")
    texts = (documents.select(passed, (-F.length(text)).alias("shorter"), F.regexp_replace(text, WHITE_SPACE, "").alias("text"))
             .select("*", F.left("text", F.lit(LEAD)).alias("lead"), F.xxhash64("text").alias("key"),
                     F.octet_length("text").alias("bytes"), F.monotonically_increasing_id().alias("at")))
    texts = stored(texts, "plain_texts")
    parts = crowded(texts, part_rows, part_bytes)
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("at"), F.col("parts")))
    order = F.struct("shorter", F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "at")
    placed = (texts.join(F.broadcast(parts), "key", "left").withColumn("part", part).withColumn("order", order)
              .repartitionByRange("lead", "key", "part"))
    # The window needs no other shuffle: rows with equal text share lead, key and part, hence a range.
    equal = Window.partitionBy("lead", "key", "part", "text").orderBy("order")
    everyone = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = stored(placed.select("row", "order", "part", F.sha2("text", 256).alias("sha"),
                                 F.first("order").over(everyone).alias("best"), F.count("*").over(everyone).alias("n")),
                   "equal_texts")
    # One row per part of a crowded text; only these parts meet by their digest.
    whole = (found.where("part is not null and order = best").groupBy("sha")
             .agg(F.min("best").alias("_best"), F.sum("n").alias("_n")))
    best = F.coalesce("_best", "best")
    return (found.join(F.broadcast(whole), "sha", "left")
            .select("row.*", best["doc_id"].alias("keep_id"), F.coalesce("_n", "n").alias("group_size"),
                    (F.col("order") == best).alias("kept"), F.col("sha").alias("text_sha256")))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_duplicates(read(spark, folder, "documents").select("doc_id", "text"))
