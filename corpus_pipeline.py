"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one returns where every piece of a
document stands in the training sequences.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.llm import decontamination, packing, quality, simhash, site_lines
from riskgrid.llm.tables import join_ids, read, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlike the trusted ones."""
    trusted = quality.trusted_texts(docs, read(spark, sf_dir, "labels"))
    return quality.score_quality(docs, trusted).where("kept").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents of one source share; documents made of nothing else go."""
    left = site_lines.drop_site_lines(docs, "source")
    emptied = (F.col("lines_dropped") > 0) & (F.trim("text") == "")
    return (left.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id can't be told apart and stay.
    """
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle=3, max_bits=3)
    return join_ids(docs, groups.where("doc_id <> component_id").select("doc_id"), "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_passages(docs, read(spark, sf_dir, "benchmark"))
    return found.where(F.size("spans") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's result is stored for the next."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline_documents")
    return STAGES[-1][1](spark, docs, sf_dir)
