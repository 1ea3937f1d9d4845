"""Readers and writers for the input tables.

Every read declares its schema, so Spark never samples files to infer
types, and nested columns (map tags, geometry parts) keep their types.
Parquet reads keep column pruning and filter pushdown: callers select the
columns they need and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskgrid.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table (``<base_dir>/<name>.parquet``) with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    df = spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
    return nan_to_null(df)


def files_state(spark: SparkSession, base_dir: str, names: list[str]) -> tuple:
    """Count and combined hash of path, size and time of the files behind the tables.

    It changes when any file does. The files are only listed, not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(base_dir, n) for n in names]))
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(marks)).first())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL: Spark orders NaN above every number."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# Quotes are doubled, not escaped, and nothing is trimmed, so every text survives;
# a null is an empty field and an empty text a quoted one.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

EMPTY = "\x00"          # stands for a quoted empty text while reading, which Spark else takes for a null


def csv_scan(spark: SparkSession, path: str, schema: T.StructType,
             columns: list[str] | None = None) -> DataFrame:
    """Read a headered CSV with a declared schema, optionally a column subset.

    Empty fields are missing values; a missing path is an error.
    """
    df = (spark.read.schema(schema).options(**CSV_OPTIONS)
          .option("mode", "FAILFAST").option("multiLine", True)
          .option("emptyValue", EMPTY).csv(path))
    df = df.select(*[F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in df.dtypes])
    df = nan_to_null(df)
    return df.select(*columns) if columns else df


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headered CSV, keeping the column order, into a new folder.

    The files are gzipped: as plain text, a table that repeats itself takes many times the room.
    """
    df.write.mode("errorifexists").options(**CSV_OPTIONS, compression="gzip").csv(path)
