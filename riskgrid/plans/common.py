"""Shared plumbing for jobs: table access, writes and check results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskgrid.session import fresh_path, write_and_reload
from riskgrid.sources.tables import read_table


class Tables:
    """Lazy access to the input tables under one folder (``<base>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def store(df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the job output root and return the stored table."""
    return write_and_reload(df, fresh_path(df.sparkSession, table), partition_by)
