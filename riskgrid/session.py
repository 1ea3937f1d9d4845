"""Session settings and shared output locations.

Jobs that write tables put them under a shared folder: the Spark setting
``riskgrid.output.dir`` when present, else ``<spark.checkpoint.dir>/riskgrid``.
Every write goes to a fresh sub-folder, so a job never replaces or deletes
data it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "riskgrid.output.dir"

# Settings that suit these jobs on any cluster size. AQE re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streams that remember every request id keep them on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "riskgrid", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint goes to the session's shared checkpoint folder, so later
    stages (and retried tasks after a lost executor) read stored partitions
    instead of recomputing the upstream plan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        cp = spark.conf.get("spark.checkpoint.dir", None)
        if not cp:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared checkpoint folder")
        sc.setCheckpointDir(cp)
    # A reliable checkpoint writes the data in a second job after the one that
    # computes it; persisting first lets that job read the computed partitions
    # instead of running the whole plan again.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs (see module docstring)."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    cp = checkpoint_dir(spark)
    if not cp:
        raise RuntimeError(
            "No output folder: set spark.checkpoint.dir (shared storage) or "
            f"{OUTPUT_DIR_CONF} before running jobs that write tables."
        )
    return cp.rstrip("/") + "/riskgrid"


def fresh_path(spark: SparkSession, table: str) -> str:
    """A new, unused folder for one written table."""
    return f"{output_root(spark)}/{table}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back.

    Reading the written table back cuts the lineage, so later stages and
    retried tasks start from stored files instead of recomputing the plan.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    if not partition_by:
        return df.sparkSession.read.schema(df.schema).parquet(path)
    # Partition values come back as inferred text; restore the declared types.
    back = df.sparkSession.read.parquet(path)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
