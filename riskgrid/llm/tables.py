"""Small helpers that several of the jobs share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgrid.session import fresh_path, write_and_reload


SENT_IDS = 1 << 20      # ids that are sent to every executor: some tens of MB
TEXTS_AT_ONCE = 256     # texts that a task turns into Python objects at a time


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``<folder>/<table>.parquet``; Spark opens the path, so any store works."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared output folder and read back.

    Later stages, and tasks repeated after a lost executor, start from the
    stored files instead of running the plan again.
    """
    return write_and_reload(df, fresh_path(df.sparkSession, name))


def join_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join wide ``rows`` with ``ids``: doc_id and, for inner joins, what is known of it.

    Up to ``SENT_IDS`` ids go to the rows, which then stay where they are;
    more are joined by a shuffle. Of repeated ids one counts.
    """
    ids = stored(ids.dropDuplicates(["doc_id"]), "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", how)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the batches of ``mapInArrow`` into short ones, without copying them."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def map_texts(rows: DataFrame, compute: Callable[[pa.RecordBatch], list], kept: list[str], added: str) -> DataFrame:
    """The columns ``kept`` of ``rows`` and those that ``compute`` adds, declared in ``added``.

    ``compute`` gets a few rows at a time and returns one Arrow or numpy array
    per new column. The kept columns never become Python objects.
    """
    kinds = dict(rows.dtypes)

    def run(batches):
        for part in parts(batches):
            new = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(part)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names)
        pa.default_memory_pool().release_unused()   # workers live on, and other stages need the memory

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in kept), added])
    names = [*kept, *(c.split()[0] for c in added.split(", "))]
    return rows.mapInArrow(run, schema)
