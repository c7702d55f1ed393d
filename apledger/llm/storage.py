"""Reading corpus tables and cutting long plans in shared storage."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.sources.publish import shared_dir

#: Rows of a narrow key table (at most a few dozen bytes each) that may be broadcast.
BROADCAST_KEYS = 500_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder, with the columns that its file has."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the folder that all executors share.

    Later steps read them from there, so a lost executor costs no recomputation.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


#: What an operator sets for its own queries. Shuffle files would otherwise fill the disks while it repeats its steps, as they
#: usually stay until the driver collects its garbage. Batches of fewer rows bound the memory that long texts take in Spark and in Python.
FRUGAL = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def with_frugal_tasks(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run the queries that ``operator`` makes of its first argument with the settings FRUGAL, and restore the session's own."""

    @wraps(operator)
    def run(df: DataFrame, *args, **options) -> DataFrame:
        conf = df.sparkSession.conf
        before = {name: conf.get(name) for name in FRUGAL}
        for name, value in FRUGAL.items():
            conf.set(name, value)
        try:
            return operator(df.select("*"), *args, **options)
        finally:
            for name, value in before.items():
                conf.set(name, value)

    return run


def rows_with_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows of ``df`` whose key is in ``keys`` (already computed, one column).

    Few keys are broadcast, so that ``df`` is filtered where it is read; many are joined by a shuffle.
    """
    small = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if small else keys, on, "left_semi")


def join_table(df: DataFrame, table: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join a computed table with one row per key: broadcast while it is small, by a shuffle beyond that."""
    return df.join(F.broadcast(table) if table.count() <= BROADCAST_KEYS else table, on, how)


def without_rejected(documents: DataFrame, judged: DataFrame) -> DataFrame:
    """``documents`` without those that ``judged`` (``doc_id``, ``kept``) rejects, with all their columns.

    An id goes if none of its rows is kept. Rows without an id stay.
    """
    rejected = cut(judged.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept")).select("doc_id"))
    return join_table(documents, rejected, "doc_id", "left_anti")
