"""Relational database reads and the ledger's database sink."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table (catalog or configuration) over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def publish_table(df: DataFrame, url: str, table: str,
                  options: Mapping[str, str] | None = None) -> None:
    """Overwrite a database table with ``df`` (truncate keeps the table's DDL).

    Executors write their partitions in parallel; ``numPartitions`` in
    ``options`` caps concurrent connections to the database.
    """
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
    )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
