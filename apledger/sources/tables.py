"""Reading the ERP extracts and configuration tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apledger.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema.

    Declaring the schema skips inference and makes a drifted extract fail
    at read time instead of producing wrongly typed keys downstream.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(table_path(data_dir, name))


class LedgerTables:
    """Lazy access to the tables of one data folder; each is read once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name, self.fmt)
        return self._frames[name]
