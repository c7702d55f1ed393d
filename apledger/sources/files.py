"""Lookup files and per-source extract scans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apledger.operators.relational import union_padded


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as a string; names may contain spaces.

    Note that Spark reads both empty and quoted-empty fields as NULL, so a
    CSV cannot carry the blank-versus-NULL distinction of the ERP flags.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """CSV with a declared schema applied by position and quoted multi-line fields."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def scan_sources(spark: SparkSession, locations: Mapping[str, str], schema: StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Read one entity of every source and tag each row with its source.

    ``locations`` maps source name to path. The scans are unioned into one
    DataFrame so the ledger plan is built once for all sources.
    """
    frames = []
    for source, path in sorted(locations.items()):
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(path)
        if "source" in df.columns:
            df = df.drop("source")
        frames.append(df.withColumn("source", F.lit(source)))
    return union_padded(*frames)
