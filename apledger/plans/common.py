"""Shared plumbing of the jobs: table access and lines without repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apledger.operators import merge as M
from apledger.schemas import VERSION_KEY
from apledger.sources.tables import LedgerTables

AMOUNT = "decimal(28,2)"


def tables(spark: SparkSession, data_dir: str) -> LedgerTables:
    """The tables of ``data_dir``, each read once with its declared schema."""
    return LedgerTables(spark, data_dir)


def distinct_lines(spark: SparkSession, data_dir: str, as_of, *columns: str) -> DataFrame:
    """Merged vendor lines with the given columns, repeated deliveries once.

    Deliveries that agree in the line's key, client and change stamp are
    copies, so comparing these and the chosen columns compares whole rows.
    """
    t = tables(spark, data_dir)
    lines = M.merged_vendor_lines(t.posted_lines, t.parked_lines, t.scope_rules, as_of)
    return lines.select(*dict.fromkeys([*VERSION_KEY, "changed_at", "parked", *columns])).distinct()
