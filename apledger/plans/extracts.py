"""Jobs that locate and conform the source extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger import config
from apledger.sources.catalog import CatalogError, folder_catalog, resolve_locations as resolve

LEDGER_ENTITIES = ("posted_lines", "parked_lines", "doc_headers", "invoice_lines", "po_items",
                   "vendor_master", "workflow_links", "work_items", "work_item_agents")


def resolve_locations(spark: SparkSession, data_dir: str, strict: bool = True,
                      profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Storage location of every (source, entity) the ledger needs.

    The catalog is built from the folder's tables; every profiled source must
    resolve each ledger entity to exactly one path. With ``strict`` a missing
    or ambiguous entry raises :class:`CatalogError` (the check collects only
    the configuration-sized status rows).
    """
    catalog = folder_catalog(spark, data_dir, LEDGER_ENTITIES)
    wanted = spark.createDataFrame(
        [(p.source, e) for p in profiles for e in LEDGER_ENTITIES], "source string, entity string"
    )
    resolved = resolve(catalog, wanted)
    if strict:
        bad = resolved.where(F.col("status") != "ok").collect()
        if bad:
            raise CatalogError(f"unresolved catalog entries: {[tuple(r) for r in bad]}")
    return resolved
