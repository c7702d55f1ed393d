"""What becomes of each vendor line on its way into the ledger.

Every distinct merged line gets a number that the ledger's own steps carry
along. A line's fate is the first step at which it is lost, so the fates of all
lines add up to the lines that came in, and repeated deliveries change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators import merge as M
from apledger.operators import scope as S
from apledger.operators import spend as SP
from apledger.operators.ledger import (
    FIRST_COLUMNS, LINE_ID, LedgerInputs, attributed_lines, configured, enriched_invoice_lines, group_required, invoice_headers,
    with_vendor_verdict)
from apledger.operators.relational import null_safe_join_key
from apledger.schemas import DOC_KEY, LINE_KEY
from apledger.sources.publish import checkpointed


def joined_to_headers(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """``lines`` under their headers, with NULL for details that cannot decide which line is reported.

    The ledger compares whole rows only where lines agree in ``FIRST_COLUMNS``. Documents with such lines keep all
    details; those of the others would only make the shuffles of the later steps larger.
    """
    used = {LINE_ID, "source", "vendor_no", "reference_key", *FIRST_COLUMNS}
    alike = lines.groupBy("source", *(c for c in FIRST_COLUMNS if c in lines.columns)).agg(F.count(F.lit(1)).alias("_lines"))
    tied = alike.where("_lines > 1").select(*DOC_KEY, F.lit(True).alias("_tied")).distinct()
    items = lines.join(heads.join(tied, DOC_KEY, "left"), DOC_KEY)
    return items.withColumns({c: F.when(F.col("_tied"), F.col(c)) for c in items.columns if c not in used}).drop("_tied")


def line_fates(inputs: LedgerInputs, profiles: Sequence[config.SourceProfile] = config.DEFAULT_PROFILES, as_of=None) -> DataFrame:
    """Each distinct merged vendor line with its number and its ``fate``.

    In this order: ``no_document`` (no invoice header), ``unmatched`` (dropped by the
    spend classification), ``unmapped_company``, ``no_reference_key``, ``workflow`` (another line stands
    for its workflow object or document), ``vendor_scope``, ``vendor_rules``, and ``reported``.
    """
    inputs = configured(inputs, profiles)
    merged = M.merged_vendor_lines(inputs.posted_lines, inputs.parked_lines, inputs.scope_rules, as_of, profiles)
    # The numbers are stored with the lines: computed anew they could differ.
    lines = checkpointed(merged.distinct().withColumn(LINE_ID, F.monotonically_increasing_id()))
    heads = invoice_headers(inputs, profiles, as_of).distinct()
    classified = checkpointed(SP.classify_spend(joined_to_headers(lines, heads), enriched_invoice_lines(inputs), profiles))
    kept = attributed_lines(classified, inputs).select(LINE_ID).distinct()

    def seen(rows: DataFrame, keys: list[str], flag: str) -> DataFrame:
        return rows.select(*keys).distinct().withColumn(flag, F.lit(True))

    documents = heads.groupBy(*DOC_KEY).agg(F.max(F.col("reference_key").isNotNull()).alias("_keyed"))
    companies = inputs.org_map.select(F.col("source_label").alias("source"), "company")
    vendors = S.in_scope_vendors(inputs.vendor_master, inputs.scope_rules).select("source", F.col("vendor_id").alias("_vendor"))
    judged = (
        lines.withColumn("_vendor", null_safe_join_key(F.col("vendor_no"), LINE_KEY))
        .join(documents, DOC_KEY, "left")
        .join(seen(classified, LINE_KEY, "_classified"), LINE_KEY, "left")
        .join(seen(companies, ["source", "company"], "_mapped"), ["source", "company"], "left")
        .join(seen(kept, [LINE_ID], "_kept"), LINE_ID, "left")
        .join(seen(vendors, ["source", "_vendor"], "_in_group"), ["source", "_vendor"], "left")
    )
    fate = (
        F.when(F.col("_keyed").isNull(), "no_document").when(F.col("_classified").isNull(), "unmatched")
        .when(F.col("_mapped").isNull(), "unmapped_company").when(~F.col("_keyed"), "no_reference_key")
        .when(F.col("_kept").isNull(), "workflow")
        .when(group_required(profiles) & F.col("_in_group").isNull(), "vendor_scope")
        .when(~F.col("vendor_allowed"), "vendor_rules").otherwise("reported")
    )
    return with_vendor_verdict(judged, inputs, profiles).select(*lines.columns, fate.alias("fate"))


def fate_totals(lines: DataFrame) -> DataFrame:
    """Lines and signed local amounts per source, company and fate."""
    return lines.groupBy("source", "company", "fate").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(E.signed_amount("local_amount")).cast("decimal(28,2)").alias("local_amount"))
