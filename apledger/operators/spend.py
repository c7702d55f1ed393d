"""Spend classification: purchase-order backed (LIV) versus non-PO (FI) items,
and the lookups that enrich them.

Classification: items are left-joined to their logistics invoice lines once,
matched rows become LIV, and unmatched rows become FI only when no item of
their document group matched (the document-level suppression rule). The
group flag is a partial aggregate over the same joined rows, joined back, so
it needs no anti join of two branches and is safe for very large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators.relational import bounded_broadcast, null_safe_join_key
from apledger.schemas import DOC_KEY

INVOICE_COLUMNS = ["invoice_line_no", "po_no", "po_item", "invoice_ref_doc"]


def document_items(lines: DataFrame, headers: DataFrame,
                   doc_types: Sequence[str] = config.INVOICE_DOC_TYPES) -> DataFrame:
    """Vendor lines under their document headers of invoice types.

    Inner join on the document key; a line meets every header row of its key.
    The header's ``parked`` flag is kept as ``header_parked``.
    """
    heads = headers.where(F.col("doc_type").isin(list(doc_types))).withColumnRenamed(
        "parked", "header_parked"
    )
    return lines.join(heads, DOC_KEY, "inner")


def _invoice_side(invoice_lines: DataFrame) -> DataFrame:
    """Invoice lines keyed for the match; any extra (enrichment) columns ride along."""
    keys = {"source", "company", "fiscal_year", "invoice_no", *INVOICE_COLUMNS}
    extra = [c for c in invoice_lines.columns if c not in keys]
    return invoice_lines.select(
        F.col("source").alias("_inv_source"),
        F.col("company").alias("_inv_company"),
        F.col("fiscal_year").alias("_inv_year"),
        F.col("invoice_no"),
        E.short_line_number("invoice_line_no").alias("_inv_line"),
        *INVOICE_COLUMNS,
        *extra,
    )


def join_invoice_lines(items: DataFrame, invoice_lines: DataFrame, how: str = "left",
                       extra: Column | None = None) -> DataFrame:
    """Join items to logistics invoice lines of the same source.

    Keys: company, fiscal year, invoice number = first ten characters of the
    header's reference key, and line number = characters 4-6 of the invoice
    line number. Items without a reference key never match; for a left join
    their NULL key is replaced by a non-matching, row-dependent value so they
    do not pile up in one shuffle partition. ``extra`` adds a condition on the
    item (for instance, only PO document types may match).
    """
    key = E.invoice_number("reference_key")
    if how == "left":
        key = null_safe_join_key(key, ["source", "company", "doc_no", "fiscal_year", "line_no"])
    left = items.withColumn("_inv_key", key)
    right = _invoice_side(invoice_lines)
    cond = (
        (left["source"] == right["_inv_source"])
        & (left["company"] == right["_inv_company"])
        & (left["fiscal_year"] == right["_inv_year"])
        & (left["_inv_key"] == right["invoice_no"])
        & (left["line_no"] == right["_inv_line"])
    )
    if extra is not None:
        cond = cond & extra
    joined = left.join(right, cond, how)
    return joined.drop("_inv_key", "_inv_source", "_inv_company", "_inv_year", "_inv_line")


def matched_invoice_lines(items: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """One row per item and matching invoice line; unmatched items are absent."""
    return join_invoice_lines(items, invoice_lines, "inner")


def exclusion_group(no_company_sources: Sequence[str]) -> list[Column]:
    """Key of the FI suppression group: (source, company, doc_no), or
    (source, doc_no) for sources that ignore company. Fiscal year is never
    part of it."""
    company = F.col("company")
    if no_company_sources:
        company = F.when(~F.col("source").isin(list(no_company_sources)), company)
    return [F.col("source"), company, F.col("doc_no")]


def _profile_lists(profiles: Sequence[config.SourceProfile]):
    optional = [p.source for p in profiles if p.invoice_match == "optional"]
    no_company = [p.source for p in profiles if not p.exclude_on_company]
    return optional, no_company


def with_match_flags(items: DataFrame, invoice_lines: DataFrame,
                     profiles: Sequence[config.SourceProfile] = config.DEFAULT_PROFILES) -> DataFrame:
    """Items left-joined to invoice lines with ``_matched`` and ``_group_matched``.

    ``_group_matched`` is true when any item of the row's suppression group
    matched an invoice line in any fiscal year.
    """
    _, no_company = _profile_lists(profiles)
    joined = join_invoice_lines(items, invoice_lines, "left")
    _, company, _ = exclusion_group(no_company)
    flagged = joined.withColumns({
        "_matched": F.col("invoice_no").isNotNull(),
        "_grp_company": F.coalesce(company, F.lit("")),
    })
    # A grouped aggregate (partial on the map side) joined back, instead of a
    # window: a document group holding most rows is combined in every task,
    # and the join back is split by adaptive skew handling. The aggregate
    # reads the same joined rows without a filter, so Spark reuses their
    # shuffles rather than computing them twice.
    groups = flagged.groupBy(
        F.col("source").alias("_g_source"), F.col("_grp_company").alias("_g_company"),
        F.col("doc_no").alias("_g_doc"),
    ).agg(F.max("_matched").alias("_group_matched"))
    cond = (
        (flagged["source"] == groups["_g_source"])
        & (flagged["_grp_company"] == groups["_g_company"])
        & (flagged["doc_no"] == groups["_g_doc"])
    )
    return flagged.join(groups, cond, "inner").drop("_g_source", "_g_company", "_g_doc", "_grp_company")


def classify_spend(items: DataFrame, invoice_lines: DataFrame,
                   profiles: Sequence[config.SourceProfile] = config.DEFAULT_PROFILES) -> DataFrame:
    """Tag items LIV (one row per matching invoice line) or FI.

    FI rows are the items of document groups with no matched item; the
    unmatched items of a partly matched group are not reported, as the
    reporting rule requires. Sources whose invoice match is optional tag every
    item LIV, unmatched ones once with NULL invoice columns.
    """
    optional, _ = _profile_lists(profiles)
    flagged = with_match_flags(items, invoice_lines, profiles)
    is_optional = F.col("source").isin(optional) if optional else F.lit(False)
    spend_type = (
        F.when(is_optional | F.col("_matched"), F.lit(config.PO_BACKED))
        .when(~F.col("_group_matched"), F.lit(config.NON_PO))
    )
    tagged = flagged.withColumn("spend_type", spend_type).where(F.col("spend_type").isNotNull())
    null_invoice = {c: F.when(F.col("spend_type") == config.PO_BACKED, F.col(c)) for c in INVOICE_COLUMNS}
    return tagged.withColumns(null_invoice).drop("_matched", "_group_matched", "invoice_no")


def join_currency_factors(rows: DataFrame, factors: DataFrame) -> DataFrame:
    """Left join the source's multiplier for the row's document currency."""
    right = bounded_broadcast(
        factors.select(
            F.col("source_label").alias("_f_source"), F.col("currency").alias("_f_currency"),
            "factor", F.lit(True).alias("_factor_matched"),
        )
    )
    cond = (rows["source"] == right["_f_source"]) & (rows["currency"] == right["_f_currency"])
    joined = rows.join(right, cond, "left").drop("_f_source", "_f_currency")
    return joined.withColumn("_factor_matched", F.coalesce("_factor_matched", F.lit(False)))


def map_organisation(items: DataFrame, org_map: DataFrame) -> DataFrame:
    """Inner join business, sub-business and region on source label and company."""
    org = bounded_broadcast(org_map.withColumnRenamed("source_label", "source"))
    return items.join(org, ["source", "company"], "inner")


def partial_match_losses(items: DataFrame, invoice_lines: DataFrame,
                         profiles: Sequence[config.SourceProfile] = config.DEFAULT_PROFILES) -> DataFrame:
    """Items dropped by suppression: unmatched while their group matched."""
    optional, _ = _profile_lists(profiles)
    flagged = with_match_flags(items, invoice_lines, profiles)
    lost = ~F.col("_matched") & F.col("_group_matched")
    if optional:
        lost = lost & ~F.col("source").isin(optional)
    return flagged.where(lost).drop("_matched", "_group_matched", "invoice_no", *INVOICE_COLUMNS)


def classify_spend_by_type(items: DataFrame, invoice_lines: DataFrame,
                           po_types: Sequence[str] = config.PO_DOC_TYPES) -> DataFrame:
    """PO document types need an invoice match (LIV, unmatched dropped); other
    types are FI once each, matched or not. No suppression across documents.

    One left join whose condition admits only PO-type items, so non-PO items
    come out exactly once.
    """
    is_po = F.col("doc_type").isin(list(po_types))
    joined = join_invoice_lines(items, invoice_lines, "left", extra=is_po)
    matched = F.col("invoice_no").isNotNull()
    spend_type = F.when(is_po & matched, F.lit(config.PO_BACKED)).when(~is_po, F.lit(config.NON_PO))
    return joined.withColumn("spend_type", spend_type).where(F.col("spend_type").isNotNull()).drop(
        "invoice_no"
    )


def lookup(items: DataFrame, table: DataFrame, keys: Sequence[str], often_missing: str) -> DataFrame:
    """Left join of one row per key of ``table``, whose rows with equal keys are copies.

    Rows whose ``often_missing`` key is NULL or blank are spread over all
    partitions instead of meeting in one.
    """
    missing = F.col(often_missing).isNull() | (F.col(often_missing) == "")
    spread = [c for c in ("company", "doc_no", "fiscal_year", "line_no", "invoice_no", "invoice_line_no") if c in items.columns]
    left = items.withColumn("_key", null_safe_join_key(F.when(~missing, F.col(often_missing)), spread))
    right = table.dropDuplicates(list(keys)).withColumnRenamed(often_missing, "_key")
    rest = [k for k in keys if k != often_missing]
    return left.join(right, [*rest, "_key"], "left").select(*items.columns, *(c for c in table.columns if c not in keys))


def enrich_po_item(items: DataFrame, po_items: DataFrame) -> DataFrame:
    """Left join purchase-order item details on source, company, PO and item."""
    return lookup(items, po_items, ["source", "company", "po_no", "po_item"], "po_no")


def enrich_po_header(items: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Left join purchase-order header details on source, company and PO."""
    return lookup(items, po_headers, ["source", "company", "po_no"], "po_no")


def enrich_service_entry(items: DataFrame, service_entries: DataFrame) -> DataFrame:
    """Left join service entry sheets on source, sheet number (the invoice's
    reference document) and PO."""
    keyed = items.withColumn("sheet_no", F.col("invoice_ref_doc"))
    return lookup(keyed, service_entries, ["source", "sheet_no", "po_no"], "sheet_no")


def enrich_vendor(items: DataFrame, vendors: DataFrame) -> DataFrame:
    """Left join vendor master rows on source and vendor number = vendor id.

    The master's own ``vendor_id`` is kept, so it is NULL when nothing matched.
    NULL vendor numbers are spread over partitions instead of piling up.
    """
    left = items.withColumn(
        "_vendor_key",
        null_safe_join_key(F.col("vendor_no"), ["source", "company", "doc_no", "fiscal_year", "line_no"]),
    )
    right = vendors.withColumnRenamed("source", "_v_source")
    cond = (left["source"] == right["_v_source"]) & (left["_vendor_key"] == right["vendor_id"])
    return left.join(right, cond, "left").drop("_vendor_key", "_v_source")


def enrich_vendor_company(items: DataFrame, vendor_companies: DataFrame) -> DataFrame:
    """Left join the vendor's per-company data (reconciliation account)."""
    return lookup(items, vendor_companies, ["source", "company", "vendor_no"], "vendor_no")
