"""Jobs over invoice items: matching, spend classification, enrichment, signing,
organisation mapping and currency rescaling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators import merge as M
from apledger.operators import scope as S
from apledger.operators import spend as SP
from apledger.plans.common import AMOUNT, distinct_lines, tables
from apledger.plans.sql_common import (
    CLASSIFIED, ITEM_COLS, ITEMS, MATCHED, MERGED, PO_TYPES, doc_key_eq, invoice_match,
    to_date,
)
from apledger.schemas import DOC_KEY, LINE_KEY

ITEM_KEY = LINE_KEY + ["parked"]
SPEND_COLUMNS = ITEM_KEY + ["spend_type", "invoice_line_no", "po_no", "po_item", "invoice_ref_doc"]


def merged_lines_and_headers(spark: SparkSession, data_dir: str, as_of=None,
                             profiles=config.DEFAULT_PROFILES):
    t = tables(spark, data_dir)
    lines = M.merged_vendor_lines(t.posted_lines, t.parked_lines, t.scope_rules, as_of, profiles)
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of)
    return t, lines, heads


def invoice_items(spark: SparkSession, data_dir: str, as_of=None, profiles=config.DEFAULT_PROFILES):
    t, lines, heads = merged_lines_and_headers(spark, data_dir, as_of, profiles)
    return t, SP.document_items(lines, heads)


def document_vendor_items(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Merged vendor lines under their merged headers of invoice document types."""
    _, items = invoice_items(spark, data_dir, as_of)
    return items.select(
        *ITEM_KEY, "doc_type", "reference_key", "vendor_no", "debit_credit", "doc_amount",
        "posting_date", "header_parked",
    )


DOCUMENT_VENDOR_ITEMS_SQL = MERGED + "," + ITEMS + f"""
SELECT {ITEM_COLS}, doc_type, reference_key, vendor_no, debit_credit, doc_amount, posting_date, header_parked
FROM items
"""


def invoice_matched_lines(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Invoice items with each logistics invoice line they match."""
    t, items = invoice_items(spark, data_dir, as_of)
    return SP.matched_invoice_lines(items, t.invoice_lines).select(
        *ITEM_KEY, "invoice_no", *SP.INVOICE_COLUMNS
    )


INVOICE_MATCHED_LINES_SQL = MERGED + "," + ITEMS + "," + MATCHED + f"""
SELECT {ITEM_COLS}, invoice_no, invoice_line_no, po_no, po_item, invoice_ref_doc FROM matched
"""


def classified_items(spark: SparkSession, data_dir: str, as_of=None,
                     profiles=config.DEFAULT_PROFILES):
    t, items = invoice_items(spark, data_dir, as_of, profiles)
    return t, SP.classify_spend(items, t.invoice_lines, profiles)


def classify_spend(spark: SparkSession, data_dir: str, as_of=None,
                   profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Invoice items tagged LIV (per matching invoice line) or FI, with suppression."""
    _, classified = classified_items(spark, data_dir, as_of, profiles)
    return classified.select(*SPEND_COLUMNS)


CLASSIFY_SPEND_SQL = MERGED + "," + ",".join([ITEMS, MATCHED, CLASSIFIED]) + " SELECT * FROM classified"


def classify_spend_by_type(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Invoice items tagged by document type: PO types need a match, others are FI."""
    t, items = invoice_items(spark, data_dir, as_of)
    return SP.classify_spend_by_type(items, t.invoice_lines).select(*SPEND_COLUMNS)


CLASSIFY_SPEND_BY_TYPE_SQL = MERGED + "," + ",".join([ITEMS, MATCHED]) + f"""
SELECT {ITEM_COLS}, 'LIV' AS spend_type, invoice_line_no, po_no, po_item, invoice_ref_doc
FROM matched WHERE doc_type IN {PO_TYPES}
UNION ALL
SELECT {ITEM_COLS}, 'FI', NULL, NULL, NULL, NULL FROM items WHERE doc_type NOT IN {PO_TYPES}
"""


def partial_invoice_match_losses(spark: SparkSession, data_dir: str, as_of=None,
                                 profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Unmatched items dropped because another line of their document matched."""
    t, items = invoice_items(spark, data_dir, as_of, profiles)
    return SP.partial_match_losses(items, t.invoice_lines, profiles).select(*ITEM_KEY)


PARTIAL_INVOICE_MATCH_LOSSES_SQL = MERGED + "," + ",".join([ITEMS, MATCHED]) + f"""
SELECT {ITEM_COLS} FROM items i
WHERE i.source <> 'ivy'
  AND NOT EXISTS (SELECT 1 FROM invoice_lines v WHERE {invoice_match('i', 'v')})
  AND EXISTS (SELECT 1 FROM matched m
              WHERE m.source = i.source AND m.doc_no = i.doc_no AND (i.source = 'birch' OR m.company = i.company))
"""


def spend_type_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per source and spend type: item rows and distinct documents."""
    _, classified = classified_items(spark, data_dir, as_of)
    return classified.groupBy("source", "spend_type").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct(F.struct("company", "doc_no", "fiscal_year")).alias("documents"),
    )


SPEND_TYPE_COUNTS_SQL = MERGED + "," + ",".join([ITEMS, MATCHED, CLASSIFIED]) + """
SELECT source, spend_type, count(*)::BIGINT AS item_rows,
       count(DISTINCT (company, doc_no, fiscal_year))::BIGINT AS documents
FROM classified GROUP BY source, spend_type
"""


def po_item_enrichment(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """PO-backed items with their purchase-order item details.

    Only an invoice line gives an item its purchase order, so the match alone finds them.
    """
    t, items = invoice_items(spark, data_dir, as_of)
    matched = SP.matched_invoice_lines(items, t.invoice_lines).where("po_no is not null")
    return SP.enrich_po_item(matched, t.po_items).select(
        *ITEM_KEY, "po_no", "po_item", "goods_receipt_flag", "net_price", "plant", "requisition_no",
        "requester",
    )


PO_ITEM_ENRICHMENT_SQL = MERGED + "," + ",".join([ITEMS, MATCHED, CLASSIFIED]) + """
SELECT c.source, c.company, c.doc_no, c.fiscal_year, c.line_no, c.parked, c.po_no, c.po_item,
       p.goods_receipt_flag, p.net_price, p.plant, p.requisition_no, p.requester
FROM classified c LEFT JOIN po_items p
  ON p.source = c.source AND p.company = c.company AND p.po_no = c.po_no AND p.po_item = c.po_item
WHERE c.spend_type = 'LIV' AND c.po_no IS NOT NULL
"""


def vendor_enrichment(spark: SparkSession, data_dir: str, as_of=None,
                      profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Merged lines with in-scope vendor data; unknown or out-of-scope vendors
    dropped in sources that require a vendor group."""
    t, lines, _ = merged_lines_and_headers(spark, data_dir, as_of, profiles)
    vendors = S.in_scope_vendors(t.vendor_master, t.scope_rules)
    enriched = SP.enrich_vendor(lines, vendors)
    lenient = [p.source for p in profiles if not p.require_vendor_group]
    applies = ~F.col("source").isin(lenient) if lenient else F.lit(True)
    return S.require_vendor_group(enriched, applies).select(
        *ITEM_KEY, "vendor_no", "vendor_id", "vendor_name", "vendor_group", "vendor_country"
    )


VENDOR_ENRICHMENT_SQL = MERGED + """,
vendors AS (
  SELECT v.* FROM vendor_master v
  WHERE v.vendor_group IN (SELECT value FROM scope s WHERE s.source = v.source AND s.dimension = 'vendor_group')
)
SELECT l.source, l.company, l.doc_no, l.fiscal_year, l.line_no, l.parked, l.vendor_no,
       v.vendor_id, v.vendor_name, v.vendor_group, v.vendor_country
FROM merged_lines l LEFT JOIN vendors v ON v.source = l.source AND v.vendor_id = l.vendor_no
WHERE l.source IN ('elm', 'hazel') OR v.vendor_group IS NOT NULL
"""


def vendor_rules_filter(spark: SparkSession, data_dir: str, as_of=None,
                        profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Merged lines after the per-company vendor restrictions of the profiles."""
    t, lines, _ = merged_lines_and_headers(spark, data_dir, as_of, profiles)
    judged = S.flag_allowed_vendors(lines.select(*ITEM_KEY, "vendor_no"), S.vendor_rule_table(spark, profiles))
    return judged.where("vendor_allowed").drop("vendor_allowed")


VENDOR_RULES_FILTER_SQL = MERGED + f"""
SELECT {ITEM_COLS}, vendor_no FROM merged_lines
WHERE source NOT IN ('elm', 'fir')
   OR (source = 'elm' AND ((company = '7000' AND (vendor_no BETWEEN '0000100001' AND '0000100003'
                                                  OR vendor_no = '0000100005'))
                           OR company IN ('7010', '7100')))
   OR (source = 'fir' AND ((company = '8000' AND vendor_no BETWEEN '0000000000' AND '0999999999')
                           OR company IN ('8100', '8200', '8300', '1000')))
"""


def organisation_mapping(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Merged lines with business, sub-business and region of their company."""
    t, lines, _ = merged_lines_and_headers(spark, data_dir, as_of)
    return SP.map_organisation(lines, t.org_map).select(
        *ITEM_KEY, "business", "sub_business", "org_region"
    )


ORGANISATION_MAPPING_SQL = MERGED + f"""
SELECT l.source, l.company, l.doc_no, l.fiscal_year, l.line_no, l.parked, o.business, o.sub_business, o.org_region
FROM merged_lines l JOIN org_map o ON o.source_label = l.source AND o.company = l.company
"""


def signed_amounts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Merged lines with credits (indicator 'H') negated in all three amounts."""
    _, lines, _ = merged_lines_and_headers(spark, data_dir, as_of)
    return lines.select(
        *ITEM_KEY, "debit_credit",
        *[E.signed_amount(c).alias(c) for c in ("doc_amount", "local_amount", "local2_amount")],
    )


SIGNED_AMOUNTS_SQL = MERGED + f"""
SELECT {ITEM_COLS}, debit_credit,
  CASE WHEN debit_credit = 'H' THEN -doc_amount ELSE doc_amount END AS doc_amount,
  CASE WHEN debit_credit = 'H' THEN -local_amount ELSE local_amount END AS local_amount,
  CASE WHEN debit_credit = 'H' THEN -local2_amount ELSE local2_amount END AS local2_amount
FROM merged_lines
"""


def currency_rescaled_amounts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Signed document amount rescaled by the source's currency multiplier."""
    t, lines, heads = merged_lines_and_headers(spark, data_dir, as_of)
    rows = lines.join(heads.select(*DOC_KEY, "currency"), DOC_KEY, "inner").withColumn(
        "signed_doc_amount", E.signed_amount("doc_amount")
    )
    joined = SP.join_currency_factors(rows, t.currency_factors)
    return joined.select(
        *ITEM_KEY, "currency", "signed_doc_amount", "factor",
        E.scaled_amount("signed_doc_amount", "factor", "_factor_matched").alias("scaled_doc_amount"),
    )


CURRENCY_RESCALED_AMOUNTS_SQL = MERGED + f""",
rows AS (
  SELECT l.*, h.currency, CASE WHEN l.debit_credit = 'H' THEN -l.doc_amount ELSE l.doc_amount END AS signed
  FROM merged_lines l JOIN merged_headers h ON {doc_key_eq('l', 'h')}
)
SELECT r.source, r.company, r.doc_no, r.fiscal_year, r.line_no, r.parked, r.currency,
       r.signed AS signed_doc_amount, f.factor,
       CASE WHEN f.currency IS NOT NULL
            THEN CAST(r.signed * TRY_CAST(f.factor AS DECIMAL(19,8)) AS DECIMAL(31,8))
            ELSE CAST(r.signed AS DECIMAL(31,8)) END AS scaled_doc_amount
FROM rows r LEFT JOIN currency_factors f ON f.source_label = r.source AND f.currency = r.currency
"""


def open_items_by_vendor(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open signed amounts per vendor and document currency."""
    _, lines, heads = merged_lines_and_headers(spark, data_dir, as_of)
    rows = lines.join(heads.select(*DOC_KEY, "currency"), DOC_KEY, "inner")
    is_open = F.col("parked") | F.coalesce(F.col("clearing_doc_no") == "", F.lit(True))
    return rows.where(is_open).groupBy("source", "vendor_no", "currency").agg(
        F.count(F.lit(1)).alias("open_lines"),
        F.sum(E.signed_amount("doc_amount")).cast("decimal(28,2)").alias("open_amount"),
    )


OPEN_ITEMS_BY_VENDOR_SQL = MERGED + f"""
SELECT l.source, l.vendor_no, h.currency, count(*)::BIGINT AS open_lines,
       CAST(sum(CASE WHEN l.debit_credit = 'H' THEN -l.doc_amount ELSE l.doc_amount END) AS DECIMAL(28,2))
         AS open_amount
FROM merged_lines l JOIN merged_headers h ON {doc_key_eq('l', 'h')}
WHERE l.parked OR l.clearing_doc_no = '' OR l.clearing_doc_no IS NULL
GROUP BY l.source, l.vendor_no, h.currency
"""


def credit_items(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Merged lines whose signed document amount is zero or negative."""
    _, lines, _ = merged_lines_and_headers(spark, data_dir, as_of)
    signed = lines.select(*ITEM_KEY, "debit_credit", E.signed_amount("doc_amount").alias("signed_doc_amount"))
    return S.filter_credit_items(signed)


CREDIT_ITEMS_SQL = MERGED + f"""
SELECT * FROM (
  SELECT {ITEM_COLS}, debit_credit,
         CASE WHEN debit_credit = 'H' THEN -doc_amount ELSE doc_amount END AS signed_doc_amount
  FROM merged_lines) WHERE signed_doc_amount <= 0
"""


def cleared_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted vendor-account lines cleared by a payment document, with the clearing date."""
    posted = tables(spark, data_dir).posted_lines
    kept = S.filter_cleared(posted.where(F.col("account_type") == config.VENDOR_ACCOUNT_TYPE))
    return kept.select(*LINE_KEY, "clearing_doc_no", E.parse_compact_date("clearing_date").alias("clearing_date"))


CLEARED_ITEMS_SQL = f"""
SELECT source, company, doc_no, fiscal_year, line_no, clearing_doc_no, {to_date('clearing_date')} AS clearing_date
FROM posted_lines WHERE account_type = 'K' AND starts_with(clearing_doc_no, '2')
"""


def service_entry_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-order backed invoice lines with their service entry sheet's dates, creator and approver."""
    t = tables(spark, data_dir)
    return SP.enrich_service_entry(t.invoice_lines.where("po_no is not null"), t.service_entries).select(
        "source", "company", "invoice_no", "fiscal_year", "invoice_line_no", "po_no", "sheet_no",
        "service_posting_date", "service_created_date", "service_created_by", "service_approver")


SERVICE_ENTRY_ENRICHMENT_SQL = """
SELECT i.source, i.company, i.invoice_no, i.fiscal_year, i.invoice_line_no, i.po_no, i.invoice_ref_doc AS sheet_no,
       s.service_posting_date, s.service_created_date, s.service_created_by, s.service_approver
FROM invoice_lines i LEFT JOIN (SELECT DISTINCT * FROM service_entries) s
  ON s.source = i.source AND s.sheet_no = i.invoice_ref_doc AND s.po_no = i.po_no
WHERE i.po_no IS NOT NULL
"""


def po_header_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-order backed invoice lines with their purchase order's function, group and organisation."""
    t = tables(spark, data_dir)
    return SP.enrich_po_header(t.invoice_lines.where("po_no is not null"), t.po_headers).select(
        "source", "company", "invoice_no", "fiscal_year", "invoice_line_no", "po_no",
        "po_function", "purchasing_group", "purchasing_org")


PO_HEADER_ENRICHMENT_SQL = """
SELECT i.source, i.company, i.invoice_no, i.fiscal_year, i.invoice_line_no, i.po_no,
       p.po_function, p.purchasing_group, p.purchasing_org
FROM invoice_lines i LEFT JOIN (SELECT DISTINCT * FROM po_headers) p
  ON p.source = i.source AND p.company = i.company AND p.po_no = i.po_no
WHERE i.po_no IS NOT NULL
"""


def vendor_company_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted vendor lines with the vendor's reconciliation account in their company."""
    t = tables(spark, data_dir)
    return SP.enrich_vendor_company(S.filter_vendor_lines(t.posted_lines), t.vendor_companies).select(
        *DOC_KEY, "line_no", "vendor_no", "recon_account")


VENDOR_COMPANY_ENRICHMENT_SQL = """
SELECT l.source, l.company, l.doc_no, l.fiscal_year, l.line_no, l.vendor_no, v.recon_account
FROM posted_lines l LEFT JOIN (SELECT DISTINCT * FROM vendor_companies) v
  ON v.source = l.source AND v.company = l.company AND v.vendor_no = l.vendor_no
WHERE l.account_type = 'K' AND l.special_gl_flag = '' AND l.balance_sheet_flag = 'X'
"""


def business_spend_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Invoiced spend per year and currency by business and sub-business, with subtotals, split by purchase-order backing.

    A company that belongs to two businesses counts in both, but once in the total.
    """
    t, classified = classified_items(spark, data_dir, as_of)
    types = classified.select(*LINE_KEY, "spend_type").distinct()
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of).select(*DOC_KEY, "local2_currency").distinct()
    lines = distinct_lines(spark, data_dir, as_of, "vendor_no", "debit_credit", "local2_amount").join(types, LINE_KEY).join(heads, DOC_KEY)
    amount = E.signed_amount("local2_amount")
    # Levels depend on the company alone, so lines are summed per company and vendor before they are repeated for each level.
    sums = lines.groupBy("fiscal_year", "local2_currency", "source", "company", "vendor_no").agg(
        F.count(F.lit(1)).alias("lines"), *(F.sum(F.when(F.col("spend_type") == kind, amount)).alias(kind) for kind in (config.PO_BACKED, config.NON_PO)))
    none = F.lit(None).cast("string")
    levels = [("sub_business", F.col("business"), F.col("sub_business")), ("business", F.col("business"), none), ("total", none, none)]
    places = t.org_map.select("source_label", "company", F.explode(F.array(*(
        F.struct(F.lit(name).alias("level"), b.alias("business"), s.alias("sub_business")) for name, b, s in levels))).alias("place"))
    placed = SP.map_organisation(sums, places.select("source_label", "company", "place.*").distinct())
    return placed.groupBy("fiscal_year", "local2_currency", "level", "business", "sub_business").agg(
        F.sum("lines").alias("line_count"), F.count_distinct("source", "vendor_no").alias("vendor_count"),
        *(F.coalesce(F.sum(kind), F.lit(0)).cast(AMOUNT).alias(name) for kind, name in ((config.PO_BACKED, "po_amount"), (config.NON_PO, "other_amount"))))


BUSINESS_SPEND_REPORT_SQL = MERGED + "," + ",".join([ITEMS, MATCHED, CLASSIFIED]) + f""",
numbered AS (
  SELECT row_number() OVER () AS line_id, l.*, CASE WHEN debit_credit = 'H' THEN -local2_amount ELSE local2_amount END AS amount
  FROM (SELECT DISTINCT * FROM merged_lines) l),
spend AS (
  SELECT DISTINCT n.*, c.spend_type, h.local2_currency, o.business, o.sub_business
  FROM numbered n
  JOIN (SELECT DISTINCT source, company, doc_no, fiscal_year, line_no, spend_type FROM classified) c
    ON {doc_key_eq('c', 'n')} AND c.line_no = n.line_no
  JOIN merged_headers h ON {doc_key_eq('h', 'n')}
  JOIN org_map o ON o.source_label = n.source AND o.company = n.company),
levelled AS (
  SELECT 'sub_business' AS level, * FROM spend
  UNION SELECT 'business', * REPLACE (NULL AS sub_business) FROM spend
  UNION SELECT 'total', * REPLACE (NULL AS business, NULL AS sub_business) FROM spend)
SELECT fiscal_year, local2_currency, level, business, sub_business, count(*) AS line_count,
       count(DISTINCT source || '/' || vendor_no) AS vendor_count,
       coalesce(sum(amount) FILTER (spend_type = 'LIV'), 0) AS po_amount, coalesce(sum(amount) FILTER (spend_type = 'FI'), 0) AS other_amount
FROM levelled GROUP BY ALL
"""
