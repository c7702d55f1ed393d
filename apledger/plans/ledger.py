"""Ledger jobs: build, publish and keep current the accounts-payable item
ledger, plus the investigative jobs that follow items to their approvals.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators import merge as M
from apledger.operators import scope as S
from apledger.operators import spend as SP
from apledger.operators import workflow as W
from apledger.operators.completeness import fate_totals, line_fates
from apledger.operators.ledger import LINE_OUTPUT, TRACE_OUTPUT, LedgerInputs, build_ledger
from apledger.operators.refresh import CONFIGURATION, changed_entries, input_fingerprints, refresh_ledger
from apledger.plans.common import tables
from apledger.plans.sql_common import (
    ELIGIBLE_LINKS, ITEMS, LATEST_ITEM, LATEST_WORKFLOW, MATCHED, MERGED_HEADERS, MERGED_LINES, PARKED_SIDE,
    PO_TYPES, POSTED_SIDE, SCOPE, SCOPED_HEADERS, doc_key_eq, invoice_match, to_date, to_int, to_num,
)
from apledger.schemas import DOC_KEY, LINE_KEY
from apledger.sources.located import located_tables
from apledger.sources.publish import (
    checkpointed, finished_versions, publish_version, read_published, shared_dir,
)
from apledger.sources.tables import LedgerTables

BASE_TABLES = ("posted_lines", "parked_lines", "doc_headers", "invoice_lines", "po_items",
               "vendor_master", "workflow_links", "work_items", "work_item_agents", "scope_rules",
               "org_map", "currency_factors")
ENRICHING_TABLES = ("po_headers", "service_entries", "vendor_companies", "agent_directory")


def ledger_inputs(t: LedgerTables, enriched: bool = False) -> LedgerInputs:
    """The ledger's tables of a data folder, with the four that only enrich it if asked for."""
    names = BASE_TABLES + ENRICHING_TABLES if enriched else BASE_TABLES
    return LedgerInputs(**{name: getattr(t, name) for name in names})


def consolidated_ledger(spark: SparkSession, data_dir: str, as_of=None, grain: str = "document",
                        profiles: Sequence[config.SourceProfile] = config.DEFAULT_PROFILES,
                        enriched: bool = False) -> DataFrame:
    """The item ledger of all profiled sources in one plan."""
    return build_ledger(ledger_inputs(tables(spark, data_dir), enriched), profiles, as_of, grain)


def located_ledger(spark: SparkSession, catalog: DataFrame, as_of=None, grain: str = "document",
                   profiles: Sequence[config.SourceProfile] = config.DEFAULT_PROFILES) -> DataFrame:
    """The item ledger of the profiled sources, read from the extracts that ``catalog`` locates.

    Extracts of other sources are not opened. The result equals the ledger over shared tables with the same rows.
    """
    return build_ledger(LedgerInputs(**located_tables(spark, catalog, profiles)), profiles, as_of, grain)


def enriched_ledger(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The consolidated ledger with purchase-order headers, service entry sheets,
    the vendors' reconciliation accounts and the agents' names."""
    return consolidated_ledger(spark, data_dir, as_of, enriched=True)


def line_grain_ledger(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The consolidated ledger with every line kept: each line carries its own
    document's latest workflow; nothing is collapsed across lines or years."""
    return consolidated_ledger(spark, data_dir, as_of, grain="line")


def document_totals(ledger_rows: DataFrame) -> DataFrame:
    """Per document: ledger rows, and lines and amounts over distinct lines.

    A line of the ledger repeats for each of its agents, invoice matches and
    business mappings. It is told by its own columns, which these do not change, and counts once.
    """
    keys = ["source", "company", "doc_no", "fiscal_year"]
    line = [*dict.fromkeys([*TRACE_OUTPUT, *LINE_OUTPUT, "doc_amount"])]
    lines = ledger_rows.groupBy(*line).agg(F.count(F.lit(1)).alias("_rows"))
    return lines.groupBy(*keys).agg(
        F.sum("_rows").alias("ledger_rows"), F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("doc_amount").alias("doc_amount"), F.sum("local_amount").alias("local_amount"))


def ledger_document_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per document: ledger rows, distinct lines and their rescaled document and
    local amounts, from the ledger that keeps every line."""
    return document_totals(line_grain_ledger(spark, data_dir, as_of))


def ledger_completeness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Lines and amounts per source, company and fate: how many the ledger reports, and where the others are lost."""
    return fate_totals(line_fates(ledger_inputs(tables(spark, data_dir)), as_of=as_of))


_FIRST_LINE = """company NULLS LAST, doc_no NULLS LAST, fiscal_year NULLS LAST, line_no NULLS LAST, client NULLS LAST, po_no NULLS LAST,
      po_item NULLS LAST, parked, header_parked, invoice_line_no NULLS LAST, vendor_id NULLS LAST, business NULLS LAST,
      doc_amount NULLS LAST, local_amount NULLS LAST"""

LEDGER_COMPLETENESS_SQL = "WITH" + ",".join(
    [SCOPE, POSTED_SIDE, PARKED_SIDE, """
merged_lines AS (
  SELECT row_number() OVER () AS line_id, * FROM (SELECT DISTINCT * FROM (""" + MERGED_LINES.split("(", 1)[1].rsplit(")", 1)[0] + """))
)""", SCOPED_HEADERS, MERGED_HEADERS, ITEMS, MATCHED, ELIGIBLE_LINKS, LATEST_WORKFLOW, LATEST_ITEM]) + f""",
spend AS (
  SELECT DISTINCT i.*, m.invoice_line_no, m.po_no, m.po_item FROM items i
  LEFT JOIN matched m ON m.line_id = i.line_id
  WHERE m.line_id IS NOT NULL OR i.source = 'ivy' OR NOT EXISTS (
    SELECT 1 FROM matched o
    WHERE o.source = i.source AND o.doc_no = i.doc_no AND (i.source = 'birch' OR o.company = i.company))
),
vendors AS (
  SELECT DISTINCT source, vendor_id FROM vendor_master v
  WHERE vendor_group IN (SELECT value FROM scope s WHERE s.source = v.source AND s.dimension = 'vendor_group')
),
attributed AS (
  SELECT k.*, v.vendor_id, o.business, w.workflow_id, t.work_item_id
  FROM (SELECT *, CASE WHEN length(reference_key) = 18
                       THEN substr(reference_key, 11, 4) || substr(reference_key, 1, 10) || substr(reference_key, 15, 4)
                       ELSE reference_key END AS object_key FROM spend WHERE reference_key IS NOT NULL) k
  JOIN org_map o ON o.source_label = k.source AND o.company = k.company
  LEFT JOIN vendors v ON v.source = k.source AND v.vendor_id = k.vendor_no
  LEFT JOIN latest_workflow w ON w.source = k.source AND w.object_key = k.object_key
  LEFT JOIN latest_item t ON t.source = w.source AND t.workflow_id = w.workflow_id
),
per_object AS (
  SELECT * FROM attributed WHERE workflow_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, object_key ORDER BY {_FIRST_LINE}) = 1
),
kept AS (
  SELECT line_id FROM attributed WHERE workflow_id IS NULL
  UNION
  SELECT line_id FROM (
    SELECT line_id FROM per_object
    QUALIFY row_number() OVER (PARTITION BY source, company, doc_no
      ORDER BY {to_num('work_item_id')} DESC NULLS LAST, work_item_id DESC NULLS LAST, {to_int('fiscal_year')} DESC NULLS LAST,
               fiscal_year DESC NULLS LAST, parked, {_FIRST_LINE}) = 1)
),
fates AS (
  SELECT l.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM items i WHERE i.line_id = l.line_id) THEN 'no_document'
    WHEN NOT EXISTS (SELECT 1 FROM spend s WHERE {doc_key_eq('s', 'l')} AND s.line_no = l.line_no) THEN 'unmatched'
    WHEN NOT EXISTS (SELECT 1 FROM org_map o WHERE o.source_label = l.source AND o.company = l.company) THEN 'unmapped_company'
    WHEN NOT EXISTS (SELECT 1 FROM items i WHERE i.line_id = l.line_id AND i.reference_key IS NOT NULL) THEN 'no_reference_key'
    WHEN l.line_id NOT IN (SELECT line_id FROM kept) THEN 'workflow'
    WHEN l.source NOT IN ('elm', 'hazel') AND NOT EXISTS (
      SELECT 1 FROM vendors v WHERE v.source = l.source AND v.vendor_id = l.vendor_no) THEN 'vendor_scope'
    WHEN l.source = 'elm' AND NOT coalesce(l.company IN ('7010', '7100') OR (l.company = '7000' AND (
      l.vendor_no BETWEEN '0000100001' AND '0000100003' OR l.vendor_no = '0000100005')), false) THEN 'vendor_rules'
    WHEN l.source = 'fir' AND NOT coalesce(l.company IN ('8100', '8200', '8300', '1000') OR (
      l.company = '8000' AND l.vendor_no BETWEEN '0000000000' AND '0999999999'), false) THEN 'vendor_rules'
    ELSE 'reported' END AS fate
  FROM merged_lines l
)
SELECT source, company, fate, count(*) AS line_count,
       CAST(sum(CASE WHEN debit_credit = 'H' THEN -local_amount ELSE local_amount END) AS DECIMAL(28,2)) AS local_amount
FROM fates GROUP BY ALL
"""


def source_ledger(spark: SparkSession, data_dir: str, source: str = "alder", as_of=None,
                  grain: str = "document",
                  profiles: Sequence[config.SourceProfile] = config.DEFAULT_PROFILES) -> DataFrame:
    """The item ledger of one source under its own profile."""
    chosen = [p for p in profiles if p.source == source]
    if not chosen:
        raise ValueError(f"no profile for source {source!r}")
    return build_ledger(ledger_inputs(tables(spark, data_dir)), chosen, as_of, grain)


def _default_target(spark: SparkSession, name: str, data_dir: str) -> str:
    """Table folder in the shared directory, one per input folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}_{tag}"


def _version_of(as_of) -> str:
    return config.as_date(as_of).strftime("%Y%m%d")


def publish_ledger(spark: SparkSession, data_dir: str, target: str | None = None, as_of=None,
                   version: str | None = None) -> DataFrame:
    """Write the consolidated ledger as a new finished version of ``target``.

    Readers switch to the new contents only once the write has committed;
    rerunning a stopped run with the same version rewrites that version.
    Returns the published table as read back.
    """
    target = target or _default_target(spark, "ledger", data_dir)
    return spark.read.parquet(publish_version(consolidated_ledger(spark, data_dir, as_of), target, version or _version_of(as_of)))


def ledger_incremental_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                              as_of=None, version: str | None = None) -> DataFrame:
    """Bring the published ledger up to date by recomputing only the documents that changes can touch.

    Fingerprints of the inputs are published beside the ledger. Compared with
    those of the last version they tell what changed since. The first run, and one after a
    change to the configuration or the first fiscal year, builds the whole ledger.
    """
    target = target or _default_target(spark, "current_ledger", data_dir)
    version, known = version or _version_of(as_of), f"{target}_inputs"
    inputs = ledger_inputs(tables(spark, data_dir))
    state = checkpointed(input_fingerprints(inputs, as_of))
    previous = [v for v in finished_versions(spark, target) if v != version][-1:]
    fresh = None
    if previous and previous[0] in finished_versions(spark, known):
        changed = checkpointed(changed_entries(read_published(spark, known, version=previous[0]), state))
        if changed.where(F.col("entry") == CONFIGURATION).isEmpty():
            fresh = refresh_ledger(read_published(spark, target, version=previous[0]), inputs, changed, as_of=as_of)
    path = publish_version(build_ledger(inputs, as_of=as_of) if fresh is None else fresh, target, version)
    publish_version(state, known, version)
    return spark.read.parquet(path)


def workflow_attribution_line_grain(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every merged vendor line under its header with its document's latest
    workflow, work item and agents; no line of any document is collapsed."""
    t = tables(spark, data_dir)
    lines = M.merged_vendor_lines(t.posted_lines, t.parked_lines, t.scope_rules, as_of)
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of).select(
        *DOC_KEY, F.col("parked").alias("header_parked"), "reference_key"
    )
    rows = M.normalised_reference_keys(lines.join(heads, DOC_KEY, "inner"))
    attached = W.attach_object_workflow(rows, t.workflow_links, t.work_items)
    return W.expand_agents(attached, t.work_item_agents).select(
        *LINE_KEY, "parked", "header_parked", "object_key", "workflow_id", "work_item_id",
        "work_item_type", "work_item_status", "agent_id",
    )


WORKFLOW_ATTRIBUTION_LINE_GRAIN_SQL = "WITH" + ",".join(
    [SCOPE, POSTED_SIDE, PARKED_SIDE, MERGED_LINES, SCOPED_HEADERS, MERGED_HEADERS, ELIGIBLE_LINKS,
     LATEST_WORKFLOW, LATEST_ITEM]
) + f""",
keyed AS (
  SELECT l.source, l.company, l.doc_no, l.fiscal_year, l.line_no, l.parked, h.parked AS header_parked,
         CASE WHEN length(h.reference_key) = 18
              THEN substr(h.reference_key, 11, 4) || substr(h.reference_key, 1, 10) || substr(h.reference_key, 15, 4)
              ELSE h.reference_key END AS object_key
  FROM merged_lines l JOIN merged_headers h ON {doc_key_eq('l', 'h')}
  WHERE h.reference_key IS NOT NULL
)
SELECT k.*, w.workflow_id, i.work_item_id, i.work_item_type, i.work_item_status, a.agent_id
FROM keyed k
LEFT JOIN latest_workflow w ON w.source = k.source AND w.object_key = k.object_key
LEFT JOIN latest_item i ON i.source = w.source AND i.workflow_id = w.workflow_id
LEFT JOIN work_item_agents a ON a.source = i.source AND a.work_item_id = i.work_item_id
"""


def recent_vendor_items_frame(t: LedgerTables, as_of=None) -> DataFrame:
    """Recent vendor items, posted or still parked, without scope rules."""
    posted = S.filter_fiscal_years(S.filter_vendor_lines(t.posted_lines), as_of)
    parked = S.filter_fiscal_years(S.filter_vendor_lines(t.parked_lines, parked=True), as_of)
    lines = M.merge_lines(posted, parked)
    heads = M.merge_headers(S.filter_fiscal_years(t.doc_headers, as_of)).select(*DOC_KEY, "posting_date")
    rows = lines.join(heads, DOC_KEY, "inner")
    vendors = t.vendor_master.select("source", "vendor_id", "vendor_name")
    enriched = SP.enrich_vendor(rows, vendors)
    return enriched.select(
        *LINE_KEY, "parked", "vendor_no", "vendor_name",
        E.signed_amount("doc_amount").alias("signed_doc_amount"),
        E.parse_compact_date("posting_date").alias("posting_date"),
    )


def recent_vendor_items(spark: SparkSession, data_dir: str, target: str | None = None,
                        as_of=None) -> DataFrame:
    """List recent vendor items and publish them as a table.

    The inputs are read with their declared schemas; the result replaces
    the previous version of ``target`` in one step, and a rerun for the same
    run date rewrites the same version.
    """
    target = target or _default_target(spark, "recent_vendor_items", data_dir)
    return spark.read.parquet(publish_version(recent_vendor_items_frame(tables(spark, data_dir), as_of), target, _version_of(as_of)))


RECENT_VENDOR_ITEMS_SQL = f"""
WITH posted AS (
  SELECT * FROM posted_lines
  WHERE account_type = 'K' AND special_gl_flag = '' AND balance_sheet_flag = 'X' AND {to_int('fiscal_year')} >= 2024
), parked AS (
  SELECT * FROM parked_lines WHERE special_gl_flag = '' AND {to_int('fiscal_year')} >= 2024
), lines AS (
  SELECT source, company, doc_no, fiscal_year, line_no, vendor_no, debit_credit, doc_amount, false AS parked FROM posted
  UNION ALL
  SELECT k.source, k.company, k.doc_no, k.fiscal_year, k.line_no, k.vendor_no, k.debit_credit, k.doc_amount, true
  FROM parked k WHERE NOT EXISTS (SELECT 1 FROM posted p WHERE {doc_key_eq('p', 'k')})
), heads_cut AS (
  SELECT * FROM doc_headers WHERE {to_int('fiscal_year')} >= 2024
), heads AS (
  SELECT * FROM heads_cut WHERE NOT parked
  UNION ALL
  SELECT * FROM heads_cut k WHERE parked AND NOT EXISTS (SELECT 1 FROM heads_cut p WHERE NOT p.parked AND {doc_key_eq('p', 'k')})
)
SELECT l.source, l.company, l.doc_no, l.fiscal_year, l.line_no, l.parked, l.vendor_no, v.vendor_name,
       CASE WHEN l.debit_credit = 'H' THEN -l.doc_amount ELSE l.doc_amount END AS signed_doc_amount,
       {to_date('h.posting_date')} AS posting_date
FROM lines l JOIN heads h ON {doc_key_eq('l', 'h')}
LEFT JOIN vendor_master v ON v.source = l.source AND v.vendor_id = l.vendor_no
"""


def cleared_item_trace(spark: SparkSession, data_dir: str, source: str = "alder", company: str = "1000",
                       as_of=None) -> DataFrame:
    """Cleared vendor items of one company followed to their workflow links."""
    t = tables(spark, data_dir)
    posted = S.lookup_rows(t.posted_lines, source=source, company=company)
    lines = S.filter_cleared(S.filter_fiscal_years(S.filter_vendor_lines(posted), as_of))
    heads = S.lookup_rows(t.doc_headers, source=source, company=company).where(~F.col("parked"))
    items = SP.document_items(lines, heads)
    classified = SP.classify_spend_by_type(items, t.invoice_lines)
    keyed = classified.where(F.length("reference_key") == 18).withColumn(
        "object_key", E.normalise_reference_key("reference_key")
    )
    links = W.eligible_links(t.workflow_links).select("source", "object_key", "workflow_id")
    return keyed.join(links, ["source", "object_key"], "left").select(
        *LINE_KEY, "spend_type", "clearing_doc_no", "object_key", "workflow_id"
    )


CLEARED_ITEM_TRACE_SQL = "WITH" + ELIGIBLE_LINKS + f""",
lines AS (
  SELECT * FROM posted_lines
  WHERE source = 'alder' AND company = '1000' AND account_type = 'K' AND special_gl_flag = ''
    AND balance_sheet_flag = 'X' AND {to_int('fiscal_year')} >= 2024 AND starts_with(clearing_doc_no, '2')
), items AS (
  SELECT l.*, h.doc_type, h.reference_key FROM lines l JOIN doc_headers h ON {doc_key_eq('l', 'h')}
  WHERE NOT h.parked AND h.doc_type IN ('RE', 'RM', 'RS', 'IA', 'II', 'KI', 'KK', 'KN', 'MJ', 'UN')
), classified AS (
  SELECT i.source, i.company, i.doc_no, i.fiscal_year, i.line_no, 'LIV' AS spend_type, i.clearing_doc_no,
         i.reference_key
  FROM items i JOIN invoice_lines v ON {invoice_match('i', 'v')} WHERE i.doc_type IN {PO_TYPES}
  UNION ALL
  SELECT source, company, doc_no, fiscal_year, line_no, 'FI', clearing_doc_no, reference_key
  FROM items WHERE doc_type NOT IN {PO_TYPES}
), keyed AS (
  SELECT *, substr(reference_key, 11, 4) || substr(reference_key, 1, 10) || substr(reference_key, 15, 4)
         AS object_key
  FROM classified WHERE length(reference_key) = 18
)
SELECT k.source, k.company, k.doc_no, k.fiscal_year, k.line_no, k.spend_type, k.clearing_doc_no, k.object_key,
       e.workflow_id
FROM keyed k LEFT JOIN eligible_links e ON e.source = k.source AND e.object_key = k.object_key
"""
