"""Shared pieces of the expected-result SQL the tests run in DuckDB.

The expected-result SQL states each job's result in the plain form (EXISTS, NOT
EXISTS, UNION ALL), independently of the one-pass DataFrame plans, over views
named like the tables. Run date: the default as-of date, 2026-12-31, so the
first fiscal year kept is 2024.
"""

from __future__ import annotations

FIRST_YEAR = 2024


def to_int(expr: str) -> str:
    """All-digit text to an integer, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


def to_num(expr: str) -> str:
    """Digit-string id as a number for ordering."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS DECIMAL(38,0)) END)"


def to_date(expr: str) -> str:
    """yyyyMMdd text of exactly eight digits forming a real date, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END)"
    )


def doc_key_eq(a: str, b: str) -> str:
    return (
        f"{a}.source = {b}.source AND {a}.company = {b}.company "
        f"AND {a}.doc_no = {b}.doc_no AND {a}.fiscal_year = {b}.fiscal_year"
    )


INVOICE_TYPES = "('RE', 'RM', 'RS', 'IA', 'II', 'KI', 'KK', 'KN', 'MJ', 'UN')"
PO_TYPES = "('RE', 'RM', 'RS')"

SCOPE = """
scope AS (
  SELECT DISTINCT scope_name AS source, 'company' AS dimension, company AS value
  FROM scope_rules WHERE company IS NOT NULL
  UNION ALL
  SELECT DISTINCT scope_name, 'gl_account', gl_account FROM scope_rules WHERE gl_account IS NOT NULL
  UNION ALL
  SELECT DISTINCT scope_name, 'vendor_group', vendor_group FROM scope_rules WHERE vendor_group IS NOT NULL
)"""


def _line_scope(alias: str) -> str:
    return f"""
    AND {to_int(f'{alias}.fiscal_year')} >= {FIRST_YEAR}
    AND {alias}.company IN (SELECT value FROM scope s WHERE s.source = {alias}.source AND s.dimension = 'company')
    AND ({alias}.gl_account IN (SELECT value FROM scope s WHERE s.source = {alias}.source AND s.dimension = 'gl_account')
         OR NOT EXISTS (SELECT 1 FROM scope s WHERE s.source = {alias}.source AND s.dimension = 'gl_account'))"""


POSTED_SCOPED = f"""
posted_scoped AS (
  SELECT p.* FROM posted_lines p
  WHERE p.account_type = 'K' AND p.special_gl_flag = '' AND p.balance_sheet_flag = 'X'{_line_scope('p')}
)"""

POSTED_SIDE = f"""
posted_versions AS (
  SELECT * FROM posted_lines WHERE source <> 'elm'
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, company, doc_no, fiscal_year, line_no, client
                                 ORDER BY changed_at DESC) AS rn
    FROM posted_lines WHERE source = 'elm') WHERE rn = 1
),
posted_side AS (
  SELECT p.* FROM posted_versions p
  WHERE p.account_type = 'K' AND p.special_gl_flag = '' AND p.balance_sheet_flag = 'X'{_line_scope('p')}
)"""

PARKED_SIDE = f"""
parked_side AS (
  SELECT k.* FROM parked_lines k
  WHERE k.special_gl_flag = ''{_line_scope('k')}
)"""

MERGED_LINES = f"""
merged_lines AS (
  SELECT *, false AS parked FROM posted_side
  UNION ALL BY NAME
  SELECT k.*, true AS parked FROM parked_side k
  WHERE NOT EXISTS (SELECT 1 FROM posted_side p WHERE {doc_key_eq('p', 'k')})
)"""

SCOPED_HEADERS = f"""
scoped_headers AS (
  SELECT h.* FROM doc_headers h
  WHERE {to_int('h.fiscal_year')} >= {FIRST_YEAR}
    AND h.company IN (SELECT value FROM scope s WHERE s.source = h.source AND s.dimension = 'company')
)"""

MERGED_HEADERS = f"""
merged_headers AS (
  SELECT * FROM scoped_headers WHERE NOT parked
  UNION ALL
  SELECT * FROM scoped_headers k
  WHERE parked AND NOT EXISTS (SELECT 1 FROM scoped_headers p WHERE NOT p.parked AND {doc_key_eq('p', 'k')})
)"""

# Merged vendor lines and headers of the default run.
MERGED = "WITH" + ",".join([SCOPE, POSTED_SIDE, PARKED_SIDE, MERGED_LINES, SCOPED_HEADERS, MERGED_HEADERS])

ITEMS = f"""
items AS (
  SELECT l.*, h.parked AS header_parked, h.doc_type, h.reference_key, h.posting_date, h.currency
  FROM merged_lines l JOIN merged_headers h
    ON {doc_key_eq('l', 'h')}
  WHERE h.doc_type IN {INVOICE_TYPES}
)"""


def invoice_match(i: str, v: str) -> str:
    return (
        f"{v}.source = {i}.source AND {v}.company = {i}.company AND {v}.fiscal_year = {i}.fiscal_year "
        f"AND {v}.invoice_no = substr({i}.reference_key, 1, 10) AND substr({v}.invoice_line_no, 4, 3) = {i}.line_no"
    )


MATCHED = f"""
matched AS (
  SELECT i.*, v.invoice_no, v.invoice_line_no, v.po_no, v.po_item, v.invoice_ref_doc
  FROM items i JOIN invoice_lines v ON {invoice_match('i', 'v')}
)"""

ITEM_COLS = "source, company, doc_no, fiscal_year, line_no, parked"

CLASSIFIED = f"""
classified AS (
  SELECT {ITEM_COLS}, 'LIV' AS spend_type, invoice_line_no, po_no, po_item, invoice_ref_doc FROM matched
  UNION ALL
  SELECT {ITEM_COLS}, 'LIV', NULL, NULL, NULL, NULL FROM items i
  WHERE i.source = 'ivy' AND NOT EXISTS (SELECT 1 FROM invoice_lines v WHERE {invoice_match('i', 'v')})
  UNION ALL
  SELECT {ITEM_COLS}, 'FI', NULL, NULL, NULL, NULL FROM items i
  WHERE i.source <> 'ivy' AND NOT EXISTS (
    SELECT 1 FROM matched m
    WHERE m.source = i.source AND m.doc_no = i.doc_no AND (i.source = 'birch' OR m.company = i.company))
)"""

ELIGIBLE_LINKS = f"""
eligible_links AS (
  SELECT * FROM workflow_links
  WHERE {to_int('link_type')} = 99 AND starts_with(link_task_id, 'WS') AND workflow_id IS NOT NULL
)"""

NORMALISED_KEYS = """
normalised AS (
  SELECT *, CASE WHEN length(reference_key) = 18
                 THEN substr(reference_key, 11, 4) || substr(reference_key, 1, 10) || substr(reference_key, 15, 4)
                 ELSE reference_key END AS object_key
  FROM merged_headers WHERE reference_key IS NOT NULL
)"""

LATEST_WORKFLOW = f"""
latest_workflow AS (
  SELECT source, object_key, arg_max(workflow_id, ({to_num('workflow_id')}, workflow_id)) AS workflow_id,
         count(*) AS link_rows
  FROM eligible_links GROUP BY source, object_key
)"""

LATEST_ITEM = f"""
latest_item AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, workflow_id
                                 ORDER BY {to_num('work_item_id')} DESC, work_item_id DESC) AS rn
    FROM work_items WHERE work_item_type IN ('W', 'F')) WHERE rn = 1
)"""

DOCUMENT_WORKFLOW = f"""
doc_wf_all AS (
  SELECT n.source, n.company, n.doc_no, n.fiscal_year, n.parked, n.object_key, w.workflow_id,
         i.work_item_id, i.work_item_type, i.task_id, i.work_item_status, i.work_item_date, i.actual_agent
  FROM normalised n
  LEFT JOIN latest_workflow w ON w.source = n.source AND w.object_key = n.object_key
  LEFT JOIN latest_item i ON i.source = w.source AND i.workflow_id = w.workflow_id
),
document_workflow AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source, company, doc_no
        ORDER BY {to_num('work_item_id')} DESC NULLS LAST, {to_int('fiscal_year')} DESC, fiscal_year DESC,
                 parked ASC) AS rn
    FROM doc_wf_all WHERE workflow_id IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT * FROM doc_wf_all WHERE workflow_id IS NULL
)"""
