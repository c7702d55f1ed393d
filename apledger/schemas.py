"""Declared schemas of the ERP extracts and configuration tables.

Every reader in the library applies one of these, so a source whose files
drift in type or column order fails loudly at read time instead of silently
changing a join key. Codes and numbers are strings on purpose: leading zeros
and fixed widths are part of their meaning.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Columns shared by posted and parked lines, in stored order.
LINE_COMMON_FIELDS = (
    _strings(
        "source", "company", "doc_no", "fiscal_year", "line_no", "vendor_no",
        "gl_account", "special_gl_flag", "debit_credit",
    )
    + [
        StructField("doc_amount", AMOUNT, True),
        StructField("local_amount", AMOUNT, True),
        StructField("local2_amount", AMOUNT, True),
    ]
    + _strings(
        "baseline_date", "assignment", "line_text", "payment_block", "payment_terms",
        "payment_method", "posting_key", "line_ref", "related_invoice_no",
    )
    + [
        StructField("discount_days_1", IntegerType(), True),
        StructField("discount_days_2", IntegerType(), True),
        StructField("net_days", IntegerType(), True),
    ]
    + _strings("partner_ref")
)

# Columns only posted lines carry; parked rows have NULL here after a merge.
POSTED_ONLY_FIELDS = (
    _strings(
        "account_type", "balance_sheet_flag", "clearing_date", "clearing_doc_no",
        "profit_center", "line_region",
    )
    + [
        StructField("price_unit", IntegerType(), True),
        StructField("quantity", QUANTITY, True),
    ]
    + _strings("client")
    + [StructField("changed_at", TimestampNTZType(), True)]
)

POSTED_LINES = StructType(LINE_COMMON_FIELDS + POSTED_ONLY_FIELDS)
PARKED_LINES = StructType(list(LINE_COMMON_FIELDS))

DOC_HEADERS = StructType(
    _strings("source", "company", "doc_no", "fiscal_year")
    + [StructField("parked", BooleanType(), True)]
    + _strings(
        "fiscal_period", "doc_type", "doc_status", "header_text", "posting_date",
        "doc_date", "entry_date", "entered_by", "parked_by", "currency",
        "local_currency", "local2_currency", "external_ref", "reference_key",
    )
)

INVOICE_LINES = StructType(
    _strings(
        "source", "company", "invoice_no", "fiscal_year", "invoice_line_no", "po_no",
        "po_item", "invoice_ref_doc",
    )
)

PO_ITEMS = StructType(
    _strings("source", "company", "po_no", "po_item", "goods_receipt_flag")
    + [StructField("net_price", AMOUNT, True)]
    + _strings("plant", "requisition_no", "requester")
)

VENDOR_MASTER = StructType(
    _strings("source", "vendor_id", "vendor_name", "vendor_group", "vendor_country")
)

WORKFLOW_LINKS = StructType(
    _strings("object_key", "link_type", "link_task_id", "workflow_id", "source")
)

WORK_ITEMS = StructType(
    _strings(
        "work_item_id", "workflow_id", "work_item_type", "work_item_status", "task_id",
        "task_text", "work_item_text", "work_item_date", "work_item_creator",
        "work_item_user", "actual_agent", "forwarded_by", "source",
    )
)

WORK_ITEM_AGENTS = StructType(_strings("source", "work_item_id", "agent_id"))

SCOPE_RULES = StructType(
    _strings("scope_name", "company", "gl_account", "vendor_group", "doc_type", "mode", "comments")
)

ORG_MAP = StructType(
    _strings("source_label", "company", "business", "sub_business", "org_region")
)

CURRENCY_FACTORS = StructType(_strings("source_label", "currency", "factor"))

# Tables the ledger can use when a deployment has them; the base extracts do
# not always include them, and the ledger then leaves their columns NULL.
PO_HEADERS = StructType(
    _strings("source", "company", "po_no", "po_function", "purchasing_group", "purchasing_org")
)

SERVICE_ENTRIES = StructType(
    _strings(
        "source", "sheet_no", "po_no", "service_posting_date", "service_created_date",
        "service_created_by", "service_approver",
    )
)

VENDOR_COMPANIES = StructType(_strings("source", "company", "vendor_no", "recon_account"))

AGENT_DIRECTORY = StructType(_strings("agent_id", "first_name", "last_name", "full_name"))

# Per-company vendor restrictions: NULL bounds mean unrestricted, equal bounds
# name one vendor.
VENDOR_RULES = StructType(_strings("source", "company", "vendor_from", "vendor_to"))

CATALOG = StructType(_strings("source", "entity", "path", "org_map_path"))

TABLE_SCHEMAS: dict[str, StructType] = {
    "posted_lines": POSTED_LINES,
    "parked_lines": PARKED_LINES,
    "doc_headers": DOC_HEADERS,
    "invoice_lines": INVOICE_LINES,
    "po_items": PO_ITEMS,
    "vendor_master": VENDOR_MASTER,
    "workflow_links": WORKFLOW_LINKS,
    "work_items": WORK_ITEMS,
    "work_item_agents": WORK_ITEM_AGENTS,
    "scope_rules": SCOPE_RULES,
    "org_map": ORG_MAP,
    "currency_factors": CURRENCY_FACTORS,
    "po_headers": PO_HEADERS,
    "service_entries": SERVICE_ENTRIES,
    "vendor_companies": VENDOR_COMPANIES,
    "agent_directory": AGENT_DIRECTORY,
    "vendor_rules": VENDOR_RULES,
}

LINE_COLUMNS = [f.name for f in POSTED_LINES.fields]
PARKED_COLUMNS = [f.name for f in PARKED_LINES.fields]
POSTED_ONLY_COLUMNS = [f.name for f in POSTED_ONLY_FIELDS]
HEADER_COLUMNS = [f.name for f in DOC_HEADERS.fields]

DOC_KEY = ["source", "company", "doc_no", "fiscal_year"]
LINE_KEY = DOC_KEY + ["line_no"]
VERSION_KEY = LINE_KEY + ["client"]
