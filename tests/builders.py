"""Small hand-built tables for tests (all values made up for the tests); unspecified columns are NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from apledger.schemas import TABLE_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def posted(**kw) -> dict:
    """A posted vendor line that passes every vendor-line test by default."""
    row = dict(source="alder", company="C001", doc_no="0000000001", fiscal_year="2025", line_no="001",
               vendor_no="0000000100", gl_account="0000160000", special_gl_flag="", debit_credit="H",
               account_type="K", balance_sheet_flag="X", clearing_doc_no="", client="100",
               changed_at=None)
    row.update(kw)
    return row


def parked(**kw) -> dict:
    row = dict(source="alder", company="C001", doc_no="0000000001", fiscal_year="2025", line_no="001",
               vendor_no="0000000100", gl_account="0000160000", special_gl_flag="", debit_credit="H")
    row.update(kw)
    return row


def header(**kw) -> dict:
    row = dict(source="alder", company="C001", doc_no="0000000001", fiscal_year="2025", parked=False,
               doc_type="RE", currency="USD", posting_date="20250105",
               reference_key="0000000001C0012025")
    row.update(kw)
    return row


def scope(source="alder", companies=("C001",), accounts=("0000160000",), groups=("KRED",)) -> list[dict]:
    rows = [dict(scope_name=source, company=c) for c in companies]
    rows += [dict(scope_name=source, gl_account=a) for a in accounts]
    rows += [dict(scope_name=source, vendor_group=g) for g in groups]
    return rows
