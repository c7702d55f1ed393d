"""Jobs that convert and validate the date and number texts of the extracts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators import merge as M
from apledger.plans.common import tables
from apledger.plans.sql_common import MERGED_HEADERS, SCOPE, SCOPED_HEADERS, to_date, to_int
from apledger.sources.publish import publish_version, read_published, shared_dir

HEADER_DATES = ("posting_date", "doc_date", "entry_date")
EMPTY_DATE_MARKERS = ("", "00000000")


def parsed_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header with typed dates, fiscal year and period (bad text becomes NULL)."""
    h = tables(spark, data_dir).doc_headers
    return h.select(
        "source", "company", "doc_no",
        E.to_integer("fiscal_year").alias("fiscal_year"),
        "parked",
        E.to_integer("fiscal_period").alias("fiscal_period"),
        *[E.parse_compact_date(c).alias(c) for c in HEADER_DATES],
    )


PARSED_DOCUMENT_DATES_SQL = f"""
SELECT source, company, doc_no, {to_int('fiscal_year')} AS fiscal_year, parked,
       {to_int('fiscal_period')} AS fiscal_period, {to_date('posting_date')} AS posting_date,
       {to_date('doc_date')} AS doc_date, {to_date('entry_date')} AS entry_date
FROM doc_headers
"""


def parsed_line_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posted line with typed baseline and clearing dates."""
    p = tables(spark, data_dir).posted_lines
    return p.select(
        "source", "company", "doc_no", "fiscal_year", "line_no",
        E.parse_compact_date("baseline_date").alias("baseline_date"),
        E.parse_compact_date("clearing_date").alias("clearing_date"),
    )


PARSED_LINE_DATES_SQL = f"""
SELECT source, company, doc_no, fiscal_year, line_no, {to_date('baseline_date')} AS baseline_date,
       {to_date('clearing_date')} AS clearing_date
FROM posted_lines
"""


def invalid_header_dates(headers: DataFrame) -> DataFrame:
    """One row per header date text that is neither a valid date nor an empty marker.

    The three date columns are unpivoted in one pass (``explode`` of an
    array), so the headers are scanned once.
    """
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in HEADER_DATES])
    ).alias("entry")
    long = headers.select("source", "company", "doc_no", "fiscal_year", "parked", entries).select(
        "source", "company", "doc_no", "fiscal_year", "parked", "entry.column_name", "entry.value"
    )
    bad = (
        F.col("value").isNotNull()
        & ~F.col("value").isin(list(EMPTY_DATE_MARKERS))
        & E.parse_compact_date("value").isNull()
    )
    return long.where(bad)


def invalid_date_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str | None = None,
                            version: str = "current", write: bool = True) -> DataFrame:
    """Header date values set aside for repair, written as their own table.

    The table goes to ``quarantine_path`` (by default a folder of the shared
    checkpoint directory named after the input); a finished version replaces
    the previous one in one step. The headers themselves continue unchanged
    through every other job. ``write=False`` only returns the rows.
    """
    bad = invalid_header_dates(tables(spark, data_dir).doc_headers)
    if not write:
        return bad
    if quarantine_path is None:
        tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
        quarantine_path = f"{shared_dir(spark)}/date_quarantine_{tag}"
    publish_version(bad, quarantine_path, version)
    return read_published(spark, quarantine_path)


INVALID_DATE_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"""SELECT source, company, doc_no, fiscal_year, parked, '{c}' AS column_name, {c} AS value
FROM doc_headers WHERE {c} IS NOT NULL AND {c} NOT IN ('', '00000000') AND {to_date(c)} IS NULL"""
    for c in HEADER_DATES
)


def parked_only_documents(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """In-scope documents that exist only as drafts, with days waited since posting date."""
    t = tables(spark, data_dir)
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of)
    run_date = F.lit(config.as_date(as_of))
    posting = E.parse_compact_date("posting_date")
    return heads.where(F.col("parked")).select(
        "source", "company", "doc_no", "fiscal_year", "doc_type", "entered_by",
        posting.alias("posting_date"),
        F.datediff(run_date, posting).alias("days_parked"),
    )


PARKED_ONLY_DOCUMENTS_SQL = "WITH" + ",".join([SCOPE, SCOPED_HEADERS, MERGED_HEADERS]) + f"""
SELECT source, company, doc_no, fiscal_year, doc_type, entered_by, {to_date('posting_date')} AS posting_date,
       CAST(DATE '2026-12-31' - {to_date('posting_date')} AS INTEGER) AS days_parked
FROM merged_headers WHERE parked
"""
