"""Column expressions used across the ledger.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. None of them raises on bad input:
malformed dates and numbers become NULL whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apledger import config

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_amount(amount: ColumnOrName, indicator: ColumnOrName = "debit_credit") -> Column:
    """Negate credits: the amount when the indicator is exactly 'H' is negated.

    Any other indicator, NULL included, leaves the stored amount. The result
    keeps the decimal type, so zero never becomes a negative zero.
    """
    amount = _col(amount)
    return F.when(_col(indicator) == F.lit("H"), -amount).otherwise(amount)


def decimal_factor(factor: ColumnOrName) -> Column:
    """Read a multiplier text with up to 11 digits before and 8 after the point; non-numeric text gives NULL."""
    return _col(factor).try_cast("decimal(19,8)")


def scaled_amount(amount: ColumnOrName, factor: ColumnOrName, matched: ColumnOrName) -> Column:
    """Multiply by the factor when a factor row matched, keep the amount otherwise.

    A matched row with a NULL or unreadable factor gives NULL, never the
    unscaled amount. The product is decimal(31,8).
    """
    amount = _col(amount).cast("decimal(18,2)")
    product = (amount * decimal_factor(factor)).cast("decimal(31,8)")
    return F.when(_col(matched), product).otherwise(amount.cast("decimal(31,8)"))


def is_compact_date(text: ColumnOrName) -> Column:
    """True when the text is exactly eight digits forming a real yyyyMMdd date."""
    return parse_compact_date(text).isNotNull()


def parse_compact_date(text: ColumnOrName) -> Column:
    """``yyyyMMdd`` text to a date; anything else ('00000000', '', '20230229') is NULL."""
    text = _col(text)
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def to_integer(text: ColumnOrName, dtype: str = "int") -> Column:
    """All-digit text to an integer, anything else to NULL."""
    text = _col(text)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(dtype))


def invoice_number(reference_key: ColumnOrName = "reference_key") -> Column:
    """The logistics invoice number: first ten characters of the reference key."""
    return F.substring(_col(reference_key), 1, 10)


def short_line_number(invoice_line_no: ColumnOrName = "invoice_line_no") -> Column:
    """Six-digit invoice line number to a three-digit line: characters 4 to 6."""
    return F.substring(_col(invoice_line_no), 4, 3)


def normalise_reference_key(reference_key: ColumnOrName = "reference_key") -> Column:
    """Workflow object key of a document header.

    An 18-character key holds document number, company and year; workflows
    are linked under company, document number and year, so it is reordered
    as characters 11-14, 1-10, 15-18. Keys of any other length pass through.
    """
    key = _col(reference_key)
    reordered = F.concat(F.substring(key, 11, 4), F.substring(key, 1, 10), F.substring(key, 15, 4))
    return F.when(F.length(key) == 18, reordered).otherwise(key)


def composite_key(company: ColumnOrName = "company", doc_no: ColumnOrName = "doc_no", fiscal_year: ColumnOrName = "fiscal_year") -> Column:
    """Workflow object key from a document's own key: company, number and year as stored, whatever its reference key says."""
    return F.concat(_col(company), _col(doc_no), _col(fiscal_year))


def display_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by a space, skipping NULL parts."""
    return F.concat_ws(" ", _col(first), _col(last))


def fiscal_year_at_least(fiscal_year: ColumnOrName, first_year: int) -> Column:
    """Fiscal year text read as an integer is at least ``first_year``."""
    return to_integer(fiscal_year) >= F.lit(first_year)


def is_vendor_line(parked: bool = False) -> Column:
    """Vendor-line test: posted lines need account type, flag and balance sheet."""
    blank = F.col("special_gl_flag") == F.lit(config.BLANK_FLAG)
    if parked:
        return blank
    return (
        (F.col("account_type") == F.lit(config.VENDOR_ACCOUNT_TYPE))
        & blank
        & (F.col("balance_sheet_flag") == F.lit(config.BALANCE_SHEET_FLAG))
    )


def is_approval_link() -> Column:
    """Workflow link of an approval: type 99, a 'WS' task and a workflow id."""
    return (
        (to_integer("link_type") == F.lit(config.APPROVAL_LINK_TYPE))
        & F.col("link_task_id").startswith(config.APPROVAL_TASK_PREFIX)
        & F.col("workflow_id").isNotNull()
    )


def numeric_id(text: ColumnOrName) -> Column:
    """Digit-string id as a number for ordering (larger is newer)."""
    return to_integer(text, "decimal(38,0)")
