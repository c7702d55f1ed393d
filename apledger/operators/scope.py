"""Which rows a source reports: scope rules, year cutoff, vendor-line tests,
vendor restrictions.

Scope rules are configuration: a handful of rows per source. They become one
row per allowed value, and every scope test is a join with these values, which
needs no shuffle of the ledger tables while the rules are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apledger import config
from apledger.config import SourceProfile
from apledger.functions import expressions as E
from apledger.operators.relational import null_safe_join_key
from apledger.schemas import VENDOR_RULES

SCOPE_DIMENSIONS = ("company", "gl_account", "vendor_group")


def distinct_scope_values(rules: DataFrame, dims: Sequence[str] = SCOPE_DIMENSIONS) -> DataFrame:
    """(source, dimension, value) for every non-NULL rule entry, once each.

    Values are kept exactly: case, padding and blanks count. Mode, document
    type and comments are not read, so an 'Exclusion' row still includes.
    """
    long = rules.select(
        F.col("scope_name").alias("source"),
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
        ).alias("entry"),
    ).select("source", "entry.dimension", "entry.value")
    return long.where(F.col("value").isNotNull()).distinct()


def filter_fiscal_years(df: DataFrame, as_of=None, years_back: int = config.YEARS_BACK,
                        floor: int | None = None) -> DataFrame:
    """Keep fiscal years from ``year(as_of) - years_back`` on (or from ``floor``)."""
    first = floor if floor is not None else config.cutoff_year(as_of, years_back)
    return df.where(E.fiscal_year_at_least("fiscal_year", first))


def filter_vendor_lines(df: DataFrame, parked: bool = False) -> DataFrame:
    """Vendor lines: posted need type 'K', blank flag, balance-sheet 'X'; parked the flag."""
    return df.where(E.is_vendor_line(parked))


def scoped_lines(lines: DataFrame, rules: DataFrame, as_of=None, parked: bool = False) -> DataFrame:
    """Vendor lines of in-scope companies and accounts within the year cutoff."""
    kept = filter_fiscal_years(filter_vendor_lines(lines, parked), as_of)
    return filter_by_scope(kept, rules, ("company", "gl_account"))


def scoped_headers(headers: DataFrame, rules: DataFrame, as_of=None) -> DataFrame:
    """Posted and parked headers of in-scope companies within the year cutoff."""
    return filter_by_scope(filter_fiscal_years(headers, as_of), rules, ("company",))


def in_scope_vendors(vendors: DataFrame, rules: DataFrame) -> DataFrame:
    """Vendor master rows whose vendor group is on the source's list."""
    return filter_by_scope(vendors, rules, ("vendor_group",))


def filter_by_scope(df: DataFrame, rules: DataFrame, dims=("company",)) -> DataFrame:
    """Rows whose values are allowed for their source in each of ``dims``.

    A NULL value never matches, and a source without rules for a dimension
    reports nothing, except that ``gl_account`` passes for sources without
    account rules. The tests are joins on (source, value): Spark broadcasts
    the values while they are small and shuffles both sides beyond that.
    """
    values = distinct_scope_values(rules, dims)
    for d in dims:
        allowed = values.where(F.col("dimension") == d).select("source", F.col("value").alias(d))
        if d != "gl_account":
            df = df.join(allowed, ["source", d], "left_semi").select(*df.columns)
            continue
        configured = distinct_scope_values(rules).select("source").distinct()
        free = configured.join(allowed.select("source").distinct(), "source", "left_anti").withColumn("_free", F.lit(True))
        tested = df.join(allowed.withColumn("_allowed", F.lit(True)), ["source", d], "left").join(free, "source", "left")
        df = tested.where("_allowed or _free").select(*df.columns)
    return df


def filter_cleared(df: DataFrame, prefix: str = config.PAYMENT_CLEARING_PREFIX) -> DataFrame:
    """Lines cleared by a payment: clearing document starts with ``prefix``."""
    return df.where(F.col("clearing_doc_no").startswith(prefix))


def filter_credit_items(df: DataFrame, amount: str = "signed_doc_amount") -> DataFrame:
    """Lines whose signed amount is zero or negative (NULL amounts drop)."""
    return df.where(F.col(amount) <= 0)


def lookup_rows(df: DataFrame, **equals: str) -> DataFrame:
    """Rows whose columns equal the given text values exactly."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def vendor_allowed(profiles: Sequence[SourceProfile]) -> Column:
    """The profiles' vendor restrictions as a condition on source, company and vendor_no.

    In a source with rules, a row is kept when its company has a rule and the
    vendor lies within the rule's text range (no bounds: any vendor).
    Companies without a rule are dropped; sources without rules pass.
    """
    allowed = ~F.col("source").isin([p.source for p in profiles if p.vendor_rules])
    for p in profiles:
        for r in p.vendor_rules:
            fits = (F.col("source") == p.source) & (F.col("company") == r.company)
            if r.vendor_from is not None:
                fits &= F.col("vendor_no") >= r.vendor_from
            if r.vendor_to is not None:
                fits &= F.col("vendor_no") <= r.vendor_to
            allowed |= fits
    return F.coalesce(allowed, F.lit(False))


def vendor_rule_table(spark: SparkSession, profiles: Sequence[SourceProfile]) -> DataFrame:
    """The profiles' vendor restrictions as rows of source, company, vendor_from and vendor_to."""
    rows = [(p.source, r.company, r.vendor_from, r.vendor_to) for p in profiles for r in p.vendor_rules]
    return spark.createDataFrame(rows, VENDOR_RULES)


def flag_allowed_vendors(rows: DataFrame, rules: DataFrame, flag: str = "vendor_allowed") -> DataFrame:
    """``rows`` with the verdict of a table of vendor rules, which may be as long as the vendor master.

    The meaning is that of :func:`vendor_allowed`, and every row stays once
    however many rules fit it. Ranges are not joined to rows: the distinct vendors of each company are
    sorted among the lower bounds of its rules, and a vendor is allowed if the
    farthest upper bound that began before it reaches it.
    """
    company, vendor = ["source", "company"], ["source", "company", "vendor_no"]
    anyone = F.col("vendor_from").isNull() & F.col("vendor_to").isNull()
    companies = rules.groupBy(*company).agg(F.max(anyone).alias("_anyone"))
    sources = rules.select("source").distinct().withColumn("_ruled", F.lit(True))
    reach = F.struct(F.col("vendor_to").isNull().alias("open"), F.col("vendor_to").alias("last"))
    starts = rules.select(*company, F.coalesce("vendor_from", F.lit("")).alias("vendor_no"), F.lit(False).alias("_asked"), reach.alias("_reach"))
    asked = rows.select(*vendor).where("vendor_no is not null").distinct().join(companies.where("not _anyone"), company, "left_semi")
    line_up = starts.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*company).orderBy("vendor_no", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fitting = line_up.withColumn("_reach", F.max("_reach").over(so_far)).where("_asked and (_reach.open or _reach.last >= vendor_no)").select(
        *company, F.col("vendor_no").alias("_vendor"), F.lit(True).alias("_fits"))
    judged = (
        rows.withColumn("_vendor", null_safe_join_key(F.col("vendor_no"), rows.columns))
        .join(sources, "source", "left").join(companies, company, "left").join(fitting, [*company, "_vendor"], "left")
    )
    allowed = F.col("_ruled").isNull() | F.coalesce("_anyone", F.lit(False)) | F.col("_fits").isNotNull()
    return judged.select(*rows.columns, allowed.alias(flag))


def require_vendor_group(items: DataFrame, applies: Column) -> DataFrame:
    """Drop rows without an in-scope vendor where ``applies`` holds for the row."""
    return items.where(~F.coalesce(applies, F.lit(True)) | F.col("vendor_group").isNotNull())
