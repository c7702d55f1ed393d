"""Jobs that scope and merge the vendor lines and headers, and audit that step.

Every job takes ``(spark, data_dir)`` plus optional run parameters and returns
a lazy DataFrame. The ``*_SQL`` constants state each result in plain SQL over
views named like the tables; the tests run them in DuckDB against the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger import config
from apledger.operators import merge as M
from apledger.operators import scope as S
from apledger.plans.common import tables
from apledger.plans.sql_common import (
    MERGED, MERGED_HEADERS, MERGED_LINES, PARKED_SIDE, POSTED_SCOPED, POSTED_SIDE, SCOPE,
    SCOPED_HEADERS, doc_key_eq,
)
from apledger.schemas import DOC_KEY, LINE_COLUMNS, LINE_KEY, PARKED_COLUMNS

KEY_COLUMNS = LINE_KEY + ["parked"]


def distinct_scope_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed companies, ledger accounts and vendor groups per source."""
    return S.distinct_scope_values(tables(spark, data_dir).scope_rules)


DISTINCT_SCOPE_VALUES_SQL = "WITH" + SCOPE + " SELECT source, dimension, value FROM scope"


def scoped_posted_lines(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Posted vendor lines of in-scope companies and accounts, last three years."""
    t = tables(spark, data_dir)
    return S.scoped_lines(t.posted_lines, t.scope_rules, as_of).select(*LINE_COLUMNS)


SCOPED_POSTED_LINES_SQL = "WITH" + SCOPE + "," + POSTED_SCOPED + " SELECT * FROM posted_scoped"


def scoped_parked_lines(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Parked vendor lines of in-scope companies and accounts, last three years."""
    t = tables(spark, data_dir)
    return S.scoped_lines(t.parked_lines, t.scope_rules, as_of, parked=True).select(*PARKED_COLUMNS)


SCOPED_PARKED_LINES_SQL = "WITH" + SCOPE + "," + PARKED_SIDE + " SELECT * FROM parked_side"


def scoped_headers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Posted and parked headers of in-scope companies, last three years."""
    t = tables(spark, data_dir)
    return S.scoped_headers(t.doc_headers, t.scope_rules, as_of)


SCOPED_HEADERS_SQL = "WITH" + SCOPE + "," + SCOPED_HEADERS + " SELECT * FROM scoped_headers"


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every posted line, all sources, no filter."""
    return M.latest_line_versions(tables(spark, data_dir).posted_lines)


LATEST_LINE_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source, company, doc_no, fiscal_year, line_no, client
                               ORDER BY changed_at DESC) AS rn
  FROM posted_lines) WHERE rn = 1
"""


def merged_vendor_lines(spark: SparkSession, data_dir: str, as_of=None,
                        profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Scoped posted and parked vendor lines, each document once, posted winning."""
    t = tables(spark, data_dir)
    return M.merged_vendor_lines(t.posted_lines, t.parked_lines, t.scope_rules, as_of, profiles)


MERGED_VENDOR_LINES_SQL = (
    "WITH" + ",".join([SCOPE, POSTED_SIDE, PARKED_SIDE, MERGED_LINES]) + " SELECT * FROM merged_lines"
)


def merged_headers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """In-scope headers, each document once, the posted header winning."""
    t = tables(spark, data_dir)
    return M.merged_headers(t.doc_headers, t.scope_rules, as_of)


MERGED_HEADERS_SQL = (
    "WITH" + ",".join([SCOPE, SCOPED_HEADERS, MERGED_HEADERS]) + " SELECT * FROM merged_headers"
)


def parked_superseded_counts(spark: SparkSession, data_dir: str, as_of=None,
                             profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Per source: parked-side lines, and those dropped because their document is posted."""
    t = tables(spark, data_dir)
    posted = M.posted_side(t.posted_lines, t.scope_rules, as_of, profiles)
    parked = M.parked_side(t.parked_lines, t.scope_rules, as_of)
    flagged = parked.join(
        M.doc_keys(posted).withColumn("_posted", F.lit(True)), DOC_KEY, "left"
    ).withColumn("_posted", F.coalesce("_posted", F.lit(False)))
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("parked_rows"),
        F.count_if("_posted").alias("superseded_rows"),
        F.count_distinct(F.when(F.col("_posted"), F.struct(*DOC_KEY))).alias("superseded_documents"),
    )


PARKED_SUPERSEDED_COUNTS_SQL = "WITH" + ",".join([SCOPE, POSTED_SIDE, PARKED_SIDE]) + f""",
flagged AS (
  SELECT k.*, EXISTS (SELECT 1 FROM posted_side p WHERE {doc_key_eq('p', 'k')}) AS sup FROM parked_side k
)
SELECT source, count(*)::BIGINT AS parked_rows, count(*) FILTER (WHERE sup)::BIGINT AS superseded_rows,
       count(DISTINCT CASE WHEN sup THEN (company, doc_no, fiscal_year) END)::BIGINT AS superseded_documents
FROM flagged GROUP BY source
"""


def vendor_line_counts(spark: SparkSession, data_dir: str, as_of=None,
                       profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Row counts per source through scoping and merging, so silent losses show.

    The lines in scope are counted per document, posted and parked side by
    side. A document's merged rows are its posted ones, or else its parked ones.
    """
    t = tables(spark, data_dir)

    def counted(lines: DataFrame, keys: list[str], name: str) -> DataFrame:
        return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    documents = counted(M.posted_side(t.posted_lines, t.scope_rules, as_of, profiles), DOC_KEY, "posted").join(
        counted(M.parked_side(t.parked_lines, t.scope_rules, as_of), DOC_KEY, "parked"), DOC_KEY, "full")
    in_scope = documents.groupBy("source").agg(
        F.sum("posted").alias("posted_in_scope"), F.sum("parked").alias("parked_in_scope"),
        F.sum(F.coalesce("posted", "parked")).alias("merged_rows"))
    counts = counted(t.posted_lines, ["source"], "posted_rows").join(
        counted(t.parked_lines, ["source"], "parked_rows"), "source", "full").join(in_scope, "source", "left")
    metrics = ["posted_rows", "parked_rows", "posted_in_scope", "parked_in_scope", "merged_rows"]
    return counts.select("source", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])


VENDOR_LINE_COUNTS_SQL = "WITH" + ",".join([SCOPE, POSTED_SIDE, PARKED_SIDE, MERGED_LINES]) + """,
sources AS (SELECT source FROM posted_lines UNION SELECT source FROM parked_lines)
SELECT s.source,
  (SELECT count(*) FROM posted_lines x WHERE x.source = s.source)::BIGINT AS posted_rows,
  (SELECT count(*) FROM parked_lines x WHERE x.source = s.source)::BIGINT AS parked_rows,
  (SELECT count(*) FROM posted_side x WHERE x.source = s.source)::BIGINT AS posted_in_scope,
  (SELECT count(*) FROM parked_side x WHERE x.source = s.source)::BIGINT AS parked_in_scope,
  (SELECT count(*) FROM merged_lines x WHERE x.source = s.source)::BIGINT AS merged_rows
FROM sources s
"""


def document_lookup(spark: SparkSession, data_dir: str, source: str = "elm", company: str = "7200",
                    doc_no: str = "5100002499", fiscal_year: str = "2024") -> DataFrame:
    """Every stored line of one document, posted and parked, all versions."""
    t = tables(spark, data_dir)
    key = dict(source=source, company=company, doc_no=doc_no, fiscal_year=fiscal_year)
    posted = S.lookup_rows(t.posted_lines, **key).withColumn("parked", F.lit(False))
    parked = S.lookup_rows(t.parked_lines, **key).withColumn("parked", F.lit(True))
    return posted.unionByName(parked, allowMissingColumns=True).select(*LINE_COLUMNS, "parked")


DOCUMENT_LOOKUP_SQL = """
SELECT *, false AS parked FROM posted_lines
WHERE source = 'elm' AND company = '7200' AND doc_no = '5100002499' AND fiscal_year = '2024'
UNION ALL BY NAME
SELECT *, true AS parked FROM parked_lines
WHERE source = 'elm' AND company = '7200' AND doc_no = '5100002499' AND fiscal_year = '2024'
"""


def ordered_version_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted lines sorted by source, company, document, year, line ascending
    and change stamp descending: the order in which versions are reviewed."""
    t = tables(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in LINE_KEY] + [F.col("changed_at").desc_nulls_last()]
    return t.posted_lines.orderBy(*order)


ORDERED_VERSION_LISTING_SQL = """
SELECT * FROM posted_lines
ORDER BY source, company, doc_no, fiscal_year, line_no NULLS FIRST, changed_at DESC NULLS LAST
"""


def repeated_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows, distinct rows over all columns, and exact repeats."""
    posted = tables(spark, data_dir).posted_lines
    counted = posted.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*posted.columns)).alias("distinct_rows"),
    )
    return counted.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


REPEATED_LINE_ROWS_SQL = """
WITH d AS (SELECT source, count(*) AS n FROM (SELECT DISTINCT * FROM posted_lines) GROUP BY source),
     a AS (SELECT source, count(*) AS n FROM posted_lines GROUP BY source)
SELECT a.source, a.n::BIGINT AS rows, d.n::BIGINT AS distinct_rows, (a.n - d.n)::BIGINT AS repeated_rows
FROM a JOIN d USING (source)
"""

LOOKUP_KEYS = {
    "org_map": ["source_label", "company"],
    "currency_factors": ["source_label", "currency"],
    "vendor_master": ["source", "vendor_id"],
    "invoice_lines": ["source", "company", "invoice_no", "fiscal_year", "invoice_line_no"],
}


def lookup_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys held by more than one row, which would multiply joined rows."""
    t = tables(spark, data_dir)
    parts = []
    for name, keys in LOOKUP_KEYS.items():
        df = getattr(t, name)
        no_null = F.lit(True)
        for k in keys:
            no_null = no_null & F.col(k).isNotNull()
        grouped = df.where(no_null).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
        )
        parts.append(
            grouped.where(F.col("rows") > 1).select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys]).alias("lookup_key"),
                "rows",
                "distinct_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_sql(name: str, keys: list[str]) -> str:
    ks = ", ".join(keys)
    return (
        f"SELECT '{name}' AS table_name, concat_ws('|', {ks}) AS lookup_key, count(*)::BIGINT AS rows, "
        f"count(DISTINCT {name})::BIGINT AS distinct_rows FROM {name} "
        f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in keys)} GROUP BY {ks} HAVING count(*) > 1"
    )


LOOKUP_KEY_DUPLICATES_SQL = "\nUNION ALL\n".join(_dup_sql(n, k) for n, k in LOOKUP_KEYS.items())


def unmapped_companies(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """(source, company) of merged vendor lines without an organisation mapping."""
    t = tables(spark, data_dir)
    merged = M.merged_vendor_lines(t.posted_lines, t.parked_lines, t.scope_rules, as_of)
    mapped = t.org_map.select(F.col("source_label").alias("source"), "company").distinct()
    return merged.join(mapped, ["source", "company"], "left_anti").groupBy("source", "company").agg(
        F.count(F.lit(1)).alias("line_rows")
    )


UNMAPPED_COMPANIES_SQL = MERGED + """
SELECT source, company, count(*)::BIGINT AS line_rows FROM merged_lines l
WHERE NOT EXISTS (SELECT 1 FROM org_map o WHERE o.source_label = l.source AND o.company = l.company)
GROUP BY source, company
"""


def orphan_vendor_lines(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Merged vendor lines whose vendor number is missing from the source's vendor master."""
    t = tables(spark, data_dir)
    merged = M.merged_vendor_lines(t.posted_lines, t.parked_lines, t.scope_rules, as_of)
    known = t.vendor_master.select("source", F.col("vendor_id").alias("vendor_no")).distinct()
    return (
        merged.where(F.col("vendor_no").isNotNull())
        .join(known, ["source", "vendor_no"], "left_anti")
        .select(*KEY_COLUMNS, "vendor_no")
    )


ORPHAN_VENDOR_LINES_SQL = MERGED + """
SELECT source, company, doc_no, fiscal_year, line_no, parked, vendor_no FROM merged_lines l
WHERE vendor_no IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vendor_master v WHERE v.source = l.source AND v.vendor_id = l.vendor_no)
"""


def reused_document_numbers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Document numbers used by more than one (company, year) within a source."""
    t = tables(spark, data_dir)
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of)
    pairs = heads.select("source", "doc_no", "company", "fiscal_year").distinct()
    return (
        pairs.groupBy("source", "doc_no")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("company").alias("companies"),
            F.count_distinct("fiscal_year").alias("years"),
        )
        .where(F.col("documents") >= 2)
    )


REUSED_DOCUMENT_NUMBERS_SQL = "WITH" + ",".join([SCOPE, SCOPED_HEADERS, MERGED_HEADERS]) + """
SELECT source, doc_no, count(DISTINCT (company, fiscal_year))::BIGINT AS documents,
       count(DISTINCT company)::BIGINT AS companies, count(DISTINCT fiscal_year)::BIGINT AS years
FROM merged_headers GROUP BY source, doc_no HAVING count(DISTINCT (company, fiscal_year)) >= 2
"""
