"""Jobs for payment planning and control on the merged vendor lines: what is
due and overdue, how promptly invoices were paid and approved, and which were
probably entered twice.

Each job counts a delivered line once, however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators import merge as M
from apledger.operators import spend as SP
from apledger.operators import workflow as W
from apledger.operators.relational import union_strict
from apledger.plans.common import AMOUNT, distinct_lines, tables
from apledger.plans.spending import invoice_items
from apledger.plans.sql_common import ELIGIBLE_LINKS, ITEMS, MATCHED, MERGED, NORMALISED_KEYS, doc_key_eq, to_date, to_num
from apledger.schemas import DOC_KEY

def _is_open(clearing: Column) -> Column:
    return clearing.isNull() | (clearing == "")


def _total(amount: Column, when: Column) -> Column:
    """Sum of the amounts where ``when`` holds; 0 if there are none."""
    return F.coalesce(F.sum(F.when(when, amount)), F.lit(0)).cast(AMOUNT)


def payables_ageing(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open payables per vendor and company by days overdue on ``as_of``.

    A line is due ``net_days`` after its baseline date; without either it is
    undated. The six classes add up to the vendor's open amount.
    """
    columns = ("vendor_no", "debit_credit", "local_amount", "baseline_date", "net_days", "payment_block", "clearing_doc_no")
    lines = distinct_lines(spark, data_dir, as_of, *columns).where(F.col("parked") | _is_open(F.col("clearing_doc_no")))
    due = F.date_add(E.parse_compact_date("baseline_date"), F.col("net_days"))
    late = F.col("late")
    amount = E.signed_amount("local_amount")
    blocked = F.col("payment_block").isNotNull() & (F.col("payment_block") != "")
    classes = {
        "not_due": late <= 0, "overdue_1_30": late.between(1, 30), "overdue_31_60": late.between(31, 60),
        "overdue_61_90": late.between(61, 90), "overdue_over_90": late > 90, "undated": late.isNull(), "blocked": blocked,
    }
    aged = lines.withColumn("late", F.datediff(F.lit(config.as_date(as_of)), due))
    return aged.groupBy("source", "company", "vendor_no").agg(
        F.count(F.lit(1)).alias("open_lines"), *(_total(amount, when).alias(name) for name, when in classes.items()))


PAYABLES_AGEING_SQL = MERGED + f""",
lines AS (
  SELECT DISTINCT * FROM merged_lines WHERE parked OR clearing_doc_no IS NULL OR clearing_doc_no = ''),
aged AS (
  SELECT *, coalesce(CASE WHEN debit_credit = 'H' THEN -local_amount ELSE local_amount END, 0) AS amount,
         date_diff('day', {to_date('baseline_date')}::DATE + net_days, DATE '2026-12-31') AS late
  FROM lines)
SELECT source, company, vendor_no, count(*) AS open_lines,
       coalesce(sum(amount) FILTER (late <= 0), 0) AS not_due,
       coalesce(sum(amount) FILTER (late BETWEEN 1 AND 30), 0) AS overdue_1_30,
       coalesce(sum(amount) FILTER (late BETWEEN 31 AND 60), 0) AS overdue_31_60,
       coalesce(sum(amount) FILTER (late BETWEEN 61 AND 90), 0) AS overdue_61_90,
       coalesce(sum(amount) FILTER (late > 90), 0) AS overdue_over_90,
       coalesce(sum(amount) FILTER (late IS NULL), 0) AS undated,
       coalesce(sum(amount) FILTER (payment_block <> ''), 0) AS blocked
FROM aged GROUP BY ALL
"""


def payment_practices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How promptly each company paid its vendors' invoices, per year of payment."""
    columns = ("debit_credit", "local_amount", "baseline_date", "clearing_date", "net_days", "clearing_doc_no")
    paid = distinct_lines(spark, data_dir, as_of, *columns).where(
        ~F.col("parked") & (F.col("debit_credit") == "H") & ~_is_open(F.col("clearing_doc_no")))
    cleared, days = E.parse_compact_date("clearing_date"), F.col("days")
    dated = paid.withColumns({
        "clearing_year": F.year(cleared), "days": F.datediff(cleared, E.parse_compact_date("baseline_date"))}).where(days.isNotNull())
    late = days > F.col("net_days")
    return dated.groupBy("source", "company", "clearing_year").agg(
        F.count(F.lit(1)).alias("paid_lines"), F.avg("days").alias("avg_days"), F.count_if(days <= 30).alias("within_30"),
        F.count_if(days.between(31, 60)).alias("days_31_60"), F.count_if(days > 60).alias("over_60"),
        F.count_if(late).alias("late_lines"), _total(F.col("local_amount"), late).alias("late_amount"))


PAYMENT_PRACTICES_SQL = MERGED + f""",
paid AS (
  SELECT *, {to_date('clearing_date')}::DATE AS cleared,
         date_diff('day', {to_date('baseline_date')}::DATE, {to_date('clearing_date')}::DATE) AS days
  FROM (SELECT DISTINCT * FROM merged_lines) WHERE NOT parked AND debit_credit = 'H' AND clearing_doc_no <> '')
SELECT source, company, year(cleared) AS clearing_year, count(*) AS paid_lines, avg(days) AS avg_days,
       count(*) FILTER (days <= 30) AS within_30, count(*) FILTER (days BETWEEN 31 AND 60) AS days_31_60,
       count(*) FILTER (days > 60) AS over_60, count(*) FILTER (days > net_days) AS late_lines,
       coalesce(sum(local_amount) FILTER (days > net_days), 0) AS late_amount
FROM paid WHERE days IS NOT NULL GROUP BY ALL
"""


def duplicate_invoices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Vendor invoices whose reference number another document of the vendor has too.

    Letter case and white space of the reference do not matter. ``same_ref``
    counts the documents that share it, ``same_amount`` those of them with the
    same currency and amount, each with the invoice itself.
    """
    t = tables(spark, data_dir)
    reference = F.regexp_replace(F.lower("external_ref"), r"(?U)\s", "")
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of).select(*DOC_KEY, reference.alias("invoice_ref"), "currency")
    lines = distinct_lines(spark, data_dir, as_of, "vendor_no", "debit_credit", "doc_amount").where("vendor_no is not null")
    amounts = lines.groupBy(*DOC_KEY, "vendor_no").agg(F.sum(E.signed_amount("doc_amount")).cast(AMOUNT).alias("amount"))
    invoices = amounts.join(heads.where("invoice_ref <> ''").dropDuplicates(DOC_KEY), DOC_KEY)
    shared = ["source", "vendor_no", "invoice_ref"]
    # One row per currency and amount carries both counts back, so a reference that very many documents share fills no task.
    by_amount = invoices.groupBy(*shared, "currency", "amount").agg(F.count(F.lit(1)).alias("same_amount"))
    by_reference = by_amount.groupBy(*shared).agg(F.sum("same_amount").alias("same_ref")).where("same_ref > 1")
    found = invoices.join(by_reference, shared)
    counts = by_amount.withColumnsRenamed({"currency": "_currency", "amount": "_amount"})
    same = [found[c] == counts[c] for c in shared] + [found["currency"].eqNullSafe(counts["_currency"]), found["amount"].eqNullSafe(counts["_amount"])]
    return found.join(counts, same).select(
        *(found[c] for c in (*DOC_KEY, "vendor_no", "invoice_ref", "currency", "amount", "same_ref")), "same_amount")


DUPLICATE_INVOICES_SQL = MERGED + f""",
refs AS (
  SELECT DISTINCT source, company, doc_no, fiscal_year, currency, regexp_replace(lower(external_ref), '\\s', '', 'g') AS invoice_ref
  FROM merged_headers),
amounts AS (
  SELECT source, company, doc_no, fiscal_year, vendor_no,
         sum(CASE WHEN debit_credit = 'H' THEN -doc_amount ELSE doc_amount END) AS amount
  FROM (SELECT DISTINCT * FROM merged_lines) WHERE vendor_no IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT a.*, r.invoice_ref, r.currency, count(*) OVER (PARTITION BY a.source, vendor_no, invoice_ref) AS same_ref,
         count(*) OVER (PARTITION BY a.source, vendor_no, invoice_ref, currency, amount) AS same_amount
  FROM amounts a JOIN refs r ON {doc_key_eq('a', 'r')} WHERE r.invoice_ref <> '')
SELECT * FROM counted WHERE same_ref > 1
"""


def approval_lead_times(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per company: documents with approvals, how many are pending or were restarted, and the days that approval took.

    An approval lasts from the first to the last dated step of all workflows of
    the document. Pending documents count, but their days do not.
    """
    t = tables(spark, data_dir)
    day = E.parse_compact_date("work_item_date")
    steps = W.filter_work_items(t.work_items).groupBy("source", "workflow_id").agg(
        F.min(day).alias("first"), F.max(day).alias("last"), F.max(F.col("work_item_status").isin(list(config.PENDING_STATUSES))).alias("waits"))
    flows = W.eligible_links(t.workflow_links).select("source", "object_key", "workflow_id").distinct()
    newest = F.struct(E.numeric_id("workflow_id"), F.col("workflow_id"))
    objects = flows.join(steps, ["source", "workflow_id"], "left").groupBy("source", "object_key").agg(
        F.datediff(F.max("last"), F.min("first")).alias("days"), F.max_by(F.coalesce("waits", F.lit(False)), newest).alias("pending"),
        (F.count(F.lit(1)) > 1).alias("restarted"))
    keys = M.normalised_reference_keys(M.merged_headers(t.doc_headers, t.scope_rules, as_of)).select(*DOC_KEY, "object_key").distinct()
    done = F.when(~F.col("pending"), F.col("days"))
    return keys.join(objects, ["source", "object_key"]).groupBy("source", "company").agg(
        F.count(F.lit(1)).alias("document_count"), F.count_if("pending").alias("pending_count"), F.count_if("restarted").alias("restarted_count"),
        F.percentile(done, 0.5).alias("median_days"), F.percentile(done, 0.9).alias("p90_days"))


APPROVAL_LEAD_TIMES_SQL = MERGED + f""", {ELIGIBLE_LINKS}, {NORMALISED_KEYS},
docs AS (
  SELECT DISTINCT n.source, n.company, n.doc_no, n.fiscal_year, e.workflow_id
  FROM normalised n JOIN eligible_links e ON e.source = n.source AND e.object_key = n.object_key),
steps AS (SELECT *, {to_date('work_item_date')}::DATE AS day FROM work_items WHERE work_item_type IN ('W', 'F')),
newest AS (
  SELECT source, company, doc_no, fiscal_year, count(*) AS flows, arg_max(workflow_id, ({to_num('workflow_id')}, workflow_id)) AS newest
  FROM docs GROUP BY ALL),
timed AS (
  SELECT n.*, (SELECT date_diff('day', min(s.day), max(s.day)) FROM docs d JOIN steps s ON s.source = d.source AND s.workflow_id = d.workflow_id
               WHERE {doc_key_eq('d', 'n')}) AS days,
         EXISTS (SELECT 1 FROM steps s WHERE s.source = n.source AND s.workflow_id = n.newest AND s.work_item_status IN ('READY', 'STARTED')) AS pending
  FROM newest n)
SELECT source, company, count(*) AS document_count, count(*) FILTER (pending) AS pending_count, count(*) FILTER (flows > 1) AS restarted_count,
       quantile_cont(days, 0.5) FILTER (NOT pending) AS median_days, quantile_cont(days, 0.9) FILTER (NOT pending) AS p90_days
FROM timed GROUP BY ALL
"""


def cash_outflow_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Expected payments of open vendor lines per company and week.

    A line is expected to be paid as long after its due date as its vendor is usually paid
    (the lower median of the vendor's paid lines), but not before ``as_of``.
    Lines without a due date have no week.
    """
    columns = ("vendor_no", "debit_credit", "local_amount", "baseline_date", "net_days", "payment_block", "clearing_date", "clearing_doc_no")
    due = F.date_add(E.parse_compact_date("baseline_date"), F.col("net_days"))
    lines = distinct_lines(spark, data_dir, as_of, *columns).withColumn("due", due)
    is_open = F.col("parked") | _is_open(F.col("clearing_doc_no"))
    delay = F.datediff(E.parse_compact_date("clearing_date"), F.col("due"))
    paid = lines.where(~is_open & (F.col("debit_credit") == "H")).select("source", "vendor_no", delay.alias("delay"))
    usual = paid.where("vendor_no is not null and delay is not null").groupBy("source", "vendor_no").agg(
        F.expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY delay))").alias("usual_delay"))
    expected = F.greatest(F.date_add("due", F.coalesce("usual_delay", F.lit(0))), F.lit(config.as_date(as_of)))
    week = F.when(F.col("due").isNotNull(), F.trunc(expected, "week"))
    blocked = F.col("payment_block") != ""
    amount = E.signed_amount("local_amount")
    return lines.where(is_open).join(usual, ["source", "vendor_no"], "left").groupBy("source", "company", week.alias("week")).agg(
        F.count(F.lit(1)).alias("line_count"), _total(amount, F.lit(True)).alias("amount"), _total(amount, blocked).alias("blocked"))


CASH_OUTFLOW_FORECAST_SQL = MERGED + f""",
lines AS (
  SELECT *, {to_date('baseline_date')}::DATE + net_days AS due, parked OR coalesce(clearing_doc_no, '') = '' AS is_open
  FROM (SELECT DISTINCT * FROM merged_lines)),
usual AS (
  SELECT source, vendor_no, quantile_disc(date_diff('day', due, {to_date('clearing_date')}::DATE), 0.5) AS delay
  FROM lines WHERE NOT is_open AND debit_credit = 'H' GROUP BY ALL)
SELECT l.source, l.company,
       CASE WHEN due IS NOT NULL THEN date_trunc('week', greatest(due + coalesce(u.delay, 0)::INTEGER, DATE '2026-12-31'))::DATE END AS week,
       count(*) AS line_count, coalesce(sum(CASE WHEN debit_credit = 'H' THEN -local_amount ELSE local_amount END), 0) AS amount,
       coalesce(sum(CASE WHEN debit_credit = 'H' THEN -local_amount ELSE local_amount END) FILTER (payment_block <> ''), 0) AS blocked
FROM lines l LEFT JOIN usual u ON u.source = l.source AND u.vendor_no = l.vendor_no
WHERE is_open GROUP BY ALL
"""


def payables_rollforward(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each company's payables month by month: opening balance, postings, clearings and closing balance.

    Months without events are listed too. Lines without a real posting date,
    or cleared without a real clearing date, are left out.
    """
    t = tables(spark, data_dir)
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of).select(
        *DOC_KEY, F.trunc(E.parse_compact_date("posting_date"), "month").alias("posted_in")).distinct()
    lines = distinct_lines(spark, data_dir, as_of, "debit_credit", "local_amount", "clearing_date", "clearing_doc_no").where(~F.col("parked"))
    still_open = _is_open(F.col("clearing_doc_no"))
    dated = lines.join(heads, DOC_KEY).withColumn(
        "cleared_in", F.when(~still_open, F.trunc(E.parse_compact_date("clearing_date"), "month"))
    ).where(F.col("posted_in").isNotNull() & (still_open | F.col("cleared_in").isNotNull()))
    events = dated.select("source", "company", E.signed_amount("local_amount").alias("amount"), F.explode(F.array(
        F.struct(F.col("posted_in").alias("month"), F.lit(1).alias("lines")), F.struct(F.col("cleared_in").alias("month"), F.lit(-1).alias("lines")))).alias("event"))
    company, lines_moved = ["source", "company"], F.col("event.lines")
    moved = events.where("event.month is not null").groupBy(*company, F.col("event.month").alias("month")).agg(
        _total(F.col("amount"), lines_moved == 1).alias("posted"), _total(F.col("amount"), lines_moved == -1).alias("cleared"), F.sum(lines_moved).alias("moved"))
    months = moved.groupBy(*company).agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy(*company).orderBy("month")
    every = months.join(moved, [*company, "month"], "left").fillna(0)
    rolled = every.withColumns({"closing": F.sum(F.col("posted") - F.col("cleared")).over(so_far), "open_lines": F.sum("moved").over(so_far)})
    opening = F.col("closing") - F.col("posted") + F.col("cleared")
    return rolled.select(*company, "month", opening.cast(AMOUNT).alias("opening"), "posted", "cleared", F.col("closing").cast(AMOUNT).alias("closing"), "open_lines")


PAYABLES_ROLLFORWARD_SQL = MERGED + f""",
lines AS (
  SELECT l.source, l.company, coalesce(CASE WHEN debit_credit = 'H' THEN -local_amount ELSE local_amount END, 0) AS amount,
         date_trunc('month', {to_date('h.posting_date')})::DATE AS posted_in, coalesce(clearing_doc_no, '') = '' AS is_open,
         CASE WHEN clearing_doc_no <> '' THEN date_trunc('month', {to_date('clearing_date')})::DATE END AS cleared_in
  FROM (SELECT DISTINCT * FROM merged_lines) l
  JOIN (SELECT DISTINCT source, company, doc_no, fiscal_year, posting_date FROM merged_headers) h ON {doc_key_eq('h', 'l')}
  WHERE NOT l.parked),
kept AS (SELECT * FROM lines WHERE posted_in IS NOT NULL AND (is_open OR cleared_in IS NOT NULL)),
months AS (
  SELECT source, company, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month
  FROM (SELECT source, company, min(least(posted_in, cleared_in)) AS first_month, max(greatest(posted_in, cleared_in)) AS last_month
        FROM kept GROUP BY ALL))
SELECT m.source, m.company, m.month,
       coalesce(sum(amount) FILTER (posted_in < m.month), 0) - coalesce(sum(amount) FILTER (cleared_in < m.month), 0) AS opening,
       coalesce(sum(amount) FILTER (posted_in = m.month), 0) AS posted, coalesce(sum(amount) FILTER (cleared_in = m.month), 0) AS cleared,
       coalesce(sum(amount) FILTER (posted_in <= m.month), 0) - coalesce(sum(amount) FILTER (cleared_in <= m.month), 0) AS closing,
       count(*) FILTER (posted_in <= m.month) - count(*) FILTER (cleared_in <= m.month) AS open_lines
FROM months m JOIN kept k ON k.source = m.source AND k.company = m.company GROUP BY ALL
"""


def duty_conflicts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Documents where one user did two duties that different people should do.

    ``entered_approved``: entered the document and completed an approval step.
    ``parked_posted``: parked and posted it. ``service_approved``: recorded and approved a service that it bills.
    """
    t, items = invoice_items(spark, data_dir, as_of)
    heads = M.merged_headers(t.doc_headers, t.scope_rules, as_of)
    flows = W.eligible_links(t.workflow_links).select("source", "object_key", "workflow_id").distinct()
    approved = t.work_items.where("work_item_type = 'W' and work_item_status = 'COMPLETED'").select(
        "source", "workflow_id", F.col("actual_agent").alias("user_id")).distinct()
    approvers = flows.join(approved, ["source", "workflow_id"]).select("source", "object_key", "user_id").distinct()
    entered = M.normalised_reference_keys(heads).withColumn("user_id", F.col("entered_by")).join(approvers, ["source", "object_key", "user_id"])
    posted = heads.where("not parked and parked_by = entered_by").withColumn("user_id", F.col("entered_by"))
    services = t.service_entries.where("service_created_by = service_approver").select(
        "source", F.col("sheet_no").alias("invoice_ref_doc"), "po_no", F.col("service_approver").alias("user_id")).distinct()
    billed = SP.matched_invoice_lines(items, t.invoice_lines).join(services, ["source", "invoice_ref_doc", "po_no"])
    found = {"entered_approved": entered, "parked_posted": posted, "service_approved": billed}
    parts = [rows.select(*DOC_KEY, F.lit(conflict).alias("conflict"), "user_id") for conflict, rows in found.items()]
    return union_strict(*parts).where("user_id <> ''").distinct()


DUTY_CONFLICTS_SQL = MERGED + "," + ",".join([ITEMS, MATCHED, ELIGIBLE_LINKS, NORMALISED_KEYS]) + """
SELECT source, company, doc_no, fiscal_year, 'entered_approved' AS conflict, entered_by AS user_id FROM normalised n
WHERE entered_by <> '' AND EXISTS (
  SELECT 1 FROM eligible_links e JOIN work_items i ON i.source = e.source AND i.workflow_id = e.workflow_id
  WHERE e.source = n.source AND e.object_key = n.object_key AND i.work_item_type = 'W' AND i.work_item_status = 'COMPLETED'
    AND i.actual_agent = n.entered_by)
UNION
SELECT source, company, doc_no, fiscal_year, 'parked_posted', entered_by FROM merged_headers
WHERE NOT parked AND parked_by = entered_by AND entered_by <> ''
UNION
SELECT m.source, m.company, m.doc_no, m.fiscal_year, 'service_approved', s.service_approver
FROM matched m JOIN service_entries s ON s.source = m.source AND s.sheet_no = m.invoice_ref_doc AND s.po_no = m.po_no
WHERE s.service_created_by = s.service_approver AND s.service_approver <> ''
"""
