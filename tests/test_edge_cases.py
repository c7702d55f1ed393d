"""Hand-built cases for the behaviours that change row counts without an error.

All rows are made up for the tests. Each case builds the few rows it needs and
checks the exact rows expected.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators import merge as M
from apledger.operators import scope as S
from apledger.operators import spend as SP
from apledger.operators import workflow as W
from apledger.plans import workflows
from apledger.schemas import VENDOR_RULES
from builders import header, parked, posted, scope, table

ALDER = [p for p in config.DEFAULT_PROFILES if p.source == "alder"]


def _keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_posted_wins_per_document_and_parked_only_documents_stay(spark):
    rules = table(spark, "scope_rules", scope())
    lines_p = table(spark, "posted_lines", [posted(doc_no="A", line_no="001")])
    lines_k = table(spark, "parked_lines", [parked(doc_no="A", line_no="001"), parked(doc_no="A", line_no="002"),
                                            parked(doc_no="B", line_no="001")])
    merged = M.merged_vendor_lines(lines_p, lines_k, rules)
    assert _keys(merged, "doc_no", "line_no", "parked") == [("A", "001", False), ("B", "001", True)]
    b = merged.where(F.col("doc_no") == "B").first()
    assert b["clearing_doc_no"] is None and b["changed_at"] is None


def test_filtered_posted_twin_keeps_parked_line(spark):
    rules = table(spark, "scope_rules", scope())
    lines_p = table(spark, "posted_lines", [posted(doc_no="A", gl_account="0000999999")])
    lines_k = table(spark, "parked_lines", [parked(doc_no="A")])
    merged = M.merged_vendor_lines(lines_p, lines_k, rules)
    assert _keys(merged, "doc_no", "parked") == [("A", True)]


def test_only_blank_special_ledger_flag_passes(spark):
    rules = table(spark, "scope_rules", scope())
    rows = [posted(line_no=str(i), special_gl_flag=f) for i, f in enumerate(["", " ", None, "A"])]
    kept = S.scoped_lines(table(spark, "posted_lines", rows), rules)
    assert _keys(kept, "special_gl_flag") == [("",)]


def test_year_cutoff_is_rolling_with_no_upper_bound(spark):
    rules = table(spark, "scope_rules", scope())
    rows = [posted(line_no=y[-3:], fiscal_year=y) for y in ("2021", "2022", "2025", "20x5")]
    kept = S.scoped_lines(table(spark, "posted_lines", rows), rules, as_of=dt.date(2024, 6, 30))
    assert _keys(kept, "fiscal_year") == [("2022",), ("2025",)]


def test_scope_lists_are_independent_and_exclusion_rows_include(spark):
    rules = table(spark, "scope_rules", [
        dict(scope_name="alder", company="C001", gl_account="1"),
        dict(scope_name="alder", company="C002", gl_account="2", mode="Exclusion"),
    ])
    rows = [posted(company="C001", gl_account="2"), posted(company="C003", gl_account="1", line_no="002")]
    kept = S.scoped_lines(table(spark, "posted_lines", rows), rules)
    assert _keys(kept, "company", "gl_account") == [("C001", "2")]


def test_source_without_account_rules_skips_the_account_test(spark):
    rules = table(spark, "scope_rules", [dict(scope_name="fir", company="8000")])
    rows = [posted(source="fir", company="8000", gl_account=None), posted(source="fir", company="8000",
                                                                          gl_account="x", line_no="002")]
    assert S.scoped_lines(table(spark, "posted_lines", rows), rules).count() == 2


def _items(spark, line_rows, header_rows, invoice_rows, source="alder"):
    rules = table(spark, "scope_rules", scope(source))
    lines = M.merge_lines(table(spark, "posted_lines", line_rows), table(spark, "parked_lines", []))
    heads = M.merge_headers(table(spark, "doc_headers", header_rows))
    items = SP.document_items(lines, heads)
    del rules
    return items, table(spark, "invoice_lines", invoice_rows)


def _invoice(doc_no, line, **kw):
    row = dict(source="alder", company="C001", invoice_no=doc_no, fiscal_year="2025",
               invoice_line_no=f"000{line}", po_no="4500000001", po_item="00010")
    row.update(kw)
    return row


def test_partial_match_keeps_only_matched_line(spark):
    items, inv = _items(
        spark,
        [posted(doc_no="0000000001", line_no="001"), posted(doc_no="0000000001", line_no="002")],
        [header(doc_no="0000000001", reference_key="00000000012025")],
        [_invoice("0000000001", "001")],
    )
    out = SP.classify_spend(items, inv)
    assert _keys(out, "line_no", "spend_type") == [("001", "LIV")]
    lost = SP.partial_match_losses(items, inv)
    assert _keys(lost, "line_no") == [("002",)]


def test_reused_number_suppresses_other_year(spark):
    items, inv = _items(
        spark,
        [posted(doc_no="0000000007", fiscal_year="2024"), posted(doc_no="0000000007", fiscal_year="2025")],
        [header(doc_no="0000000007", fiscal_year="2024", reference_key="00000000072024"),
         header(doc_no="0000000007", fiscal_year="2025", reference_key="0000000007C0012025")],
        [_invoice("0000000007", "001", fiscal_year="2024")],
    )
    out = SP.classify_spend(items, inv)
    assert _keys(out, "fiscal_year", "spend_type") == [("2024", "LIV")]


def test_reused_across_companies_depends_on_source_profile(spark):
    for source, expected in (("alder", [("C001", "LIV"), ("C002", "FI")]), ("birch", [("C001", "LIV")])):
        items, inv = _items(
            spark,
            [posted(source=source, doc_no="0000000009", company="C001"),
             posted(source=source, doc_no="0000000009", company="C002")],
            [header(source=source, doc_no="0000000009", company="C001", reference_key="00000000092025"),
             header(source=source, doc_no="0000000009", company="C002", reference_key="x")],
            [_invoice("0000000009", "001", source=source)],
        )
        assert _keys(SP.classify_spend(items, inv), "company", "spend_type") == expected


def test_optional_match_tags_unmatched_items_po_backed(spark):
    for source, expected in (("alder", [("FI", None)]), ("ivy", [("LIV", None)])):
        items, inv = _items(spark, [posted(source=source)], [header(source=source)], [])
        assert _keys(SP.classify_spend(items, inv), "spend_type", "po_no") == expected


def test_by_type_rule_drops_unmatched_po_types_only(spark):
    items, inv = _items(
        spark,
        [posted(doc_no="0000000001"), posted(doc_no="0000000002")],
        [header(doc_no="0000000001", doc_type="RE"), header(doc_no="0000000002", doc_type="KR"),
         ],
        [],
    )
    assert SP.classify_spend_by_type(items, inv).count() == 0
    items, inv = _items(spark, [posted(doc_no="0000000003")], [header(doc_no="0000000003", doc_type="KN")],
                        [_invoice("0000000003", "001")])
    assert _keys(SP.classify_spend_by_type(items, inv), "spend_type", "po_no") == [("FI", None)]


def test_reference_key_reorder(spark):
    df = spark.createDataFrame(
        [("0000000042C0012024",), ("00000000422024",), ("00000000422024C00112",), ("",), (None,)], "k string"
    )
    got = [r[0] for r in df.select(E.normalise_reference_key("k")).collect()]
    assert got == ["C00100000000422024", "00000000422024", "00000000422024C00112", "", None]


def test_latest_workflow_and_its_latest_approval_step(spark):
    links = table(spark, "workflow_links", [
        dict(source="alder", object_key="K", link_type="99", link_task_id="WS1", workflow_id="000000000009"),
        dict(source="alder", object_key="K", link_type="99", link_task_id="WS1", workflow_id="000000000010"),
        dict(source="alder", object_key="K", link_type="01", link_task_id="WS1", workflow_id="000000000099"),
        dict(source="alder", object_key="K", link_type="99", link_task_id="TS1", workflow_id="000000000098"),
        dict(source="alder", object_key="K", link_type="99", link_task_id="WS1", workflow_id=None),
    ])
    items = table(spark, "work_items", [
        dict(source="alder", workflow_id="000000000009", work_item_id="000000000099", work_item_type="W"),
        dict(source="alder", workflow_id="000000000010", work_item_id="000000000030", work_item_type="W"),
        dict(source="alder", workflow_id="000000000010", work_item_id="000000000031", work_item_type="F"),
        dict(source="alder", workflow_id="000000000010", work_item_id="000000000032", work_item_type="B"),
    ])
    got = W.object_workflows(links, items).collect()
    assert [(r["workflow_id"], r["work_item_id"]) for r in got] == [("000000000010", "000000000031")]


def test_newest_workflow_without_eligible_item_keeps_null_item(spark):
    links = table(spark, "workflow_links", [
        dict(source="alder", object_key="K", link_type="99", link_task_id="WS1", workflow_id="000000000001"),
        dict(source="alder", object_key="K", link_type="99", link_task_id="WS1", workflow_id="000000000002"),
    ])
    items = table(spark, "work_items", [
        dict(source="alder", workflow_id="000000000001", work_item_id="000000000005", work_item_type="W"),
        dict(source="alder", workflow_id="000000000002", work_item_id="000000000006", work_item_type="B"),
    ])
    got = W.object_workflows(links, items).collect()
    assert [(r["workflow_id"], r["work_item_id"]) for r in got] == [("000000000002", None)]


def _wf(key="C00100000000012025", wf="000000000010", item="000000000031"):
    link = dict(source="alder", object_key=key, link_type="99", link_task_id="WS1", workflow_id=wf)
    step = dict(source="alder", workflow_id=wf, work_item_id=item, work_item_type="F")
    return link, step


def test_newest_version_out_of_scope_gives_no_row(spark):
    elm = [p for p in config.DEFAULT_PROFILES if p.source == "elm"]
    rules = table(spark, "scope_rules", scope("elm", companies=("7010",)))
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [posted(source="elm", company="7010", changed_at=t0),
            posted(source="elm", company="7010", changed_at=t1, special_gl_flag="A")]
    got = M.posted_side(table(spark, "posted_lines", rows), rules, profiles=elm)
    assert got.count() == 0


def test_vendor_rules(spark):
    profiles = [config.SourceProfile("alder"), config.SourceProfile("elm", vendor_rules=(
        config.VendorRule("7000", "0000100001", "0000100003"), config.VendorRule("7000", "0000100005", "0000100005"), config.VendorRule("7010")))]
    rows = [("elm", "7000", v) for v in ("0000100001", "0000100003", "0000100004", "0000100005",
                                         "0000100006", None)]
    rows += [("elm", "7010", "0000999999"), ("elm", "7999", "0000100001"), ("alder", "7999", None)]
    df = spark.createDataFrame(rows, "source string, company string, vendor_no string")
    by_table = S.flag_allowed_vendors(df, S.vendor_rule_table(spark, profiles)).where("vendor_allowed").drop("vendor_allowed")
    for got in (df.where(S.vendor_allowed(profiles)), by_table):
        assert sorted(map(tuple, got.collect()), key=str) == sorted([
            ("elm", "7000", "0000100001"), ("elm", "7000", "0000100003"), ("elm", "7000", "0000100005"),
            ("elm", "7010", "0000999999"), ("alder", "7999", None)], key=str)


def test_many_vendor_rules_equal_comparing_every_range(spark):
    draw = random.Random(5)

    def vendor(blank=0.1):
        return None if draw.random() < blank else str(draw.randint(0, 400)).zfill(draw.choice([3, 10]))

    rules = [(s, str(draw.randint(1, 3)), vendor(), vendor()) for s in ("elm", "fir") for _ in range(12)]
    rows = [(draw.choice(["elm", "fir", "ivy"]), str(draw.randint(1, 4)), vendor()) for _ in range(400)]
    table_of_rules = spark.createDataFrame(rules, VENDOR_RULES)
    df = spark.createDataFrame(rows, "source string, company string, vendor_no string")

    def fits(row, rule):
        low, high = rule[2:]
        return row[:2] == rule[:2] and ((low, high) == (None, None) or (
            row[2] is not None and (low is None or row[2] >= low) and (high is None or row[2] <= high)))

    want = Counter((*row, row[0] == "ivy" or any(fits(row, r) for r in rules)) for row in rows)
    assert Counter(map(tuple, S.flag_allowed_vendors(df, table_of_rules).collect())) == want


def test_signs_and_currency_factors(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), "H", "100", True), (Decimal("10.00"), "S", None, False),
         (Decimal("10.00"), None, None, True), (Decimal("0.00"), "H", "1", True)],
        "amount decimal(18,2), dc string, factor string, matched boolean",
    )
    got = df.select(
        E.signed_amount("amount", "dc").alias("s"),
        E.scaled_amount(E.signed_amount("amount", "dc"), "factor", "matched").alias("x"),
    ).collect()
    assert [r["s"] for r in got] == [Decimal("-10.00"), Decimal("10.00"), Decimal("10.00"), Decimal("0.00")]
    assert [r["x"] for r in got] == [Decimal("-1000.00000000"), Decimal("10.00000000"), None,
                                     Decimal("0E-8")]


def test_compact_dates_and_integers(spark):
    texts = ["20240229", "99991231", "20230229", "00000000", "", "2024011", " 20240101", "20240101\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(E.parse_compact_date("t")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(9999, 12, 31)] + [None] * 7
    nums = spark.createDataFrame([("2024",), ("13",), ("1.5",), (" 7",), ("7\n",), (None,)], "t string")
    assert [r[0] for r in nums.select(E.to_integer("t")).collect()] == [2024, 13, None, None, None, None]


def test_matching_is_per_source(spark):
    items, inv = _items(spark, [posted(source="birch")], [header(source="birch", reference_key="00000000012025")],
                        [_invoice("0000000001", "001", source="alder")], source="birch")
    assert _keys(SP.classify_spend(items, inv), "source", "spend_type") == [("birch", "FI")]


def test_factors_scale_exactly_whatever_their_size(spark):
    df = spark.createDataFrame([("1000000",), ("0.0000004",), ("x",)], "factor string").withColumn("amount", F.lit("10.00").cast("decimal(18,2)"))
    got = [r["x"] for r in df.select(E.scaled_amount("amount", "factor", F.lit(True)).alias("x")).collect()]
    assert got == [Decimal("10000000"), Decimal("0.000004"), None]


def test_ids_with_leading_zeros_tie_for_the_newest_workflow(spark, tmp_path):
    links = [dict(source="alder", object_key=k, link_type="99", link_task_id="WS1", workflow_id=w) for k, w in (("a", "10"), ("a", "010"), ("a", "9"), ("b", "1"))]
    table(spark, "workflow_links", links).write.parquet(f"{tmp_path}/workflow_links.parquet")
    (row,) = workflows.latest_workflow_tie_audit(spark, str(tmp_path)).collect()
    assert (row.tie_rows, row.ranked_rows, row.max_rows) == (3, 2, 2)
    assert workflows.latest_workflow_ties(spark, str(tmp_path)).count() == 3


def test_only_each_tasks_winners_are_shuffled_for_the_ranking(spark):
    rows = spark.createDataFrame([("alder", "C001", "1", "2025", False, "5", "6")], "source string, company string, doc_no string, fiscal_year string, parked boolean, workflow_id string, work_item_id string")
    plan = W.latest_per_document(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_documents_meet_their_workflows_once_before_they_part(spark):
    heads = table(spark, "doc_headers", [
        header(doc_no="A", reference_key="K1"), header(doc_no="A", reference_key="K1", fiscal_year="2024"),
        header(doc_no="B", reference_key="K2"), header(doc_no="B", reference_key="K2"), header(doc_no=None, reference_key="K1"), header(reference_key=None)])
    link, step = _wf("K1")
    attached = W.attach_object_workflow(M.normalised_reference_keys(heads), table(spark, "workflow_links", [link]), table(spark, "work_items", [step]))
    collapsed = W.collapse_documents(attached)
    assert "Join" not in collapsed._jdf.queryExecution().optimizedPlan().toString()
    assert Counter((r.doc_no, r.fiscal_year, r.workflow_id) for r in collapsed.collect()) == Counter(
        [("A", "2025", link["workflow_id"]), (None, "2025", link["workflow_id"]), ("B", "2025", None), ("B", "2025", None)])
    assert W.collapse_documents(attached.limit(0)).count() == 0
