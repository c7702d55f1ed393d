"""Randomised checks of the one-pass operators against brute-force Python models
of their plain definitions. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from apledger import config
from apledger.operators import merge as M
from apledger.operators import spend as SP
from apledger.operators import workflow as W
from builders import header, parked, posted, table

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

sources = st.sampled_from(["alder", "birch", "ivy"])
companies = st.sampled_from(["C1", "C2"])
docs = st.sampled_from(["0000000001", "0000000002"])
years = st.sampled_from(["2024", "2025"])
lines = st.sampled_from(["001", "002"])

item_rows = st.lists(st.tuples(sources, companies, docs, years, lines), min_size=1, max_size=8)
invoice_rows = st.lists(st.tuples(sources, companies, docs, years, lines), max_size=6)


def _model_classify(items, invoices):
    """The plain rule: LIV per match; FI when no item of the group matched;
    optional-match sources tag unmatched items LIV once."""
    no_company = {p.source for p in config.DEFAULT_PROFILES if not p.exclude_on_company}
    optional = {p.source for p in config.DEFAULT_PROFILES if p.invoice_match == "optional"}

    def matches(i):
        return [v for v in invoices if v == i]

    def group(i):
        return (i[0], None if i[0] in no_company else i[1], i[2])

    matched_groups = {group(i) for i in items if matches(i)}
    out = Counter()
    for i in items:
        m = matches(i)
        for _ in m:
            out[(*i, "LIV")] += 1
        if not m:
            if i[0] in optional:
                out[(*i, "LIV")] += 1
            elif group(i) not in matched_groups:
                out[(*i, "FI")] += 1
    return out


@SETTINGS
@given(item_rows, invoice_rows)
def test_classification_equals_its_plain_definition(spark, items, invoices):
    line_df = table(spark, "posted_lines", [
        posted(source=s, company=c, doc_no=d, fiscal_year=y, line_no=n) for s, c, d, y, n in items])
    keys = {(s, c, d, y) for s, c, d, y, _ in items}
    heads = table(spark, "doc_headers", [
        header(source=s, company=c, doc_no=d, fiscal_year=y, reference_key=d + y) for s, c, d, y in keys])
    inv = table(spark, "invoice_lines", [
        dict(source=s, company=c, invoice_no=d, fiscal_year=y, invoice_line_no="000" + n, po_no="P")
        for s, c, d, y, n in invoices])
    merged = M.merge_lines(line_df, table(spark, "parked_lines", []))
    got = SP.classify_spend(SP.document_items(merged, M.merge_headers(heads)), inv)
    bag = Counter(
        (r["source"], r["company"], r["doc_no"], r["fiscal_year"], r["line_no"], r["spend_type"])
        for r in got.collect()
    )
    assert bag == _model_classify(items, invoices)


doc_rows = st.lists(st.tuples(docs, lines), max_size=5)


@SETTINGS
@given(doc_rows, doc_rows)
def test_posted_over_parked_equals_its_plain_definition(spark, posted_keys, parked_keys):
    p = table(spark, "posted_lines", [posted(doc_no=d, line_no=n) for d, n in posted_keys])
    k = table(spark, "parked_lines", [parked(doc_no=d, line_no=n) for d, n in parked_keys])
    got = Counter((r["doc_no"], r["line_no"], r["parked"]) for r in M.merge_lines(p, k).collect())
    posted_docs = {d for d, _ in posted_keys}
    want = Counter([(d, n, False) for d, n in posted_keys]
                   + [(d, n, True) for d, n in parked_keys if d not in posted_docs])
    assert got == want


wf_ids = st.integers(min_value=1, max_value=6)
link_rows = st.lists(st.tuples(st.sampled_from(["K1", "K2", "K3"]), wf_ids,
                               st.sampled_from(["99", "01"]), st.sampled_from(["WS1", "TS1"])), max_size=8)
work_item_rows = st.lists(st.tuples(wf_ids, st.integers(min_value=1, max_value=40),
                               st.sampled_from(["W", "F", "B"])), max_size=10, unique_by=lambda t: t[1])
head_rows = st.lists(st.tuples(st.sampled_from(["D1", "D2"]), years, st.sampled_from(["K1", "K2", "K3", "K4"]),
                               st.booleans()), min_size=1, max_size=6,
                     unique_by=lambda t: (t[0], t[1], t[3]))


def _model_document_workflow(heads, links, items):
    eligible = [(k, w) for k, w, t, task in links if t == "99" and task.startswith("WS")]
    latest = {}
    for k, w in eligible:
        latest[k] = max(latest.get(k, 0), w)
    best_item = {}
    for w, i, typ in items:
        if typ in ("W", "F"):
            best_item[w] = max(best_item.get(w, 0), i)
    rows = []
    for doc, year, key, is_parked in heads:
        w = latest.get(key)
        rows.append((doc, year, is_parked, w, best_item.get(w) if w else None))
    with_wf = [r for r in rows if r[3] is not None]
    out = [r for r in rows if r[3] is None]
    for doc in {r[0] for r in with_wf}:
        group = [r for r in with_wf if r[0] == doc]
        group.sort(key=lambda r: (-(r[4] or -1), -int(r[1]), r[2]))
        out.append(group[0])
    return Counter(out)


@SETTINGS
@given(head_rows, link_rows, work_item_rows)
def test_document_workflow_equals_its_plain_definition(spark, heads, links, items):
    def wid(n):
        return f"{n:012d}"

    head_df = table(spark, "doc_headers", [
        header(doc_no=d, fiscal_year=y, reference_key=k, parked=p) for d, y, k, p in heads])
    keyed = M.normalised_reference_keys(head_df)
    link_df = table(spark, "workflow_links", [
        dict(source="alder", object_key=k, workflow_id=wid(w), link_type=t, link_task_id=task)
        for k, w, t, task in links])
    item_df = table(spark, "work_items", [
        dict(source="alder", workflow_id=wid(w), work_item_id=wid(i), work_item_type=typ) for w, i, typ in items])
    got = W.collapse_documents(W.attach_object_workflow(keyed, link_df, item_df)).collect()
    bag = Counter(
        (r["doc_no"], r["fiscal_year"], r["parked"],
         int(r["workflow_id"]) if r["workflow_id"] else None,
         int(r["work_item_id"]) if r["work_item_id"] else None)
        for r in got
    )
    assert bag == _model_document_workflow(heads, links, items)
