"""Laws the jobs must keep, and checks on the physical plans."""

from __future__ import annotations

import contextlib
import dataclasses
import io
import os

import pytest
from pyspark.sql import functions as F

from apledger import config
from apledger.plans import ledger, scoping, spending, workflows
from oracle import spark_bag


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_consolidated_ledger_is_the_union_of_source_ledgers(spark, odd):
    whole = spark_bag(ledger.consolidated_ledger(spark, odd))
    parts = sum((spark_bag(ledger.source_ledger(spark, odd, p.source)) for p in config.DEFAULT_PROFILES),
                start=type(whole)())
    assert whole == parts


def test_line_grain_keeps_at_least_the_document_grain_rows(spark, odd):
    doc = ledger.consolidated_ledger(spark, odd)
    line = ledger.consolidated_ledger(spark, odd, grain="line")
    assert line.count() >= doc.count()
    key = ["source", "company", "doc_no", "fiscal_year", "line_no"]
    assert doc.select(*key).subtract(line.select(*key)).count() == 0


def test_no_document_has_both_posted_and_parked_form(spark, odd):
    merged = scoping.merged_vendor_lines(spark, odd)
    both = merged.groupBy("source", "company", "doc_no", "fiscal_year").agg(
        F.count_distinct("parked").alias("forms")
    ).where(F.col("forms") > 1)
    assert both.count() == 0
    heads = scoping.merged_headers(spark, odd)
    assert heads.groupBy("source", "company", "doc_no", "fiscal_year").agg(
        F.count_distinct("parked").alias("forms")).where(F.col("forms") > 1).count() == 0


def test_object_key_keeps_length_and_characters(spark, odd):
    rows = workflows.normalised_reference_keys(spark, odd).collect()
    assert rows
    assert all(sorted(r["reference_key"]) == sorted(r["object_key"]) for r in rows)


def test_latest_versions_is_idempotent(spark, odd):
    from apledger.operators.merge import latest_line_versions

    once = scoping.latest_line_versions(spark, odd)
    assert spark_bag(latest_line_versions(once)) == spark_bag(once)


def test_audit_laws(spark, odd):
    for r in workflows.key_shape_audit(spark, odd).collect():
        assert r["total_rows"] == r["null_keys"] + r["keys_18"] + r["other_keys"]
        assert r["recombined_rows"] == r["keys_18"] + r["other_keys"]
    for r in workflows.latest_workflow_tie_audit(spark, odd).collect():
        assert r["tie_rows"] >= r["ranked_rows"] == r["max_rows"]
    for r in workflows.workflow_link_fanout_audit(spark, odd).collect():
        assert r["joined_rows"] >= r["header_rows"]
    counts = {r["source"]: r for r in scoping.vendor_line_counts(spark, odd).collect()}
    sup = {r["source"]: r for r in scoping.parked_superseded_counts(spark, odd).collect()}
    for source, r in counts.items():
        dropped = sup[source]["superseded_rows"] if source in sup else 0
        assert r["merged_rows"] == r["posted_in_scope"] + r["parked_in_scope"] - dropped


def test_losses_are_absent_from_classification(spark, odd):
    key = ["source", "company", "doc_no", "fiscal_year", "line_no", "parked"]
    lost = spending.partial_invoice_match_losses(spark, odd).select(*key)
    kept = spending.classify_spend(spark, odd).select(*key)
    assert lost.join(kept, key, "left_semi").count() == 0


def test_unmapped_lines_are_exactly_those_missing_from_the_mapping(spark, odd):
    key = ["source", "company", "doc_no", "fiscal_year", "line_no", "parked"]
    merged = scoping.merged_vendor_lines(spark, odd).count()
    mapped = spending.organisation_mapping(spark, odd).select(*key).distinct()
    unmapped = sum(r["line_rows"] for r in scoping.unmapped_companies(spark, odd).collect())
    unique_merged = scoping.merged_vendor_lines(spark, odd).select(*key).distinct().count()
    assert merged >= unmapped
    assert mapped.count() + scoping.merged_vendor_lines(spark, odd).join(
        scoping.unmapped_companies(spark, odd).select("source", "company"), ["source", "company"], "left_semi"
    ).select(*key).distinct().count() == unique_merged


def test_approximate_count_within_five_percent(spark, odd):
    exact = {r["source"]: r["workflows"] for r in workflows.distinct_workflow_count(spark, odd).collect()}
    approx = {r["source"]: r["workflows_estimate"] for r in workflows.approx_distinct_workflows(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for s, n in exact.items():
        assert abs(approx[s] - n) <= 0.05 * n


def test_results_do_not_depend_on_partitioning_or_ansi(spark, small):
    base = spark_bag(ledger.consolidated_ledger(spark, small))
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert spark_bag(ledger.consolidated_ledger(spark, small)) == base
        spark.conf.set("spark.sql.ansi.enabled", "true")
        assert spark_bag(ledger.consolidated_ledger(spark, small)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_ledger_plan_has_no_python_udf_cartesian_or_unpartitioned_window(spark, small):
    plan = _plan(ledger.consolidated_ledger(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_join_count_does_not_grow_with_sources(spark, small):
    def joins(profiles):
        return _plan(ledger.consolidated_ledger(spark, small, profiles=profiles)).count("Join ")

    more = list(config.DEFAULT_PROFILES) + [
        dataclasses.replace(config.DEFAULT_PROFILES[0], source=f"extra{i}", system_id=None) for i in range(5)
    ]
    assert joins(config.DEFAULT_PROFILES) == joins(more)


def test_scans_prune_columns_and_push_filters(spark, small):
    plan = _plan(scoping.scoped_posted_lines(spark, small))
    assert "PushedFilters: [" in plan and "EqualTo(account_type,K)" in plan
    plan = _plan(spending.open_items_by_vendor(spark, small))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("line_text" in line for line in schemas)


def test_ordered_listing_is_sorted(spark, small):
    rows = scoping.ordered_version_listing(spark, small).collect()
    keys = ["source", "company", "doc_no", "fiscal_year", "line_no"]

    def order(r):
        return tuple("" if r[k] is None else r[k] for k in keys), -r["changed_at"].timestamp()

    assert [order(r) for r in rows] == sorted(order(r) for r in rows)


def test_change_stamps_do_not_depend_on_the_session_time_zone(spark, odd):
    from oracle import assert_same_bag, duck

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert_same_bag(scoping.latest_line_versions(spark, odd), duck(odd), scoping.LATEST_LINE_VERSIONS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
