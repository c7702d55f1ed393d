"""Publishing, incremental upsert, catalog resolution and extract conforming."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from apledger import config
from apledger.operators.relational import union_strict
from apledger.plans import extracts, ledger, streams
from apledger.plans.common import tables
from apledger.sources.files import read_lookup_csv, read_typed_csv, scan_sources
from apledger.sources.publish import checkpointed, finished_versions, publish_version, read_published
from apledger.schemas import SCOPE_RULES
from oracle import spark_bag


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_versions_switch_only_when_finished(spark, tmp_path):
    base = str(tmp_path / "t")
    publish_version(spark.range(3), base, "0001")
    publish_version(spark.range(5), base, "0002")
    os.makedirs(os.path.join(base, "version=0003", "run=abc"))
    assert finished_versions(spark, base) == ["0001", "0002"]
    assert read_published(spark, base).count() == 5
    first = publish_version(spark.range(5), base, "0002")
    rerun = publish_version(spark.range(7), base, "0002")
    assert first != rerun and os.path.exists(first.removeprefix("file:"))
    assert read_published(spark, base).count() == 7
    assert read_published(spark, base, version="0001").count() == 3


def test_publish_and_incremental_upsert(spark, odd, tmp_path):
    target = str(tmp_path / "ledger")
    full = ledger.publish_ledger(spark, odd, target=target, version="0001")
    want = spark_bag(ledger.consolidated_ledger(spark, odd))
    assert spark_bag(full) == want
    for version in ("0002", "0003"):
        assert spark_bag(ledger.ledger_incremental_upsert(spark, odd, target=target, version=version)) == want


def test_folder_catalog_resolves_every_ledger_entity(spark, odd):
    resolved = extracts.resolve_locations(spark, odd)
    assert resolved.where(F.col("status") != "ok").count() == 0
    assert resolved.count() == 9 * len(extracts.LEDGER_ENTITIES)


def test_union_strict_rejects_differing_columns(spark):
    with pytest.raises(ValueError):
        union_strict(spark.range(1), spark.range(1).withColumn("x", F.lit(1)))


def test_csv_readers_and_source_scan(spark, tmp_path):
    lookup = tmp_path / "factors.csv"
    lookup.write_text("ERP Doc,Currency Type,Multiplier Value\nalder,JPY,100\n")
    df = read_lookup_csv(spark, str(lookup))
    assert df.columns == ["ERP Doc", "Currency Type", "Multiplier Value"] and df.first()[2] == "100"
    # Made-up rule rows, one with a quoted multi-line comment.
    rules = tmp_path / "rules.csv"
    rules.write_text('a,b,c,d,e,f,g\nalder,C001,,KRED,RE,Inclusion,"two\nlines"\n')
    typed = read_typed_csv(spark, str(rules), SCOPE_RULES)
    row = typed.first()
    assert typed.count() == 1 and row["scope_name"] == "alder" and row["comments"] == "two\nlines"
    path = str(tmp_path / "ext")
    spark.range(2).write.parquet(path)
    scanned = scan_sources(spark, {"alder": path, "birch": path})
    assert sorted(r["source"] for r in scanned.collect()) == ["alder", "alder", "birch", "birch"]


def test_an_earlier_run_date_returns_its_own_rows(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    late = ledger.recent_vendor_items(spark, odd, target=str(tmp_path / "t")).count()
    early = ledger.recent_vendor_items(spark, odd, target=str(tmp_path / "t"), as_of="2024-12-31")
    assert early.count() == ledger.recent_vendor_items_frame(tables(spark, odd), "2024-12-31").count() > late


def test_tables_and_streams_are_read_by_uri(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables(spark, odd).posted_lines.repartition(2).write.parquet(f"{tmp_path}/in/posted_lines.parquet")
    counts = [streams.line_versions_stream(spark, f"{scheme}{tmp_path}/in", state_dir=f"{tmp_path}/state{i}").count() for i, scheme in enumerate(("", "file:"))]
    assert counts[0] == counts[1] > 0


def test_intermediate_rows_take_little_disk(spark):
    """Wide rows that repeat their values are kept in a fraction of their own size, and come back whole."""
    texts = [F.concat(F.lit(f"value {k} of "), (F.col("id") % 7).cast("string")).alias(f"c{k}") for k in range(60)]
    wide = spark.range(20_000).select("id", *texts)
    kept = checkpointed(wide)
    folders = {os.path.dirname(f.removeprefix("file:")) for f in kept.inputFiles()}
    size = sum(os.path.getsize(os.path.join(d, f)) for d in folders for f in os.listdir(d))
    assert folders and size < 2_000_000 < 20_000 * 60 * 12
    assert kept.dtypes == wide.dtypes and kept.exceptAll(wide).isEmpty() and kept.count() == 20_000
