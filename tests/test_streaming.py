"""The newest-line-version stream: any arrival order, late versions, restarts (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from apledger.operators.merge import latest_line_versions
from apledger.schemas import POSTED_LINES
from apledger.streaming.line_versions import merge_line_versions, read_newest_lines, start_line_versions
from builders import posted, table
from oracle import spark_bag


def _versions(spark):
    t = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = [
        posted(source="elm", line_no="001", changed_at=t[0], doc_amount=None),
        posted(source="elm", line_no="001", changed_at=t[2], clearing_doc_no="2000000001"),
        posted(source="elm", line_no="001", changed_at=t[1]),
        posted(source="elm", line_no="002", changed_at=t[0]),
        posted(source="elm", line_no="002", changed_at=t[0]),
        posted(source="elm", line_no="001", client="200", changed_at=t[0]),
        posted(source="alder", line_no="001", changed_at=t[1]),
    ]
    return table(spark, "posted_lines", rows)


def _write_batches(df, folder, order):
    """One file per row, written in the given arrival order."""
    rows = df.collect()
    for n, i in enumerate(order):
        part = df.sparkSession.createDataFrame([rows[i]], POSTED_LINES)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"arrival_{n:03d}"))


def _run(spark, inbox, state):
    q = start_line_versions(spark, f"{inbox}/*", f"{state}/table", f"{state}/checkpoint",
                            max_files_per_trigger=1)
    q.awaitTermination()
    return read_newest_lines(spark, f"{state}/table")


def test_stream_equals_batch_result_for_any_order_and_restart(spark, tmp_path):
    source = _versions(spark)
    want = spark_bag(latest_line_versions(source))
    for k, order in enumerate([[1, 0, 2, 3, 4, 5, 6], [6, 5, 4, 3, 2, 1, 0]]):
        inbox = str(tmp_path / f"inbox{k}")
        os.makedirs(inbox)
        state = str(tmp_path / f"state{k}")
        _write_batches(source, inbox, order[:4])
        first = _run(spark, inbox, state)
        assert first.where(F.col("line_no") == "001").where(F.col("client") == "100").count() == 1
        rows = source.collect()
        for n, i in enumerate(order[4:]):
            spark.createDataFrame([rows[i]], POSTED_LINES).coalesce(1).write.parquet(
                os.path.join(inbox, f"late_{n:03d}"))
        again = _run(spark, inbox, state)
        assert spark_bag(again) == want
        assert spark_bag(_run(spark, inbox, state)) == want


def test_each_batch_leaves_one_row_per_key_and_writes_only_its_buckets(spark, tmp_path):
    path = str(tmp_path / "table")
    stamps = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    first = table(spark, "posted_lines", [posted(line_no=f"{i:03d}", changed_at=stamps[1]) for i in range(200)])
    assert len(merge_line_versions(first, path, buckets=16)) == 16
    late = posted(line_no="007", changed_at=stamps[0], line_text="older")
    newer = posted(line_no="008", changed_at=stamps[2], line_text="newer")
    for batch in ([late], [newer], [newer, late]):
        assert 1 <= len(merge_line_versions(table(spark, "posted_lines", batch), path)) <= len(batch)
        rows = read_newest_lines(spark, path)
        assert rows.count() == rows.select("line_no").distinct().count() == 200
    assert [(r.line_no, r.line_text) for r in rows.where("line_text is not null").collect()] == [("008", "newer")]
    assert merge_line_versions(first.limit(0), path) == []
    assert read_newest_lines(spark, str(tmp_path / "nothing")).count() == 0
