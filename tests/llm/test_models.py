"""Toxicity and language-model scores, and the whole pipeline.

The insults are stand-ins made up for the tests.
"""

from __future__ import annotations

import math
import os

import corpus_pipeline
import pytest
from llm.corpora import ODD, documents, prose
from apledger.llm.toxicity import score_toxicity


def test_toxicity_of_held_out_documents(spark):
    insults = ("grobble", "snarkle", "flumpet")
    rows = []
    for i in range(600):
        words = prose(i, 40 + i % 200).split()
        if i % 6 == 0:
            words[i % 37] = words[(i * 7) % 40] = insults[i // 6 % 3]
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 6 == 0), 1) for i in range(600) if i % 5] + [(None, 1, 1), (3, None, 1)], "doc_id long, toxic int, quality int")
    got = score_toxicity(documents(spark, rows + ODD), labels).collect()
    assert len(got) == len(rows + ODD) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 6 == 0) for r in got if r.doc_id is not None and r.doc_id < 600)
    assert all(r.predicted == 0 for r in got if r.doc_id is None or r.doc_id > 600)
    one_kind = score_toxicity(documents(spark, ODD), labels.where("toxic = 0"))
    assert {(r.score, r.predicted) for r in one_kind.collect()} == {(0.0, 0)}
    assert score_toxicity(documents(spark, []), labels).count() == 0


@pytest.mark.parametrize("rows", [[], ODD])
def test_stages_take_odd_and_empty_tables(spark, tmp_path, rows):
    labels = spark.createDataFrame([(904, 1, 0), (906, 0, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(9, 20)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, frame, str(tmp_path)).columns == frame.columns
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*frame.columns, "times_used"] and mixed.count() <= len(rows)


def test_the_pipeline_keeps_most_good_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    good = labels.where("quality = 1").select("doc_id")
    assert kept.join(good, "doc_id").count() >= 0.97 * docs.join(good, "doc_id").count()
    assert kept.join(labels.where("quality = 0"), "doc_id").count() <= 0.1 * labels.where("quality = 0").count()
