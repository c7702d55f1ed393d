"""How well the mix fills the share of a source with uneven documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from apledger.llm.mixing import SEED, mix_documents


def test_a_very_long_document_leaves_no_gap(spark):
    """The long document comes up in the second reading when half of the share is open, and does not fit."""
    step = F.pmod(F.xxhash64("id", F.lit(SEED + 1)), F.lit(1024))
    long_id = spark.range(10_000, 12_000).where(step.between(430, 470)).first().id
    sizes = spark.range(4000).select("id", F.lit(100).alias("size")).union(spark.range(long_id, long_id + 1).select("id", F.lit(100_000)))
    frame = sizes.select(F.col("id").alias("doc_id"), F.expr("repeat('word ', size)").alias("text"), F.lit("a").alias("source"), "size")
    taken = mix_documents(frame).agg(F.sum(F.expr("size * times_used"))).first()[0]
    assert 0.999 * 750_000 <= taken <= 750_000
