"""Remove passages that repeat across and within documents.

Texts are cut into units: lines, and within them sentences. A unit is
normalised by ignoring letter case and spacing and hashed. Of the units with the
same hash the earliest ranked one stays (the smallest document id, then the first
place); all others are reported with their offsets in the original text.

Short units, such as the entries of a list, repeat by chance in clean texts. They
are hashed in runs with their neighbours and removed only where such a run repeats.

The corpus is read twice. The first reading finds the repeated hashes, so that
only units with a repeated hash go through the join of the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.storage import cut, read_corpus
from apledger.llm.words import hashed_units

#: Words that a repeated unit, or a run of shorter ones, must have.
MIN_WORDS = 8

_UNITS = "doc_id long, start long, stop long, n_words long, digest long"


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, row, start, stop, n_words, digest in hashed_units(batch.column(1), MIN_WORDS):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first + row)), *(pa.array(x) for x in (start, stop, n_words, digest.view(np.int64)))],
                names=["doc_id", "start", "stop", "n_words", "digest"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per unit, or run of short ones, to remove: doc_id, start, stop, n_words, first_doc_id and first_start.

    ``start`` and ``stop`` count characters of the original text, the end
    exclusive; ``first_doc_id`` and ``first_start`` tell where an earlier one stands. Runs can overlap.
    Null and empty texts have no units. Rows without an id rank last. Exact
    repeated rows of a document report nothing, since their places are equal.
    An empty table gives an empty result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    units = texts.mapInArrow(_units, _UNITS)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("first_doc_id"), F.col("start").alias("first_start"))
    repeated = cut(units.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    others = ~(F.col("doc_id").eqNullSafe(F.col("first.first_doc_id")) & (F.col("start") == F.col("first.first_start")))
    return units.join(repeated, "digest").where(others).select("doc_id", "start", "stop", "n_words", "first.first_doc_id", "first.first_start")


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` without the given passages (as repeated_passages reports them); all rows and columns stay.

    Texts without an id stay whole, since passages cannot tell which of them is meant.
    """
    spans = passages.where("doc_id is not null").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_spans"))
    left = F.expr("""
        aggregate(_spans, struct(1L AS at, '' AS done),
            (a, s) -> struct(greatest(a.at, s.stop + 1) AS at, concat(a.done, substring(text, int(a.at), int(s.start + 1 - a.at))) AS done),
            a -> concat(a.done, substring(text, int(a.at), char_length(text))))""")
    joined = documents.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(left))
    return joined.select(*documents.columns)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the whole documents table that repeat earlier ones."""
    return repeated_passages(read_corpus(spark, data_dir, "documents"))
