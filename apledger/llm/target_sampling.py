"""Drawing the documents that resemble a target corpus, by importance resampling.

Words, or runs of words, fall into hashed buckets. A bucket that is more usual in
the target than in the documents has a positive gain, and a document's weight is
the mean gain of its runs. A noise that depends on the document's id alone is added
(Gumbel noise, which makes the highest scores a weighted sample without
replacement), and the documents with the highest scores are drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.ranking import with_ranks
from apledger.llm.storage import read_corpus
from apledger.llm.words import passes

BUCKETS = 10_000
#: Documents with fewer words are never drawn. Of the others so many in a hundred are.
LEAST_WORDS, PERCENT = 20, 10
#: Gains and noise are whole numbers of thousandths.
SCALE = 1000

_LETTER = np.array([c | 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


def _runs(texts: pa.Array, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(words per row, row, bucket) of all runs of up to ``longest`` words, for consecutive rows of a text column."""
    for _, data, edges in passes(texts):
        inside = _IN_WORD[data]
        opens = inside & ~np.concatenate(([False], inside[:-1]))[: len(data)]
        first = edges[:-1][edges[:-1] < len(data)]
        opens[first] = inside[first]
        starts = np.flatnonzero(opens)
        letters = np.append(0, np.cumsum(inside))
        offsets = np.append(letters[starts], letters[-1]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LETTER[data[inside]]))
        row = np.searchsorted(edges, starts, side="right") - 1
        rows, buckets, runs = [row], [_buckets(words)], words
        for more in range(1, min(longest, len(words))):
            runs = pc.binary_join_element_wise(runs[:-1], words[more:], " ")
            whole = row[more:] == row[:-more]
            rows.append(row[more:][whole])
            buckets.append(_buckets(runs.filter(pa.array(whole))))
        yield np.bincount(row, minlength=len(edges) - 1), np.concatenate(rows), np.concatenate(buckets)


def _buckets(runs: pa.StringArray) -> np.ndarray:
    distinct = runs.dictionary_encode()
    sums = [zlib.crc32(run) % BUCKETS for run in distinct.dictionary.cast(pa.binary()).to_pylist()]
    return np.array(sums, dtype=np.int64)[distinct.indices.to_numpy()]


def _counted(longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, bucket in _runs(batch.column(0), longest):
                counts += np.bincount(bucket, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])

    return count


def _weighed(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_runs, sums = [], [], []
            for words, row, bucket in _runs(batch.column(1), longest):
                n_words.append(words)
                n_runs.append(np.bincount(row, minlength=len(words)))
                total = np.zeros(len(words), dtype=np.int64)
                np.add.at(total, row, gains[bucket])
                sums.append(total)
            words, runs, total = (np.concatenate([*c, np.empty(0, np.int64)]) for c in (n_words, n_runs, sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(runs), pa.array(total // np.maximum(runs, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    return weigh


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many runs of words fall into each bucket, over all rows of a single text column."""
    table = texts.mapInArrow(_counted(longest), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much each bucket is more usual in the target, as a logarithm in thousandths, rounded down."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def _noise(seed: str) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def draw_alike(documents: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = 1, seed: str = "2024") -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank.

    Both tables need a column ``text``; of others only ``doc_id`` is read. Of the
    documents with at least LEAST_WORDS words, ``percent`` in a hundred are drawn.
    They are ranked by falling score, ties by rising id, ids that are null last; ``rank`` is null for all others.
    Null, empty and wordless texts have weight 0 and are never drawn. Repeated
    rows count and are ranked one by one. An empty target gives weights all the
    same, an empty table of documents an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    goal = target.select(F.col("text").cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest), bucket_counts(goal, longest))
    weighed = texts.mapInArrow(_weighed(gains, longest), _WEIGHTS)
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed)).select(
        "*", (F.col("n_words") < LEAST_WORDS).cast("int").alias("short"), (-F.col("score")).alias("falling"),
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("tie"), F.monotonically_increasing_id().alias("row"))
    ranked = with_ranks(scored, ["short", "falling", "tie", "row"])
    drawn = ranked.where("short = 0").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and ranks of the whole documents table, with the benchmark's texts as the target."""
    return draw_alike(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
