"""Toxicity by a factorization machine over hashed terms.

A factorization machine scores pairs of terms as well as single ones, so it can
tell an insult next to a group's name from either alone. Terms are the words of
a text and their beginnings, hashed. Only terms that the labelled documents tie
to toxicity enter the model: in a long text the other thousands would drown the
few that matter. Terms are selected by the labelled documents alone, and the
model is Spark's own, fitted to sparse vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.storage import cut, read_corpus
from apledger.llm.words import hashed_words_and_parts

#: Bytes of a word's beginning that count as a term of their own.
BEGINNING = 5
#: Toxic training documents that a term needs, also as a share of all of them, which bounds the terms to compare.
MIN_DOCUMENTS, MIN_SHARE = 5, 0.001
#: How sure a term's tie to toxicity must be (likelihood-ratio statistic).
SURE = 30.0
#: The model knows this many terms at most, the surest first.
MAX_TERMS = 4096
#: The model learns from about this many labelled documents at most, picked by a hash of the id; they are few enough to broadcast.
TRAINING_ROWS = 200_000
TOXIC = 0.7


def _distinct_terms(texts: pa.Array, known: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(row, term, number of rows) of the distinct terms of consecutive texts, by row; with ``known`` (sorted), of those only."""
    for _, words, beginnings, offsets in hashed_words_and_parts(texts, first_bytes=BEGINNING):
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        row, terms = np.concatenate((row, row)), np.concatenate((words, ~beginnings)).view(np.int64)
        if known is not None:
            hit = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms
            row, terms = row[hit], terms[hit]
        order = np.lexsort((terms, row))
        row, terms = row[order], terms[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (terms[1:] != terms[:-1])
        yield row[new], terms[new], len(offsets) - 1


def _finder(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns texts into lists of their known terms."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, sizes = [np.empty(0, np.int64)], [0]
            for row, terms, rows in _distinct_terms(batch.column(1), known):
                lists.append(terms)
                sizes.extend(np.bincount(row, minlength=rows))
            terms = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(lists)))
            yield pa.RecordBatch.from_arrays([batch.column(0), terms], names=["id", "terms"])

    return find


def _counter(known: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the texts that have each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, terms, _ in _distinct_terms(batch.column(0), known):
                values, n = np.unique(terms, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], names=["term", "n"])

    return count


def _select_terms(texts: DataFrame, labelled: DataFrame) -> list[int]:
    """The terms that the labelled documents (``id``, ``toxic``) tie most surely to toxicity."""
    n_bad, n_good = (labelled.where(F.col("toxic") == k).count() for k in (1, 0))
    least = max(MIN_DOCUMENTS, n_bad * MIN_SHARE)
    examples = texts.join(F.broadcast(labelled), "id")

    def counted(toxic: int, known: np.ndarray | None, name: str) -> DataFrame:
        some = examples.where(F.col("toxic") == toxic).select("text").mapInArrow(_counter(known), "term long, n long")
        return some.groupBy("term").agg(F.sum("n").alias(name))

    seen = cut(counted(1, None, "bad").where(F.col("bad") >= least))
    known = np.sort(seen.select("term").toArrow().column(0).to_numpy())
    if not len(known):
        return []
    good = counted(0, known, "good")
    bad, clean_with = F.col("bad").cast("double"), F.coalesce("good", F.lit(0)).cast("double")
    share = (bad + clean_with) / (n_bad + n_good)

    def surplus(seen: F.Column, n: int) -> F.Column:
        """Log-likelihood that ``seen`` of ``n`` documents have the term at their own rate, over the common rate."""
        rest = F.greatest(n - seen, F.lit(0.0))
        return F.when(seen > 0, seen * F.log(seen / (n * share))).otherwise(0.0) + F.when(
            (rest > 0) & (share < 1), rest * F.log(rest / (n * (1 - share)))).otherwise(0.0)

    evidence = F.when(bad / n_bad > share, 2 * (surplus(bad, n_bad) + surplus(clean_with, n_good))).otherwise(0.0)
    surest = seen.join(good, "term", "left").withColumn("sure", evidence).where(F.col("sure") >= SURE)
    return [r["term"] for r in surest.orderBy(F.desc("sure"), "term").limit(MAX_TERMS).collect()]


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from a score of 0.7).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn
    from; rows with a null in either are ignored. A document without known terms,
    such as a null or empty text, gets the model's lowest evidence. If the labels
    hold one kind only, or no term is tied to toxicity, every score is the share
    of toxic labels. Repeated rows are scored alike; an empty table gives an
    empty result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    labelled = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int"))
    n, share = labelled.agg(F.count("*"), F.avg("toxic")).first()
    labelled = cut(labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1.0, TRAINING_ROWS / max(n, 1)) * 1_000_000)))
    terms = _select_terms(texts, labelled) if share not in (None, 0.0, 1.0) else []
    if not terms:
        scored = texts.select(F.col("id").alias("doc_id"), F.lit(share or 0.0).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
    found = cut(texts.mapInArrow(_finder(np.sort(np.array(terms, dtype=np.int64))), "id long, terms array<long>"))
    sparse = _vectors(terms).transform(found.withColumn("names", F.col("terms").cast("array<string>")))
    examples = cut(sparse.join(F.broadcast(labelled), "id").select("features", F.col("toxic").cast("double").alias("label")))
    model = FMClassifier(factorSize=4, stepSize=0.1, maxIter=100, regParam=1e-4, initStd=0.01, seed=5).fit(examples)
    return model.transform(sparse).select(
        F.col("id").alias("doc_id"), vector_to_array("probability")[1].alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def _vectors(terms: list[int]) -> CountVectorizerModel:
    """Turns lists of terms into sparse vectors with one place per term."""
    return CountVectorizerModel.from_vocabulary([str(t) for t in terms], inputCol="names", outputCol="features")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole documents table, learnt from two thirds of the labels; the rest is marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(read_corpus(spark, data_dir, "documents"), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
