"""Find documents that contain benchmark items, copied or edited.

Short word sequences of the items serve as seeds. Their frequency in the whole
corpus is counted first, since rare ones say most about a copy. Where a document
has one rare seed of an item, or two others, the surrounding passage is aligned with the item word by word (Smith-Waterman), which tolerates
replaced, added and missing words.

The documents are read where they lie and never shuffled. The benchmark is
sent to them in blocks of bounded size, with one reading of the corpus for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.storage import cut, read_corpus, with_frugal_tasks
from apledger.llm.words import hashed_shingles, hashed_words

SEED_WORDS = 3
#: In each run of PART_PLACES places of an item so many of the seeds that occur count as rare,
#: and so do all others that occur in less than a millionth part of all places.
PART_PLACES, RAREST_SEEDS = 32, 16
RARE_SHARE = 1e-6
#: Items with fewer words occur in ordinary texts and are not searched for.
MIN_WORDS = 8
#: Items sent to the documents at a time; they take a few kilobytes each.
BLOCK_ITEMS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
#: The alignment score that tells a copy, as a share of the score of an exact one.
COPY_SHARE = 0.45
#: Windows aligned at once, which bounds the memory of a document with very many seeds.
BATCH_WINDOWS = 2048

_MATCHES = "doc_id long, item_id long, score double"


class Items:
    """A block of benchmark items, with an index from seed hashes to places in the items."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        parts = [(words, np.diff(offsets)) for _, words, offsets in hashed_words(pa.array(texts, pa.string()))]
        lengths = np.concatenate([n for _, n in parts])
        self.words = np.concatenate([w for w, _ in parts])
        self.ids, self.offsets = np.array(ids), np.concatenate(([0], np.cumsum(lengths)))
        seeds, edges = hashed_shingles(self.words, self.offsets, SEED_WORDS)
        item = np.repeat(np.arange(len(ids)), np.diff(edges))
        place = np.arange(len(seeds)) - edges[item]
        order = np.lexsort((place, item, seeds))
        order = order[lengths[item[order]] >= MIN_WORDS]
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.rare = np.ones(len(order), dtype=bool)

    def mark_rare(self, counts: np.ndarray, total: int) -> None:
        """Tell rare seeds from frequent ones, found ``counts`` times among ``total`` places, and drop those never found."""
        seen = counts > 0
        self.seeds, self.item, self.place, counts = self.seeds[seen], self.item[seen], self.place[seen], counts[seen]
        part = self.item * (len(self.words) + 1) + self.place // PART_PLACES
        order = np.lexsort((counts, part))
        first = np.searchsorted(part[order], part[order], side="left")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order)) - first
        self.rare = (rank < RAREST_SEEDS) | (counts < RARE_SHARE * total)

    def found(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each seed of a text that an item has: its position in the text, and its entry in the index."""
        low = np.searchsorted(self.seeds, seeds, side="left")
        hit = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == seeds) if len(self.seeds) else low[:0]
        count = np.searchsorted(self.seeds, seeds[hit], side="right") - low[hit]
        entry = np.repeat(low[hit] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum()) if len(hit) else hit
        return np.repeat(hit, count), entry


def align(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The best local alignment score of each item with its text; rows of word hashes, padded with 0 and 1.

    Gaps cost the same per word, so that the gaps within a row follow from a running maximum.
    """
    slope = -GAP * np.arange(texts.shape[1] + 1)
    above = np.zeros((len(items), texts.shape[1] + 1), dtype=np.int64)
    best = np.zeros(len(items), dtype=np.int64)
    for column in items.T:
        here = np.zeros_like(above)
        here[:, 1:] = above[:, :-1] + np.where(texts == column[:, None], MATCH, MISMATCH)
        np.maximum(here, above + GAP, out=here)
        np.maximum(here, 0, out=here)
        above = np.maximum.accumulate(here + slope, axis=1) - slope
        np.maximum(best, above.max(axis=1), out=best)
    return best


def _windows(items: Items, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct (row, item, window start) where seeds point at a copy; a window spans twice the item and its margins."""
    seeds, edges = hashed_shingles(words, offsets, SEED_WORDS)
    position, entry = items.found(seeds)
    row = np.searchsorted(edges, position, side="right") - 1
    item = items.item[entry]
    length = items.offsets[item + 1] - items.offsets[item]
    start = (position - edges[row] - items.place[entry]) // length * length
    order = np.lexsort((start, item, row))
    hits = np.stack((row, item, start), axis=1)[order]
    first = np.flatnonzero(np.append(True, (hits[1:] != hits[:-1]).any(axis=1))) if len(hits) else order
    weight = np.add.reduceat(np.where(items.rare[entry[order]], 2, 1), first) if len(hits) else order
    return hits[first[weight >= 2]]


def _scores(items: Items, words: np.ndarray, offsets: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The share of an exact copy's score that each window reaches."""
    row, item, start = windows.T
    length = items.offsets[item + 1] - items.offsets[item]
    scores = np.zeros(len(windows))
    by_length = np.argsort(length, kind="stable")
    for k in range(0, len(windows), BATCH_WINDOWS):
        part = by_length[k : k + BATCH_WINDOWS]
        n, margin = length[part], length[part] // 4
        reach = np.arange(n.max())
        own = items.words[np.minimum(items.offsets[item[part]][:, None] + reach, len(items.words) - 1)]
        own = np.where(reach < n[:, None], own, np.uint64(0))
        wide = np.arange((2 * n + 2 * margin).max())
        place = start[part][:, None] - margin[:, None] + wide
        inside = (place >= 0) & (place < np.diff(offsets)[row[part]][:, None]) & (wide < (2 * n + 2 * margin)[:, None])
        text = words[np.where(inside, offsets[row[part]][:, None] + place, 0)]
        scores[part] = align(own, np.where(inside, text, np.uint64(1))) / (MATCH * n)
    return scores


def _counter(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the block's seeds in a partition; the entry -1 counts all places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(items.seeds), dtype=np.int64), 0
        for batch in batches:
            for _, words, offsets in hashed_words(batch.column(1)):
                seeds, _ = hashed_shingles(words, offsets, SEED_WORDS)
                counts += np.bincount(items.found(seeds)[1], minlength=len(counts))
                total += len(seeds)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], total))], names=["entry", "n"])

    return count


def _searcher(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the copies of the block's items in a partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, words, offsets in hashed_words(batch.column(1)):
                windows = _windows(items, words, offsets)
                scores = _scores(items, words, offsets, windows)
                keep = scores >= COPY_SHARE
                rows = pa.array(first + windows[keep, 0])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rows), pa.array(items.ids[windows[keep, 1]], pa.int64()), pa.array(scores[keep])], names=["doc_id", "item_id", "score"])

    return search


@with_frugal_tasks
def benchmark_copies(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains: doc_id, item_id and score.

    ``score`` is 1 for an exact copy and lower for edited ones. ``documents``
    needs a whole number ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Letter case and spacing do not matter. Null and empty
    texts contain nothing, and items that are null or shorter than eight words
    are not searched for. Repeated rows give one match. If either table is empty, so is the result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator()
    found = texts.sparkSession.createDataFrame([], _MATCHES)
    while block := list(islice(rows, BLOCK_ITEMS)):
        items = Items([r[0] for r in block], [r[1] for r in block])
        counted = {r["entry"]: r["n"] for r in texts.mapInArrow(_counter(items), "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n")).collect()}
        total = counted.pop(-1, 0)
        counts = np.zeros(len(items.seeds), dtype=np.int64)
        counts[list(counted)] = list(counted.values())
        items.mark_rare(counts, total)
        found = found.union(cut(texts.mapInArrow(_searcher(items), _MATCHES)))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def without_copies(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; rows without an id are judged too."""
    key = F.xxhash64("doc_id", "text")
    copies = cut(benchmark_copies(documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_key")).distinct())
    small = copies.count() <= BLOCK_ITEMS * 25
    return documents.withColumn("_key", key).join(F.broadcast(copies) if small else copies, "_key", "left_anti").drop("_key")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return benchmark_copies(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
