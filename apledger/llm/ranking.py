"""Exact ranks for rows of any number, by parallel sorting with regular sampling.

Every partition sorts its own rows and gives samples at regular distances. The
sorted samples yield splitters, which cut the whole order into segments of
nearly equal size. Rows go to their segment, where they are merged in order, and
the counts of the segments before it turn a row's place into its rank.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apledger.llm.storage import cut

#: Samples for each segment; a segment then exceeds its even share by about a part in so many.
SAMPLES = 16


def _keys(batch: pa.RecordBatch, by: list[str]) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in by), strict=True)


def _sampled(by: list[str], distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The keys at regular distances of a sorted partition."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = distance // 2
        for batch in batches:
            yield batch.select(by).take(pa.array(range(skip, len(batch), distance), pa.int64()))
            skip = skip - len(batch) if skip >= len(batch) else (skip - len(batch)) % distance

    return sample


def _placed(by: list[str], splitters: list[tuple]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the number of each row's segment."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("segment", pa.array([bisect_right(splitters, key) for key in _keys(batch, by)], pa.int32()))

    return place


def with_ranks(rows: DataFrame, by: list[str], segments: int | None = None) -> DataFrame:
    """``rows`` with ``rank`` (1, 2, 3, ...) in ascending order of the columns ``by``.

    These must be whole numbers without nulls. Rows that are equal in all of them
    are ranked in an arbitrary order and share a segment, so add a column that tells
    them apart if there may be many. There are as many segments as shuffle
    partitions unless ``segments`` is given.
    """
    segments = segments or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut(rows)
    distance = max(1, rows.count() // (segments * SAMPLES))
    keys = rows.select(*by).sortWithinPartitions(*by)
    samples = sorted(tuple(r) for r in keys.mapInArrow(_sampled(by, distance), keys.schema).collect())
    splitters = [samples[k * len(samples) // segments] for k in range(1, segments)] if samples else []

    placed = cut(rows.mapInArrow(_placed(by, splitters), rows.withColumn("segment", F.lit(0)).schema))
    counts = dict(placed.groupBy("segment").count().collect())
    before = accumulate((counts.get(k, 0) for k in range(segments)), initial=0)
    offsets = rows.sparkSession.createDataFrame(list(islice(enumerate(before), segments)), "segment int, before long")
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*by))
    return placed.join(F.broadcast(offsets), "segment").withColumn("rank", F.col("before") + place).drop("segment", "before")
