"""Mix sources to target weights by routing words to source quotas.

Documents may belong to several sources. They are summed per membership
pattern (the set of sources that a document belongs to). A minimum-cost flow
then routes the words of each pattern to the quotas of its sources. Reading a
document once is cheap and each repetition dearer, so no document is repeated
before others are used. Last, each pattern's share is filled with whole
documents in a seeded order.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apledger.llm.storage import cut, join_table, read_corpus
from apledger.llm.words import words

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a multiple of the words of all sources.
BUDGET = 1.5
#: How often a document is used at most.
REPEATS = 2
SEED = 41
#: The seeded order has 2**ORDER_BITS places. Words are summed in steps that
#: widen with the distance from the place reached, 2**(STEP_BITS - 1) for each doubling.
ORDER_BITS, STEP_BITS = 60, 9


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> dict[str | None, float]:
    """Words wanted of each source: by weight, up to REPEATS times its size, the excess going to the others.

    Sources take the weights in the order of their names, null last.
    """
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = budget * sum(sizes.values()), set(names), dict.fromkeys(names, 0.0)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= REPEATS * sizes[s]}
        for s in full or open_:
            targets[s] = float(REPEATS * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        open_ -= full
        left -= sum(targets[s] for s in full)
    return targets


def route(patterns: dict[tuple, int], quotas: dict) -> dict[tuple, list[int]]:
    """Words to take of each pattern in its first, second, ... reading, so that quotas are met at least cost.

    A reading costs its number, so this is a flow with convex costs. It is found
    reading by reading: all that the cheaper readings can carry to the quotas is
    routed before a dearer one is opened, and paths may take back earlier choices.
    """
    need = {s: round(q) for s, q in quotas.items()}
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    users: dict = {s: [p for p in patterns if s in p] for s in need}
    taken: dict[tuple, list[int]] = {p: [] for p in patterns}
    for _ in range(REPEATS):
        for start, size in patterns.items():
            spare = size
            while spare and (path := _open_path(start, need, flow, users)):
                amount = min([spare, need[path[-1]], *(flow[path[i + 1]][path[i]] for i in range(1, len(path) - 1, 2))])
                for i in range(0, len(path) - 1, 2):
                    flow[path[i]][path[i + 1]] += amount
                for i in range(1, len(path) - 1, 2):
                    flow[path[i + 1]][path[i]] -= amount
                need[path[-1]] -= amount
                spare -= amount
            taken[start].append(size - spare)
    return taken


def _open_path(start: tuple, need: dict, flow: dict, users: dict) -> list | None:
    """The shortest alternating path pattern, source, pattern, ... from ``start`` to a source with an open quota."""
    queue, seen = deque([[start]]), {start}
    while queue:
        path = queue.popleft()
        for source in path[-1]:
            if source in seen:
                continue
            seen.add(source)
            if need[source] > 0:
                return [*path, source]
            for other in users[source]:
                if other not in seen and flow[other][source] > 0:
                    seen.add(other)
                    queue.append([*path, source, other])
    return None


def _pattern(sources: Column) -> Column:
    """The set of a document's sources as text; a null source is one of its own."""
    return F.to_json(F.sort_array(F.array_distinct(sources)))


def _size(text: Column) -> Column:
    return F.size(words(text.cast("string"))).cast("long")


def _place(reading: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(SEED + reading)), F.lit(1 << ORDER_BITS))


def _fill(rows: DataFrame, shares: dict[str, int], reading: int) -> list[tuple]:
    """(pattern, spans of the seeded order) so that each pattern gets its share of words.

    Of a span (after, upto, most) the documents with at most ``most`` words are
    taken. Each pass takes the steps that fit as a whole and goes on at the first
    that does not, in finer steps. A document that does not fit is left out by its
    size; the search ends when no later document fits.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("place", _place(reading))
    spans: dict[str, list[tuple]] = {p: [] for p in shares}
    state = {p: (-1, share) for p, share in shares.items() if share > 0}
    while state:
        limits = spark.createDataFrame([(p, *s) for p, s in state.items()], "pattern string, after long, spare long")
        fitting = join_table(placed, limits, "pattern", "inner").where("place > after and size > 0 and size <= spare")
        steps = fitting.withColumn("far", F.expr("place - after")).withColumn("shift", F.expr(f"greatest(0, length(bin(far)) - {STEP_BITS})"))
        start = F.expr("shiftleft(shiftright(far, shift), shift)").alias("start")
        sums = steps.groupBy("pattern", "spare", start).agg(F.sum("size").alias("size"))
        running = sums.withColumn("running", F.sum("size").over(Window.partitionBy("pattern").orderBy("start")))
        fits = F.col("running") <= F.col("spare")
        ends = running.groupBy("pattern").agg(F.max(F.when(fits, F.col("running"))).alias("words"), F.min(F.when(~fits, F.col("start"))).alias("next"))
        before, state = state, {}
        for r in ends.collect():
            after, spare = before[r["pattern"]]
            upto = (1 << ORDER_BITS) if r["next"] is None else after + r["next"] - 1
            if r["words"]:
                spans[r["pattern"]].append((after, upto, spare))
            if r["next"] is not None and spare > (r["words"] or 0):
                # Rows that share one place are used alike; if they don't fit together, they are passed over.
                state[r["pattern"]] = (max(upto, after + (r["next"] == 1)), spare - (r["words"] or 0))
    return [*spans.items()]


@dataclass(frozen=True)
class Mix:
    """A mix of a corpus: what each source offers and gets, and how often each document is used."""

    sources: DataFrame
    readings: list[list[tuple]]

    def times(self, documents: DataFrame, sources: Column, size: Column) -> DataFrame:
        """``documents`` with ``times_used`` added, 0 for those left out; ``size`` counts the words of each."""
        out = documents.withColumn("times_used", F.lit(0))
        out = out.withColumns({"_pattern": _pattern(sources), "_size": size})
        for reading, limits in enumerate(self.readings):
            table = documents.sparkSession.createDataFrame(limits, "_pattern string, _spans array<struct<after:long,upto:long,most:long>>")
            out = join_table(out.withColumn("_place", _place(reading)), table, "_pattern")
            used = F.exists("_spans", lambda s: (F.col("_place") > s.after) & (F.col("_place") <= s.upto) & (F.col("_size") <= s.most))
            out = out.withColumn("times_used", F.col("times_used") + F.coalesce(used, F.lit(False)).cast("int")).drop("_spans", "_place")
        return out.drop("_pattern", "_size")


def plan_mix(sized: DataFrame) -> Mix:
    """Plan the mix of documents given as ``doc_id``, ``sources`` (a list) and ``size`` (words), computed beforehand.

    Sources and their patterns are few beside the documents; their sums are
    routed on the driver. An empty table gives an empty plan.
    """
    spark = sized.sparkSession
    rows = sized.select(F.col("doc_id").cast("long").alias("doc_id"), "size", _pattern(F.col("sources")).alias("pattern"))
    offered = rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    patterns = {tuple(json.loads(r["pattern"])): r["size"] for r in offered if r["pattern"]}
    keys = {tuple(json.loads(r["pattern"])): r["pattern"] for r in offered if r["pattern"]}
    sizes: dict[str | None, int] = {}
    for members, size in patterns.items():
        for source in members:
            sizes[source] = sizes.get(source, 0) + size
    targets = source_targets(sizes) if sizes else {}
    routed = route(patterns, targets)
    readings = [_fill(rows, {keys[p]: took[k] for p, took in routed.items()}, k) for k in range(REPEATS)] if patterns else []
    table = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    return Mix(table, readings)


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix uses, with ``times_used``; ``source`` names the one source of each.

    Texts without words, null ones included, have size 0 and fill no quota. Rows
    with a null source form a source of their own. Equal rows are used alike.
    """
    sized = cut(documents.select("doc_id", F.array(F.col("source").cast("string")).alias("sources"), _size(F.col("text")).alias("size")))
    mix = plan_mix(sized)
    return mix.times(documents, F.array(F.col("source").cast("string")), _size(F.col("text"))).where("times_used > 0")


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of the documents table: doc_id, size, source_size, target and taken words."""
    documents = read_corpus(spark, data_dir, "documents")
    sized = cut(documents.select("doc_id", F.array("source").alias("sources"), _size(F.col("text")).alias("size")))
    mix = plan_mix(sized)
    used = mix.times(sized, F.col("sources"), F.col("size")).withColumn("source", F.col("sources")[0])
    table = mix.sources.withColumnRenamed("source", "name")
    return used.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times_used")).alias("taken"))
