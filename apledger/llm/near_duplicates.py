"""Near-duplicate documents by MinHash signatures, banding and connected components.

Documents whose sets of word shingles are alike by ``SIMILARITY`` percent or
more are linked; every chain of links is one group. The steps:

1. Hash each text's shingles and keep the minima of many universal hash
   functions. Equal sets become one node, so exact copies cost nothing further.
2. Cut each signature into bands. Nodes that agree on a band share a bucket,
   and each bucket is led by the node that meets most others. That is the
   original of edited copies, if there is one, and links them without comparing
   all with all, so a bucket with a third of the corpus stays linear.
3. Compare signatures first and confirm what remains on the full shingle sets.
4. Find the connected components.
5. Settle the buckets that still span several components. Their nodes are described
   by how they differ from what most of them have. Edits of one text then have little in
   common, however alike they are. Two sets that are alike, but both far from the centre,
   share one among their rarest differences, so nodes are paired by those and no pair is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apledger.llm.components import connected_components
from apledger.llm.storage import BROADCAST_KEYS, cut, join_table, read_corpus, rows_with_keys, with_frugal_tasks, without_rejected
from apledger.llm.words import hashed_shingles, hashed_words, mix

SHINGLE_WORDS = 5
SIMILARITY = 75
#: 32 bands of 4 minima find a pair at 75 % with probability 1 - 5e-6.
BANDS, BAND_ROWS = 32, 4
#: Pairs whose signatures agree on a smaller share are not compared in full; five standard errors below SIMILARITY.
SIGNATURE_SHARE = 0.55
#: Nodes are paired within classes of their excess over what alike sets may differ by, each so much wider than the one before.
CLASS_WIDTH = 1.05
#: What a shared difference is worth against the excess of two nodes.
_WORTH = 2 * (100 + SIMILARITY)

_RANDOM = np.random.default_rng(7919)
_FACTORS = _RANDOM.integers(0, 2**63, (BANDS * BAND_ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, (BANDS * BAND_ROWS, 1), dtype=np.uint64)
_BAND_NUMBERS = np.arange(BANDS, dtype=np.uint64)

_SIGNATURES = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
_PAIRS = "a long, b long"
#: Shingles hashed at once against all functions, which bounds the memory that one long text needs.
_CHUNK = 4096


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), _CHUNK):
        values = shingles[start : start + _CHUNK] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands, sketches = [], [], [], []
        for _, words, offsets in hashed_words(batch.column(1)):
            shingles, edges = hashed_shingles(words, offsets, SHINGLE_WORDS)
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                own = np.unique(shingles[start:end])
                least = mix(_minima(own))
                keys = np.zeros(BANDS, dtype=np.uint64)
                for row in least.reshape(BANDS, BAND_ROWS).T:
                    keys = mix(keys * np.uint64(31) + row)
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                bands.append(mix(keys + _BAND_NUMBERS).view(np.int64))
                sketches.append((least & np.uint64(255)).astype(np.uint8).tobytes())
        lists = pa.ListArray.from_arrays(
            pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS), pa.array(np.concatenate([*bands, np.empty(0, np.int64)]))
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "digest", "bands", "sketch"],
        )


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last two columns, the sketches of a pair, by the share of equal minima."""
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, len(_FACTORS)) for k in (2, 3))
        share = pa.array((one == two).mean(axis=1), pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], share], names=["a", "b", "share"])


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, words, offsets in hashed_words(texts):
        shingles, edges = hashed_shingles(words, offsets, SHINGLE_WORDS)
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield np.unique(shingles[start:end])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text."""
    for batch in batches:
        sets = list(_sets(batch.column(1)))
        offsets = np.cumsum([0, *map(len, sets)])
        shingles = pa.array(np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), shingles)], names=["node", "shingles"])


def _alike_in_full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs, with both texts, whose full shingle sets are alike."""
    for batch in batches:
        keep = []
        for one, two in zip(_sets(batch.column(2)), _sets(batch.column(3)), strict=True):
            both = np.concatenate((one, two))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SIMILARITY * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the candidate pairs, those whose full shingle sets are alike."""
    ids = cut(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    found = rows_with_keys(texts, ids, "doc_id")
    joined = pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(_alike_in_full, _PAIRS)


def _shares(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) with similar sketches, and the share of equal minima."""
    both = pairs.join(sketches.toDF("a", "sketch"), "a").join(sketches.toDF("b", "other"), "b").select("a", "b", "sketch", "other")
    return both.mapInArrow(_compare_sketches, f"{_PAIRS}, share double").where(F.col("share") >= SIGNATURE_SHARE)


def _led(shared: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node and its most similar leader; ``shared`` has the nodes per bucket and how many there are (``n``).

    One order for all buckets gives each node few leaders.
    """
    met = shared.join(shared.groupBy("node").agg(F.sum("n").alias("met")), "node")
    leaders = met.groupBy("bucket").agg(F.min(F.struct(-F.col("met"), "node"))["node"].alias("leader"))
    pairs = shared.join(leaders, "bucket").where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    best = _shares(pairs, sketches).groupBy("a").agg(F.max(F.struct("share", "b"))["b"].alias("b"))
    return best.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _differences(open_: DataFrame, texts: DataFrame) -> DataFrame:
    """How the sets of open nodes differ from the centre of their family, the shingles that most of its nodes have.

    Gives node, component, family, ``apart`` (shingles that either the node or the centre
    has, not both), ``size`` of the centre and ``excess``. Two nodes of a family are alike
    if what they have in common of ``apart`` is worth as much as their excess together
    (``_WORTH`` for each shingle). Without a centre this is the usual bound on shared shingles.
    """
    found = rows_with_keys(texts, cut(open_.select(F.col("node").alias("doc_id"))), "doc_id")
    rows = cut(found.mapInArrow(_listed, "node long, shingles array<long>").join(open_, "node"))
    counts = rows.select("family", F.explode("shingles").alias("key")).groupBy("family", "key").agg(F.count("*").alias("n"))
    keys = cut(join_table(counts, cut(rows.groupBy("family").agg(F.count("*").alias("nodes"))), "family", "inner").where(2 * F.col("n") > F.col("nodes")))
    centres = keys.groupBy("family").agg(F.collect_list("key").alias("centre"))
    placed = rows.join(F.broadcast(centres) if keys.count() <= BROADCAST_KEYS else centres, "family", "left").withColumn(
        "centre", F.coalesce("centre", F.array().cast("array<long>")))
    apart = F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles"))
    return placed.select("node", "component", "family", F.size("shingles").alias("n_shingles"), F.size("centre").alias("size"), apart.alias("apart")).withColumn(
        "excess", (100 + SIMILARITY) * F.size("apart") - (100 - SIMILARITY) * F.col("n_shingles"))


def _rarest(nodes: DataFrame) -> DataFrame:
    """The differences by which nodes can meet an alike one of another component, a row for each.

    Differences within one component are left out, the others are taken from the rarest on. The first one
    that two alike nodes share has all others after it, which bounds the excess of the partner (``room``).
    """
    rows = nodes.select("node", "component", "n_shingles", "size", "excess", F.explode("apart").alias("key"), "family").withColumn("key", F.xxhash64("family", "key"))
    spread = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low <> high")
    common = rows.join(spread.select("key", "n"), "key").groupBy("node", "component", "n_shingles", "size", "excess").agg(
        F.sort_array(F.collect_set(F.struct("n", "key"))).alias("common"))
    # A partner is nearest to the centre if it has the centre's size, or the nearest to it that an alike set can have.
    n, size = F.col("n_shingles"), F.col("size")
    nearest = F.least(F.greatest(size, F.ceil(SIMILARITY * n / 100)), F.floor(100 * n / SIMILARITY))
    least = (100 + SIMILARITY) * F.abs(size - nearest) - (100 - SIMILARITY) * nearest
    return common.select("node", "component", "size", "excess", least.alias("least"), F.size("common").alias("n"), F.posexplode("common")).select(
        "node", "component", "size", "excess", "col.key", (_WORTH * (F.col("n") - F.col("pos")) - F.col("excess")).alias("room"), "least").where("room >= least")


def _excess_class(excess: F.Column) -> F.Column:
    return F.floor(F.log(excess + 100 * F.col("size") + 1) / float(np.log(CLASS_WIDTH))).cast("int")


def _unsettled(joined: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (a, b) that may be alike among the nodes whose buckets span several components.

    Chains of such buckets make a family. Its nodes with little excess are alike without a look at their shingles, and the one with the least
    is alike to each of them. Any other pair shares a rare difference: a node meets those with more excess within classes of
    it. Components are paired first, so that the nodes of a large one never meet each other.
    """
    spread = joined.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    open_ = cut(joined.join(spread.select("bucket", "low"), "bucket").select("node", "component", "low").distinct())
    families = connected_components(open_.select(F.col("component").alias("a"), F.col("low").alias("b")))
    nodes = cut(_differences(cut(open_.select("node", "component").distinct().join(families.toDF("component", "family"), "component")), texts))
    middle = nodes.groupBy("family").agg(F.min(F.struct("excess", "node", "component")).alias("middle")).where("middle.excess <= 0")
    near = nodes.join(middle, "family").where("excess + middle.excess <= 0 and component <> middle.component").select("node", F.col("middle.node").alias("larger"))

    rows, on = cut(_rarest(nodes)), ["key", "class"]
    lowest = F.greatest(F.col("excess"), 1 - F.col("excess"))
    small = rows.where(F.col("room") >= lowest).select(
        "key", F.explode(F.sequence(_excess_class(lowest), _excess_class(F.col("room")))).alias("class"), "component", "node", "excess", "room")
    large = rows.where("excess > 0").select(
        "key", _excess_class(F.col("excess")).alias("class"), F.col("component").alias("other"), F.col("node").alias("larger"), F.col("excess").alias("more"),
        F.col("room").alias("up_to"))
    ones = small.groupBy(*on, "component").agg(F.min("excess").alias("from_one"), F.max("room").alias("to_one"))
    others = large.groupBy(*on, "other").agg(F.min("more").alias("from_other"), F.max("up_to").alias("to_other"))
    facing = ones.join(others, on).where("component <> other and from_one <= to_other and from_other <= to_one").select(*on, "component", "other", "from_other", "to_other")
    met = small.join(facing, [*on, "component"]).where("excess <= to_other and from_other <= room").join(large, [*on, "other"])
    alike = met.where("excess <= more and more <= room and excess <= up_to").select("node", "larger").union(near)
    return alike.select(F.greatest("node", "larger").alias("a"), F.least("node", "larger").alias("b")).distinct()


def _settle(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """The components after all ``pairs`` are decided.

    Of two components the pairs with the most similar sketches are compared
    first, then more and more of them, until one links the two or none is left.
    """
    left = _shares(pairs, sketches)
    tries = 1
    while True:
        named = left.join(groups.toDF("a", "one"), "a", "left").join(groups.toDF("b", "two"), "b", "left").select(
            "a", "b", "share", F.coalesce("one", "a").alias("one"), F.coalesce("two", "b").alias("two")).where("one <> two")
        order = Window.partitionBy(F.least("one", "two"), F.greatest("one", "two")).orderBy(F.desc("share"), "a", "b")
        ranked = cut(named.select("a", "b", "share", F.row_number().over(order).alias("rank")))
        if ranked.isEmpty():
            return groups
        new = cut(_confirmed(ranked.where(F.col("rank") <= tries), texts))
        left = ranked.where(F.col("rank") > tries).select("a", "b", "share")
        if not new.isEmpty():
            links = links.union(new)
            groups = cut(connected_components(links))
        tries *= 8


@with_frugal_tasks
def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    text with fewer than five words is one shingle. Texts without words (null,
    empty or blank) have no shingles and are linked with nothing. Repeated rows
    come back as often as they were given. Rows without an id take part in no
    group: their component is null and they are kept. An empty table gives an
    empty result. ``kept`` is true for the smallest id of each group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = cut(texts.mapInArrow(_signatures, _SIGNATURES))

    sets = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = sets.groupBy("digest").agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
    sketched = sets.withColumnRenamed("doc_id", "node").join(nodes, ["digest", "node"]).dropDuplicates(["node"])
    buckets = sketched.select("node", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut(buckets.join(crowded, "bucket"))
    sketches = cut(rows_with_keys(sketched.select("node", "sketch"), cut(shared.select("node").distinct()), "node"))

    links = cut(_confirmed(cut(_led(shared, sketches)), texts))
    groups = cut(connected_components(links))
    joined = shared.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    groups = _settle(_unsettled(joined, texts), sketches, texts, links, groups)

    # Only texts with a document besides the one that names their group need that name. They are kept before the join: straight from
    # their grouping they would have its partitions already, and Spark could not split the copies of a very common text over tasks.
    named = cut(nodes.join(groups, "node", "left").select("digest", "last", F.coalesce("component", "node").alias("component")).where(
        "last <> component").select("digest", "component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of each group, with all their columns.

    Of repeated rows one stays. Rows without an id stay as they are.
    """
    groups = cut(near_duplicate_groups(documents))
    single = without_rejected(documents, groups.select("doc_id", "kept"))
    repeated = cut(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return single
    return join_table(single, repeated, "doc_id", "left_anti").unionByName(
        rows_with_keys(single, repeated, "doc_id").select(*documents.columns).dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
