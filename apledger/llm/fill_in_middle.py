"""Training texts for filling in the middle, made with Arrow compute functions.

Each text is cut at two places into a prefix, a middle and a suffix, which are
put in an order in which a model learns to write the middle last. A text is a
list of units (characters, words or lines). The lists of a batch are flattened
with their parents, each unit's place in its text gives its part, and the units
of a part are put back into lists and joined.

The places and the order depend on the document's id alone, so a rerun gives the same texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.storage import read_corpus
from apledger.llm.words import passes

#: What comes before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: In a hundred texts, those that stay as they are; of a hundred others, those that begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_TEXTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _after(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the bytes that follow one for which ``ends`` holds."""
    return np.concatenate(([True], ends[:-1]))[: len(data)]


#: For each kind of unit, which bytes of UTF-8 text begin one. Blanks belong to the word before them.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "character": lambda data: (data & 0xC0) != 0x80,
    "word": lambda data: _after(data, _BLANK[data]) & ~_BLANK[data],
    "line": lambda data: _after(data, data == 10),
}


def _parts(texts: pa.ListArray, cuts: tuple[np.ndarray, np.ndarray]) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, a list of units, cut after so many units."""
    units, parent = pc.list_flatten(texts), pc.list_parent_indices(texts)
    offsets = texts.offsets.to_numpy()
    place = pc.subtract(np.arange(len(units)), pc.take(pa.array(offsets[:-1], pa.int64()), parent))
    role = sum(pc.greater_equal(place, pc.take(pa.array(cut), parent)).cast(pa.int8()).to_numpy() for cut in cuts)
    lengths = (cuts[0], cuts[1] - cuts[0], np.diff(offsets) - cuts[1])
    return [
        pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pc.filter(units, pa.array(role == k))), "")
        for k, n in enumerate(lengths)
    ]


def _arrange(unit: str, marks: tuple[str, str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts and joins the texts of batches with doc_id, text, two numbers that place the cuts, and the form wanted."""

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, edges in passes(batch.column(1)):
                rows = batch.slice(first, len(edges) - 1)
                opens = UNITS[unit](data)
                opens[edges[edges < len(data)]] = True
                starts = np.flatnonzero(opens)
                offsets = np.append(starts, len(data)).astype(np.int32)
                units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
                texts = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, edges), pa.int32()), units)
                n = np.diff(texts.offsets.to_numpy()).astype(np.int64)
                places = np.sort([rows.column(k).to_numpy() % (n + 1) for k in (2, 3)], axis=0)
                prefix, middle, suffix = _parts(texts, (places[0], places[1]))

                whole = pc.binary_join(texts, "")
                marked = [pc.match_substring(whole, mark) for mark in marks]
                plain = pc.or_(pc.or_(pc.equal(n, 0), pc.or_(pc.or_(*marked[:2]), marked[2])), pc.equal(rows.column(4), "plain"))
                form = pc.if_else(plain, "plain", rows.column(4))
                p, s, m = marks
                output = pc.case_when(
                    pc.make_struct(plain, pc.equal(form, "psm")), whole,
                    pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, ""),
                    pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, ""))
                lengths = [pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n), form, *lengths, output], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return arrange


def _draw(seed: str, number: int) -> Column:
    """One of eight numbers below 2**32 that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: str = "1", unit: str = "character", marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the text's units of the given kind. ``output`` has the form
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` (the text itself), which also empty texts have and those that
    contain a mark. The lengths of prefix and middle are characters and null if
    the form is plain. A null text counts as empty, and rows without an id are
    cut as if it were an empty one. Repeated rows give equal rows, an empty table none. Other
    columns than ``doc_id`` and ``text`` are ignored.
    """
    suffix_first = F.when(_draw(seed, 3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    form = F.when(_draw(seed, 2) % 100 >= 100 - PLAIN_PERCENT, "plain").otherwise(suffix_first)
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        _draw(seed, 0).alias("one"), _draw(seed, 1).alias("two"), form.alias("form"))
    return rows.mapInArrow(_arrange(unit, marks), _TEXTS)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a row of fill_in_middle was made from."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the fill-in-the-middle texts of the whole documents table, and of the texts restored from them."""
    made = fill_in_middle(read_corpus(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
