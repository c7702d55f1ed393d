"""Encoding texts into SentencePiece ids, and decoding them.

The vocabularies that this is made for mark every space and let a piece have
markers at its start only. What lies between two runs of markers is then cut
into pieces by itself. Each batch of texts therefore becomes a table of its
distinct chunks (a run of markers and what follows it), which the tokenizer cuts
once each, and every place of a text takes its ids from that table. With other
vocabularies a whole text is one chunk.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from apledger.llm.storage import read_corpus
from apledger.llm.words import passes

MARKER = "▁"
#: Bytes of text that share a table of chunks. More make the table's work smaller against that of the texts.
TABLE_BYTES = 4 << 20
#: The vocabulary file within a folder of tokenizers.
VOCABULARY = "piece_bpe_32k.model"
#: Characters and blanks that a model must leave as they are for its texts to be cut into chunks.
_PROBE = "  a  b\tÅ ﬁ\n ① "

_IDS = "doc_id long, ids array<int>"


def cuts_at_markers(model: SentencePieceProcessor) -> bool:
    """Whether texts can be encoded chunk by chunk: no piece goes on after a marker that follows another character, and texts are not rewritten."""
    pieces = (model.id_to_piece(i) for i in range(len(model)))
    return model.normalize(_PROBE) == MARKER + _PROBE.replace(" ", MARKER) and not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _lists(ids: list[list[int]]) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(i) for i in ids], dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(chain.from_iterable(ids), pa.int32()))


def _chunks(data: np.ndarray, edges: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The chunks of texts that begin with a space unless they are empty, and their offsets per text."""
    space = data == 32
    opens = space & ~np.concatenate(([False], space[:-1]))[: len(data)]
    opens[edges[edges < len(data)]] = True
    starts = np.flatnonzero(opens)
    offsets = np.append(starts, len(data)).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return chunks, np.searchsorted(starts, edges)


def _cut(model: SentencePieceProcessor, chunks: list[str]) -> list[list[int]]:
    """The ids of chunks. The model itself puts a marker before a text that isn't empty, so one is taken off."""
    alone = model.encode("a ")[len(model.encode("a")) :]
    return [ids or alone for ids in model.encode([chunk[1:] for chunk in chunks], num_threads=1)]


def _encode(vocabulary: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=vocabulary)
        in_chunks = cuts_at_markers(model)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            if not in_chunks:
                yield pa.RecordBatch.from_arrays([batch.column(0), _lists(model.encode(texts.to_pylist(), num_threads=1))], names=["doc_id", "ids"])
                continue
            # A marker stands for a space, and each text that isn't empty has one before it.
            spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), pc.replace_substring(texts, MARKER, " "), "")
            for first, data, edges in passes(spaced, TABLE_BYTES):
                chunks, offsets = _chunks(data, edges)
                places = chunks.dictionary_encode()
                table = _lists(_cut(model, places.dictionary.to_pylist()))
                found = table.take(places.indices)
                ends = found.offsets.to_numpy()[offsets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(edges) - 1), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.values)], names=["doc_id", "ids"])

    return encode


def _decode(vocabulary: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=vocabulary)
        for batch in batches:
            ids, starts = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()[:-1]
            ends = starts + pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
            texts = [model.decode(ids[start:end].tolist()) for start, end in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return decode


def encode_texts(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """One row per document: doc_id and ids, without ids for begin and end.

    ``vocabulary`` is the content of a SentencePiece model file. Null and empty
    texts have no ids. Rows without an id and repeated rows are encoded like all
    others, an empty table gives an empty result. Other columns than ``doc_id`` and ``text`` are ignored.
    """
    return _texts(documents).mapInArrow(_encode(vocabulary), _IDS)


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Each row's doc_id and ids with the text that they stand for; it is empty for null or no ids."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(vocabulary), f"{_IDS}, text string")


def encode_and_decode(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """As decode_ids of encode_texts, in one pass: doc_id, ids, and the text that is left of each document after both."""
    encode, decode = _encode(vocabulary), _decode(vocabulary)
    return _texts(documents).mapInArrow(lambda batches: decode(encode(batches)), f"{_IDS}, text string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids of the whole documents table, and of the texts decoded from them.

    The vocabulary lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names. Only the driver reads it.
    """
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY).read_bytes()
    decoded = encode_and_decode(read_corpus(spark, data_dir, "documents"), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
