"""Words of a text, as Spark expressions and as numpy hashes.

A word is a run of characters other than the space and the control characters
tab to carriage return. The expressions run inside Spark's own operators; the
hashes serve the operators that work on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAKS = r"[\x20\x09-\x0D]+"

#: Bytes of text hashed in one numpy pass; a longer document gets a pass of its own.
PASS_BYTES = 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """The text with the letters A to Z in lower case and all others unchanged."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text in order; an empty list for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


_BREAK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.random.default_rng(20011).integers(1, 2**63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class RunHasher:
    """Hashes runs of a value sequence by a polynomial modulo 2**64, all runs at once."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(values) >= len(self._up):
            self._up, self._down = _powers(_BASE, 2 * len(values)), _powers(_INVERSE, 2 * len(values))
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._up[: len(values)], out=total[1:])
        return mix((total[ends] - total[starts]) * self._down[starts])


_hash_runs = RunHasher()


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, word offsets per row) for consecutive rows of a text column.

    Letters A to Z count as lower case. Null texts have no words.
    """
    for first, data, edges in passes(texts):
        starts, ends = _word_edges(data, edges)
        hashes = _hash_runs(_LETTER[data], starts, ends) if len(starts) else np.empty(0, dtype=np.uint64)
        yield first, hashes, np.searchsorted(starts, edges)


def hashed_words_and_parts(texts: pa.Array, first_bytes: int = 0, last_bytes: int = 0) -> Iterator[tuple]:
    """As hashed_words, with the hash of a part of each word before the offsets: its first or its last bytes, so many at most."""
    for first, data, edges in passes(texts):
        starts, ends = _word_edges(data, edges)
        if not len(starts):
            yield first, np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64), np.zeros(len(edges), dtype=np.int64)
            continue
        letters = _LETTER[data]
        part = (starts, np.minimum(ends, starts + first_bytes)) if first_bytes else (np.maximum(starts, ends - last_bytes), ends)
        yield first, _hash_runs(letters, starts, ends), _hash_runs(letters, *part), np.searchsorted(starts, edges)


def passes(texts: pa.Array, size: int = PASS_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, byte offsets of the rows) for runs of rows of about ``size`` bytes; a longer text gets a run of its own."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _word_edges(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; a row's edge ends a word."""
    if not len(data):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    gap = _BREAK[data]
    opens, closes = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    opens[1:], closes[:-1] = gap[:-1], gap[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    opens[inner], closes[inner - 1] = True, True
    return np.flatnonzero(~gap & opens), np.flatnonzero(~gap & closes) + 1


def hashed_shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets per row) of all runs of ``size`` words; a row with fewer words has its whole sequence."""
    n_words = np.diff(offsets)
    n_runs = np.where(n_words > 0, np.maximum(1, n_words - size + 1), 0)
    run_offsets = np.concatenate(([0], np.cumsum(n_runs)))
    starts = np.arange(run_offsets[-1]) + np.repeat(offsets[:-1] - run_offsets[:-1], n_runs)
    ends = starts + np.repeat(np.minimum(size, n_words), n_runs)
    return _hash_runs(words, starts, ends) if len(starts) else words[:0], run_offsets


_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def hashed_units(texts: pa.Array, shortest: int) -> Iterator[tuple]:
    """Yield (first row, row, start, stop, words, hash) of the lines and sentences of a text column, short ones joined to runs.

    A unit ends at a line break, or at a blank after a full stop, exclamation or
    question mark. It reaches from its first word to its last; ``start`` and
    ``stop`` count characters within the row's text.

    A unit of fewer than ``shortest`` words is joined with as many units after it as that many
    words take, and once more with those before it, so that runs overlap. Where the text has too few on one side, there is no such run.
    """
    for first, data, edges in passes(texts):
        starts, ends = _word_edges(data, edges)
        if not len(starts):
            continue
        hashes = _hash_runs(_LETTER[data], starts, ends)
        row = np.searchsorted(edges, starts, side="right") - 1
        breaks = np.concatenate(([0], np.cumsum(data == 10)))
        opens = np.ones(len(starts), dtype=bool)
        opens[1:] = (row[1:] != row[:-1]) | _SENTENCE_END[data[ends[:-1] - 1]] | (breaks[starts[1:]] != breaks[starts[:-1]])
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(starts))
        # UTF-8 bytes 10xxxxxx continue a character.
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        base = characters[edges[row[begin]]]
        owner = row[begin]
        after = np.maximum(np.arange(len(begin)), np.searchsorted(end, begin + shortest))
        before = np.searchsorted(begin, end - shortest, side="right") - 1
        ahead = np.flatnonzero((after < len(begin)) & (owner[np.minimum(after, len(begin) - 1)] == owner))
        back = np.flatnonzero((end - begin < shortest) & (before >= 0) & (owner[np.maximum(before, 0)] == owner))
        # The first and the last unit of a run can both stand for it.
        runs = np.unique(np.concatenate((ahead * len(begin) + after[ahead], before[back] * len(begin) + back)))
        opening, closing = np.divmod(runs, len(begin))
        yield (first, owner[opening], characters[starts[begin[opening]]] - base[opening], characters[ends[end[closing] - 1]] - base[opening],
               end[closing] - begin[opening], _hash_runs(hashes, begin[opening], end[closing]))
