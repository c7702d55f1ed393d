"""Fill-in-the-middle texts, SentencePiece ids and target sampling against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from llm.corpora import ODD, documents, prose
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from apledger.llm import fill_in_middle as middles
from apledger.llm import sentence_pieces as pieces
from apledger.llm import target_sampling as sampling
from apledger.llm.ranking import with_ranks

#: Made-up texts with odd blanks, letters of several bytes, marks and control characters.
TEXTS = [
    "", " ", "  two  blanks ", "a", "é", "line\nbreak\r\n\n", "\U0001F600 face ́ accent", "has a <M> mark", "<P>", "nearly <P or S> marks <S",
    "marker▁in▁▁text ▁ x", "tab\tand\x00null", "漢字かな交じり文。" * 40, "x" * 5000, "many " * 4000, "Ångström ﬁn ①", "﻿bom", "ends with blank ",
]


def _rows() -> list[tuple]:
    rng = random.Random(4)
    words = [*"abcé漢", "the", "<", ">", "\n", "  ", "\t", "word", "Hello,"]
    return [*enumerate(TEXTS), *((100 + i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(300)), *ODD]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _middle(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", _sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_equal_a_plain_version_and_can_be_undone(spark):
    rows = _rows()
    made = middles.fill_in_middle(documents(spark, rows)).withColumn("back", middles.restored(F.col("output"), F.col("form"))).collect()
    want = [_middle(r[0], r[1]) for r in rows]
    assert Counter(tuple(r)[:6] for r in made) == Counter(want) and {w[2] for w in want} == {"plain", "psm", "spm"}
    assert Counter(r.back for r in made) == Counter(r[1] or "" for r in rows)
    assert middles.fill_in_middle(documents(spark, [])).count() == 0


@pytest.mark.parametrize("unit, pattern", [("word", r"[ \t-\r]*[^ \t-\r]+[ \t-\r]*|[ \t-\r]+"), ("line", r"[^\n]*\n|[^\n]+")])
def test_cuts_fall_between_words_or_lines(spark, unit, pattern):
    marks = ("[pre]", "[suf]", "[mid]")
    rows = [r for r in _rows() if r[1]]
    made = middles.fill_in_middle(documents(spark, rows), unit=unit, marks=marks)
    made = made.withColumn("back", middles.restored(F.col("output"), F.col("form"), marks)).collect()
    assert Counter(r.back for r in made) == Counter(r[1] for r in rows)
    cut = 0
    for r in made:
        if unit == "line":
            assert r.n == len(re.findall(pattern, r.back))
        if r.form != "plain":
            for place in (r.prefix_chars, r.prefix_chars + r.middle_chars):
                before, after = r.back[:place], r.back[place:]
                ends = before.endswith("\n") if unit == "line" else before[-1:] in (*" \t\n\r\v\f",) and after[:1] not in (*" \t\n\r\v\f",)
                assert not before or not after or ends
                cut += bool(before and after)
    assert cut > 50


def test_ids_equal_those_of_whole_texts_and_decode_to_them(spark):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY).read_bytes()
    model = SentencePieceProcessor(model_proto=vocabulary)
    assert pieces.cuts_at_markers(model)
    rows = _rows()
    got = pieces.encode_and_decode(documents(spark, rows), vocabulary).collect()
    assert Counter(map(repr, got)) == Counter(map(repr, pieces.decode_ids(pieces.encode_texts(documents(spark, rows), vocabulary), vocabulary).collect()))
    want = [(r[0], tuple(model.encode(r[1] or ""))) for r in rows]
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter(want)
    assert Counter(r.text for r in got) == Counter(model.decode(list(ids)) for _, ids in want)
    assert pieces.encode_texts(documents(spark, []), vocabulary).count() == 0
    nothing = spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
    assert pieces.decode_ids(nothing, vocabulary).first().text == ""


def test_vocabularies_without_leading_markers_take_whole_texts(spark, monkeypatch):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], pieces.VOCABULARY).read_bytes()
    model = SentencePieceProcessor(model_proto=vocabulary)
    monkeypatch.setattr(pieces, "cuts_at_markers", lambda _: False)
    texts = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(["a  b", None])], names=["doc_id", "text"])
    (got,) = pieces._encode(vocabulary)(iter([texts]))
    assert got.column(1).to_pylist() == [model.encode("a  b"), []]


def _draw(rows: list[tuple], target: list[str | None], percent: int, longest: int) -> list[tuple]:
    def runs(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        joined = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in joined]

    features = [runs(r[1]) for r in rows]
    s, t = Counter(b for _, f in features for b in f), Counter(b for text in target for b in runs(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    scored = []
    for (doc_id, *_), (n_words, f) in zip(rows, features, strict=True):
        h = int(_sha(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        scored.append((doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    drawn = [(*r[:4], k + 1) for k, r in enumerate(able[: len(able) * percent // 100])]
    return drawn + [(*r[:4], None) for r in able[len(drawn) :] + [r for r in scored if r[4] < 20]]


@pytest.mark.parametrize("percent, longest", [(10, 1), (70, 1), (30, 3)])
def test_the_draw_equals_a_plain_version(spark, percent, longest):
    rows = [(i, prose(i, 5 + i % 60, 90)) for i in range(400)] + _rows() + [(5000, prose(1, 30))] * 60
    target = [prose(i, 40, 30) for i in range(9)] + ["ÉCOLE naïve-A1 b2", None, ""]
    goal = spark.createDataFrame([(1, t) for t in target], "item_id long, text string")
    got = sampling.draw_alike(documents(spark, rows), goal, percent, longest).collect()
    assert Counter(map(tuple, got)) == Counter(_draw(rows, target, percent, longest))


def test_an_empty_target_or_table(spark):
    frame, goal = documents(spark, [(1, prose(1, 30)), (2, None)]), spark.createDataFrame([], "text string")
    assert {r.doc_id: r.weight for r in sampling.draw_alike(frame, goal).collect()}[2] == 0
    assert sampling.draw_alike(frame.limit(0), frame.select("text")).count() == 0


def test_ranks_are_exact_with_many_ties_and_uneven_partitions(spark):
    rng = random.Random(8)
    values = [(rng.choice([1, 1, 1, rng.randrange(-50, 50)]), i) for i in range(5000)]
    frame = spark.createDataFrame(values, "a long, b long").repartition(7, "a")
    got = sorted((r.rank, r.a, r.b) for r in with_ranks(frame, ["a", "b"], segments=9).collect())
    assert got == [(k + 1, *v) for k, v in enumerate(sorted(values))]
