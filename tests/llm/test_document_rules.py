"""Text measures, host rules, quality and mixing on small made-up corpora."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from llm.corpora import ODD, WORD, documents, prose
from pyspark.sql import functions as F

from apledger.llm.host_rules import beta_prior, judge_documents, text_measures
from apledger.llm.mixing import mix_documents, plan_mix, route, source_targets
from apledger.llm.quality import classify_quality


def _measures(text: str | None) -> tuple:
    text = text or ""
    words, lines, covered = WORD.findall(text), Counter(x for x in text.split("\n") if WORD.search(x)), set()
    windows = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(windows)
    for i, w in enumerate(windows):
        covered |= {i, i + 1, i + 2} if seen[w] > 1 else set()
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), sum(n - 1 for n in lines.values()), len(covered)


def test_measures_equal_plain_counts(spark):
    rows = [*ODD, (1, "a b c a b c\nx\nx\n \n \nx"), (2, "a a a a"), (3, "a#b $5 <i>"), (4, "line\r\nline\r\n"), (5, "a b"), (6, "b a b a b")]
    got = text_measures(documents(spark, rows).select("doc_id", "text")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((str(r.doc_id), *(r[n] for n in names)) for r in got) == sorted((str(r[0]), *_measures(r[1])) for r in rows)


def test_hosts_that_fail_often_are_held_to_strict_limits(spark):
    doubtful = " ".join(w + "#" * (i % 5 == 0) for i, w in enumerate(prose(1, 100).split()))
    rows = [(i, "too short", "en", "poor") for i in range(200)] + [(1000 + i, prose(i, 80), "en", "fine") for i in range(200)]
    rows += [(5000, doubtful, "en", "poor"), (5001, doubtful, "en", "fine"), (5002, prose(5, 80), "en", "poor"), (5003, prose(5, 80), "en", None)]
    got = {r.doc_id: r for r in judge_documents(documents(spark, rows)).collect()}
    assert [got[i].kept for i in (5000, 5001, 5002, 5003)] == [False, True, True, True]
    assert got[0].base_failed and not got[0].kept
    assert judge_documents(documents(spark, [])).count() == 0
    assert judge_documents(documents(spark, ODD)).count() == len(ODD)


def test_quality_keeps_clear_documents_of_bad_sites(spark):
    good = [(i, prose(i, 100), "en", f"s{i % 4}") for i in range(120)]
    bad = [(500 + i, " | ".join(prose(i, 60).upper().split()) + "!!", "en", "s0") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 500), 0) for i, *_ in good + bad if i % 3] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    got = classify_quality(documents(spark, good + bad + ODD), labels).collect()
    assert len(got) == len(good + bad + ODD)
    held_out = [r for r in got if r.doc_id and r.doc_id % 3 == 0 and r.doc_id < 900]
    assert all(r.kept == (r.doc_id < 500) for r in held_out)
    assert all(r.kept for r in classify_quality(documents(spark, ODD), labels.limit(0)).collect())


def test_targets_share_the_excess_of_full_sources():
    sizes = {"a": 1000, "b": 10, "c": 500, None: 90}
    targets = source_targets(sizes)
    assert sum(targets.values()) == pytest.approx(2400) and targets["b"] == 20 and targets[None] == 180
    assert targets["a"] / targets["c"] == pytest.approx(1.5) or targets["c"] == 1000


def test_overlapping_sources_are_served_by_the_documents_that_others_cannot_use():
    taken = route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10})
    assert taken == {("a",): [10, 0], ("a", "b"): [10, 0]}
    taken = route({("a", "b"): 10, ("a",): 10}, {"a": 10, "b": 20})
    assert taken == {("a", "b"): [10, 10], ("a",): [10, 0]}


def test_the_mix_reaches_its_targets_and_repeats(spark):
    rows = [(i, prose(i, 5 + i % 90), "en", "abc"[i % 3] if i % 7 else None) for i in range(400)] + ODD
    frame = documents(spark, rows)
    used = {(str(r.doc_id), r.text): r.times_used for r in mix_documents(frame).collect()}
    assert used == {(str(r.doc_id), r.text): r.times_used for r in mix_documents(frame.repartition(7)).collect()}
    size = {s: sum(len(WORD.findall(t or "")) for _, t, *x in rows if (x[1] if len(x) > 1 else "a") == s) for s in ("a", "b", "c", None)}
    taken = dict.fromkeys(size, 0)
    for i, t, *x in rows:
        taken[x[1] if len(x) > 1 else "a"] += used.get((str(i), t), 0) * len(WORD.findall(t or ""))
    for source, target in source_targets(size).items():
        assert taken[source] == pytest.approx(target, abs=60) or source == "a"
    assert max(used.values()) <= 2
    assert mix_documents(documents(spark, [])).count() == 0


def test_an_empty_plan_offers_nothing(spark):
    assert plan_mix(spark.createDataFrame([], "doc_id long, sources array<string>, size long")).sources.count() == 0


def test_equal_hosts_get_nearly_the_common_rate(spark):
    alike = spark.createDataFrame([(float(i % 10 < 3), 1) for i in range(3000)], "failed double, n long")
    a, b = beta_prior(alike.withColumn("squares", F.col("failed")))
    assert (1 + a) / (1 + a + b) == pytest.approx(0.3, abs=0.01)
    rng = np.random.default_rng(11)
    rates = rng.beta(2, 6, 4000)
    n = rng.integers(1, 12, 4000)
    rows = [(float(f), int(k)) for f, k in zip(rng.binomial(n, rates), n, strict=True)]
    a, b = beta_prior(spark.createDataFrame(rows, "failed double, n long").withColumn("squares", F.col("failed")))
    assert a / (a + b) == pytest.approx(0.25, abs=0.02) and a + b == pytest.approx(8, rel=0.3)
