"""Benchmark copies, repeated passages, secrets and URL verdicts on small made-up rows.

All credentials here are invented for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
from llm.corpora import ODD, documents, edited, prose
from pyspark.sql import functions as F

from apledger.llm.decontamination import GAP, MATCH, MISMATCH, align, benchmark_copies, without_copies
from apledger.llm.repeated_passages import remove_passages, repeated_passages
from apledger.llm.secrets import find_secrets, randomness, redact_secrets
from apledger.llm.url_filter import Rule, filter_urls


def _smith_waterman(a, b) -> int:
    table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
    for i in range(len(a)):
        for j in range(len(b)):
            table[i + 1, j + 1] = max(
                0, table[i, j] + (MATCH if a[i] == b[j] else MISMATCH), table[i, j + 1] + GAP, table[i + 1, j] + GAP)
    return int(table.max())


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(3)
    items, texts = rng.integers(2, 6, (50, 9)), rng.integers(2, 6, (50, 17))
    assert align(items, texts).tolist() == [_smith_waterman(a, b) for a, b in zip(items, texts, strict=True)]


def test_copied_and_edited_items_are_found_in_long_texts(spark):
    items = spark.createDataFrame([(i, prose(50 + i, 30, 5000)) for i in range(6)] + [(7, None), (8, "too short")], "item_id long, text string")
    exact, changed = prose(50, 30, 5000), edited(prose(51, 30, 5000), 6)
    missing = " ".join(w for i, w in enumerate(prose(52, 30, 5000).split()) if i % 9)
    rows = [(1, prose(1, 500) + " " + exact.upper() + "\n" + prose(2, 9000)), (2, changed), (3, prose(3, 50) + " " + missing),
            (4, prose(4, 800)), (5, exact + " " + prose(53, 30, 5000)), (6, "too short " * 50)]
    frame = documents(spark, rows + ODD)
    got = {(r.doc_id, r.item_id): r.score for r in benchmark_copies(frame, items).collect()}
    assert set(got) == {(1, 0), (2, 1), (3, 2), (5, 0), (5, 3)} and got[1, 0] == 1.0
    clean = without_copies(frame, items)
    assert clean.columns == frame.columns and clean.count() == len(ODD) + 2
    assert benchmark_copies(frame, items.limit(0)).count() == benchmark_copies(frame.limit(0), items).count() == 0


def test_many_equal_edited_copies_are_found(spark):
    """Made-up copies with every sixth word replaced; the sequences that the edits broke are rarer or occur nowhere."""
    item = prose(60, 40, 5000)
    copies = [(i, f"{prose(61, 50)} {edited(item, 6)} {prose(62, 50)}") for i in range(30)]
    words = item.split()
    broken = [(100, " ".join(" ".join(words[i : i + 3]) + " " + prose(200 + i, 60) for i in range(38) if i % 6 > 2))]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    for others in ([], broken):
        assert {r.doc_id for r in benchmark_copies(documents(spark, copies + others), items).collect()} == set(range(30))


def test_repeated_passages_stay_once(spark):
    shared = "This passage of nine words stands in both texts."
    rows = [(2, f"Own words first. {shared} More ünique text."), (1, f"\n{shared.upper()}\nAnother line"), (3, f"{shared} {shared}"), (4, "Short one. Short one."), *ODD]
    frame = documents(spark, rows)
    found = repeated_passages(frame).where("first_doc_id = 1 and doc_id < 900")
    texts = dict((r[0], r[1]) for r in rows)
    assert sorted((r.doc_id, texts[r.doc_id][r.start : r.stop]) for r in found.collect()) == [(2, shared), (3, shared), (3, shared)]
    left = {r.doc_id: r.text for r in remove_passages(frame, found).where("doc_id < 900").collect()}
    assert left == {1: texts[1], 2: "Own words first.  More ünique text.", 3: " ", 4: texts[4]}
    assert repeated_passages(documents(spark, [])).count() == 0


def test_short_lines_go_only_where_a_run_of_them_repeats(spark):
    menu = "Soup of the day\nBread\nGreen salad\nFish and chips\nTea"
    rows = [(1, f"Welcome in\n{menu}\nOpen daily"), (2, f"Another place far away\n{menu}\nClosed on Mondays and on every other holiday"),
            (3, "Bread\nButter"), (4, "Bread\nMilk"), (None, f"{menu}\nBread")]
    frame = documents(spark, rows)
    found = repeated_passages(frame)
    texts = dict((r[0], r[1]) for r in rows)
    gone = {i for r in found.where("doc_id = 2").collect() for i in range(r.start, r.stop)}
    start = texts[2].index(menu)
    assert gone == set(range(start, start + len(menu))) and found.where("doc_id in (1, 3, 4)").count() == 0
    left = {r.doc_id: r.text for r in remove_passages(frame, found).collect()}
    assert left == texts | {2: texts[2].replace(menu, "")}


def test_secrets_are_found_by_form_and_redacted(spark):
    key = "AKIA" + "Q7" * 8
    text = f"ünï Password: 'hunter2hunter2' and {key}, token=short; secret: token:abcdefghij " + "0a" * 16
    frame = documents(spark, [(1, text), (2, "api_key=aaaaaaaa api-key=bbbbbbbb"), *ODD])
    got = {r.doc_id: r for r in find_secrets(frame).collect()}
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex, got[2].n_assign, got[902].spans) == (1, 1, 1, 1, "")
    kinds = [(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in got[1].known_spans.split(",")]
    assert kinds == [("assign", "Password: 'hunter2hunter2"), ("access", key), ("hex", "0a" * 16)]
    redacted = redact_secrets(frame.withColumns({c: F.lit(1) for c in ("known", "tested", "hex_found", "random_rest")}))
    assert redacted.columns == [*frame.columns, "known", "tested", "hex_found", "random_rest"]
    clean = {r.doc_id: r.text for r in redacted.collect()}
    assert clean[1] == "ünï [secret]' and [secret], token=short; secret: token:abcdefghij [secret]"
    assert clean[901] is None and clean[906] == ODD[6][1]
    assert find_secrets(documents(spark, [])).count() == redact_secrets(documents(spark, [])).count() == 0


def test_random_tokens_stand_out_from_ordinary_and_patterned_ones(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(letters) for _ in range(40)) + "7x" for _ in range(60)]
    names = [f"release-notes-for-the-version-{i}-of-the-engine" for i in range(200)] + ["abcdefghijklmnopqrstuvwxyz0123456789", "12" * 20 + "ab"]
    frame = spark.createDataFrame([(t,) for t in keys + names], "token string").select("token", randomness(F.col("token")).alias("p"))
    p = {r.token: r.p for r in frame.collect()}
    assert max(sorted(p[k] for k in keys)[:50]) < 1e-3 < min(p[n] for n in names)
    rows = documents(spark, [(i, f"see {t} here") for i, t in enumerate(keys + names)])
    found = {r.doc_id for r in find_secrets(rows).where("spans like 'random%'").collect()}
    assert len(found) >= 50 and max(found) < len(keys)


def test_short_random_tokens_are_left_to_the_false_discovery_control(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.sample(letters, 17)) + "7" for _ in range(300)]
    rows = [(i, f"see {t} here") for i, t in enumerate(keys)] + [(1000 + i, f"see section{i}ofsections here") for i in range(100)]
    found = {r.doc_id for r in find_secrets(documents(spark, rows)).where("spans like 'random%'").collect()}
    assert len(found) > 100 and max(found) < 1000


def test_the_longest_rule_decides_and_trees_decide_the_rest(spark):
    rules = (Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/"), Rule("allow", "www.bad.org", "/faq/"))
    rows = [(i, f"https://s{i}.good.org/articles/{'abcdefgh'[i % 8]}") for i in range(150)]
    rows += [(500 + i, f"http://bad.org/{i * 7919}/{i * 104729}?id={i}&x=1&y=2") for i in range(150)]
    rows += [(900, "x://WWW.Bad.org/faq/1"), (901, None), (902, ""), (903, "no scheme"), (904, "a://notbad.org/#top"), (905, "https://bad.org"),
             (906, "https://other.net/articles/c"), (907, "http://other.net/123456/7890123?id=1&x=2&y=3"), (907, "http://other.net/123456/7890123?id=1&x=2&y=3")]
    frame = spark.createDataFrame([(*r, "b") for r in rows], "page_id long, url string, label string")
    got = {r.page_id: r for r in filter_urls(frame, rules).collect()}
    assert (got[900].host, got[900].path, got[900].rule, got[900].verdict) == ("www.bad.org", "/faq/1", "www.bad.org/faq/", "allow")
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in (901, 902, 903))
    assert (got[904].path, got[904].rule, got[905].rule) == ("/", None, None)
    assert (got[906].verdict, got[907].verdict) == ("allow", "block")
    assert filter_urls(frame.limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(frame.where("page_id > 901"), rules[:1]).collect()} == {"allow"}


def test_host_and_path_of_odd_urls(spark):
    rows = [(1, "a://B.c?q=x://y/z"), (2, "a://b.c\n/d?e"), (3, "://h/p#f"), (4, "mailto:x")]
    got = {r.page_id: (r.host, r.path) for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    for i, url in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url)
        assert got[i] == ((m[1].lower(), m[2]) if m else ("", ""))
