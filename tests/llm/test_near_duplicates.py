"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

from llm.corpora import ODD, WORD, documents, edited, prose

from apledger.llm.components import connected_components
from apledger.llm.near_duplicates import _unsettled, near_duplicate_groups, one_of_each_group


def _shingles(text: str | None) -> set:
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(ids, links) -> dict:
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_groups_equal_those_of_all_pairs(spark):
    rows = [(i, prose(i, 120)) for i in range(40)]
    rows += [(100 + i, edited(prose(0, 120), 60 + i, f"y{i}x")) for i in range(25)]
    rows += [(200 + i, edited(prose(1, 200), 20 + 5 * i)) for i in range(20)]
    rows += [(300, prose(2, 120)), (301, prose(2, 120).upper()), *[r for r in ODD if r[0]]]
    sets = {i: _shingles(text) for i, text, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    got = near_duplicate_groups(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], r.doc_id == expected[r.doc_id])


def test_rows_without_an_id_are_kept_and_an_empty_table_gives_nothing(spark):
    got = near_duplicate_groups(documents(spark, [(None, "same words here again now"), (3, "same words here again now")])).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(None, None, True), (3, 3, True)}
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_copies_of_a_common_text_can_be_split_over_tasks(spark):
    common, rare = prose(0, 60), prose(1, 60)
    rows = [*((i, common) for i in range(5, 25)), (5, common), (2, rare), (2, rare), (30, edited(rare, 30)), (3, prose(2, 60)), (None, common), (4, None), (4, "")]
    groups = near_duplicate_groups(documents(spark, rows))
    # Spark splits a common key only if both sides of the join are dealt out for it, not where one was grouped by it.
    assert "Aggregate" not in groups._jdf.queryExecution().optimizedPlan().toString()
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in groups.collect())
    assert found == sorted([*((i, 5, i == 5) for i in range(5, 25)), (5, 5, True), (2, 2, True), (2, 2, True), (30, 2, False), (3, 3, True), (0, 0, True), (4, 4, True), (4, 4, True)])


def test_one_document_of_each_group_stays_with_all_columns(spark):
    frame = documents(spark, [(1, prose(1, 80)), (2, prose(1, 80)), (3, prose(3, 80)), (3, prose(3, 80)), (None, "x"), (4, None), (5, None)])
    kept = one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "None"]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (7, 8), (8, 7), (7, 8), (None, 3)]
    real = [(a, b) for a, b in links if a and a != b]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _components({n for a, b in real for n in (a, b)}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_copies_are_found_among_many_pages_of_one_template(spark):
    """Made-up pages that share most of their words, so that all buckets are crowded; each has one near copy."""
    template, rows = prose(7, 214, 5000), []
    for i in range(400):
        same = prose(1000 + i, 17, 5000)
        rows += [(2 * i + k, f"{template} {same} {prose(5000 + 2 * i + k, 35, 5000)}") for k in range(2)]
    one, two, other = (_shingles(rows[k][1]) for k in range(3))
    assert len(one & two) >= 0.75 * len(one | two) and len(one & other) < 0.7 * len(one | other)
    got = near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(800)}


def test_a_text_joins_a_large_group_through_its_only_near_member(spark):
    """Made-up edits of one text; each stray text is alike with one member of the group, and almost alike with all others."""
    base = prose(11, 400, 5000).split()

    def replaced(words: list[str], places: range, mark: str) -> str:
        return " ".join(f"{mark}{i}" if i in places else w for i, w in enumerate(words))

    rows = [(i, replaced(base, range(3 * (i % 100), 3 * (i % 100) + 20), f"m{i}x")) for i in range(200)]
    rows += [(1000 + i, replaced(rows[i][1].split(), range(340, 392), f"s{i}x")) for i in range(0, 200, 5)]
    sets = {i: _shingles(text) for i, text in rows}
    alike = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert all(sum(b == 1000 + i for _, b in alike) == 1 for i in range(0, 200, 5))
    expected = _components(sets, alike)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(documents(spark, rows)).collect()} == expected


def test_edits_of_one_text_are_not_paired_all_with_all(spark):
    """Made-up edits of one text: a group of light ones and strays with more edits, of which one has a copy with a word more."""
    base = prose(13, 300, 5000).split()

    def edits(seed: int, n: int) -> str:
        places = {(seed * 37 + 61 * k) % 300 for k in range(n)}
        return " ".join(f"e{seed}x{i}" if i in places else w for i, w in enumerate(base))

    rows = [(i, edits(i, 3)) for i in range(120)] + [(1000 + i, edits(1000 + i, 7)) for i in range(40)]
    rows.append((2000, rows[-1][1] + " more"))
    sets = {i: _shingles(text) for i, text in rows}
    component = {i: 0 if i < 120 else i for i in sets}
    alike = {(b, a) for a in sets for b in sets if a < b and component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    joined = spark.createDataFrame([(1, i, c) for i, c in component.items()], "bucket long, node long, component long")
    pairs = {(r.a, r.b) for r in _unsettled(joined, documents(spark, rows).select("doc_id", "text")).collect()}
    assert (2000, 1039) in alike and alike <= pairs and len(pairs) < len(alike) + 1000
