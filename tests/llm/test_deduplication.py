"""Deduplication operators against brute force over all pairs and all lines."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import common_lines, exact_copies, near_copies
from panelcast.llm.components import connected_components
from tests.llm.conftest import words

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def components(sets, percent=75):
    """Smallest id reachable over links, by comparing all pairs."""
    up = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if either and 100 * both >= percent * either and up[b] < up[a]:
                    up[a], changed = up[b], True
    return up


def shingles(text):
    w = WORD.findall(text.translate(LOWER))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_exact_copies(documents):
    groups = defaultdict(list)
    for d, t in texts(documents):
        groups[t.translate(LOWER)].append(d)
    expected = Counter((d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest())
                       for t, g in groups.items() for d in g)
    assert Counter(map(tuple, exact_copies.mark_copies(documents).collect())) == expected
    kept = exact_copies.keep_one_copy(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_rows_without_id_lose_to_others(spark):
    rows = spark.createDataFrame([(None, "A"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(map(str, (r.doc_id for r in exact_copies.keep_one_copy(rows).collect()))) == ["1", "None"]


def test_common_lines(documents):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    rows = texts(documents)
    found = Counter(k for _, t in set(rows) for k in {key(x) for x in t.split("\n")} if k)
    expected = Counter()
    for d, t in rows:
        kept = [x for x in t.split("\n") if found[key(x)] < 10]
        expected[d, "\n".join(kept), len(t.split("\n")), len(t.split("\n")) - len(kept)] += 1
    assert max(found.values()) >= 10
    assert Counter(map(tuple, common_lines.drop_common_lines(documents).collect())) == expected


def test_near_copies(documents):
    sets = {d: shingles(t) for d, t in texts(documents)}
    groups = components(sets)
    got = near_copies.near_groups(documents).distinct().collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (d, len(s), groups[d], groups[d] == d) for d, s in sets.items()}
    kept = near_copies.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, g in groups.items() if d == g}


def test_large_near_group_in_blocks(spark, monkeypatch):
    """Edits of one text, some linked only through others, compared in several blocks."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 25)
    base, rng = words(5, 200), np.random.default_rng(3)
    rows = []
    for i in range(120):
        w = list(base)
        for at in rng.choice(200, rng.integers(1, 9), replace=False):
            w[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(w)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = components({d: shingles(t) for d, t in rows})
    assert {r.doc_id: r.component_id for r in near_copies.near_groups(df).collect()} == expected


@pytest.mark.parametrize("block", [1000, 2])
def test_similar_sets_behind_another_smallest_one(spark, monkeypatch, block):
    """In every bucket, the smallest set is unlike both of a similar pair, or like only one of them."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    rng = np.random.default_rng(8)
    signatures, bands = {}, {}
    for first, like_one in ((0, 0), (10, 64)):
        one = rng.integers(0, 2**16, near_copies.MINIMA)
        two = np.where(np.arange(near_copies.MINIMA) < 26, one + 1, one)
        other = np.where(np.arange(near_copies.MINIMA) < like_one, one, one + 2)
        unlike = [rng.integers(0, 2**16, near_copies.MINIMA) for _ in range(4)]
        for i, s in enumerate([other, *unlike, one, two]):
            signatures[first + i], bands[first + i] = (s % 2**16).astype("<u2").tobytes(), [first, first + 1]
    sketches = spark.createDataFrame([(i, bands[i], bytearray(s)) for i, s in signatures.items()],
                                     "id long, bands array<long>, signature binary")
    got = {r.node: r.component for r in near_copies._clusters(sketches).collect()}
    assert got == {5: 5, 6: 5, 10: 10, 15: 10, 16: 10}


def test_links_of_many_sets_match_pairs():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 50).astype(np.uint64)) for _ in range(40)]
    found = near_copies._overlaps(sets)
    assert all(found[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(40) for j in range(i + 1, 40))


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


def test_empty_tables(no_documents):
    for run in (exact_copies.mark_copies, exact_copies.keep_one_copy, common_lines.drop_common_lines,
                near_copies.near_groups, near_copies.keep_one_of_each):
        assert run(no_documents).where(F.lit(True)).count() == 0


def test_common_lines_by_salted_keys(documents, monkeypatch):
    """A table of common lines too large to send to every task gives the same texts."""
    expected = Counter(map(tuple, common_lines.drop_common_lines(documents).collect()))
    monkeypatch.setattr(common_lines, "is_small", lambda table: False)
    assert Counter(map(tuple, common_lines.drop_common_lines(documents).collect())) == expected
