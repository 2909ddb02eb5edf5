"""The n-gram join on blocks of many documents, against all pairs, and the components of graphs with hubs."""

import random

import numpy as np
import pytest

from dateledger.llm import components, ngram_join
from dateledger.llm.common import shingle_set

WORDS = [f"w{i}" for i in range(3000)]


def least_linked(sets, percent=80):
    """The least id that links lead to, by comparing all pairs."""
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a_top, b_top = sorted((top(a), top(b)))
                root[b_top] = a_top
    return {i: top(i) for i in sets}


def shared_passages(seed, n):
    """Texts of which most is a passage that hundreds of them hold, some with a few words of their own."""
    r = random.Random(seed)
    passages = [r.choices(WORDS, k=70) for _ in range(3)]
    texts = {}
    for i in range(n):
        own = r.choices(WORDS, k=r.choice([0, 2, 4, 8, 16, 30]))
        parts = [own, *r.sample(passages, r.choice([1, 1, 1, 2]))]
        r.shuffle(parts)
        texts[i] = " ".join(w for p in parts for w in p)
    return texts


@pytest.mark.parametrize("block", [256, 12])
def test_a_passage_in_hundreds_of_documents(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = shared_passages(3, 700)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert got == least_linked({i: set(shingle_set(t).tolist()) for i, t in texts.items()})


@pytest.mark.parametrize("percent", [60, 80, 95, 100])
def test_linked_sets_share_an_equal_part(percent):
    r = np.random.default_rng(percent)
    for size in [1, 2, 3, 5, 9, 10, 40, 300, 2000]:
        for _ in range(60):
            a = np.unique(r.integers(0, 1 << 64, size, np.uint64))
            # as far apart as a link allows: some shingles dropped, others added
            dropped = r.integers(0, size * (100 - percent) // 100 + 1)
            added = (100 * (size - dropped) - percent * size) // percent
            b = np.unique(np.r_[r.permutation(a)[dropped:], r.integers(0, 1 << 64, max(added, 0), np.uint64)])
            shared = len(np.intersect1d(a, b))
            assert 100 * shared >= percent * (len(a) + len(b) - shared)
            assert len(np.intersect1d(ngram_join.equal_parts(a, percent), ngram_join.equal_parts(b, percent)))


def test_components_of_hubs_and_chains(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB", 5)
    monkeypatch.setattr(components, "HUBS", 20)
    r = random.Random(1)
    edges = [(100, i) for i in range(101, 160)] + [(i, i + 1) for i in range(200, 230)] + [(300, 300), (301, 302), (301, 302)]
    edges += [(r.randrange(400, 480), r.randrange(400, 480)) for _ in range(60)]
    want = {}
    for a, b in edges:
        if a != b:
            group = want.get(a, {a}) | want.get(b, {b})
            want |= dict.fromkeys(group, group)
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((i, min(group)) for i, group in want.items())
    assert components.components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_components_take_few_rounds(spark, monkeypatch):
    save, saved = components.save_table, []
    monkeypatch.setattr(components, "save_table", lambda df, name: saved.append(name) or save(df, name))
    stars = spark.range(1, 400).selectExpr("id a", "id % 7 - 7 b")
    assert {(r.node, r.root) for r in components.components(stars).collect()} == {
        (i, i % 7 - 7) for i in range(1, 400)} | {(i, i) for i in range(-7, 0)}
    assert len(saved) == 1  # nothing moves
    chain = spark.range(300).selectExpr("id a", "id + 1 b").coalesce(1)
    assert {(r.node, r.root) for r in components.components(chain).collect()} == {(i, 0) for i in range(301)}
    assert len(saved) == 3  # one task connects the whole chain


def test_one_document_of_each_group_stays(spark):
    texts = shared_passages(4, 60) | {90: None, 91: None, 92: "", 93: "one two", 94: "One two"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, node string")
    least = least_linked({i: set(shingle_set(t).tolist()) for i, t in texts.items()})
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_few_texts_are_shuffled_for_a_few_wanted_documents(spark):
    docs = spark.range(5000).selectExpr("cast(id - 50 as int) doc_id", "concat('text ', id) text").union(
        spark.createDataFrame([(7, "again"), (None, "no id")], "doc_id int, text string"))
    wanted = spark.createDataFrame([(i * 97 - 50, i) for i in range(50)] + [(7, 99), (99_999, 0)], "doc_id long, family int")
    likely = {r.doc_id for r in ngram_join.likely_rows(docs, wanted).collect()}
    assert {i * 97 - 50 for i in range(50)} | {7} <= likely and len(likely) < 700
    got = ngram_join.texts_of(docs, wanted).collect()
    assert sorted((r.doc_id, r.text, r.family) for r in got) == sorted(
        [(i * 97 - 50, f"text {i * 97}", i) for i in range(50)] + [(7, "text 57", 99), (7, "again", 99)])
    assert ngram_join.texts_of(docs, wanted.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1000, 1030, 1150, 1270, 2040, 2300, 5000])
def test_points_of_long_sets_are_short_and_find_links(size):
    r = np.random.default_rng(size)
    a = np.unique(r.integers(0, 1 << 64, size, np.uint64))
    others = [a[: size * 4 // 5 + 1], np.unique(r.integers(0, 1 << 64, size, np.uint64))]
    points = [ngram_join.group_counts(s) for s in (a, *others)]
    assert len(points[0]) <= max(256, size // 4)
    assert ngram_join.link_groups(points, 80).tolist() == [0, 0, 2]
