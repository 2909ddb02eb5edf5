"""The filter audit against running every order of the filters on every document."""

import re
from collections import Counter
from itertools import permutations

from dateledger.llm import filter_audit


def plain(docs, labels):
    """All rows of the audit, by applying the filters one after the other."""
    labels = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": i > first[text]}
        fails.append((part or "", {c for c in failed if failed[c]}, *labels.get(i, (False, False))))
    rows, shapley = {}, Counter()
    for part in {f[0] for f in fails}:
        own = [f[1:] for f in fails if f[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, c in enumerate(order, 1):
                gone = [d for d in left if c in d[0]]
                left = [d for d in left if c not in d[0]]
                shapley[part, c] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), sum(c in d[0] for d in own) - len(gone), sum(d[0] == {c} for d in own),
                    sum(d[1] for d in gone), sum(d[2] for d in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def check(documents, labels):
    got = filter_audit.audit(documents, labels).collect()
    docs = [tuple(r) for r in documents.select("doc_id", "text", "source").collect()]
    want = plain(docs, [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
    return want


def test_whole_table(small):
    assert len(check(small("documents"), small("labels"))) % 600 == 0


def test_odd_rows(spark):
    good = " ".join(f"w{i}" for i in range(250))
    docs = [(1, None, None), (2, "", ""), (3, good, "a"), (4, good, "b"), (5, good.upper(), "b"), (6, good + " #", "a"),
            (7, "A B " * 300, "a"), (8, good.replace(" ", "\x0b"), "a"), (9, good.replace(" ", "\u00a0"), "b"), (0, good, "z")]
    documents = spark.createDataFrame([(*d, 7, 1) for d in docs], "doc_id long, text string, source string, good int, mask int")
    labels = spark.createDataFrame([(3, 1, None), (4, 1, 1), (6, 0, 1), (7, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    check(documents, labels)


def test_repeated_rows_are_copies(spark):
    documents = spark.createDataFrame([(1, "x", "s")] * 3, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = {(r.filter_order, r.step): r for r in filter_audit.audit(documents, labels).collect()}
    assert (rows["EABCD", 1].kept, rows["EABCD", 1].removed) == (1, 2)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(empty, labels).collect() == []
