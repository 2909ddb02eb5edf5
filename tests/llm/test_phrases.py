"""Collocations against a count of all phrases in plain Python."""

import re
from collections import Counter

import pytest

from dateledger.llm import phrases


def plain(rows, top, support=10, covered=50):
    """``lang -> rows`` by counting every phrase of every text."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = {}
    for lang, f in counts.items():
        found = []
        often = [p for p in f if f[p] >= support]
        longer = Counter()
        for p in often:
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], f[p])
        for p in often:
            if len(p) > 1 and not (longer[p] and 100 * longer[p] >= covered * f[p]):
                cut = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                l, r = f[p[:cut[1]]], f[p[cut[1]:]]
                found.append((-cut[0], -f[p], " ".join(p).encode(), l, r))
        out[lang] = [(i + 1, p.decode(), -a, l, r, totals[lang], -s)
                     for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return out


def check(spark, rows, parts=3, top=2000, **options):
    df = spark.createDataFrame(rows, "lang string, text string").repartition(parts)
    got = {}
    for r in phrases.collocations(df, top=top, **options).orderBy("lang", "rank").collect():
        got.setdefault(r["lang"], []).append(tuple(r[c] for c in ("rank", "phrase", "a", "l", "r", "n", "score")))
    want = {lang: found for lang, found in plain(rows, top, **options).items() if found}
    assert got == want
    return got


ODD = [(None, None), ("en", ""), ("en", " \t . ,\n"), (None, "x y. " * 12), ("und", "X\ty " * 3), ("en", "a a a a " * 9),
       ("en", "New York\x0bnew york;NEW YORK! " * 7), ("fr", "lé É lé É \x00 \x1c   " * 11),
       ("de", "eins zwei drei " * 30), ("de", "zwei drei vier, " * 12), ("es", "uno dos")]


@pytest.mark.parametrize("parts", [1, 7])
def test_odd_texts(spark, parts):
    got = check(spark, ODD * 2, parts)
    assert "es" not in got and got["und"][0][1] == "x y"


def test_whole_table_with_small_shards(spark, small, monkeypatch):
    rows = [(r["lang"], r["text"]) for r in small("documents").collect()]
    got = check(spark, rows)
    assert len(got) >= 4
    # counting in short stretches finds each phrase once
    shard = phrases.Shard(3)
    monkeypatch.setattr(phrases, "SLICE", 50)
    monkeypatch.setattr(phrases, "WINDOW", 7)
    for words in phrases.pieces([t.encode() for _, t in rows[:40] if t]):
        for at in range(0, len(words), 7):
            shard.add("en", words[at:at + 9], 7)
    keys, counts = phrases._sum(shard.found["en"])
    whole = Counter()
    for _, text in rows[:40]:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = piece.split()
            whole.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    assert sum(counts) == sum(whole.values())


def test_only_the_first_of_each_language(spark, small):
    rows = [(r["lang"], r["text"]) for r in small("documents").collect()]
    check(spark, rows, top=5, support=4, covered=80)


def test_counts_beyond_64_bits(spark):
    df = spark.createDataFrame([(3_000_000_000, 3_000_000_001, 3_000_000_007)], "a long, l long, r long")
    a, l, r = 3_000_000_000, 3_000_000_001, 3_000_000_007
    assert df.select(phrases.score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (l * r)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, text string, rank int, score string")
    assert phrases.collocations(empty).collect() == []
