"""The corpus pipeline on documents made for each of its steps; resampling and surrogates against plain versions."""

import math
import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from dateledger.llm import importance, surrogates
from dateledger.streaming.runtime import new_run_dir

WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_pipeline_keeps_clean_documents_and_nothing_else(spark):
    item = prose("item", 30)
    shared = "This line stands in many of the documents here"
    clean = {i: prose(i) for i in range(1, 7)}
    texts = clean | {
        10: "too short", 11: None, 12: "", 13: "again and again " * 60,
        20: prose(20, 200), 21: prose(20, 200) + " more", 22: prose(20, 200),
        40: f"{prose(40)} {item} {prose(41)}",
    } | {i: f"{prose(i)}\n{shared}" for i in range(30, 36)}
    want = clean | {20: texts[20], 35: texts[35]} | {i: prose(i) for i in range(30, 35)}

    folder = new_run_dir(spark, "test-pipeline")
    spark.createDataFrame([(i, t, "en", "x") for i, t in texts.items()], "doc_id long, text string, lang string, hits string") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = {r.doc_id: bytes(r.decoded).decode() for r in corpus_pipeline.run(spark, folder).collect()}
    assert got == want


def grams(text):
    """Bucket numbers of a text's words and word pairs, one by one."""
    found, before = [], None
    for word in (text or "").split():
        h = xxhash.xxh64_intdigest(word)
        found.append(h % importance.BUCKETS)
        if before is not None:
            pair = (before * 0x9E3779B97F4A7C15 + h) % 2**64
            found.append((pair ^ pair >> 32) % importance.BUCKETS)
        before = h
    return found


def test_resampling_weights_and_draw(spark):
    r = random.Random(9)
    texts = {i: r.choice([None, "", prose(i, r.randrange(1, 40)), "same words here"]) for i in range(400)}
    quality = {i: r.choice([0, 1]) for i in range(0, 400, 2)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame(list(quality.items()), "doc_id long, quality int")
    good = Counter(g for i, q in quality.items() if q for g in grams(texts[i]))
    every = Counter(g for t in texts.values() for g in grams(t))
    log = lambda counts, g: math.log((counts[g] + 1) / (counts.total() + importance.BUCKETS))
    got = {row.doc_id: row for row in importance.resample(table, labels, share=0.25).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert math.isclose(got[i].log_weight, sum(log(good, g) - log(every, g) for g in grams(text)), abs_tol=1e-6)
    best = sorted(got, key=lambda i: -got[i].sort_key)[:100]
    assert {i for i in got if got[i].kept} == set(best)
    # the noise is Gumbel noise: mean 0.577, standard deviation 1.28
    noise = [row.sort_key - row.log_weight for row in got.values()]
    assert abs(sum(noise) / len(noise) - 0.577) < 0.3 and len(set(noise)) > 390


def test_surrogates_over_a_table(spark):
    r = random.Random(4)
    # all personal data here is made up for the test
    pool = [f"{a}.{b}@mail.example.com" for a in ("ann", "bob", "eve") for b in ("x", "yy")]
    pool += [f"+1 (555) 010-{n}" for n in (7001, 7002, 7479)] + ["10.0.0.1", "10.0.0.2", "192.168.7.9"]
    start, middle, end = "then we saw ", " and after it ", " at last"
    held = {i: r.choices(pool, k=r.randrange(4)) for i in range(120)}
    text = lambda parts: start + middle.join(parts) + end
    table = spark.createDataFrame([(i, text(parts)) for i, parts in held.items()] + [(500, None), (501, "")],
                                  "doc_id long, text string")
    got = {row.doc_id: row for row in surrogates.replace_personal_data(table, "a test key").collect()}
    assert (got[500].text, got[500].n_entities, got[501].text) == (None, 0, "")
    given = {}
    for i, parts in held.items():
        assert got[i].n_entities == len(parts)
        inner = got[i].text.removeprefix(start).removesuffix(end)
        new = inner.split(middle) if parts else []
        assert text(new) == got[i].text and len(new) == len(parts)      # nothing but the entities changes
        for old, surrogate in zip(parts, new):
            assert given.setdefault(old, surrogate) == surrogate        # the same person stays the same
    assert len(set(given.values())) == len(given) == len(pool)
    form = lambda s: re.sub("[0-9]", "0", re.sub("[a-z]", "a", s))
    for old, new in given.items():
        assert old != new and (form(old) == form(new) or re.fullmatch(r"(\d+\.){3}\d+", new))
    other = surrogates.replace_personal_data(table, "another key").filter(F.col("n_entities") > 0)
    assert all(row.text != got[row.doc_id].text for row in other.collect())
