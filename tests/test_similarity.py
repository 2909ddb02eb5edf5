import difflib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dateledger.functions.similarity import (
    lev_similarity, py_sequence_ratio, py_weighted_ratio, sequence_ratio,
    letter_bound, numbered_letters, partial_ratio, token_set_ratio, token_sort_ratio, weighted_ratio,
)
from dateledger.operators.reconcile import similar_names


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcde", max_size=12), st.text(alphabet="abcde", max_size=12))
def test_sequence_ratio_matches_difflib(a, b):
    assert py_sequence_ratio(a, b) == difflib.SequenceMatcher(None, a, b).ratio()
    # the bound by common characters, used to prune candidate pairs, never cuts a real score
    common = (Counter(a) & Counter(b)).total()
    assert py_sequence_ratio(a, b) <= (2 * common / (len(a) + len(b)) if a or b else 1.0)


def test_sequence_ratio_udf_and_order(spark):
    df = spark.createDataFrame([("mysore", "mysuru"), ("", ""), ("abcd", "bcda"), ("x", None)], "a string, b string")
    got = [r[0] for r in df.select(sequence_ratio("a", "b")).collect()]
    assert abs(got[0] - 2 * 4 / 12) < 1e-12
    assert got[1] == 1.0
    assert got[2] == difflib.SequenceMatcher(None, "abcd", "bcda").ratio()
    assert got[3] is None


def test_lev_similarity_matches_python(spark):
    pairs = [("kitten", "sitting"), ("", ""), ("", "ab"), ("flaw", "lawn"), ("same", "same")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(lev_similarity("a", "b")).collect()]
    want = [1.0 if not a and not b else 1 - lev(a, b) / max(len(a), len(b)) for a, b in pairs]
    assert got == want


def test_letter_bound(spark):
    pairs = [("kitten", "sitting"), ("", ""), ("", "ab"), ("aab", "abb"), ("😀é", "é😀"), ("same", "same")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(letter_bound(numbered_letters("a"), numbered_letters("b"))).collect()]
    assert got == [2 * 4 / 13, 1.0, 0.0, 2 * 2 / 6, 1.0, 1.0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_index_finds_all_names_that_reach_the_threshold(spark, threshold):
    rng = random.Random(5)
    names = ["", "a", "aaaa", "aaaaa", "é", None] + ["".join(rng.choices("aabcde é", k=rng.randint(1, 10))) for _ in range(150)]
    made = spark.createDataFrame([(rng.choice(["01", "02"]), n) for n in names], "state_code string, norm_name string")
    sources = made.withColumnRenamed("norm_name", "src_norm")
    found = [tuple(r) for r in similar_names(sources, made, threshold).collect()]
    held = {tuple(r) for r in made.collect() if r.norm_name is not None}
    assert len(found) == len(set(found))
    common = lambda a, b: 2 * (Counter(a) & Counter(b)).total() / (len(a) + len(b)) if a or b else 1.0
    assert set(found) == {(s, a, b) for s, a in held for t, b in held if s == t and common(a, b) >= threshold}


def test_weighted_ratio_published_examples():
    assert round(py_weighted_ratio("this is a test", "this is a test!"), 2) == 96.55
    assert partial_ratio("this is a test", "this is a test!") == 100.0
    assert token_sort_ratio("fuzzy wuzzy was a bear", "wuzzy fuzzy was a bear") == 100.0
    assert token_set_ratio("fuzzy was a bear", "fuzzy fuzzy was a bear") == 100.0
    assert py_weighted_ratio("", "abc") == 0.0
    assert py_weighted_ratio("Chittoor", "Chittoor") == 100.0
    # a long string containing the short one scores by the scaled partial ratio
    assert py_weighted_ratio("Nellore", "Sri Potti Sriramulu Nellore") == 90.0


def test_weighted_ratio_udf(spark):
    df = spark.createDataFrame([("this is a test", "this is a test!"), (None, "x")], "a string, b string")
    got = [r[0] for r in df.select(weighted_ratio(F.col("a"), F.col("b"))).collect()]
    assert round(got[0], 2) == 96.55 and got[1] is None
