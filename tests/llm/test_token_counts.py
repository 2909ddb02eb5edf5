"""Token counts against the tokenizers library."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from dateledger.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    r = random.Random(5)
    signs = ["a", "B", "é", "ß", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c", "'s", "'LL", "1", "½", "漢", "🙂",
             "\u0301", "...", "<|endoftext|>", "<|end", "of", "text|>", "the", "ing", "aaaa", "=" * 9, "\u200d", "\x00"]
    yield from ["", " ", "a" * 5000, "=-" * 3000, "<|endoftext|>" * 3, " <|endoftext|> x  ", "ab" * 999 + " " * 999]
    yield from ("".join(r.choices(signs, k=r.randint(1, 40))) for _ in range(4000))


def test_equal_to_the_library(vocabulary):
    texts = list(odd_texts())
    counter = token_counts.TokenCounter(json.load(open(vocabulary, encoding="utf-8")))
    want = [len(e.ids) for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == want
    assert counter.count(texts[::-1]) == want[::-1]


def test_whole_table(spark, small, vocabulary):
    docs = small("documents").select("doc_id", "text").union(spark.createDataFrame([(-1, None), (-1, "")], "a long, b string"))
    library = Tokenizer.from_file(vocabulary)
    rows = {(r[0], r[1]) for r in docs.collect()}
    want = sorted((i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 512)
                  for i, t in rows)
    assert sorted(map(tuple, token_counts.token_report(docs, vocabulary).collect())) == want


def test_empty_table(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string, n_tokens int")
    assert token_counts.token_report(empty, vocabulary).collect() == []


def test_other_kinds_of_vocabulary_are_refused(vocabulary):
    spec = json.load(open(vocabulary, encoding="utf-8"))
    with pytest.raises(ValueError):
        token_counts.Merges(spec | {"normalizer": {"type": "Lowercase"}})
