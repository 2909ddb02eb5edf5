"""Token counts of texts under a byte-level BPE vocabulary in a ``tokenizers`` JSON file.

Texts are split by the vocabulary's pattern.  The pieces not seen before are laid
out as one ragged numpy array of symbols, and merged in rounds: in every round each
piece merges its lowest-ranked pair, everywhere it stands, and all pieces do so at
once.  A merge only makes pairs of higher rank, so the rounds give the same symbols
as merging one pair at a time.  What is left is counted; no ids are kept.

The file's special tokens count as one where they stand in a text, as the library
has it by default; none are added.

Defined results: null and empty texts have no bytes and no tokens.  Every row is
counted for itself, repeated ones too.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes merged at once, and words whose counts a worker keeps.
TOGETHER = 1 << 20
CACHED_WORDS = 500_000
LONGEST_CACHED = 64


def byte_letters() -> list[str]:
    """The letter that stands for each byte value: printable ones for themselves, the others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Merges:
    """The merge table of a vocabulary, as sorted arrays."""

    def __init__(self, spec: dict):
        model, pre = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or pre["type"] != "ByteLevel" or spec["normalizer"] or model.get("ignore_merges") \
                or pre["add_prefix_space"] or not pre.get("use_regex", True):
            raise ValueError("not a plain byte-level BPE vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings aren't supported")
        ids = model["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.of_byte = np.array([ids[c] for c in byte_letters()], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.result = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; pairs that don't merge get the number of merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], len(self.keys))

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols are left of each piece."""
        left = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), left)
        never = len(self.keys)
        while len(symbols):
            rank = np.full(len(symbols), never)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.rank(symbols[:-1], symbols[1:]), never)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(owner)]))
            at = np.flatnonzero((rank == lowest) & (rank < never))
            # in a run of one letter the pairs overlap: every second one merges
            place = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
            at = at[(place - run) % 2 == 0]
            symbols[at] = self.result[rank[at]]
            left -= np.bincount(owner[at], minlength=len(left))
            stays = lowest < never
            stays[at + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return left


class TokenCounter:
    """Counts tokens of texts, with a cache of words seen lately.

    A piece of the pattern never runs on across a blank that follows a word, so
    texts are cut there and most words need no second look.  Texts with white space
    on both sides of a blank go through the pattern whole.
    """

    def __init__(self, spec: dict, pattern: str = PATTERN):
        self.merges = Merges(spec)
        self.pieces = regex.compile(pattern).findall
        self.crosses = regex.compile(r"\s (?!\S)").search
        self.special = regex.compile("|".join(map(regex.escape, self.merges.special)) or r"(?!)")
        self.seen: dict[str, int] = {}

    def _learn(self, words: list[str]) -> list[int]:
        """Tokens of each word or text that is read for itself."""
        found = [[p.encode() for p in self.pieces(w)] for w in words]
        flat = [p for ps in found for p in ps]
        ends = np.cumsum([0, *map(len, flat)])
        counts, at = [np.zeros(1, np.int64)], 0
        while at < len(flat):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + TOGETHER, "right")) - 1)
            counts.append(self.merges.count(flat[at:to]))
            at = to
        total = np.cumsum(np.concatenate(counts))
        return np.diff(total[np.cumsum([0, *map(len, found)])]).tolist()

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text."""
        whole, own, words = [], [], []
        added = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = self.special.split(text or "")
            added[i] = len(parts) - 1
            for part in parts:
                first, *others = [part] if self.crosses(part) else part.split(" ")
                whole.append(first)
                own.append(i)
                words.append(others)
        new = set().union(*words).difference(self.seen)
        if len(self.seen) + len(new) > CACHED_WORDS:
            self.seen.clear()
            new = set().union(*words)
        new = list(new)
        self.seen.update(zip(new, self._learn([" " + w for w in new])))
        in_words = [sum(map(self.seen.__getitem__, ws)) for ws in words]
        for w in new:
            if len(w) > LONGEST_CACHED:
                del self.seen[w]
        np.add.at(added, own, np.array(in_words, np.int64) + np.array(self._learn(whole), np.int64))
        return added.tolist()


_counters: dict[int, TokenCounter] = {}


def _counter(shared) -> TokenCounter:
    """The counter of a broadcast vocabulary, built once in each worker process."""
    key, text = shared.value
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(json.loads(text))
    return _counters[key]


def n_tokens(text: Column, spark: SparkSession, vocabulary: str) -> Column:
    """Tokens of each text; ``vocabulary`` is the path of the JSON file (1 to 2 MB, broadcast)."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    Merges(json.loads(spec))
    shared = spark.sparkContext.broadcast((hash(spec), spec))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared)
        out = []
        for at in range(0, len(texts), 1000):
            out += counter.count(texts[at:at + 1000].to_pylist())
        return pa.array(out, pa.int64())

    return count(text)


def token_report(documents: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` per document."""
    tokens = n_tokens(F.col("text"), documents.sparkSession, vocabulary)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (documents.select("doc_id", n_bytes.alias("n_bytes"), tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
