"""Phrases whose words occur together more often than apart, per language.

The corpus is mined in shards, as SON does: a phrase that reaches ``support`` in
the whole corpus reaches its share of it in at least one shard.

1. Each task gathers its documents into shards of bounded size, and counts all
   words and word pairs of a shard completely.  Those that reach the shard's share
   of the support, by its part of the language's documents, go on as 64-bit hashes.
2. The union of the shards' lists is cut to what can still reach the support: the
   counts reported, plus the most that shards which did not report can hold.  The
   rest are candidates, marked in a bitmap of fixed size.
3. A second pass counts the candidates exactly, by their text.  A longer phrase is
   a candidate if all its word pairs are.  A false mark in the bitmap only adds a
   phrase that falls out here.

A phrase can be cut in two after any of its words.  A cut scores ``SCALE * a * a /
(l * r)``, rounded down, from the counts of the phrase and its two parts; the
lowest score counts.

Defined results: null texts are empty, and texts without words add nothing.
Documents without a language belong to ``und``.  Repeated rows count again.  Ties
go to the more frequent phrase, then to the phrase that comes first in byte order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateledger.llm.common import save_table

SCALE = 1_000_000
SUPPORT = 10
NO_LANGUAGE = "und"

#: A phrase is one 63-bit number: this many bits for each of up to three words.
BITS = 21
LONGEST = 63 // BITS

#: Bytes of text that are split at once, words counted at once, and the words and phrases that end a shard.
SLICE = 1 << 21
WINDOW = 1 << 18
SHARD_WORDS = 1 << 18
SHARD = 1 << 21

#: Documents that a task reads at once.
DOCUMENTS = 500

BITMAP = 1 << 27
SALTS = 8

#: A hash holds the language's own hash above this many bits, so what a shard may hide is summed per language.
#: Languages that share a value only get more candidates.
LANGUAGE_AT = 52

#: Stands for a sign between two pieces; UTF-8 never holds it.
BREAK = b"\xff"
SIGNS = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256)).lower()


def pieces(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The words of all texts in order, with ``BREAK`` between pieces, some megabytes at a time."""
    whole = BREAK.join(texts).translate(SIGNS)
    at = 0
    while at < len(whole):
        end = len(whole)
        if end - at > SLICE and (end := whole.rfind(BREAK, at, at + SLICE)) <= at:
            end = whole.find(BREAK, at + SLICE)
            end = len(whole) if end < 0 else end
        yield whole[at:end].replace(BREAK, b" \xff ").split()
        at = end + 1


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two 64-bit numbers in this order."""
    h = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(29))


class Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _language(name: str) -> int:
    return xxhash.xxh64_intdigest(name.encode()) >> LANGUAGE_AT << LANGUAGE_AT


class Candidates:
    """A bitmap of phrase hashes."""

    def __init__(self, words: np.ndarray, values: np.ndarray):
        self.bits = np.zeros(BITMAP >> 6, np.uint64)
        self.bits[words] = values.view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(BITMAP - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


class Shard:
    """Counts of all phrases in a run of documents, per language.

    Without ``candidates`` these are words and pairs, with them all phrases up to
    ``longest`` words that can be candidates.
    """

    def __init__(self, longest: int, candidates: Candidates | None = None):
        self.longest, self.candidates = longest, candidates
        self.clear()

    def clear(self) -> None:
        self.number = Numbers({BREAK: 0})
        self.hashes = np.zeros(1, np.uint64)
        self.found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.documents: dict[str, int] = {}
        self.size = 0

    def full(self) -> bool:
        return self.size > SHARD or len(self.number) > SHARD_WORDS

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        known = len(self.number)
        ids = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if len(self.number) > known:
            new = list(islice(self.number, known, None))
            self.hashes = np.concatenate([self.hashes, np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new))])
        return ids

    def hash(self, lang: str, keys: np.ndarray) -> np.ndarray:
        """Hashes of words and pairs, the same in every shard; none has only the language's bits."""
        low = np.int64((1 << BITS) - 1)
        own = np.array([_language(lang)], np.uint64)
        mixed = _mix(_mix(own, self.hashes[keys >> BITS & low]), self.hashes[keys & low])
        return np.maximum(mixed >> np.uint64(64 - LANGUAGE_AT), np.uint64(1)) | own

    def add(self, lang: str, words: list[bytes], starts: int) -> None:
        """Count the phrases that start at the first ``starts`` words."""
        ids = self._numbers(words)
        keys, fits = ids, ids > 0
        found = [keys[:starts][fits[:starts]]]
        allowed = None
        for length in range(2, self.longest + 1):
            fits = fits[:-1] & (ids[length - 1:] > 0)
            keys = keys[:-1] << BITS | ids[length - 1:]
            if self.candidates and length == 2:
                allowed = fits.copy()
                allowed[fits] = self.candidates.holds(self.hash(lang, keys[fits]))
            if allowed is not None:
                fits = fits & allowed[length - 2:]
            found.append(keys[:starts][fits[:starts]])
        self.found.setdefault(lang, []).append(np.unique(np.concatenate(found), return_counts=True))
        self.size += len(self.found[lang][-1][0])
        if self.full():
            self.found = {name: [_sum(parts)] for name, parts in self.found.items()}
            self.size = sum(len(parts[0][0]) for parts in self.found.values())

    def texts(self, keys: np.ndarray) -> pa.Array:
        """The phrases as text, words joined by a blank."""
        words, low = pa.array(list(self.number), pa.binary()), (1 << BITS) - 1
        out = words.take(pa.array(keys & low))
        for place in range(1, self.longest):
            ids = keys >> BITS * place & low
            longer = pc.binary_join_element_wise(words.take(pa.array(ids)), out, pa.scalar(b" ", pa.binary()))
            out = pc.if_else(pa.array(ids > 0), longer, out)
        return out.cast(pa.string())


def _sum(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([c for _, c in parts])[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def shards(batches: Iterator[pa.RecordBatch], longest: int, candidates: Candidates | None = None) -> Iterator[Shard]:
    """Gather batches with columns ``lang, text`` into shards; each is emptied for the next one."""
    shard = Shard(longest, candidates)
    for b in (whole.slice(at, DOCUMENTS) for whole in batches for at in range(0, whole.num_rows, DOCUMENTS)):
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary()).to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            # the documents count for the shard in which their first words are
            share = len(texts)
            for words in pieces(texts):
                for at in range(0, len(words), WINDOW):
                    if shard.full():
                        yield shard
                        shard.clear()
                    shard.documents[lang] = shard.documents.get(lang, 0) + share
                    share = 0
                    shard.add(lang, words[at:at + WINDOW + longest - 1], WINDOW)
    yield shard


def local_support(documents: int, total: int, support: int) -> int:
    """The least count in a shard with ``documents`` of ``total`` that the support asks for, 1 at least."""
    return max(1, -(-support * documents // max(total, 1)))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))


def find_candidates(documents: DataFrame, support: int = SUPPORT) -> Candidates:
    """Words and pairs that can occur ``support`` times in their language."""
    texts = _texts(documents)
    totals = texts.sparkSession.sparkContext.broadcast(
        {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()})

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, 2):
            for lang, parts in shard.found.items():
                keys, counts = _sum(parts)
                less = local_support(shard.documents.get(lang, 0), totals.value[lang], support) - 1
                often = counts > less
                # the row with the language's bits alone tells how much a phrase may have here without being reported
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array([_language(lang)], np.uint64).view(np.int64)), pa.array([less])], ["hash", "beyond"])
                hashes, beyond = shard.hash(lang, keys[often]).view(np.int64), counts[often] - less
                for at in range(0, len(hashes), WINDOW):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[at:at + WINDOW]), pa.array(beyond[at:at + WINDOW])], ["hash", "beyond"])

    union = save_table(texts.mapInArrow(mine, "hash long, beyond long")
                       .groupBy("hash").agg(F.sum("beyond").alias("beyond")), "local-phrases")
    own = f"shiftright(hash, {LANGUAGE_AT})"
    is_language = F.expr(f"shiftleft({own}, {LANGUAGE_AT}) = hash")
    unseen = union.filter(is_language).select(F.expr(own).alias("language"), F.col("beyond").alias("unseen"))
    marks = (union.filter(~is_language).withColumn("language", F.expr(own)).join(F.broadcast(unseen), "language")
             .filter(F.col("beyond") + F.col("unseen") >= support)
             .groupBy(F.shiftright(F.col("hash").bitwiseAND(BITMAP - 1), 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow())
    return Candidates(marks["word"].to_numpy(), marks["bits"].to_numpy())


def count_phrases(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, n`` for all words and phrases that occur ``support`` times or more.

    The row without a phrase counts all words of the language.
    """
    if not 2 <= longest <= LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST} words")
    candidates = documents.sparkSession.sparkContext.broadcast(find_candidates(documents, support))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, longest, candidates.value):
            for lang, parts in shard.found.items():
                keys, counts = _sum(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([None], pa.string()), pa.array([counts[keys >> BITS == 0].sum()])],
                    ["lang", "phrase", "n"])
                likely = (keys >> BITS > 0) | candidates.value.holds(shard.hash(lang, keys))
                keys, counts = keys[likely], counts[likely]
                for at in range(0, len(keys), WINDOW):
                    some = keys[at:at + WINDOW]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(some)), shard.texts(some), pa.array(counts[at:at + WINDOW])],
                        ["lang", "phrase", "n"])

    return (_texts(documents).mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= support) | F.col("phrase").isNull()))


def _attach(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Add the count of the phrase in column ``part``; words that begin or end very many phrases are salted."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)).cast("int"))
    parts = counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return salted.join(parts, ["lang", part, "salt"]).drop("salt")


def score(a: str, l: str, r: str) -> Column:
    """Score of a cut from the columns with its counts; decimals hold products beyond 64 bits."""
    a, l, r = (f"cast({name} as decimal(15, 0))" for name in (a, l, r))
    return F.expr(f"cast({SCALE} as decimal(7, 0)) * ({a} * {a}) div ({l} * {r})")


def collocations(documents: DataFrame, top: int = 2000, support: int = SUPPORT, longest: int = LONGEST,
                 covered: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the lowest-scoring cut, ``n``
    all words of the language.  A phrase is left out if a longer one that holds it
    occurs at least ``covered`` percent as often.
    """
    counts = save_table(count_phrases(documents, support, longest), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumns({"left": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "),
                           "right": F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")})
    cut = _attach(_attach(cut, counts, "left", "l"), counts, "right", "r")
    scored = (cut.withColumn("score", score("a", "l", "r")).groupBy("lang", "phrase")
              .agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.expr("""filter(flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), at -> array_join(slice(words, at, length), ' ')))),
        part -> part <> phrase)""")
    longer = (phrases.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = (scored.join(longer, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).drop("longer"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return (ranked.join(F.broadcast(counts.filter("phrase is null").select("lang", "n")), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
