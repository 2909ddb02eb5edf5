"""Find documents that contain benchmark items, up to a budget of edits.

An item of ``m`` characters may differ from its passage in ``k`` edits.  Cut
into ``k + 1`` pieces, at least one piece must then occur unchanged, so an
exact multi-string search over the documents finds every candidate place.  Each
place is verified with Myers' bit-parallel edit distance.  Case and runs of
white space are levelled out on both sides.

Items go to the workers in blocks of bounded size, so no message and no list in
the driver grows with their number.  A worker builds the search of each block once
and keeps it, so its memory grows with the benchmark, never with the documents.

Defined results: null or blank items match nothing; null or empty documents
match nothing; items with equal text are all reported; repeated document rows
are reported once each.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger.llm.common import free_name

ITEMS_PER_BLOCK = 5_000
EDIT_SHARE = 0.05
HITS = "array<struct<item_id: bigint, edits: int>>"


def level(text: str | None) -> str:
    """Lower case, one blank for each run of white space."""
    return " ".join((text or "").lower().split())


def cut(item: str, edits: int) -> Iterator[tuple[int, str]]:
    """Start and text of ``edits + 1`` pieces of nearly equal length."""
    n = edits + 1
    bounds = [len(item) * i // n for i in range(n + 1)]
    return ((a, item[a:b]) for a, b in zip(bounds, bounds[1:]))


def best_distance(pattern: str, text: str) -> int:
    """Least edit distance between ``pattern`` and any substring of ``text`` (Myers, one bit per character)."""
    m = len(pattern)
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    every, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score = every, 0, m
    best = m
    for c in text:
        eq = masks.get(c, 0)
        xv = eq | minus
        xh = (((eq & plus) + plus) ^ plus) | eq
        up = minus | ~(xh | plus) & every
        down = plus & xh
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1 & every, down << 1 & every
        plus = down | ~(xv | up) & every
        minus = up & xv
    return best


class Finder:
    """Searches texts for a block of items ``(item_id, text)``."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items = [(i, t, int(len(t) * edit_share)) for i, raw in items if (t := level(raw))]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, edits) in enumerate(self.items):
            for start, piece in cut(text, edits):
                places[piece].append((n, start))
        self.search = ahocorasick.Automaton()
        for piece, where in places.items():
            self.search.add_word(piece, (len(piece), where))
        self.search.make_automaton()

    def find(self, raw: str | None) -> list[tuple[int, int]]:
        """``(item_id, edits)`` of every item that the text contains."""
        text = level(raw)
        if not self.items or not text:
            return []
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, where) in self.search.iter(text):
            for n, offset in where:
                start = end + 1 - length - offset
                _, item, edits = self.items[n]
                if found.get(n) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                if text.startswith(item, max(start, 0)):
                    found[n] = 0
                    continue
                window = text[max(0, start - edits):start + len(item) + edits]
                if (d := best_distance(item, window)) <= min(edits, found.get(n, edits)):
                    found[n] = d
        return [(self.items[n][0], d) for n, d in sorted(found.items())]


_finders: dict[tuple[str, int], Finder] = {}


def finder(run: str, block: int, items: list[tuple[int, str]], edit_share: float) -> Finder:
    """The search of one block of items, built once per worker; those of other runs are let go."""
    if (run, block) not in _finders:
        for other in [key for key in _finders if key[0] != run]:
            del _finders[other]
        _finders[run, block] = Finder(items, edit_share)
    return _finders[run, block]


def item_blocks(benchmark: DataFrame, size: int = ITEMS_PER_BLOCK) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of about ``size``, one list in memory at a time."""
    items = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    blocks = -(-items.count() // size)
    for b in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b) if blocks > 1 else items
        yield [tuple(r) for r in part.collect()]


def _search(text: Column, spark: SparkSession, run: str, block: int, items: list[tuple[int, str]],
            edit_share: float) -> Column:
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(HITS)
    def found(texts: pa.Array) -> pa.Array:
        search = finder(run, block, shared.value, edit_share)
        rows = [[{"item_id": i, "edits": d} for i, d in search.find(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    return found(text)


def contained_items(text: Column, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                    block_items: int = ITEMS_PER_BLOCK) -> Column:
    """Array of ``item_id, edits`` for the items that each text contains."""
    run = uuid.uuid4().hex
    return F.concat(F.array().cast(HITS), *[
        _search(text, benchmark.sparkSession, run, n, items, edit_share)
        for n, items in enumerate(item_blocks(benchmark, block_items))])


def find_contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``doc_id, item_id, edits`` for every benchmark item that a document contains."""
    hits = contained_items(F.col("text"), benchmark, edit_share)
    return (documents.select("doc_id", hits.alias("hits"))
            .select("doc_id", F.explode_outer("hits").alias("hit")).filter(F.col("hit").isNotNull())
            .select("doc_id", "hit.item_id", "hit.edits"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Documents, with all their columns, that contain no benchmark item."""
    hits = free_name(documents, "hits")
    return (documents.withColumn(hits, contained_items(F.col("text"), benchmark, edit_share))
            .filter(F.size(hits) == 0).drop(hits))
