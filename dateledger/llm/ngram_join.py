"""Similarity join of documents on the Jaccard overlap of their word shingles.

Two documents link when their sets of five-word shingles overlap by the given
percentage of the union.  No link is lost, and nothing is estimated:

1. Documents with equal sets are taken together; the join runs on distinct sets.
2. A set of ``n`` shingles meets another one only if they share one of its
   ``n - ceil(n * percent) + 1`` first shingles in a common order.  Shingles of
   many documents come last in that order, the most common ones at the very end.
   Sets that share such a shingle form a block.  Where a block is large all the
   same, its sets are dealt into blocks anew, by equal parts of several shingles.
3. The shingles of a set are hashed into groups, and the group counts are a
   point.  An R-tree over the points of a block finds which sets can link at
   all: the sum of the coordinate minima bounds the overlap from above.
4. What may link is gathered in families.  A family is cut into tiles of
   bounded size, where an R-tree search and the exact overlap decide.  Some sets
   of a family visit all of its tiles, so that the tiles' results meet.  A second
   pass compares those sets that did not join the family's main group with the
   rest: their points look for sets of similar size that they can link with, and
   only where there are some do the texts follow.  No task holds a whole large
   family, and no step lists all its pairs.

Defined results: null and blank texts have an empty set and link with nothing.
Texts of fewer than five words have one shingle, their whole word sequence.
Rows that repeat an id count as one document.  Sets and shingles are compared
by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateledger.llm.common import runs, save_table, shingle_set
from dateledger.llm.components import components, contract

GROUPS = 32
LEAF = 16
TILE = 192
BLOCK = 256
VISITORS = 8
FREQUENT_SHARE = 0.0003
MAX_FREQUENT = 65_536
SAMPLE = 16
MAX_PASSAGES = 1 << 22
LONG = 1024
MAX_BITS = 26


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its shingles fall into each hash group.

    The number of groups, a power of two, grows with the set, so that long
    unrelated sets stay apart; sets that can link differ by a factor of two at most.
    A group holds four shingles or fewer on average, or eight in sets of ``LONG`` shingles
    or more, whose counts vary less.  So a byte is enough for its count.
    """
    n = len(shingles)
    groups = max(GROUPS, 1 << (min(n, LONG - 1) // 4).bit_length(), 1 << (n // 8).bit_length())
    counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    if counts.max(initial=0) > 255:
        raise OverflowError("too many shingles share a hash group")
    return counts.astype(np.uint8)


def fold(point: np.ndarray, groups: int) -> np.ndarray:
    """The same point with fewer groups."""
    return point.reshape(-1, groups).sum(axis=0, dtype=np.int64)


def among(values: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Which values the sorted ``pool`` holds."""
    return pool[np.minimum(np.searchsorted(pool, values), len(pool) - 1)] == values if len(pool) else \
        np.zeros(len(values), bool)


class CountTree:
    """R-tree over group counts, packed by set size.

    A node keeps the greatest count of each group below it and the least set
    size; both give the greatest overlap that a set below it can have.
    """

    def __init__(self, points: np.ndarray, percent: int):
        sizes = points.sum(axis=1)
        self.order = np.argsort(sizes, kind="stable")
        self.percent = percent
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > LEAF:
            high, least = self.levels[-1]
            cuts = np.arange(0, len(high), LEAF)
            self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: np.ndarray) -> np.ndarray:
        """Rows whose overlap with ``point`` may reach the percentage."""
        size = point.sum()
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, least = self.levels[depth]
            bound = np.minimum(high[at], point).sum(axis=1)
            at = at[bound * (100 + self.percent) >= self.percent * (least[at] + size)]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


class PointIndex:
    """One R-tree for each number of groups, over the points with that many groups or twice as many."""

    def __init__(self, points: list[np.ndarray], percent: int):
        self.points = points
        self.groups = np.array([len(p) for p in points])
        self.trees = {}
        for g in np.unique(self.groups).tolist():
            rows = np.flatnonzero((self.groups == g) | (self.groups == 2 * g))
            self.trees[g] = rows, CountTree(np.array([fold(points[r], g) for r in rows]), percent)

    def search(self, row: int) -> np.ndarray:
        """Rows that may link with ``row``."""
        point, g = self.points[row], len(self.points[row])
        rows, tree = self.trees[g]
        near = rows[tree.search(point)]
        if g // 2 in self.trees:
            rows, tree = self.trees[g // 2]
            less = rows[tree.search(fold(point, g // 2))]
            near = np.concatenate([near, less[self.groups[less] < g]])
        return near


def link_groups(points: list[np.ndarray], percent: int, sets: list[np.ndarray] | None = None,
                known: np.ndarray | None = None) -> np.ndarray:
    """Label the rows by connected group; the label is the group's first row.

    Without ``sets`` rows connect where the bound of their points allows a link,
    with ``sets`` where the exact overlap makes one.  Rows of equal ``known``
    label are connected from the start.  Each row is compared only with rows
    not reached yet, so a dense group costs far fewer comparisons than its pairs.
    """
    n = len(points)
    index = PointIndex(points, percent)
    label = np.full(n, -1)
    for first in range(n):
        if label[first] >= 0:
            continue
        label[first] = first
        todo = [first]
        while todo:
            row = todo.pop()
            found = []
            if known is not None:
                found.append(np.flatnonzero((known == known[row]) & (label < 0)))
                label[found[0]] = first
            near = index.search(row)
            near = near[label[near] < 0]
            if sets is not None and len(near):
                lengths = np.array([len(sets[i]) for i in near])
                every, own = np.concatenate([sets[i] for i in near]), sets[row]
                shared = np.add.reduceat(among(every, own), np.r_[0, np.cumsum(lengths)[:-1]], dtype=np.int64)
                near = near[shared * (100 + percent) >= percent * (lengths + len(own))]
            label[near] = first
            todo.extend(near.tolist())
            for f in found:
                todo.extend(f.tolist())
    return label


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def index_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, node, counts`` per document, and rows ``shingle, docs`` of locally frequent shingles.

    ``node`` is the hash of the set (null if empty), ``counts`` its point.
    """
    schema = "doc_id long, n_shingles long, node long, counts binary, shingle long, docs long"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingle_set(t) for t in b.column(1).to_pylist()]
            nodes = [_signed(xxhash.xxh64_intdigest(s.tobytes())) if len(s) else None for s in sets]
            once = list({n: s for n, s in zip(nodes, sets)}.values())
            shingles, docs = np.unique(np.concatenate([np.empty(0, np.uint64), *once]), return_counts=True)
            often = docs >= max(3, len(once) * FREQUENT_SHARE)
            n, m = len(sets), int(often.sum())
            columns = [
                pa.concat_arrays([b.column(0).cast(pa.int64()), pa.nulls(m, pa.int64())]),
                pa.array([*map(len, sets), *[None] * m], pa.int64()),
                pa.array([*nodes, *[None] * m], pa.int64()),
                pa.array([*(group_counts(s).tobytes() for s in sets), *[None] * m], pa.binary()),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(shingles[often].view(np.int64))]),
                pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(docs[often])]),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.replace(",", "").split()[::2])

    return documents.select("doc_id", "text").mapInArrow(index, schema)


def _by_shingle(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes, and how common each is: the binary logarithm of its number of documents."""
    hashes = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.log2(rows["docs"].to_numpy()[order] * scale + 1).astype(np.uint8)


def frequent_shingles(indexed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles held by a notable share of all documents, at most ``MAX_FREQUENT``, and how common they are.

    They only order the shingles; any list gives the same links.
    """
    least = max(10, int(indexed.filter("shingle is null").count() * FREQUENT_SHARE))
    return _by_shingle(
        indexed.filter("shingle is not null").groupBy("shingle").agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= least).orderBy(F.desc("docs"), "shingle").limit(MAX_FREQUENT).toArrow(), 1)


def passage_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that about ``BLOCK`` documents or more hold, found in one of ``SAMPLE`` documents, and how common they are.

    Such passages are too rare to show in a single batch, yet would join unrelated
    documents in large blocks.  Beyond ``MAX_PASSAGES`` the most frequent count.
    """
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = {s.tobytes(): s for s in map(shingle_set, b.column(0).to_pylist())}.values()
            shingles, docs = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(docs)], ["shingle", "docs"])

    some = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    often = save_table(some.mapInArrow(held, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
                       .filter(F.col("docs") >= max(2, BLOCK // SAMPLE // 2)), "passages")
    least, total = 1 << 62, 0
    for docs, n in often.groupBy("docs").count().orderBy(F.desc("docs")).collect():
        total += n
        if total > MAX_PASSAGES:
            break
        least = docs
    return _by_shingle(often.filter(F.col("docs") >= least).toArrow(), SAMPLE)


def common_shingles(documents: DataFrame, indexed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All shingles that come late in the common order, sorted, and how common each is."""
    lists = frequent_shingles(indexed), passage_shingles(documents)
    every = np.union1d(lists[0][0], lists[1][0])
    level = np.zeros(len(every), np.uint8)
    for hashes, levels in lists:
        at = np.searchsorted(every, hashes)
        level[at] = np.maximum(level[at], levels)
    return every, level


def in_common_order(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The shingles of a set, rare ones first, the most common ones last."""
    late = among(shingles, common[0])
    last = shingles[late]
    level = common[1][np.searchsorted(common[0], last)]
    return np.concatenate([shingles[~late], last[np.argsort(level, kind="stable")]])


def equal_parts(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, one of which every set that links with it has too.

    Linked sets differ in a bounded number ``d`` of shingles.  Dealt by hash into
    more than ``d`` parts, all but ``d`` of them are equal, so two sets share one of
    their ``d + 1`` first parts in a common order: those of most shingles, which few
    sets share by chance, come first.  The number of parts must be the same for both
    sets.  It depends on the size class, and sets of neighbouring classes meet in the
    upper one.
    """
    ratio = 100 / min(percent, 99)
    own = math.floor(math.log(len(shingles)) / math.log(1.001 * ratio))
    out = []
    for size in (own, own + 1):
        largest = (1.001 * ratio) ** (size + 1)
        apart = math.floor(2 * largest * (100 - percent) / (100 + percent))
        parts = np.uint64(3 * (apart + 1) // 2)
        part = (shingles >> np.uint64(20)) % parts
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))
        lengths = np.diff(np.r_[starts, len(order)])
        mixed = np.add.reduceat(shingles[order] * np.uint64(0x9E3779B97F4A7C15) ^ shingles[order] >> np.uint64(31), starts)
        key = mixed * np.uint64(0xC2B2AE3D27D4EB4F) + part[order][starts] * np.uint64(0x165667B19E3779F9) + np.uint64(size)
        if len(key) <= apart:
            # so many parts are empty that both sets may share only those
            key, lengths = np.r_[key, np.uint64(size)], np.r_[lengths, 0]
        out.append(key[np.lexsort((key, -lengths))][:apart + 1])
    return np.unique(np.concatenate(out))


def shared_keys(texts: DataFrame, keys: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``shingle, node, first``: sets that share a key with set ``first``, the least one of the key's block."""
    def of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            nodes, every = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for s in {x.tobytes(): x for x in map(shingle_set, b.column(0).to_pylist())}.values():
                if len(s):
                    every.append(keys(s))
                    nodes.append(np.full(len(every[-1]), _signed(xxhash.xxh64_intdigest(s.tobytes()))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(every).view(np.int64)), pa.array(np.concatenate(nodes))], ["shingle", "node"])

    block = Window.partitionBy("shingle").orderBy("node")
    rows = texts.select("text").mapInArrow(of_each, "shingle long, node long")
    return (rows.withColumns({"first": F.first("node").over(block.rowsBetween(Window.unboundedPreceding, 0)),
                               "before": F.lag("node").over(block)})
            .filter("node <> first and node <> before").drop("before"))


def shared_shingles(documents: DataFrame, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """Sets that share one of their first shingles."""
    order = documents.sparkSession.sparkContext.broadcast(common)
    return shared_keys(
        documents, lambda s: in_common_order(s, order.value)[:len(s) + len(s) * -percent // 100 + 1])


def likely_rows(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, text`` of all documents whose id is in ``wanted``, and of few others.

    The hashes of the wanted ids are marked in a bit map of bounded size, which every
    task gets.  So the other texts are left out where they are read.
    """
    bits = 1 << min(MAX_BITS, max(10, (16 * wanted.count()).bit_length()))
    at = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits))
    word, bit = F.shiftright(at, 6), at.bitwiseAND(63).cast("int")
    marks = wanted.groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    return (documents.select("doc_id", "text", word.alias("word")).join(F.broadcast(marks), "word")
            .filter(F.getbit("marks", bit) == 1).select("doc_id", "text"))


def texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` with the texts of their documents; only texts that are likely wanted are shuffled."""
    return likely_rows(documents, wanted).join(wanted, "doc_id")


def _distinct_blocks(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of different membership, the small ones and the large ones: a ``shingle`` and the ``first`` set of each."""
    blocks = shared.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor("node").alias("mix"), F.first("first").alias("first"))
    one = save_table(blocks.groupBy("n", "mix", "first").agg(F.min("shingle").alias("shingle")), "blocks")
    # the few large ones get a table of their own, so that Spark knows their size and can broadcast them
    return one.filter(F.col("n") < BLOCK), save_table(one.filter(F.col("n") >= BLOCK), "large-blocks")


def _members(shared: DataFrame, blocks: DataFrame) -> DataFrame:
    """``shingle, node``: all sets of the given blocks."""
    return shared.join(blocks.select("shingle"), "shingle").select("shingle", "node").union(
        blocks.select("shingle", F.col("first").alias("node")))


def _near_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` within blocks of bounded size, where the points allow a link."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, ["shingle"]):
            nodes = block["node"].to_numpy()
            points = [np.frombuffer(c, np.uint8) for c in block["counts"].to_pylist()]
            label = link_groups(points, percent)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["a", "b"])

    return (members.join(sets.select("node", "counts"), "node").select("shingle", "node", "counts")
            .repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(lambda batches: contract(connect(batches)), "a long, b long"))


def possible_links(shared: DataFrame, sets: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect all sets of a block that can link, by the bound of their points.

    The sets of blocks beyond ``BLOCK`` are dealt into blocks by equal parts of several
    shingles.  What is still large then shares so much that it is connected whole.
    """
    small, large = _distinct_blocks(shared)
    members = _members(shared, small)
    if large.isEmpty():
        return _near_links(members, sets, percent)
    crowded = save_table(
        shared.join(large.select("shingle"), "shingle").select("node").union(large.select(F.col("first")))
        .distinct().join(sets.select("node", "doc_id"), "node").select("doc_id"), "crowded")
    alike = save_table(shared_keys(texts_of(documents, crowded), lambda s: equal_parts(s, percent)), "equal-parts")
    small, large = _distinct_blocks(alike)
    whole = (alike.join(large.select("shingle"), "shingle").select(F.col("node").alias("a"), F.col("first").alias("b"))
             .distinct())
    return _near_links(members.union(_members(alike, small)), sets, percent).union(whole)


def _link_tiles(rows: DataFrame, percent: int) -> DataFrame:
    """``node, root`` per tile: the least linked set of each set, by exact overlap."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["family", "tile"]):
            nodes, known = tile["node"].to_numpy(), tile["known"].to_numpy()
            sets = [shingle_set(t) for t in tile["text"].to_pylist()]
            label = link_groups([group_counts(s) for s in sets], percent, sets, known)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["node", "root"])

    return (rows.select("family", "tile", "node", "known", "text").repartition("family", "tile")
            .sortWithinPartitions("family", "tile", "node").mapInArrow(link, "node long, root long"))


def _everywhere(visits: Column) -> Column:
    """Tile numbers of a row: all tiles of its family, or its own."""
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    return F.when(visits, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own))


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """``family, tile, node, known``: where sets outside their family's main group meet sets they can link with.

    ``members`` has ``family, node, known, seeks, counts, n_shingles``.  Sets that
    link are of the same or the next size class.  Each class of a family is dealt
    into tiles, and the sets that seek there into pieces, so a task holds few of
    both.  Only points travel; the bound decides who stays.
    """
    # a little wider than the ratio of linked sizes, so that rounding cannot put two classes between them
    width = 1.001 * math.log(100 / min(percent, 99))
    members = members.withColumn("class", F.floor(F.log("n_shingles") / width).cast("int"))
    near = F.explode(F.sequence(F.col("class") - 1, F.col("class") + 1))
    seekers = members.filter("seeks").withColumn("class", near)
    share = lambda n: F.ceil(F.col(n) / TILE).cast("int")
    dealt = save_table(
        members.groupBy("family", "class").agg(F.count(F.lit(1)).alias("n"))
        .join(seekers.groupBy("family", "class").agg(F.count(F.lit(1)).alias("m")), ["family", "class"])
        .select("family", "class", share("n").alias("tiles"), share("m").alias("pieces")), "size-classes")
    deal = lambda salt, n: F.pmod(F.xxhash64("node", F.lit(salt)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    at_home = (members.join(dealt, ["family", "class"])
               .withColumns({"t": deal(2, "tiles"), "p": every("pieces"), "home": F.lit(True)}))
    visiting = (seekers.join(dealt, ["family", "class"])
                .withColumns({"t": every("tiles"), "p": deal(3, "pieces"), "home": F.lit(False)}))
    rows = at_home.union(visiting).select(
        "family", F.xxhash64("class", "t", "p").alias("tile"), "node", "known", "home", "counts")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, ["family", "tile"]):
            known, home = tile["known"].to_numpy(), tile["home"].to_numpy()
            index = PointIndex([np.frombuffer(c, np.uint8) for c in tile["counts"].to_pylist()], percent)
            stays = np.zeros(len(home), bool)
            for row in np.flatnonzero(~home):
                found = index.search(row)
                found = found[home[found] & (known[found] != known[row])]
                stays[found] = True
                stays[row] |= len(found) > 0
            rows = np.flatnonzero(stays)
            once = rows[np.unique(tile["node"].to_numpy()[rows], return_index=True)[1]]
            yield from tile.select(["family", "tile", "node", "known"]).take(pa.array(once)).to_batches()

    return (rows.repartition("family", "tile").sortWithinPartitions("family", "tile")
            .mapInArrow(meet, "family long, tile long, node long, known long"))


def linked_sets(documents: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """The index of all documents, and ``node, root`` for the sets that link with another one."""
    indexed = save_table(index_sets(documents), "sets")
    docs = indexed.filter("shingle is null").select("doc_id", "n_shingles", "node", "counts")
    sets = save_table(docs.filter("node is not null").groupBy("node")
                      .agg(F.min("doc_id").alias("doc_id"), F.first("counts").alias("counts"),
                           F.first("n_shingles").alias("n_shingles")), "distinct-sets")
    shared = save_table(shared_shingles(documents, common_shingles(documents, indexed), percent), "shared")
    family = components(possible_links(shared, sets, documents, percent))
    # at most one family in TILE sets is large, so their list can be sent to every task
    large = family.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")).filter("tiles > 1")
    wanted = save_table(family.join(F.broadcast(large), "root", "left").join(sets.select("node", "doc_id"), "node")
                        .select("doc_id", "node", F.col("root").alias("family"), F.coalesce("tiles", F.lit(1)).alias("tiles")),
                        "family-members")
    texts = save_table(texts_of(documents, wanted).withColumn("known", F.col("node")), "family-texts")
    links = save_table(_link_tiles(texts.filter("tiles = 1").withColumn("tile", F.lit(0)), percent), "links")
    split = texts.filter("tiles > 1")
    return docs, links if split.isEmpty() else links.union(_link_split(split, sets, percent))


def _link_split(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, root`` for the sets of families that are cut into several tiles."""
    visitor = F.pmod(F.xxhash64("node", F.lit(1)), F.col("tiles") * TILE) < VISITORS
    first = save_table(_link_tiles(split.withColumn("tile", F.explode(_everywhere(visitor))), percent), "tile-links")
    so_far = save_table(
        split.select("node", "family").join(components(first.select(F.col("node").alias("a"), F.col("root").alias("b"))),
                                            "node", "left")
        .select("node", "family", F.coalesce("root", "node").alias("known")), "tile-groups")
    largest = (so_far.groupBy("family", "known").count().groupBy("family")
               .agg(F.max_by("known", F.struct("count", "known")).alias("main")))
    members = (so_far.join(largest, "family").withColumn("seeks", F.col("known") != F.col("main"))
               .join(sets.select("node", "counts", "n_shingles"), "node"))
    meetings = save_table(_meetings(members, percent), "meetings")
    second = _link_tiles(meetings.join(split.select("node", "text"), "node"), percent)
    every = first.union(second).union(so_far.select("node", F.col("known").alias("root")))
    return components(every.select(F.col("node").alias("a"), F.col("root").alias("b")))


def similar_documents(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per document.

    ``component_id`` is the least id that links lead to, the document's own included.
    """
    docs, links = linked_sets(documents, percent)
    grouped = save_table(
        docs.select("doc_id", "n_shingles", "node").join(links, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root")), "grouped")
    least = save_table(grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), "least")
    return grouped.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Documents, with all their columns, without those that a document of lower id stands for."""
    similar = similar_documents(documents, percent)
    gone = similar.filter("component_id < doc_id").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti")
