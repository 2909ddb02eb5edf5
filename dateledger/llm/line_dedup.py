"""Drop lines that many documents share.

The long lines are hashed, range-partitioned by hash and sorted by document and
position.  Reading them in that order gives the first occurrence in each
document, from which every frequent line gets its keeper: the largest document
id that holds it.  What comes back is not text but one compressed keep bitmap
per document: a map from the number of a block of 64 lines to its keep bits,
with only those blocks that lose a line.

A line that half the documents hold does not end up in one task: the range
partitions are cut by hash and a salt of the document, and the salted results
are summed afterwards.  All steps are built-in DataFrame functions.

Defined results: a null text counts as an empty one and is one empty line.
Documents without an id are left as they are.  Rows that repeat an id count as
one document.  Two different lines share a 64-bit hash with a chance of 2**-64.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateledger.llm.common import ASCII_SPACE, free_name, replace_text, save_table

SALTS = 64
BLOCK = 64


def _text(text: Column | str = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def long_lines(documents: DataFrame, min_chars: int = 40) -> DataFrame:
    """``doc_id, pos, line`` for every line whose key has ``min_chars`` code points or more.

    The key is the line in ASCII lower case without white space at its ends;
    ``line`` is its 64-bit hash, ``pos`` the 0-based number of the line.
    """
    lower = F.translate(_text(), string.ascii_uppercase, string.ascii_lowercase)
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.split(lower, "\n")).alias("pos", "line"))
        .select("doc_id", "pos", F.btrim("line", F.lit(ASCII_SPACE)).alias("line"))
        .filter(F.char_length("line") >= min_chars)
        .select("doc_id", "pos", F.xxhash64("line").alias("line"))
    )


def frequent_lines(lines: DataFrame, min_docs: int = 5) -> DataFrame:
    """``line, keeper``: lines found in ``min_docs`` documents or more, and the largest id holding each."""
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))
    order = Window.partitionBy("line", "salt").orderBy(F.desc("doc_id"), "pos")
    first = (
        salted.repartitionByRange("line", "salt")
        .withColumn("before", F.lag("doc_id").over(order))
        .filter(F.col("before").isNull() | (F.col("before") != F.col("doc_id")))
    )
    return (first.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
            .filter(F.col("docs") >= min_docs).select("line", "keeper"))


def keep_bitmaps(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, keep, n_dropped`` for every document that loses lines.

    ``keep`` maps block number (``pos`` div 64) to 64 keep bits; blocks that
    lose nothing are left out.
    """
    lines = save_table(long_lines(documents, min_chars), "long-lines")
    frequent = save_table(frequent_lines(lines, min_docs), "frequent-lines")
    return (
        lines.join(frequent, "line").filter(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", F.floor(F.col("pos") / BLOCK).cast("int").alias("block"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, pos % {BLOCK})")).alias("drop"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("drop")))).alias("keep"),
             F.sum(F.bit_count("drop")).cast("long").alias("n_dropped"))
    )


def kept_text(text: Column, keep: Column) -> Column:
    """The text without the lines whose keep bit is 0.  A null bitmap keeps all."""
    def stays(_: Column, i: Column) -> Column:
        bits = F.element_at(keep, F.floor(i / BLOCK).cast("int"))
        return bits.isNull() | (F.getbit(bits, i % BLOCK) == 1)

    lines = F.split(text, "\n")
    return F.when(keep.isNull(), text).otherwise(F.array_join(F.filter(lines, stays), "\n"))


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """The documents, with their columns, without the lines that their bitmaps drop.

    Documents that lose nothing keep their text as it is, null included.
    """
    key, keep = free_name(documents, "key"), free_name(documents, "keep")
    bitmaps = keep_bitmaps(documents, min_chars, min_docs).select(
        F.col("doc_id").alias(key), F.col("keep").alias(keep))
    joined = documents.join(bitmaps, F.col("doc_id") == F.col(key), "left")
    return replace_text(joined, kept_text(F.col("text"), F.col(keep))).select(documents.columns)


def line_report(documents: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document: lines before, lines dropped and the SHA-256 of what is left."""
    joined = documents.select("doc_id", _text().alias("text")).join(
        keep_bitmaps(documents, min_chars, min_docs), "doc_id", "left")
    return joined.select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"),
    )
