"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from dateledger.streaming.runtime import new_run_dir

ASCII_SPACE = " \t\n\r\x0b\x0c"


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    Cuts the lineage of work that a plan reads more than once.  The folder is
    new for every call; a lost executor costs only the tasks that read it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use (in any case)."""
    used = {c.lower() for c in df.columns}
    return next(n for i in count() if (n := f"{base}_{i}") not in used)


def replace_text(df: DataFrame, text) -> DataFrame:
    """Put column ``text`` in place of the text, and its length in ``n_chars`` where that column exists."""
    from pyspark.sql import functions as F

    df = df.withColumn("text", text)
    return df.withColumn("n_chars", F.char_length("text").cast(df.schema["n_chars"].dataType)) \
        if "n_chars" in df.columns else df


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text.

    A text of fewer words gives one hash of its whole word sequence; a text
    without words gives an empty array.
    """
    words = split_words(text)
    n = len(words)
    if not n:
        return np.empty(0, np.uint64)
    if n < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    m = n - width + 1
    mixed = np.zeros(m, np.uint64)
    for j in range(width):
        mixed += h[j:m + j] * _MIX[j % len(_MIX)]
        mixed ^= mixed >> np.uint64(31)
    mixed.sort()
    return mixed[np.r_[True, mixed[1:] != mixed[:-1]]]


def portions(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The column in slices of about ``size`` bytes, of one text at least."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    for lo, hi in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(lo, hi - lo)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of rows with equal ``keys``, from batches in which such rows follow each other."""
    held: list[pa.RecordBatch] = []
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        cols = [np.asarray(b.column(k)) for k in keys]
        new = np.zeros(b.num_rows, bool)
        for c in cols:
            new[1:] |= c[1:] != c[:-1]
        starts = [0, *np.flatnonzero(new).tolist(), b.num_rows]
        for lo, hi in zip(starts, starts[1:]):
            key = tuple(c[lo] for c in cols)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(b.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)
