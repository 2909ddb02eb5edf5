"""Importance resampling of documents towards a target quality.

Two generative models over hashed word n-grams are fitted, one on labelled good
texts and one on all texts.  A document's log weight is the log ratio of its
likelihood under the two.  Adding Gumbel noise and keeping the ``k`` highest
keys draws ``k`` documents without replacement in proportion to their weights.
The noise comes from a keyed hash of the id, so a lost task draws it again.

Defined results: null and empty texts have log weight 0.  Documents tied at the
last place are all kept.  Without good labels all weights are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateledger.llm.common import save_table, split_words

BUCKETS = 1 << 16
TARGET_ROWS = 20_000


def gram_buckets(text: str | None) -> np.ndarray:
    """Bucket numbers of all words and word pairs of a text."""
    words = split_words(text)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
    return (np.concatenate([h, pairs ^ pairs >> np.uint64(32)]) % np.uint64(BUCKETS)).astype(np.int64)


def gram_model(texts: DataFrame) -> np.ndarray:
    """Smoothed log probability of every bucket over the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for b in batches:
            for t in b.column(0).to_pylist():
                total += np.bincount(gram_buckets(t), minlength=BUCKETS) if t and len(t) > BUCKETS else 0
                if t and len(t) <= BUCKETS:
                    np.add.at(total, gram_buckets(t), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.ones(BUCKETS)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[bucket] += n
    return np.log(counts / counts.sum())


def log_weight(text: Column, log_ratio: np.ndarray, df: DataFrame) -> Column:
    """Sum of the log ratios of a text's n-grams."""
    shared = df.sparkSession.sparkContext.broadcast(log_ratio)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([float(shared.value[gram_buckets(t)].sum()) for t in texts.to_pylist()], pa.float64())

    return weigh(text)


def kth_largest(df: DataFrame, name: str, k: int, bins: int = 1000) -> float:
    """The ``k``-th largest value of a column, by counting in ever finer bins."""
    low, high = df.agg(F.min(name), F.max(name)).first()
    while low is not None and low < high:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            break
        at = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1)).alias("bin")
        rows = (df.filter(F.col(name).between(low, high)).groupBy(at)
                .agg(F.count(F.lit(1)), F.min(name), F.max(name)).orderBy(F.desc("bin")).collect())
        for _, n, low, high in rows:
            if k <= n:
                break
            k -= n
    return high


def resample(documents: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 11,
             target_rows: int = TARGET_ROWS) -> DataFrame:
    """``doc_id, log_weight, sort_key, kept`` for every document.

    The target model is fitted on at most ``target_rows`` documents labelled
    good.  ``share`` is the part of the documents to keep, by default the part
    of good labels.
    """
    good = labels.filter("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows)
    target = gram_model(documents.join(F.broadcast(good), "doc_id", "left_semi"))
    ratio = target - gram_model(documents) if not good.isEmpty() else np.zeros(BUCKETS)
    if share is None:
        share = labels.agg(F.avg("quality")).first()[0]
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = save_table(
        documents.select("doc_id", log_weight(F.col("text"), ratio, documents).alias("log_weight"))
        .withColumn("sort_key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    k = round(keys.count() * (1.0 if share is None else share))
    least = kth_largest(keys, "sort_key", k) if k else None
    return keys.withColumn("kept", F.coalesce(F.col("sort_key") >= F.lit(least).cast("double"), F.lit(False)))
