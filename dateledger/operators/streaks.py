"""Running streak counters ("gaps and islands") that stay parallel under skew.

``streak`` counts the *add* rows since the last *reset* row, per key, in an
order; a reset row itself has 0 and a row that is neither leaves the count as
it is.  A plain window partitioned by the key would put a hot key (a session
holding a third of all rows) into one task.  Instead every key is cut into
chunks along the order, each chunk is scanned in parallel, and a small table
of per-chunk summaries (one row per chunk) carries each chunk's incoming count
- a two-level prefix scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def streak_scan(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column],
                add: Column, reset: Column, name: str = "streak") -> DataFrame:
    """Add column ``name`` (long).

    ``chunk`` must be non-decreasing along ``order`` within a key (for example
    ``floor(seq / 100000)`` or the year when the order starts with the year).
    """
    keys = list(keys)
    d = df.withColumns({
        "_chunk": chunk,
        "_add": F.coalesce(add, F.lit(False)).cast("long"),
        "_reset": F.coalesce(reset, F.lit(False)).cast("long"),
    })
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({"_resets": F.sum("_reset").over(w), "_cum": F.sum("_add").over(w)})
    d = d.withColumn("_base", F.last(F.when(F.col("_reset") == 1, F.col("_cum")), ignorenulls=True).over(w))
    d = d.withColumn("_local", F.col("_cum") - F.coalesce(F.col("_base"), F.lit(0)))

    ordkey = F.struct(*order)
    chunks = d.groupBy(*keys, "_chunk").agg(
        F.max("_reset").alias("_has_reset"),
        F.max_by("_local", ordkey).alias("_trail"),
    )
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.withColumn("_grp", F.sum("_has_reset").over(wc.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = chunks.withColumn(
        "_end", F.sum("_trail").over(Window.partitionBy(*keys, "_grp").orderBy("_chunk")
                                     .rowsBetween(Window.unboundedPreceding, 0)))
    chunks = chunks.withColumn("_carry", F.coalesce(F.lag("_end").over(wc), F.lit(0))).select(
        *keys, "_chunk", "_carry")

    out = d.join(chunks, [*keys, "_chunk"], "left")
    streak = F.col("_local") + F.when(F.col("_resets") == 0, F.col("_carry")).otherwise(F.lit(0))
    return out.withColumn(name, streak.cast("long")).drop(
        "_chunk", "_add", "_reset", "_resets", "_cum", "_base", "_local", "_carry")
