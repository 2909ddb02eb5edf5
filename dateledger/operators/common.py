"""Shared building blocks: kept copies, distributed global ranking and first rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return it read back.

    For small results of expensive work (such as parsed pages) that a plan
    reads more than once: the work runs once, and the copy survives lost
    executors.  The folder is the session's ``spark.checkpoint.dir``, which on
    a cluster must be shared by all executors.
    """
    from dateledger.streaming.runtime import scratch_root

    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint(eager=True)


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`materialize`, but as Parquet: for large results, read back by the column."""
    from dateledger.streaming.runtime import new_run_dir

    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based position ``name`` over the whole frame in ``order``.

    A window without a partition key would move every row into one task.  Here
    the rows are range-partitioned on the order, sorted inside each partition
    and numbered locally; a tiny table of per-partition counts gives each
    partition its offset.  Range boundaries are sampled anew whenever the split
    runs, so the split rows are kept in the checkpoint folder and both the rows
    and the counts come from that one copy.  ``order`` must be a total order (ties broken by
    keys) for the result to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition of the range split: this window is tiny
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid", "left")
    return out.withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1).cast("int")
    ).drop("_pid", "_mid", "_local", "_off")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def one_row_checks(agg: DataFrame, rows: Sequence[tuple[str, Column, Column, Column]]) -> DataFrame:
    """Turn a one-row aggregate into one row per named check.

    ``rows`` holds ``(check, passed, value, detail)`` expressions over ``agg``.
    """
    structs = [
        F.struct(F.lit(c).alias("check"), p.alias("passed"), v.cast("long").alias("value"),
                 d.alias("detail"))
        for c, p, v, d in rows
    ]
    return agg.select(F.inline(F.array(*structs)))
