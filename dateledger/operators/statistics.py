"""Statistics of the date files that grow with each load.

Every load adds one small row per file and year it touches: how many rows it
brought, a sketch of their distinct dates and the latest date.  These rows can be
merged, so current figures need neither the stored dates nor earlier loads' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger.operators.incremental import with_month_num
from dateledger.sinks.files import write_once


def load_statistics(date_rows: DataFrame) -> DataFrame:
    """``path, year, rows, dates, latest, loaded_at`` of the rows of one load.

    Rows without a known month count as rows; their date is no latest date, and
    for the distinct dates their months are one value.
    """
    day = F.concat_ws("-", F.coalesce("month_num", F.lit(0)), F.coalesce(F.col("day").cast("string"), F.lit("")))
    return with_month_num(date_rows).groupBy("path", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(day).alias("dates"),
        F.max(F.when(F.col("month_num").isNotNull(), F.struct("month_num", "day"))).alias("latest"),
        F.max("loaded_at").alias("loaded_at"))


def add_load(date_rows: DataFrame, store: str, load: str) -> None:
    """Keep the statistics of a load under its name in the folder ``store``; a load added again changes nothing."""
    write_once(load_statistics(date_rows), f"{store}/loads/{load}")


def file_statistics(spark: SparkSession, store: str) -> DataFrame:
    """``path, year, rows, n_dates, last_month, last_day, last_loaded_at`` over all loads.

    ``n_dates`` is an estimate, 1.6 percent off on average and exact for small numbers.
    """
    return spark.read.parquet(f"{store}/loads/*").groupBy("path", "year").agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("dates")).alias("n_dates"),
        F.max("latest").alias("latest"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).select("path", "year", "rows", "n_dates", F.col("latest.month_num").alias("last_month"),
             F.col("latest.day").alias("last_day"), "last_loaded_at")
