"""Writes the date store in its own layout: one CSV file per district."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateledger.functions.dates import MONTH_NAMES, month_name_number

HEADER = "year,month,day"
SET_ASIDE = "rows_not_written"


def store_lines(dates: DataFrame, paths: DataFrame) -> DataFrame:
    """``path, place, line``: the lines of every file; place 0 is the header, which each path has."""
    names = F.array(*[F.lit(name.title()) for name in MONTH_NAMES])
    lines = (dates.withColumn("month", month_name_number("month")).filter("month is not null")
             .select("path", "year", "month", "day").distinct()
             .select("path", F.lit(1).alias("place"),
                     F.concat_ws(",", "year", F.element_at(names, F.col("month")), "day").alias("line")))
    every = paths.select("path").union(dates.select("path")).distinct()
    return every.select("path", F.lit(0).alias("place"), F.lit(HEADER).alias("line")).union(lines)


def write_date_store(dates: DataFrame, paths: DataFrame, out: str) -> None:
    """Write ``dates`` (``path, year, month, day``) as one CSV file per path below the new folder ``out``.

    Each distinct date is one line, ``1998,April,5``; lines end in CR LF.  ``paths``
    adds files without dates.  Rows without a full English month name go to the
    Parquet table ``rows_not_written`` beside the files.

    All files are written to a folder of their own first, which then takes its final
    name in one step.  A run that stops before leaves nothing at ``out``; an ``out``
    that exists already stops the run.
    """
    spark = dates.sparkSession
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    files = Path(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(Path(out)):
        raise FileExistsError(out)
    staging = f"{out.rstrip('/')}.writing-{uuid.uuid4().hex[:12]}"

    lines = store_lines(dates, paths).withColumn("file", F.md5("path"))
    (lines.repartition("file").sortWithinPartitions("file", "place").select("file", "line")
     .write.partitionBy("file").option("lineSep", "\r\n").option("compression", "none").text(f"{staging}/lines"))
    dates.filter(month_name_number("month").isNull()).write.parquet(f"{staging}/store/{SET_ASIDE}")
    # one rename per district file, no data passes the driver
    for row in lines.filter("place = 0").select("file", "path").collect():
        part = next(s.getPath() for s in files.listStatus(Path(f"{staging}/lines/file={row['file']}"))
                    if s.getPath().getName().startswith("part-"))
        target = Path(f"{staging}/store/{row['path']}")
        files.mkdirs(target.getParent())
        if not files.rename(part, target):
            raise OSError(f"cannot write {row['path']}")
    if not files.rename(Path(f"{staging}/store"), Path(out)):
        raise OSError(f"cannot publish {out}")
    files.delete(Path(staging), True)
