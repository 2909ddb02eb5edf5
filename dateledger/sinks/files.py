"""File sinks.

* labelled rows -> headered CSV without helper columns, published only once checked;
* date rows -> a store partitioned by state and district folder (append);
* completion ledger -> text lines (append; repeats collapse on read);
* summary counts -> one JSON object with keys in ascending order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateledger.streaming.runtime import path_exists


def write_csv(df: DataFrame, path: str, drop: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Headered CSV of ``df`` without the ``drop`` columns (absent names ignored)."""
    df.drop(*drop).write.mode(mode).option("header", True).csv(path)


def publish_csv(df: DataFrame, path: str, check: Callable[[DataFrame], None]) -> DataFrame:
    """Write ``df`` as headered CSV to the new folder ``path`` if ``check`` passes; return the rows read back.

    The files are written to a folder beside ``path`` first.  ``check`` gets the rows
    read from there and raises to stop.  Then the folder takes its final name in one step,
    so a stopped or failed run leaves nothing at ``path``.  A ``path`` that exists already
    stops the run before any work.
    """
    spark = df.sparkSession
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(Path(path)):
        raise FileExistsError(path)
    staging = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex[:12]}"
    # fields may hold line breaks
    written = spark.read.schema(df.schema).option("header", True).option("multiLine", True)
    try:
        write_csv(df, staging, mode="error")
        check(written.csv(staging))
        if not files.rename(Path(staging), Path(path)):
            raise OSError(f"cannot publish {path}")
    finally:
        files.delete(Path(staging), True)
    return written.csv(path)


def append_date_rows(rows: DataFrame, path: str, state_col: str = "state",
                     district_col: str = "district") -> None:
    """Append ``year, month, day`` rows to a store partitioned by state/district."""
    rows.write.mode("append").partitionBy(state_col, district_col).parquet(path)


def append_ledger(ids: DataFrame, path: str, col: str = "geoname_id") -> None:
    """Append finished ids as text lines."""
    ids.select(F.col(col).cast("string").alias("value")).write.mode("append").text(path)


def summary_json(counts: DataFrame, key: str = "key", count: str = "count") -> DataFrame:
    """One row, one column ``value``: the JSON object of all counts, keys ascending.

    The object is built by a single global aggregation of (key, count) pairs,
    one per district, so its size is bounded by the number of districts.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), F.col(count).alias("v"))))
    return counts.agg(F.to_json(F.map_from_entries(entries)).alias("value"))


def write_summary_json(counts: DataFrame, path: str) -> None:
    """Replace the summary file at ``path`` with the current counts."""
    summary_json(counts).coalesce(1).write.mode("overwrite").text(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` unless an earlier attempt finished it, and read it back.

    An attempt writes to a folder of its own, which takes its final name at the end,
    so what a stopped attempt left is never read.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        attempt = f"{path.rsplit('/', 2)[0]}/_attempt-{uuid.uuid4().hex[:12]}"
        df.write.parquet(attempt)
        Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(Path(path).getParent())
        if not files.rename(Path(attempt), Path(path)):
            raise OSError(f"cannot write {path}")
    return spark.read.schema(df.schema).parquet(path)
