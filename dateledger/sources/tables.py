"""Named tables of a data set folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, ordered: bool = False) -> DataFrame:
    """Read table ``name`` of ``folder``.

    With ``ordered=True`` two columns give each row's place in storage order:
    ``_src_file`` (file path) and ``_src_row`` (row index in the file).  Rules
    such as "first row in table order" sort by them; the values come from the
    Parquet reader, so they do not depend on how the scan is split.
    """
    df = spark.read.parquet(table_path(folder, name))
    if ordered:
        df = with_file_order(df)
    return as_session_timestamps(df)


def as_session_timestamps(df: DataFrame) -> DataFrame:
    """Read zone-less timestamps as ``timestamp`` in the session time zone.

    Parquet files written without a zone come back as ``timestamp_ntz``; the
    jobs compare and report loading times as plain ``timestamp`` values.  The
    cast is a projection, so column pruning and filter pushdown still apply.
    """
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_src_file`` / ``_src_row`` from the file-source metadata column."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_ROW),
    )


def order_cols() -> list:
    return [F.col(ORDER_FILE), F.col(ORDER_ROW)]
