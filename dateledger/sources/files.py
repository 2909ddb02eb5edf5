"""Raw-file sources: CSV/TSV/text/JSON side files and the per-district date store.

The date store is a folder tree ``<root>/<state>/<district>.csv`` of small
headered CSV files (``year,month,day``).  It is read with ONE recursive scan
(keys taken from each row's file path), never one open per district, and it is
listed separately with the ``binaryFile`` source because a header-only file
holds no rows yet still exists.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dateledger.functions.codes import strip_blanks

# Text values read as null by common CSV readers; Spark alone treats only "" as null.
DEFAULT_NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

GAZETTEER_COLUMNS = [
    "geonameid", "name", "asciiname", "alternatenames", "latitude", "longitude",
    "feature_class", "feature_code", "country_code", "cc2", "admin1", "admin2",
    "admin3", "admin4", "population", "elevation", "dem", "timezone", "modification",
]


def _na_to_null(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    if not tokens:
        return df
    toks = F.array(*[F.lit(t) for t in tokens])
    return df.select(
        *[F.when(F.array_contains(toks, F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c)
          for c in df.columns]
    )


def read_csv_strings(spark: SparkSession, path: str, na_tokens: Sequence[str] = DEFAULT_NA_TOKENS,
                     drop_unnamed: bool = True) -> DataFrame:
    """Headered CSV, every column text, common NA tokens made null.

    A nameless header column (Spark names it ``_c<i>``) is dropped.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if drop_unnamed:
        df = df.drop(*[c for c in df.columns if c.startswith("_c") and c[2:].isdigit()])
    return _na_to_null(df, na_tokens)


def read_headerless_csv(spark: SparkSession, path: str, names: Sequence[str],
                        na_tokens: Sequence[str] = DEFAULT_NA_TOKENS) -> DataFrame:
    """Header-less CSV with the given column names, all text."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return _na_to_null(spark.read.schema(schema).csv(path), na_tokens)


def read_gazetteer_dump(spark: SparkSession, path: str,
                        names: Sequence[str] = GAZETTEER_COLUMNS) -> DataFrame:
    """Tab-separated gazetteer dump: named text columns, no NA conversion
    (absent values are empty strings, never null)."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = spark.read.schema(schema).option("sep", "\t").option("quote", "").csv(path)
    return df.na.fill("")


def read_worklist(spark: SparkSession, path: str) -> DataFrame:
    """Worklist CSV ``state,district,geoname_id``; rows without an id are dropped."""
    df = read_csv_strings(spark, path)
    return df.filter(F.length(strip_blanks("geoname_id")) > 0)


def read_date_store(spark: SparkSession, root: str) -> DataFrame:
    """All rows of all ``*.csv`` files under ``root`` in one scan.

    Returns ``path`` (relative to the parent of ``root``, e.g.
    ``muhurat_dates/09/14.csv``), ``year`` int, ``month`` text, ``day`` int.
    """
    schema = "year string, month string, day string"
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(root)
    )
    # _metadata.file_path is URI-encoded; a literal '+' must survive decoding.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = _below_parent(full, root)
    return df.select(
        rel.alias("path"),
        strip_blanks("year").try_cast("int").alias("year"),
        strip_blanks("month").alias("month"),
        strip_blanks("day").try_cast("int").alias("day"),
    )


def list_date_store(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every ``*.csv`` file under ``root`` (header-only files included):
    ``path`` relative to the parent of ``root``, ``length``, ``modification_time``."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    rel = _below_parent(F.col("path"), root)
    return df.select(rel.alias("path"), "length", F.col("modificationTime").alias("modification_time"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Completion ledger: one id per line -> distinct trimmed non-empty ids."""
    ids = strip_blanks("value")
    return spark.read.text(path).select(ids.alias("geoname_id")).filter("geoname_id <> ''").distinct()


def read_summary_json(spark: SparkSession, path: str) -> DataFrame:
    """Summary file holding one JSON object ``{"state/district/gid": count}``
    -> rows ``key, count``."""
    doc = spark.read.text(path, wholetext=True)
    m = F.from_json("value", "map<string,bigint>")
    return doc.select(F.explode(m).alias("key", "count"))


def _below_parent(path: Column, root: str) -> Column:
    """``path`` relative to the parent of ``root``, which may be a plain path or a URI of any scheme."""
    _, scheme, rest = root.rpartition("://")
    base = "/" + rest.partition("/")[2] if scheme else root if root.startswith("/") else os.path.abspath(root)
    if root.startswith("file:/") and not scheme:
        base = root.removeprefix("file:")
    return F.regexp_replace(path, "^.*?" + _re_escape(os.path.dirname(os.path.normpath(base)).rstrip("/")) + "/", "")


def _re_escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)
