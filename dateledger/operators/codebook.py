"""The official district code book: cleaning, matching names and code lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateledger.functions.codes import digits_only, strip_blanks, zfill2
from dateledger.functions.text import norm_name, report_name
from dateledger.operators.common import global_rank
from dateledger.sources.tables import order_cols


def codebook_clean(codes: DataFrame) -> DataFrame:
    """Rows with digit codes only, codes zero-padded to two characters, names
    trimmed, the nameless column dropped; ``pos`` = 1-based place in file order.

    ``codes`` must carry the storage-order columns (``read_table(..., ordered=True)``).
    """
    st, dt = strip_blanks("state_code"), strip_blanks("district_code")
    kept = codes.filter(F.coalesce(digits_only(st) & digits_only(dt), F.lit(False)))
    kept = kept.select(
        *order_cols(),
        zfill2(st).alias("state_code"),
        strip_blanks("state_name").alias("state_name"),
        zfill2(dt).alias("district_code"),
        strip_blanks("district_name").alias("district_name"),
    )
    ranked = global_rank(kept, order_cols(), "pos")
    return ranked.select(
        F.col("pos").cast("long").alias("pos"), "state_code", "state_name", "district_code", "district_name"
    )


def name_forms(clean: DataFrame) -> DataFrame:
    """Matching (``norm_name``) and report (``report_name``) forms of each name."""
    return clean.select(
        "pos", "state_code", "district_code",
        norm_name("district_name").alias("norm_name"),
        report_name("district_name").alias("report_name"),
    )


def candidate_pools(clean: DataFrame) -> DataFrame:
    """Per state: number of rows and the sorted names joined by ', '."""
    return clean.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.array_sort(F.collect_list("district_name")), ", ").alias("names"),
    )


def codebook_pairs(codes: DataFrame) -> DataFrame:
    """Distinct (state_code, district_code) of the code book, text-padded."""
    st, dt = strip_blanks("state_code"), strip_blanks("district_code")
    return (
        codes.filter(F.coalesce(digits_only(st) & digits_only(dt), F.lit(False)))
        .select(zfill2(st).alias("state_code"), zfill2(dt).alias("district_code"))
        .distinct()
    )


def unknown_pairs(keyed_facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Fact code pairs (both known) absent from the code book, with row counts,
    ranked by state then district code."""
    pairs = (
        keyed_facts.filter(F.col("state_code").isNotNull() & F.col("district_code").isNotNull())
        .groupBy("state_code", "district_code")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    book = codebook_pairs(codes)
    unknown = pairs.join(book, ["state_code", "district_code"], "left_anti")
    return global_rank(unknown, [F.col("state_code"), F.col("district_code")]).select(
        "state_code", "district_code", "fact_rows", "rank")


def warn_unknown_pairs(unknown: DataFrame, preview: int = 20) -> str | None:
    """Warning text naming the first ``preview`` unknown pairs and how many more."""
    first = unknown.orderBy("rank").limit(preview).collect()
    if not first:
        return None
    n = unknown.count()
    lines = [f"unknown code pair {r['state_code']}/{r['district_code']}" for r in first]
    if n > preview:
        lines.append(f"... and {n - preview} more")
    return "\n".join(lines)
