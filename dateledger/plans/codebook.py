"""Code book jobs: cleaning, name forms, pools, code normalisation of facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger.functions.codes import pad_code
from dateledger.functions.dates import month_number, with_iso_date
from dateledger.operators import codebook as C
from dateledger.operators import labeling as L
from dateledger.sources.tables import read_table


def _codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "district_codes", ordered=True)


def codebook_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Official code book as one row per district entry with valid numeric codes.

    Codes padded to two digits, names trimmed, rows in file order.
    """
    return C.codebook_clean(_codes(spark, folder))


def name_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Matching form (letters and digits, lower case) and report form ('&' as 'and') of every code book district name."""
    return C.name_forms(C.codebook_clean(_codes(spark, folder)))


def candidate_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, its code book district names sorted and joined into one text: the pool a spelled name is matched against."""
    return C.candidate_pools(C.codebook_clean(_codes(spark, folder)))


def unknown_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Code pairs used by fact rows that the code book does not list, with their row counts, in code order."""
    keyed = L.with_fact_keys(read_table(spark, folder, "fact_rows"))
    return C.unknown_pairs(keyed, read_table(spark, folder, "district_codes"))


def code_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Typed state and district codes of every fact row brought to two-digit text codes (null when not a number)."""
    facts = read_table(spark, folder, "fact_rows")
    return facts.select("row_id", pad_code("state").alias("state_code"), pad_code("district").alias("district_code"))


def date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed year, month and day of every fact row and its ISO date key (null when it does not parse)."""
    facts = read_table(spark, folder, "fact_rows")
    keyed = with_iso_date(facts, "year", "month", "day", parts=("year_num", "month_num", "day_num"))
    return keyed.select("row_id", "year_num", "month_num", "day_num", "iso_date")


def month_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw month text of facts and stored rows with its number."""
    months = (
        read_table(spark, folder, "fact_rows").select("month")
        .union(read_table(spark, folder, "date_rows").select("month"))
        .distinct()
    )
    return months.select("month", month_number("month").alias("month_num"))
