"""Validation jobs for hand-recovered districts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dateledger.operators import reconcile as R
from dateledger.operators import validation as V
from dateledger.operators.common import materialize
from dateledger.sources.tables import read_table


def _dedup(spark: SparkSession, folder: str) -> DataFrame:
    return V.dedup_keep_first(read_table(spark, folder, "recovered_names", ordered=True))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-recovered districts with repeated names reduced to their first row."""
    return _dedup(spark, folder)


def recovered_with_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Each recovered district with its gazetteer district record and the record of its state."""
    return V.recovered_with_dump(_dedup(spark, folder), read_table(spark, folder, "geo_dump"))


def existence_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the gazetteer id of each recovered row exists in the dump."""
    return V.existence_marks(read_table(spark, folder, "recovered_names"), read_table(spark, folder, "geo_dump"))


def state_prefix_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Gazetteer state names without their 'State of' or 'Union Territory of' prefix."""
    return V.state_prefix_strip(read_table(spark, folder, "geo_dump"))


def was_missing_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each recovered district appears in the list of districts once found missing."""
    return V.was_missing_marks(_dedup(spark, folder), read_table(spark, folder, "name_lists"))


def validate_recovered(spark: SparkSession, folder: str) -> DataFrame:
    """The exact checks of every recovered district against the gazetteer dump and the missing list."""
    return V.validate_recovered(_dedup(spark, folder), read_table(spark, folder, "geo_dump"),
                                read_table(spark, folder, "name_lists"))


def check_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Share of recovered rows passing each exact check."""
    return V.check_percentages(validate_recovered(spark, folder))


def failed_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Recovered rows that fail at least one exact check."""
    return V.failed_checks(validate_recovered(spark, folder))


def second_list_match(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy membership of each recovered district in the second district list of its state (weighted ratio)."""
    return V.second_list_match(_dedup(spark, folder), read_table(spark, folder, "name_lists", ordered=True))


def second_list_match_lev(spark: SparkSession, folder: str) -> DataFrame:
    """Membership of each recovered district in the second list of its state by edit-distance similarity."""
    return V.second_list_match_lev(_dedup(spark, folder), read_table(spark, folder, "name_lists", ordered=True))


def recovery_report(spark: SparkSession, folder: str) -> DataFrame:
    """All four checks of every recovered district side by side."""
    return V.recovery_report(_dedup(spark, folder), read_table(spark, folder, "geo_dump"),
                             read_table(spark, folder, "name_lists"))


def print_recovery(spark: SparkSession, folder: str, out=print) -> DataFrame:
    """Print the pass rate of each check and every failing row; return the report."""
    report = materialize(recovery_report(spark, folder))
    for r in V.check_percentages(report, [*V.CHECKS, "in_second_list"]).collect():
        out(f"{r['check']}: {r['passing']} of {r['rows']}" + ("" if r["pct"] is None else f" ({r['pct']:.1f}%)"))
    for r in report.filter("not passed").toLocalIterator():
        out(f"failed: {r['state_name']} / {r['district_name']} -> {r['matched_district']} ({r['geoname_id']})")
    return report


def recover_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The gazetteer id of every district on the missing list, found by name within its state."""
    return R.recover_missing(read_table(spark, folder, "name_lists"), read_table(spark, folder, "geo_dump"))


def write_recovered(spark: SparkSession, folder: str, out: str, warn=print) -> None:
    """Write the districts found to the new table ``out``, in the form of ``recovered_names``.

    Without a gazetteer dump it warns and writes nothing.
    """
    try:
        found = recover_missing(spark, folder)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        warn("districts not recovered: the gazetteer dump is absent")
        return
    (found.filter("geoname_id is not null").select("state_name", "district_name", "matched_district", "geoname_id")
     .write.parquet(out))
