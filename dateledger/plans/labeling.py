"""Labelling jobs: label fact rows by their district's date file and report on it."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dateledger import config
from dateledger.operators import codebook as C
from dateledger.operators import labeling as L
from dateledger.operators import nearest as N
from dateledger.operators import quality as Q
from dateledger.sinks.files import publish_csv
from dateledger.sources.tables import read_table
from dateledger.streaming.runtime import new_run_dir


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return L.label_facts(
        read_table(spark, folder, "fact_rows"),
        read_table(spark, folder, "file_inventory"),
        read_table(spark, folder, "date_rows"),
    )


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return L.with_fact_keys(read_table(spark, folder, "fact_rows"))


def label_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with state_code, district_code, iso_date and label 1/0/missing."""
    return _labelled(spark, folder)


def nearest_dated_district(spark: SparkSession, folder: str) -> DataFrame:
    """For every district without stored dates, the nearest district that has some."""
    places = N.located(read_table(spark, folder, "fetch_targets"), read_table(spark, folder, "geo_dump"))
    return N.nearest_dated(places, read_table(spark, folder, "date_rows"), config.STORE_PREFIX)


def label_by_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row labelled; where its district has no date file, by the dates of the nearest dated district."""
    labelled = L.label_by_standin(
        _labelled(spark, folder), nearest_dated_district(spark, folder), read_table(spark, folder, "date_rows"))
    return labelled.select("row_id", "state_code", "district_code", "iso_date", "label", "standin_path", "distance_km")


def listed_date_distance(spark: SparkSession, folder: str) -> DataFrame:
    """For every fact of a district with a date file, the nearest listed dates before and after it."""
    labelled = _labelled(spark, folder).select("row_id", "state_code", "district_code", "iso_date", "label")
    return L.listed_distance(labelled, read_table(spark, folder, "date_rows")).drop("label")


def label_files(files: dict[str, DataFrame], inventory: DataFrame, date_rows: DataFrame) -> DataFrame:
    """``file, row_id, state_code, district_code, iso_date, label`` of fact files whose columns have names of their own."""
    labelled = [
        L.label_facts(facts, inventory, date_rows)
        .select(F.lit(name).alias("file"), "row_id", "state_code", "district_code", "iso_date", "label")
        for name, facts in files.items()]
    return reduce(DataFrame.union, labelled)


def label_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows in total and per label value."""
    return L.label_totals(_labelled(spark, folder))


def label_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct label values that occur (a correct run gives only 1, 0 and missing)."""
    return L.label_domain(_labelled(spark, folder))


def entity_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per district with a date file: labelled rows, hits and hit rate."""
    return L.entity_hit_rate(_labelled(spark, folder))


def missing_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows labelled missing per code pair, ranked by count, with their share of all missing rows."""
    return L.missing_by_entity(_labelled(spark, folder))


def missing_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Date files that are absent but needed, ranked by the fact rows waiting for them, with percent text."""
    return L.missing_ranked(L.missing_by_entity(_labelled(spark, folder)))


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar year of the fact dates: rows, hits and missing rows."""
    return L.year_coverage(_labelled(spark, folder))


def lowest_hit_rates(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k districts with the lowest hit rate."""
    return L.lowest_hit_rates(L.entity_hit_rate(_labelled(spark, folder)), k)


def highest_hit_rates(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k districts with the highest hit rate."""
    return L.highest_hit_rates(L.entity_hit_rate(_labelled(spark, folder)), k)


def low_rate_warnings(spark: SparkSession, folder: str, min_total: int = 100,
                      max_rate: float = 0.02) -> DataFrame:
    """Districts with many labelled rows but almost no hits: a sign of a wrong or incomplete date file."""
    return L.low_rate_warnings(L.entity_hit_rate(_labelled(spark, folder)), min_total, max_rate)


def spot_check_sample(spark: SparkSession, folder: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A repeatable sample of hit rows with their date file's statistics, for checking labels by hand."""
    return L.spot_check_sample(_labelled(spark, folder), read_table(spark, folder, "date_rows"), n, seed)


def listed_date_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, whether facts fall on listed dates more often than chance would have it."""
    return L.listed_date_lift(_labelled(spark, folder), read_table(spark, folder, "date_rows"))


def distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct district code pairs among the fact rows."""
    return L.distinct_entities(_keyed(spark, folder))


def failing_rows(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The first k fact rows whose date does not parse, and how many there are."""
    return L.failing_rows(L.with_fact_keys(read_table(spark, folder, "fact_rows"), keep_parts=True), k)


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Pass or fail of the label invariants, one row per check."""
    return Q.label_checks(_labelled(spark, folder))


def run_labelling(spark: SparkSession, folder: str, out_path: str | None = None,
                  strict: bool = False, warn=print, facts: DataFrame | None = None) -> DataFrame:
    """The whole labelling run: label, write, check, warn on unknown pairs, publish.

    Facts are labelled once, while they are written as CSV, and counted on the way.
    The checks read the written files, whose counts must equal those; nothing appears
    at ``out_path`` before that, nor if a check fails in strict mode.  Returns the
    published rows.  ``out_path`` must not exist yet; it defaults to a new folder under
    ``spark.checkpoint.dir``.  ``facts`` takes the place of the folder's fact
    table; its columns are found by their names and all written.  Without a
    usable code book the run goes on and says that pairs were not checked.
    """
    facts = read_table(spark, folder, "fact_rows") if facts is None else facts
    labelled = L.label_facts(facts, read_table(spark, folder, "file_inventory"), read_table(spark, folder, "date_rows"))
    counted = Observation()

    def check(written: DataFrame) -> None:
        totals = counted.get
        warn(f"rows {totals['total']}: 1={totals['ones']} 0={totals['zeros']} missing={totals['missing']}")
        Q.same_totals(L.label_totals(written), totals)
        Q.enforce(Q.label_checks(written), strict=strict)
        if text := _unknown_pairs_text(spark, folder, written):
            warn(text)

    return publish_csv(labelled.observe(counted, *L.total_counts()), out_path or new_run_dir(spark, "labelled"), check)


def _unknown_pairs_text(spark: SparkSession, folder: str, labelled: DataFrame) -> str | None:
    try:
        book = read_table(spark, folder, "district_codes").select("state_code", "district_code")
    except AnalysisException:
        return "code pairs not checked: the code book is absent or lacks its code columns"
    return C.warn_unknown_pairs(C.unknown_pairs(labelled, book))
