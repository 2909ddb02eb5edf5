"""Acquisition jobs: worklist and ledger, resume state, appends and the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger import config
from dateledger.operators import incremental as I
from dateledger.operators import pages as P
from dateledger.operators import statistics
from dateledger.sources.tables import read_table
from dateledger.streaming.runtime import new_run_dir


def _active(spark: SparkSession, folder: str, keep_order: bool = False) -> DataFrame:
    return I.active_worklist(
        read_table(spark, folder, "worklist", ordered=keep_order),
        I.ledger_ids(read_table(spark, folder, "ledger_lines")),
        keep_order=keep_order,
    )


def ledger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Completed district ids of the completion ledger, trimmed and de-duplicated."""
    return I.ledger_ids(read_table(spark, folder, "ledger_lines"))


def active_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Worklist rows still to fetch: a non-empty id that the completion ledger does not hold."""
    return _active(spark, folder)


def progress_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Worklist districts with an id, how many are done according to the ledger, and how many remain."""
    return I.progress_counts(read_table(spark, folder, "worklist"),
                             I.ledger_ids(read_table(spark, folder, "ledger_lines")))


def ledger_store_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Completed districts whose date file is missing, header-only or not yet coded."""
    from dateledger.operators.codebook import codebook_clean

    return I.ledger_store_gaps(
        I.ledger_ids(read_table(spark, folder, "ledger_lines")),
        read_table(spark, folder, "worklist"),
        codebook_clean(read_table(spark, folder, "district_codes", ordered=True)),
        read_table(spark, folder, "file_inventory"),
        read_table(spark, folder, "date_rows"),
    )


def fetch_tasks(spark: SparkSession, folder: str, start_year: int = config.START_YEAR,
                end_year: int = config.END_YEAR) -> DataFrame:
    """One fetch task per active district id and calendar year of the range."""
    return I.fetch_tasks(_active(spark, folder), start_year, end_year)


def summary_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every summary snapshot's JSON object as key and count rows, the key split into state, district and id."""
    return I.summary_entries(read_table(spark, folder, "summary_docs"))


def summary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the latest summary that are malformed or name no worklist district."""
    return I.summary_key_check(I.latest_summary(read_table(spark, folder, "summary_docs")),
                               read_table(spark, folder, "worklist"))


def summary_store_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Latest summary count of every district beside the rows its date file really holds."""
    from dateledger.operators.codebook import codebook_clean

    return I.summary_store_drift(
        I.latest_summary(read_table(spark, folder, "summary_docs")),
        codebook_clean(read_table(spark, folder, "district_codes", ordered=True)),
        read_table(spark, folder, "date_rows"),
    )


def ingest_page_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates found on fetched pages of districts not completed yet."""
    names = I.first_names_per_gid(_active(spark, folder, keep_order=True))
    return P.ingest_page_dates(read_table(spark, folder, "page_responses"), names)


def summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest summary counts plus the rows just ingested, per district key."""
    new = ingest_page_dates(spark, folder).select(
        F.concat_ws("/", "state", "district", "geoname_id").alias("key"))
    return I.summary_upsert(I.latest_summary(read_table(spark, folder, "summary_docs")), new)


def path_keys(spark: SparkSession, folder: str) -> DataFrame:
    """State folder, district stem and optional gazetteer id of every file path of the date store."""
    return I.path_keys(read_table(spark, folder, "file_inventory"))


def entity_date_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct listed dates of every coded district file, as ISO keys."""
    return I.entity_date_sets(read_table(spark, folder, "date_rows"))


def entity_date_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per date file: stored rows, distinct dates, year span and its five earliest dates."""
    from dateledger.operators.labeling import entity_date_stats as stats

    return stats(read_table(spark, folder, "date_rows"))


def header_only_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the date store that exist but hold no dates (their districts still count as having a file)."""
    return I.header_only_files(read_table(spark, folder, "file_inventory"),
                               read_table(spark, folder, "date_rows"))


def dataset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the date store: files, bytes, folders and stored date rows."""
    return I.dataset_inventory(read_table(spark, folder, "file_inventory"),
                               read_table(spark, folder, "date_rows"))


def resume_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per date file, the years already stored and the latest stored date: where a fetch run resumes."""
    return I.resume_state(read_table(spark, folder, "date_rows"))


def resume_worklist_a(spark: SparkSession, folder: str, start_year: int = config.START_YEAR,
                      end_year: int = config.END_YEAR) -> DataFrame:
    """Years still to fetch per coded file, from its latest stored year (fetched again) to the end of the range."""
    return I.resume_worklist_a(read_table(spark, folder, "file_inventory"),
                               read_table(spark, folder, "date_rows"), start_year, end_year)


def resume_worklist_b(spark: SparkSession, folder: str, start_year: int = config.START_YEAR,
                      end_year: int = config.END_YEAR) -> DataFrame:
    """Every (coded file, year of the range) for which nothing is stored yet."""
    return I.resume_worklist_b(read_table(spark, folder, "file_inventory"),
                               read_table(spark, folder, "date_rows"), start_year, end_year)


def high_water_filter(spark: SparkSession, folder: str, cut: str = config.LOAD_CUT) -> DataFrame:
    """Newly loaded date rows that lie after their file's latest stored date (rows at or before it are dropped)."""
    return I.high_water_filter(read_table(spark, folder, "date_rows"), cut)


def new_rows_only(spark: SparkSession, folder: str, cut: str = config.LOAD_CUT,
                  dedup_new: bool = False) -> DataFrame:
    """Newly loaded date rows whose date the same file does not hold yet."""
    return I.new_rows_only(read_table(spark, folder, "date_rows"), cut, dedup_new)


def merge_append_dedup(spark: SparkSession, folder: str, cut: str = config.LOAD_CUT,
                       dedup_source: bool = False) -> DataFrame:
    """The stored rows of every file plus the newly loaded rows it does not hold yet: an append that is safe to repeat."""
    return I.merge_append_dedup(read_table(spark, folder, "date_rows"), cut, dedup_source)


def store_repeat_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per date file, how many stored rows repeat a date it already holds, and how many are exact copies."""
    return I.store_repeat_counts(read_table(spark, folder, "date_rows"))


def approx_distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct listed dates per date file and year (HyperLogLog), for quick monitoring."""
    return I.approx_distinct_dates(read_table(spark, folder, "date_rows"))


def load_statistics(spark: SparkSession, folder: str, cut: str = config.LOAD_CUT) -> DataFrame:
    """Rows, distinct dates and latest date per date file and year, merged from statistics kept per load.

    The rows loaded before ``cut`` are one load, the later ones another.
    """
    store = new_run_dir(spark, "statistics")
    for load, rows in zip(("stored", "new"), I.split_by_load(read_table(spark, folder, "date_rows"), cut)):
        statistics.add_load(rows, store, load)
    return statistics.file_statistics(spark, store)


def safe_names(spark: SparkSession, folder: str) -> DataFrame:
    """File-safe forms of worklist state and district names, for naming the date files."""
    from dateledger.functions.text import sanitize_filename, underscore_blanks

    wl = read_table(spark, folder, "worklist").select("state", "district").distinct()
    return wl.select(
        "state", "district",
        sanitize_filename("state").alias("safe_state"),
        sanitize_filename("district").alias("safe_district"),
        underscore_blanks("district").alias("underscored_district"),
    )
