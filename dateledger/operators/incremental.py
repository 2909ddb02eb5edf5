"""Incremental acquisition: worklist, ledger, resume state, append and summary.

Fetching is resumable: finished districts are in a completion ledger, stored
dates tell which years are done, and every append keeps only rows the target
does not hold yet.  All of it is expressed as anti/semi joins and aggregations
so that a re-run over the same input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dateledger import config
from dateledger.functions.codes import strip_blanks
from dateledger.functions.dates import iso_from_parts, month_name_number
from dateledger.functions.paths import is_two_digits, path_file_name, path_folder, path_gid, path_stem
from dateledger.operators.common import first_per_key
from dateledger.sources.tables import order_cols


# --- ledger and worklist ------------------------------------------------------

def ledger_ids(ledger_lines: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty ids of the completion ledger."""
    ids = strip_blanks("value")
    return ledger_lines.select(ids.alias("geoname_id")).filter("geoname_id <> ''").distinct()


def _worklist_ids(worklist: DataFrame) -> DataFrame:
    return worklist.withColumn("_gid", strip_blanks("geoname_id")).filter(F.col("_gid") != "")


def active_worklist(worklist: DataFrame, ledger: DataFrame, keep_order: bool = False) -> DataFrame:
    """Worklist rows with a non-empty id that the ledger does not hold (repeats kept)."""
    done = ledger.select(F.col("geoname_id").alias("_gid"))
    rows = _worklist_ids(worklist).join(done, "_gid", "left_anti")
    extra = order_cols() if keep_order else []
    return rows.select("state", "district", F.col("_gid").alias("geoname_id"), *extra)


def progress_counts(worklist: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row: worklist rows with an id, those already done, those remaining."""
    done = ledger.select(F.col("geoname_id").alias("_gid")).withColumn("_done", F.lit(True))
    marked = _worklist_ids(worklist).join(done, "_gid", "left")
    return marked.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("_done").isNotNull()).alias("skipped"),
    ).withColumn("active", F.col("all_rows") - F.col("skipped"))


def ledger_store_gaps(ledger: DataFrame, worklist: DataFrame, codebook: DataFrame, inventory: DataFrame,
                      date_rows: DataFrame, store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Completed districts whose date file is not in order.

    For every ledger id: its worklist districts (trimmed id, names trimmed),
    their code book codes (exact trimmed names) and the coded file
    ``{store_prefix}/SS/DD.csv``.  ``status`` is the first that applies:
    ``no_worklist_row``, ``no_code``, ``header_only`` (the coded file is listed
    but holds no dates), ``spelled_file_only`` (no coded file, but a listed
    file still named by a spelled name carries the id), ``no_file``.  Districts
    whose coded file holds dates give no row.

    ``codebook`` is the cleaned code book (state_code, state_name,
    district_code, district_name).  Every side but the stored rows is one row
    per district or file; the stored rows only give their distinct paths.
    """
    ids = ledger.select("geoname_id")
    names = _worklist_ids(worklist).select(
        F.col("_gid").alias("geoname_id"), strip_blanks("state").alias("state"),
        strip_blanks("district").alias("district")).distinct()
    codes = codebook.select(
        F.col("state_name").alias("state"), F.col("district_name").alias("district"),
        "state_code", "district_code").distinct()
    districts = ids.join(names, "geoname_id", "left").join(codes, ["state", "district"], "left")
    coded = F.concat_ws("/", F.lit(store_prefix), F.col("state_code"), F.concat(F.col("district_code"), F.lit(".csv")))
    districts = districts.withColumn("path", F.when(F.col("district_code").isNotNull(), coded))

    listed = inventory.select("path").distinct().withColumn("_listed", F.lit(True))
    with_rows = date_rows.select("path").distinct().withColumn("_has_rows", F.lit(True))
    spelled = path_keys(inventory).filter(~F.col("coded") & F.col("gid").isNotNull()).select(
        F.col("gid").alias("geoname_id")).distinct().withColumn("_spelled", F.lit(True))
    j = (districts.join(listed, "path", "left")
         .join(with_rows, "path", "left")
         .join(spelled, "geoname_id", "left"))
    status = (
        F.when(F.col("state").isNull(), "no_worklist_row")
        .when(F.col("district_code").isNull(), "no_code")
        .when(F.col("_listed") & F.col("_has_rows").isNull(), "header_only")
        .when(F.col("_listed").isNull() & F.col("_spelled").isNotNull(), "spelled_file_only")
        .when(F.col("_listed").isNull(), "no_file")
    )
    return j.select("geoname_id", "state", "district", "state_code", "district_code", "path",
                    status.alias("status")).filter(F.col("status").isNotNull())


def fetch_tasks(active: DataFrame, start_year: int = config.START_YEAR,
                end_year: int = config.END_YEAR) -> DataFrame:
    """One task per distinct active id and year of the range."""
    return (
        active.select("geoname_id").distinct()
        .select("geoname_id", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year"))
    )


# --- summary file -------------------------------------------------------------

def summary_entries(summary_docs: DataFrame) -> DataFrame:
    """Key/count rows of every snapshot's JSON object; key split into its parts."""
    m = F.from_json("body", "map<string,bigint>")
    rows = summary_docs.select("snapshot_id", F.explode(m).alias("key", "count"))
    parts = F.split("key", "/")
    return rows.select(
        "snapshot_id", "key",
        F.try_element_at(parts, F.lit(1)).alias("state"),
        F.try_element_at(parts, F.lit(2)).alias("district"),
        F.try_element_at(parts, F.lit(3)).alias("gid"),
        "count",
    )


def latest_summary(summary_docs: DataFrame) -> DataFrame:
    """Entries of the snapshot with the largest snapshot_id."""
    last = summary_docs.agg(F.max("snapshot_id").alias("snapshot_id"))
    return summary_entries(summary_docs.join(F.broadcast(last), "snapshot_id", "left_semi"))


def summary_upsert(old: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per key: old count (0 if absent) + number of new rows (0 if absent)."""
    added = new_rows.groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    return (
        old.select("key", "count").unionByName(added)
        .groupBy("key").agg(F.sum("count").cast("long").alias("count"))
    )


def summary_key_check(entries: DataFrame, worklist: DataFrame) -> DataFrame:
    """Summary keys that do not split into three parts or match no worklist district."""
    wl = (
        worklist.select("state", "district", strip_blanks("geoname_id").alias("gid")).distinct()
        .withColumn("_wl", F.lit(True))
    )
    three = F.size(F.split("key", "/")) == 3
    j = entries.join(wl, ["state", "district", "gid"], "left")
    reason = F.when(~three, F.lit("parts")).when(F.col("_wl").isNull(), F.lit("no_worklist_row"))
    return j.select("key", "count", reason.alias("reason")).filter(F.col("reason").isNotNull())


def summary_store_drift(entries: DataFrame, codebook: DataFrame, date_rows: DataFrame,
                        store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Summary counts beside what the date store holds, per summary key.

    A key's district is found in the cleaned code book by its trimmed state and
    district names, which gives the coded file ``{store_prefix}/SS/DD.csv``.
    ``stored_rows`` and ``distinct_dates`` are that file's rows and distinct
    (year, month, day); ``drift = count - stored_rows``.  ``status``:
    ``no_code`` (names not in the code book), ``matches``, ``more_in_summary``
    (rows counted but not stored: lost appends) or ``more_stored`` (rows stored
    twice or written without counting).  One row per key and code pair.

    The stored rows are reduced to one row per file before the join (partial
    aggregation, so a file holding a large share of rows is combined map-side).
    """
    codes = codebook.select(
        F.col("state_name").alias("_s"), F.col("district_name").alias("_d"),
        "state_code", "district_code").distinct()
    keys = entries.select("key", "count", strip_blanks("state").alias("_s"), strip_blanks("district").alias("_d"))
    keyed = keys.join(codes, ["_s", "_d"], "left").drop("_s", "_d")
    coded = F.concat_ws("/", F.lit(store_prefix), F.col("state_code"), F.concat(F.col("district_code"), F.lit(".csv")))
    keyed = keyed.withColumn("path", F.when(F.col("district_code").isNotNull(), coded))
    per_file = with_month_num(date_rows).groupBy("path").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct(F.struct("year", "month_num", "day")).alias("distinct_dates"))
    j = keyed.join(per_file, "path", "left")
    stored = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long")
    drift = F.col("count") - stored
    status = (F.when(F.col("district_code").isNull(), "no_code")
              .when(drift == 0, "matches")
              .when(drift > 0, "more_in_summary")
              .otherwise("more_stored"))
    return j.select(
        "key", "count", "state_code", "district_code", "path", stored.alias("stored_rows"),
        F.coalesce(F.col("distinct_dates"), F.lit(0)).cast("long").alias("distinct_dates"),
        F.when(F.col("district_code").isNotNull(), drift).alias("drift"), status.alias("status"))


# --- date store keys and resume state -----------------------------------------

def path_keys(inventory: DataFrame) -> DataFrame:
    """Folder, file name, stem and optional id of every listed ``.csv`` path."""
    csv = inventory.filter(F.col("path").endswith(".csv"))
    folder = path_folder("path")
    stem = path_stem("path")
    return csv.select(
        "path",
        folder.alias("folder"),
        path_file_name("path").alias("file_name"),
        stem.alias("stem"),
        path_gid("path").alias("gid"),
        (is_two_digits(folder) & is_two_digits(stem)).alias("coded"),
        is_two_digits(folder).alias("state_known"),
    )


def with_month_num(date_rows: DataFrame) -> DataFrame:
    return date_rows.withColumn("month_num", month_name_number("month"))


def entity_date_sets(date_rows: DataFrame) -> DataFrame:
    """Distinct ISO dates of every coded district file.

    The codes come from the distinct paths (one per file, a small table joined
    back) rather than from pattern matching on
    every stored row; the month is parsed once per row before the key is built.
    """
    paths = date_rows.select("path").distinct()
    folder, stem = path_folder("path"), path_stem("path")
    codes = paths.filter(is_two_digits(folder) & is_two_digits(stem)).select(
        "path", folder.alias("state_code"), stem.alias("district_code"))
    coded = date_rows.join(codes, "path")
    staged = coded.withColumn("_m", month_name_number("month"))
    return staged.select(
        "state_code", "district_code", iso_from_parts("year", "_m", "day").alias("iso_date"),
    ).distinct()


def header_only_files(inventory: DataFrame, date_rows: DataFrame) -> DataFrame:
    """Listed files without any stored row (they still exist for labelling)."""
    with_rows = date_rows.select("path").distinct()
    return inventory.join(with_rows, "path", "left_anti").select("path", "length")


def dataset_inventory(inventory: DataFrame, date_rows: DataFrame) -> DataFrame:
    """Files, bytes and folders of the listing, data rows of the store."""
    csv = inventory.filter(F.col("path").endswith(".csv"))
    parent = F.regexp_replace("path", "/[^/]*$", "")
    files = csv.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"),
        F.count_distinct(parent).alias("folders"),
    )
    rows = date_rows.agg(F.count(F.lit(1)).alias("data_rows"))
    # both sides are one-row aggregates
    return files.crossJoin(rows).select("files", "bytes", "data_rows", "folders")


def _last_struct(d: DataFrame) -> F.Column:
    return F.max(F.when(F.col("month_num").isNotNull(), F.struct("year", "month_num", "day")))


def resume_state(date_rows: DataFrame) -> DataFrame:
    """Per path: sorted stored years and the latest stored (year, month, day)."""
    d = with_month_num(date_rows)
    agg = d.groupBy("path").agg(
        F.array_sort(F.collect_set("year")).alias("done_years"),
        _last_struct(d).alias("_last"),
    )
    return agg.select(
        "path", "done_years",
        F.col("_last.year").alias("last_year"),
        F.col("_last.month_num").alias("last_month"),
        F.col("_last.day").alias("last_day"),
    )


def coded_files(inventory: DataFrame) -> DataFrame:
    keys = path_keys(inventory)
    return keys.filter("coded").select("path").distinct()


def _years(lo: F.Column, hi: F.Column) -> F.Column:
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def resume_worklist_a(inventory: DataFrame, date_rows: DataFrame,
                      start_year: int = config.START_YEAR, end_year: int = config.END_YEAR) -> DataFrame:
    """Years to fetch per coded file, from its latest stored year (re-fetched)
    or ``start_year`` up to ``end_year``."""
    latest = date_rows.groupBy("path").agg(F.max("year").alias("_resume"))
    files = coded_files(inventory).join(latest, "path", "left")
    lo = F.greatest(F.coalesce(F.col("_resume"), F.lit(start_year)), F.lit(start_year))
    return files.select("path", F.explode(_years(lo, F.lit(end_year))).alias("year"))


def resume_worklist_b(inventory: DataFrame, date_rows: DataFrame,
                      start_year: int = config.START_YEAR, end_year: int = config.END_YEAR) -> DataFrame:
    """Every (coded file, year of the range) not stored yet."""
    tasks = coded_files(inventory).select(
        "path", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year"))
    stored = date_rows.select("path", "year").distinct()
    return tasks.join(stored, ["path", "year"], "left_anti")


def split_by_load(date_rows: DataFrame, cut: str = config.LOAD_CUT) -> tuple[DataFrame, DataFrame]:
    """(stored, new): rows loaded before ``cut`` and the rest."""
    t = F.lit(cut).cast(date_rows.schema["loaded_at"].dataType)
    return date_rows.filter(F.col("loaded_at") < t), date_rows.filter(F.col("loaded_at") >= t)


def high_water_filter(date_rows: DataFrame, cut: str = config.LOAD_CUT) -> DataFrame:
    """New rows strictly after their file's greatest stored (year, month, day)."""
    stored, new = split_by_load(with_month_num(date_rows), cut)
    mark = stored.groupBy("path").agg(_last_struct(stored).alias("_m"))
    j = new.join(mark, "path", "left")
    after = (
        F.col("_m").isNull()
        | (F.col("year") > F.col("_m.year"))
        | ((F.col("year") == F.col("_m.year"))
           & (F.struct("month_num", "day") > F.struct(F.col("_m.month_num"), F.col("_m.day"))))
    )
    return j.filter(F.coalesce(after, F.lit(False))).select("path", "year", "month", "day", "loaded_at", "month_num")


def new_rows_only(date_rows: DataFrame, cut: str = config.LOAD_CUT, dedup_new: bool = False) -> DataFrame:
    """New rows whose (path, year, month number, day) no stored row has."""
    stored, new = split_by_load(with_month_num(date_rows), cut)
    keys = ["path", "year", "month_num", "day"]
    kept = new.join(stored.select(*keys).distinct(), keys, "left_anti")
    if dedup_new:
        kept = first_per_key(kept, keys, [F.col("loaded_at"), F.col("month")])
    return kept.select("path", "year", "month", "day", "loaded_at")


def merge_append(stored: DataFrame, new: DataFrame, keys: list[str],
                 dedup_source: bool = False) -> DataFrame:
    """All stored rows plus the new rows whose key equals no stored row.

    Null-safe on the key.  With ``dedup_source`` repeats among the appended rows
    collapse to one.
    """
    cond = None
    s = stored.select(*[F.col(k).alias("_s_" + k) for k in keys]).distinct()
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_s_" + k))
        cond = c if cond is None else cond & c
    added = new.join(s, cond, "left_anti").select(*keys)
    if dedup_source:
        added = added.distinct()
    return stored.select(*keys).unionByName(added)


def merge_append_dedup(date_rows: DataFrame, cut: str = config.LOAD_CUT,
                       dedup_source: bool = False) -> DataFrame:
    stored, new = split_by_load(date_rows, cut)
    return merge_append(stored, new, ["path", "year", "month", "day"], dedup_source)


def store_repeat_counts(date_rows: DataFrame) -> DataFrame:
    """Per path: rows, distinct dates, repeated dates and exact copies.

    Two aggregation levels instead of two distinct counts in one pass.
    """
    d = with_month_num(date_rows)
    exact = d.groupBy("path", "year", "month_num", "day", "month", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    per_date = exact.groupBy("path", "year", "month_num", "day").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
    out = per_date.groupBy("path").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_dates"),
        F.sum("_distinct_rows").cast("long").alias("_dr"),
    )
    return out.select(
        "path", "rows", "distinct_dates",
        (F.col("rows") - F.col("distinct_dates")).alias("repeats"),
        (F.col("rows") - F.col("_dr")).alias("exact_copies"),
    )


def approx_distinct_dates(date_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct (month number, day) per (path, year), HyperLogLog++.

    An unrecognised month name counts as one value of its own.
    """
    key = F.struct("month_num", "day")
    return with_month_num(date_rows).groupBy("path", "year").agg(
        F.approx_count_distinct(key, rsd).alias("n_dates"))


def first_names_per_gid(active: DataFrame) -> DataFrame:
    """State and district of each id, from its first row in worklist order."""
    return first_per_key(active, ["geoname_id"], order_cols()).select("geoname_id", "state", "district")


def rekey_by_plan(date_rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Move rows of planned source files to their target path; distinct rows after."""
    moves = plan.select(F.col("source_path").alias("path"), "target_path")
    moved = date_rows.join(moves, "path", "left").select(
        F.coalesce("target_path", "path").alias("path"), "year", "month", "day")
    return moved.distinct()
