"""One round of date acquisition: from fetched pages to the date store, the ledger and the summary.

The tables of the data folder are never changed.  What a run adds goes to tables
of the same names and layouts in a store folder, and the next run reads both.
A run first writes its findings, then applies them step by step.  Repeated under
its name after a stop, it goes on from those findings and skips finished steps,
so nothing is added or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger import config
from dateledger.functions.codes import strip_blanks
from dateledger.functions.paths import coded_path
from dateledger.operators import incremental as I
from dateledger.operators import pages as P
from dateledger.sinks.files import summary_json, write_once
from dateledger.sources.tables import read_table
from dateledger.streaming.runtime import new_run_dir, path_exists

HEADER_BYTES = 16


def _grown(spark: SparkSession, folder: str, store: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder with the rows that finished runs added."""
    table = read_table(spark, folder, name)
    added = f"{store}/{name}"
    if not path_exists(spark, added):
        return table
    return table.unionByName(spark.read.schema(table.schema).parquet(f"{added}/*"))


def _findings(spark: SparkSession, folder: str, store: str, out: str) -> DataFrame:
    """Write the new dates of every active district and one row per district; return the latter."""
    worklist = read_table(spark, folder, "worklist", ordered=True)
    if worklist.filter(strip_blanks("geoname_id") != "").isEmpty():
        raise ValueError("the worklist holds no district with an id")
    active = I.active_worklist(worklist, I.ledger_ids(_grown(spark, folder, store, "ledger_lines")), keep_order=True)
    paths = read_table(spark, folder, "fetch_targets").select(
        F.col("gid").alias("geoname_id"), coded_path(config.STORE_PREFIX, "state_code", "district_code").alias("path"))
    districts = I.first_names_per_gid(active).join(paths, "geoname_id")
    pages = read_table(spark, folder, "page_responses")

    key = ["path", "year", "month_num", "day"]
    stored = (I.with_month_num(_grown(spark, folder, store, "date_rows")).filter("month_num is not null")
              .select(*key).distinct())
    found = P.ingest_page_dates(pages, districts.select("geoname_id", "state", "district")).filter("month_num is not null")
    new = (found.join(districts.select("geoname_id", "path"), "geoname_id").join(stored, key, "left_anti")
           .select("geoname_id", *key, "month"))
    new = write_once(new, f"{out}/dates")
    return write_once(_per_district(spark, folder, store, districts, stored, new, pages), f"{out}/districts")


def _per_district(spark: SparkSession, folder: str, store: str, districts: DataFrame, stored: DataFrame,
                  new: DataFrame, pages: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    before = stored.groupBy("path").agg(n.alias("_before"))
    added = new.select("path", "year", "month_num", "day").distinct().groupBy("path").agg(n.alias("_added"))
    own = new.groupBy("geoname_id").agg(n.alias("_own"))
    last_year = (pages.filter(F.col("year") == config.END_YEAR)
                 .select(strip_blanks("gid").alias("geoname_id")).distinct().withColumn("_last", F.lit(True)))
    listed = (_grown(spark, folder, store, "file_inventory").select("path").distinct()
              .withColumn("_listed", F.lit(True)))
    counts = I.latest_summary(_grown(spark, folder, store, "summary_docs")).select("key", F.col("count").alias("_old"))
    joined = districts.withColumn("key", F.concat_ws("/", "state", "district", "geoname_id")).join(counts, "key", "left")
    for side, on in ((before, "path"), (added, "path"), (listed, "path"), (own, "geoname_id"), (last_year, "geoname_id")):
        joined = joined.join(side, on, "left")
    joined = joined.fillna(0, ["_old", "_before", "_added", "_own"])
    return joined.select(
        "geoname_id", "path", F.col("_listed").isNull().alias("created"), F.col("_own").alias("appended"),
        (F.col("_before") + F.col("_added")).alias("stored"), F.col("_last").isNotNull().alias("finished"),
        (F.col("_own") + F.col("_old")).alias("count"), "key")


def acquire(spark: SparkSession, folder: str, store: str, run: str | None = None) -> DataFrame:
    """Run one round and return a row per active district.

    Appends the new dates to the store, lists the files that were absent, adds
    finished ids to the ledger and writes the summary anew as one JSON object.
    ``run`` names the round; give the same name again to finish one that stopped,
    before starting another.
    """
    run = run or uuid.uuid4().hex[:12]
    found = f"{store}/runs/{run}"
    summary = _grown(spark, folder, store, "summary_docs")
    if not path_exists(spark, f"{found}/summary/_SUCCESS"):
        report = _findings(spark, folder, store, found)
        old = I.latest_summary(summary).join(report, "key", "left_anti").select("key", "count")
        last = summary.agg(F.coalesce(F.max("snapshot_id"), F.lit(0)).alias("last"))
        # two one-row tables
        write_once(summary_json(old.union(report.select("key", "count"))).join(last).select(
            (F.col("last") + 1).alias("snapshot_id"), F.current_timestamp().alias("written_at"),
            F.col("value").alias("body")), f"{found}/summary")
    new, report, body = (spark.read.parquet(f"{found}/{part}") for part in ("dates", "districts", "summary"))

    now = F.current_timestamp()
    write_once(new.select("path", "year", "month", "day").distinct().withColumn("loaded_at", now),
                f"{store}/date_rows/{run}")
    write_once(report.filter("created").select("path").distinct().withColumns(
        {"length": F.lit(HEADER_BYTES).cast("long"), "modification_time": now}), f"{store}/file_inventory/{run}")
    write_once(body, f"{store}/summary_docs/{run}")
    # the ledger comes last: a district is finished once its dates and count are kept
    write_once(report.filter("finished").select(F.col("geoname_id").alias("value")), f"{store}/ledger_lines/{run}")
    return report.drop("key")


def acquisition_run(spark: SparkSession, folder: str) -> DataFrame:
    """One round of acquisition over the folder's tables, into a new store folder."""
    return acquire(spark, folder, new_run_dir(spark, "acquisition"))


def refetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """District-years whose fetches all failed or were blocked, with the last attempt."""
    active = I.active_worklist(read_table(spark, folder, "worklist"), I.ledger_ids(read_table(spark, folder, "ledger_lines")))
    tasks = I.fetch_tasks(active)
    tried = (read_table(spark, folder, "page_responses").withColumn("geoname_id", strip_blanks("gid"))
             .join(tasks, ["geoname_id", "year"], "left_semi"))
    latest = F.struct("fetched_at", "response_id")
    return (
        P.with_outcomes(tried).groupBy("geoname_id", "year")
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.max_by("response_id", latest).alias("last_response_id"),
             F.max_by("outcome", latest).alias("last_outcome"),
             F.bool_or(F.col("outcome").isin("cards", "no_cards")).alias("_answered"))
        .filter("not _answered").drop("_answered")
    )
