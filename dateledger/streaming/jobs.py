"""The streaming jobs.

* :func:`ingest_dates` - date rows into a de-duplicated store partitioned by
  state and district folder; per key the earliest loading time wins, and a
  batch only writes keys that are new or earlier than stored (so a replayed
  batch writes nothing).  A batch reads only the state folders it touches.
* :func:`entity_counts` - running row count per date file, republished whole
  after every batch (one row per file).
* :func:`page_records` - distinct record dates per district from a stream of
  fetched pages, with the number of responses that gave them; running counts in
  the stream's state, updated keys logged per batch id.
* :func:`streak_alerts` - live bad-response streaks per fetch session: response
  classes are landed, and each session's streak is kept in the stream's state, so a
  batch reads its own rows only; gaps and late rows are counted in their place.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger import config
from dateledger.functions.dates import month_name_number
from dateledger.functions.paths import path_folder, path_stem
from dateledger.operators.pages import class_streaks, stream_card_keys, with_outcomes
from dateledger.streaming.runtime import path_exists, run_to_end, session_setting, table_stream
from dateledger.streaming.streaks import reached_limits

DATE_KEYS = ["path", "year", "month_num", "day"]


# --- date store ingest --------------------------------------------------------

def ingest_dates(spark: SparkSession, rows: DataFrame, store: str, checkpoint: str,
                 max_files: int | None = None) -> None:
    """Run the ingest of a date-row stream into ``store`` until the input is done."""
    keyed = rows.select(
        "path", "year", month_name_number("month").alias("month_num"), "day", "loaded_at")

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        new = batch.groupBy(*DATE_KEYS).agg(F.min("loaded_at").alias("first_loaded_at")).withColumns(
            {"state": path_folder("path"), "district": path_stem("path")}).persist()
        try:
            if path_exists(spark, store):
                held = held_loading_times(spark, store, new).withColumnRenamed("first_loaded_at", "_held")
                # null-safe, as dates without a known month are keys too
                same = reduce(and_, [new[k].eqNullSafe(held[k]) for k in DATE_KEYS])
                new_or_earlier = new.join(held, same, "left").filter(
                    F.col("_held").isNull() | (F.col("first_loaded_at") < F.col("_held"))).select(*[new[c] for c in new.columns])
            else:
                new_or_earlier = new
            # one file per district folder and batch; rows already held were
            # filtered out above, so a replayed batch appends nothing
            (new_or_earlier.repartition("state", "district").write.mode("append")
             .partitionBy("state", "district").parquet(store))
        finally:
            new.unpersist()

    q = (keyed.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


STORE_SCHEMA = ("path string, year int, month_num int, day int, first_loaded_at timestamp, "
                "state string, district string")


def held_loading_times(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    """Earliest stored loading time of the date keys in ``keys`` (which has the
    date keys and ``state``), reading only the state folders they fall in.

    The folder list is the batch's distinct state folders (bounded by the number
    of folders of the store), a static partition filter; the semi join on the
    full date key decides.  A folder whose name reads back as null (an empty
    name) is always read, so pruning never hides a stored key.
    """
    states = [r[0] for r in keys.select("state").distinct().collect() if r[0]]
    stored = spark.read.schema(STORE_SCHEMA).parquet(store)
    stored = stored.filter(F.col("state").isin(states) | F.col("state").isNull())
    same = reduce(and_, [stored[k].eqNullSafe(keys[k]) for k in DATE_KEYS])
    return stored.join(keys, same, "left_semi").groupBy(*DATE_KEYS).agg(
        F.min("first_loaded_at").alias("first_loaded_at"))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store as one row per date key with its earliest loading time.

    A key whose earliest loading time improved in a later batch (a late row)
    holds one superseded row too; the minimum here hides it and
    :func:`compact_store` removes it.
    """
    return spark.read.parquet(store).groupBy(*DATE_KEYS).agg(
        F.min("first_loaded_at").alias("first_loaded_at"))


def compact_store(spark: SparkSession, store: str, target: str) -> None:
    """Write the store to ``target`` with exactly one row per date key."""
    out = read_store(spark, store).withColumns({"state": path_folder("path"), "district": path_stem("path")})
    out.repartition("state", "district").write.mode("overwrite").partitionBy("state", "district").parquet(target)


# --- running counts per file --------------------------------------------------

def entity_counts(spark: SparkSession, rows: DataFrame, table: str, checkpoint: str) -> None:
    counts = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at"))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


# --- records from a page stream ------------------------------------------------

RECORD_KEYS = ["gid", "year", "month_num", "day"]


def page_records(spark: SparkSession, pages: DataFrame, log: str, checkpoint: str) -> None:
    counts = stream_card_keys(pages).groupBy(*RECORD_KEYS).agg(F.count(F.lit(1)).alias("responses"))

    def log_updates(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("batch", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log))

    q = (counts.writeStream.outputMode("update").foreachBatch(log_updates)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


def read_record_log(spark: SparkSession, log: str) -> DataFrame:
    """Latest count of every record key (the highest batch that updated it)."""
    return spark.read.parquet(log).groupBy(*RECORD_KEYS).agg(
        F.max_by("responses", "batch").alias("responses"))


# --- streak detection with session state ----------------------------------------

CLASSES = "response_id long, session string, seq long, class string"
KEYED_STATE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def streak_alerts(spark: SparkSession, pages: DataFrame, out: str, checkpoint: str,
                  limit: int = config.STREAK_LIMIT, max_files: int | None = None) -> None:
    """Land the class of every response in ``out/classes``, then follow the sessions and write alerts to ``out/alerts``.

    The second stream reads the landed classes, ``max_files`` files a batch, and
    keeps the sessions' streaks in its state.  An alert is the response that
    brings its session's streak to ``limit``.
    """
    classes = with_outcomes(pages.select("response_id", "session", "seq", "html", "error")).select(
        "response_id", "session", "seq", "class")
    _append(classes, f"{out}/classes", f"{checkpoint}/classes")
    landed = table_stream(spark, f"{out}/classes", CLASSES, max_files)
    with session_setting(spark, *KEYED_STATE):
        _append(reached_limits(landed, limit), f"{out}/alerts", f"{checkpoint}/alerts")


def _append(rows: DataFrame, folder: str, checkpoint: str) -> None:
    run_to_end(rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def read_streaks(spark: SparkSession, out: str, limit: int = config.STREAK_LIMIT) -> DataFrame:
    """The streak of every landed response."""
    return class_streaks(spark.read.schema(CLASSES).parquet(f"{out}/classes"), limit)
