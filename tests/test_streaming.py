"""Streaming jobs give the batch result whatever the batching, and survive re-runs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from dateledger.functions.dates import month_name_number
from dateledger.operators import pages as P
from dateledger.streaming import jobs
from dateledger.streaming.runtime import new_run_dir, session_setting, table_stream
from dateledger.streaming.streaks import reached_limits

from conftest import rows


def scatter(spark, df, folder, parts=5, seed=3):
    """Write ``df`` as several files holding rows in random order."""
    df.withColumn("_part", (F.rand(seed) * parts).cast("int")).orderBy(F.rand(seed + 1)).repartition(
        parts, "_part").drop("_part").write.parquet(folder)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")


def test_streak_alerts_any_batching(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "page_responses.parquet"))
    run = new_run_dir(spark, "test-streaks")
    scatter(spark, pages, f"{run}/in")
    stream = table_stream(spark, f"{run}/in", pages.schema, max_files=1)
    jobs.streak_alerts(spark, stream, f"{run}/out", f"{run}/ckpt", limit=3, max_files=2)
    got = rows(jobs.read_streaks(spark, f"{run}/out", 3))
    want = rows(P.response_streaks(pages, 3))
    assert got == want
    alerted = {r.session for r in spark.read.parquet(f"{run}/out/alerts").collect()}
    assert alerted >= {session for _, session, _, _, alert in want if alert}


def reaching(events, limit):
    """Responses that bring their session's streak to ``limit``, counted one by one."""
    streaks, found = {}, []
    for response_id, session, seq, kind in sorted(events, key=lambda e: (e[1], e[2], e[0])):
        streaks[session] = {"good": 0, "bad": streaks.get(session, 0) + 1}.get(kind, streaks.get(session, 0))
        if kind == "bad" and streaks[session] == limit:
            found.append((response_id, session, seq))
    return sorted(found)


@pytest.mark.parametrize("late", [False, True])
def test_session_state_over_batches(spark, late):
    rng = random.Random(7)
    kinds = ["bad"] * 6 + ["good", "neutral"]
    events = [(i, f"s{i % 3}", 3 * i + (500 if i > 200 else 0), rng.choice(kinds)) for i in range(400)]
    events += [(1000 + i, "never good", i, "bad") for i in range(60)]
    arriving = rng.sample(events, len(events)) if late else events
    run = new_run_dir(spark, "test-state")
    given = []
    for n in range(0, len(arriving), 80):                   # each round starts again from the checkpoint
        spark.createDataFrame(arriving[n:n + 80], jobs.CLASSES).coalesce(1).write.mode("append").parquet(f"{run}/in")
        with session_setting(spark, *jobs.KEYED_STATE):
            stream = reached_limits(table_stream(spark, f"{run}/in", jobs.CLASSES), limit=4, block=50)
            jobs._append(stream, f"{run}/alerts", f"{run}/ckpt")
        given = rows(spark.read.parquet(f"{run}/alerts"), "response_id", "session", "seq")
        seen = reaching(arriving[:n + 80], 4)
        assert set(given) >= set(seen)                      # no batch ends with an alert outstanding
    assert len(given) == len(set(given))
    if not late:
        assert sorted(given) == seen


def test_page_records_any_batching(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "page_responses.parquet"))
    run = new_run_dir(spark, "test-records")
    scatter(spark, pages, f"{run}/in")
    jobs.page_records(spark, table_stream(spark, f"{run}/in", pages.schema, max_files=1), f"{run}/log", f"{run}/ckpt")
    got = rows(jobs.read_record_log(spark, f"{run}/log"))
    rec = P.card_records(pages.withColumn("g", F.trim("gid")), "a", extra=("g",))
    want = rows(rec.groupBy(F.col("g").alias("gid"), "year", month_name_number("month").alias("month_num"), "day")
                .agg(F.count_distinct("response_id").alias("responses")))
    assert got == want


def test_ingest_dates_restart_and_rerun(spark, data_dir):
    d = spark.read.parquet(os.path.join(data_dir, "sf0.01", "date_rows.parquet"))
    d = spark.createDataFrame(d.collect(), d.schema)
    run = new_run_dir(spark, "test-ingest")
    scatter(spark, d, f"{run}/in", parts=3)
    schema = d.schema
    jobs.ingest_dates(spark, table_stream(spark, f"{run}/in", schema, max_files=1), f"{run}/store", f"{run}/ckpt")
    first = rows(jobs.read_store(spark, f"{run}/store"))
    stored_rows = spark.read.parquet(f"{run}/store").count()
    want = rows(d.groupBy("path", "year", month_name_number("month").alias("month_num"), "day")
                .agg(F.min("loaded_at").alias("first_loaded_at")))
    assert first == want
    # a key holds one row, plus one per later batch that brought an earlier loading time
    assert len(want) <= stored_rows < len(want) * 1.05
    compact = f"{run}/compact"
    jobs.compact_store(spark, f"{run}/store", compact)
    assert spark.read.parquet(compact).count() == len(want)
    # restart on the same checkpoint: nothing new to read
    jobs.ingest_dates(spark, table_stream(spark, f"{run}/in", schema), f"{run}/store", f"{run}/ckpt")
    # a fresh checkpoint re-reads everything, but adds no row to the store
    jobs.ingest_dates(spark, table_stream(spark, f"{run}/in", schema), f"{run}/store", f"{run}/ckpt2")
    assert spark.read.parquet(f"{run}/store").count() == stored_rows
    assert rows(jobs.read_store(spark, f"{run}/store")) == want
    parts = spark.read.parquet(f"{run}/store").select("state", "district").distinct().count()
    assert parts == d.select("path").distinct().count()


def test_entity_counts(spark, data_dir):
    d = spark.read.parquet(os.path.join(data_dir, "sf0.01", "date_rows.parquet"))
    run = new_run_dir(spark, "test-counts")
    scatter(spark, d, f"{run}/in", parts=4)
    jobs.entity_counts(spark, table_stream(spark, f"{run}/in", d.schema, max_files=1), f"{run}/counts", f"{run}/ckpt")
    want = rows(d.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at")))
    assert rows(spark.read.parquet(f"{run}/counts")) == want
