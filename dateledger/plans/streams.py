"""Streaming jobs over a data set folder; each runs to the end of the input and
returns its final result read back from the written output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dateledger import config
from dateledger.sources.tables import as_session_timestamps, table_path
from dateledger.streaming import jobs
from dateledger.streaming.runtime import new_run_dir, table_stream


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    return as_session_timestamps(table_stream(spark, path, schema, max_files))


def stream_ingest_dates(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Date rows ingested as a stream into a de-duplicated store that survives restarts; returns the store."""
    run = run_dir or new_run_dir(spark, "ingest-dates")
    jobs.ingest_dates(spark, _stream(spark, folder, "date_rows"), f"{run}/store", f"{run}/checkpoint")
    return jobs.read_store(spark, f"{run}/store")


def stream_entity_counts(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Running count of appended date rows per date file, republished after every batch; returns the final counts."""
    run = run_dir or new_run_dir(spark, "entity-counts")
    jobs.entity_counts(spark, _stream(spark, folder, "date_rows"), f"{run}/counts", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/counts")


def stream_page_records(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Fetched pages as a stream turned into new dated records per district, each counted once; returns the records."""
    run = run_dir or new_run_dir(spark, "page-records")
    jobs.page_records(spark, _stream(spark, folder, "page_responses"), f"{run}/log", f"{run}/checkpoint")
    return jobs.read_record_log(spark, f"{run}/log")


def stream_streak_alerts(spark: SparkSession, folder: str, run_dir: str | None = None,
                         limit: int = config.STREAK_LIMIT) -> DataFrame:
    """Live bad-response streaks per fetch session over a stream of responses; returns every response's streak."""
    run = run_dir or new_run_dir(spark, "streaks")
    jobs.streak_alerts(spark, _stream(spark, folder, "page_responses"), f"{run}/out", f"{run}/checkpoint", limit)
    return jobs.read_streaks(spark, f"{run}/out", limit)
