"""Reconciliation jobs: match spelled-name files to the code book and plan the moves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateledger import config
from dateledger.functions.dates import whole_date
from dateledger.operators import codebook as C
from dateledger.operators import incremental as I
from dateledger.operators import reconcile as R
from dateledger.operators.common import materialize
from dateledger.operators.labeling import label_changes, label_keyed, with_fact_keys
from dateledger.sinks.store import write_date_store
from dateledger.sources.files import list_date_store, read_date_store
from dateledger.sources.tables import read_table, table_path
from dateledger.streaming.runtime import new_run_dir


def _inputs(spark: SparkSession, folder: str):
    clean = C.codebook_clean(read_table(spark, folder, "district_codes", ordered=True))
    forms = C.name_forms(clean)
    inventory = read_table(spark, folder, "file_inventory")
    pool = R.pool_candidates(forms)
    sources = R.spelled_sources(inventory, pool)
    return clean, forms, inventory, pool, sources


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_rules", ordered=True)


def fuzzy_best_match_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Closest code book district of each spelled-name file of a state, by Ratcliff-Obershelp similarity."""
    _, _, _, pool, sources = _inputs(spark, folder)
    return R.fuzzy_best_match_ratio(sources, pool)


def fuzzy_best_match_lev(spark: SparkSession, folder: str) -> DataFrame:
    """Closest code book district of each spelled-name file of a state, by normalised edit distance."""
    _, _, _, pool, sources = _inputs(spark, folder)
    return R.fuzzy_best_match_lev(sources, pool)


def _plan(spark: SparkSession, folder: str, threshold: float = config.FUZZY_THRESHOLD) -> DataFrame:
    _, _, inventory, pool, sources = _inputs(spark, folder)
    return R.reconcile_plan(sources, pool, _rules(spark, folder), inventory, threshold)


def reconcile_districts(spark: SparkSession, folder: str,
                        threshold: float = config.FUZZY_THRESHOLD) -> DataFrame:
    """The plan (dry run): one row per spelled-name file that gets a code."""
    return _plan(spark, folder, threshold).select(*R.PLAN_COLS)


def target_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Coded target files that receive more than one source or already exist, so the move must merge."""
    return R.target_collisions(_plan(spark, folder))


def plan_op_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of planned reconciliation moves per operation and method."""
    return R.plan_op_counts(_plan(spark, folder))


def skip_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Spelled-name files left alone because a skip rule names them."""
    _, _, _, _, sources = _inputs(spark, folder)
    return R.skip_rule_hits(sources, _rules(spark, folder))


def alias_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Spelled-name files whose target code an alias rule forces, beside what fuzzy matching would have chosen."""
    _, _, _, pool, sources = _inputs(spark, folder)
    return R.alias_overrides(R.fuzzy_best_match_ratio(sources, pool), _rules(spark, folder))


def rekey_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Dates of the store after the planned moves, one row per distinct date row (a dry run: nothing is written)."""
    return I.rekey_by_plan(read_table(spark, folder, "date_rows"), _plan(spark, folder))


def _rekeyed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """File listing and date rows after the planned moves."""
    plan = materialize(_plan(spark, folder))
    moves = plan.select(F.col("source_path").alias("path"), "target_path")
    inventory = read_table(spark, folder, "file_inventory")
    files = (inventory.join(moves, "path", "left").withColumn("path", F.coalesce("target_path", "path"))
             .groupBy("path").agg(F.sum("length").alias("length"), F.max("modification_time").alias("modification_time")))
    return files, I.rekey_by_plan(read_table(spark, folder, "date_rows"), plan)


def apply_reconciliation(spark: SparkSession, folder: str, out: str) -> None:
    """Write the re-keyed store and the report as tables of the new folder ``out``.

    ``date_rows`` and ``file_inventory`` have the layout that the labelling jobs
    read; ``reconcile_report`` lies beside them, and ``store`` holds the re-keyed
    store as one CSV file per district.  The stored files stay as they are, and a
    table that exists already stops the run.
    """
    files, dates = (materialize(table) for table in _rekeyed(spark, folder))
    write_date_store(dates, files, f"{out.rstrip('/')}/store")
    for name, table in (("date_rows", dates), ("file_inventory", files),
                        ("reconcile_report", reconcile_report(spark, folder))):
        table.write.parquet(table_path(out, name))


def publish_store(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the reconciled date store as one CSV file per district; list its files with their dates and bytes.

    ``out`` is the new store's folder, by default one under the checkpoint folder.
    The list comes from the files written.
    """
    out = (out or new_run_dir(spark, "date-store")).rstrip("/")
    files, dates = _rekeyed(spark, folder)
    write_date_store(materialize(dates), files, out)
    below = F.substring("path", len(out.rpartition("/")[2]) + 2, 1 << 30).alias("path")
    stored = read_date_store(spark, out).select(below).groupBy("path").agg(F.count(F.lit(1)).alias("dates"))
    return (list_date_store(spark, out).select(below, F.col("length").alias("bytes")).join(stored, "path", "left")
            .select("path", F.coalesce("dates", F.lit(0)).cast("long").alias("dates"), "bytes"))


def reconcile_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Districts whose fact labels change once the spelled-name files are reconciled."""
    before = read_table(spark, folder, "file_inventory"), read_table(spark, folder, "date_rows")
    return label_changes(with_fact_keys(read_table(spark, folder, "fact_rows")), before, _rekeyed(spark, folder))


def state_name_match(spark: SparkSession, folder: str) -> DataFrame:
    """Closest code book state of every state name in the name lists, the recovered list and the named facts."""
    tables = [read_table(spark, folder, t).select("state_name") for t in ("name_lists", "recovered_names", "named_facts")]
    return R.best_states(reduce(DataFrame.union, tables), _inputs(spark, folder)[0])


def label_named_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Label facts that name their state and district in words and hold one date column."""
    clean, _, inventory, pool, _ = _inputs(spark, folder)
    facts = read_table(spark, folder, "named_facts")
    dated = facts.withColumn("iso_date", whole_date("event_date"))
    codes = R.named_codes(facts, clean, pool).withColumnsRenamed({"state_name": "_state", "district_name": "_district"})
    # a fact without a district name still has a state
    keyed = dated.join(codes, (F.col("state_name") == F.col("_state"))
                       & F.col("district_name").eqNullSafe(F.col("_district")), "left")
    return label_keyed(keyed.select(*facts.columns, "state_code", "district_code", "iso_date"),
                       inventory, read_table(spark, folder, "date_rows"))


def reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code book districts without a coded file, each with the closest spelled-name file of its state."""
    clean, _, inventory, _, _ = _inputs(spark, folder)
    return R.reconcile_report(clean, inventory)


def mismatch_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The districts of the reconciliation report that have no close match."""
    return R.mismatch_extract(reconcile_report(spark, folder))
