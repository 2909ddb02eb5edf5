"""Tri-state labelling of fact rows and its diagnostics.

Every fact row gets ``label``:

* ``missing`` - a code does not parse or its district has no date file;
* ``1``       - the row's ISO date is listed in the district's file;
* ``0``       - the file exists (even with no rows) but does not list the date.

Plan: facts -> join to the (small) file listing -> equi-join to the
distinct listed dates on the codes and the date that the result holds anyway,
so no key travels beside them.  Rows without a code or a date get unique
never-matching values for the join, so they spread over all tasks instead of
piling onto the null key's task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateledger import config
from dateledger.functions.codes import pad_code
from dateledger.functions.dates import (
    iso_from_parts,
    iso_unparsed,
    is_calendar_date,
    month_name_number,
    whole_date,
    with_iso_date,
    year_of_iso,
)
from dateledger.functions.paths import coded_path, path_codes
from dateledger.operators.common import global_rank, keep_table, materialize


#: Word that the name of each part's column contains, in any case.
FACT_PARTS = ("state", "district", "year", "month")


def fact_columns(df: DataFrame, names: dict[str, str] | None = None) -> dict[str, str]:
    """The columns of a fact table that hold ``state``, ``district`` and the date, found by their names.

    The first column in order that fits counts, in any case: the part's word stands in
    the name; the day's column is called ``day`` or has ``date_`` in its name.  Without
    a column for each of year, month and day, ``date`` names the one column that holds
    the whole date: the first with ``date`` in its name, else the first of all.
    ``names`` sets columns by hand.  An error tells which columns can't be found.
    """
    names = names or {}
    if absent := sorted(set(names.values()) - set(df.columns)):
        raise ValueError(f"fact table has no column {', '.join(absent)}")
    lower = [(c.lower(), c) for c in df.columns]
    found = {part: next((c for low, c in lower if part in low), None) for part in FACT_PARTS}
    found["day"] = next((c for low, c in lower if low == "day" or "date_" in low), None)
    found |= names
    if lacking := [part for part in ("state", "district") if not found[part]]:
        raise ValueError(f"fact table has no column for {' and '.join(lacking)}")
    parts = ("year", "month", "day")
    if "date" not in names and all(found[part] for part in parts):
        return found
    found.setdefault("date", next((c for low, c in lower if "date" in low), df.columns[0]))
    return {part: c for part, c in found.items() if part not in parts}


def with_codes(df: DataFrame, state: str = "state", district: str = "district") -> DataFrame:
    return df.withColumns({"state_code": pad_code(state), "district_code": pad_code(district)})


DATE_PARTS = ("year_num", "month_num", "day_num")
#: Begins the values that stand for null in a join; no code, date or path begins so.
NO_VALUE = "\u0000"


def with_fact_keys(df: DataFrame, cols: dict[str, str] | None = None, keep_parts: bool = False) -> DataFrame:
    """Add ``state_code``, ``district_code`` and ``iso_date`` to fact rows.

    With ``keep_parts`` the parsed ``year_num``, ``month_num`` and ``day_num``
    are kept too (after ``district_code``).
    """
    c = fact_columns(df, cols)
    coded = df.withColumns({"state_code": pad_code(c["state"]), "district_code": pad_code(c["district"])})
    if "date" not in c:
        return with_iso_date(coded, c["year"], c["month"], c["day"], parts=DATE_PARTS if keep_parts else None)
    date = F.try_to_date(whole_date(c["date"]), "yyyy-MM-dd")
    parts = dict(zip(DATE_PARTS, (F.year(date), F.month(date), F.day(date)))) if keep_parts else {}
    return coded.withColumns(parts | {"iso_date": whole_date(c["date"])})


def stored_iso(date_rows: DataFrame) -> DataFrame:
    """Date rows with ``month_num`` and ``iso_date`` (no calendar check).

    The month is parsed in a projection of its own, so the key reuses it.
    """
    with_month = date_rows.withColumn("month_num", month_name_number("month"))
    return with_month.withColumn("iso_date", iso_from_parts("year", "month_num", "day"))


def listed_dates(date_rows: DataFrame) -> DataFrame:
    """Distinct ``(path, iso_date)`` of the stored rows, null dates left out.

    Stored year and day are never null, so the key is null exactly when the
    month name is not recognised; the filter tests the month only.
    """
    d = stored_iso(date_rows)
    return d.filter(F.col("month_num").isNotNull() & F.col("year").isNotNull() & F.col("day").isNotNull()) \
        .select("path", "iso_date").distinct()


def coded_dates(date_rows: DataFrame, store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Distinct ``(state_code, district_code, iso_date)`` of the stored rows whose file is named by codes."""
    state, district = path_codes("path")
    return (listed_dates(date_rows).withColumns({"state_code": state, "district_code": district})
            .filter(F.col("path") == coded_path(store_prefix, "state_code", "district_code"))
            .select("state_code", "district_code", "iso_date").distinct())


def label_facts(facts: DataFrame, inventory: DataFrame, date_rows: DataFrame,
                store_prefix: str = config.STORE_PREFIX,
                cols: dict[str, str] | None = None) -> DataFrame:
    """Label every fact row; input columns kept, then state_code, district_code,
    iso_date, label.  The row count is preserved."""
    return label_keyed(with_fact_keys(facts, cols), inventory, date_rows, store_prefix)


def label_keyed(facts: DataFrame, inventory: DataFrame, date_rows: DataFrame,
                store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Add ``label`` to rows that hold ``state_code``, ``district_code`` and ``iso_date``."""
    keyed = facts.withColumn("_path", coded_path(store_prefix, "state_code", "district_code"))

    files = inventory.select(F.col("path").alias("_path")).distinct().withColumn("_file", F.lit(True))
    keyed = keyed.join(files, "_path", "left")

    joined = with_hits(keyed, coded_dates(date_rows, store_prefix), ["state_code", "district_code"])
    # nested, so that Spark sees that a test for ``missing`` needs no dates, and then leaves out their join
    found = F.when(F.col("_hit").isNotNull(), config.LABEL_HIT).otherwise(config.LABEL_NO_HIT)
    label = F.when(F.col("_file").isNull(), config.LABEL_MISSING).otherwise(found)
    return joined.withColumn("label", label).select(*facts.columns, "label")


def with_hits(rows: DataFrame, dates: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Add ``_hit``: true where ``dates`` holds the row's ``file_keys`` and ``iso_date``, else null.

    Nulls in these columns get values of their own for the join, so such rows don't meet in one task.
    """
    keys = ["iso_date", *file_keys]
    apart = F.concat(F.lit(NO_VALUE), F.xxhash64(*rows.columns).cast("string"))
    hits = dates.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = rows.withColumns({k: F.coalesce(k, apart) for k in keys}).join(hits, keys, "left")
    return joined.withColumns({k: F.when(~F.startswith(k, F.lit(NO_VALUE)), F.col(k)) for k in keys})


def listed_distance(labelled: DataFrame, date_rows: DataFrame, store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """The nearest listed dates on or before and on or after the date of each fact whose district has a file.

    Adds ``previous_date``, ``next_date`` and ``days_away``.  Facts without a calendar
    date or a date file have no row.  The search runs on the distinct dates of each
    district, at most one per calendar day, so districts with many facts cost no more.
    """
    key = ["state_code", "district_code", "iso_date"]
    # of the given label only ``missing`` is read, so Spark leaves out the join that tells 1 from 0;
    # kept as Parquet, since all facts are kept and the distinct dates need three of their columns only
    facts = keep_table(labelled.filter(F.col("label") != config.LABEL_MISSING).drop("label"), "dated-facts")
    asked = facts.select(*key).distinct().withColumn("asked", F.lit(True))
    listed = coded_dates(date_rows, store_prefix).withColumn("listed", F.lit(True))
    # one row per district and day in either table, so its parts fit in memory and nothing needs sorting
    days = asked.join(listed.hint("shuffle_hash"), key, "full")
    # made null, not filtered, as the optimizer would put a filter's date parser into the scan of all facts
    days = days.withColumn("iso_date", F.when(whole_date("iso_date").isNotNull(), F.col("iso_date")))
    # both look back, one from each end: a frame that looks ahead is computed anew for every row
    latest = lambda order: F.last(F.when(F.col("listed"), F.col("iso_date")), ignorenulls=True).over(
        Window.partitionBy("state_code", "district_code").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    near = days.select(*key, "asked", latest(F.asc("iso_date")).alias("previous_date"),
                       latest(F.desc("iso_date")).alias("next_date")).filter("asked").drop("asked")
    away = lambda a, b: F.datediff(F.to_date(a), F.to_date(b))
    return (facts.join(near.hint("shuffle_hash"), key)
            .withColumn("days_away", F.least(away("iso_date", "previous_date"), away("next_date", "iso_date")))
            .withColumn("label", F.when(F.col("days_away") == 0, config.LABEL_HIT).otherwise(config.LABEL_NO_HIT))
            .select(*labelled.columns, "previous_date", "next_date", "days_away"))


def label_by_standin(labelled: DataFrame, nearest: DataFrame, date_rows: DataFrame,
                     store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Label ``missing`` rows by the dates of the nearest dated district.

    ``nearest`` comes from :func:`~dateledger.operators.nearest.nearest_dated`.  Of
    several places with one code pair the closest to its stand-in counts.  Adds
    ``standin_path`` and ``distance_km``, null where the own file decides or none is near.
    Each row is looked up once, in its own file or in its stand-in's.
    """
    # kept as Parquet, as Spark then knows its size and shuffles no facts for it while it is small
    standins = keep_table(
        nearest.filter(F.col("nearest_path").isNotNull()).groupBy("state_code", "district_code")
        .agg(F.min(F.struct("distance_km", "gid", "nearest_path")).alias("_near")), "standins")
    # of the given label only ``missing`` is read, so Spark leaves out the join that tells 1 from 0
    missing = F.col("_missing")
    rows = labelled.withColumn("_missing", F.col("label") == config.LABEL_MISSING).drop("label")
    rows = rows.join(standins, ["state_code", "district_code"], "left").withColumns({
        "_path": F.when(missing, F.col("_near.nearest_path")).otherwise(coded_path(store_prefix, "state_code", "district_code")),
        "distance_km": F.when(missing, F.col("_near.distance_km"))}).drop("_near")
    found = F.when(F.col("_hit").isNotNull(), config.LABEL_HIT).otherwise(config.LABEL_NO_HIT)
    return (with_hits(rows, listed_dates(date_rows).withColumnRenamed("path", "_path"), ["_path"])
            .withColumns({"label": F.when(F.col("_path").isNull(), config.LABEL_MISSING).otherwise(found),
                          "standin_path": F.when(missing, F.col("_path"))})
            .select(*labelled.columns, "standin_path", "distance_km"))


# --- diagnostics over labelled rows -------------------------------------------

def total_counts() -> list[Column]:
    """Aggregates of labelled rows: all of them, and those of each label."""
    lab = F.col("label")
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == config.LABEL_HIT).alias("ones"),
        F.count_if(lab == config.LABEL_NO_HIT).alias("zeros"),
        F.count_if(lab == config.LABEL_MISSING).alias("missing"),
    ]


def label_totals(labelled: DataFrame) -> DataFrame:
    return labelled.agg(*total_counts())


def entity_hit_rate(labelled: DataFrame) -> DataFrame:
    """Per district with a file: total rows, hits, hit_rate in [0, 1]."""
    return (
        labelled.filter(F.col("label").isin(config.LABEL_HIT, config.LABEL_NO_HIT))
        .groupBy("state_code", "district_code")
        .agg(F.count_if(F.col("label") == config.LABEL_HIT).alias("hits"),
             F.count(F.lit(1)).alias("total"))
        .withColumn("hit_rate", F.col("hits").cast("double") / F.col("total").cast("double"))
        .select("state_code", "district_code", "hits", "total", "hit_rate")
    )


def missing_by_entity(labelled: DataFrame) -> DataFrame:
    """Rows labelled missing per code pair (nulls are a group), ranked and as percent.

    One row per district code pair, ranked with a distributed global rank.
    """
    # kept, as the total and the ranks both read it: the facts are labelled once
    grouped = materialize(
        labelled.filter(F.col("label") == config.LABEL_MISSING)
        .groupBy("state_code", "district_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = grouped.agg(F.sum("rows").alias("_all"))
    ranked = global_rank(
        grouped,
        [F.col("rows").desc(), F.col("state_code").asc_nulls_first(),
         F.col("district_code").asc_nulls_first()],
    )
    # ``total`` is a one-row aggregate: this attaches one value to every row
    return ranked.crossJoin(F.broadcast(total)).select(
        "state_code", "district_code", "rows", "rank",
        (100.0 * F.col("rows") / F.col("_all")).alias("pct"),
    )


def missing_ranked(missing: DataFrame, store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Needed-but-absent files with both codes known, renumbered, percent as text.

    The percent divisor is all missing rows, null code pairs included.
    """
    total = missing.agg(F.sum("rows").alias("_all"))
    kept = missing.filter(F.col("state_code").isNotNull() & F.col("district_code").isNotNull())
    ranked = global_rank(kept.drop("rank"), [F.col("rows").desc(), F.col("state_code"), F.col("district_code")])
    # ``total`` is a one-row aggregate: this attaches one value to every row
    return ranked.crossJoin(F.broadcast(total)).select(
        coded_path(store_prefix, "state_code", "district_code").alias("path"),
        "rows",
        "rank",
        F.format_string("%.1f%%", 100.0 * F.col("rows").cast("double") / F.col("_all").cast("double")).alias("pct_text"),
    )


def year_coverage(labelled: DataFrame) -> DataFrame:
    """Per calendar year of real calendar dates: rows, ones, missing.

    Rows are counted per date first, so the calendar test runs once per distinct date.
    """
    def rows(label: str) -> Column:
        return F.count_if(F.col("label") == label)

    # kept before it is filtered, as the optimizer would put the date parser into the scan's filter
    dates = materialize(labelled.groupBy("iso_date").agg(
        F.count(F.lit(1)).alias("rows"), rows(config.LABEL_HIT).alias("ones"), rows(config.LABEL_MISSING).alias("missing")))
    return (dates.filter(is_calendar_date("iso_date")).groupBy(year_of_iso("iso_date").alias("year"))
            .agg(*[F.sum(c).alias(c) for c in ("rows", "ones", "missing")]))


_RATE_COLS = ["state_code", "district_code", "hits", "total", "hit_rate"]


def lowest_hit_rates(rates: DataFrame, k: int = 10) -> DataFrame:
    top = rates.orderBy(F.col("hit_rate").asc(), "state_code", "district_code").limit(k)
    # the window numbers only the k rows left after the limit
    w = Window.orderBy(F.col("hit_rate").asc(), "state_code", "district_code")
    return top.withColumn("rank", F.row_number().over(w)).select("rank", *_RATE_COLS)


def highest_hit_rates(rates: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("hit_rate").desc(), F.col("state_code").desc(), F.col("district_code").desc()]
    top = rates.orderBy(*order).limit(k)
    # the window numbers only the k rows left after the limit
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", *_RATE_COLS)


def low_rate_warnings(rates: DataFrame, min_total: int = 100, max_rate: float = 0.02) -> DataFrame:
    return rates.filter((F.col("total") >= min_total) & (F.col("hit_rate") < max_rate))


def distinct_entities(keyed: DataFrame) -> DataFrame:
    """Number of distinct code pairs; a null code is a value of its own."""
    return keyed.select("state_code", "district_code").distinct().agg(F.count(F.lit(1)).alias("n"))


def label_domain(labelled: DataFrame) -> DataFrame:
    return labelled.select("label").distinct()


def failing_rows(keyed: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` rows (by row_id) whose date does not parse, plus their number.

    ``keyed`` comes from :func:`with_fact_keys` with ``keep_parts=True``; the
    rows are picked by testing the parsed parts, which equals testing for a
    null ``iso_date``.
    """
    bad = keyed.filter(iso_unparsed(*DATE_PARTS))
    n = bad.agg(F.count(F.lit(1)).alias("n_failing"))
    first = bad.select("row_id", "year", "month", "day").orderBy("row_id").limit(k)
    # ``n`` is a one-row count attached to the k rows
    return first.crossJoin(F.broadcast(n))


def entity_date_stats(date_rows: DataFrame, first: int = 5) -> DataFrame:
    """Per path: stored rows, distinct dates, year span, ``first`` smallest ISO dates.

    The smallest dates are ranked per path with ``row_number() <= first``, which
    Spark limits per group before the shuffle: no path's whole date set is ever
    gathered, and a file holding a large share of rows sends at most ``first``
    rows per task.
    """
    d = stored_iso(date_rows)
    stats = d.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("year", "month_num", "day")).alias("n_dates"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    dates = d.filter(F.col("iso_date").isNotNull()).select("path", "iso_date").distinct()
    w = Window.partitionBy("path").orderBy("iso_date")
    smallest = dates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= first)
    firsts = smallest.groupBy("path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "iso_date"))), lambda x: x["iso_date"])
        .alias("first_dates"))
    out = stats.join(firsts, "path", "left")
    return out.select("path", "rows", "n_dates", "min_year", "max_year",
                      F.coalesce("first_dates", F.array().cast("array<string>")).alias("first_dates"))


def listed_date_lift(labelled: DataFrame, date_rows: DataFrame,
                     store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """Per district, hits beside the hits that dates drawn by chance would give.

    Each fact row expects the share of its year's days that its district lists.
    Facts are counted per district and date before they meet the listed dates,
    and only real calendar days of years 1 to 9999 count on either side.
    """
    year = year_of_iso("iso_date")
    real = is_calendar_date("iso_date") & year.between(1, 9999)
    leap = (F.col("year") % 4 == 0) & ((F.col("year") % 100 != 0) | (F.col("year") % 400 == 0))
    # kept before they are filtered, as the optimizer would put the date parser into the scan's filter
    per_date = materialize(
        labelled.filter(F.col("label").isin(config.LABEL_HIT, config.LABEL_NO_HIT))
        .groupBy("state_code", "district_code", "iso_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == config.LABEL_HIT).alias("hits")))
    per_year = (
        per_date.filter(real).groupBy("state_code", "district_code", year.alias("year"))
        .agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
        .withColumn("path", coded_path(store_prefix, "state_code", "district_code"))
    )
    listed = (materialize(listed_dates(date_rows)).filter(real).groupBy("path", year.alias("year"))
              .agg(F.count(F.lit(1)).alias("listed")))
    share = F.coalesce(F.col("listed"), F.lit(0)) / F.when(leap, 366).otherwise(365)
    out = per_year.join(listed, ["path", "year"], "left").groupBy("state_code", "district_code").agg(
        F.sum("rows").alias("rows"), F.sum("hits").alias("hits"), F.sum(F.col("rows") * share).alias("expected"))
    return out.withColumn("lift", F.try_divide("hits", "expected"))


def label_changes(keyed: DataFrame, before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Districts whose fact labels differ between two date stores.

    ``before`` and ``after`` are each a file listing and date rows.  Facts are
    counted per district and date first, so each distinct key is labelled once.
    """
    counts = keyed.groupBy("state_code", "district_code", "iso_date").agg(F.count(F.lit(1)).alias("n"))
    old = label_keyed(counts, *before).withColumnRenamed("label", "label_before")
    both = label_keyed(old, *after).withColumnRenamed("label", "label_after")

    def rows(column: str, label: str):
        return F.sum(F.when(F.col(column) == label, F.col("n")).otherwise(0))

    return (
        both.filter("state_code is not null and district_code is not null").groupBy("state_code", "district_code")
        .agg(F.sum("n").alias("rows"),
             rows("label_before", config.LABEL_MISSING).alias("missing_before"),
             rows("label_after", config.LABEL_MISSING).alias("missing_after"),
             rows("label_before", config.LABEL_HIT).alias("hits_before"),
             rows("label_after", config.LABEL_HIT).alias("hits_after"),
             F.bool_or(F.col("label_before") != F.col("label_after")).alias("_differs"))
        .filter("_differs").drop("_differs")
    )


def spot_check_sample(labelled: DataFrame, date_rows: DataFrame, n: int = 10, seed: int = 42,
                      store_prefix: str = config.STORE_PREFIX) -> DataFrame:
    """A repeatable sample of ``n`` hit rows with their file's date statistics.

    Rows are ordered by a seeded hash of row_id (the same for any partitioning)
    and the first ``n`` taken; statistics are computed only for their files.
    The ``n`` chosen rows are cached and filled at once: they are used twice (to
    pick the files and in the final join), and the labelling behind them should
    run once.  A lost cache block is recomputed from the lineage.
    """
    hits = labelled.filter(F.col("label") == config.LABEL_HIT).select(
        "row_id", "state_code", "district_code", "iso_date")
    order = F.xxhash64(F.col("row_id"), F.lit(seed))
    sample = hits.withColumn("_h", order).orderBy("_h", "row_id").limit(n).drop("_h")
    sample = sample.withColumn("path", coded_path(store_prefix, "state_code", "district_code")).persist()
    sample.count()
    paths = F.broadcast(sample.select("path").distinct())
    stats = entity_date_stats(date_rows.join(paths, "path", "left_semi"))
    return sample.join(F.broadcast(stats), "path", "left").select(
        "row_id", "state_code", "district_code", "iso_date", "min_year", "max_year",
        F.col("n_dates").cast("long").alias("n_dates"),
        F.array_join("first_dates", ", ").alias("first_dates"),
    )
