"""Validation of hand-recovered districts against the gazetteer and name lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dateledger import config
from dateledger.functions.similarity import lev_similarity, weighted_ratio
from dateledger.functions.text import strip_state_prefix
from dateledger.operators.common import first_per_key
from dateledger.sources.tables import order_cols

RECOVERED_COLS = ["state_name", "district_name", "matched_district", "geoname_id"]


def dedup_keep_first(recovered: DataFrame) -> DataFrame:
    """First row (table order) of each exact (state_name, district_name)."""
    return first_per_key(recovered, ["state_name", "district_name"], order_cols()).select(*RECOVERED_COLS)


def recovered_with_dump(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Attach the ADM2 record of the id and the ADM1 record of its state (left joins)."""
    adm2 = geo.filter(F.col("feature_code") == "ADM2").select(
        F.col("geonameid").alias("geoname_id"), F.col("name").alias("adm2_name"), "admin1")
    adm1 = geo.filter(F.col("feature_code") == "ADM1").select("admin1", F.col("name").alias("official_state"))
    return (
        rows.join(adm2, "geoname_id", "left")
        .join(adm1, "admin1", "left")
        .select(*RECOVERED_COLS, "adm2_name", "admin1", "official_state")
    )


def _id_mark(geo: DataFrame, name: str) -> DataFrame:
    return (geo.select(F.col("geonameid").alias("geoname_id")).distinct()
                             .withColumn(name, F.lit(True)))


def existence_marks(recovered: DataFrame, geo: DataFrame) -> DataFrame:
    j = recovered.join(_id_mark(geo, "_e"), "geoname_id", "left")
    return j.select("state_name", "district_name", "geoname_id", F.col("_e").isNotNull().alias("exists"))


def state_prefix_strip(geo: DataFrame) -> DataFrame:
    return geo.filter(F.col("feature_code") == "ADM1").select(
        "geonameid", "admin1", "name", strip_state_prefix("name").alias("state"))


def _missing_pairs(name_lists: DataFrame) -> DataFrame:
    return (
        name_lists.filter(F.col("list_name") == "missing").select("state_name", "district_name").distinct()
        .withColumn("_m", F.lit(True)))


def was_missing_marks(rows: DataFrame, name_lists: DataFrame) -> DataFrame:
    j = rows.join(_missing_pairs(name_lists), ["state_name", "district_name"], "left")
    return j.select("state_name", "district_name", F.col("_m").isNotNull().alias("was_missing"))


def _checked(rows: DataFrame, geo: DataFrame, name_lists: DataFrame) -> DataFrame:
    j = recovered_with_dump(rows, geo).withColumn("official_state", strip_state_prefix("official_state"))
    j = j.join(_id_mark(geo.filter("geonameid <> ''"), "_e"), "geoname_id", "left").join(
        _missing_pairs(name_lists), ["state_name", "district_name"], "left")
    return j.select(
        *RECOVERED_COLS,
        F.col("_e").isNotNull().alias("exists_in_dump"),
        "official_state",
        F.coalesce(F.col("official_state") == F.col("state_name"), F.lit(False)).alias("state_match"),
        F.col("_m").isNotNull().alias("was_missing"),
    )


def validate_recovered(rows: DataFrame, geo: DataFrame, name_lists: DataFrame) -> DataFrame:
    """The exact checks of every (deduplicated) recovered row, dump fan-out kept."""
    return _checked(rows, geo, name_lists).drop("official_state")


def recovery_report(rows: DataFrame, geo: DataFrame, name_lists: DataFrame,
                    threshold: float = config.MEMBERSHIP_THRESHOLD) -> DataFrame:
    """All four checks of every recovered row; the fourth is the likeness (0-100) of
    ``matched_district`` to the closest name of its state's second list."""
    second = name_lists.filter("list_name = 'second'").select("state_name", F.col("district_name").alias("cand"))
    scores = (rows.select("state_name", "matched_district").join(second, "state_name").distinct()
              .withColumn("score", weighted_ratio("matched_district", "cand"))
              .groupBy("state_name", "matched_district").agg(F.max("score").alias("second_score")))
    out = _checked(rows, geo, name_lists).join(scores, ["state_name", "matched_district"], "left")
    out = out.fillna(0.0, ["second_score"]).withColumn("in_second_list", F.col("second_score") >= threshold)
    return out.select(
        *RECOVERED_COLS, "exists_in_dump", "official_state", "state_match", "was_missing", "in_second_list",
        "second_score", (F.col("exists_in_dump") & F.col("state_match") & F.col("was_missing")
                         & F.col("in_second_list")).alias("passed"))


CHECKS = ["exists_in_dump", "state_match", "was_missing"]


def check_percentages(checked: DataFrame, checks: Sequence[str] = CHECKS) -> DataFrame:
    agg = checked.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(c) for c in checks])
    structs = [F.struct(F.lit(c).alias("check"), F.col(c).alias("passing")) for c in checks]
    out = agg.select("rows", F.inline(F.array(*structs)))
    return out.select(
        "check", "passing", "rows",
        F.try_divide(100.0 * F.col("passing").cast("double"), F.col("rows").cast("double")).alias("pct"))


def failed_checks(checked: DataFrame) -> DataFrame:
    return checked.filter(~F.col("exists_in_dump") | ~F.col("state_match") | ~F.col("was_missing"))


def _second_pool(name_lists: DataFrame) -> DataFrame:
    """Distinct names of the second list per state, first place in list order kept."""
    second = name_lists.filter(F.col("list_name") == "second")
    return second.groupBy("state_name", F.col("district_name").alias("cand")).agg(
        F.min(F.struct(*order_cols())).alias("_first"))


def second_list_match(rows: DataFrame, name_lists: DataFrame,
                      threshold: float = config.MEMBERSHIP_THRESHOLD) -> DataFrame:
    """Best weighted-ratio match (0-100) of matched_district in its state's second
    list; ties -> first in list order; in_list = score >= threshold; no pool ->
    best null, score 0, in_list false."""
    pool = _second_pool(name_lists)
    pairs = rows.join(pool, "state_name", "left")
    names = pairs.select("matched_district", "cand").filter(F.col("cand").isNotNull()).distinct()
    names = names.withColumn("score", weighted_ratio(F.col("matched_district"), F.col("cand")))
    scored = pairs.join(names, ["matched_district", "cand"], "left")
    return _top(scored, F.col("_first"), threshold)


def second_list_match_lev(rows: DataFrame, name_lists: DataFrame,
                          threshold: float = config.MEMBERSHIP_THRESHOLD) -> DataFrame:
    """Native variant: 100 * normalised edit similarity; ties -> smallest name."""
    pool = _second_pool(name_lists)
    scored = rows.join(pool, "state_name", "left").withColumn(
        "score", F.when(F.col("cand").isNotNull(), 100.0 * lev_similarity("matched_district", "cand")))
    return _top(scored, F.col("cand"), threshold)


def _top(scored: DataFrame, tie, threshold: float) -> DataFrame:
    key = ["state_name", "district_name", "matched_district", "geoname_id"]
    w = Window.partitionBy(*key).orderBy(F.col("score").desc_nulls_last(), tie.asc_nulls_last())
    top = scored.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    score = F.coalesce(F.col("score"), F.lit(0.0)).cast("double")
    return top.select(
        "state_name", "district_name", F.col("cand").alias("best"), score.alias("score"),
        (score >= threshold).alias("in_list"))
