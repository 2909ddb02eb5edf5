"""The most similar calendar of every district.

A page served for the wrong place fills a district's file with another district's
dates, so two districts with (nearly) the same calendar are worth a look.

The comparison is exact: every calendar meets every other one.  A calendar is one
row with at most one number per day, and two-digit codes allow 10,000 districts.
They are split into ``BLOCKS`` blocks by code; each pair of blocks is compared in a
task of its own, which returns only the closest calendar of each district.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateledger.operators.common import global_rank, materialize

BLOCKS = 16
DAYS_AT_ONCE = 4096


def _marks(calendars: pd.Series, start: int) -> np.ndarray:
    """One row per calendar, one column per day from ``start`` on: 1 where the day is listed."""
    row = np.repeat(np.arange(len(calendars)), calendars.map(len).to_numpy())
    day = np.concatenate(calendars.to_list()) - start
    inside = (day >= 0) & (day < DAYS_AT_ONCE)
    marks = np.zeros((len(calendars), DAYS_AT_ONCE), np.float32)
    marks[row[inside], day[inside]] = 1
    return marks


def _shared_days(left: pd.Series, right: pd.Series) -> np.ndarray:
    """Number of days that each left calendar has in common with each right one."""
    last = min(left.map(max).max(), right.map(max).max())
    return sum((_marks(left, start) @ _marks(right, start).T).astype(np.int64)
               for start in range(0, last + 1, DAYS_AT_ONCE))


def _closest(own: pd.DataFrame, others: pd.DataFrame, shared: np.ndarray) -> pd.DataFrame:
    """The most similar of ``others`` for each of ``own``; ``others`` are in order of their codes, and the first wins."""
    size, other_size = own["days"].map(len).to_numpy(), others["days"].map(len).to_numpy()
    similarity = shared / (size[:, None] + other_size - shared)
    similarity[own["code"].to_numpy()[:, None] == others["code"].to_numpy()] = -1
    best = similarity.argmax(axis=1)
    rows = np.arange(len(own))
    return pd.DataFrame({"code": own["code"].to_numpy(), "dates": size, "similarity": similarity[rows, best],
                         "twin": others["code"].to_numpy()[best], "shared": shared[rows, best]})


def _compare_blocks(calendars: pd.DataFrame) -> pd.DataFrame:
    calendars = calendars.sort_values("code")
    left = calendars[calendars["block"] == calendars["low"]]
    right = calendars[calendars["block"] == calendars["high"]]
    if left.empty or right.empty:
        return pd.DataFrame({c: [] for c in ("code", "dates", "similarity", "twin", "shared")})
    shared = _shared_days(left["days"], right["days"])
    return pd.concat([_closest(left, right, shared), _closest(right, left, shared.T)])


def calendar_twins(date_sets: DataFrame) -> DataFrame:
    """For every district with a date, the other district whose listed dates are most alike.

    ``date_sets`` holds distinct ``state_code, district_code, iso_date`` with two-digit
    codes; null dates don't count.  ``similarity`` is the number of ``shared`` dates over
    the dates that either district lists.  Ties go to the smallest code pair.  A district
    that shares no date has null twin codes and 0.  The relation is not mutual.
    """
    dates = materialize(date_sets.filter(F.col("iso_date").isNotNull()))
    days = global_rank(dates.select("iso_date").distinct(), [F.col("iso_date")], "day")
    code = F.col("state_code").cast("int") * 100 + F.col("district_code").cast("int")
    calendars = (dates.join(days, "iso_date").groupBy(code.alias("code")).agg(F.collect_list("day").alias("days"))
                 .withColumn("block", F.col("code") % BLOCKS))
    partners = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    best = (calendars.withColumn("partner", partners)
            .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
            .groupBy("low", "high")
            .applyInPandas(_compare_blocks, "code int, dates long, similarity double, twin int, shared long")
            .groupBy("code", "dates")
            .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "twin", "shared", "similarity")).alias("best")))
    alike = F.col("best.similarity") > 0

    def two_digits(number):
        return F.lpad(number.cast("int").cast("string"), 2, "0")

    return best.select(
        two_digits(F.col("code") / 100).alias("state_code"), two_digits(F.col("code") % 100).alias("district_code"), "dates",
        F.when(alike, two_digits(F.col("best.twin") / 100)).alias("twin_state_code"),
        F.when(alike, two_digits(F.col("best.twin") % 100)).alias("twin_district_code"),
        F.when(alike, F.col("best.shared")).otherwise(F.lit(0)).cast("long").alias("shared"),
        F.when(alike, F.col("best.similarity")).otherwise(F.lit(0.0)).alias("similarity"))
