"""The most similar calendar of each district against all pairs."""

import random

from conftest import rows

from dateledger.operators.twins import calendar_twins

SCHEMA = "state_code string, district_code string, iso_date string"


def twins(spark, calendars):
    table = spark.createDataFrame([(*k, d) for k, dates in calendars.items() for d in dates], SCHEMA)
    return {tuple(r)[:2]: tuple(r)[2:] for r in calendar_twins(table).collect()}


def test_equal_to_all_pairs(spark):
    r = random.Random(4)
    days = [f"19{y}-0{m}-{d}" for y in range(10, 99) for m in range(1, 10) for d in range(10, 19)]  # more than one slice
    calendars = {(f"{n % 7:02}", f"{n:02}"): set(r.sample(days[:60] if n % 3 else days, r.choice([1, 5, 40]))) for n in range(60)}
    calendars["98", "01"] = calendars["97", "99"] = set(days)
    want = {}
    for k, own in calendars.items():
        score, _, twin = min((-len(own & other) / len(own | other), c, c) for c, other in calendars.items() if c != k)
        want[k] = (len(own), *(twin if score else (None, None)), len(own & calendars[twin]), -score or 0.0)
    assert twins(spark, calendars) == want


def test_ties_null_dates_and_districts_alone(spark):
    same = {"1990-01-01", "1990-02-30"}
    got = twins(spark, {("03", "01"): same, ("02", "09"): same, ("02", "10"): same, ("05", "05"): {"1991-01-01", None}, ("06", "06"): {None}})
    assert got == {("03", "01"): (2, "02", "09", 2, 1.0), ("02", "09"): (2, "02", "10", 2, 1.0),
                   ("02", "10"): (2, "02", "09", 2, 1.0), ("05", "05"): (1, None, None, 0, 0.0)}
    assert rows(calendar_twins(spark.createDataFrame([], SCHEMA))) == []
    assert twins(spark, {("05", "05"): {"1991-01-01"}}) == {("05", "05"): (1, None, None, 0, 0.0)}
