"""The nearest dated district against all pairs, and labels taken from it."""

import math
import random

from conftest import rows

from dateledger.operators import labeling, nearest
from dateledger.plans import labeling as plans


def km(a, b):
    lat, lon, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def check(spark, places, others):
    tables = [spark.createDataFrame([(g, *p) for g, p in t.items()], "gid string, lat double, lon double") for t in (places, others)]
    got = {r.gid: (r.nearest_gid, r.distance_km) for r in nearest.nearest_place(*tables).collect()}
    assert set(got) == (set(places) if others else set())
    for g, (other, distance) in got.items():
        want = min((km(places[g], p), o) for o, p in others.items())
        assert abs(distance - want[0]) < 1e-6 and (other == want[1] or abs(km(places[g], others[other]) - want[0]) < 1e-9)


def test_equal_to_all_pairs(spark):
    r = random.Random(2)
    spot = lambda: (math.degrees(math.asin(r.uniform(-1, 1))), r.uniform(-180, 180))
    corners = {"pole": (90.0, 12.0), "south": (-90.0, 0.0), "east": (0.5, 180.0), "west": (0.5, -180.0), "zero": (0.0, 0.0)}
    check(spark, {f"p{i}": spot() for i in range(150)} | corners, {f"d{i}": spot() for i in range(120)} | {"e": (0.6, -179.9)})
    # a crowd far away from all places, and several at one spot
    crowd = {f"d{i}": (20 + r.random() / 50, 70 + r.random() / 50) for i in range(300)} | {"a": (20.0, 70.0), "b": (20.0, 70.0)}
    check(spark, corners | {"near": (20.0, 70.0)}, crowd)
    check(spark, corners, {})


def test_all_districts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    spots = {r.geonameid: (float(r.latitude), float(r.longitude)) for r in read("geo_dump") if r.latitude and r.longitude}
    stored = {r.path for r in read("date_rows")}
    places = {r.gid: (spots[r.gid], f"muhurat_dates/{r.state_code}/{r.district_code}.csv")
              for r in read("fetch_targets") if r.gid in spots}
    dated = {g: p for g, p in places.items() if p[1] in stored}
    want = {g: min((km(p[0], d[0]), o) for o, d in dated.items()) for g, p in places.items() if g not in dated}
    got = plans.nearest_dated_district(spark, folder).collect()
    assert {r.gid for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert r.nearest_gid == want[r.gid][1] and abs(r.distance_km - want[r.gid][0]) < 1e-6
        assert r.nearest_path == dated[r.nearest_gid][1]


def test_missing_rows_take_the_dates_of_the_standin(spark):
    labelled = spark.createDataFrame(
        [(1, "01", "01", "1990-05-05", "missing"), (2, "01", "01", None, "missing"), (3, "01", "02", "1990-05-05", "0"),
         (4, None, "02", "1990-05-05", "missing"), (5, "01", "01", "1991-05-05", "missing")],
        "row_id long, state_code string, district_code string, iso_date string, label string")
    near = spark.createDataFrame(
        [("b", "01", "01", "n", "s/02/02.csv", 3.0), ("a", "01", "01", "m", "s/02/01.csv", 3.0), ("c", "01", "01", None, None, None),
         ("d", "01", "02", "m", "s/02/01.csv", 1.0)],
        "gid string, state_code string, district_code string, nearest_gid string, nearest_path string, distance_km double")
    dates = spark.createDataFrame([("s/02/01.csv", 1990, "MAY", 5), ("s/02/02.csv", 1991, "May", 5)],
                                  "path string, year int, month string, day int")
    got = labeling.label_by_standin(labelled, near, dates)
    assert rows(got, "row_id", "label", "standin_path", "distance_km") == [
        (1, "1", "s/02/01.csv", 3.0), (2, "0", "s/02/01.csv", 3.0), (3, "0", None, None), (4, "missing", None, None),
        (5, "0", "s/02/01.csv", 3.0)]


def test_each_fact_is_looked_up_once(spark):
    """In its own file or in its stand-in's: facts without a code, a date, a file or a stand-in and repeated facts included."""
    keyed = spark.createDataFrame(
        [(1, "01", "01", "1990-05-05"), (1, "01", "01", "1990-05-05"), (2, "01", "01", None), (3, "01", "02", "1990-05-05"),
         (4, "01", "02", "1991-05-05"), (5, None, "01", "1990-05-05"), (6, "01", "03", None), (7, "01", "02", None),
         (8, "01", "04", "1990-05-05")],
        "row_id long, state_code string, district_code string, iso_date string")
    near = spark.createDataFrame(
        [("a", "01", "01", "m", "muhurat_dates/02/01.csv", 3.0), ("b", "01", "02", "m", "muhurat_dates/02/01.csv", 1.0),
         ("c", "01", "03", None, None, None), ("d", None, "01", "m", "muhurat_dates/02/01.csv", 1.0)],
        "gid string, state_code string, district_code string, nearest_gid string, nearest_path string, distance_km double")
    dates = spark.createDataFrame([("muhurat_dates/02/01.csv", 1990, "May", 5), ("muhurat_dates/01/02.csv", 1991, "May", 5),
                                   ("muhurat_dates/01/04.csv", 1990, "May", 5)], "path string, year int, month string, day int")
    inventory = spark.createDataFrame([("muhurat_dates/01/02.csv",), ("muhurat_dates/02/01.csv",)], "path string")
    got = labeling.label_by_standin(labeling.label_keyed(keyed, inventory, dates), near, dates)
    assert got.columns == [*keyed.columns, "label", "standin_path", "distance_km"]
    assert rows(got.drop("label", "standin_path", "distance_km")) == rows(keyed)
    standin = ("muhurat_dates/02/01.csv", 3.0)
    assert rows(got, "row_id", "label", "standin_path", "distance_km") == [
        (1, "1", *standin), (1, "1", *standin), (2, "0", *standin), (3, "0", None, None), (4, "1", None, None),
        (5, "missing", None, None), (6, "missing", None, None), (7, "0", None, None), (8, "missing", None, None)]
    # the file listing, the stand-ins and the dates
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 3


def test_columns_are_found_by_name(spark):
    find = lambda *names: labeling.fact_columns(spark.createDataFrame([], ", ".join(f"`{n}` string" for n in names)))
    assert find("State_CD", "DISTRICT_no", "FactYear", "FactMonth", "DAY", "old_district") == {
        "state": "State_CD", "district": "DISTRICT_no", "year": "FactYear", "month": "FactMonth", "day": "DAY"}
    assert find("id", "District", "STATE", "EventDate", "last_date") == {"state": "STATE", "district": "District", "date": "EventDate"}
    assert find("when", "state", "district", "year")["date"] == "when"
    facts = spark.createDataFrame([(" 1998-04-05", "9", "1"), ("1998-02-31", "9", "x"), ("0000-01-01", "9", "1")],
                                  "Date string, STATE string, District string")
    assert rows(labeling.with_fact_keys(facts, keep_parts=True), "district_code", "iso_date", "month_num") == [
        ("01", "1998-04-05", 4), ("01", None, None), (None, None, None)]
