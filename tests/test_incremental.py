"""Worklist, ledger, resume and append rules on made-up rows."""

import datetime

from pyspark.sql import functions as F

from dateledger.operators import incremental as I

from conftest import rows

OLD = datetime.datetime(2024, 1, 1)
NEW = datetime.datetime(2024, 8, 1)
SCHEMA = "path string, year int, month string, day int, loaded_at timestamp"


def test_worklist_and_ledger(spark):
    wl = spark.createDataFrame([("S", "A", "11"), ("S", "B", " 12 "), ("S", "C", ""), ("S", "D", "13"), ("S", "E", None)],
                               "state string, district string, geoname_id string")
    ledger = I.ledger_ids(spark.createDataFrame([("12",), ("  ",), ("12 ",), ("99",)], "value string"))
    assert rows(ledger) == [("12",), ("99",)]
    assert rows(I.active_worklist(wl, ledger)) == [("S", "A", "11"), ("S", "D", "13")]
    assert rows(I.progress_counts(wl, ledger)) == [(3, 1, 2)]
    tasks = I.fetch_tasks(I.active_worklist(wl.union(wl), ledger), 2000, 2001)
    assert rows(tasks) == [("11", 2000), ("11", 2001), ("13", 2000), ("13", 2001)]


def test_resume_worklists(spark):
    inv = spark.createDataFrame([("muhurat_dates/01/11.csv", 10), ("muhurat_dates/01/13.csv", 16),
                                 ("muhurat_dates/01/Name.csv", 5)], "path string, length long")
    d = spark.createDataFrame([("muhurat_dates/01/11.csv", 2001, "March", 3, OLD),
                               ("muhurat_dates/01/11.csv", 2002, "April", 4, OLD)], SCHEMA)
    a = rows(I.resume_worklist_a(inv, d, 2000, 2004))
    b = rows(I.resume_worklist_b(inv, d, 2000, 2004))
    p11, p13 = "muhurat_dates/01/11.csv", "muhurat_dates/01/13.csv"
    assert [y for p, y in a if p == p11] == [2002, 2003, 2004]
    assert [y for p, y in b if p == p11] == [2000, 2003, 2004]
    assert [y for p, y in a if p == p13] == [2000, 2001, 2002, 2003, 2004]
    assert [y for p, y in b if p == p13] == [2000, 2001, 2002, 2003, 2004]
    assert rows(I.resume_worklist_a(inv, d, 2000, 2001), "year") == [(2000,), (2001,)]
    st = rows(I.resume_state(d))
    assert st == [(p11, [2001, 2002], 2002, 4, 4)]


def test_high_water_and_new_rows(spark):
    p = "muhurat_dates/01/11.csv"
    d = spark.createDataFrame([
        (p, 2001, "March", 3, OLD), (p, 2002, "April", 4, OLD),
        (p, 2002, "April", 4, NEW), (p, 2002, "April", 5, NEW), (p, 2002, "March", 30, NEW),
        (p, 2003, "January", 1, NEW), (p, 2003, "january", 1, NEW + datetime.timedelta(hours=1)),
        ("muhurat_dates/01/12.csv", 1999, "May", 1, NEW)], SCHEMA)
    hw = rows(I.high_water_filter(d), "path", "year", "month", "day")
    assert sorted(hw) == sorted([("muhurat_dates/01/12.csv", 1999, "May", 1), (p, 2002, "April", 5),
                                 (p, 2003, "January", 1), (p, 2003, "january", 1)])
    new = rows(I.new_rows_only(d), "year", "month", "day")
    assert (2002, "April", 4) not in new and len(new) == 5
    dedup = rows(I.new_rows_only(d, dedup_new=True), "year", "month", "day")
    assert dedup.count((2003, "January", 1)) == 1 and (2003, "january", 1) not in dedup


def test_merge_append_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1, "May", 1), ("a", 1, "May", 1), ("a", 2, None, 1)],
                                   "path string, year int, month string, day int")
    new = spark.createDataFrame([("a", 1, "May", 1), ("a", 1, "May", 2), ("a", 1, "May", 2), ("a", 2, None, 1)],
                                "path string, year int, month string, day int")
    keys = ["path", "year", "month", "day"]
    once = I.merge_append(stored, new, keys)
    assert once.count() == 5
    twice = I.merge_append(once, new, keys)
    assert rows(twice) == rows(once)
    assert I.merge_append(stored, new, keys, dedup_source=True).count() == 4


def test_summary_upsert_and_keys(spark):
    docs = spark.createDataFrame(
        [(1, '{"S/D/11": 7}'), (2, '{\n  "S/D/11": 2,\n  "S/E/12": 4,\n  "bad key": 1\n}')],
        "snapshot_id long, body string")
    latest = I.latest_summary(docs)
    assert rows(latest, "key", "count") == [("S/D/11", 2), ("S/E/12", 4), ("bad key", 1)]
    new = spark.createDataFrame([("S/D/11",)] * 3 + [("S/F/13",)], "key string")
    assert rows(I.summary_upsert(latest, new)) == [("S/D/11", 5), ("S/E/12", 4), ("S/F/13", 1), ("bad key", 1)]
    wl = spark.createDataFrame([("S", "D", " 11 ")], "state string, district string, geoname_id string")
    assert rows(I.summary_key_check(latest, wl)) == [("S/E/12", 4, "no_worklist_row"), ("bad key", 1, "parts")]


def test_store_counts(spark):
    d = spark.createDataFrame([("a", 1990, "May", 1, OLD), ("a", 1990, "May", 1, OLD), ("a", 1990, "MAY", 1, NEW),
                               ("a", 1990, "June", 2, OLD)], SCHEMA)
    assert rows(I.store_repeat_counts(d)) == [("a", 4, 2, 2, 1)]
    assert rows(I.approx_distinct_dates(d)) == [("a", 1990, 2)]
    inv = spark.createDataFrame([("a", 3), ("x/b", 16), ("y/c.txt", 1)], "path string, length long")
    assert rows(I.header_only_files(inv, d)) == [("x/b", 16), ("y/c.txt", 1)]
