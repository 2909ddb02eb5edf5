"""The date store written in its own layout."""

import os

import pytest
from conftest import rows

from dateledger.plans import reconcile
from dateledger.sinks.store import write_date_store
from dateledger.sources.files import read_date_store


def tables(spark):
    dates = spark.createDataFrame(
        [("s/01/01.csv", 1998, "APRIL", 5), ("s/01/01.csv", 1998, "April", 5), ("s/01/01.csv", 1990, "february", 30),
         ("s/01/a b+c.csv", 2001, "May", 1), ("s/02/01.csv", 2001, "Mai", 1)], "path string, year int, month string, day int")
    return dates, spark.createDataFrame([("s/01/01.csv",), ("s/03/09.csv",)], "path string")


def test_files_hold_a_header_and_each_date_once(spark, tmp_path):
    out = f"{tmp_path}/out"
    write_date_store(*tables(spark), out)
    read = lambda path: open(f"{out}/{path}", newline="").read()
    first = read("s/01/01.csv")
    assert first.startswith("year,month,day\r\n") and first.endswith("\r\n")
    assert sorted(first.split("\r\n")[1:-1]) == ["1990,February,30", "1998,April,5"]
    assert read("s/02/01.csv") == read("s/03/09.csv") == "year,month,day\r\n"
    assert rows(read_date_store(spark, f"{out}/s")) == [
        ("s/01/01.csv", 1990, "February", 30), ("s/01/01.csv", 1998, "April", 5), ("s/01/a b+c.csv", 2001, "May", 1)]
    assert rows(spark.read.parquet(f"{out}/rows_not_written")) == [("s/02/01.csv", 2001, "Mai", 1)]
    assert os.listdir(tmp_path) == ["out"]
    with pytest.raises(FileExistsError):
        write_date_store(*tables(spark), out)


def test_a_stopped_run_publishes_nothing(spark, tmp_path):
    dates, paths = tables(spark)
    broken = dates.selectExpr("path", "if(year = 2001, raise_error('stop'), year) as year", "month", "day")
    with pytest.raises(Exception, match="stop"):
        write_date_store(broken, paths, f"{tmp_path}/out")
    assert not os.path.exists(f"{tmp_path}/out")


def test_published_files_match_the_reconciled_dates(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r.path: (r.dates, r.bytes) for r in reconcile.publish_store(spark, folder).collect()}
    files = {r.path for r in reconcile._rekeyed(spark, folder)[0].collect()}
    want = {}
    for r in reconcile.rekey_entities(spark, folder).collect():
        files.add(r.path)
        if r.month.strip().title() in MONTHS:
            want.setdefault(r.path, set()).add(f"{r.year},{r.month.strip().title()},{r.day}")
    assert got == {p: (len(want.get(p, ())), 16 + sum(len(line) + 2 for line in want.get(p, ()))) for p in files}


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November",
          "December"]
