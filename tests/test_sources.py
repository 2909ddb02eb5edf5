"""Raw-file sources and sinks on a small date store written for the test."""

import os

from pyspark.sql import functions as F

from dateledger.operators import labeling as L
from dateledger.sinks.files import append_ledger, summary_json, write_csv, write_summary_json
from dateledger.sources.files import (
    list_date_store, read_csv_strings, read_date_store, read_gazetteer_dump, read_headerless_csv,
    read_ledger, read_summary_json, read_worklist,
)
from dateledger.streaming.runtime import new_run_dir

from conftest import rows


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_date_store_scan_and_listing(spark):
    root = new_run_dir(spark, "store") + "/muhurat_dates"
    write(f"{root}/01/01.csv", "year,month,day\r\n1990,May,5\r\n1990,May,5\r\n1991,June,7\r\n")
    write(f"{root}/01/02.csv", "year,month,day\r\n")                   # header only
    write(f"{root}/01/Gan Tiur+x_123.csv", "year,month,day\n1992,July,1\n")
    rows_df = read_date_store(spark, root)
    got = rows(rows_df, "path", "year", "month", "day")
    assert got == [("muhurat_dates/01/01.csv", 1990, "May", 5), ("muhurat_dates/01/01.csv", 1990, "May", 5),
                   ("muhurat_dates/01/01.csv", 1991, "June", 7), ("muhurat_dates/01/Gan Tiur+x_123.csv", 1992, "July", 1)]
    listing = list_date_store(spark, root)
    assert rows(listing, "path") == [("muhurat_dates/01/01.csv",), ("muhurat_dates/01/02.csv",),
                                     ("muhurat_dates/01/Gan Tiur+x_123.csv",)]
    facts = spark.createDataFrame([(1, "1", "1", "1990", "May", "5"), (2, "1", "2", "1990", "May", "5"),
                                   (3, "1", "3", "1990", "May", "5")],
                                  "row_id long, State string, District string, year string, month string, day string")
    lab = L.label_facts(facts, listing, rows_df.withColumn("loaded_at", F.current_timestamp()))
    assert rows(lab, "row_id", "label") == [(1, "1"), (2, "0"), (3, "missing")]


def test_side_files(spark):
    d = new_run_dir(spark, "side")
    write(f"{d}/codes.csv", "state_code,state_name,district_code,district_name,\r\n1,A,1,X,\r\n,,,,\r\nNA,B,2,Y,\r\n")
    codes = read_csv_strings(spark, f"{d}/codes.csv")
    assert codes.columns == ["state_code", "state_name", "district_code", "district_name"]
    assert sorted(rows(codes), key=str) == sorted([("1", "A", "1", "X"), (None, None, None, None),
                                                   (None, "B", "2", "Y")], key=str)
    write(f"{d}/missing.csv", "A,X\nB,Y\n")
    assert rows(read_headerless_csv(spark, f"{d}/missing.csv", ["state_name", "district_name"])) == [("A", "X"), ("B", "Y")]
    write(f"{d}/dump.txt", "1\tNA\t\t\t\t\t\tADM1\n")
    dump = read_gazetteer_dump(spark, f"{d}/dump.txt")
    r = dump.first()
    assert r["name"] == "NA" and r["asciiname"] == "" and r["modification"] == "" and r["feature_code"] == "ADM1"
    write(f"{d}/worklist.csv", "state,district,geoname_id\nS,A,11\nS,B,\nS,C, 12 \n")
    assert read_worklist(spark, f"{d}/worklist.csv").count() == 2
    write(f"{d}/ledger.txt", "12\n\n12 \n13\n")
    assert rows(read_ledger(spark, f"{d}/ledger.txt")) == [("12",), ("13",)]
    append_ledger(spark.createDataFrame([("14",)], "geoname_id string"), f"{d}/ledger_out")
    append_ledger(spark.createDataFrame([("14",), ("15",)], "geoname_id string"), f"{d}/ledger_out")
    assert rows(read_ledger(spark, f"{d}/ledger_out")) == [("14",), ("15",)]


def test_summary_and_csv_roundtrip(spark):
    d = new_run_dir(spark, "summary")
    counts = spark.createDataFrame([("S/D/2", 5), ("S/D/1", 3), ("Ä/é/3", 1)], "key string, count long")
    assert summary_json(counts).first()[0] == '{"S/D/1":3,"S/D/2":5,"Ä/é/3":1}'
    write_summary_json(counts, f"{d}/summary")
    assert rows(read_summary_json(spark, f"{d}/summary")) == rows(counts)
    df = spark.createDataFrame([(1, "a", "x"), (2, None, "y")], "id int, v string, helper string")
    write_csv(df, f"{d}/out", drop=["helper", "absent"])
    back = spark.read.option("header", True).csv(f"{d}/out")
    assert back.columns == ["id", "v"] and rows(back) == [("1", "a"), ("2", None)]
