"""Tri-state labelling on a small hand-made store (values invented for the test)."""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from dateledger.operators import codebook as C
from dateledger.operators import labeling as L
from dateledger.operators import quality as Q
from dateledger.streaming.runtime import session_setting

from conftest import rows

FACTS = [
    (1, "1", "1", "1990", "May", "5"),
    (2, "01", "1", "1990.0", "may", "5.9"),
    (3, "1", "1", "1990", "2", "31"),
    (4, "1", "1", "1990", "05", "6"),
    (5, "1", "1", "1990", "Feb", "1"),
    (6, "1", "1", "NA", "May", "5"),
    (7, "1", "2", "1990", "May", "5"),
    (8, "1", "3", "1990", "May", "5"),
    (9, "1", "3", "x", "y", "z"),
    (10, "1", "100", "1990", "May", "5"),
    (11, "1", "1.0", "1990", "May", "5"),
    (12, "abc", "1", "1990", "May", "5"),
]
T = datetime.datetime(2024, 1, 1)


@pytest.fixture()
def store(spark):
    facts = spark.createDataFrame(FACTS, "row_id long, state string, district string, year string, month string, day string")
    # 01/01 lists 5 May 1990 twice, 31 Feb 1990 and 7 June 1991; 01/02 exists without rows; 01/03 is absent.
    dates = spark.createDataFrame(
        [("muhurat_dates/01/01.csv", 1990, "May", 5, T), ("muhurat_dates/01/01.csv", 1990, "MAY", 5, T),
         ("muhurat_dates/01/01.csv", 1990, "February", 31, T), ("muhurat_dates/01/01.csv", 1991, "June", 7, T)],
        "path string, year int, month string, day int, loaded_at timestamp")
    inv = spark.createDataFrame(
        [("muhurat_dates/01/01.csv", 80), ("muhurat_dates/01/02.csv", 16)], "path string, length long")
    return facts, inv, dates


def test_labels(spark, store):
    facts, inv, dates = store
    out = L.label_facts(facts, inv, dates)
    assert out.columns == facts.columns + ["state_code", "district_code", "iso_date", "label"]
    got = dict(rows(out, "row_id", "label"))
    assert got == {1: "1", 2: "1", 3: "1", 4: "0", 5: "0", 6: "0", 7: "0", 8: "missing", 9: "missing",
                   10: "missing", 11: "missing", 12: "missing"}
    assert out.count() == len(FACTS)


def test_facts_meet_the_dates_without_a_key_of_their_own(spark, store):
    """Nearly all bytes that labelling moves are fact rows, so these hold nothing beyond the result's columns."""
    facts, inv, dates = store
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = L.label_facts(facts, inv, dates)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(iso_date#\d+, state_code#\d+, district_code#\d+, ", plan)) == 2


def test_rows_without_codes_or_dates_and_files_without_codes(spark):
    keyed = spark.createDataFrame(
        [(1, "01", "02", "1990-05-05"), (1, "01", "02", "1990-05-05"), (2, "01", "02", None), (2, "01", "02", None),
         (3, None, "02", "1990-05-05"), (4, "01", None, None), (5, None, None, None), (6, "01", "03", "1990-05-05"),
         (7, "01", "04", "1990-05-05")],
        "row_id long, state_code string, district_code string, iso_date string")
    files = ["muhurat_dates/01/02.csv", "muhurat_dates/01/03.csv", "muhurat_dates/01/03_77.csv", "old/01/03.csv", "03.csv", None]
    inv = spark.createDataFrame([(f,) for f in files * 2], "path string")
    # 01/04 has dates but isn't listed as a file; of 01/03 only files with other names have dates
    dates = spark.createDataFrame([(f, 1990, "May", 5) for f in files if f != "muhurat_dates/01/03.csv"]
                                  + [("muhurat_dates/01/04.csv", 1990, "May", 5)], "path string, year int, month string, day int")
    out = L.label_keyed(keyed, inv, dates)
    assert rows(out.drop("label")) == rows(keyed)
    assert rows(out, "row_id", "label") == [(1, "1"), (1, "1"), (2, "0"), (2, "0"), (3, "missing"), (4, "missing"),
                                            (5, "missing"), (6, "0"), (7, "missing")]


def test_diagnostics(spark, store):
    facts, inv, dates = store
    lab = L.label_facts(facts, inv, dates)
    assert rows(L.label_totals(lab)) == [(12, 3, 4, 5)]
    assert rows(L.entity_hit_rate(lab)) == [("01", "01", 3, 6, 0.5), ("01", "02", 0, 1, 0.0)]
    miss = L.missing_by_entity(lab)
    assert rows(miss, "state_code", "district_code", "rows", "rank") == [
        ("01", "03", 2, 1), ("01", "100", 1, 4), ("01", None, 1, 3), (None, "01", 1, 2)]
    assert rows(L.year_coverage(lab)) == [(1990, 8, 2, 4)]
    assert rows(L.distinct_entities(L.with_fact_keys(facts))) == [(6,)]
    ranked = L.missing_ranked(miss)
    assert rows(ranked) == [("muhurat_dates/01/03.csv", 2, 1, "40.0%"), ("muhurat_dates/01/100.csv", 1, 2, "20.0%")]
    assert rows(L.failing_rows(L.with_fact_keys(facts, keep_parts=True), 2)) == [(5, "1990", "Feb", "1", 3), (6, "NA", "May", "5", 3)]


def test_label_independent_of_partitioning(spark, store):
    facts, inv, dates = store
    a = rows(L.label_facts(facts.repartition(1), inv, dates))
    b = rows(L.label_facts(facts.repartition(7), inv.repartition(3), dates.repartition(5)))
    assert a == b


def test_quality_checks_and_strict_mode(spark, store):
    facts, inv, dates = store
    lab = L.label_facts(facts, inv, dates)
    checks = Q.label_checks(lab, L.missing_by_entity(lab))
    assert rows(checks, "check", "passed", "value") == [
        ("label_domain", True, 0), ("missing_matches_entities", True, 0), ("no_null_labels", True, 0),
        ("partition", True, 0)]
    assert Q.enforce(checks)
    broken = lab.withColumn("label", F.when(F.col("row_id") == 1, F.lit("yes")).when(
        F.col("row_id") == 2, F.lit(None)).otherwise(F.col("label")))
    bad = Q.label_checks(broken, L.missing_by_entity(broken))
    got = {r["check"]: (r["passed"], r["value"]) for r in bad.collect()}
    assert got["label_domain"] == (False, 2) and got["no_null_labels"] == (False, 1)
    assert got["partition"] == (False, 2)
    assert Q.enforce(bad, strict=False) is False
    with pytest.raises(Q.QualityCheckError):
        Q.enforce(bad, strict=True)


def test_spot_check_is_repeatable(spark, store):
    facts, inv, dates = store
    lab = L.label_facts(facts, inv, dates)
    a = rows(L.spot_check_sample(lab, dates, n=2, seed=7))
    b = rows(L.spot_check_sample(lab.repartition(5), dates, n=2, seed=7))
    assert a == b and len(a) == 2
    assert a[0][4:] == (1990, 1991, 3, "1990-02-31, 1990-05-05, 1991-06-07")


def test_unknown_pairs_and_codebook(spark):
    from dateledger.sources.tables import with_file_order

    # a made-up code book: separator row, padded and unpadded codes, state code 'x', blanks in names
    codes = spark.createDataFrame(
        [("1", "Alpha", "1", " Rivo "), ("01", "Alpha", "02", "Y.S.R. Town"), (None, None, None, None),
         ("x", "Beta", "1", "Nope"), ("2", "Beta", "7", "Sea & Sand")],
        "state_code string, state_name string, district_code string, district_name string")
    import os
    import tempfile

    path = os.path.join(tempfile.mkdtemp(prefix="dateledger-test-"), "codes")
    codes.coalesce(1).write.parquet(path)
    ordered = with_file_order(spark.read.parquet(path))
    clean = C.codebook_clean(ordered)
    assert rows(clean) == [(1, "01", "Alpha", "01", "Rivo"), (2, "01", "Alpha", "02", "Y.S.R. Town"),
                           (3, "02", "Beta", "07", "Sea & Sand")]
    assert rows(C.name_forms(clean), "norm_name", "report_name") == [
        ("rivo", "rivo"), ("seasand", "sea and sand"), ("ysrtown", "y.s.r. town")]
    facts = spark.createDataFrame(
        [("1", "1"), ("01", "3"), ("1", "3"), ("2", "07"), (None, "1")], "state string, district string")
    unk = C.unknown_pairs(L.with_codes(facts), codes)
    assert rows(unk) == [("01", "03", 2, 1)]
