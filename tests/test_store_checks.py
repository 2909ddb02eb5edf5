"""Jobs over the date store against plain Python: recovered ids, distance to listed dates, pages against the store."""

import datetime
import re
from difflib import SequenceMatcher

from dateledger.plans import incremental, labeling, validation

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
          "december"]


def real(iso):
    try:
        return datetime.date.fromisoformat(iso or "")
    except ValueError:
        return None


def test_recover_missing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    form = lambda t: re.sub("district$", "", re.sub("[^a-z0-9]", "", t.lower()))
    geo = spark.read.parquet(f"{folder}/geo_dump.parquet").collect()
    pairs = {(r.state_name, r.district_name)
             for r in spark.read.parquet(f"{folder}/name_lists.parquet").collect() if r.list_name == "missing"}
    want = {}
    for state, district in pairs:
        admin = {g.admin1 for g in geo if g.feature_code == "ADM1" and form(state)
                 and form(re.sub("^(State of |Union Territory of )", "", g.name)) == form(state)}
        found = [(-SequenceMatcher(None, form(district), form(n), autojunk=False).ratio(), g.geonameid, g.name)
                 for g in geo if g.feature_code == "ADM2" and g.admin1 in admin and form(district)
                 for n in {g.name, g.asciiname, *g.alternatenames.split(",")} if form(n)]
        score, gid, name = min(found, default=(0.0, None, None))
        want[state, district] = (name, gid, -score) if -score >= 0.8 else (None, None, -score)
    got = {(r.state_name, r.district_name): (r.matched_district, r.geoname_id, r.score)
           for r in validation.recover_missing(spark, folder).collect()}
    assert got == want and any(v[0] for v in want.values())


def test_recovery_without_a_dump_warns(spark, data_dir, tmp_path):
    said = []
    spark.read.parquet(f"{data_dir}/sf0.001/name_lists.parquet").write.parquet(f"{tmp_path}/name_lists.parquet")
    validation.write_recovered(spark, str(tmp_path), f"{tmp_path}/out", said.append)
    assert said == ["districts not recovered: the gazetteer dump is absent"]


def test_listed_distance_keeps_facts_by_column_and_unsorted(spark):
    """Every fact is kept and joined, so neither step may cost more than it has to."""
    from dateledger.operators.labeling import listed_distance

    facts = spark.createDataFrame([(1, "01", "02", "2000-05-04", "0"), (2, "01", "02", None, "0"), (3, "01", "09", "2000-05-04", "missing")],
                                  "row_id int, state_code string, district_code string, iso_date string, label string")
    dates = spark.createDataFrame([("muhurat_dates/01/02.csv", 2000, "May", 1)], "path string, year int, month string, day int")
    near = listed_distance(facts, dates)
    assert [tuple(r)[-3:] for r in near.collect()] == [("2000-05-01", None, 3)]
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_listed_distance_reads_of_the_label_only_whether_a_file_is_missing(spark, monkeypatch):
    """All facts are kept, so labelling them must not move them to the listed dates first."""
    from dateledger.operators import labeling as L

    facts = spark.createDataFrame(
        [(1, "01", "02", "2000-05-04"), (1, "01", "02", "2000-05-04"), (2, "01", "02", "2000-05-01"), (3, "01", "02", None),
         (4, "01", "02", "2000-02-31"), (5, "01", "03", "2000-05-04"), (6, "01", "04", "2000-05-04"), (7, None, "02", "2000-05-04"),
         (8, "01", "02", "1999-01-01"), (9, "01", "05", "2000-05-04")],
        "row_id int, state_code string, district_code string, iso_date string")
    inventory = spark.createDataFrame([(f"muhurat_dates/01/0{d}.csv",) for d in (2, 3, 5)], "path string")
    dates = spark.createDataFrame(
        [(f"muhurat_dates/01/0{d}.csv", 2000, month, day)
         for d, month, day in ((2, "May", 1), (2, "May", 1), (2, "June", 1), (2, "February", 31), (4, "May", 4), (5, "February", 30))],
        "path string, year int, month string, day int")
    kept = []
    monkeypatch.setattr(L, "keep_table", lambda df, name, keep=L.keep_table: kept.append(df) or keep(df, name))
    near = L.listed_distance(L.label_keyed(facts, inventory, dates), dates)
    assert near.columns == [*facts.columns, "label", "previous_date", "next_date", "days_away"]
    assert sorted(tuple(r)[:1] + tuple(r)[4:] for r in near.collect()) == [
        (1, "0", "2000-05-01", "2000-06-01", 3), (1, "0", "2000-05-01", "2000-06-01", 3), (2, "1", "2000-05-01", "2000-05-01", 0),
        (5, "0", None, None, None), (8, "0", None, "2000-05-01", 486), (9, "0", None, None, None)]
    assert kept[0]._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_listed_date_distance(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    listed = {}
    for r in incremental.entity_date_sets(spark, folder).collect():
        if real(r.iso_date):
            listed.setdefault((r.state_code, r.district_code), set()).add(r.iso_date)
    facts = [r for r in labeling.label_facts(spark, folder).collect() if r.label != "missing" and real(r.iso_date)]
    got = {r.row_id: r for r in labeling.listed_date_distance(spark, folder).collect()}
    assert set(got) == {f.row_id for f in facts}
    for f in facts:
        days = listed.get((f.state_code, f.district_code), set())
        before, after = max((d for d in days if d <= f.iso_date), default=None), min((d for d in days if d >= f.iso_date), default=None)
        away = min((abs((real(d) - real(f.iso_date)).days) for d in (before, after) if d), default=None)
        r = got[f.row_id]
        assert (r.previous_date, r.next_date, r.days_away) == (before, after, away)
        assert (r.days_away == 0) == (f.label == "1")
