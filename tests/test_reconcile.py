"""Reconciliation of spelled-name files with a made-up code book."""

import os
import tempfile

from dateledger.operators import codebook as C
from dateledger.operators import reconcile as R
from dateledger.operators import incremental as I
from dateledger.sources.tables import with_file_order

from conftest import rows


def ordered(spark, data, schema):
    path = os.path.join(tempfile.mkdtemp(prefix="dateledger-test-"), "table")
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(path)
    return with_file_order(spark.read.parquet(path))


def setup(spark):
    codes = ordered(spark, [
        ("01", "Alpha", "01", "Mysuru"), ("01", "Alpha", "02", "Chittoor"), ("01", "Alpha", "03", "Anantapur"),
        ("01", "Alpha", "04", "Kadapa"), ("02", "Beta", "01", "Nellore"), ("02", "Beta", "02", "North Goa"), ("03", "Gamma", "01", "Lonely")],
        "state_code string, state_name string, district_code string, district_name string")
    inv = spark.createDataFrame([
        ("muhurat_dates/01/01.csv", 9), ("muhurat_dates/01/Mysore.csv", 9), ("muhurat_dates/01/Mysuru_55.csv", 9), ("muhurat_dates/01/Chitoor_123.csv", 9),
        ("muhurat_dates/01/Chittoor.csv", 9), ("muhurat_dates/01/Zzz.csv", 9), ("muhurat_dates/01/Skipme.csv", 9),
        ("muhurat_dates/01/Forced.csv", 9), ("muhurat_dates/02/North_Goa.csv", 9), ("muhurat_dates/tmp/Other.csv", 9)],
        "path string, length long")
    rules = ordered(spark, [("01", "skipme", "skip", None), ("01", "forced", "alias", "03"),
                            ("01", "forced", "alias", "04")],
                    "state_code string, norm_name string, rule string, district_code string")
    clean = C.codebook_clean(codes)
    forms = C.name_forms(clean)
    pool = R.pool_candidates(forms)
    sources = R.spelled_sources(inv, pool)
    return clean, forms, inv, rules, pool, sources


def test_best_match_and_plan(spark):
    clean, forms, inv, rules, pool, sources = setup(spark)
    best = {r["source_path"]: r for r in R.fuzzy_best_match_ratio(sources, pool).collect()}
    assert set(best) == {f"muhurat_dates/01/{n}" for n in
                         ["Mysore.csv", "Mysuru_55.csv", "Chitoor_123.csv", "Chittoor.csv", "Zzz.csv", "Skipme.csv", "Forced.csv"]} | {
        "muhurat_dates/02/North_Goa.csv"}
    assert best["muhurat_dates/01/Mysore.csv"]["best_code"] == "01"
    assert abs(best["muhurat_dates/01/Mysore.csv"]["score"] - 2 / 3) < 1e-12
    assert best["muhurat_dates/01/Chitoor_123.csv"]["src_norm"] == "chitoor"
    plan = {r["source_path"]: r for r in R.reconcile_plan(sources, pool, rules, inv).collect()}
    assert "muhurat_dates/01/Skipme.csv" not in plan and "muhurat_dates/01/Zzz.csv" not in plan
    assert "muhurat_dates/01/Mysore.csv" not in plan
    f = plan["muhurat_dates/01/Forced.csv"]
    assert (f["target_code"], f["method"], f["score"]) == ("04", "alias", 1.0)
    m = plan["muhurat_dates/01/Mysuru_55.csv"]
    assert (m["target_path"], m["method"], m["op"]) == ("muhurat_dates/01/01.csv", "exact", "merge")
    assert plan["muhurat_dates/01/Chitoor_123.csv"]["method"] == "fuzzy"
    # two sources share the target 02.csv, which does not exist yet: both merge
    assert plan["muhurat_dates/01/Chittoor.csv"]["method"] == "exact"
    assert plan["muhurat_dates/01/Chittoor.csv"]["op"] == plan["muhurat_dates/01/Chitoor_123.csv"]["op"] == "merge"
    assert plan["muhurat_dates/02/North_Goa.csv"]["op"] == "rename"
    coll = rows(R.target_collisions(R.reconcile_plan(sources, pool, rules, inv)))
    assert coll == [("muhurat_dates/01/01.csv", 1, True), ("muhurat_dates/01/02.csv", 2, False)]
    assert rows(R.skip_rule_hits(sources, rules), "source_path") == [("muhurat_dates/01/Skipme.csv",)]
    ov = rows(R.alias_overrides(R.fuzzy_best_match_ratio(sources, pool), rules), "source_path", "alias_code")
    assert ov == [("muhurat_dates/01/Forced.csv", "04")]


def test_pruning_is_lossless(spark):
    _, _, _, _, pool, sources = setup(spark)
    full = R.best_matches(sources, pool).filter("score >= 0.8")
    pruned = R.best_matches(sources, pool, threshold=0.8).filter("score >= 0.8")
    assert rows(full) == rows(pruned)


def test_report_and_rekey(spark):
    clean, forms, inv, rules, pool, sources = setup(spark)
    rep = {r["district_expected"]: r for r in R.reconcile_report(clean, inv).collect()}
    # 01/01 has a coded file; North Goa equals a candidate name exactly
    assert "Mysuru" not in rep and "North Goa" not in rep
    assert "Chittoor" not in rep
    assert rep["Kadapa"]["matched_file"] is not None and rep["Kadapa"]["status"] == "missing district"
    assert rep["Nellore"]["matched_file"] == "North_Goa.csv"
    assert rep["Lonely"]["matched_file"] is None and rep["Lonely"]["similarity"] == 0.0
    assert rep["Anantapur"]["status"] == "missing district"
    plan = R.reconcile_plan(sources, pool, rules, inv)
    import datetime
    t = datetime.datetime(2024, 1, 1)
    d = spark.createDataFrame([("muhurat_dates/01/Mysuru_55.csv", 1990, "May", 5, t),
                               ("muhurat_dates/01/01.csv", 1990, "May", 5, t),
                               ("muhurat_dates/01/Chittoor.csv", 1991, "May", 5, t),
                               ("muhurat_dates/01/Chitoor_123.csv", 1991, "May", 5, t)],
                              "path string, year int, month string, day int, loaded_at timestamp")
    assert rows(I.rekey_by_plan(d, plan)) == [("muhurat_dates/01/01.csv", 1990, "May", 5),
                                             ("muhurat_dates/01/02.csv", 1991, "May", 5)]
