"""The labelling run: one pass that labels, counts and writes, published only after its checks."""

import os

import pytest
from conftest import rows

from dateledger.operators import quality
from dateledger.plans import labeling

COLS = ("row_id", "state_code", "district_code", "iso_date", "label")


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_published_rows_equal_the_labels(spark, data_dir, tmp_path, table):
    folder, said = f"{data_dir}/{table}", []
    out = labeling.run_labelling(spark, folder, f"{tmp_path}/out", strict=True, warn=said.append)
    assert rows(out, *COLS) == rows(labeling.label_facts(spark, folder), *COLS)
    totals = labeling.label_totals(spark, folder).first()
    assert said[0] == f"rows {totals.total}: 1={totals.ones} 0={totals.zeros} missing={totals.missing}"
    assert said[1].startswith("unknown code pair") and os.listdir(tmp_path) == ["out"]
    with pytest.raises(FileExistsError):
        labeling.run_labelling(spark, folder, f"{tmp_path}/out")


def test_fields_with_line_breaks_and_quotes(spark, data_dir, tmp_path):
    facts = spark.createDataFrame([(1, "1", "1", "1990-05-05", 'a\n"b",\\c'), (2, None, "x", None, None)],
                                  "id long, State string, District string, event_date string, note string")
    out = labeling.run_labelling(spark, f"{data_dir}/sf0.001", f"{tmp_path}/out", strict=True, warn=lambda text: None, facts=facts)
    assert rows(out, "id", "iso_date") == [(1, "1990-05-05"), (2, None)] and rows(out, "note")[0] == ('a\n"b",\\c',)


def test_a_failed_check_publishes_nothing(spark, data_dir, tmp_path, monkeypatch):
    def fail(checks, strict):
        raise quality.QualityCheckError("stop")
    monkeypatch.setattr(quality, "enforce", fail)
    with pytest.raises(quality.QualityCheckError, match="stop"):
        labeling.run_labelling(spark, f"{data_dir}/sf0.001", f"{tmp_path}/out", strict=True, warn=lambda text: None)
    assert os.listdir(tmp_path) == []


def test_lost_rows_are_an_error(spark):
    totals = spark.createDataFrame([(3, 1)], "total long, ones long")
    quality.same_totals(totals, {"total": 3, "ones": 1})
    with pytest.raises(quality.QualityCheckError, match="differ"):
        quality.same_totals(totals, {"total": 4, "ones": 1})
