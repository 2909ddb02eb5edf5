"""Ranks over large tables, page rules, number parsing and readers on odd input made up for the tests."""
import pytest
from conftest import rows
from pyspark.sql import functions as F

from dateledger.functions.dates import whole_number
from dateledger.operators import labeling, pages, validation
from dateledger.operators.common import global_rank
from dateledger.sources import files


def test_global_rank_counts_every_row_once(spark):
    n = 1_000_000
    df = spark.range(0, n, numPartitions=7).select(F.xxhash64("id").alias("k"), "id", F.lit("x").alias("extra"))
    ranked = global_rank(df, [F.col("k"), F.col("id")])
    got = ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank"), F.count(F.lit(1))).first()
    assert tuple(got) == (1, n, n, n)


def test_links_in_all_quoting_forms(spark):
    html = """<a href="x">1</a><a class='b' href='y'>2</a><A HREF=z>3</A><a data-href="no" title="a > b" href="w">4</a>
        <a data-href="no">5</a><abbr href="no">6</abbr><a disabled href = "">7</a>"""
    df = spark.createDataFrame([(1, html)], "response_id long, html string")
    assert [r[2] for r in rows(pages.page_links(df))] == ["x", "y", "z", "w", ""]


def test_titles_with_other_digits_are_no_records(spark):
    card = """<div class="dpMuhurtaBlock"><div class="dpSingleBlock"><a class="dpMuhurtaTitleLink">May {}, {} Saturday</a>
        <div class="dpMuhurtaMessage">Auspicious marriage muhurat</div></div></div>"""
    df = spark.createDataFrame([(1, card.format("\u096b", "1990")), (2, card.format("5", "1990"))],
                               "response_id long, html string")
    assert [r.response_id for r in pages.card_records(df).collect()] == [2]


def test_a_response_without_page_and_error_has_no_container(spark):
    df = spark.createDataFrame([(1, None, None)], "response_id long, html string, error string")
    row = pages.with_outcomes(df).first()
    assert (row["outcome"], row["class"]) == ("no_container", "bad")


def test_only_plain_decimal_text_is_a_number(spark):
    texts = ["1998.0", " 5 ", "5.9", "5d", "5f", "0x1p3", "NaN", "Infinity", "19 90", "", None, "99999999999", "-3", "1e2"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[1] for r in sorted(df.select("i", whole_number("t")).collect())]
    assert got == [1998, 5, 5, None, None, None, None, None, None, None, None, None, -3, 100]


def test_store_paths_are_the_same_for_a_uri_root(spark, tmp_path):
    folder = tmp_path / "muhurat_dates" / "09"
    folder.mkdir(parents=True)
    (folder / "14.csv").write_text("year,month,day\n1998,May,5\n")
    for root in (f"{tmp_path}/muhurat_dates", f"file://{tmp_path}/muhurat_dates", f"file:{tmp_path}/muhurat_dates/"):
        assert [r.path for r in files.read_date_store(spark, root).collect()] == ["muhurat_dates/09/14.csv"]
        assert [r.path for r in files.list_date_store(spark, root).collect()] == ["muhurat_dates/09/14.csv"]


def test_ledger_ids_lose_all_white_space(spark, tmp_path):
    (tmp_path / "done.txt").write_text("12\t\n 12\n\n13\n")
    assert rows(files.read_ledger(spark, str(tmp_path / "done.txt"))) == [("12",), ("13",)]


def test_percentages_of_an_empty_table_are_null(spark):
    df = spark.createDataFrame([], "exists_in_dump boolean, state_match boolean, was_missing boolean")
    assert {r.pct for r in validation.check_percentages(df).collect()} == {None}


def test_fact_columns_are_checked(spark):
    df = spark.createDataFrame([("9", "1")], "id string, stat string")
    with pytest.raises(ValueError, match="state and district"):
        labeling.fact_columns(df)
    with pytest.raises(ValueError, match="no column Region"):
        labeling.fact_columns(df, {"state": "Region"})
