from pyspark.sql import functions as F

from dateledger.functions import (
    collapse_ws, iso_date, keyword_cnf, month_number, norm_name, pad_code, report_name,
    sanitize_filename, strip_state_prefix, underscore_blanks, whole_number, zfill2,
)
from dateledger.functions.dates import is_calendar_date
from dateledger.functions.paths import path_folder, path_gid, path_stem


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_pad_code(spark):
    got = one_col(spark, ["9", "09", " 9 ", "009", "100", "9.0", "abc", "NA", "", None, "0",
                          "123456789012345678901234567890"], pad_code)
    assert got == ["09", "09", "09", "09", "100", None, None, None, None, None, "00",
                   "123456789012345678901234567890"]


def test_zfill2_keeps_long_text(spark):
    assert one_col(spark, ["7", "07", "007", ""], zfill2) == ["07", "07", "007", "00"]


def test_whole_number(spark):
    got = one_col(spark, ["1998", "1998.0", " 1998", "5.9", "NA", "x", "n/a", "19 90", "", None, "NaN", "1e3"],
                  whole_number)
    assert got == [1998, 1998, 1998, 5, None, None, None, None, None, None, None, 1000]


def test_month_number(spark):
    got = one_col(spark, ["4", "04", "4.0", "April", "APRIL ", "april", "Apr", "Sept.", "13", "0", "", None],
                  month_number)
    assert got == [4, 4, None, 4, 4, 4, None, None, 13, 0, None, None]


def test_iso_date_range_without_calendar(spark):
    df = spark.createDataFrame(
        [("1990", "May", "5"), ("1990.0", "may", "5.9"), ("1990", "2", "31"), ("1990", "Feb", "1"),
         ("NA", "May", "5"), ("2005", "08", "32"), ("2005", "13", "1"), ("1990", "5", "0.5"), (None, None, None)],
        "y string, m string, d string")
    got = [r[0] for r in df.select(iso_date("y", "m", "d")).collect()]
    assert got == ["1990-05-05", "1990-05-05", "1990-02-31", None, None, None, None, None, None]


def test_iso_date_one_part_missing_and_wide_years(spark):
    from dateledger.functions.dates import with_iso_date

    data = [(None, "02", "01"), ("x", "March", "17"), ("1990", None, "5"), ("1990", "5", None),
            ("12345", "1", "2"), ("-5", "1", "2"), ("7", "1", "2"), ("2024", "12", "31")]
    df = spark.createDataFrame(data, "y string, m string, d string")
    want = [None, None, None, None, "12345-01-02", "-005-01-02", "0007-01-02", "2024-12-31"]
    assert [r[0] for r in df.select(iso_date("y", "m", "d")).collect()] == want
    staged = with_iso_date(df, "y", "m", "d", parts=("yn", "mn", "dn"))
    assert staged.columns == ["y", "m", "d", "yn", "mn", "dn", "iso_date"]
    assert [r["iso_date"] for r in staged.collect()] == want
    assert with_iso_date(df, "y", "m", "d").columns == ["y", "m", "d", "iso_date"]


def test_calendar_check(spark):
    df = spark.createDataFrame([("1990-02-31",), ("1990-02-28",), (None,)], "d string")
    assert [r[0] for r in df.select(is_calendar_date("d")).collect()] == [False, True, False]


def test_text_forms(spark):
    assert one_col(spark, ["Y.S.R. Kadapa", "A & B-c"], norm_name) == ["ysrkadapa", "abc"]
    assert one_col(spark, ["  North & Middle ", "X"], report_name) == ["north and middle", "x"]
    # NBSP, tab and line break collapse to one blank; ends are trimmed.
    assert one_col(spark, ["  a  b\tc\n d  "], collapse_ws) == ["a b c d"]
    assert one_col(spark, ['a<b>c:"d/e\\f|g?h*i'], sanitize_filename) == ["a_b_c__d_e_f_g_h_i"]
    assert one_col(spark, ["North Goa", "A  B"], underscore_blanks) == ["North_Goa", "A__B"]
    assert one_col(spark, ["State of X", "Union Territory of Y", "The State of Z", "State of State of W"],
                   strip_state_prefix) == ["X", "Y", "The State of Z", "State of W"]


def test_keyword_cnf(spark):
    groups = [["auspicious", "shubh"], ["marriage", "wedding", "vivah"], ["muhurat", "muhurta"]]
    vals = ["Auspicious Marriage Muhurat", "no auspicious marriage muhurat", "Shubh vivah muhurta",
            "marriage muhurat", None]
    assert one_col(spark, vals, lambda c: keyword_cnf(c, groups)) == [True, True, True, False, False]


def test_path_parts(spark):
    vals = ["muhurat_dates/01/02.csv", "muhurat_dates/01/Gan_Tiur_1234567.csv", "muhurat_dates/tmp/Gan_Tiur.csv",
            "x.csv"]
    assert one_col(spark, vals, path_folder) == ["01", "01", "tmp", None]
    assert one_col(spark, vals, path_stem) == ["02", "Gan_Tiur", "Gan_Tiur", "x"]
    assert one_col(spark, vals, path_gid) == [None, "1234567", None, None]
