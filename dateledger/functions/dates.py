"""Date keys.

A listed date is keyed by its ISO text ``YYYY-MM-DD``, not by a DATE value:
the source files hold impossible days such as 30 February and those must stay
valid keys, so there is range checking (month 1-12, day 1-31) but no calendar
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateledger.functions.codes import _col, digits_only, strip_blanks

# English month names in calendar order; their 1-based position is the month number.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]



def _month_map() -> Column:
    return F.create_map(
        *[x for i, name in enumerate(MONTH_NAMES, start=1) for x in (F.lit(name), F.lit(i))]
    )


def month_name_number(c: Column | str) -> Column:
    """Full English month name in any case, blanks trimmed -> 1..12, else null."""
    return F.try_element_at(_month_map(), F.lower(strip_blanks(c)))


def month_number(c: Column | str) -> Column:
    """Month text -> number: digits as their value (``'04'`` -> 4, ``'13'`` -> 13),
    else a full English month name -> 1..12, else null (``'Apr'``, ``'4.0'``)."""
    t = strip_blanks(c)
    return F.when(digits_only(t), t.try_cast("int")).otherwise(month_name_number(t))


def whole_number(c: Column | str) -> Column:
    """Whole part of a number written as text: ``'1998.0'`` -> 1998, ``'5.9'`` -> 5.

    Only plain decimal text is a number: ``'5d'``, ``'0x1p3'`` and ``'NaN'`` give
    null, as do values outside int.
    """
    text = strip_blanks(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                  text.try_cast("double").try_cast("int"))


def iso_from_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """``'YYYY-MM-DD'`` from integer parts; null when any part is null."""
    y, m, d = _col(year), _col(month), _col(day)
    # zero-padded text built with lpad (a formatter call per row is much slower);
    # values outside the padded widths keep the formatter's spelling
    year_text = (F.when(y.between(0, 9999), F.lpad(y.cast("string"), 4, "0"))
                 .when(y.isNotNull(), F.format_string("%04d", y)))

    def two(c: Column) -> Column:
        return (F.when(c.between(0, 99), F.lpad(c.cast("string"), 2, "0"))
                .when(c.isNotNull(), F.format_string("%02d", c)))

    # concat gives null when any part is null
    return F.concat(year_text, F.lit("-"), two(m), F.lit("-"), two(d))


def iso_from_numbers(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """ISO key from parsed integer parts: month 1..12 and day 1..31, else null.

    No calendar check (``1990-02-31`` stays).
    """
    m, d = _col(month), _col(day)
    return F.when(m.between(1, 12) & d.between(1, 31), iso_from_parts(year, m, d))


def iso_unparsed(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """True exactly when :func:`iso_from_numbers` of the parsed parts is null.

    Filter on this test of the parts rather than on the key itself: the
    optimizer moves a filter below the projections that compute its input, and
    this test is far smaller than the key expression once inlined there.
    """
    ok = _col(year).isNotNull() & _col(month).between(1, 12) & _col(day).between(1, 31)
    return ~F.coalesce(ok, F.lit(False))


def iso_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Raw year/month/day text -> ISO key, or null when it does not parse.

    For whole tables prefer :func:`with_iso_date`, which parses each part once.
    """
    return iso_from_numbers(whole_number(year), month_number(month), whole_number(day))


def with_iso_date(df: DataFrame, year: str, month: str, day: str, name: str = "iso_date",
                  parts: tuple[str, str, str] | None = None) -> DataFrame:
    """Add the ISO key of raw year/month/day text columns as ``name``.

    The parts are parsed in a projection of their own and the key is built from
    those columns, so every part is parsed once per row (the optimizer keeps the
    two projections apart instead of repeating the parsing inside the key's
    conditions).  ``parts`` names columns to keep the parsed year, month and
    day in; by default they are dropped.
    """
    py, pm, pd_ = parts or ("_iso_y", "_iso_m", "_iso_d")
    staged = df.withColumns({py: whole_number(year), pm: month_number(month), pd_: whole_number(day)})
    out = staged.withColumn(name, iso_from_numbers(py, pm, pd_))
    return out if parts else out.drop(py, pm, pd_)


def is_calendar_date(iso: Column | str) -> Column:
    """True when an ISO key names a real calendar day (``1990-02-31`` is not)."""
    return F.try_to_date(_col(iso), "yyyy-MM-dd").isNotNull()


def whole_date(c: Column | str) -> Column:
    """Text that reads exactly ``YYYY-MM-DD``, blanks trimmed, and names a calendar day; else null."""
    text = strip_blanks(c)
    real = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~text.startswith("0000") & is_calendar_date(text)
    return F.when(real, text)


def year_of_iso(iso: Column | str) -> Column:
    """Year prefix of an ISO key as int."""
    return F.substring(_col(iso), 1, 4).try_cast("int")
