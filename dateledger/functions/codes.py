"""Region code normalisation.

Codes arrive as typed by people: ``09``, ``9``, `` 9 ``, ``9.0``, ``abc``.
The date store names its folders and files by two-digit codes, so every code
is brought to that form before it is used as a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters counted as surrounding blanks: space, tab, line feed, vertical tab,
# form feed, carriage return.
BLANKS = " \t\n\u000b\f\r"


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding blanks (spaces, tabs, line breaks).

    A native trim over a fixed character set: no regular expression per row.
    """
    return F.btrim(_col(c), F.lit(BLANKS))


def digits_only(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike("^[0-9]+$")


def pad_code(c: Column | str) -> Column:
    """Typed code -> its integer value written with at least two digits.

    ``'9'`` -> ``'09'``, ``'009'`` -> ``'09'``, ``'100'`` -> ``'100'``; anything
    that is not all digits after trimming (``'9.0'``, ``'abc'``, empty, null)
    gives null.  Works on the text, so long codes are never cut or overflow.
    """
    t = strip_blanks(c)
    value = F.ltrim(t, F.lit("0"))
    return F.when(
        digits_only(t),
        F.when(F.length(value) >= 2, value).otherwise(F.lpad(value, 2, "0")),
    )


def zfill2(c: Column | str) -> Column:
    """Left-pad text with zeros to two characters; longer text is kept whole."""
    x = _col(c)
    return F.when(F.length(x) < 2, F.lpad(x, 2, "0")).otherwise(x)
