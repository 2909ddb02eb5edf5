"""Text normalisation for names, pages and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dateledger.functions.codes import _col


def norm_name(c: Column | str) -> Column:
    """Matching form of a name: lower case, only ASCII a-z and 0-9 kept."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "")


def report_name(c: Column | str) -> Column:
    """Report form of a name: trimmed, lower case, ``&`` written as ``and``."""
    return F.replace(F.lower(F.trim(_col(c))), F.lit("&"), F.lit("and"))


def collapse_ws(c: Column | str) -> Column:
    """Every run of Unicode white space (incl. NBSP, tabs) -> one blank; ends trimmed."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"(?U)\s+", " "), "^ | $", "")


def sanitize_filename(c: Column | str) -> Column:
    """Replace each of ``< > : " / \\ | ? *`` with ``_``; everything else kept."""
    return F.regexp_replace(_col(c), r'[<>:"/\\|?*]', "_")


def underscore_blanks(c: Column | str) -> Column:
    """Replace every blank ``' '`` with ``_``."""
    return F.replace(_col(c), F.lit(" "), F.lit("_"))


def strip_state_prefix(c: Column | str) -> Column:
    """Remove one leading ``State of `` or ``Union Territory of `` (case-sensitive)."""
    return F.regexp_replace(_col(c), "^(State of |Union Territory of )", "")


def keyword_cnf(c: Column | str, groups: Sequence[Sequence[str]]) -> Column:
    """AND of OR-groups of plain lower-case substrings of ``lower(c)``.

    ``keyword_cnf(text, [["auspicious", "shubh"], ["marriage", "wedding"]])`` is
    true when the text contains at least one word of every group.  Null text is
    false.
    """
    low = F.lower(_col(c))
    out = F.lit(True)
    for group in groups:
        any_of = F.lit(False)
        for word in group:
            any_of = any_of | low.contains(word)
        out = out & any_of
    return F.coalesce(out, F.lit(False))


def pct_text(c: Column | str, decimals: int = 1) -> Column:
    """A percentage number as text with a percent sign, e.g. ``'12.5%'``."""
    return F.format_string(f"%.{decimals}f%%", _col(c).cast("double"))
