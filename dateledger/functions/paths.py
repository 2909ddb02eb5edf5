"""Keys encoded in date-store paths.

Files are laid out as ``<root>/<state folder>/<district stem>[_<gazetteer id>].csv``.
A coded file has a two-digit folder and a two-digit stem; files still named by a
spelled district name carry the name, optionally followed by the id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dateledger.functions.codes import _col

_FILE = r"^(.*?)(?:_([0-9]+))?\.csv$"


def path_folder(path: Column | str) -> Column:
    """Name of the file's parent folder (null for a bare file name)."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-2))


def path_file_name(path: Column | str) -> Column:
    """Last part of the path."""
    return F.regexp_extract(_col(path), "([^/]*)$", 1)


def path_stem(path: Column | str) -> Column:
    """File name without ``.csv`` and without a trailing ``_<digits>`` id."""
    return F.regexp_extract(path_file_name(path), _FILE, 1)


def path_gid(path: Column | str) -> Column:
    """The trailing ``_<digits>`` id of the file name, or null."""
    g = F.regexp_extract(path_file_name(path), _FILE, 2)
    return F.when(g != "", g)


def is_two_digits(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike("^[0-9]{2}$"), F.lit(False))


def coded_path(root: str, state_code: Column | str, district_code: Column | str) -> Column:
    """``<root>/<state_code>/<district_code>.csv`` (null if a code is null)."""
    return F.concat(F.lit(root + "/"), _col(state_code), F.lit("/"), _col(district_code), F.lit(".csv"))


def path_codes(path: Column | str) -> tuple[Column, Column]:
    """State and district code in the path of a coded file: the folder, and the file name without ``.csv``."""
    name = F.substring_index(_col(path), "/", -1)
    return F.substring_index(F.substring_index(_col(path), "/", -2), "/", 1), F.left(name, F.length(name) - 4)


def composite_key(*parts: Column | str) -> Column:
    """``a/b/c`` key of the per-district summary."""
    return F.concat_ws("/", *[_col(p) for p in parts])
