"""Column builders: every function takes and returns ``pyspark.sql.Column``.

All of them are native Spark expressions except the two string-similarity
scorers in :mod:`dateledger.functions.similarity`, which are Arrow-batched
pandas UDFs.
"""

from dateledger.functions.codes import digits_only, pad_code, zfill2, strip_blanks
from dateledger.functions.dates import (
    MONTH_NAMES,
    iso_from_parts,
    iso_date,
    is_calendar_date,
    month_name_number,
    month_number,
    whole_number,
    year_of_iso,
)
from dateledger.functions.text import (
    collapse_ws,
    keyword_cnf,
    norm_name,
    pct_text,
    report_name,
    sanitize_filename,
    strip_state_prefix,
    underscore_blanks,
)

__all__ = [
    "MONTH_NAMES",
    "collapse_ws",
    "digits_only",
    "iso_date",
    "iso_from_parts",
    "is_calendar_date",
    "keyword_cnf",
    "month_name_number",
    "month_number",
    "norm_name",
    "pad_code",
    "pct_text",
    "report_name",
    "sanitize_filename",
    "strip_blanks",
    "strip_state_prefix",
    "underscore_blanks",
    "whole_number",
    "year_of_iso",
    "zfill2",
]
