"""Readers for the tables of a data set folder and for the raw date store."""

from dateledger.sources.tables import read_table, with_file_order
from dateledger.sources.files import (
    DEFAULT_NA_TOKENS,
    list_date_store,
    read_csv_strings,
    read_date_store,
    read_gazetteer_dump,
    read_headerless_csv,
    read_ledger,
    read_summary_json,
    read_worklist,
)

__all__ = [
    "DEFAULT_NA_TOKENS",
    "list_date_store",
    "read_csv_strings",
    "read_date_store",
    "read_gazetteer_dump",
    "read_headerless_csv",
    "read_ledger",
    "read_summary_json",
    "read_table",
    "read_worklist",
    "with_file_order",
]
