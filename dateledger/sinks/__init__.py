"""Writers for labelled results, the date store, the ledger and the summary."""

from dateledger.sinks.files import (
    append_date_rows,
    append_ledger,
    write_csv,
    write_summary_json,
)

__all__ = ["append_date_rows", "append_ledger", "write_csv", "write_summary_json"]
