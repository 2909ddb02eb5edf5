"""Defaults shared by the jobs.  Every one of them is also a function parameter."""

# Name of the date store folder as it appears at the start of listed paths.
STORE_PREFIX = "muhurat_dates"

# Label values of a fact row.
LABEL_HIT = "1"
LABEL_NO_HIT = "0"
LABEL_MISSING = "missing"
LABELS = (LABEL_HIT, LABEL_NO_HIT, LABEL_MISSING)

# Fetch year range of the acquisition jobs.
START_YEAR = 1990
END_YEAR = 2025

# Loading time that splits stored rows from newly loaded ones in the append jobs.
LOAD_CUT = "2024-07-01 00:00:00"

# Reconciliation thresholds.
FUZZY_THRESHOLD = 0.80
REPORT_CLOSE = 0.70
MEMBERSHIP_THRESHOLD = 80.0

# Bad-response streak that marks a fetch session as blocked; empty-year run flagged above.
STREAK_LIMIT = 10
EMPTY_RUN_LIMIT = 5
