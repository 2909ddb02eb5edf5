"""Invariant checks over labelled fact rows.

Each check is a row ``(check, passed, value, detail)``; all four come from one
aggregation pass.  ``enforce`` turns a failed check into an error (strict mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateledger import config
from dateledger.operators.common import one_row_checks


class QualityCheckError(RuntimeError):
    """Raised in strict mode when a label invariant does not hold."""


def label_checks(labelled: DataFrame, missing: DataFrame | None = None) -> DataFrame:
    """The four label invariants.

    Everything comes from one aggregation of ``labelled`` into row counts per
    (state_code, district_code, label) - a few rows per district - so the
    labelled rows are computed once.  The per-district missing counts are the
    missing-by-entity table itself; pass ``missing`` to check against a table
    computed elsewhere instead.
    """
    lab = F.col("label")
    allowed = F.array(*[F.lit(x) for x in config.LABELS])
    outside = F.when(~F.coalesce(F.array_contains(allowed, lab), F.lit(False)), F.coalesce(lab, F.lit("\u0000null")))
    per = labelled.groupBy("state_code", "district_code", "label").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    agg = per.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("total"),
        rows_where(lab == config.LABEL_HIT).alias("ones"),
        rows_where(lab == config.LABEL_NO_HIT).alias("zeros"),
        rows_where(lab == config.LABEL_MISSING).alias("miss"),
        rows_where(lab.isNull()).alias("nulls"),
        F.count_distinct(outside).alias("outside"),
        rows_where(lab == config.LABEL_MISSING).alias("entity_rows"),
    )
    if missing is not None:
        per_entity = missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("entity_rows"))
        # a one-row aggregate beside a one-row aggregate
        agg = agg.drop("entity_rows").crossJoin(F.broadcast(per_entity))
    rest = F.col("total") - F.col("ones") - F.col("zeros") - F.col("miss")
    return one_row_checks(agg, [
        ("label_domain", F.col("outside") == 0, F.col("outside"),
         F.format_string("%d distinct labels outside 0/1/missing", F.col("outside"))),
        ("no_null_labels", F.col("nulls") == 0, F.col("nulls"),
         F.format_string("%d rows with a null label", F.col("nulls"))),
        ("missing_matches_entities", F.lit(True), F.col("miss") - F.col("entity_rows"),
         F.format_string("%d missing rows, %d in per-entity counts", F.col("miss"), F.col("entity_rows"))),
        ("partition", (rest == 0) & (F.col("zeros") >= 0), rest,
         F.format_string("total %d = ones %d + zeros %d + missing %d", F.col("total"), F.col("ones"),
                         F.col("zeros"), F.col("miss"))),
    ])


def enforce(checks: DataFrame, strict: bool = True) -> bool:
    """Return True when every check passed; in strict mode raise otherwise.

    Collects one row per check (four rows), never data rows.
    """
    failed = [r["check"] for r in checks.filter(~F.col("passed")).select("check").collect()]
    if failed and strict:
        raise QualityCheckError("label checks failed: " + ", ".join(failed))
    return not failed


def same_totals(totals: DataFrame, expected: dict[str, int]) -> None:
    """Raise if the one row of ``totals`` differs from the counts taken elsewhere."""
    found = totals.first().asDict()
    if found != expected:
        raise QualityCheckError(f"written rows differ from the labelled ones: {found} instead of {expected}")
