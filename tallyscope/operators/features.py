"""Per-row features of a billing ladder: an active amount beside five months
of history (`h1` the most recent).

All features are row expressions (no window, no join), so they run inside
the scan's whole-stage-codegen span.  Ratios are null, never infinite, when
their divisor is null or zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY = ("h1", "h2", "h3", "h4", "h5")

FEATURE_COLUMNS = ("rolling_avg", "diff", "pct", "mom", "mom_pct", "drop_to_zero", "new_code")


def ratio(numerator: Column, divisor: Column) -> Column:
    """numerator / divisor, null when the divisor is null or zero."""
    return F.when(divisor != 0, numerator / divisor)


def rolling_average(history: list[Column]) -> Column:
    """Mean of the non-null history amounts; null when all are null."""
    present = sum((F.when(h.isNotNull(), 1).otherwise(0) for h in history), F.lit(0))
    total = None
    for h in history:
        term = F.coalesce(h, F.lit(0.0))
        total = term if total is None else total + term
    return F.when(present > 0, total / present)


def add_ladder_features(rows: DataFrame, active: str = "active",
                        history: tuple[str, ...] = HISTORY) -> DataFrame:
    """Add rolling_avg, diff, pct, mom, mom_pct, drop_to_zero and new_code.

    drop_to_zero: the active amount is null or 0 while some history amount
    is present.  new_code: no history at all and an active amount (0 counts).
    """
    hist = [F.col(h) for h in history]
    act = F.col(active)
    any_history = F.coalesce(*hist).isNotNull()
    averaged = rows.withColumns({
        "rolling_avg": rolling_average(hist),
        "mom": act - F.col(history[0]),
        "drop_to_zero": (act.isNull() | (act == 0)) & any_history,
        "new_code": ~any_history & act.isNotNull(),
    })
    with_diff = averaged.withColumn("diff", act - F.col("rolling_avg"))
    return with_diff.withColumns({
        "pct": ratio(F.col("diff"), F.col("rolling_avg")),
        "mom_pct": ratio(F.col("mom"), F.col(history[0])),
    })


def guarded_pct(diff: Column, rolling_avg: Column) -> Column:
    """Change against the average as the dashboard rule reads it: the ratio
    when the average is positive, else 0."""
    return F.when(rolling_avg > 0, diff / rolling_avg).otherwise(F.lit(0.0))

