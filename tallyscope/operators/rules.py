"""The three anomaly rule sets, kept separate.

* statistical: a large cycle z-score, a large change against the average,
  a change from a zero average, a drop to zero or a new code.  Comparisons
  are strict; a missing term is false.
* threshold: the per-type absolute and percent limits are both met
  (inclusive), with the percent guarded to 0 unless the average is positive.
  Types without limits are never flagged.
* business: the threshold rule, a new code, a fall to zero after non-zero
  history, or a 'Grand Total' row; types without limits are never flagged.

Plus the dashboard's derived fields: case scores, severity, direction and
reason text, and the month-over-month alarm weight and colour band.
All are column expressions over scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.operators.features import HISTORY, guarded_pct
from tallyscope.operators.thresholds import Thresholds
from tallyscope.functions.text import grouped_amount, signed_fixed

# Severity bands over the raw score: lower bounds, highest first.
SEVERITY_BANDS = (("critical", 4.0), ("high", 3.0), ("medium", 2.0))

# Alarm colour bands over the alarm weight: strict lower bounds, highest first.
ALARM_BANDS = (("red", 0.8), ("orange", 0.6), ("yellow", 0.4))

# Scale of the month-over-month alarm weight: absolute change per unit of
# weight, and weight per unit of relative change.
ALARM_AMOUNT_SCALE = 100000.0
ALARM_RATIO_SCALE = 10.0

GRAND_TOTAL_CODE = "Grand Total"

RECOMMENDED_ACTION = "Investigate billing code for potential issues"
IMPACT_HIGH = "High financial impact"
IMPACT_MODERATE = "Moderate impact"


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def statistical_flag(z_threshold: float, pct_threshold: float) -> Column:
    """The statistical rule over columns z, pct, rolling_avg, diff,
    drop_to_zero and new_code."""
    return (_false_if_null(F.abs(F.col("z")) > F.lit(z_threshold))
            | _false_if_null(F.abs(F.col("pct")) > F.lit(pct_threshold))
            | _false_if_null((F.col("rolling_avg") == 0) & (F.col("diff") != 0))
            | _false_if_null(F.col("drop_to_zero"))
            | _false_if_null(F.col("new_code")))


def add_statistical_flag(scored: DataFrame, thresholds: Thresholds,
                         out: str = "is_anomaly") -> DataFrame:
    return scored.withColumn(out, statistical_flag(thresholds.z_threshold,
                                                   thresholds.pct_threshold))


def add_threshold_terms(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the type's limits (`limit_abs`, `limit_pct`), `gpct` and
    `flag_threshold`."""
    bill_type = F.col("bill_type")
    with_limits = scored.withColumns({
        "limit_abs": thresholds.absolute_limit(bill_type),
        "limit_pct": thresholds.percent_limit(bill_type),
        "gpct": guarded_pct(F.col("diff"), F.col("rolling_avg")),
    })
    breach = (F.col("limit_abs").isNotNull()
              & (F.abs(F.col("diff")) >= F.col("limit_abs"))
              & (F.abs(F.col("gpct")) >= F.col("limit_pct")))
    return with_limits.withColumn("flag_threshold", _false_if_null(breach))


def business_flag(history: tuple[str, ...] = HISTORY) -> Column:
    """The documented business rule over a frame with threshold terms."""
    nonzero_history = None
    for h in history:
        term = _false_if_null(F.col(h) != 0)
        nonzero_history = term if nonzero_history is None else nonzero_history | term
    active = F.col("active")
    fell_to_zero = (active.isNull() | _false_if_null(active == 0)) & nonzero_history
    return F.col("limit_abs").isNotNull() & (
        F.col("flag_threshold")
        | _false_if_null(F.col("new_code"))
        | fell_to_zero
        | _false_if_null(F.col("billing_code") == F.lit(GRAND_TOTAL_CODE)))


def add_business_flag(with_terms: DataFrame) -> DataFrame:
    return with_terms.withColumn("flag_business", business_flag())


def raw_score() -> Column:
    """Mean of the two limit ratios of a threshold breach."""
    return (F.abs(F.col("diff")) / F.col("limit_abs")
            + F.abs(F.col("gpct")) / F.col("limit_pct")) / F.lit(2.0)


def severity(score: Column) -> Column:
    expr = None
    for name, bound in SEVERITY_BANDS:
        expr = (F.when(score >= F.lit(bound), F.lit(name)) if expr is None
                else expr.when(score >= F.lit(bound), F.lit(name)))
    return expr.otherwise(F.lit("low"))


def anomaly_type() -> Column:
    return F.when(F.col("diff") > 0, F.lit("spike")).otherwise(F.lit("drop"))


def reason_text() -> Column:
    """'Threshold exceeded: $X change (Y%)'."""
    return F.concat(F.lit("Threshold exceeded: $"), grouped_amount(F.col("diff")),
                    F.lit(" change ("), signed_fixed(F.col("gpct") * F.lit(100.0), 1),
                    F.lit("%)"))


def alarm_weight() -> Column:
    """min(1, (|mom| / 100000 + |mom_pct| * 10) / 2), nulls counting as 0."""
    mom = F.coalesce(F.abs(F.col("mom")), F.lit(0.0))
    mom_pct = F.coalesce(F.abs(F.col("mom_pct")), F.lit(0.0))
    return F.least(F.lit(1.0), (mom / F.lit(ALARM_AMOUNT_SCALE)
                                + mom_pct * F.lit(ALARM_RATIO_SCALE)) / F.lit(2.0))


def alarm_band(weight: Column, flagged: Column) -> Column:
    expr = F.when(~flagged, F.lit("gray"))
    for name, bound in ALARM_BANDS:
        expr = expr.when(weight > F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit("green"))
