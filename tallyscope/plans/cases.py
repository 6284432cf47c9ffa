"""Apply the three rule sets to scored rows and open anomaly cases.

The threshold and business rules only add projections on top of the scored
rows (limits are literal per-type expressions), so this plan has the same
shape as scoring: one scan, a broadcast of per-cycle statistics, no shuffle
of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.operators.features import HISTORY, guarded_pct
from tallyscope.operators.rules import (IMPACT_HIGH, IMPACT_MODERATE, RECOMMENDED_ACTION,
                                        add_business_flag, add_threshold_terms, alarm_band,
                                        alarm_weight, anomaly_type, raw_score, reason_text,
                                        severity)
from tallyscope.operators.thresholds import THRESHOLD_CONFIG_SQL, Thresholds, resolve_thresholds
from tallyscope.plans.scoring import ROW_KEY, SCORED_ROWS_CTES, scored_rows
from tallyscope.sources.cycle_files import CYCLE_KEY
from tallyscope.sources.tables import BillingTables

CASE_COLUMNS = [
    "year", "month", "cycle_number", "bill_type", "row_no", "billing_code",
    "anomaly_type", "raw_score", "score", "severity", "threshold", "current_value",
    "expected_value", "percent_change", "description", "business_impact",
    "recommended_action", "status", "is_researched",
]


def rule_terms(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Scored rows with the limits, gpct and the threshold and business flags."""
    t = thresholds or resolve_thresholds(tables.rule_settings)
    return add_business_flag(add_threshold_terms(scored_rows(tables, t), t))


def flag_business(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Threshold and business rule flags of every scored row."""
    return rule_terms(tables, thresholds).select(
        *ROW_KEY, "billing_code", "flag_threshold", "flag_business")


def rule_set_comparison(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """The three rule sets side by side on every scored row."""
    return rule_terms(tables, thresholds).select(
        *ROW_KEY, "billing_code", F.col("is_anomaly").alias("flag_statistical"),
        "flag_threshold", "flag_business")


def rule_agreement_summary(tables: BillingTables,
                           thresholds: Thresholds | None = None) -> DataFrame:
    """Per cycle: rows flagged by each rule set and how far the three agree."""
    cmp = rule_set_comparison(tables, thresholds)
    s, t, b = F.col("flag_statistical"), F.col("flag_threshold"), F.col("flag_business")
    return cmp.groupBy(*CYCLE_KEY).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(s).alias("statistical"),
        F.count_if(t).alias("threshold"),
        F.count_if(b).alias("business"),
        F.count_if(s & t & b).alias("all_three"),
        F.count_if(~s & ~t & ~b).alias("no_rule"),
        F.count_if(s & ~t & ~b).alias("only_statistical"))


def alarm_bands(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Month-over-month alarm weight of every row and its colour band."""
    terms = rule_terms(tables, thresholds).withColumn("alarm_weight", alarm_weight())
    return terms.select(*ROW_KEY, "alarm_weight",
                        F.col("flag_threshold").alias("flagged"),
                        alarm_band(F.col("alarm_weight"), F.col("flag_threshold")).alias("band"))


def cases_from_terms(terms: DataFrame) -> DataFrame:
    """One case per threshold breach, with score, severity, reason and the
    fixed workflow fields of a newly opened case."""
    # Spark would move a filter on the flag itself below the projections, and there parse each amount
    # cell anew wherever the rule uses it; it leaves a filter on an exploded column in place.
    flagged = (terms.select("*", F.explode(F.array("flag_threshold")).alias("_flagged")).filter("_flagged")
               .withColumn("raw_score", raw_score()))
    sev = severity(F.col("raw_score"))
    return flagged.select(
        *ROW_KEY, "billing_code",
        anomaly_type().alias("anomaly_type"),
        "raw_score",
        F.least(F.lit(1.0), F.col("raw_score")).alias("score"),
        sev.alias("severity"),
        F.col("limit_abs").alias("threshold"),
        F.col("active").alias("current_value"),
        F.col("rolling_avg").alias("expected_value"),
        F.col("gpct").alias("percent_change"),
        reason_text().alias("description"),
        F.when(sev == "critical", F.lit(IMPACT_HIGH)).otherwise(F.lit(IMPACT_MODERATE))
        .alias("business_impact"),
        F.lit(RECOMMENDED_ACTION).alias("recommended_action"),
        F.lit("open").alias("status"),
        F.lit(False).alias("is_researched"))


def build_anomaly_cases(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Dashboard scoring: one case per row breaching its type's limits."""
    return cases_from_terms(rule_terms(tables, thresholds))


def dashboard_facts(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Every scored row with the dashboard's guarded ratios (0 where the base isn't positive) and, where
    its case is, the case's score and reason."""
    flagged = F.col("flag_threshold")
    return rule_terms(tables, thresholds).select(
        *ROW_KEY, "billing_code", *HISTORY, "active", "rolling_avg", "diff", F.col("gpct").alias("pct"),
        "mom", guarded_pct(F.col("mom"), F.col("h1")).alias("mom_pct"), flagged.alias("is_anomaly"),
        F.when(flagged, F.least(F.lit(1.0), raw_score())).alias("score"),
        F.when(flagged, reason_text()).alias("reason"))


def case_keys(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Key columns and billing_code of every case."""
    return build_anomaly_cases(tables, thresholds).select(*ROW_KEY, "billing_code")


# ---------------------------------------------------------------------------
# DuckDB statements of the same rules.

_NONZERO_HISTORY_SQL = " OR ".join(f"coalesce({h} <> 0, false)" for h in
                                   ("h1", "h2", "h3", "h4", "h5"))

RULE_TERMS_PART = f""",
limits AS ({THRESHOLD_CONFIG_SQL}),
terms AS (
  SELECT s.*, l.absolute_limit AS limit_abs, l.percent_limit AS limit_pct,
         CASE WHEN s.rolling_avg > 0 THEN s.diff / s.rolling_avg ELSE 0.0 END AS gpct
  FROM scored s LEFT JOIN limits l USING (bill_type)
),
flagged AS (
  SELECT *, coalesce(limit_abs IS NOT NULL AND abs(diff) >= limit_abs
                     AND abs(gpct) >= limit_pct, false) AS flag_threshold
  FROM terms
),
ruled AS (
  SELECT *, limit_abs IS NOT NULL AND (
      flag_threshold OR coalesce(new_code, false)
      OR ((active IS NULL OR coalesce(active = 0, false)) AND ({_NONZERO_HISTORY_SQL}))
      OR coalesce(billing_code = 'Grand Total', false)) AS flag_business
  FROM flagged
),
cases AS (
  SELECT year, month, cycle_number, bill_type, row_no, billing_code,
         CASE WHEN diff > 0 THEN 'spike' ELSE 'drop' END AS anomaly_type,
         raw_score, least(1.0, raw_score) AS score,
         CASE WHEN raw_score >= 4 THEN 'critical' WHEN raw_score >= 3 THEN 'high'
              WHEN raw_score >= 2 THEN 'medium' ELSE 'low' END AS severity,
         limit_abs AS threshold, active AS current_value, rolling_avg AS expected_value,
         gpct AS percent_change,
         'Threshold exceeded: $' || format('{{:,.2f}}', CAST(round(CAST(CAST(abs(diff) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE))
           || ' change (' || format('{{:.1f}}', CAST(round(CAST(CAST(100 * gpct AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE)) || '%)'
           AS description,
         CASE WHEN raw_score >= 4 THEN 'High financial impact' ELSE 'Moderate impact' END AS business_impact,
         'Investigate billing code for potential issues' AS recommended_action,
         'open' AS status, false AS is_researched,
         active, rolling_avg, diff, gpct
  FROM (SELECT *, (abs(diff) / limit_abs + abs(gpct) / limit_pct) / 2 AS raw_score
        FROM ruled WHERE flag_threshold)
)
"""

RULE_TERMS_CTES = SCORED_ROWS_CTES + RULE_TERMS_PART

FLAG_BUSINESS_SQL = f"""
WITH {RULE_TERMS_CTES}
SELECT year, month, cycle_number, bill_type, row_no, billing_code, flag_threshold, flag_business
FROM ruled
"""

RULE_SET_COMPARISON_SQL = f"""
WITH {RULE_TERMS_CTES}
SELECT year, month, cycle_number, bill_type, row_no, billing_code,
       is_anomaly AS flag_statistical, flag_threshold, flag_business
FROM ruled
"""

RULE_AGREEMENT_SUMMARY_SQL = f"""
WITH {RULE_TERMS_CTES}
SELECT year, month, cycle_number, count(*) AS total_rows,
       count(*) FILTER (WHERE is_anomaly) AS statistical,
       count(*) FILTER (WHERE flag_threshold) AS threshold,
       count(*) FILTER (WHERE flag_business) AS business,
       count(*) FILTER (WHERE is_anomaly AND flag_threshold AND flag_business) AS all_three,
       count(*) FILTER (WHERE NOT is_anomaly AND NOT flag_threshold AND NOT flag_business) AS no_rule,
       count(*) FILTER (WHERE is_anomaly AND NOT flag_threshold AND NOT flag_business) AS only_statistical
FROM ruled GROUP BY year, month, cycle_number
"""

ALARM_BANDS_SQL = f"""
WITH {RULE_TERMS_CTES}
SELECT year, month, cycle_number, bill_type, row_no, alarm_weight, flag_threshold AS flagged,
       CASE WHEN NOT flag_threshold THEN 'gray' WHEN alarm_weight > 0.8 THEN 'red'
            WHEN alarm_weight > 0.6 THEN 'orange' WHEN alarm_weight > 0.4 THEN 'yellow'
            ELSE 'green' END AS band
FROM (SELECT *, least(1.0, (coalesce(abs(mom), 0) / 100000.0 + coalesce(abs(mom_pct), 0) * 10.0) / 2)
                AS alarm_weight FROM ruled)
"""

DASHBOARD_FACTS_SQL = f"""
WITH {RULE_TERMS_CTES}
SELECT r.year, r.month, r.cycle_number, r.bill_type, r.row_no, r.billing_code, r.h1, r.h2, r.h3, r.h4, r.h5,
       r.active, r.rolling_avg, r.diff, r.gpct AS pct, r.mom,
       CASE WHEN r.h1 > 0 THEN r.mom / r.h1 ELSE 0.0 END AS mom_pct,
       c.row_no IS NOT NULL AS is_anomaly, c.score, c.description AS reason
FROM ruled r LEFT JOIN cases c USING (year, month, cycle_number, bill_type, row_no, billing_code)
"""

BUILD_ANOMALY_CASES_SQL = f"""
WITH {RULE_TERMS_CTES}
SELECT {", ".join(CASE_COLUMNS)} FROM cases
"""
