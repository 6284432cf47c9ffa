"""Analyses over the whole history: trends, corrections, other thresholds and
the file from which analysts research open cases.

Everything is counted per code and cycle or per limit before it is compared, so
a code with very many rows or cases is aggregated where its rows lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.operators.features import HISTORY
from tallyscope.operators.thresholds import BILL_TYPES, Thresholds, resolve_thresholds
from tallyscope.plans.registry import cycle_label
from tallyscope.plans.reports import AuditFrames
from tallyscope.plans.scoring import ROW_KEY, SCORED_ROWS_CTES, rows_of_files, score_rows
from tallyscope.plans.workflow import (CASE_MATCH, CLOSED_STATES, OPEN_STATES, WORKFLOW_CTES,
                                       accepted_notes, latest_case_updates)
from tallyscope.sources.cycle_files import CYCLE_KEY
from tallyscope.sources.tables import BillingTables

CODE = ["bill_type", "billing_code"]
LIMIT_FACTORS = (0.5, 1.0, 2.0, 4.0)


def code_trends(frames: AuditFrames, min_months: int = 3) -> DataFrame:
    """Per code with amounts in at least `min_months` billing months, the slope of the straight line
    through its monthly amounts, absolute and as a share of the mean.

    A month without any amount is a gap, not a zero.
    """
    by_month = frames.scored.groupBy(*CODE, "year", "month").agg(
        F.sum(F.col("active").try_cast("decimal(38,6)")).alias("exact"), F.count_if("is_anomaly").alias("flagged"))
    amount = F.col("exact").cast("double")
    trends = by_month.groupBy(*CODE).agg(
        F.count("exact").alias("months"),
        (F.sum("exact").cast("double") / F.count("exact")).alias("mean_amount"),
        F.regr_slope(amount, F.col("year") * 12 + F.col("month")).alias("slope"),
        F.sum("flagged").alias("anomaly_count")).filter(F.col("months") >= min_months)
    rate = F.when(F.col("mean_amount") != 0, F.col("slope") / F.abs("mean_amount"))
    return trends.select(*CODE, "months", "mean_amount", "slope", rate.alias("growth_rate"), "anomaly_count")


def correction_impact(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Rows that the current file of a cycle added, removed or changed against the file before it.

    Both files are scored as if each were its cycle's only one, so a row whose
    anomaly flag moved with the rest of its cycle counts as changed.
    """
    newest_first = Window.partitionBy(*CYCLE_KEY).orderBy(F.col("modified_at").desc(), F.col("file_path").desc())
    files = (tables.file_status().filter("is_valid")
             .withColumns({"_rank": F.row_number().over(newest_first),
                           "_files": F.count(F.lit(1)).over(Window.partitionBy(*CYCLE_KEY))})
             .filter("_files > 1 AND _rank <= 2"))
    scored = score_rows(rows_of_files(tables.cycle_rows, files),
                        thresholds or resolve_thresholds(tables.rule_settings), ["source_file"])
    ranks = files.select(F.col("file_path").alias("source_file"), "_rank")  # at most two files a cycle
    facts = F.struct(*CODE, *HISTORY, "active", "is_anomaly")

    def side(rank: int) -> Column:
        return F.first(F.when(F.col("_rank") == rank, facts), ignorenulls=True)

    pairs = (scored.join(F.broadcast(ranks), "source_file").groupBy(*CYCLE_KEY, "sheet_name", "row_no")
             .agg(side(1).alias("new"), side(2).alias("old")).filter(~F.col("new").eqNullSafe(F.col("old"))))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    shown = F.coalesce("new", "old")
    return pairs.select(
        *CYCLE_KEY, "sheet_name", "row_no", *[shown[c].alias(c) for c in CODE], change.alias("change"),
        F.col("old.active").alias("old_active"), F.col("new.active").alias("new_active"),
        F.col("old.is_anomaly").alias("old_anomaly"), F.col("new.is_anomaly").alias("new_anomaly"))


def threshold_backtest(frames: AuditFrames, factors: tuple[float, ...] = LIMIT_FACTORS) -> DataFrame:
    """For every bill type and pair of factors on its two limits: the cases there would be, and how many
    of today's confirmed and dismissed cases these limits keep or lose."""
    limits = frames.thresholds
    grid = frames.tables.spark.createDataFrame(
        [(t, a, p, limits.absolute_limits[t] * a, limits.percent_limits[t] * p, i, j)
         for t in BILL_TYPES for i, a in enumerate(factors, 1) for j, p in enumerate(factors, 1)],
        "bill_type string, absolute_factor double, percent_factor double, absolute_limit double, "
        "percent_limit double, _i int, _j int")

    def reached(value: str, limit: str) -> Column:
        return F.array(*[F.coalesce(F.abs(value) >= F.col(limit) * F.lit(f), F.lit(False)) for f in factors])

    # Rows that reach the same limits are counted together: a few dozen groups for each bill type.
    group = ["bill_type", "_absolute", "_percent"]
    rows = frames.terms.filter(F.col("limit_abs").isNotNull()).withColumns({
        "_absolute": reached("diff", "limit_abs"), "_percent": reached("gpct", "limit_pct")})
    verdicts = (latest_case_updates(frames.tables.case_updates).select(*CASE_MATCH, "status")
                .filter(F.col("status").isin(*CLOSED_STATES)))
    none = F.lit(0).cast("long")
    counted = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("cases")).select(
        "*", none.alias("confirmed"), none.alias("dismissed"))
    judged = rows.filter("flag_threshold").join(verdicts, CASE_MATCH).groupBy(*group).agg(
        F.count_if(F.col("status") == "resolved").alias("confirmed"),
        F.count_if(F.col("status") == "false_positive").alias("dismissed")).withColumn("cases", none)
    kept = F.element_at("_absolute", F.col("_i")) & F.element_at("_percent", F.col("_j"))

    def total(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), none)

    shown = ["bill_type", "absolute_factor", "percent_factor", "absolute_limit", "percent_limit"]
    return grid.join(counted.unionByName(judged), "bill_type", "left").groupBy(*shown).agg(
        total("cases", kept).alias("cases"),
        total("confirmed", kept).alias("confirmed_kept"), total("confirmed", ~kept).alias("confirmed_lost"),
        total("dismissed", kept).alias("dismissed_kept"), total("dismissed", ~kept).alias("dismissed_lost"))


def research_file(frames: AuditFrames) -> DataFrame:
    """Every case still to be settled, with its code's description, how earlier cases of the code ended
    and the latest of those that was settled, the precedent."""
    updates = latest_case_updates(frames.tables.case_updates).select(*CASE_MATCH, "status")
    cases = (frames.cases.select(*CASE_MATCH, "severity", "percent_change").join(updates, CASE_MATCH, "left")
             .withColumn("status", F.coalesce("status", F.lit("open"))))
    notes = accepted_notes(frames).groupBy(*CASE_MATCH).agg(
        F.max_by("note", F.struct("created_at", "note_id")).alias("_note"))
    settled = F.when(F.col("status").isin(*CLOSED_STATES), F.struct("row_no", "status"))
    by_cycle = (cases.groupBy(*CODE, *CYCLE_KEY)
                .agg(F.count(F.lit(1)).alias("_cases"), F.count_if(F.col("status") == "resolved").alias("_resolved"),
                     F.count_if(F.col("status") == "false_positive").alias("_dismissed"), F.max(settled).alias("_last"))
                .withColumn("row_no", F.col("_last.row_no")).join(notes, CASE_MATCH, "left"))
    precedent = F.when(F.col("_last").isNotNull(), F.struct(
        cycle_label(F.col("year"), F.col("month"), F.col("cycle_number")).alias("cycle"),
        F.col("_last.status").alias("status"), F.col("_note").alias("note")))
    # One row per cycle and code, so a code's window is bounded by the calendar.
    earlier = Window.partitionBy(*CODE).orderBy(*CYCLE_KEY).rowsBetween(Window.unboundedPreceding, -1)
    history = by_cycle.withColumn("_precedent", precedent).select(
        *CODE, *CYCLE_KEY,
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for c, name in (
            ("_cases", "earlier_cases"), ("_resolved", "earlier_resolved"), ("_dismissed", "earlier_false_positives"))],
        F.last("_precedent", ignorenulls=True).over(earlier).alias("_precedent"))
    codes = frames.codes().select(*CODE, F.col("description").alias("code_description"))
    return (cases.filter(F.col("status").isin(*OPEN_STATES)).join(history, [*CODE, *CYCLE_KEY]).join(codes, CODE, "left")
            .select(*ROW_KEY, "billing_code", "severity", "percent_change", "code_description",
                    "earlier_cases", "earlier_resolved", "earlier_false_positives",
                    *[F.col(f"_precedent.{c}").alias(f"precedent_{c}") for c in ("cycle", "status", "note")]))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

CODE_TRENDS_SQL = f"""
WITH {SCORED_ROWS_CTES}, by_month AS (
  SELECT bill_type, billing_code, year * 12 + month AS m, CAST(sum(CAST(active AS DECIMAL(38,6))) AS DOUBLE) AS amount,
         count(*) FILTER (WHERE is_anomaly) AS flagged
  FROM scored GROUP BY ALL)
SELECT bill_type, billing_code, count(amount) AS months, avg(amount) AS mean_amount, regr_slope(amount, m) AS slope,
       CASE WHEN avg(amount) <> 0 THEN regr_slope(amount, m) / abs(avg(amount)) END AS growth_rate,
       CAST(sum(flagged) AS BIGINT) AS anomaly_count
FROM by_month GROUP BY bill_type, billing_code HAVING count(amount) >= 3
"""

THRESHOLD_BACKTEST_SQL = f"""
WITH {WORKFLOW_CTES}, factors AS (SELECT unnest([0.5, 1.0, 2.0, 4.0])::DOUBLE AS f),
grid AS (
  SELECT l.bill_type, a.f AS absolute_factor, p.f AS percent_factor, l.absolute_limit * a.f AS absolute_limit,
         l.percent_limit * p.f AS percent_limit
  FROM limits l, factors a, factors p),
judged AS (
  SELECT r.bill_type, r.diff, r.gpct, s.status
  FROM ruled r LEFT JOIN state s USING (year, month, cycle_number, bill_type, row_no)),
tried AS (
  SELECT g.*, j.status, coalesce(abs(j.diff) >= g.absolute_limit AND abs(j.gpct) >= g.percent_limit, false) AS kept
  FROM grid g LEFT JOIN judged j USING (bill_type))
SELECT bill_type, absolute_factor, percent_factor, absolute_limit, percent_limit,
       count(*) FILTER (WHERE kept) AS cases,
       count(*) FILTER (WHERE kept AND status = 'resolved') AS confirmed_kept,
       count(*) FILTER (WHERE NOT kept AND status = 'resolved') AS confirmed_lost,
       count(*) FILTER (WHERE kept AND status = 'false_positive') AS dismissed_kept,
       count(*) FILTER (WHERE NOT kept AND status = 'false_positive') AS dismissed_lost
FROM tried GROUP BY ALL
"""

RESEARCH_FILE_SQL = f"""
WITH {WORKFLOW_CTES},
judged AS (
  SELECT c.year, c.month, c.cycle_number, c.bill_type, c.row_no, c.billing_code, c.severity, c.percent_change, s.status
  FROM cases c JOIN state s USING (year, month, cycle_number, bill_type, row_no)),
last_notes AS (
  SELECT year, month, cycle_number, bill_type, row_no, billing_code, arg_max(note, (created_at, note_id)) AS note
  FROM accepted GROUP BY ALL),
paired AS (
  SELECT o.*, e.status AS e_status, e.row_no AS e_row, (e.year, e.month, e.cycle_number, e.row_no) AS e_order,
         g.cycle_label AS e_cycle, n.note AS e_note
  FROM judged o LEFT JOIN judged e ON o.bill_type = e.bill_type AND o.billing_code = e.billing_code
    AND (e.year, e.month, e.cycle_number) < (o.year, o.month, o.cycle_number)
  LEFT JOIN registry g ON (g.year, g.month, g.cycle_number) = (e.year, e.month, e.cycle_number)
  LEFT JOIN last_notes n ON (n.year, n.month, n.cycle_number, n.bill_type, n.row_no, n.billing_code)
                          = (e.year, e.month, e.cycle_number, e.bill_type, e.row_no, e.billing_code)
  WHERE o.status IN ('open', 'investigating')),
summed AS (
  SELECT year, month, cycle_number, bill_type, row_no, billing_code, severity, percent_change,
         count(e_row) AS earlier_cases, count(*) FILTER (WHERE e_status = 'resolved') AS earlier_resolved,
         count(*) FILTER (WHERE e_status = 'false_positive') AS earlier_false_positives,
         arg_max({{'c': e_cycle, 's': e_status, 'n': e_note}}, e_order)
           FILTER (WHERE e_status IN ('resolved', 'false_positive')) AS p
  FROM paired GROUP BY year, month, cycle_number, bill_type, row_no, billing_code, severity, percent_change)
SELECT s.* EXCLUDE (p), c.description AS code_description, p.c AS precedent_cycle, p.s AS precedent_status,
       p.n AS precedent_note
FROM summed s LEFT JOIN codes c USING (bill_type, billing_code)
"""
