"""Long-form charge postings: duplicates, late postings, monthly ladders and
their scoring, and approximate figures for very large months.

Postings are deduplicated with a `distinct` over the columns a job needs
(re-sent copies are identical rows; the hash includes `posting_id`, which
spreads the hot billing code evenly), then aggregated per code and billing
month with map-side partial sums.  A ladder row is built by sending
each monthly total to the six ladder rows that use it (the month itself and
the five after it) and pivoting with conditional aggregates; this keeps
missing months null and gives a code that vanished a row for each of the
five months after its last posting, which `lag` over present rows would not.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.operators.features import HISTORY, add_ladder_features
from tallyscope.operators.rules import (add_statistical_flag, add_threshold_terms, anomaly_type,
                                        raw_score, severity)
from tallyscope.operators.thresholds import EFFECTIVE_SETTINGS_SQL, THRESHOLD_CONFIG_SQL, Thresholds
from tallyscope.operators.zscore import add_group_zscore

CODE = ["bill_type", "billing_code"]
MONTH = ["year", "month"]
LADDER_DEPTH = 5
#: Postings whose sums by account one task holds; each counts in up to six months.
POSTINGS_PER_TASK = 50_000

LADDER_COLUMNS = ["bill_type", "billing_code", "year", "month",
                  "h1", "h2", "h3", "h4", "h5", "active"]


POSTING_COLUMNS = ["posting_id", "account_id", "bill_type", "billing_code", "year", "month",
                   "cycle_number", "amount", "posted_at"]


def unique_postings(postings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per posting_id.  Re-sent copies are identical rows, so this is
    a `distinct` over the columns a job needs: a hash aggregate on those
    columns, pruned before the shuffle."""
    return postings.select(*(columns or POSTING_COLUMNS)).distinct()


def posting_duplicates(postings: DataFrame) -> DataFrame:
    """Posting ids that arrived more than once, with the number of copies."""
    values = ["posting_id", "bill_type", "billing_code", "year", "month", "amount", "posted_at"]
    return (postings.groupBy(*values).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("posting_id", "copies", *values[1:]))


def period_end(year: F.Column, month: F.Column) -> F.Column:
    """First instant (UTC) of the month after (year, month), whatever the
    session time zone."""
    next_year = F.when(month == 12, year + 1).otherwise(year)
    next_month = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    return F.make_timestamp(next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                            F.lit("UTC"))


def late_postings(postings: DataFrame) -> DataFrame:
    """Postings posted at or after the end of their billing month."""
    unique = unique_postings(postings, ["posting_id", "bill_type", "billing_code", "year",
                                        "month", "cycle_number", "amount", "posted_at"]) \
        .withColumn("_end", period_end(F.col("year"), F.col("month")))
    late = unique.filter(F.col("posted_at") >= F.col("_end"))
    seconds = F.unix_seconds(F.col("posted_at")) - F.unix_seconds(F.col("_end"))
    return late.select("posting_id", "bill_type", "billing_code", "year", "month",
                       "cycle_number", "amount", "posted_at",
                       F.floor(seconds / F.lit(86400)).cast("int").alias("days_late"))


def month_index(year: F.Column, month: F.Column) -> F.Column:
    return year * 12 + month - 1


def monthly_code_totals(postings: DataFrame) -> DataFrame:
    """Exact total per code and billing month, each posting once."""
    unique = unique_postings(postings, ["posting_id", *CODE, *MONTH, "amount"])
    return (unique.groupBy(*CODE, *MONTH)
            .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("postings")))


def last_posting_month(postings: DataFrame) -> int:
    """Month index of the latest billing month with any posting (one scalar)."""
    row = postings.agg(F.max(month_index(F.col("year"), F.col("month"))).alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("no postings")
    return int(row["m"])


def build_ladder(postings: DataFrame, last_month: int | None = None) -> DataFrame:
    """Monthly ladder rows: a code's total in a month beside its five previous
    months, for every month up to the last one with postings in which the
    code has a posting in that month or one of the five before."""
    m0 = last_posting_month(postings) if last_month is None else last_month
    totals = monthly_code_totals(postings).select(
        *CODE, month_index(F.col("year"), F.col("month")).alias("_m"),
        F.col("total").cast("decimal(20,2)").alias("total"))
    spread = totals.select(*CODE, "total", "_m",
                           F.explode(F.sequence(F.lit(0), F.lit(LADDER_DEPTH))).alias("_k"))
    spread = spread.withColumn("_target", F.col("_m") + F.col("_k")) \
        .filter(F.col("_target") <= F.lit(m0))

    def cell(k: int) -> F.Column:
        return F.max(F.when(F.col("_k") == k, F.col("total")))

    cells = [cell(0).alias("active")]
    cells += [cell(k).alias(f"h{k}") for k in range(1, LADDER_DEPTH + 1)]
    ladder = spread.groupBy(*CODE, "_target").agg(*cells)
    return ladder.select(
        *CODE,
        (F.floor(F.col("_target") / 12)).cast("int").alias("year"),
        (F.col("_target") % 12 + 1).cast("int").alias("month"),
        "h1", "h2", "h3", "h4", "h5", "active")


def score_ladders(ladder: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Statistical scoring of ladder rows, each billing month one population."""
    as_double = ladder.select(*CODE, *MONTH,
                              *[F.col(c).cast("double").alias(c)
                                for c in ("h1", "h2", "h3", "h4", "h5", "active")])
    featured = add_ladder_features(as_double)
    return add_statistical_flag(add_group_zscore(featured, MONTH), thresholds)


SCORED_LADDER_COLUMNS = ["bill_type", "billing_code", "year", "month", "active",
                         "rolling_avg", "diff", "pct", "mom", "mom_pct", "z",
                         "drop_to_zero", "new_code", "is_anomaly"]


def score_posting_ladders(postings: DataFrame, thresholds: Thresholds) -> DataFrame:
    return score_ladders(build_ladder(postings), thresholds).select(*SCORED_LADDER_COLUMNS)


def posting_anomaly_drivers(postings: DataFrame, thresholds: Thresholds, k: int = 5,
                            per_task: int = POSTINGS_PER_TASK) -> DataFrame:
    """For every flagged code and month, the `k` accounts whose amount moved most against their share of
    the code's monthly average.

    Amounts are summed per account before they meet the anomalies, and each
    task keeps only its own first `k` accounts before the ranking.  Accounts
    are ranked by exact amounts.

    Only the anomalies are held in memory for the join, and the sums after it
    are dealt out to more tasks the more postings there are.
    """
    tasks = max(int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(postings.count() / per_task))
    ladder = score_ladders(build_ladder(postings), thresholds)
    n_months = sum((F.col(h).isNotNull().cast("int") for h in HISTORY), F.lit(0))
    flagged = ladder.filter("is_anomaly").select(
        *CODE, *MONTH, month_index(F.col("year"), F.col("month")).alias("_target"), F.greatest(n_months, F.lit(1)).alias("_n"),
        F.explode(F.sequence(F.lit(0), F.lit(LADDER_DEPTH))).alias("_k")).withColumn("_m", F.col("_target") - F.col("_k"))
    by_account = (unique_postings(postings, ["posting_id", "account_id", *CODE, *MONTH, "amount"])
                  .groupBy(*CODE, "account_id", month_index(F.col("year"), F.col("month")).alias("_m"))
                  .agg(F.sum("amount").alias("amount")))
    spread = (by_account.join(flagged.hint("shuffle_hash"), [*CODE, "_m"])
              .select(*CODE, *MONTH, "_n", "account_id", "_k", "amount").repartition(tasks, *CODE, *MONTH, "account_id"))

    def total(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")

    moved = F.col("month_amount") * F.col("_n") - F.col("history_amount")  # n times the contribution, exact
    largest_first = Window.partitionBy(*CODE, *MONTH).orderBy(F.abs("_moved").desc(), F.col("account_id").asc_nulls_last())
    return (spread.groupBy(*CODE, *MONTH, "_n", "account_id")
            .agg(total(F.col("_k") == 0).alias("month_amount"), total(F.col("_k") > 0).alias("history_amount"))
            .withColumn("_moved", moved).withColumn("position", F.row_number().over(largest_first))
            .filter(F.col("position") <= k)
            .select(*CODE, *MONTH, F.col("position").cast("long").alias("position"), "account_id", "month_amount",
                    "history_amount", (F.col("_moved").cast("double") / F.col("_n")).alias("contribution")))


def posting_ladder_cases(postings: DataFrame, thresholds: Thresholds) -> DataFrame:
    """The threshold rule on posting ladders, with a score and severity."""
    terms = add_threshold_terms(score_ladders(build_ladder(postings), thresholds), thresholds)
    flagged = terms.filter(F.col("flag_threshold")).withColumn("raw_score", raw_score())
    return flagged.select(*CODE, *MONTH, "diff", "gpct", anomaly_type().alias("anomaly_type"),
                          "raw_score", severity(F.col("raw_score")).alias("severity"))


def approx_distinct_accounts(postings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact distinct postings and a HyperLogLog estimate of distinct
    accounts per code and billing month.

    The sketch of a group grows with its accounts, so the many groups with few
    accounts take a few bytes each and not a whole set of registers."""
    unique = unique_postings(postings, ["posting_id", "account_id", *CODE, *MONTH])
    registers = min(max(math.ceil(2 * math.log2(1.04 / relative_sd)), 4), 21)  # as a power of two
    return (unique.groupBy(*CODE, *MONTH)
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("account_id", registers)).alias("accounts_est")))


def approx_amount_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of active amounts per bill
    type and billing month (Greenwald-Khanna sketches merged across
    partitions; rank error at most n / accuracy)."""
    present = scored.filter(F.col("active").isNotNull())
    q = F.percentile_approx("active", [0.5, 0.9, 0.99], accuracy)
    return (present.groupBy("bill_type", *MONTH)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("bill_type", *MONTH, "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# ---------------------------------------------------------------------------
# DuckDB statements.

POSTING_DUPLICATES_SQL = """
SELECT posting_id, count(*) AS copies, any_value(bill_type) AS bill_type,
       any_value(billing_code) AS billing_code, any_value(year) AS year, any_value(month) AS month,
       any_value(amount) AS amount, any_value(posted_at) AS posted_at
FROM charge_postings GROUP BY posting_id HAVING count(*) >= 2
"""

_UNIQUE_SQL = "SELECT DISTINCT ON (posting_id) * FROM charge_postings"

LATE_POSTINGS_SQL = f"""
SELECT posting_id, bill_type, billing_code, year, month, cycle_number, amount, posted_at,
       CAST(floor(epoch(posted_at - pe) / 86400) AS INT) AS days_late
FROM (SELECT *, CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS TIMESTAMPTZ) AS pe
      FROM ({_UNIQUE_SQL}))
WHERE posted_at >= pe
"""

LADDER_CTES = f"""
u AS ({_UNIQUE_SQL}),
t AS (SELECT bill_type, billing_code, year * 12 + month - 1 AS m, sum(amount) AS total
      FROM u GROUP BY ALL),
m0 AS (SELECT max(year * 12 + month - 1) AS m0 FROM charge_postings),
targets AS (SELECT DISTINCT t.bill_type, t.billing_code, t.m + k.k AS tm
            FROM t, range(0, 6) AS k(k), m0 WHERE t.m + k.k <= m0.m0),
ladder AS (
  SELECT g.bill_type, g.billing_code, CAST(g.tm // 12 AS INT) AS year, CAST(g.tm % 12 + 1 AS INT) AS month,
         {", ".join(f"CAST((SELECT total FROM t WHERE t.bill_type = g.bill_type AND t.billing_code = g.billing_code AND t.m = g.tm - {k}) AS DECIMAL(20,2)) AS h{k}" for k in range(1, 6))},
         CAST((SELECT total FROM t WHERE t.bill_type = g.bill_type AND t.billing_code = g.billing_code AND t.m = g.tm) AS DECIMAL(20,2)) AS active
  FROM targets g
)"""

BUILD_LADDER_SQL = f"WITH {LADDER_CTES} SELECT * FROM ladder"

_HIST = ["h1", "h2", "h3", "h4", "h5"]
_N = " + ".join(f"(CASE WHEN {h} IS NULL THEN 0 ELSE 1 END)" for h in _HIST)
_S = " + ".join(f"coalesce({h}, 0.0)" for h in _HIST)

SCORED_LADDER_CTES = LADDER_CTES + f""",
ld AS (SELECT bill_type, billing_code, year, month,
              {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _HIST + ["active"])} FROM ladder),
la AS (SELECT *, CASE WHEN ({_N}) > 0 THEN ({_S}) / ({_N}) END AS rolling_avg FROM ld),
lb AS (SELECT *, active - rolling_avg AS diff, active - h1 AS mom FROM la),
lc AS (SELECT *, CASE WHEN rolling_avg <> 0 THEN diff / rolling_avg END AS pct,
              CASE WHEN h1 <> 0 THEN mom / h1 END AS mom_pct,
              (active IS NULL OR active = 0) AND coalesce(h1, h2, h3, h4, h5) IS NOT NULL AS drop_to_zero,
              coalesce(h1, h2, h3, h4, h5) IS NULL AND active IS NOT NULL AS new_code FROM lb),
ls AS (SELECT year, month, avg(diff) AS mu, stddev_samp(diff) AS sd FROM lc GROUP BY year, month),
lz AS (SELECT c.*, CASE WHEN s.sd > 0 THEN (c.diff - s.mu) / s.sd END AS z
       FROM lc c JOIN ls s USING (year, month)),
scored_ladder AS (
  SELECT *, coalesce(abs(z) > (SELECT value FROM ({EFFECTIVE_SETTINGS_SQL}) WHERE config_name = 'z_score_threshold'), false)
         OR coalesce(abs(pct) > (SELECT value FROM ({EFFECTIVE_SETTINGS_SQL}) WHERE config_name = 'percent_change_threshold'), false)
         OR coalesce(rolling_avg = 0 AND diff <> 0, false) OR drop_to_zero OR new_code AS is_anomaly
  FROM lz
)"""

SCORE_POSTING_LADDERS_SQL = f"""
WITH {SCORED_LADDER_CTES}
SELECT {", ".join(SCORED_LADDER_COLUMNS)} FROM scored_ladder
"""

POSTING_LADDER_CASES_SQL = f"""
WITH {SCORED_LADDER_CTES}, limits AS ({THRESHOLD_CONFIG_SQL}),
terms AS (SELECT s.*, l.absolute_limit AS la, l.percent_limit AS lp,
                 CASE WHEN s.rolling_avg > 0 THEN s.diff / s.rolling_avg ELSE 0.0 END AS gpct
          FROM scored_ladder s JOIN limits l USING (bill_type))
SELECT bill_type, billing_code, year, month, diff, gpct,
       CASE WHEN diff > 0 THEN 'spike' ELSE 'drop' END AS anomaly_type, raw_score,
       CASE WHEN raw_score >= 4 THEN 'critical' WHEN raw_score >= 3 THEN 'high'
            WHEN raw_score >= 2 THEN 'medium' ELSE 'low' END AS severity
FROM (SELECT *, (abs(diff) / la + abs(gpct) / lp) / 2 AS raw_score FROM terms
      WHERE abs(diff) >= la AND abs(gpct) >= lp)
"""

APPROX_DISTINCT_ACCOUNTS_EXACT_SQL = """
SELECT bill_type, billing_code, year, month, count(DISTINCT posting_id) AS postings,
       count(DISTINCT account_id) AS accounts_exact
FROM charge_postings GROUP BY bill_type, billing_code, year, month
"""
