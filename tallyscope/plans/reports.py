"""Reports over scored rows, cases and the cycle registry.

Every aggregation is a partial-then-final `groupBy`, so a hot billing code
or a very large cycle is pre-aggregated on each partition before the shuffle.
Ordered lists number their rows with `with_position` (range partitioning,
no single-task window) or, when only the first k rows are kept, with a
distributed top-k.  Single-row figures from several sources are combined by
a union and one global aggregate, not by cross joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.functions.positions import top_with_position, with_position
from tallyscope.functions.text import dollars, percent
from tallyscope.operators.lookups import LOOKUP_TYPES, attach_descriptions, description_lookup
from tallyscope.operators.thresholds import BILL_TYPES, Thresholds, resolve_thresholds
from tallyscope.operators.rules import add_business_flag, add_threshold_terms
from tallyscope.plans.cases import RULE_TERMS_PART, cases_from_terms
from tallyscope.plans.registry import (ANOMALY_REPORT_SQL_BODY, CODES_CTES, CODES_PART,
                                       REGISTRY_COLUMNS, REGISTRY_CTES, REGISTRY_PART,
                                       codes_from_rows, cycle_counts, cycle_label,
                                       month_start, registry_from)
from tallyscope.plans.scoring import ROW_KEY, SCORED_COLUMNS, SCORED_ROWS_CTES, scored_rows
from tallyscope.sources.cycle_files import CYCLE_KEY, current_files
from tallyscope.sources.tables import BillingTables

REPORT_COLUMNS = [c for c in SCORED_COLUMNS if c != "is_anomaly"] + ["description"]

# Columns of the reviewer report shown as dollars and as percentages, in order.
AMOUNT_DISPLAY = ("h1", "h2", "h3", "h4", "h5", "active", "rolling_avg", "diff", "mom")
RATIO_DISPLAY = ("pct", "mom_pct")
DISPLAY_ORDER = ("h1", "h2", "h3", "h4", "h5", "active", "rolling_avg", "diff", "pct", "mom",
                 "mom_pct")

MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


class AuditFrames:
    """The scored rows, registry and cases of one data set, built once per
    job so that reports sharing them share one plan."""

    def __init__(self, tables: BillingTables, thresholds: Thresholds | None = None):
        self.tables = tables
        self.thresholds = thresholds or resolve_thresholds(tables.rule_settings)
        self._scored = None
        self._registry = None
        self._cases = None

    @property
    def scored(self) -> DataFrame:
        """Scored rows with description, active_money and processed_at.

        They are worked out anew for each report, so that its columns and
        filters reach the scan; `from_store` reads kept results instead.
        """
        if self._scored is None:
            self._scored = scored_rows(self.tables, self.thresholds)
        return self._scored

    def cycle_labels(self) -> DataFrame:
        """Label and processing time of every cycle's current file (one row per
        cycle), without the counts the full registry needs."""
        if self._registry is not None:
            return self._registry.select(*CYCLE_KEY, "cycle_label", "processed_at")
        files = current_files(self.tables.file_status())
        return files.select(*CYCLE_KEY, cycle_label(F.col("year"), F.col("month"),
                                                    F.col("cycle_number")).alias("cycle_label"),
                            F.col("modified_at").alias("processed_at"))

    def cycle_sizes(self) -> DataFrame:
        """Processing time and number of scored rows of every cycle (one row per
        cycle), known without scoring."""
        if self._registry is not None:
            return self._registry.select("processed_at", F.col("total_records").alias("n_rows"))
        files = current_files(self.tables.file_status())
        return files.select(F.col("modified_at").alias("processed_at"), F.col("rows_read").alias("n_rows"))

    @property
    def registry(self) -> DataFrame:
        if self._registry is None:
            files = current_files(self.tables.file_status())
            self._registry = registry_from(files, cycle_counts(self.scored))
        return self._registry

    @property
    def terms(self) -> DataFrame:
        """Scored rows with the threshold and business rule terms."""
        return add_business_flag(add_threshold_terms(self.scored, self.thresholds))

    @property
    def cases(self) -> DataFrame:
        if self._cases is None:
            self._cases = cases_from_terms(self.terms)
        return self._cases

    def codes(self) -> DataFrame:
        return codes_from_rows(self.scored, description_lookup(self.tables.code_descriptions))

    @classmethod
    def from_store(cls, tables: BillingTables, store, thresholds: Thresholds | None = None):
        """Frames over results already kept in an audit store: stored scored
        rows (pruned by cycle partition when filtered), the registry and the
        cases.  Reports then read what the backfill wrote instead
        of scoring again."""
        frames = cls(tables, thresholds)
        frames._scored = store.read_facts()
        frames._registry = store.read_cycles("registry")
        frames._cases = store.read_cycles("cases")
        return frames


def months_before(as_of: dt.datetime, months: int) -> dt.datetime:
    """`as_of` moved back by whole calendar months (day clipped to the month)."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return as_of.replace(year=year, month=month, day=min(as_of.day, last_day))


def _ts(value: dt.datetime):
    """A literal instant; a naive `value` is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


# ---------------------------------------------------------------------------
# Reports on scored rows.

def anomaly_report(frames: AuditFrames) -> DataFrame:
    """Statistically flagged rows of each cycle with their code descriptions."""
    flagged = frames.scored.filter(F.col("is_anomaly"))
    described = attach_descriptions(flagged, description_lookup(frames.tables.code_descriptions))
    return described.select(*REPORT_COLUMNS)


def format_report(frames: AuditFrames) -> DataFrame:
    """The anomaly report for reviewers: amounts as dollars, ratios as percents."""
    report = anomaly_report(frames)
    shown = [dollars(F.col(c)).alias(c) if c in AMOUNT_DISPLAY else percent(F.col(c)).alias(c)
             for c in DISPLAY_ORDER]
    return report.select(*ROW_KEY, "billing_code", *shown, "z", "description")


def rows_by_code(rows: DataFrame, *key: str) -> DataFrame:
    """Rows and flagged rows of each code.  A count of distinct values copies its
    input once for each column, so it should get these few rows and not all."""
    return rows.groupBy(*key, "bill_type", "billing_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_anomaly")).alias("flagged"))


def cycle_stats(frames: AuditFrames) -> DataFrame:
    """Per cycle: rows, flagged rows, distinct codes and distinct bill types."""
    return rows_by_code(frames.scored, *CYCLE_KEY).groupBy(*CYCLE_KEY).agg(
        F.sum("rows").alias("total_rows"),
        F.sum("flagged").alias("anomaly_rows"),
        F.countDistinct("billing_code").alias("distinct_codes"),
        F.countDistinct("bill_type").alias("distinct_types"))


def anomaly_summary(frames: AuditFrames) -> DataFrame:
    """Per cycle and bill type: flagged rows, their mean change and mean percent."""
    return (frames.scored.filter(F.col("is_anomaly"))
            .groupBy(*CYCLE_KEY, "bill_type")
            .agg(F.count(F.lit(1)).alias("anomaly_count"),
                 F.avg("diff").alias("avg_diff"),
                 F.avg("pct").alias("avg_pct")))


def cycle_summary(frames: AuditFrames) -> DataFrame:
    """Registry header of each cycle with its per-type anomaly figures."""
    per_type = (anomaly_summary(frames)
                .groupBy(*CYCLE_KEY)
                .agg(F.array_sort(F.collect_list(F.struct(
                    "bill_type", "anomaly_count", "avg_diff", "avg_pct"))).alias("by_type")))
    empty = F.array().cast("array<struct<bill_type:string,anomaly_count:bigint,"
                           "avg_diff:double,avg_pct:double>>")
    return (frames.registry.join(per_type, CYCLE_KEY, "left")
            .select(*CYCLE_KEY, "cycle_label", "processed_at", "total_records", "anomaly_count",
                    F.coalesce(F.col("by_type"), empty).alias("by_type")))


def monthly_summary(frames: AuditFrames) -> DataFrame:
    """Registered cycles rolled up by billing month."""
    return (frames.registry.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("cycles"),
                 F.coalesce(F.sum("total_records"), F.lit(0)).cast("bigint").alias("total_records"),
                 F.coalesce(F.sum("anomaly_count"), F.lit(0)).cast("bigint").alias("anomalies"))
            .select("year", "month",
                    F.format_string("%04d-%02d", "year", "month").alias("month_label"),
                    "cycles", "total_records", "anomalies"))


def dataset_overview(frames: AuditFrames) -> DataFrame:
    """One row: scored rows, distinct codes, distinct types, code dimension size."""
    return rows_by_code(frames.scored).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
        F.countDistinct("billing_code").alias("distinct_codes"),
        F.countDistinct("bill_type").alias("distinct_types"),
        F.countDistinct("bill_type", "billing_code").alias("code_dimension_rows"))


def code_lifetime_stats(frames: AuditFrames) -> DataFrame:
    """Per code: first and last billing month, occurrences and flagged ones."""
    return (frames.scored.groupBy("bill_type", "billing_code")
            .agg(F.min(F.struct("year", "month")).alias("_first"),
                 F.max(F.struct("year", "month")).alias("_last"),
                 F.count(F.lit(1)).alias("occurrences"),
                 F.count_if(F.col("is_anomaly")).alias("anomaly_count"))
            .select("bill_type", "billing_code",
                    month_start(F.col("_first.year"), F.col("_first.month")).alias("first_seen"),
                    month_start(F.col("_last.year"), F.col("_last.month")).alias("last_seen"),
                    "occurrences", "anomaly_count"))


def description_coverage(frames: AuditFrames) -> DataFrame:
    """Per lookup bill type (SEC, ACR): the codes seen in scored rows, how many
    of them the lookup describes, and the rows whose code it does not."""
    lookup = description_lookup(frames.tables.code_descriptions)
    per_code = (frames.scored.filter(F.col("bill_type").isin(*LOOKUP_TYPES))
                .groupBy("bill_type", "billing_code").agg(F.count(F.lit(1)).alias("_rows")))
    joined = per_code.join(lookup, ["bill_type", "billing_code"], "left")
    missing = F.col("description").isNull()
    return joined.groupBy("bill_type").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_if(~missing).alias("described_codes"),
        F.count_if(missing).alias("undescribed_codes"),
        F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("undescribed_rows"))


def month_type_totals(scored: DataFrame) -> DataFrame:
    """Exact total of active amounts per billing month and bill type."""
    return (scored.groupBy("year", "month", "bill_type")
            .agg(F.sum("active_money").cast("decimal(20,2)").alias("total_amount")))


def year_over_year(frames: AuditFrames) -> DataFrame:
    """Each month's total per bill type beside the same month a year earlier."""
    totals = month_type_totals(frames.scored)
    prior = totals.select((F.col("year") + 1).alias("year"), "month", "bill_type",
                          F.col("total_amount").alias("prior_year_amount"))
    return (totals.join(prior, ["year", "month", "bill_type"], "left")
            .select("year", "month", "bill_type", "total_amount", "prior_year_amount",
                    (F.col("total_amount") - F.col("prior_year_amount"))
                    .cast("decimal(21,2)").alias("change")))


def distinct_months(frames: AuditFrames) -> DataFrame:
    """Billing months present, labelled for a month picker."""
    months = frames.scored.select("year", "month").distinct()
    name = F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.col("month"))
    labelled = months.select(
        F.format_string("%04d-%02d", "year", "month").alias("month_key"),
        F.concat(name, F.lit(" "), F.col("year").cast("string")).alias("label"))
    return with_position(labelled, [F.col("month_key")], "sort_order", partitions=1)


def filter_billing(frames: AuditFrames, cycle_number: int | None = None,
                   billing_month: str | None = None, bill_type: str | None = None) -> DataFrame:
    """Scored rows matching every given filter; an unset filter matches all."""
    df = frames.scored
    if cycle_number is not None:
        df = df.filter(F.col("cycle_number") == F.lit(int(cycle_number)))
    if billing_month is not None:
        year, month = (int(p) for p in billing_month.split("-"))
        df = df.filter((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
    if bill_type is not None:
        df = df.filter(F.col("bill_type") == F.lit(bill_type))
    return df.select(*SCORED_COLUMNS)


def sample_cycles(frames: AuditFrames, n: int, seed: int = 7) -> DataFrame:
    """All scored rows of `n` distinct cycles picked by a seeded hash of the
    cycle label; fails when fewer than `n` cycles exist."""
    cycles = frames.cycle_labels()
    ranked = cycles.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("cycle_label"))))
    chosen = ranked.orderBy("_h", *CYCLE_KEY).limit(n).select(*CYCLE_KEY)
    picked = chosen.collect()
    if len(picked) < n:
        raise ValueError(f"only {len(picked)} cycles exist, {n} requested")
    keys = frames.tables.spark.createDataFrame(
        [tuple(r) for r in picked], "year int, month int, cycle_number int")
    return frames.scored.join(F.broadcast(keys), CYCLE_KEY, "left_semi").select(*SCORED_COLUMNS)


def recent_anomalies(frames: AuditFrames, k: int = 10) -> DataFrame:
    """The k most recently processed flagged rows."""
    order = [F.col("processed_at").desc(), F.col("bill_type"), F.col("billing_code"),
             F.col("row_no"), F.col("year"), F.col("month"), F.col("cycle_number")]
    top = top_with_position(frames.scored.filter(F.col("is_anomaly")), order, k)
    return top.select("position", *ROW_KEY, "billing_code", "processed_at", "active",
                      "rolling_avg", "diff", "pct", "z")


def latest_scored_rows(frames: AuditFrames, k: int = 100) -> DataFrame:
    """The k scored rows of the most recently processed cycles, numbered."""
    order = [F.col("processed_at").desc(), F.col("bill_type"), F.col("billing_code"),
             F.col("row_no"), F.col("year"), F.col("month"), F.col("cycle_number")]
    top = top_with_position(frames.scored, order, k)
    return top.select("position", *SCORED_COLUMNS, "processed_at")


def code_history(frames: AuditFrames, code: str) -> DataFrame:
    """Every scored row of one billing code (any type), newest processed first."""
    rows = frames.scored.filter(F.col("billing_code") == F.lit(code))
    labels = frames.cycle_labels().select(*CYCLE_KEY, "cycle_label")
    joined = rows.join(F.broadcast(labels), CYCLE_KEY)
    order = [F.col("processed_at").desc(), *[F.col(c) for c in ROW_KEY]]
    return with_position(joined, order).select(*SCORED_COLUMNS, "cycle_label", "processed_at",
                                               "position")


def cycle_detail(frames: AuditFrames, year: int, month: int, cycle_number: int) -> DataFrame:
    """All scored rows of one cycle with code descriptions, by type and code."""
    rows = frames.scored.filter((F.col("year") == year) & (F.col("month") == month)
                                & (F.col("cycle_number") == cycle_number))
    codes = frames.codes().select("bill_type", "billing_code",
                                  F.col("description").alias("code_description"))
    joined = rows.join(codes, ["bill_type", "billing_code"], "left")
    order = [F.col("bill_type"), F.col("billing_code"), F.col("row_no")]
    return with_position(joined, order).select(*SCORED_COLUMNS, "code_description", "position")


# ---------------------------------------------------------------------------
# Reports on the registry and on cases.

def processing_history(frames: AuditFrames) -> DataFrame:
    """All registered cycles, newest processed first."""
    order = [F.col("processed_at").desc(), *[F.col(c) for c in CYCLE_KEY]]
    return with_position(frames.registry, order).select(*REGISTRY_COLUMNS, "position")


def recent_cycle_rows(frames: AuditFrames, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Registry rows processed within `months` calendar months up to `as_of`."""
    start = months_before(as_of, months)
    return frames.registry.filter(F.col("processed_at").between(_ts(start), _ts(as_of)))


def recent_cycles(frames: AuditFrames, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Recently processed cycles with their case and row counts, newest first."""
    recent = recent_cycle_rows(frames, as_of, months)
    case_counts = frames.cases.groupBy(*CYCLE_KEY).agg(F.count(F.lit(1)).alias("case_count"))
    joined = recent.join(case_counts, CYCLE_KEY, "left").withColumn(
        "case_count", F.coalesce(F.col("case_count"), F.lit(0)).cast("bigint"))
    order = [F.col("processed_at").desc(), *[F.col(c) for c in CYCLE_KEY]]
    return with_position(joined, order).select(*CYCLE_KEY, "cycle_label", "processed_at",
                                               "case_count", "total_records", "position")


def monthly_totals(frames: AuditFrames, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Total active amount per billing month and type over recent cycles."""
    recent = recent_cycle_rows(frames, as_of, months).select(*CYCLE_KEY)
    rows = frames.scored.join(F.broadcast(recent), CYCLE_KEY, "left_semi")
    return month_type_totals(rows)


def monthly_pivot(frames: AuditFrames, as_of: dt.datetime, months: int = 6,
                  last_months: int = 6) -> DataFrame:
    """The latest billing months of `monthly_totals`, one column per type."""
    totals = monthly_totals(frames, as_of, months)
    latest = (totals.select("year", "month").distinct()
              .orderBy(F.col("year").desc(), F.col("month").desc()).limit(last_months))
    kept = totals.join(F.broadcast(latest), ["year", "month"], "left_semi")
    wide = kept.groupBy("year", "month").pivot("bill_type", list(BILL_TYPES)) \
        .agg(F.first("total_amount"))
    return wide.select("year", "month",
                       *[F.col(t).cast("decimal(20,2)").alias(f"{t.lower()}_total")
                         for t in BILL_TYPES])


def kpis(frames: AuditFrames, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """One row of headline figures, combined by a union and one aggregate."""
    money = "decimal(20,2)"
    parts = (frames.scored.select(F.col("active_money").alias("revenue"),
                                  F.lit(0).alias("is_case"), F.lit(0).alias("is_critical"),
                                  F.lit(0).alias("is_recent"))
             .unionByName(frames.cases.select(
                 F.lit(None).cast(money).alias("revenue"), F.lit(1).alias("is_case"),
                 F.when(F.col("severity") == "critical", 1).otherwise(0).alias("is_critical"),
                 F.lit(0).alias("is_recent")))
             .unionByName(recent_cycle_rows(frames, as_of, months).select(
                 F.lit(None).cast(money).alias("revenue"), F.lit(0).alias("is_case"),
                 F.lit(0).alias("is_critical"), F.lit(1).alias("is_recent"))))
    return parts.agg(
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("is_case").cast("bigint").alias("total_cases"),
        F.sum("is_critical").cast("bigint").alias("critical_cases"),
        F.sum("is_recent").cast("bigint").alias("recent_cycle_count"))


def severity_type_counts(frames: AuditFrames) -> DataFrame:
    """Cases per (severity, anomaly type), per severity and per type."""
    grouped = frames.cases.groupingSets(
        [["severity", "anomaly_type"], ["severity"], ["anomaly_type"]],
        "severity", "anomaly_type").agg(
        F.count(F.lit(1)).alias("case_count"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("pair"))
             .when(F.col("_gid") == 1, F.lit("severity")).otherwise(F.lit("type")))
    return grouped.select(level.alias("level"), "severity", "anomaly_type", "case_count")


def anomalies_by_bill_type(frames: AuditFrames) -> DataFrame:
    """Cases per bill type, all four types shown."""
    spark = frames.tables.spark
    types = spark.createDataFrame([(t, i) for i, t in enumerate(BILL_TYPES)],
                                  "bill_type string, _order int")
    counts = frames.cases.groupBy("bill_type").agg(F.count(F.lit(1)).alias("case_count"))
    return (types.join(counts, "bill_type", "left")
            .select("bill_type", F.coalesce(F.col("case_count"), F.lit(0))
                    .cast("bigint").alias("case_count")))


def top_anomaly_codes(frames: AuditFrames, k: int = 10) -> DataFrame:
    """The k codes with the most cases."""
    counts = frames.cases.groupBy("bill_type", "billing_code").agg(
        F.count(F.lit(1)).alias("case_count"))
    order = [F.col("case_count").desc(), F.col("bill_type"), F.col("billing_code")]
    return top_with_position(counts, order, k, name="rank").select(
        "rank", "bill_type", "billing_code", "case_count")


def recurring_anomaly_codes(frames: AuditFrames, min_run: int = 3) -> DataFrame:
    """Codes with cases in at least `min_run` consecutive billing months.

    Months with cases are reduced to one row per (code, month) first, then
    runs are found by the gaps-and-islands method: month index minus its rank
    within the code is constant along a run.
    """
    months = (frames.cases
              .select("bill_type", "billing_code",
                      (F.col("year") * 12 + F.col("month") - 1).alias("_m"))
              .distinct())
    by_code = Window.partitionBy("bill_type", "billing_code").orderBy("_m")
    islands = months.withColumn("_island", F.col("_m") - F.row_number().over(by_code))
    runs = (islands.groupBy("bill_type", "billing_code", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("_m").alias("_start"),
                 F.max("_m").alias("_end")))
    long_runs = runs.filter(F.col("_len") >= min_run)
    best = long_runs.groupBy("bill_type", "billing_code").agg(
        F.max_by(F.struct("_len", "_start", "_end"),
                 F.struct(F.col("_len"), (-F.col("_start")).alias("_neg_start"))).alias("_best"),
        F.count(F.lit(1)).alias("run_count"))

    def first_day(m):
        return F.make_date((m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))

    return best.select("bill_type", "billing_code",
                       F.col("_best._len").cast("int").alias("longest_run"),
                       first_day(F.col("_best._start")).alias("run_start"),
                       first_day(F.col("_best._end")).alias("run_end"),
                       F.col("run_count").cast("bigint"))


# ---------------------------------------------------------------------------
# DuckDB statements.

_AS_OF = "TIMESTAMPTZ '2025-08-01 00:00:00+00'"
_SINCE = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"

ANOMALY_REPORT_SQL = f"WITH {CODES_CTES} {ANOMALY_REPORT_SQL_BODY}"


def _dollars_sql(x: str) -> str:
    r = f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), 2)"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE "
            f"(CASE WHEN {r} < 0 THEN '-' ELSE '' END) || '$' || "
            f"format('{{:,.2f}}', CAST(abs({r}) AS DOUBLE)) END")


def _percent_sql(x: str) -> str:
    r = f"round(CAST(CAST(100 * {x} AS VARCHAR) AS DECIMAL(38,10)), 2)"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE format('{{:.2f}}', CAST({r} AS DOUBLE)) || '%' END"


FORMAT_REPORT_SQL = f"""
WITH {CODES_CTES}, report AS ({ANOMALY_REPORT_SQL_BODY})
SELECT year, month, cycle_number, bill_type, row_no, billing_code,
       {", ".join(f"{_dollars_sql(c)} AS {c}" for c in ("h1", "h2", "h3", "h4", "h5", "active", "rolling_avg", "diff"))},
       {_percent_sql("pct")} AS pct, {_dollars_sql("mom")} AS mom, {_percent_sql("mom_pct")} AS mom_pct,
       z, description
FROM report
"""

CYCLE_STATS_SQL = f"""
WITH {REGISTRY_CTES}
SELECT year, month, cycle_number, count(*) AS total_rows,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_rows,
       count(DISTINCT billing_code) AS distinct_codes, count(DISTINCT bill_type) AS distinct_types
FROM scored GROUP BY year, month, cycle_number
"""

_SUMMARY_SQL = """
SELECT year, month, cycle_number, bill_type, count(*) AS anomaly_count,
       avg(diff) AS avg_diff, avg(pct) AS avg_pct
FROM scored WHERE is_anomaly GROUP BY year, month, cycle_number, bill_type
"""

ANOMALY_SUMMARY_SQL = f"WITH {REGISTRY_CTES} {_SUMMARY_SQL}"

CYCLE_SUMMARY_SQL = f"""
WITH {REGISTRY_CTES}, summary AS ({_SUMMARY_SQL})
SELECT g.year, g.month, g.cycle_number, g.cycle_label, g.processed_at, g.total_records,
       g.anomaly_count,
       coalesce((SELECT list({{'bill_type': s.bill_type, 'anomaly_count': s.anomaly_count,
                               'avg_diff': s.avg_diff, 'avg_pct': s.avg_pct}} ORDER BY s.bill_type)
                 FROM summary s WHERE s.year = g.year AND s.month = g.month
                   AND s.cycle_number = g.cycle_number), []) AS by_type
FROM registry g
"""

MONTHLY_SUMMARY_SQL = f"""
WITH {REGISTRY_CTES}
SELECT year, month, printf('%04d-%02d', year, month) AS month_label, count(*) AS cycles,
       coalesce(sum(total_records), 0) AS total_records, coalesce(sum(anomaly_count), 0) AS anomalies
FROM registry GROUP BY year, month
"""

DATASET_OVERVIEW_SQL = f"""
WITH {REGISTRY_CTES}
SELECT count(*) AS total_rows, count(DISTINCT billing_code) AS distinct_codes,
       count(DISTINCT bill_type) AS distinct_types,
       (SELECT count(*) FROM (SELECT DISTINCT bill_type, billing_code FROM scored)) AS code_dimension_rows
FROM scored
"""

CODE_LIFETIME_STATS_SQL = f"""
WITH {REGISTRY_CTES}
SELECT bill_type, billing_code, min(make_date(year, month, 1)) AS first_seen,
       max(make_date(year, month, 1)) AS last_seen, count(*) AS occurrences,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM scored GROUP BY bill_type, billing_code
"""

YEAR_OVER_YEAR_SQL = f"""
WITH {REGISTRY_CTES},
totals AS (SELECT year, month, bill_type, CAST(sum(active_money) AS DECIMAL(20,2)) AS total_amount
           FROM scored GROUP BY year, month, bill_type)
SELECT t.year, t.month, t.bill_type, t.total_amount, p.total_amount AS prior_year_amount,
       t.total_amount - p.total_amount AS change
FROM totals t LEFT JOIN totals p ON p.year = t.year - 1 AND p.month = t.month AND p.bill_type = t.bill_type
"""

DISTINCT_MONTHS_SQL = f"""
WITH {REGISTRY_CTES}
SELECT month_key, strftime(make_date(year, month, 1), '%B') || ' ' || year AS label,
       row_number() OVER (ORDER BY month_key) AS sort_order
FROM (SELECT DISTINCT year, month, printf('%04d-%02d', year, month) AS month_key FROM scored)
"""

FILTER_BILLING_SQL = f"""
WITH {REGISTRY_CTES}
SELECT {", ".join(SCORED_COLUMNS)} FROM scored
WHERE year = 2025 AND month = 2 AND bill_type = 'ACR'
"""

RECENT_ANOMALIES_SQL = f"""
WITH {REGISTRY_CTES}
SELECT row_number() OVER (ORDER BY processed_at DESC, bill_type, billing_code, row_no, year, month, cycle_number) AS position,
       year, month, cycle_number, bill_type, row_no, billing_code, processed_at, active,
       rolling_avg, diff, pct, z
FROM scored WHERE is_anomaly
ORDER BY position LIMIT 10
"""

CSV_EXPORT_SQL = f"""
WITH {REGISTRY_CTES}
SELECT row_number() OVER (ORDER BY processed_at DESC, bill_type, billing_code, row_no, year, month, cycle_number) AS position,
       {", ".join(SCORED_COLUMNS)}, processed_at
FROM scored ORDER BY position LIMIT 100
"""

CODE_HISTORY_SQL = f"""
WITH {REGISTRY_CTES}
SELECT {", ".join("s." + c for c in SCORED_COLUMNS)}, g.cycle_label, g.processed_at,
       row_number() OVER (ORDER BY g.processed_at DESC, s.year, s.month, s.cycle_number,
                          s.bill_type, s.row_no) AS position
FROM scored s JOIN registry g USING (year, month, cycle_number)
WHERE s.billing_code = 'SEC0000007'
"""

CYCLE_DETAIL_SQL = f"""
WITH {CODES_CTES}
SELECT {", ".join("s." + c for c in SCORED_COLUMNS)}, c.description AS code_description,
       row_number() OVER (ORDER BY s.bill_type, s.billing_code, s.row_no) AS position
FROM scored s LEFT JOIN codes c USING (bill_type, billing_code)
WHERE s.year = 2024 AND s.month = 2 AND s.cycle_number = 30
"""

PROCESSING_HISTORY_SQL = f"""
WITH {REGISTRY_CTES}
SELECT *, row_number() OVER (ORDER BY processed_at DESC, year, month, cycle_number) AS position
FROM registry
"""

_RECENT_SQL = f"SELECT * FROM registry WHERE processed_at BETWEEN {_SINCE} AND {_AS_OF}"

# Scored rows, registry, code dimension and cases, for statements that need
# several of them.
ALL_CTES = SCORED_ROWS_CTES + REGISTRY_PART + CODES_PART + RULE_TERMS_PART

RECENT_CYCLES_SQL = f"""
WITH {ALL_CTES}, recent AS ({_RECENT_SQL})
SELECT r.year, r.month, r.cycle_number, r.cycle_label, r.processed_at,
       (SELECT count(*) FROM cases c WHERE c.year = r.year AND c.month = r.month
          AND c.cycle_number = r.cycle_number) AS case_count,
       r.total_records,
       row_number() OVER (ORDER BY r.processed_at DESC, r.year, r.month, r.cycle_number) AS position
FROM recent r
"""

_MONTHLY_TOTALS_SQL = f"""
SELECT year, month, bill_type, CAST(sum(active_money) AS DECIMAL(20,2)) AS total_amount
FROM scored WHERE (year, month, cycle_number) IN (SELECT (year, month, cycle_number) FROM ({_RECENT_SQL}))
GROUP BY year, month, bill_type
"""

MONTHLY_TOTALS_SQL = f"WITH {ALL_CTES} {_MONTHLY_TOTALS_SQL}"

MONTHLY_PIVOT_SQL = f"""
WITH {ALL_CTES}, totals AS ({_MONTHLY_TOTALS_SQL}),
latest AS (SELECT DISTINCT year, month FROM totals ORDER BY year DESC, month DESC LIMIT 6)
SELECT l.year, l.month,
       {", ".join(f"(SELECT total_amount FROM totals t WHERE t.year = l.year AND t.month = l.month AND t.bill_type = '{t}') AS {t.lower()}_total" for t in BILL_TYPES)}
FROM latest l
"""

KPIS_SQL = f"""
WITH {ALL_CTES}
SELECT CAST((SELECT sum(active_money) FROM scored) AS DECIMAL(22,2)) AS total_revenue,
       (SELECT count(*) FROM cases) AS total_cases,
       (SELECT count(*) FROM cases WHERE severity = 'critical') AS critical_cases,
       (SELECT count(*) FROM ({_RECENT_SQL})) AS recent_cycle_count
"""

SEVERITY_TYPE_COUNTS_SQL = f"""
WITH {ALL_CTES}
SELECT 'pair' AS level, severity, anomaly_type, count(*) AS case_count FROM cases GROUP BY severity, anomaly_type
UNION ALL
SELECT 'severity', severity, NULL, count(*) FROM cases GROUP BY severity
UNION ALL
SELECT 'type', NULL, anomaly_type, count(*) FROM cases GROUP BY anomaly_type
"""

ANOMALIES_BY_BILL_TYPE_SQL = f"""
WITH {ALL_CTES}
SELECT t.bill_type, (SELECT count(*) FROM cases c WHERE c.bill_type = t.bill_type) AS case_count
FROM (VALUES ('SEC'), ('ACR'), ('SUB'), ('ADD')) AS t(bill_type)
"""

TOP_ANOMALY_CODES_SQL = f"""
WITH {ALL_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, bill_type, billing_code) AS rank,
       bill_type, billing_code, count(*) AS case_count
FROM cases GROUP BY bill_type, billing_code
ORDER BY rank LIMIT 10
"""

RECURRING_ANOMALY_CODES_SQL = f"""
WITH {ALL_CTES},
m AS (SELECT DISTINCT bill_type, billing_code, year * 12 + month - 1 AS mi FROM cases),
i AS (SELECT *, mi - row_number() OVER (PARTITION BY bill_type, billing_code ORDER BY mi) AS island FROM m),
runs AS (SELECT bill_type, billing_code, count(*) AS len, min(mi) AS s, max(mi) AS e
         FROM i GROUP BY bill_type, billing_code, island HAVING count(*) >= 3)
SELECT bill_type, billing_code, CAST(arg_max(len, (len, -s)) AS INT) AS longest_run,
       make_date(CAST(arg_max(s, (len, -s)) // 12 AS INT), CAST(arg_max(s, (len, -s)) % 12 + 1 AS INT), 1) AS run_start,
       make_date(CAST(arg_max(e, (len, -s)) // 12 AS INT), CAST(arg_max(e, (len, -s)) % 12 + 1 AS INT), 1) AS run_end,
       count(*) AS run_count
FROM runs GROUP BY bill_type, billing_code
"""

DESCRIPTION_COVERAGE_SQL = f"""
WITH {CODES_CTES},
per_code AS (SELECT bill_type, billing_code, count(*) AS n FROM scored
             WHERE bill_type IN ('SEC', 'ACR') GROUP BY bill_type, billing_code)
SELECT p.bill_type, count(*) AS codes,
       count(*) FILTER (WHERE l.description IS NOT NULL) AS described_codes,
       count(*) FILTER (WHERE l.description IS NULL) AS undescribed_codes,
       coalesce(sum(p.n) FILTER (WHERE l.description IS NULL), 0) AS undescribed_rows
FROM per_code p LEFT JOIN lookup l USING (bill_type, billing_code)
GROUP BY p.bill_type
"""
