"""Cycle registry and billing-code dimension, and attaching both to rows.

The registry has one row per cycle (bounded by the calendar), so joins
against it broadcast.  The code dimension grows with the number of codes;
joins against it are left to the optimizer and adaptive execution, which
broadcast it while it is small and shuffle-join it once it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyscope.operators.lookups import (ROW_DESCRIPTION_SQL, DESCRIPTION_LOOKUP_SQL,
                                          LOOKUP_TYPES, description_lookup)
from tallyscope.functions.text import EDGE_SPACE_SQL_PATTERN, blank_to_null
from tallyscope.operators.thresholds import Thresholds
from tallyscope.plans.scoring import ROW_KEY, SCORED_ROWS_CTES, current_rows, scored_rows
from tallyscope.sources.cycle_files import CYCLE_KEY, current_files
from tallyscope.sources.tables import BillingTables

REGISTRY_COLUMNS = [
    "year", "month", "cycle_number", "cycle_label", "cycle_date", "file_path",
    "processed_at", "total_records", "anomaly_count", "total_amount", "status",
]

# Readable names of the four bill types.
BILL_TYPE_NAMES = {
    "SEC": "Single Event Charges",
    "ACR": "Account Corrections",
    "SUB": "Subscription Plans",
    "ADD": "Line Add-ons",
}


def cycle_label(year: Column, month: Column, cycle_number: Column) -> Column:
    """'MM-CC-YYYY': month and cycle number padded to two digits."""
    return F.format_string("%02d-%02d-%04d", month, cycle_number, year)


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))


def cycle_counts(scored: DataFrame) -> DataFrame:
    """Per cycle: rows, flagged rows and the exact sum of active amounts."""
    return scored.groupBy(*CYCLE_KEY).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
        F.sum("active_money").alias("_amount"))


def registry_from(current_files: DataFrame, counts: DataFrame) -> DataFrame:
    """Registry rows from the current file of each cycle and its counts."""
    joined = current_files.join(counts, CYCLE_KEY, "left")
    return joined.select(
        *CYCLE_KEY,
        cycle_label(F.col("year"), F.col("month"), F.col("cycle_number")).alias("cycle_label"),
        month_start(F.col("year"), F.col("month")).alias("cycle_date"),
        "file_path",
        F.col("modified_at").alias("processed_at"),
        F.coalesce(F.col("total_records"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("bigint").alias("anomaly_count"),
        F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.lit("completed").alias("status"))


def register_cycles(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """One registry row per cycle that has a valid file."""
    files = current_files(tables.file_status())
    return registry_from(files, cycle_counts(scored_rows(tables, thresholds)))


def codes_from_rows(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """The code dimension over decoded rows: description, first and last seen.

    SEC and ACR codes take the lookup text; other codes the trimmed,
    non-blank description cell of their latest cycle (ties: larger row_no),
    so a blank never replaces text.
    """
    own_text = blank_to_null(F.col("description"))
    when_text = F.when(own_text.isNotNull(),
                       F.struct(*CYCLE_KEY, F.col("row_no")))
    seen = rows.groupBy("bill_type", "billing_code").agg(
        F.min(F.struct("year", "month")).alias("_first"),
        F.max(F.struct("year", "month")).alias("_last"),
        F.max_by(own_text, when_text).alias("_own"))
    looked = lookup.select("bill_type", "billing_code", F.col("description").alias("_lookup"))
    joined = seen.join(looked, ["bill_type", "billing_code"], "left")
    return joined.select(
        "bill_type", "billing_code",
        F.when(F.col("bill_type").isin(*LOOKUP_TYPES), F.col("_lookup"))
        .otherwise(F.col("_own")).alias("description"),
        month_start(F.col("_first.year"), F.col("_first.month")).alias("first_seen"),
        month_start(F.col("_last.year"), F.col("_last.month")).alias("last_seen"))


def code_cycles(rows: DataFrame) -> DataFrame:
    """One row per cycle and code, with the code's last description cell there.

    `codes_from_rows` gives the same dimension over these as over all rows, so
    a reloaded cycle replaces its own summaries and no other rows are read.
    """
    own_text = blank_to_null(F.col("description"))
    last = F.max(F.when(own_text.isNotNull(), F.struct("row_no", own_text.alias("description"))))
    return (rows.groupBy(*CYCLE_KEY, "bill_type", "billing_code").agg(last.alias("_own"))
            .select(*CYCLE_KEY, "bill_type", "billing_code", "_own.row_no", "_own.description"))


def upsert_codes(tables: BillingTables) -> DataFrame:
    """The billing code dimension over the rows of every cycle's current file."""
    return codes_from_rows(current_rows(tables), description_lookup(tables.code_descriptions))


def default_code_labels(codes: DataFrame) -> DataFrame:
    """'<type name> - <code>' for every code of the dimension."""
    name = F.col("bill_type")
    for code, text in reversed(list(BILL_TYPE_NAMES.items())):
        name = F.when(F.col("bill_type") == code, F.lit(text)).otherwise(name)
    return codes.select("bill_type", "billing_code",
                        F.concat(name, F.lit(" - "), F.col("billing_code")).alias("label"))


def resolve_keys(scored: DataFrame, registry: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach cycle label and code entry to each scored row.  Rows without a
    registered cycle or a code entry are dropped here; `unresolved_rows`
    returns them for the rejects table."""
    cycles = registry.select(*CYCLE_KEY, "cycle_label")
    code_cols = codes.select("bill_type", "billing_code",
                             F.col("description").alias("code_description"), "first_seen")
    return (scored.join(F.broadcast(cycles), CYCLE_KEY)
            .join(code_cols, ["bill_type", "billing_code"])
            .select(*ROW_KEY, "billing_code", "cycle_label", "code_description", "first_seen"))


def unresolved_rows(scored: DataFrame, registry: DataFrame, codes: DataFrame) -> DataFrame:
    """Scored rows whose cycle is not registered or whose code has no entry."""
    cycles = registry.select(*CYCLE_KEY)
    keys = codes.select("bill_type", "billing_code")
    no_cycle = scored.join(F.broadcast(cycles), CYCLE_KEY, "left_anti") \
        .withColumn("reject_reason", F.lit("unknown_cycle"))
    no_code = scored.join(F.broadcast(cycles), CYCLE_KEY, "left_semi") \
        .join(keys, ["bill_type", "billing_code"], "left_anti") \
        .withColumn("reject_reason", F.lit("unknown_code"))
    return no_cycle.unionByName(no_code)


def resolve_keys_job(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    scored = scored_rows(tables, thresholds)
    files = current_files(tables.file_status())
    registry = registry_from(files, cycle_counts(scored))
    return resolve_keys(scored, registry, upsert_codes(tables))


# ---------------------------------------------------------------------------
# DuckDB statements.

# DuckDB expression of a row's own description cell, trimmed, blank as null.
_CLEAN_DESC = ("NULLIF(regexp_replace(description, '" + EDGE_SPACE_SQL_PATTERN
               + "', '', 'g'), '')")

REGISTRY_PART = """,
registry AS (
  SELECT c.year, c.month, c.cycle_number,
         printf('%02d-%02d-%04d', c.month, c.cycle_number, c.year) AS cycle_label,
         make_date(c.year, c.month, 1) AS cycle_date,
         c.file_path, c.processed_at,
         coalesce(k.total_records, 0) AS total_records,
         coalesce(k.anomaly_count, 0) AS anomaly_count,
         CAST(coalesce(k.total_amount, 0) AS DECIMAL(20,2)) AS total_amount,
         'completed' AS status
  FROM current_files c LEFT JOIN (
    SELECT year, month, cycle_number, count(*) AS total_records,
           count(*) FILTER (WHERE is_anomaly) AS anomaly_count, sum(active_money) AS total_amount
    FROM scored GROUP BY year, month, cycle_number) k USING (year, month, cycle_number)
)"""

REGISTRY_CTES = SCORED_ROWS_CTES + REGISTRY_PART

CODES_PART = f""",
lookup AS ({DESCRIPTION_LOOKUP_SQL}),
own_text AS (
  SELECT bill_type, billing_code,
         arg_max({_CLEAN_DESC}, (year, month, cycle_number, row_no))
           FILTER (WHERE {_CLEAN_DESC} IS NOT NULL) AS own
  FROM parsed GROUP BY bill_type, billing_code
),
codes AS (
  SELECT r.bill_type, r.billing_code,
         CASE WHEN r.bill_type IN ('SEC', 'ACR') THEN l.description ELSE o.own END AS description,
         r.first_seen, r.last_seen
  FROM (SELECT bill_type, billing_code,
               min(make_date(year, month, 1)) AS first_seen,
               max(make_date(year, month, 1)) AS last_seen
        FROM parsed GROUP BY bill_type, billing_code) r
  LEFT JOIN lookup l USING (bill_type, billing_code)
  LEFT JOIN own_text o USING (bill_type, billing_code)
)"""

CODES_CTES = REGISTRY_CTES + CODES_PART

REGISTER_CYCLES_SQL = f"WITH {REGISTRY_CTES} SELECT * FROM registry"

UPSERT_CODES_SQL = f"WITH {CODES_CTES} SELECT * FROM codes"

DEFAULT_CODE_LABELS_SQL = f"""
WITH {CODES_CTES}
SELECT bill_type, billing_code,
       CASE bill_type WHEN 'SEC' THEN 'Single Event Charges' WHEN 'ACR' THEN 'Account Corrections'
                      WHEN 'SUB' THEN 'Subscription Plans' WHEN 'ADD' THEN 'Line Add-ons'
                      ELSE bill_type END || ' - ' || billing_code AS label
FROM codes
"""

RESOLVE_KEYS_SQL = f"""
WITH {CODES_CTES}
SELECT s.year, s.month, s.cycle_number, s.bill_type, s.row_no, s.billing_code,
       g.cycle_label, c.description AS code_description, c.first_seen
FROM scored s
JOIN registry g USING (year, month, cycle_number)
JOIN codes c USING (bill_type, billing_code)
"""

ANOMALY_REPORT_SQL_BODY = f"""
SELECT r.year, r.month, r.cycle_number, r.bill_type, r.billing_code, r.row_no,
       r.h1, r.h2, r.h3, r.h4, r.h5, r.active, r.rolling_avg, r.diff, r.pct, r.mom, r.mom_pct,
       r.z, r.drop_to_zero, r.new_code, {ROW_DESCRIPTION_SQL} AS description
FROM scored r LEFT JOIN lookup l USING (bill_type, billing_code)
WHERE r.is_anomaly
"""
