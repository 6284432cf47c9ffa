"""Score billing cycles: the backfill of every cycle and the single newest one.

Plan of `score_cycles`:

1. per landed file, its cycle from the name, its row count and whether it is
   the cycle's current file (a small table: one row per file);
2. the decoded rows of current files only (broadcast hash join on the file
   path; the current-file list has one row per cycle);
3. amounts parsed from text, row features (projection, whole-stage codegen);
4. the cycle z-score from a partial aggregate joined back (see `zscore`);
5. the statistical flag with the resolved thresholds as literals.

The cycle comes from the file name, never from the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.amounts import amount_as_double, amount_as_money
from tallyscope.operators.features import add_ladder_features
from tallyscope.operators.rules import add_statistical_flag
from tallyscope.operators.thresholds import (EFFECTIVE_SETTINGS_SQL, Thresholds,
                                             resolve_thresholds)
from tallyscope.operators.zscore import add_group_zscore
from tallyscope.sources.cycle_files import CYCLE_FROM_PATH_SQL, CYCLE_KEY, current_files
from tallyscope.sources.tables import BillingTables

ROW_KEY = CYCLE_KEY + ["bill_type", "row_no"]

AMOUNT_CELLS = {
    "h1": "months_ago_1",
    "h2": "months_ago_2",
    "h3": "months_ago_3",
    "h4": "months_ago_4",
    "h5": "months_ago_5",
    "active": "active_month",
}

SCORED_COLUMNS = [
    "year", "month", "cycle_number", "bill_type", "billing_code", "row_no",
    "h1", "h2", "h3", "h4", "h5", "active",
    "rolling_avg", "diff", "pct", "mom", "mom_pct", "z",
    "drop_to_zero", "new_code", "is_anomaly",
]


def rows_of_files(cycle_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Decoded rows of the given files, with the cycle taken from the file
    name, amounts parsed, and the file's arrival time as processed_at.

    `files` holds file_path, year, month, cycle_number, modified_at and has
    at most one file per cycle, so it is broadcast.
    """
    chosen = files.select(F.col("file_path").alias("source_file"), *CYCLE_KEY,
                          F.col("modified_at").alias("processed_at"))
    rows = cycle_rows.drop(*CYCLE_KEY).join(F.broadcast(chosen), "source_file")
    amounts = [amount_as_double(F.col(cell)).alias(name) for name, cell in AMOUNT_CELLS.items()]
    return rows.select(
        *CYCLE_KEY, "bill_type", "billing_code", "row_no", *amounts,
        amount_as_money(F.col("active_month")).alias("active_money"),
        "description", "source_file", "sheet_name", "processed_at")


def current_rows(tables: BillingTables) -> DataFrame:
    """Decoded rows of every cycle's current file."""
    return rows_of_files(tables.cycle_rows, current_files(tables.file_status()))


def score_rows(rows: DataFrame, thresholds: Thresholds,
               group_keys: list[str] | None = None) -> DataFrame:
    """Features, group z-score and statistical flag of ladder rows.

    Extra input columns (description, processed_at, ...) are carried along.
    """
    keys = group_keys or CYCLE_KEY
    featured = add_ladder_features(rows)
    return add_statistical_flag(add_group_zscore(featured, keys), thresholds)


def scored_rows(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Every row of every cycle's current file, scored, with the carried
    columns description, active_money, source_file and processed_at."""
    t = thresholds or resolve_thresholds(tables.rule_settings)
    return score_rows(current_rows(tables), t)


def score_cycles(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Backfill: score every cycle from its current workbook."""
    return scored_rows(tables, thresholds).select(*SCORED_COLUMNS)


def latest_valid_file(tables: BillingTables) -> DataFrame:
    """The newest valid landed file over all cycles (ties: the larger path)."""
    status = tables.file_status().filter("is_valid")
    return status.orderBy(F.col("modified_at").desc(), F.col("file_path").desc()).limit(1)


def score_latest_cycle(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Score only the newest arrived workbook; the z-score population is that
    file's rows.  Fails when no valid file exists."""
    newest = latest_valid_file(tables).select("file_path", *CYCLE_KEY, "modified_at")
    if not newest.take(1):
        raise ValueError("no valid cycle workbook has landed")
    t = thresholds or resolve_thresholds(tables.rule_settings)
    return score_rows(rows_of_files(tables.cycle_rows, newest), t).select(*SCORED_COLUMNS)


def reload_cycles(tables: BillingTables, thresholds: Thresholds | None = None) -> DataFrame:
    """Scored rows of the cycles that received a valid corrected workbook."""
    status = tables.file_status()
    corrected = (status.filter(F.col("is_valid") & F.col("is_correction"))
                 .select(*CYCLE_KEY).distinct())
    return score_cycles(tables, thresholds).join(F.broadcast(corrected), CYCLE_KEY, "left_semi")


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests.

def _amount_sql(cell: str) -> str:
    return (f"CASE WHEN regexp_full_match({cell}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST({cell} AS DOUBLE) END")


def _setting_sql(name: str) -> str:
    return f"(SELECT value FROM ({EFFECTIVE_SETTINGS_SQL}) WHERE config_name = '{name}')"


_HIST = ["h1", "h2", "h3", "h4", "h5"]

# CTEs ending in `scored`: every row of every cycle's current file with all
# features, z and is_anomaly, plus description, active_money and processed_at.
SCORED_ROWS_CTES = f"""
file_status AS ({CYCLE_FROM_PATH_SQL}),
current_files AS (
  SELECT s.file_path, s.year, s.month, s.cycle_number, f.modified_at AS processed_at
  FROM file_status s JOIN cycle_files f USING (file_path) WHERE s.is_current
),
parsed AS (
  SELECT c.year, c.month, c.cycle_number, r.bill_type, r.billing_code, r.row_no,
         {", ".join(f"{_amount_sql(cell)} AS {name}" for name, cell in AMOUNT_CELLS.items())},
         CASE WHEN regexp_full_match(r.active_month, '-?[0-9]+(\\.[0-9]+)?')
              THEN CAST(r.active_month AS DECIMAL(20,2)) END AS active_money,
         r.description, r.source_file, r.sheet_name, c.processed_at
  FROM cycle_rows r JOIN current_files c ON r.source_file = c.file_path
),
averaged AS (
  SELECT *,
    CASE WHEN ({" + ".join(f"(CASE WHEN {h} IS NULL THEN 0 ELSE 1 END)" for h in _HIST)}) > 0
         THEN ({" + ".join(f"coalesce({h}, 0.0)" for h in _HIST)})
              / ({" + ".join(f"(CASE WHEN {h} IS NULL THEN 0 ELSE 1 END)" for h in _HIST)})
    END AS rolling_avg
  FROM parsed
),
deltas AS (
  SELECT *, active - rolling_avg AS diff, active - h1 AS mom FROM averaged
),
featured AS (
  SELECT *,
    CASE WHEN rolling_avg <> 0 THEN diff / rolling_avg END AS pct,
    CASE WHEN h1 <> 0 THEN mom / h1 END AS mom_pct,
    (active IS NULL OR active = 0) AND coalesce(h1, h2, h3, h4, h5) IS NOT NULL AS drop_to_zero,
    coalesce(h1, h2, h3, h4, h5) IS NULL AND active IS NOT NULL AS new_code
  FROM deltas
),
cycle_stats AS (
  SELECT year, month, cycle_number, avg(diff) AS mu, stddev_samp(diff) AS sd
  FROM featured GROUP BY year, month, cycle_number
),
with_z AS (
  SELECT f.*, CASE WHEN s.sd > 0 THEN (f.diff - s.mu) / s.sd END AS z
  FROM featured f JOIN cycle_stats s USING (year, month, cycle_number)
),
scored AS (
  SELECT *,
    coalesce(abs(z) > {_setting_sql("z_score_threshold")}, false)
    OR coalesce(abs(pct) > {_setting_sql("percent_change_threshold")}, false)
    OR coalesce(rolling_avg = 0 AND diff <> 0, false)
    OR drop_to_zero OR new_code AS is_anomaly
  FROM with_z
)
"""

SCORED_COLUMNS_SQL = ", ".join(SCORED_COLUMNS)

SCORE_CYCLES_SQL = f"WITH {SCORED_ROWS_CTES} SELECT {SCORED_COLUMNS_SQL} FROM scored"

RELOAD_CYCLE_SQL = f"""
WITH {SCORED_ROWS_CTES}
SELECT {SCORED_COLUMNS_SQL} FROM scored
WHERE (year, month, cycle_number) IN (
  SELECT (year, month, cycle_number) FROM file_status
  WHERE is_valid AND file_name LIKE '%\\_corrected.xlsx' ESCAPE '\\')
"""

SCORE_LATEST_CYCLE_SQL = f"""
WITH {SCORED_ROWS_CTES},
newest AS (
  SELECT s.year, s.month, s.cycle_number FROM file_status s JOIN cycle_files f USING (file_path)
  WHERE s.is_valid ORDER BY f.modified_at DESC, s.file_path DESC LIMIT 1
)
SELECT {SCORED_COLUMNS_SQL} FROM scored
WHERE (year, month, cycle_number) IN (SELECT (year, month, cycle_number) FROM newest)
"""
