"""Data-quality checks on landed workbook rows and the processing log.

These run over the decoded rows before scoring: amount cells that are not
numbers, cycle cells that disagree with the file name, and one audit entry
per landed file.  All are scans with projections and filters, plus the
small per-file status table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.amounts import is_plain_decimal
from tallyscope.plans.scoring import AMOUNT_CELLS
from tallyscope.sources.cycle_files import CYCLE_FROM_PATH_SQL, CYCLE_KEY

AMOUNT_CELL_NAMES = list(AMOUNT_CELLS.values())


def junk_amount_cells(cycle_rows: DataFrame) -> DataFrame:
    """Every amount cell that is present but not a plain signed decimal."""
    cells = cycle_rows.unpivot(["source_file", "sheet_name", "row_no"], AMOUNT_CELL_NAMES,
                               "column_name", "cell_text")
    return cells.filter(F.col("cell_text").isNotNull()
                        & ~is_plain_decimal(F.col("cell_text")))


def cycle_cell_check(status: DataFrame, cycle_rows: DataFrame) -> DataFrame:
    """Rows of valid files whose cycle cells are missing or disagree with the
    cycle in the file name (`status` is the per-file status table)."""
    valid = (status.filter("is_valid")
             .select(F.col("file_path").alias("source_file"),
                     *[F.col(c).alias(f"_file_{c}") for c in CYCLE_KEY]))
    rows = cycle_rows.join(F.broadcast(valid), "source_file")
    missing = F.col("year").isNull() | F.col("month").isNull() | F.col("cycle_number").isNull()
    differs = ((F.col("year") != F.col("_file_year")) | (F.col("month") != F.col("_file_month"))
               | (F.col("cycle_number") != F.col("_file_cycle_number")))
    problem = F.when(missing, F.lit("missing")).when(differs, F.lit("mismatch"))
    return (rows.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("source_file", "sheet_name", "row_no", "problem"))


def processing_log(status: DataFrame) -> DataFrame:
    """One audit entry per landed file: processed or failed, and why."""
    return status.select(
        "file_path", *CYCLE_KEY,
        F.when(F.col("is_valid"), F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("is_valid"), F.lit("INFO")).otherwise(F.lit("ERROR")).alias("level"),
        F.col("reject_reason").alias("reason"),
        "rows_read",
        F.col("is_current").alias("current"))


# ---------------------------------------------------------------------------
# DuckDB statements.

JUNK_AMOUNT_CELLS_SQL = f"""
SELECT source_file, sheet_name, row_no, column_name, cell_text
FROM (UNPIVOT (SELECT source_file, sheet_name, row_no, {", ".join(AMOUNT_CELL_NAMES)} FROM cycle_rows)
      ON {", ".join(AMOUNT_CELL_NAMES)} INTO NAME column_name VALUE cell_text)
WHERE cell_text IS NOT NULL AND NOT regexp_full_match(cell_text, '-?[0-9]+(\\.[0-9]+)?')
"""

CYCLE_CELL_CHECK_SQL = f"""
WITH fs AS ({CYCLE_FROM_PATH_SQL})
SELECT r.source_file, r.sheet_name, r.row_no,
       CASE WHEN r.year IS NULL OR r.month IS NULL OR r.cycle_number IS NULL THEN 'missing'
            ELSE 'mismatch' END AS problem
FROM cycle_rows r JOIN fs ON r.source_file = fs.file_path
WHERE fs.is_valid AND (r.year IS NULL OR r.month IS NULL OR r.cycle_number IS NULL
      OR r.year <> fs.year OR r.month <> fs.month OR r.cycle_number <> fs.cycle_number)
"""

PROCESSING_LOG_SQL = f"""
WITH fs AS ({CYCLE_FROM_PATH_SQL})
SELECT file_path, year, month, cycle_number,
       CASE WHEN is_valid THEN 'completed' ELSE 'failed' END AS status,
       CASE WHEN is_valid THEN 'INFO' ELSE 'ERROR' END AS level,
       reject_reason AS reason,
       (SELECT count(*) FROM cycle_rows r WHERE r.source_file = fs.file_path) AS rows_read,
       is_current AS current
FROM fs
"""
