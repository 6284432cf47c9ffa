"""Compares what the workbooks bill with what the general ledger has booked.

Both sides are summed per code and cycle before they meet, so a code that holds
a large part of the rows is aggregated where its rows lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.functions.amounts import is_plain_decimal
from tallyscope.sources.cycle_files import CYCLE_FROM_PATH_SQL, CYCLE_KEY, current_files
from tallyscope.sources.tables import BillingTables

CODE = ["bill_type", "billing_code"]
# Wide enough for the exact sum of any column of amounts.
TOTAL = "decimal(38,2)"
GRAND_TOTAL = "Grand Total"


def posting_reconciliation(tables: BillingTables) -> DataFrame:
    """Per code and billing month the workbook and the ledger amount, their
    difference, and the cycles in which the two disagree.

    An amount that is booked to the wrong cycle shows even if the month's sums
    agree.  Entries sent twice count once; cells without an amount, or with
    one of more than 36 digits, add nothing.
    """
    files = current_files(tables.file_status()).select(F.col("file_path").alias("source_file"), *CYCLE_KEY)
    cell = F.col("active_month")
    billed = (tables.cycle_rows.select("source_file", *CODE, F.when(is_plain_decimal(cell), cell.try_cast(TOTAL)).alias("workbook"))
              .join(F.broadcast(files), "source_file")
              .select(*CODE, *CYCLE_KEY, "workbook", F.lit(None).cast(TOTAL).alias("ledger")))
    booked = (tables.ledger_entries.dropDuplicates(["entry_id"])
              .select(*CODE, *CYCLE_KEY, F.lit(None).cast(TOTAL).alias("workbook"), F.col("amount").cast(TOTAL).alias("ledger")))
    by_cycle = (billed.union(booked).filter(F.col("billing_code") != GRAND_TOTAL).groupBy(*CODE, *CYCLE_KEY)
                .agg(*[F.coalesce(F.sum(side), F.lit(0)).cast(TOTAL).alias(side) for side in ("workbook", "ledger")]))
    disagrees = F.when(F.col("workbook") != F.col("ledger"), F.col("cycle_number"))
    return (by_cycle.groupBy(*CODE, "year", "month")
            .agg(F.sum("workbook").cast(TOTAL).alias("workbook_amount"), F.sum("ledger").cast(TOTAL).alias("ledger_amount"),
                 F.sort_array(F.collect_set(disagrees)).alias("disagreeing_cycles"))
            .select(*CODE, "year", "month", "workbook_amount", "ledger_amount",
                    (F.col("workbook_amount") - F.col("ledger_amount")).cast(TOTAL).alias("difference"), "disagreeing_cycles"))


POSTING_RECONCILIATION_SQL = f"""
WITH current_files AS (SELECT * FROM ({CYCLE_FROM_PATH_SQL}) WHERE is_current),
both_sides AS (
  SELECT r.bill_type, r.billing_code, f.year, f.month, f.cycle_number,
         CASE WHEN regexp_full_match(r.active_month, '-?[0-9]+(\\.[0-9]+)?')
              THEN CAST(r.active_month AS DECIMAL(38,2)) END AS workbook, NULL AS ledger
  FROM cycle_rows r JOIN current_files f ON r.source_file = f.file_path
  UNION ALL
  SELECT bill_type, billing_code, year, month, cycle_number, NULL, amount
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
), by_cycle AS (
  SELECT bill_type, billing_code, year, month, cycle_number,
         coalesce(sum(workbook), 0) AS workbook, coalesce(sum(ledger), 0) AS ledger
  FROM both_sides WHERE billing_code <> 'Grand Total' GROUP BY ALL
)
SELECT bill_type, billing_code, year, month,
       CAST(sum(workbook) AS DECIMAL(38,2)) AS workbook_amount,
       CAST(sum(ledger) AS DECIMAL(38,2)) AS ledger_amount,
       CAST(sum(workbook) - sum(ledger) AS DECIMAL(38,2)) AS difference,
       coalesce(list_sort(list(cycle_number) FILTER (WHERE workbook <> ledger)), []) AS disagreeing_cycles
FROM by_cycle GROUP BY bill_type, billing_code, year, month
"""
