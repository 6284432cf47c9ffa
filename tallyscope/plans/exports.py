"""Rows for exports: the per-cycle export and the dashboard's JSON documents.

The export rows are a union of projections (no join, no shuffle).  JSON
documents are built on the executors with `to_json`; decimals are turned
into doubles first so that every consumer reads plain numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyscope.plans import reports, workflow
from tallyscope.plans.scoring import SCORED_COLUMNS, SCORED_COLUMNS_SQL, SCORED_ROWS_CTES

SHEET_ALL = "All_Data"
SHEET_ANOMALIES = "Anomalies"

#: Times in documents keep their microseconds; Spark's default format cuts them to milliseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def cycle_export_rows(scored: DataFrame) -> DataFrame:
    """Every scored row once on 'All_Data' and each flagged row again on
    'Anomalies'; a cycle without flagged rows has no 'Anomalies' rows."""
    rows = scored.select(*SCORED_COLUMNS)
    all_rows = rows.select(F.lit(SHEET_ALL).alias("sheet"), *SCORED_COLUMNS)
    flagged = rows.filter(F.col("is_anomaly")).select(F.lit(SHEET_ANOMALIES).alias("sheet"),
                                                      *SCORED_COLUMNS)
    return all_rows.unionByName(flagged)


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast every top-level decimal column to double."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        cols.append(c.cast("double").alias(field.name) if isinstance(field.dataType, DecimalType)
                    else c)
    return df.select(*cols)


def _documents(section: str, df: DataFrame) -> DataFrame:
    plain = decimals_as_doubles(df)
    return plain.select(F.lit(section).alias("section"),
                        F.to_json(F.struct(*[F.col(c) for c in plain.columns]), JSON_OPTIONS).alias("value"))


def dashboard_documents(frames, as_of: dt.datetime) -> DataFrame:
    """One JSON document per row, by section: cases with notes and state,
    case statistics, headline figures, monthly totals and billing rows."""
    sections = [
        ("case", workflow.anomaly_feed(frames)),
        ("severity_type_count", reports.severity_type_counts(frames)),
        ("bill_type_count", reports.anomalies_by_bill_type(frames)),
        ("recent_cycle", reports.recent_cycles(frames, as_of)),
        ("monthly_total", reports.monthly_totals(frames, as_of)),
        ("kpis", reports.kpis(frames, as_of)),
        ("billing_row", workflow.billing_rows(frames)),
    ]
    out = None
    for name, df in sections:
        docs = _documents(name, df)
        out = docs if out is None else out.unionByName(docs)
    return out


CYCLE_EXPORTS_SQL = f"""
WITH {SCORED_ROWS_CTES}
SELECT 'All_Data' AS sheet, {SCORED_COLUMNS_SQL} FROM scored
UNION ALL
SELECT 'Anomalies' AS sheet, {SCORED_COLUMNS_SQL} FROM scored WHERE is_anomaly
"""
