"""Every section of the dashboard's documents, read back, holds the rows of its report."""

import datetime as dt
import json

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from tallyscope.plans import reports, workflow
from tallyscope.plans.exports import JSON_OPTIONS, dashboard_documents, decimals_as_doubles
from tallyscope.plans.reports import AuditFrames

AS_OF = dt.datetime(2025, 8, 1)


def test_sections_read_back_equal_their_reports(spark, tiny_tables):
    frames = AuditFrames(tiny_tables)
    documents = [tuple(r) for r in dashboard_documents(frames, AS_OF).collect()]
    sections = {
        "case": workflow.anomaly_feed(frames),
        "severity_type_count": reports.severity_type_counts(frames),
        "bill_type_count": reports.anomalies_by_bill_type(frames),
        "recent_cycle": reports.recent_cycles(frames, AS_OF),
        "monthly_total": reports.monthly_totals(frames, AS_OF),
        "kpis": reports.kpis(frames, AS_OF),
        "billing_row": workflow.billing_rows(frames),
    }
    assert {section for section, _ in documents} == set(sections)
    assert all(isinstance(json.loads(value), dict) for _, value in documents)
    stored = spark.createDataFrame(documents, "section string, value string")
    for section, report in sections.items():
        plain = decimals_as_doubles(report)
        found = stored.filter(F.col("section") == section).select(F.from_json("value", plain.schema, JSON_OPTIONS).alias("d")).select("d.*")
        assert_same_rows(spark_rows(found), spark_rows(plain), context=section)
