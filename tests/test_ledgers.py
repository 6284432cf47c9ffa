"""Ledgers kept by streams: a batch that runs twice, and what a later batch writes."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyscope.sinks.store import AuditStore
from tallyscope.streaming import ledgers

CASE = "year int, month int, cycle_number int, bill_type string, billing_code string, row_no long"
POSTING = "posting_id long, bill_type string, billing_code string, year int, month int, amount decimal(15,2)"
UPDATE = f"update_id long, {CASE}, status string, assigned_to string, is_researched boolean, updated_at timestamp"
NOTE = f"note_id long, {CASE}, analyst_name string, note string, created_at timestamp"


def at(day):
    return dt.datetime(2025, 1, day)


def case(row_no):
    return (2025, 1, 1, "SUB", "A", row_no)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def run_twice(checkpoint, run):
    """Run, forget that the last batch ended, as if the process was lost just before, and run again."""
    run()
    last = max((p for p in glob.glob(f"{checkpoint}/commits/*")), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    checksum = f"{checkpoint}/commits/.{os.path.basename(last)}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)
    run()


@pytest.fixture()
def places(spark, scratch):
    return f"{scratch}/landing", AuditStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint"


def test_repeated_batch_adds_no_posting(spark, places):
    folder, store, checkpoint = places
    run = lambda: ledgers.start_posting_totals(spark.readStream.schema(POSTING).parquet(folder), store, checkpoint).awaitTermination()
    land(spark, folder, [(1, "SUB", "A", 2025, 1, Decimal("2.50")), (2, "SUB", "B", 2025, 1, Decimal("1.00"))], POSTING)
    run()
    # A posting sent again, a new one of the same month, and two without an id, which count as one.
    land(spark, folder, [(1, "SUB", "A", 2025, 1, Decimal("2.50")), (3, "SUB", "A", 2025, 1, Decimal("-0.25")),
                         (None, "SUB", None, 2025, 2, Decimal("4.00")), (None, "SUB", None, 2025, 2, Decimal("4.00"))], POSTING)
    run_twice(checkpoint, run)
    found = {(r.billing_code, r.month, r.total_amount, r.postings) for r in ledgers.read_posting_totals(store).collect()}
    assert found == {("A", 1, Decimal("2.25"), 2), ("B", 1, Decimal("1.00"), 1), (None, 2, Decimal("4.00"), 1)}
    # Code B did not change, so the second batch wrote nothing for it.
    written = store.read_appended("posting_totals").where("billing_code = 'B'")
    assert {r.batch for r in written.select("batch").collect()} == {0}


def test_repeated_batch_keeps_the_latest_update(spark, places):
    folder, store, checkpoint = places
    run = lambda: ledgers.start_case_status(spark.readStream.schema(UPDATE).parquet(folder), store, checkpoint).awaitTermination()
    land(spark, folder, [(5, *case(1), " Resolved ", "kim", True, at(9)), (6, *case(2), "unheard of", "kim", True, at(9))], UPDATE)
    run()
    land(spark, folder, [(4, *case(1), "open", None, False, at(3)), (7, *case(3), "investigating", "lee", None, at(4)),
                         (8, *case(3), "false_positive", None, None, at(4))], UPDATE)
    run_twice(checkpoint, run)
    found = {(r.row_no, r.status, r.assigned_to, r.update_id) for r in ledgers.read_case_state(store).collect()}
    assert found == {(1, "resolved", "kim", 5), (3, "false_positive", None, 8)}


def test_repeated_batch_adds_no_note(spark, places):
    folder, store, checkpoint = places
    cases = spark.createDataFrame([case(1)], CASE)
    run = lambda: ledgers.start_note_intake(spark.readStream.schema(NOTE).parquet(folder), cases, store, checkpoint).awaitTermination()
    first = (1, *case(1), " kim ", "checked", at(3))
    land(spark, folder, [first, first, (2, *case(2), "kim", "checked", at(3))], NOTE)
    run()
    land(spark, folder, [first, (3, *case(1), "kim", " ", at(4)), (4, *case(1), "lee", "paid late", at(4))], NOTE)
    run_twice(checkpoint, run)
    intake = ledgers.read_note_intake(store)
    found = sorted((r.note_id, r.analyst_name, r.accepted, r.reject_reason) for r in intake.collect())
    assert found == [(1, "kim", True, None), (2, "kim", False, "unknown_case"), (3, "kim", False, "missing_field"), (4, "lee", True, None)]
    assert ledgers.accepted_from_intake(intake).agg(F.sum("note_id")).first()[0] == 5
