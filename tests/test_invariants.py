"""Invariants of the scoring plan and checks on its physical shape."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tallyscope.operators.thresholds import resolve_thresholds
from tallyscope.plans.scoring import SCORED_COLUMNS, rows_of_files, score_cycles, score_rows
from tallyscope.sources.cycle_files import CYCLE_KEY, current_files
from tallyscope.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.select(*SCORED_COLUMNS).collect())


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u), abs(v))
            else:
                assert u == v


def test_one_cycle_at_a_time_equals_all_at_once(tiny_tables):
    t = resolve_thresholds(tiny_tables.rule_settings)
    files = current_files(tiny_tables.file_status())
    together = _rows(score_rows(rows_of_files(tiny_tables.cycle_rows, files), t))
    keys = [tuple(r) for r in files.select(*CYCLE_KEY).collect()]
    alone = []
    for y, m, c in keys[:6]:
        one = files.filter((F.col("year") == y) & (F.col("month") == m)
                           & (F.col("cycle_number") == c))
        alone += _rows(score_rows(rows_of_files(tiny_tables.cycle_rows, one), t))
    expected = [r for r in together if (r[0], r[1], r[2]) in set(keys[:6])]
    _close(sorted(alone), sorted(expected))


def test_repartitioning_the_input_changes_nothing(tiny_tables):
    t = resolve_thresholds(tiny_tables.rule_settings)
    files = current_files(tiny_tables.file_status())
    base = _rows(score_rows(rows_of_files(tiny_tables.cycle_rows, files), t))
    shuffled = tiny_tables.cycle_rows.repartition(7, "billing_code")
    _close(_rows(score_rows(rows_of_files(shuffled, files), t)), base)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python_and_prunes_columns(tables):
    """The plan a wide input gets: the raw scan, no spread copy."""
    raw_rows = read_table(tables.spark, tables.root, "cycle_rows")
    t = resolve_thresholds(tables.rule_settings)
    scored = score_rows(rows_of_files(raw_rows, current_files(tables.file_status())), t)
    tables.spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(scored.select(*SCORED_COLUMNS))
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    row_scans = [s for s in schemas if "months_ago_1" in s]
    assert row_scans, schemas
    for schema in row_scans:
        assert "description" not in schema and "sheet_name" not in schema


def test_cycle_filter_reaches_the_file_list(tables):
    df = score_cycles(tables).filter("year = 2024 AND month = 2 AND cycle_number = 30")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "cycle_number" in plan
    assert df.count() == score_cycles(tables).filter(
        "year = 2024 AND month = 2 AND cycle_number = 30").count()
