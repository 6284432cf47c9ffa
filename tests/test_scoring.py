"""Scoring of cycles checked against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from tallyscope.operators.thresholds import (INVALID_SETTINGS_SQL, THRESHOLD_CONFIG_SQL,
                                             invalid_settings, resolve_thresholds,
                                             threshold_config)
from tallyscope.plans.scoring import (RELOAD_CYCLE_SQL, SCORE_CYCLES_SQL, SCORED_COLUMNS,
                                      reload_cycles, score_cycles, score_latest_cycle)
from tallyscope.sources.cycle_files import CYCLE_FROM_PATH_SQL, cycle_from_path


def test_cycle_from_path_matches_sql(tables, duck):
    df = cycle_from_path(tables.cycle_files, tables.cycle_rows)
    assert_matches_sql(df, duck, CYCLE_FROM_PATH_SQL)


def test_each_cycle_has_one_current_file(tables):
    df = cycle_from_path(tables.cycle_files, tables.cycle_rows)
    per_cycle = df.filter("is_valid").groupBy("year", "month", "cycle_number") \
        .agg({"is_current": "count"}).collect()
    current = df.filter("is_current").count()
    assert current == len(per_cycle)


def test_threshold_config_matches_sql(tables, duck):
    assert_matches_sql(threshold_config(tables.rule_settings), duck, THRESHOLD_CONFIG_SQL)


def test_invalid_settings_matches_sql(tables, duck):
    assert_matches_sql(invalid_settings(tables.rule_settings), duck, INVALID_SETTINGS_SQL)


def test_thresholds_take_latest_numeric_override(tables):
    t = resolve_thresholds(tables.rule_settings)
    assert t.absolute_limits["ACR"] == 30000.0
    assert t.absolute_limits["SUB"] == 50000.0
    assert t.percent_limits["ADD"] == 0.25
    assert t.z_threshold == 2.5


def test_score_cycles_matches_sql(tables, duck):
    assert_matches_sql(score_cycles(tables), duck, SCORE_CYCLES_SQL)


def test_reload_cycles_matches_sql(tables, duck):
    assert_matches_sql(reload_cycles(tables), duck, RELOAD_CYCLE_SQL)


def test_score_latest_cycle_equals_its_cycle_in_backfill(tables):
    latest = score_latest_cycle(tables)
    keys = latest.select("year", "month", "cycle_number").distinct().collect()
    assert len(keys) == 1
    k = keys[0]
    backfill = score_cycles(tables).filter(
        f"year = {k.year} AND month = {k.month} AND cycle_number = {k.cycle_number}")
    assert sorted(latest.collect()) == sorted(backfill.select(*SCORED_COLUMNS).collect())


def test_score_cycles_key_is_unique(tables):
    df = score_cycles(tables)
    assert df.count() == df.select("year", "month", "cycle_number", "bill_type", "row_no") \
        .distinct().count()


@pytest.mark.parametrize("column", ["is_anomaly", "drop_to_zero", "new_code"])
def test_flags_are_never_null(tables, column):
    assert score_cycles(tables).filter(f"{column} IS NULL").count() == 0
