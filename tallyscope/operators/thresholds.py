"""Rule settings: resolve name/value text into the thresholds the rules use.

Settings arrive as text rows that may repeat, be padded, be overridden later
or not be numbers at all.  For each known name the latest row whose trimmed
value is a plain signed decimal wins (ties: the larger value); a name without
such a row keeps its default.  The resolved table has one row per bill type.

The resolved thresholds are a handful of numbers; `resolve_thresholds`
brings them to the driver once so the rules become literal expressions that
Catalyst folds into the scoring projection, with no join in the hot path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.functions.amounts import is_plain_decimal
from tallyscope.functions.text import EDGE_SPACE_SQL_PATTERN, trim_space

# Bill types that carry per-type limits, in display order.
BILL_TYPES = ("SEC", "ACR", "SUB", "ADD")

# Default values of the ten known settings.
DEFAULT_SETTINGS = {
    "z_score_threshold": 2.5,
    "percent_change_threshold": 0.5,
    "sec_absolute_threshold": 50000.0,
    "acr_absolute_threshold": 25000.0,
    "sub_absolute_threshold": 50000.0,
    "add_absolute_threshold": 25000.0,
    "sec_percent_threshold": 0.25,
    "acr_percent_threshold": 0.25,
    "sub_percent_threshold": 0.25,
    "add_percent_threshold": 0.25,
}

KNOWN_SETTING_NAMES = tuple(DEFAULT_SETTINGS)


def _trimmed(c: Column) -> Column:
    return trim_space(c)


def effective_settings(rule_settings: DataFrame) -> DataFrame:
    """One row per known setting name: config_name, value (double)."""
    spark = rule_settings.sparkSession
    latest = latest_usable_settings(rule_settings)
    defaults = spark.createDataFrame(
        [(name, value) for name, value in DEFAULT_SETTINGS.items()],
        "config_name string, default_value double")
    return (defaults.join(latest, "config_name", "left")
            .select("config_name",
                    F.coalesce(F.col("value"), F.col("default_value")).alias("value")))


def threshold_config(rule_settings: DataFrame) -> DataFrame:
    """Effective thresholds per bill type, overrides merged over the defaults.

    Columns: bill_type, absolute_limit, percent_limit, z_threshold, pct_threshold.
    """
    values = effective_settings(rule_settings)
    wide = values.groupBy().pivot("config_name", list(KNOWN_SETTING_NAMES)).agg(F.first("value"))
    rows = [
        F.struct(F.lit(t).alias("bill_type"),
                 F.col(f"{t.lower()}_absolute_threshold").alias("absolute_limit"),
                 F.col(f"{t.lower()}_percent_threshold").alias("percent_limit"))
        for t in BILL_TYPES
    ]
    return (wide.select(F.explode(F.array(*rows)).alias("t"),
                        F.col("z_score_threshold").alias("z_threshold"),
                        F.col("percent_change_threshold").alias("pct_threshold"))
            .select("t.bill_type", "t.absolute_limit", "t.percent_limit",
                    "z_threshold", "pct_threshold"))


def invalid_settings(rule_settings: DataFrame) -> DataFrame:
    """Settings rows that cannot be used: unknown names first, then values that
    are not plain signed decimals.  Identical rows are numbered by occurrence."""
    problem = (F.when(~F.col("config_name").isin(*KNOWN_SETTING_NAMES), F.lit("unknown_name"))
               .when(~F.coalesce(is_plain_decimal(_trimmed(F.col("config_value"))), F.lit(False)),
                     F.lit("not_numeric")))
    identical = Window.partitionBy("config_name", "config_value", "updated_at").orderBy(F.lit(1))
    flagged = rule_settings.withColumn("problem", problem).filter(F.col("problem").isNotNull())
    return flagged.select(
        "config_name", "config_value", "updated_at",
        F.row_number().over(identical).cast("bigint").alias("occurrence"),
        "problem")


@dataclass(frozen=True)
class Thresholds:
    """Resolved thresholds: the statistical rule's global values and the
    threshold rule's per-type limits."""

    z_threshold: float = DEFAULT_SETTINGS["z_score_threshold"]
    pct_threshold: float = DEFAULT_SETTINGS["percent_change_threshold"]
    absolute_limits: dict = field(default_factory=lambda: {
        t: DEFAULT_SETTINGS[f"{t.lower()}_absolute_threshold"] for t in BILL_TYPES})
    percent_limits: dict = field(default_factory=lambda: {
        t: DEFAULT_SETTINGS[f"{t.lower()}_percent_threshold"] for t in BILL_TYPES})

    def absolute_limit(self, bill_type: Column) -> Column:
        """The type's absolute limit, null for types without limits."""
        return _lookup(bill_type, self.absolute_limits)

    def percent_limit(self, bill_type: Column) -> Column:
        """The type's percent limit, null for types without limits."""
        return _lookup(bill_type, self.percent_limits)


def _lookup(key: Column, values: dict) -> Column:
    expr = None
    for k, v in values.items():
        expr = (F.when(key == F.lit(k), F.lit(float(v))) if expr is None
                else expr.when(key == F.lit(k), F.lit(float(v))))
    return expr


def latest_usable_settings(rule_settings: DataFrame) -> DataFrame:
    """Known names whose trimmed value is numeric: the latest value of each."""
    usable = (rule_settings
              .filter(F.col("config_name").isin(*KNOWN_SETTING_NAMES))
              .withColumn("_text", _trimmed(F.col("config_value")))
              .filter(is_plain_decimal(F.col("_text")))
              .withColumn("_value", F.col("_text").try_cast("double")))
    return (usable.groupBy("config_name")
            .agg(F.max_by("_value", F.struct("updated_at", "_value")).alias("value")))


def resolve_thresholds(rule_settings: DataFrame) -> Thresholds:
    """Resolve the settings table into a `Thresholds` value.  One aggregate
    brings at most ten (name, value) rows to the driver; defaults fill the
    names without a usable row."""
    values = dict(DEFAULT_SETTINGS)
    for row in latest_usable_settings(rule_settings).collect():
        values[row["config_name"]] = float(row["value"])
    return Thresholds(
        z_threshold=values["z_score_threshold"],
        pct_threshold=values["percent_change_threshold"],
        absolute_limits={t: values[f"{t.lower()}_absolute_threshold"] for t in BILL_TYPES},
        percent_limits={t: values[f"{t.lower()}_percent_threshold"] for t in BILL_TYPES},
    )


# DuckDB expression for the trimmed setting value.
_T = "regexp_replace(config_value, '" + EDGE_SPACE_SQL_PATTERN + "', '', 'g')"
_KNOWN_NAMES_SQL = ", ".join(f"'{n}'" for n in KNOWN_SETTING_NAMES)
_DEFAULTS_SQL = ", ".join(f"('{n}', {v})" for n, v in DEFAULT_SETTINGS.items())

# DuckDB statement for the effective value of every known setting.
EFFECTIVE_SETTINGS_SQL = f"""
SELECT d.config_name, COALESCE(o.value, d.default_value) AS value
FROM (VALUES {_DEFAULTS_SQL}) AS d(config_name, default_value)
LEFT JOIN (
  SELECT config_name, arg_max(CAST({_T} AS DOUBLE),
                              (updated_at, CAST({_T} AS DOUBLE))) AS value
  FROM rule_settings
  WHERE config_name IN ({_KNOWN_NAMES_SQL})
    AND regexp_full_match({_T}, '-?[0-9]+(\\.[0-9]+)?')
  GROUP BY config_name
) o USING (config_name)
"""

THRESHOLD_CONFIG_SQL = f"""
WITH s AS ({EFFECTIVE_SETTINGS_SQL}),
g AS (SELECT max(value) FILTER (WHERE config_name = 'z_score_threshold') AS z_threshold,
             max(value) FILTER (WHERE config_name = 'percent_change_threshold') AS pct_threshold
      FROM s)
SELECT t.bill_type,
       (SELECT value FROM s WHERE config_name = lower(t.bill_type) || '_absolute_threshold') AS absolute_limit,
       (SELECT value FROM s WHERE config_name = lower(t.bill_type) || '_percent_threshold') AS percent_limit,
       g.z_threshold, g.pct_threshold
FROM (VALUES ('SEC'), ('ACR'), ('SUB'), ('ADD')) AS t(bill_type), g
"""

INVALID_SETTINGS_SQL = f"""
SELECT config_name, config_value, updated_at,
       row_number() OVER (PARTITION BY config_name, config_value, updated_at) AS occurrence,
       problem
FROM (
  SELECT *, CASE
      WHEN config_name NOT IN ({_KNOWN_NAMES_SQL}) THEN 'unknown_name'
      WHEN NOT coalesce(regexp_full_match({_T}, '-?[0-9]+(\\.[0-9]+)?'), false) THEN 'not_numeric'
    END AS problem
  FROM rule_settings
) WHERE problem IS NOT NULL
"""
