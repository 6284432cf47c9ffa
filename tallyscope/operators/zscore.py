"""Standard score of a value within its group (a billing cycle or month).

A group can hold a large share of all rows (one cycle of a big carrier), so
the mean and sample deviation are computed by a partial-then-final
aggregation and joined back, rather than with a window that would put a
whole group into one task.  The per-group statistics have one row per
group, bounded by the calendar (at most 30 cycles a month), so they are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_statistics(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean and sample deviation of the non-null `value` of each group."""
    return rows.groupBy(*keys).agg(F.avg(value).alias("_mean"),
                                   F.stddev_samp(value).alias("_stddev"))


def add_group_zscore(rows: DataFrame, keys: list[str], value: str = "diff",
                     out: str = "z") -> DataFrame:
    """Add `out` = (value - group mean) / group sample deviation; null when the
    value is null, the group has fewer than two values or its deviation is 0."""
    stats = group_statistics(rows, keys, value)
    joined = rows.join(F.broadcast(stats), keys, "left")
    z = F.when(F.col("_stddev") > 0, (F.col(value) - F.col("_mean")) / F.col("_stddev"))
    return joined.withColumn(out, z).drop("_mean", "_stddev")
