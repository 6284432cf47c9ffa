"""Number rows 1..n in a total order without gathering them into one task.

`row_number()` over a window without a partition moves every row to a single
task.  Instead the rows are range-partitioned and sorted within partitions
(the same exchange a global sort uses), each row takes its index within its
partition from `monotonically_increasing_id` (partition id in the upper 31
bits, record index in the lower 33), and a per-partition offset is added.
The offsets table has one row per partition, so it is broadcast.

The range bounds are sampled from the input, and the order of rows inside
shuffled input partitions is not fixed, so two evaluations of the same plan
may cut the ranges differently.  The tagged rows are therefore checkpointed
once (to the session's shared checkpoint folder) and both the offsets and
the numbered rows read that one copy; a lost executor re-reads the
checkpoint instead of re-sampling.  The order must be total (end it with a
unique key) so that equal inputs always give equal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyscope.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add `name` (bigint, from 1) numbering the rows of `df` by `order`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ensure_checkpoint_dir(spark)
    tagged = (ordered
              .withColumn("_row_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_row_id"), _LOCAL_BITS))
              .withColumn("_local", F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return (numbered
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_row_id", "_part", "_local", "_offset"))


def top_with_position(df: DataFrame, order: list[Column], k: int,
                      name: str = "position") -> DataFrame:
    """The first `k` rows of `df` by `order`, numbered from 1.  The limit runs
    as a distributed top-k; only `k` rows are numbered."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
