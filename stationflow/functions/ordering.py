"""Positions of rows in a total order, computed without a single-task window.

A window with no partition moves every row into one task. Instead the rows
are range-partitioned and sorted (a distributed sort), the sorted result is
checkpointed so that partition boundaries stay fixed even if a task is
re-run, and each row's position is its partition's offset plus its place
inside the partition. The offsets come from a table with one row per
(partition, group), whose size is bounded by the partition count plus the
number of groups, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    start: int = 1,
    groups: Sequence[str] = (),
    total_name: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the ``start``-based place of each row in ``order`` (within ``groups``).

    ``order`` must be a total order (ties broken down to a unique key), so the
    positions are deterministic. ``total_name``, if given, adds the row count
    of the row's group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(g).asc() for g in groups] + [_as_col(c) for c in order]
    # Without a given count the planner sizes the range partitions from the
    # data at run time (merging neighbours keeps the order).
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)
    tagged = ordered.withColumn("__gp_pid", F.spark_partition_id()).withColumn("__gp_mid", F.monotonically_increasing_id())
    group_cols = list(groups)
    stats = tagged.groupBy("__gp_pid", *group_cols).agg(F.min("__gp_mid").alias("__gp_first"), F.count(F.lit(1)).alias("__gp_n"))
    before = Window.partitionBy(*group_cols).orderBy("__gp_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__gp_offset", F.coalesce(F.sum("__gp_n").over(before), F.lit(0)))
    if total_name:
        stats = stats.withColumn(total_name, F.sum("__gp_n").over(Window.partitionBy(*group_cols)))
    stats = stats.drop("__gp_n")
    out = tagged.join(F.broadcast(stats), ["__gp_pid", *group_cols]).withColumn(
        name, (F.col("__gp_offset") + F.col("__gp_mid") - F.col("__gp_first") + F.lit(start)).cast("long")
    )
    return out.drop("__gp_pid", "__gp_mid", "__gp_first", "__gp_offset")


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], k: int, name: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1 to k.

    Spark plans this as a per-partition group limit before the shuffle, so a
    large group sends at most k rows per partition.
    """
    w = Window.partitionBy(*groups).orderBy(*[_as_col(c) for c in order])
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
