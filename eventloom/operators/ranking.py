"""Ranking rows within groups when one group may hold a large share of rows.

A window function partitioned by the group sends every row of a group to
one task. Here the rows are range-partitioned on (group, order) instead, so
a hot group is split across many tasks. Each row's rank is its position in
its partition plus the number of rows of the same group in earlier
partitions, taken from a small per-(partition, group) aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import ensure_checkpoint_dir


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank",
                       num_partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` = 1, 2, ... within each group, following ``order``.

    ``order`` must make rows of a group distinct (ties get arbitrary ranks).
    The sorted rows are checkpointed so their positions stay fixed.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(group), *order]
    # Without an explicit count adaptive execution may coalesce small ranges;
    # positions are taken after the shuffle and fixed by the checkpoint.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ordered = (ranged.sortWithinPartitions(*keys)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id())
               .checkpoint())
    firsts = ordered.groupBy("__pid", group).agg(F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    ranked = ordered.join(offsets, ["__pid", group])
    rank = (F.col("__before") + F.col("__mid") - F.col("__first") + 1).cast("int")
    return ranked.withColumn(rank_col, rank).drop("__pid", "__mid", "__first", "__before")
