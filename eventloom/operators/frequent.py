"""Frequent items in one pass, with memory bounded by the number of items tracked."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CAPACITY = 50_000


def frequent_items(df: DataFrame, column: str, min_share: float, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """(item, n_est): items whose estimated count is at least ``min_share`` of all; nulls are left out.

    Counts are exact while there are fewer different items than about three quarters of ``capacity``.
    Beyond that an estimate is off by a few times N / ``capacity`` at most, over N items.
    """
    # No more than 1 / min_share items can hold that share each; estimates may push a few more over it.
    most = min(capacity, 2 * math.ceil(1 / min_share))
    summary = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("total"), F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(capacity)).alias("top"))
    return (summary.select("total", F.inline("top")).where(F.col("count") >= F.lit(min_share) * F.col("total"))
            .select("item", F.col("count").cast("double").alias("n_est")))
