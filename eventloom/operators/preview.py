"""Bounded previews of grouped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rows_per_key(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """Up to n rows of each key value, any of them, each row at most once.

    Spark plans the rank filter as a group limit that keeps n rows per key in
    every task before the shuffle, so a large group never travels whole.
    """
    order = Window.partitionBy(key).orderBy(F.col(key))
    return df.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") <= n).drop("__rn")
