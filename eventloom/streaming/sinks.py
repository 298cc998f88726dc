"""Replay-safe outputs for ``foreachBatch`` and readers over them.

``foreachBatch`` runs at least once per micro-batch. Each batch's rows are
written below ``<path>/epoch=<batch id>`` with dynamic partition overwrite,
so a replayed batch replaces its own earlier output and never adds to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BatchFunction = Callable[[DataFrame, int], None]


def write_epoch(df: DataFrame, epoch_id: int, path: str, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as partition ``epoch=<id>`` of ``path``."""
    (df.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").format(fmt).save(path))


def epoch_log(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFunction:
    """A foreachBatch function appending each (transformed) batch to an epoch log."""
    def run(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        write_epoch(out, epoch_id, path)
    return run


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_epoch_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of an epoch log; empty with ``schema`` if no batch wrote any."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_per_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The values written by the last epoch that touched each key.

    Streaming aggregations in update mode emit a key's new total whenever it
    changes; the latest one is the current total.
    """
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])


def print_preview(df: DataFrame, title: str, n: int | None = None) -> None:
    """Print n rows of a micro-batch, or all of a small one, like a console sink would."""
    print(f"-------------------------------------------\n{title}\n-------------------------------------------")
    df.show(df.count() if n is None else n, truncate=80)


def write_snapshot(spark: SparkSession, log_path: str, keys: Sequence[str], values: Sequence[str],
                   target: str) -> DataFrame:
    """Write the current value of every key of an update log as one compact table.

    Update-mode logs grow by each batch's changed keys; a periodic snapshot
    lets readers scan one row per key. ``target`` must be a new path: nothing
    existing is overwritten.
    """
    latest_per_key(spark.read.parquet(log_path), keys, values).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
