"""Batches that land once, compaction and replaced months, with runs that break off half-way."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventloom.session import fresh_location
from eventloom.sinks import batches, tables


def new_table(spark, df, *partition_by):
    name = f"renewed_{uuid.uuid4().hex[:10]}"
    df.write.partitionBy(*partition_by).option("path", fresh_location(spark, name)).saveAsTable(name)
    return name


def rows(df):
    return Counter(map(tuple, df.collect()))


class Stopped(RuntimeError):
    pass


def stop_at(monkeypatch, module, name, call):
    """Let the function ``name`` fail on its n-th call, as if the process had died there."""
    original, calls = getattr(module, name), []

    def stopping(*args):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return original(*args)

    monkeypatch.setattr(module, name, stopping)


@pytest.mark.parametrize("call", range(1, 6))
def test_batch_lands_once_wherever_a_run_stops(spark, monkeypatch, call):
    earlier, batch = spark.range(5), spark.range(100, 140, numPartitions=3)
    name, log = new_table(spark, earlier), fresh_location(spark, "log")
    with monkeypatch.context() as broken:
        stop_at(broken, batches, "_rename", call)
        try:
            tables.append_batch(batch, name, log, 0)
        except Stopped:
            pass
    for batch_id in (0, 0, 1):
        tables.append_batch(batch, name, log, batch_id)
    assert rows(spark.table(name)) == rows(earlier.union(batch).union(batch))


def test_batches_need_parquet_files(spark):
    name = f"renewed_{uuid.uuid4().hex[:10]}"
    spark.range(1).write.format("json").option("path", fresh_location(spark, name)).saveAsTable(name)
    with pytest.raises(ValueError, match="Parquet"):
        tables.append_batch(spark.range(1), name, fresh_location(spark, "log"), 0)


@pytest.mark.parametrize("count, per_file", [(0, 10), (1, 10), (1_000, 90), (1_000, 1_000), (1_000, 7), (1_001, 500)])
def test_compaction_keeps_rows_and_limits(spark, count, per_file):
    kept = spark.range(count, numPartitions=20).select(F.when(F.col("id") % 9 > 0, F.col("id") % 50).alias("a"), F.lit("x").alias("b"))
    name = new_table(spark, kept)
    for _ in range(2):
        tables.compact_table(spark, name, per_file)
        table = spark.table(name)
        assert rows(table) == rows(kept) and table.dtypes == kept.dtypes
        assert len(table.inputFiles()) <= 1 + 2 * count / per_file
        assert tables.table_files_max_rows(spark, name) <= per_file


def test_compaction_that_breaks_off_changes_nothing(spark, monkeypatch):
    kept = spark.range(50, numPartitions=10)
    name = new_table(spark, kept)
    with monkeypatch.context() as broken:
        stop_at(broken, type(spark), "sql", 2)  # the first statement looks the folder up, the second one switches
        with pytest.raises(Stopped):
            tables.compact_table(spark, name, 100)
    assert rows(spark.table(name)) == rows(kept) and len(spark.table(name).inputFiles()) == 10


def test_replaced_partitions(spark, monkeypatch):
    old = spark.range(60).select("id", F.when(F.col("id") % 4 > 0, F.col("id") % 4).cast("int").alias("month"))
    name = new_table(spark, old, "month")
    # The new rows are made from the table itself.
    new = spark.table(name).where("month IN (1, 2)").select((F.col("id") + 100).alias("id"), F.when(F.col("month") == 2, 9).otherwise(1).alias("month"))
    expected = old.where("month IS NULL OR month <> 1").union(new)
    result = rows(expected)
    fixed = spark.createDataFrame(new.collect(), new.schema)
    with monkeypatch.context() as broken:
        stop_at(broken, type(spark), "sql", 4)  # after the first of two partitions
        with pytest.raises(Stopped):
            tables.replace_partitions(new, name, "month")
    assert all(r.month in (None, 1, 2, 3) for r in spark.table(name).collect())
    for _ in range(2):
        assert tables.replace_partitions(fixed, name, "month") == [1, 9]
        assert rows(spark.table(name)) == result
