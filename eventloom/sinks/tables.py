"""Table sinks: append to Parquet catalog tables and Hive-format tables, and renew what they hold.

Nothing here deletes a file. Jobs that renew a table write new files first and then switch the table, or
one of its partitions, to their folder in one step; the old files stay for their owner to expire.
Rows stream from the executors to the writer, and ``maxRecordsPerFile``
splits large outputs into files of bounded row count, the remainder going
to a smaller file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.sinks.batches import land_once

DEFAULT_MAX_ROWS_PER_FILE = 1_000_000


class HiveSupportMissing(RuntimeError):
    pass


def append_table(df: DataFrame, name: str, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
                 path: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Create or append to a Parquet catalog table.

    ``path`` makes a new table external at that location (shared storage);
    without it the table lives in the session's warehouse folder. A table that
    exists stays where it is. With ``partition_by`` the rows of a partition are brought together, so
    that files are few; a large partition is still written by several tasks.
    """
    if max_rows_per_file <= 0:
        raise ValueError("max_rows_per_file must be positive")
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = (df.write.format("parquet").mode("append")
              .option("maxRecordsPerFile", int(max_rows_per_file)))
    if path and not df.sparkSession.catalog.tableExists(name):
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def hive_enabled(spark: SparkSession) -> bool:
    """Whether the session's catalog is Hive's (needed for Hive-format tables)."""
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def append_hive_table(df: DataFrame, name: str) -> None:
    """Create or append to a Hive-format warehouse table.

    Needs a session built with Hive support and an existing database; both
    are checked first and reported clearly.
    """
    spark = df.sparkSession
    if not hive_enabled(spark):
        raise HiveSupportMissing(
            "Hive-format tables need a session built with enableHiveSupport(); "
            "this session uses the in-memory catalog")
    database = name.split(".")[0] if "." in name else spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(database):
        raise HiveSupportMissing(f"database {database!r} does not exist")
    df.write.format("hive").mode("append").saveAsTable(name)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType,
                 path: str | None = None) -> DataFrame:
    """Create the table empty if absent; return its columns and types.

    An existing table is left unchanged and its own columns are reported.
    Output: position (from 1), col_name, data_type (Spark's simple name).
    """
    if not spark.catalog.tableExists(name):
        options = {"path": path} if path else {}
        spark.catalog.createTable(name, source="parquet", schema=schema, **options)
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


def append_new_keys(df: DataFrame, name: str, keys: Sequence[str], path: str | None = None,
                    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE, partition_col: str | None = None) -> None:
    """Append only rows whose key is not yet in the table, so reruns add nothing.

    The input is expected to hold each key once; keys already loaded are
    removed with an anti join against the table's key columns. With
    ``partition_col`` the table is partitioned by it and the anti join reads
    only the partitions the new rows fall in: their distinct values (a few
    days of a load) are collected and applied as a partition filter.
    """
    spark = df.sparkSession
    join_keys = list(keys)
    if spark.catalog.tableExists(name):
        loaded = spark.table(name)
        if partition_col:
            values = [r[0] for r in df.select(partition_col).distinct().collect()]
            loaded = loaded.where(F.col(partition_col).isin(values))
            join_keys = [partition_col, *join_keys]
        df = df.join(loaded.select(*join_keys), join_keys, "left_anti")
    append_table(df, name, max_rows_per_file, path, partition_by=[partition_col] if partition_col else ())


def table_files_max_rows(spark: SparkSession, name: str) -> int:
    """Largest number of rows in any one data file of a table."""
    rows = spark.table(name).groupBy(F.input_file_name()).count()
    return rows.agg(F.max("count")).first()[0] or 0


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog says about a table: Location, Provider and so on."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    first = next((k for k, r in enumerate(rows) if r["col_name"].startswith("# Detailed")), 0)
    return {r["col_name"]: r["data_type"] for r in rows[first:]}


def create_hive_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create an empty Hive-format table with Parquet files if it is absent."""
    if not hive_enabled(spark):
        raise HiveSupportMissing("Hive-format tables need a session built with enableHiveSupport()")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING hive OPTIONS (fileFormat 'parquet')")


def append_batch(batch: DataFrame, name: str, log: str, batch_id: int) -> None:
    """Append a stream's batch to an existing table, once however often the batch runs.

    ``log`` is a folder of this stream alone, in the table's file system. The table must hold Parquet files and not be partitioned.
    """
    spark = batch.sparkSession
    about = table_properties(spark, name)
    if "parquet" not in (about.get("Provider", "") + about.get("Serde Library", "")).lower():
        raise ValueError(f"table {name} doesn't hold Parquet files")
    land_once(spark, batch_id, log, batch.write.parquet, lambda _: about["Location"])
    spark.catalog.refreshTable(name)


def compact_table(spark: SparkSession, name: str, rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> str:
    """Rewrite a table's small files as few large ones; returns the folder of the old files.

    No file gets more than ``rows_per_file`` rows, and there are at most one and twice as many files as that makes necessary.
    The table switches to the new files in one step once all are written, so a run that breaks off changes nothing.
    Nothing else may write to the table meanwhile. The table must not be partitioned.
    """
    if rows_per_file <= 0:
        raise ValueError("rows_per_file must be positive")
    rows = spark.table(name)
    # Rows are dealt out in turn, so files differ by at most one row for each task that deals. With a third of a file's
    # rows as the most tasks and files planned two thirds full, none runs over.
    files = max(1, -(-rows.count() * 3 // (rows_per_file * 2)))
    old = table_properties(spark, name)["Location"]
    new = f"{old.rstrip('/').rpartition('/')[0]}/{name.rpartition('.')[2]}-{uuid.uuid4().hex[:12]}"
    (rows.coalesce(max(1, rows_per_file // 3)).repartition(files)
     .write.option("maxRecordsPerFile", rows_per_file).parquet(new))
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new}'")
    spark.catalog.refreshTable(name)
    return old


def replace_partitions(df: DataFrame, name: str, column: str) -> list:
    """Replace each partition of a table that ``df`` has rows of, and leave all others as they are.

    ``df`` may be made from the same table. All new files are written first; then the partitions switch to them
    one by one, each in one step. After a run that broke off, every partition is whole, old or new, and another run
    completes the job. The table is partitioned by the integer ``column``. Returns the replaced values.
    """
    spark = df.sparkSession
    new = f"{table_properties(spark, name)['Location']}/_replaced/{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(new)
    values = [r[0] for r in spark.read.parquet(new).select(column).distinct().orderBy(column).collect()]
    present = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for value in values:
        folder, partition = f"{new}/{column}={value}", f"PARTITION ({column} = {value})"
        if f"{column}={value}" in present:
            spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD {partition} LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return values
