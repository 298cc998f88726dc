"""Paced ingest of synthetic validation records into a warehouse table.

A ``rate-micro-batch`` source emits exactly ``rows_per_batch`` consecutive row
numbers per micro-batch, and a processing-time trigger paces batches to one
per second. Rows are computed from their row number and the seed, so a
replayed batch reproduces the same rows. Batches land in the table exactly
once, wherever a run breaks off (see ``sinks.batches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from eventloom.sinks.tables import append_batch, create_hive_table, ensure_table
from eventloom.sources.generators import paced_validation_columns
from eventloom.sources.schemas import VALIDATIONS


class BatchLimitReached(RuntimeError):
    """Raised inside a micro-batch to end a run after its batch limit.

    The raising batch writes nothing and is not committed, so a restart from
    the checkpoint appends it next: no batch is skipped or repeated.
    """


def stopped_at_limit(query: StreamingQuery) -> bool:
    """True when a paced ingest run ended because it reached ``max_batches``."""
    error = query.exception()
    return error is not None and "BatchLimitReached" in str(error)


def paced_validation_stream(spark: SparkSession, seed: int, rows_per_batch: int = 1000,
                            rows_per_partition: int = 100_000) -> DataFrame:
    """Endless paced validation records, ``rows_per_batch`` per micro-batch.

    Each batch is spread over one partition per ``rows_per_partition`` rows.
    """
    partitions = max(1, -(-rows_per_batch // rows_per_partition))
    rate = (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_batch).option("numPartitions", partitions).load())
    return rate.select(*paced_validation_columns(F.col("value"), seed))


def paced_validation_ingest(spark: SparkSession, table: str, checkpoint: str, seed: int,
                            rows_per_batch: int = 1000, hive_format: bool = True,
                            max_batches: int | None = None) -> StreamingQuery:
    """Append one batch of generated records per second to ``table``.

    A table that is absent is created: with ``hive_format`` as a Hive-format table (the session needs Hive
    support), otherwise as a Parquet catalog table. ``checkpoint`` lies in the same file system as the table. ``max_batches`` ends the run
    after that many appended batches: the next batch raises
    ``BatchLimitReached`` before writing, so it stays uncommitted and a
    restart appends it (see ``stopped_at_limit``).
    """
    if hive_format:
        create_hive_table(spark, table, VALIDATIONS)
    else:
        ensure_table(spark, table, VALIDATIONS)
    appended = {"count": 0}

    def append(batch: DataFrame, epoch_id: int) -> None:
        if max_batches is not None and appended["count"] >= max_batches:
            raise BatchLimitReached(f"appended {max_batches} batches")
        append_batch(batch, table, f"{checkpoint}/landed", epoch_id)
        appended["count"] += 1

    return (paced_validation_stream(spark, seed, rows_per_batch).writeStream
            .foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(processingTime="1 second").start())


def ingest_batches(spark: SparkSession, table: str, checkpoint: str, seed: int, batches: int,
                   rows_per_batch: int = 1000, hive_format: bool = True, timeout_s: float | None = None) -> None:
    """Run the paced ingest for ``batches`` more batches, then stop cleanly.

    Restarting with the same checkpoint continues with the next batch.
    """
    query = paced_validation_ingest(spark, table, checkpoint, seed, rows_per_batch, hive_format, batches)
    try:
        query.awaitTermination(timeout_s)
    except StreamingQueryException:
        if not stopped_at_limit(query):
            raise
    finally:
        query.stop()
