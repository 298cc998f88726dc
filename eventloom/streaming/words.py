"""Word counts over text files landing in a watched folder, or table appends.

The file source records every file it has read in its checkpoint, so each
file path is read once, also across restarts, and files already present
when the stream starts are read too. A file's modification time comes from
the source's ``_metadata`` column; optional ``since`` keeps only files
modified at or after a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.functions.text import tokens
from eventloom.functions.timekeys import floor_to
from eventloom.streaming.sinks import epoch_log, print_preview, read_epoch_log, write_epoch

POLL_SECONDS = 30
BATCH_SECONDS = 30


def _since_filter(df: DataFrame, since) -> DataFrame:
    if since is None:
        return df
    return df.where(F.col("landed_at") >= F.lit(since).cast("timestamp"))


def read_lines(spark: SparkSession, folder: str, since=None, glob: str | None = None) -> DataFrame:
    """Streaming lines of landed files: file_path, landed_at, value.

    Lines split on '\\n' only, so the scan stays splittable and large files
    are read in parallel.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value")
    return _since_filter(lines, since)


def read_text_stream(spark: SparkSession, folder: str, since=None, glob: str | None = None) -> DataFrame:
    """Streaming lines with their 1-based line numbers: file_path, landed_at, line_no, value.

    Line numbers need a file's lines in sequence, so each file is read as one
    value and split on '\\n'; a final newline does not start another line.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"))
    files = _since_filter(files, since)
    body = F.when(F.col("content").endswith("\n"), F.expr("substring(content, 1, length(content) - 1)")) \
        .otherwise(F.col("content"))
    lines = F.when(F.col("content") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    exploded = files.select("file_path", "landed_at", F.posexplode(lines).alias("pos", "value"))
    return exploded.select("file_path", "landed_at", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def batch_counts(lines: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Token counts per batch interval of the files' landing time."""
    words = lines.select(floor_to("landed_at", batch_seconds).alias("batch_start"),
                         F.explode(tokens("value")).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def directory_word_count(spark: SparkSession, folder: str, output: str, checkpoint: str, since=None,
                         batch_seconds: int = BATCH_SECONDS, available_now: bool = False,
                         preview_rows: int = 10, glob: str | None = None) -> StreamingQuery:
    """Count words per 30-second batch of landed files; never cumulative.

    Each micro-batch writes its partial counts per (batch_start, word) to an
    epoch log at ``output`` and prints up to ``preview_rows`` lines and counts;
    ``word_counts_per_batch`` sums them. A batch interval whose files arrive
    over several micro-batches is summed correctly, and a replayed
    micro-batch replaces its own partial counts.
    """
    lines = read_lines(spark, folder, since, glob)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        if preview_rows:
            print_preview(batch.select("value"), f"Batch {epoch_id}: lines", preview_rows)
        write_epoch(batch_counts(batch, batch_seconds), epoch_id, output)
        if preview_rows:
            # Of the written counts, so that words are counted once.
            counts = read_epoch_log(spark, f"{output}/epoch={epoch_id}", "batch_start timestamp, word string, n long")
            print_preview(counts, f"Batch {epoch_id}: word counts", preview_rows)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{POLL_SECONDS} seconds")
    return writer.start()


def word_counts_per_batch(spark: SparkSession, output: str) -> DataFrame:
    """Per-batch word counts: the partial counts of all micro-batches, summed."""
    log = read_epoch_log(spark, output, "batch_start timestamp, word string, n long, epoch long")
    return log.groupBy("batch_start", "word").agg(F.sum("n").cast("long").alias("n"))


def cumulative_word_count(spark: SparkSession, folder: str, output: str, checkpoint: str,
                          available_now: bool = False, glob: str | None = None) -> StreamingQuery:
    """Running totals of words over all landed files, kept in the stream's state.

    The aggregation runs in update mode: after every micro-batch the changed
    totals go to an epoch log, and the state store in the checkpoint keeps
    the totals across restarts. ``sinks.latest_per_key`` reads the current
    totals; ``sinks.write_snapshot`` compacts them into one row per word.
    """
    words = read_lines(spark, folder, glob=glob).select(F.explode(tokens("value")).alias("word"))
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = (totals.writeStream.outputMode("update").foreachBatch(epoch_log(output))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{POLL_SECONDS} seconds")
    return writer.start()


def table_word_count_stream(spark: SparkSession, table: str, text: str, output: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Follow the appends to a catalog table and count the words of each batch."""
    rows = spark.readStream.table(table)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        words = batch.select(F.explode(tokens(text)).alias("word"))
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        write_epoch(counts, epoch_id, output)

    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{POLL_SECONDS} seconds")
    return writer.start()
