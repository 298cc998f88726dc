"""Streaming jobs over taps, web-hit messages and posts.

Streams are read from landed Parquet files with a declared schema. Copies of
a record share its id and event time, so de-duplication keys include the
event-time column and the watermark bounds the de-duplication state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventloom.functions import timekeys as K
from eventloom.functions.text import score_line
from eventloom.operators import hashtags as H
from eventloom.operators.preview import first_rows_per_key
from eventloom.operators import webhits as W
from eventloom.sinks.batches import land_once, make_folder
from eventloom.sources import schemas
from eventloom.streaming.sinks import epoch_log, path_exists, print_preview, read_epoch_log, write_epoch


#: Ends a record of a text batch, since texts may hold newlines.
RECORD_END = "\x1e\n"


def read_landed(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of records landed as files, with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def _start(writer, checkpoint: str, available_now: bool, interval: str):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


# ---------------------------------------------------------------- posts

def read_post_stream(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Posts as a stream: post_id, ts (event time) and text exactly as stored."""
    posts = read_landed(spark, folder, schemas.POSTS, fmt)
    return posts.select("post_id", F.col("created_at").alias("ts"), "text")


def copy_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append a stream to Parquet files; the file sink's log makes it exactly-once."""
    writer = stream.writeStream.format("parquet").option("path", output)
    return _start(writer, checkpoint, available_now, "25 seconds")


def trending_hashtags_stream(posts: DataFrame, output: str, checkpoint: str, size_s: int = 50,
                             slide_s: int = 25, k: int = 10, delay: str = "30 seconds",
                             ts: str = "created_at", available_now: bool = False) -> StreamingQuery:
    """Top-k hashtags per sliding window over a post stream with a watermark.

    Counts per (window, tag) live in the state store and are emitted in
    append mode once the watermark passes a window's end, so each window is
    ranked once, complete, inside foreachBatch. Posts later than ``delay``
    behind the newest post may be dropped. To follow only posts matching
    launch keywords, pass ``hashtags.filter_keywords(posts, keywords)``: the
    filter is per row, so it streams as it is.
    """
    tags = H.extract_hashtags(posts.withWatermark(ts, delay), keep=[ts])
    counts = (tags.groupBy(F.window(ts, f"{size_s} seconds", f"{slide_s} seconds").alias("w"), "tag")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n"))

    def rank_closed(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        top = H.top_tags(batch, k)
        print_preview(H.trend_report(top, size_s).orderBy("window_start", "line_no").select("line"),
                      f"Batch {epoch_id}: trending hashtags")
        write_epoch(top, epoch_id, output)
        batch.unpersist()

    writer = counts.writeStream.outputMode("append").foreachBatch(rank_closed)
    return _start(writer, checkpoint, available_now, f"{slide_s} seconds")


def preview_batches(stream: DataFrame, output: str, checkpoint: str, batch_seconds: int = 25,
                    n: int = 10, ts: str = "received_at", columns: tuple[str, ...] = ("post_id", "text"),
                    available_now: bool = False) -> StreamingQuery:
    """Print and keep up to n rows of each batch interval of arrival time.

    An interval spread over several micro-batches is filled up to n rows by the later ones.
    """
    def show(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.select(K.floor_to(ts, batch_seconds).alias("batch_start"), *columns)
        # A replayed micro-batch replaces its own rows, so only those of earlier ones count.
        shown = (read_epoch_log(spark, output, "batch_start timestamp, epoch long").where(F.col("epoch") < epoch_id)
                 .groupBy("batch_start").agg(F.count(F.lit(1)).alias("__shown")))
        place = F.row_number().over(Window.partitionBy("batch_start").orderBy("batch_start"))
        sample = (first_rows_per_key(keyed, "batch_start", n).join(shown, "batch_start", "left")
                  .withColumn("__place", place + F.coalesce("__shown", F.lit(0))).where(F.col("__place") <= n)
                  .drop("__shown", "__place").persist())
        print_preview(sample.orderBy("batch_start"), f"Batch {epoch_id}")
        write_epoch(sample, epoch_id, output)
        sample.unpersist()

    return _start(stream.writeStream.foreachBatch(show), checkpoint, available_now, f"{batch_seconds} seconds")


def write_text_batches(scored: DataFrame, prefix: str, checkpoint: str, batch_seconds: int = 5,
                       ts: str = "received_at", available_now: bool = False,
                       report_rows: int = 10) -> StreamingQuery:
    """Write '(text,score)' records, one folder per batch interval of arrival.

    Each micro-batch also prints up to ``report_rows`` readable score lines.
    Records go to the folder ``<prefix>-<interval start, epoch ms>``, and each micro-batch's files land there once
    however often it runs, so an interval spread over several micro-batches keeps all of them and none doubles.
    Which micro-batches have landed is kept in ``<prefix>-batches``. Records end with an ASCII record
    separator and a newline; should a text hold the two together, its newline alone is written.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        if report_rows:
            lines = batch.select(score_line("score", "text").alias("line"))
            print_preview(lines, f"Batch {epoch_id}: scored posts", report_rows)
        records = batch.select(
            (F.unix_micros(K.floor_to(ts, batch_seconds)) / 1000).cast("long").alias("batch"),
            F.concat(F.lit("("), F.replace(F.col("text"), F.lit(RECORD_END), F.lit("\n")), F.lit(","),
                     F.col("score").cast("string"), F.lit(")")).alias("value"))
        # Files of an interval are few, and a burst is still written by several tasks.
        writer = records.hint("rebalance", F.col("batch")).write.option("lineSep", RECORD_END).partitionBy("batch")
        land_once(batch.sparkSession, epoch_id, f"{prefix}-batches", writer.text,
                  lambda folder: f"{prefix}-{folder.removeprefix('batch=')}")

    return _start(scored.writeStream.foreachBatch(write), checkpoint, available_now, f"{batch_seconds} seconds")


def read_text_batches(spark: SparkSession, prefix: str) -> DataFrame:
    """Records written by ``write_text_batches``: batch_start and record."""
    records = spark.read.option("lineSep", RECORD_END).schema("value string").text(f"{prefix}-[0-9]*")
    start = F.regexp_extract(F.col("_metadata.file_path"), r"-(\d+)/[^/]*\z", 1).cast("long")
    return records.select(F.timestamp_millis(start).alias("batch_start"), F.col("value").alias("record"))


# ---------------------------------------------------------------- taps

def taps_slot_counts_stream(taps: DataFrame, output: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Distinct taps and validations per (day key, slot) as taps arrive.

    There is no watermark: one would drop taps that a backlog delivers late.
    The ids of all taps stay in state, on disk with the RocksDB state store,
    and so do the totals (one row per day and slot). Changed totals go to an
    epoch log after every micro-batch.
    """
    distinct = taps.dropDuplicates(["tap_id"]).where(F.col("tapped_at").isNotNull())
    totals = (distinct.groupBy(K.day_key("tapped_at").alias("id_jour"), K.time_slot("tapped_at").alias("id_tranche"))
              .agg(F.count(F.lit(1)).alias("taps"), F.sum("validations").cast("long").alias("validations")))
    writer = totals.writeStream.outputMode("update").foreachBatch(epoch_log(output))
    return _start(writer, checkpoint, available_now, "30 seconds")


# ---------------------------------------------------------------- web hits

def _distinct_stream_messages(messages: DataFrame) -> DataFrame:
    """Each message once, however late; the ids of all messages stay in state."""
    return messages.dropDuplicates(list(W.MESSAGE_ID))


def web_hits_ingest(messages: DataFrame, hits_path: str, quarantine_path: str, checkpoint: str,
                    available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse messages into typed hits and quarantine malformed values.

    One stream reads, de-duplicates and parses each message once and writes both tables, so the query for the hits and
    that for the quarantine are the same one. Files of a micro-batch land once however often it runs, so a restart
    neither loses nor repeats an offset. Each table keeps in ``_batches`` which micro-batches have landed.
    """
    for path in (hits_path, quarantine_path):
        if path_exists(messages.sparkSession, f"{path}/_spark_metadata"):
            raise ValueError(f"{path} belongs to a file sink, whose readers would not see new files: name new folders")
        make_folder(messages.sparkSession, path)
    parsed = W.with_parsed_value(_distinct_stream_messages(messages))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)
        batch.count()  # a batch that has landed before must be read as well, or the stream lacks the ids it has seen
        hits = batch.where("valid").select(*W.MESSAGE_ID, "key", "event_ms", "seq", "site", "ip", "published_at")
        bad = (batch.where(~F.col("valid"))
               .select(*W.MESSAGE_ID, "key", "value", "published_at",
                       F.when(F.col("value").isNull(), "null value").otherwise("malformed value").alias("reason")))
        for rows, path in ((hits, hits_path), (bad, quarantine_path)):
            land_once(batch.sparkSession, epoch_id, f"{path}/_batches", rows.write.parquet, lambda _, path=path: path)
        batch.unpersist()

    query = _start(parsed.writeStream.foreachBatch(write), f"{checkpoint}/messages", available_now, "10 seconds")
    return query, query


def web_hits_stream_counts(messages: DataFrame, output: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Valid hits per site and minute of broker time, however late they arrive.

    After every micro-batch the totals that changed go to an epoch log: a
    minute is written when its hits arrive, and again if late ones correct it.
    """
    parsed = W.with_parsed_value(_distinct_stream_messages(messages)).where("valid")
    minute = F.date_trunc("minute", "published_at")
    counts = (parsed.groupBy("site", minute.alias("minute_start"), (minute + F.expr("INTERVAL 1 MINUTE")).alias("minute_end"))
              .agg(F.count(F.lit(1)).alias("hits")))
    writer = counts.writeStream.outputMode("update").foreachBatch(epoch_log(output))
    return _start(writer, checkpoint, available_now, "1 minute")


def sentiment_window_stream(posts: DataFrame, lexicon, output: str, checkpoint: str, size_s: int = 25,
                            delay: str = "30 seconds", ts: str = "created_at",
                            available_now: bool = False) -> StreamingQuery:
    """Positive and negative posts and the score total per window, as posts arrive.

    Scoring is a per-row expression with the word lists as literal sets; the
    window totals live in the state store and each window is written once,
    after the watermark (newest post time minus ``delay``) passes its end.
    """
    from eventloom.operators.sentiment import Lexicon, opinionated_posts

    if not isinstance(lexicon, Lexicon):
        raise TypeError("streams score against word lists small enough to travel as literal sets")
    scored = opinionated_posts(posts.withWatermark(ts, delay), lexicon, keep=(ts,))
    totals = (scored.groupBy(F.window(ts, f"{size_s} seconds").alias("w"))
              .agg(F.count(F.when(F.col("score") > 0, 1)).alias("positive_posts"),
                   F.count(F.when(F.col("score") < 0, 1)).alias("negative_posts"),
                   F.sum("score").cast("long").alias("score_sum"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "positive_posts", "negative_posts", "score_sum"))
    writer = totals.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, available_now, f"{size_s} seconds")
