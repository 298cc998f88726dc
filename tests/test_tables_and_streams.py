"""Table sinks and streaming jobs: round trips, replays and restarts.

Texts, taps and posts here are made up for the tests.
"""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventloom.operators import hashtags as H
from eventloom.session import fresh_location
from eventloom.sinks import tables as Tb
from eventloom.sources import schemas
from eventloom.streaming import events as E
from eventloom.streaming import words as Wd
from eventloom.streaming.sinks import latest_per_key, write_epoch


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_append_table_bounds_rows_per_file_and_appends(spark):
    df = spark.range(2500).select(F.col("id"), (F.col("id") % 7).alias("k"))
    name = _name("t_append")
    path = fresh_location(spark, name)
    Tb.append_table(df.coalesce(1), name, max_rows_per_file=1000, path=path)
    assert Tb.table_files_max_rows(spark, name) == 1000
    assert spark.table(name).count() == 2500
    Tb.append_table(df, name, max_rows_per_file=1000, path=path)
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == 5000


def test_ensure_table_creates_only_when_absent(spark):
    name = _name("t_ensure")
    cols = Tb.ensure_table(spark, name, schemas.VALIDATION_HISTORY, path=fresh_location(spark, name))
    assert [(r.position, r.col_name, r.data_type) for r in cols.collect()][:2] == [(1, "id_titre", "int"),
                                                                                  (2, "id_lecteur", "string")]
    spark.createDataFrame([(1,) + (None,) * 7], schemas.VALIDATION_HISTORY).write.mode("append").saveAsTable(name)
    Tb.ensure_table(spark, name, schemas.VALIDATION_HISTORY)
    assert spark.table(name).count() == 1


def test_append_new_keys_is_idempotent(spark):
    name = _name("t_keys")
    path = fresh_location(spark, name)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    Tb.append_new_keys(df, name, ["k"], path=path)
    Tb.append_new_keys(df, name, ["k"], path=path)
    spark.catalog.refreshTable(name)
    assert sorted(r.k for r in spark.table(name).collect()) == [1, 2]


def test_hive_table_needs_hive_support(spark):
    if Tb.hive_enabled(spark):
        pytest.skip("session has Hive support")
    with pytest.raises(Tb.HiveSupportMissing):
        Tb.append_hive_table(spark.range(1), "no_hive_here")


def test_epoch_log_replay_replaces_its_batch(spark):
    path = fresh_location(spark, "epochs")
    write_epoch(spark.createDataFrame([("a", 1)], "k string, n long"), 0, path)
    write_epoch(spark.createDataFrame([("a", 3)], "k string, n long"), 1, path)
    write_epoch(spark.createDataFrame([("a", 3)], "k string, n long"), 1, path)
    log = spark.read.parquet(path)
    assert log.count() == 2
    assert latest_per_key(log, ["k"], ["n"]).first().n == 3


def _write_text(folder, name, lines, mtime):
    path = os.path.join(_local(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def test_directory_word_count_per_batch_and_restart(spark):
    folder = fresh_location(spark, "landing")
    out = fresh_location(spark, "dwc")
    t0 = 1_709_618_400  # 2024-03-05 06:00:00 UTC, a 30-second boundary
    _write_text(folder, "a/one.txt", ["a b a", "a  b"], t0 + 3)
    _write_text(folder, "two.txt", ["A a ", "", "   "], t0 + 31)
    Wd.directory_word_count(spark, folder, out, f"{out}-cp", available_now=True, preview_rows=0).awaitTermination()
    _write_text(folder, "three.txt", ["a"], t0 + 35)
    Wd.directory_word_count(spark, folder, out, f"{out}-cp", available_now=True, preview_rows=0).awaitTermination()
    got = {(int(r.batch_start.replace(tzinfo=dt.timezone.utc).timestamp()) - t0, r.word, r.n)
           for r in Wd.word_counts_per_batch(spark, out).collect()}
    assert got == {(0, "a", 3), (0, "b", 2), (0, "", 1), (30, "A", 1), (30, "a", 2), (30, "", 1)}


def test_directory_word_count_previews_without_counting_again(spark, capfd):
    folder, out = fresh_location(spark, "landing"), fresh_location(spark, "previews")
    for name, lines in (("one.txt", ["a b  a", "", "b"] * 1000), ("two.txt", [" "] * 20)):
        _write_text(folder, name, lines, 1_709_618_400)
        query = Wd.directory_word_count(spark, folder, out, f"{out}-cp", available_now=True, preview_rows=2)
        query.awaitTermination()
        if name == "one.txt":
            assert sum(p["numInputRows"] for p in query.recentProgress) < 2 * len(lines)
    assert {(r.word, r.n) for r in Wd.word_counts_per_batch(spark, out).collect()} == {("a", 2000), ("b", 2000), ("", 2000)}
    printed = capfd.readouterr().out
    first, second = printed.split("Batch 0: word counts")[1].split("Batch 1: word counts")
    assert "only showing top 2 rows" in first and "batch_start" in second


def test_cumulative_word_count_keeps_totals_across_restart(spark):
    folder = fresh_location(spark, "landing")
    out = fresh_location(spark, "cwc")
    _write_text(folder, "one.txt", ["x y", "x"], 1_709_618_400)
    Wd.cumulative_word_count(spark, folder, out, f"{out}-cp", available_now=True).awaitTermination()
    _write_text(folder, "two.txt", ["x z"], 1_709_618_500)
    Wd.cumulative_word_count(spark, folder, out, f"{out}-cp", available_now=True).awaitTermination()
    got = {r.word: r.n for r in latest_per_key(spark.read.parquet(out), ["word"], ["n"]).collect()}
    assert got == {"x": 3, "y": 1, "z": 1}


def test_read_text_stream_numbers_lines_and_filters_by_time(spark):
    folder = fresh_location(spark, "landing")
    out = fresh_location(spark, "lines")
    _write_text(folder, "old.txt", ["old"], 1_709_000_000)
    _write_text(folder, "new.txt", ["", "  x ", "last"], 1_709_618_400)
    since = dt.datetime(2024, 3, 5, 6, 0, tzinfo=dt.timezone.utc)
    lines = Wd.read_text_stream(spark, folder, since).select("line_no", "value")
    E.copy_stream(lines, out, f"{out}-cp", available_now=True).awaitTermination()
    assert sorted((r.line_no, r.value) for r in spark.read.parquet(out).collect()) == [(1, ""), (2, "  x "), (3, "last")]


def _land_parquet(spark, df, folder, part):
    df.write.parquet(f"{folder}/part-{part:03d}")


def test_taps_stream_counts_each_tap_once_and_late_taps(spark):
    folder = fresh_location(spark, "taps")
    out = fresh_location(spark, "slots")
    t = lambda h, m, s=0: dt.datetime(2024, 3, 5, h, m, s, tzinfo=dt.timezone.utc)
    rows1 = [(1, t(8, 0), t(8, 1), "r1", 1, "F1", 1), (1, t(8, 0), t(8, 1), "r1", 1, "F1", 1),
             (2, t(8, 40), t(8, 41), "r1", 1, "F1", 2), (3, None, t(8, 42), "r1", 1, "F1", 1)]
    rows2 = [(4, t(8, 5), t(20, 0), "r2", 1, "F1", 3), (1, t(8, 0), t(8, 1), "r1", 1, "F1", 1)]
    _land_parquet(spark, spark.createDataFrame(rows1, schemas.TAPS), folder, 0)
    taps = E.read_landed(spark, folder, schemas.TAPS)
    E.taps_slot_counts_stream(taps, out, f"{out}-cp", available_now=True).awaitTermination()
    _land_parquet(spark, spark.createDataFrame(rows2, schemas.TAPS), folder, 1)
    taps = E.read_landed(spark, folder, schemas.TAPS)
    E.taps_slot_counts_stream(taps, out, f"{out}-cp", available_now=True).awaitTermination()
    got = {(r.id_jour, r.id_tranche): (r.taps, r.validations)
           for r in latest_per_key(spark.read.parquet(out), ["id_jour", "id_tranche"], ["taps", "validations"]).collect()}
    assert got == {(20240305, 11): (2, 4), (20240305, 12): (1, 2)}


def test_trending_stream_equals_batch_for_closed_windows(spark):
    base = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(seconds=7 * i), base + dt.timedelta(seconds=7 * i), 1, "en",
             f"#t{i % 3} #t{i % 5} #T", None) for i in range(60)]
    posts = spark.createDataFrame(rows, schemas.POSTS)
    folder = fresh_location(spark, "posts")
    out = fresh_location(spark, "trend")
    _land_parquet(spark, posts, folder, 0)
    late = [(999, base + dt.timedelta(days=1), base + dt.timedelta(days=1), 1, "en", "no tags", None)]
    _land_parquet(spark, spark.createDataFrame(late, schemas.POSTS), folder, 1)
    stream = E.read_landed(spark, folder, schemas.POSTS)
    E.trending_hashtags_stream(stream, out, f"{out}-cp", available_now=True).awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(out).drop("epoch").collect()}
    want = {tuple(r) for r in H.trending_hashtags(posts, 50, 25, k=10).collect()}
    assert got == want and len(want) > 0


def test_publish_needs_the_kafka_connector(spark):
    from eventloom.sinks.messages import publish_messages

    rows = spark.createDataFrame([("k", "v")], "key string, value string")
    with pytest.raises(Exception) as err:
        publish_messages(rows, "topic", "localhost:1")
    assert "kafka" in str(err.value).lower()


def _posts_rows(base, n, start=0):
    return [(start + i, base + dt.timedelta(seconds=3 * i), base + dt.timedelta(seconds=3 * i + 1), 1, "en",
             ("good day #a" if i % 2 else "bad bad #b"), None) for i in range(n)]


def test_text_batches_replay_overwrites_instead_of_doubling(spark):
    from eventloom.operators import sentiment as S

    lexicon = S.Lexicon(stop=frozenset({"day"}), positive=frozenset({"good"}), negative=frozenset({"bad"}))
    base = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    folder = fresh_location(spark, "posts")
    prefix = fresh_location(spark, "records")
    _land_parquet(spark, spark.createDataFrame(_posts_rows(base, 20), schemas.POSTS), folder, 0)
    for attempt in range(2):  # the second run replays epoch 0 into the same folders
        stream = E.read_landed(spark, folder, schemas.POSTS)
        scored = S.opinionated_posts(stream, lexicon, keep=("post_id", "received_at"))
        E.write_text_batches(scored, prefix, fresh_location(spark, f"cp{attempt}"), available_now=True).awaitTermination()
    records = E.read_text_batches(spark, prefix)
    assert records.count() == 20
    assert {r.record for r in records.collect()} == {"(good day #a,1)", "(bad bad #b,-2)"}


def test_preview_keeps_at_most_ten_rows_per_batch(spark):
    base = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    folder = fresh_location(spark, "posts")
    out = fresh_location(spark, "preview")
    _land_parquet(spark, spark.createDataFrame(_posts_rows(base, 60), schemas.POSTS), folder, 0)
    E.preview_batches(E.read_landed(spark, folder, schemas.POSTS), out, f"{out}-cp", available_now=True).awaitTermination()
    shown = spark.read.parquet(out).collect()
    per_batch = {}
    for r in shown:
        per_batch.setdefault(r.batch_start, []).append(r.post_id)
        # every shown row belongs to the 25-second interval of its arrival
        received = base + dt.timedelta(seconds=3 * r.post_id + 1)
        assert r.batch_start.replace(tzinfo=dt.timezone.utc) <= received
    assert per_batch and all(len(ids) == min(10, len(set(ids))) and len(ids) <= 10 for ids in per_batch.values())


def test_an_interval_over_two_micro_batches_is_previewed_and_written_whole(spark):
    # Made-up posts of one interval, one of them with text that looks like the end of a record.
    moment = dt.datetime(2024, 3, 5, 12, 0, 1, tzinfo=dt.timezone.utc)
    folder, out = fresh_location(spark, "posts"), fresh_location(spark, "interval")
    for n in range(2):
        rows = [(10 * n + i, moment, moment, 1, "en", "(a,3)\nb" if i == 0 else "good", None) for i in range(7)]
        _land_parquet(spark, spark.createDataFrame(rows, schemas.POSTS).coalesce(1), folder, n)
    stream = E.read_landed(spark, folder, schemas.POSTS, max_files_per_trigger=1)
    E.preview_batches(stream, f"{out}/preview", f"{out}/cp1", available_now=True).awaitTermination()
    shown = spark.read.parquet(f"{out}/preview")
    assert shown.count() == 10 and shown.select("post_id").distinct().count() == 10
    assert shown.select("epoch").distinct().count() == 2
    E.write_text_batches(stream.withColumn("score", F.lit(1)), f"{out}/records", f"{out}/cp2", available_now=True).awaitTermination()
    records = sorted(r.record for r in E.read_text_batches(spark, f"{out}/records").collect())
    assert records == ["((a,3)\nb,1)"] * 2 + ["(good,1)"] * 12


def test_taps_ingest_run_again_by_table_name_changes_nothing(spark, tmp_path):
    from eventloom.plans import transit

    moment = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up taps, every third without an instant.
    rows = [(i, moment if i % 3 else None, moment, "reader0001", 1, "F1", 1) for i in range(12)]
    spark.createDataFrame(rows, schemas.TAPS).write.parquet(str(tmp_path / "taps.parquet"))
    table = "taps_" + fresh_location(spark, "x")[-8:].replace("-", "_")
    counts = []
    for _ in range(2):
        clean = transit.taps_ingest(spark, str(tmp_path), table=table)
        counts.append((clean.count(), spark.table(table + "_quarantine").count()))
    assert counts == [(8, 4)] * 2


def test_web_hits_ingest_reads_each_batch_once_and_survives_its_replay(spark):
    # Made-up messages: good, malformed and null values, and one whose key and value are both null.
    t = dt.datetime(2024, 3, 5, 8, 0, tzinfo=dt.timezone.utc)
    values = ["1709625600000,1,www.example.com,10.0.0.1", "1,2,x", None]
    rows = [(f"k{i}", values[i % 3], "web-hits", 0, i, t) for i in range(12)] + [(None, None, "web-hits", 1, 0, t)]
    folder, out = fresh_location(spark, "once"), fresh_location(spark, "once-out")

    def ingest():
        messages = E.read_landed(spark, folder, schemas.WEB_HITS)
        queries = E.web_hits_ingest(messages, f"{out}/hits", f"{out}/bad", f"{out}/cp", available_now=True)
        for q in queries:
            q.awaitTermination()
        return {q.id: sum(p["numInputRows"] for p in q.recentProgress) for q in queries}

    _land_parquet(spark, spark.createDataFrame(rows + rows[:5], schemas.WEB_HITS).coalesce(1), folder, 0)
    assert sum(ingest().values()) == len(rows) + 5
    # As if the stream had stopped after its files landed and before it noted the batch as done.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(_local(out), "cp/messages/commits", name))
    _land_parquet(spark, spark.createDataFrame(rows[:6] + [("k", values[0], "web-hits", 2, 0, t)], schemas.WEB_HITS), folder, 1)
    ingest()
    hits, bad = spark.read.parquet(f"{out}/hits"), spark.read.parquet(f"{out}/bad")
    assert sorted((r.topic_partition, r.msg_offset) for r in hits.collect()) == [(0, 0), (0, 3), (0, 6), (0, 9), (2, 0)]
    assert hits.columns == ["topic", "topic_partition", "msg_offset", "key", "event_ms", "seq", "site", "ip", "published_at"]
    assert sorted((r.topic_partition, r.msg_offset, r.value, r.reason) for r in bad.where("value IS NOT NULL").collect()) == [
        (0, i, "1,2,x", "malformed value") for i in (1, 4, 7, 10)]
    assert sorted((r.topic_partition, r.msg_offset, r.reason) for r in bad.where("value IS NULL").collect()) == [
        *((0, i, "null value") for i in (2, 5, 8, 11)), (1, 0, "null value")]


def test_hits_far_behind_the_newest_are_stored_and_counted_once(spark):
    from eventloom.streaming.sinks import latest_per_key

    def hits(hour, partition):
        t = dt.datetime(2024, 3, 5, hour, 0, tzinfo=dt.timezone.utc)
        rows = [("k", f"1709625600000,{i},www.example.com,192.168.2.1", "web-hits", partition, i, t) for i in range(10)]
        return spark.createDataFrame(rows, schemas.WEB_HITS)

    folder, out = fresh_location(spark, "late-hits"), fresh_location(spark, "late")
    for n, batch in enumerate((hits(10, 0), hits(8, 1), hits(10, 0).union(hits(8, 1)))):
        _land_parquet(spark, batch, folder, n)
        messages = E.read_landed(spark, folder, schemas.WEB_HITS)
        for q in (*E.web_hits_ingest(messages, f"{out}/hits", f"{out}/bad", f"{out}/cp", available_now=True),
                  E.web_hits_stream_counts(messages, f"{out}/counts", f"{out}/counts-cp", available_now=True)):
            q.awaitTermination()
    assert spark.read.parquet(f"{out}/hits").count() == 20
    counts = latest_per_key(spark.read.parquet(f"{out}/counts"), ["site", "minute_start"], ["hits"])
    assert sorted(r.hits for r in counts.collect()) == [10, 10]


def test_taps_ingest_rerun_adds_no_tap_twice(spark, small_dir):
    from eventloom.plans import transit

    location = fresh_location(spark, "ingest")
    name = _name("taps_clean")
    first = transit.taps_ingest(spark, small_dir, location=location, table=name).count()
    spark.catalog.refreshTable(name)
    again = transit.taps_ingest(spark, small_dir, location=location, table=name)
    assert again.count() == first
    assert again.select("tap_id").distinct().count() == first
    assert again.columns == ["tap_id", "tapped_at", "received_at", "reader_id", "ticket_type", "function_code",
                             "validations"]


def test_snapshot_of_an_update_log(spark):
    from eventloom.streaming.sinks import write_snapshot

    path = fresh_location(spark, "log")
    write_epoch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0, path)
    write_epoch(spark.createDataFrame([("a", 5)], "k string, n long"), 1, path)
    snap = write_snapshot(spark, path, ["k"], ["n"], fresh_location(spark, "snap"))
    assert sorted(map(tuple, snap.collect())) == [("a", 5), ("b", 2)]


def test_sentiment_window_stream_equals_batch(spark):
    from eventloom.operators import sentiment as S

    lexicon = S.Lexicon(stop=frozenset(), positive=frozenset({"good"}), negative=frozenset({"bad"}))
    base = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    posts = spark.createDataFrame(_posts_rows(base, 40), schemas.POSTS)
    folder = fresh_location(spark, "posts")
    out = fresh_location(spark, "sentiment")
    _land_parquet(spark, posts, folder, 0)
    # A made-up post a day later closes every window of the stream.
    late = [(999, base + dt.timedelta(days=1), base + dt.timedelta(days=1), 1, "en", "neutral", None)]
    _land_parquet(spark, spark.createDataFrame(late, schemas.POSTS), folder, 1)
    stream = E.read_landed(spark, folder, schemas.POSTS)
    E.sentiment_window_stream(stream, lexicon, out, f"{out}-cp", available_now=True).awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(out).collect()}
    want = {tuple(r) for r in S.sentiment_by_window(posts, lexicon, 25).collect()}
    assert got == want and len(want) > 1


def test_taps_ingest_accounts_for_every_tap_once(spark, data_dir):
    from eventloom.plans import transit
    from eventloom.sources.tables import read_source

    name = _name("taps_all")
    clean = transit.taps_ingest(spark, data_dir, location=fresh_location(spark, "ingest"), table=name)
    quarantine = spark.table(name + "_quarantine")
    ids = clean.select("tap_id").unionByName(quarantine.select("tap_id"))
    distinct_taps = read_source(spark, data_dir, "taps").select("tap_id").distinct().count()
    assert ids.count() == distinct_taps and ids.distinct().count() == distinct_taps
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert "missing tapped_at" in reasons and "bad function_code" in reasons
    assert clean.where(F.col("function_code").isin("F1", "F2", "F3", "F4", "F5", "F6")).count() == clean.count()


def test_history_audit_counts_every_row_and_quarantines_failures(spark, data_dir):
    from eventloom.plans import transit
    from eventloom.sources.tables import read_source

    location = fresh_location(spark, "audit")
    counts = {r.status: r.rows for r in transit.validation_history_audit(spark, data_dir, location=location).collect()}
    assert sum(counts.values()) == read_source(spark, data_dir, "validation_history").count()
    quarantined = spark.read.parquet(f"{location}/quarantine")
    assert quarantined.count() == sum(n for s, n in counts.items() if s != "ok")
    assert {r.status for r in quarantined.select("status").distinct().collect()} == set(counts) - {"ok"}
