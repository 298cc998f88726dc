"""The command line lists jobs, runs them with parameters and writes results."""

import datetime as dt

from eventloom.__main__ import _parameter, main
from eventloom.plans import posts, transit
from eventloom.session import fresh_location
from eventloom.sources import schemas
from eventloom.streaming.events import read_text_batches


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "trending_hashtags_sliding" in names and "busiest_readers" in names


def test_parameters_follow_the_job_defaults():
    assert _parameter("k=3", transit.busiest_readers) == ("k", 3)
    assert _parameter("keywords=greve", posts.filter_keywords) == ("keywords", ["greve"])
    assert _parameter("keywords=metro,greve", posts.filter_keywords) == ("keywords", ["metro", "greve"])


def test_run_writes_the_result(spark, small_dir):
    out = fresh_location(spark, "cli")
    assert main(["run", "busiest_readers", small_dir, "--param", "k=3", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3]


def test_history_is_loaded_into_a_table(spark):
    table = "history_" + fresh_location(spark, "x")[-8:].replace("-", "_")
    for _ in range(2):
        assert main(["load-history", table, "--years", "2023", "2024", "--rows", "50"]) == 0
    rows = spark.table(table).collect()
    assert len(rows) == 100 and {r.id_jour // 10_000 for r in rows} == {2023}


def test_post_streams_start_from_the_command_line(spark, capsys):
    moment = dt.datetime(2024, 3, 5, 12, 0, 1, tzinfo=dt.timezone.utc)
    out = fresh_location(spark, "streams")
    # Made-up posts; the last one only moves time on, so that the windows before it close.
    texts = [(moment, "good metro #tram"), (moment, "good bus #bus"), (moment + dt.timedelta(hours=1), "metro")]
    posts = [(n, at, at, 1, "en", text, None) for n, (at, text) in enumerate(texts)]
    spark.createDataFrame(posts, schemas.POSTS).write.parquet(f"{out}/posts")
    spark.createDataFrame([("good", "positive")], schemas.LEXICONS).write.parquet(f"{out}/lexicons")

    def start(job, *options):
        assert main(["stream", job, "--folder", f"{out}/posts", "--output", f"{out}/{job}", "--checkpoint", f"{out}/{job}-cp", "--once", *options]) == 0

    start("trending-hashtags", "--keywords", "metro")
    assert {r.tag.lower().lstrip("#") for r in spark.read.parquet(f"{out}/trending-hashtags").collect()} == {"tram"}
    start("sentiment", "--lexicons", f"{out}/lexicons")
    assert {r.record for r in read_text_batches(spark, f"{out}/sentiment").collect()} == {"(good metro #tram,1)", "(good bus #bus,1)"}
    assert "good metro" in capsys.readouterr().out


def test_tables_as_sql_views(spark, data_dir):
    from eventloom.sources.tables import register_views

    names = register_views(spark, data_dir)
    assert {"taps", "posts", "web_hits", "lexicons"} <= set(names)
    n = spark.sql("SELECT count(DISTINCT tap_id) AS n FROM taps WHERE tapped_at IS NOT NULL").first().n
    assert n > 0
