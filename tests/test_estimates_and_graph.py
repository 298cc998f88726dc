"""Approximate jobs against exact answers; components against union-find."""

import pytest
from pyspark.sql import functions as F

from eventloom.operators.graph import connected_components
from eventloom.plans import posts, transit
from tests.compare import duck


def test_approx_distinct_users_per_hour_within_5_percent(spark, data_dir):
    got = {r.hour_start: r.users_est for r in posts.approx_distinct_users_per_hour(spark, data_dir).collect()}
    exact = (posts._posts(spark, data_dir)
             .groupBy(F.date_trunc("hour", "created_at").alias("h")).agg(F.countDistinct("user_id").alias("n")))
    want = {r.h: r.n for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[h] - n) <= 0.05 * n for h, n in want.items())


def test_approx_distinct_readers_and_quantiles(spark, data_dir):
    con = duck(data_dir)
    exact = con.execute("""
        WITH t AS (SELECT DISTINCT ON (tap_id) * FROM taps WHERE tapped_at IS NOT NULL)
        SELECT CAST(make_timestamp(epoch_us(tapped_at)) AS DATE) AS day,
               count(DISTINCT nullif(trim(reader_id), '')) AS readers, count(*) AS taps,
               list((epoch_us(received_at) - epoch_us(tapped_at)) / 1e6 ORDER BY received_at - tapped_at) AS delays
        FROM t GROUP BY 1""").fetchall()
    readers = {r.day: r for r in transit.approx_distinct_readers_per_day(spark, data_dir).collect()}
    quant = {r.day: r for r in transit.approx_tap_delay_quantiles(spark, data_dir).collect()}
    reader_taps = {d: n for d, n in con.execute("""
        WITH t AS (SELECT DISTINCT ON (tap_id) * FROM taps WHERE tapped_at IS NOT NULL AND trim(reader_id) <> '')
        SELECT CAST(make_timestamp(epoch_us(tapped_at)) AS DATE), count(*) FROM t GROUP BY 1""").fetchall()}
    for day, n_readers, n_taps, delays in exact:
        assert abs(readers[day].readers_est - n_readers) <= 0.05 * n_readers
        assert readers[day].taps == reader_taps[day]
        q = quant[day]
        assert q.taps == n_taps
        for p, value in ((0.5, q.p50_delay), (0.95, q.p95_delay)):
            ranks = [i for i, d in enumerate(delays, 1) if abs(d - value) < 1e-6]
            assert ranks and min(abs(r - p * n_taps) for r in ranks) <= 0.01 * n_taps + 1


def test_approx_top_hashtags_bounds(spark, data_dir):
    con = duck(data_dir)
    counts = dict(con.execute("""
        SELECT tag, count(*) FROM (SELECT unnest(list_filter(CASE WHEN text IS NULL THEN NULL WHEN text = ''
          THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END,
          lambda t: starts_with(t, '#'))) AS tag FROM posts) GROUP BY tag""").fetchall())
    total = sum(counts.values())
    got = {r.tag: r.n_est for r in posts.approx_top_hashtags(spark, data_dir).collect()}
    assert all(t in got for t, n in counts.items() if n >= 0.01 * total)
    assert all(counts[t] >= 0.002 * total and abs(v - counts[t]) <= 0.02 * counts[t] for t, v in got.items())


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_connected_components_match_union_find(spark):
    # A path long enough to need several rounds, a star, a cycle and a pair.
    edges = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(40)]
    edges += [("hub", f"s{i}") for i in range(10)] + [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert got == {v: min(u for u in want if want[u] == want[v]) for v in want}


def test_long_chains_of_groups_take_few_rounds(spark):
    # Twelve stretches of a chain, each with its smallest id in the middle, far from the ends where the stretches meet.
    chain = [abs(k - 30) * 1_000 + 20 * part + (k > 30) for part in range(12) for k in range(61)]
    found = connected_components(spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long"))
    assert {tuple(r) for r in found.collect()} == {(v, min(chain)) for v in chain}


def test_hashtag_communities_match_union_find(spark, data_dir):
    pairs = [(r.tag_a, r.tag_b) for r in posts.hashtag_cooccurrence(spark, data_dir).where("posts >= 3").collect()]
    want = _union_find(pairs)
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r.tag: (r.community, r.size) for r in posts.hashtag_communities(spark, data_dir).collect()}
    assert got == {t: (want[t], sizes[want[t]]) for t in want}


def test_classifier_beats_the_quality_bar(spark, data_dir):
    reports = []
    preds = posts.post_sentiment_classifier(spark, data_dir, report=reports.append)
    assert preds.select("post_id").distinct().count() == preds.count()
    assert {r.predicted for r in preds.select("predicted").distinct().collect()} <= {-1, 0, 1}
    accuracy = float(reports[0].split(": ")[1])
    assert accuracy >= 0.75


def test_forecast_shape_and_error(spark, data_dir):
    fc = transit.ridership_forecast(spark, data_dir)
    rows = fc.collect()
    assert len(rows) == 168 and all(r.forecast >= 0 for r in rows)
    actual = {r.hour_start: r.taps for r in transit.T.hourly_taps(transit._taps(spark, data_dir)).collect()}
    err = sum(abs(r.forecast - actual.get(r.hour_start, 0)) for r in rows)
    total = sum(actual.get(r.hour_start, 0) for r in rows)
    assert err / total <= 0.35


def test_range_ranking_equals_row_number_with_a_hot_group(spark):
    from pyspark.sql import Window

    from eventloom.operators.ranking import rank_within_groups

    # One group holds most rows; ranks must still run 1..m without gaps.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .alias("g"), (F.col("id") * 7919 % 1000).alias("n"), F.col("id").cast("string").alias("tag"))
    got = rank_within_groups(df, "g", [F.col("n").desc(), F.col("tag").asc()], num_partitions=16)
    want = df.withColumn("rank", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("n").desc(), F.col("tag").asc())).cast("int"))
    assert sorted(map(tuple, got.select("g", "tag", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "tag", "rank").collect()))


@pytest.mark.parametrize("capacity, error", [(1000, 0.0), (64, 3.5 / 64)])
def test_frequent_items_stay_within_their_error(spark, capacity, error):
    from eventloom.operators.frequent import frequent_items

    # A skewed made-up stream: item i appears about 1000 / (i + 1) times.
    rows = [(f"x{i}",) for i in range(200) for _ in range(1000 // (i + 1))]
    df = spark.createDataFrame([*rows, (None,)], "item_col string").repartition(6)
    exact = {}
    for (v,) in rows:
        exact[v] = exact.get(v, 0) + 1
    total = len(rows)
    got = {r.item: r.n_est for r in frequent_items(df, "item_col", 0.01, capacity).collect()}
    for item, n in exact.items():
        if n >= (0.01 + error) * total:
            assert item in got
    for item, estimate in got.items():
        assert abs(estimate - exact[item]) <= error * total


def test_hashtag_bursts_against_brute_force(spark):
    import datetime as dt

    from eventloom.operators.hashtags import hashtag_bursts

    base = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up tag stream: '#x' once per window, then a jump to 9 in window 30.
    rows = [(base + dt.timedelta(seconds=25 * w + 1), "#x") for w in range(30)]
    rows += [(base + dt.timedelta(seconds=25 * 30 + i), "#x") for i in range(9)]
    rows += [(base + dt.timedelta(seconds=25 * 31), "#new")] * 3
    tags = spark.createDataFrame(rows, "created_at timestamp, tag string")
    got = {(r.tag, r.n, r.baseline) for r in hashtag_bursts(tags).collect()}
    assert got == {("#x", 9, 1.0), ("#new", 3, 0.0)}


def test_outage_hours_lists_silent_service_hours(spark):
    import datetime as dt

    from eventloom.operators.taps import outage_hours
    from eventloom.sources import schemas

    t = lambda h: dt.datetime(2024, 3, 5, h, 10, tzinfo=dt.timezone.utc)
    rows = [(i, t(h), t(h), "r1 ", 1, "F1", 1) for i, h in enumerate(range(6, 22)) if h not in (9, 15)]
    rows += [(100, t(23), t(23), "r2", 1, "F1", 1), (101, None, t(8), "r3", 1, "F1", 1)]
    got = {(r.reader_id, r.hour_start.replace(tzinfo=dt.timezone.utc).hour)
           for r in outage_hours(spark.createDataFrame(rows, schemas.TAPS)).collect()}
    assert got == {("r1", 9), ("r1", 15)} | {("r2", h) for h in range(6, 22)}
