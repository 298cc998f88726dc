"""Time keys, reproducible randomness and the record generators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from eventloom.functions import timekeys as K
from eventloom.operators import history as Hs
from eventloom.operators.validations import canonical_mode


@pytest.mark.parametrize("hms, slot", [
    ((3, 0, 0), 1), ((3, 30, 59), 1), ((3, 31, 0), 2), ((12, 0, 0), 19), ((23, 59, 59), 42),
    ((0, 0, 0), 43), ((0, 31, 0), 44), ((2, 30, 0), 47), ((2, 59, 59), 48),
])
def test_time_slot_boundaries(spark, hms, slot):
    ts = dt.datetime(2024, 3, 1, *hms, tzinfo=dt.timezone.utc)
    got = spark.createDataFrame([(ts,)], "ts timestamp").select(K.time_slot("ts").alias("s")).first().s
    assert got == slot


def test_every_minute_of_the_day_maps_to_its_slot(spark):
    minutes = spark.range(1440).select(
        (F.lit(1_709_251_200_000_000) + F.col("id") * 60_000_000).alias("us"))
    df = minutes.select(F.timestamp_micros("us").alias("ts")).select(
        K.utc_hour("ts").alias("h"), K.utc_minute("ts").alias("m"), K.time_slot("ts").alias("slot"))
    for r in df.collect():
        expected = (2 * r.h - 5 if r.h >= 3 else 2 * r.h + 43) + (1 if r.m > 30 else 0)
        assert r.slot == expected


def test_calendar_keys_stay_on_the_calendar_day(spark):
    ts = dt.datetime(2024, 3, 1, 0, 31, tzinfo=dt.timezone.utc)
    r = spark.createDataFrame([(ts,), (None,)], "ts timestamp").select(
        K.day_key("ts").alias("d"), K.time_key("ts").alias("t"), K.month_key("ts").alias("m")).collect()
    assert (r[0].d, r[0].t, r[0].m) == (20240301, "003100", 202403)
    assert (r[1].d, r[1].t, r[1].m) == (None, None, None)


def test_keys_do_not_depend_on_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 45, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = spark.createDataFrame([(ts,)], "ts timestamp").select(
            K.day_key("ts").alias("d"), K.time_slot("ts").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r.d, r.s) == (20240301, 42)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sample_foreign_key_draws_only_dimension_values(spark):
    rows = spark.range(3000).select(F.col("id"), F.lit("x").alias("reader"))
    dim = spark.createDataFrame([("r1",), ("r2",), ("r2",), ("r3",)], "id_lecteur string")
    a = Hs.sample_foreign_key(rows, dim, "reader", "id_lecteur", 9, ["id"])
    b = Hs.sample_foreign_key(rows.repartition(7), dim.repartition(3), "reader", "id_lecteur", 9, ["id"])
    assert a.count() == 3000
    counts = {r.reader: r["count"] for r in a.groupBy("reader").count().collect()}
    assert set(counts) == {"r1", "r2", "r3"}
    assert counts["r2"] > counts["r1"] * 1.5
    assert _rows(a) == _rows(b)


def test_sample_foreign_key_without_ids_ignores_how_rows_are_stored(spark, monkeypatch):
    monkeypatch.setattr(Hs, "COPIES_AT_ONCE", 7)
    rows = spark.range(400).select((F.col("id") % 5).alias("a"), F.when(F.col("id") % 2 == 0, "x").alias("reader"))
    dim = spark.range(50).select(F.col("id").cast("string").alias("id_lecteur"))
    a = Hs.sample_foreign_key(rows.coalesce(1), dim, "reader", "id_lecteur", 9)
    b = Hs.sample_foreign_key(rows.repartition(4), dim, "reader", "id_lecteur", 9)
    assert _rows(a) == _rows(b) and a.count() == 400
    assert a.select("reader").distinct().count() > 40


def test_canonical_mode(spark):
    df = spark.createDataFrame([("metro",), ("RER ",), (None,), ("Bus_Nuit",), ("ferry",)], "m string")
    assert [r.x for r in df.select(canonical_mode("m").alias("x")).collect()] == ["Metro", "RER", None, "Bus_Nuit", None]


def test_keys_before_1970_floor_correctly(spark):
    ts = dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    r = spark.createDataFrame([(ts,)], "ts timestamp").select(
        K.day_key("ts").alias("d"), K.time_key("ts").alias("t"), K.time_slot("ts").alias("s"),
        K.floor_to("ts", 25).alias("w")).first()
    assert (r.d, r.t, r.s) == (19691231, "235959", 42)
    assert r.w.replace(tzinfo=dt.timezone.utc) == dt.datetime(1969, 12, 31, 23, 59, 35, tzinfo=dt.timezone.utc)
