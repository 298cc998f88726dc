"""Station reports, lost hits and repaired history against brute force and their own laws, with small made-up rows."""

import datetime as dt
import random
import time
import uuid
from collections import Counter, defaultdict

import pytest

from eventloom.operators import history, stations
from eventloom.plans import transit
from eventloom.session import fresh_location
from eventloom.sources import schemas

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def taps_and_readers(spark):
    dice = random.Random(11)
    readers = [(f"r{i}", f"s{i % 9}" if i % 10 else None, "L1", "Bus", dt.date(2020, 1, 1)) for i in range(30)]
    taps = []
    for i in range(3_000):
        reader = "r1" if i % 3 == 0 else f"r{dice.randint(0, 34)}"  # one station has a third of all taps
        hour = dice.choice((7, 8, 17)) if int(reader[1:]) % 2 else dice.randint(18, 23)
        tapped = START + dt.timedelta(days=dice.randint(0, 3), hours=hour, seconds=dice.randint(0, 3599), microseconds=dice.choice((0, 0, 1, 999_999)))
        taps.append((i, tapped if i % 50 else None, START, dice.choice((reader, f" {reader} ")), dice.choice((1, 1, 1, 2, 3, 14, None)), "F1", dice.randint(1, 5)))
    taps += taps[:40]
    edge = START + dt.timedelta(hours=3)
    taps += [(9_000 + k, edge + dt.timedelta(microseconds=us), START, "r8", 1, "F1", 900) for k, us in enumerate((0, 899_999_999, 900_000_000))]
    return spark.createDataFrame(taps, schemas.TAPS), spark.createDataFrame(readers + readers[:5], schemas.READERS), taps, readers


def by_station(taps, readers):
    station = {r[0]: r[1] for r in readers if r[1]}
    found = defaultdict(list)
    for t in dict.fromkeys(taps):
        if t[1] and t[3].strip() in station:
            found[station[t[3].strip()]].append(t)
    return found


def test_peak_load(taps_and_readers):
    taps, readers, *rows = taps_and_readers
    expected = set()
    for station, own in by_station(*rows).items():
        loads = [(-sum(u[6] for u in own if t[1] <= u[1] < t[1] + dt.timedelta(minutes=15)), t[1]) for t in own]
        load, at = min(loads)
        expected.add((station, at.replace(tzinfo=None), -load))
    assert {tuple(r) for r in stations.peak_load(taps, readers).collect()} == expected


def test_peak_load_across_hours_with_few_shuffles(spark):
    readers = [("r1", "s1", "L1", "Bus", START.date()), ("r2", "s1", "L1", "Bus", START.date()), ("r3", None, "L1", "Bus", START.date())]
    hour = dt.timedelta(hours=1)
    taps = [(0, START - dt.timedelta(microseconds=1), START, "r1", 1, "F1", 1), (1, START, START, "r2", 1, "F1", 1),
            (2, START + dt.timedelta(microseconds=899_999_998), START, " r1", 1, "F1", 1), (3, START + dt.timedelta(microseconds=899_999_999), START, "r1", 1, "F1", 1),
            (4, dt.datetime(1969, 12, 31, 23, 59, tzinfo=dt.timezone.utc), START, "r2", 1, "F1", 1), (5, START + hour, START, "r3", 1, "F1", 50),
            (6, START + hour, START, None, 1, "F1", 50), (7, None, START, "r1", 1, "F1", 50), (8, START + hour, START, "r9", 1, "F1", 50)]
    folder = fresh_location(spark, "peaks")
    for name, rows, schema in (("taps", taps + taps[:5], schemas.TAPS), ("readers", readers * 2, schemas.READERS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    found = transit.station_peak_load(spark, folder)
    # Of distinct taps and readers, instants of a station, their blocks, and stations.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 5
    assert [tuple(r) for r in found.collect()] == [("s1", (START - dt.timedelta(microseconds=1)).replace(tzinfo=None), 3)]


@pytest.mark.parametrize("k", [1, 4, 50])
def test_no_station_is_nearer_to_another_type(taps_and_readers, k):
    taps, readers, *rows = taps_and_readers
    own = by_station(*rows)
    profiles = {s: [sum(t[1].hour == h for t in ts) / len(ts) for h in range(24)] for s, ts in own.items()}
    found = {r["station"]: (r["taps"], r["station_type"]) for r in stations.station_types(taps, readers, k).collect()}
    assert {s: n for s, (n, _) in found.items()} == {s: len(ts) for s, ts in own.items()}
    members = defaultdict(list)
    for s, (_, kind) in found.items():
        members[kind].append(profiles[s])
    assert set(members) == set(range(1, min(k, len(own)) + 1))
    centres = {kind: [sum(x) / len(ps) for x in zip(*ps)] for kind, ps in members.items()}
    distance = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c)) ** 0.5
    for s, (_, kind) in found.items():
        assert distance(profiles[s], centres[kind]) <= min(distance(profiles[s], c) for c in centres.values()) + 1e-6


@pytest.mark.parametrize("least", [1, 5, 40])
def test_open_data_hides_small_numbers(taps_and_readers, least):
    taps, readers, *rows = taps_and_readers
    expected = set()
    for station, own in by_station(*rows).items():
        for day in {t[1].date() for t in own}:
            counts = Counter(t[4] for t in own if t[1].date() == day)
            left = sorted(counts.items(), key=lambda c: (c[1], c[0] is None, c[0] or 0))
            other, merged = sum(n for _, n in left if n < least), any(n < least for _, n in left)
            left = [c for c in left if c[1] >= least]
            while merged and other < least and left:
                other += left.pop(0)[1]
            if merged and other >= least:
                left.append(("other", other))
            expected |= {(station, day, "unknown" if t is None else str(t), n) for t, n in left}
    assert {tuple(r) for r in stations.open_ridership(taps, readers, least).collect()} == expected


def test_stations_without_taps(spark):
    nothing, readers = spark.createDataFrame([], schemas.TAPS), spark.createDataFrame([], schemas.READERS)
    for report in (stations.peak_load, stations.station_types, stations.open_ridership):
        assert report(nothing, readers).count() == 0


def test_repaired_history_passes_the_audit(spark, data_dir):
    # Made-up faults: lost zeros, impossible days and times, nulls and repeated rows.
    rows = [(1, "r", "F1", day, slot, time, month, 1) for day, slot, time, month in [
        (20240229, 1, "30000", 202402), (20240229, None, "030000", None), (20230229, 1, "030000", 202302), (20240101, 1, "246000", 202401),
        (20240101, 1, "", 202401), (20240101, 1, "٠٣٠٠٠٠", 202401), (None, 1, "030000", 202401), (20240101, 1, None, 202401), (101, 1, "1", 1), (20240101, 9, "1", 7)]]
    for frame in (spark.createDataFrame(rows, schemas.VALIDATION_HISTORY), spark.read.parquet(f"{data_dir}/validation_history.parquet")):
        repaired, beyond = history.repaired_keys(frame)
        assert [r["status"] for r in history.status_counts(history.audit_keys(repaired)).collect()] == ["ok"]
        again, none = history.repaired_keys(repaired)
        assert none.count() == 0 and Counter(again.collect()) == Counter(repaired.collect())
        assert beyond.count() + frame.exceptAll(beyond).count() == frame.count()
    assert repaired.columns == frame.columns
    first, lost = history.repaired_keys(spark.createDataFrame(rows, schemas.VALIDATION_HISTORY))
    assert first.count() == 2 and lost.count() == 7


def test_backfilled_months(spark, taps_and_readers):
    taps = taps_and_readers[0]
    # Made-up history: March is covered by the taps, the other months are not.
    old = spark.createDataFrame([(1, "r", "F1", day, 1, "030000", month, 1) for day, month in
                                 [(20240301, 202403), (20240401, 202403), (20240301, 202402), (20240301, None), (20240301, None)]], schemas.VALIDATION_HISTORY)
    name = f"history_{uuid.uuid4().hex[:10]}"
    old.write.partitionBy("mois").option("path", fresh_location(spark, name)).saveAsTable(name)
    records, _ = transit.T.history_records(taps)
    expected = Counter(records.collect()) + Counter(old.where("mois IS NULL OR mois <> 202403").collect())
    for _ in range(2):
        assert transit.backfill_history_months(taps, name) == [202403]
        assert Counter(spark.table(name).select(*old.columns).collect()) == expected
