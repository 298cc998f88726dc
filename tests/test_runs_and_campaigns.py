"""Producer runs, campaigns, suggested keywords and expected taps against brute force, with small made-up rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from eventloom.operators import hashtags, taps
from eventloom.sources import schemas

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def posts(spark):
    dice = random.Random(5)
    words = ["#a", "#b", "#b", "#A", "metro", "Metro!", "bus", "late,late", "#", "\u00c9t\u00e9", ""]
    rows = []
    for i in range(700):
        at = START + dt.timedelta(seconds=dice.randint(0, 900), microseconds=dice.choice((0, 0, 1, 999_999)))
        text = " ".join(dice.choices(words, k=dice.randint(0, 4))) if i % 40 else None
        rows.append((i, at, at, 1 if i % 3 == 0 else dice.randint(2, 40), "fr", text, None))  # one account writes a third of all posts
    return spark.createDataFrame(rows + rows[:50], schemas.POSTS), rows


@pytest.mark.parametrize("seconds,least", [(10, 2), (0, 1), (60, 5)])
def test_coordinated_accounts(posts, seconds, least):
    frame, rows = posts
    tags = {r[0]: {t for t in (r[5] or "").split(" ") if t.startswith("#")} for r in rows}
    joint = defaultdict(set)
    for p in rows:
        for q in rows:
            if p[3] != q[3] and tags[p[0]] & tags[q[0]] and abs(p[1] - q[1]) <= dt.timedelta(seconds=seconds):
                joint[p[3], q[3]].add(p[0])
    size = Counter(r[3] for r in rows)
    expected = {(a, b, len(own), len(joint[b, a]), (len(own) + len(joint[b, a])) / (size[a] + size[b]))
                for (a, b), own in list(joint.items()) if a < b and min(len(own), len(joint[b, a])) >= least}
    assert expected and {tuple(r) for r in hashtags.coordinated_accounts(frame, seconds, least).collect()} == expected


def test_suggested_keywords(spark, posts):
    frame, rows = posts
    found = {r["word"]: r for r in hashtags.keyword_suggestions(frame, ["BUS"], least_score=0.0).collect()}
    pieces = [set("".join(c if c.isalnum() or c == "_" else " " for c in r[5] or "").lower().split()) for r in rows]
    with_, without = [p for p in pieces if "bus" in p], [p for p in pieces if "bus" not in p]
    for word in {w for p in pieces for w in p} - {"bus"}:
        a, b = sum(word in p for p in with_), sum(word in p for p in without)
        assert (word in found) == (a * len(without) > b * len(with_))
        if word in found:
            cells = [(a, len(with_), a + b), (b, len(without), a + b), (len(with_) - a, len(with_), len(rows) - a - b), (len(without) - b, len(without), len(rows) - a - b)]
            score = 2 * sum(o * math.log(o * len(rows) / (x * y)) for o, x, y in cells if o)
            assert (found[word]["matching"], found[word]["others"]) == (a, b) and found[word]["score"] == pytest.approx(score, abs=1e-9)
    assert found
    for keywords in ([], ["absent"]):
        assert hashtags.keyword_suggestions(frame, keywords).count() == 0


def test_expected_taps_grow_like_earlier_days(spark):
    dice, rows = random.Random(3), []
    for i in range(60_000):
        tapped = START + dt.timedelta(seconds=dice.randint(0, 12 * 86_400 - 1))
        late = dt.timedelta(hours=dice.uniform(1, 72)) if dice.random() < 0.2 else dt.timedelta(seconds=5)
        rows.append((i, tapped if i % 90 else None, tapped + late, "r", 1, "F1", 1))
    frame, as_of = spark.createDataFrame(rows + rows[:99], schemas.TAPS), START + 9 * DAY + dt.timedelta(hours=7)
    found = {r["day"]: (r["taps_received"], r["taps_expected"]) for r in taps.expected_taps(frame, int(as_of.timestamp()) * 10 ** 6).collect()}
    final = Counter(r[1].date() for r in rows if r[1])
    arrived = Counter(r[1].date() for r in rows if r[1] and r[2] <= as_of)
    ended = [(START + k * DAY).date() for k in range(9)]
    assert {d: n for d, (n, _) in found.items()} == {d: arrived[d] for d in ended}
    assert arrived[ended[-1]] < 0.95 * final[ended[-1]]
    for day, (received, expected) in found.items():
        assert received <= expected and expected == pytest.approx(final[day], rel=0.02)
    known = frame.where(frame.received_at <= as_of)
    assert {r["day"]: (r["taps_received"], r["taps_expected"]) for r in taps.expected_taps(known, int(as_of.timestamp()) * 10 ** 6).collect()} == found
