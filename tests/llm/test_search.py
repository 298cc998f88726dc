"""Ranked search against scoring every document for every item, on small made-up rows."""

import math
import random
import re

import pytest

from eventloom.llm import search

SCHEMA = "doc_id long, text string, score long, rank int, ids string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, top=20):
    own = [(i, terms(t)) for i, t in documents]
    n, words = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    result = []
    for item, text in dict.fromkeys(items):
        scores = []
        for i, t in own:
            m = 75 + 25 * len(t) * n // words if t else 0
            score = 0
            for term in terms(text):
                tf = t.count(term)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in u for _, u in own) + 1)))
                score += weight * (10 ** 9 * tf // (1000 * tf + 12 * m)) if tf else 0
            if score:
                scores.append((-score, i is None, i))
        result += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1)]
    return result


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(8)
    words = ["".join(dice.choices("abcdeéß漢", k=dice.randint(1, 5))) for _ in range(120)]
    texts = [" ".join(dice.choices(words, [1 / (k + 1) for k in range(120)], k=dice.randint(1, 90))) for _ in range(150)]
    documents = list(enumerate(texts)) + [(300 - k, texts[3].upper()) for k in range(40)]
    documents += [(400, None), (401, ""), (402, "-- \n"), (None, texts[3]), (None, texts[5]), (5, texts[5]), (403, "x" + " ab" * 30_000)]
    items = [(k, " ".join(dice.choices(words, k=12))) for k in range(12)]
    items += [(20, texts[3]), (21, None), (22, ""), (23, "unheard"), (20, texts[3]), (None, texts[5]), (20, "ab AB ab")]
    return documents, items


@pytest.mark.parametrize("sizes", [(1_024, 1 << 22, 1 << 20), (7, 500, 600)])
def test_equals_brute_force(spark, rows, sizes, monkeypatch):
    for name, value in zip(("BLOCK_DOCUMENTS", "BLOCK_BYTES", "ITEM_BYTES"), sizes):
        monkeypatch.setattr(search, name, value)
    documents, items = rows
    frame = spark.createDataFrame([(i, t, 1, 1, "x") for i, t in documents], SCHEMA).repartition(3)
    found = search.search(search.index(frame), spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int"))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, brute_force(documents, items)))


def test_empty_tables(spark, rows):
    documents = spark.createDataFrame([(i, t, 1, 1, "x") for i, t in rows[0]], SCHEMA)
    items = spark.createDataFrame(rows[1], "item_id long, text string")
    for d, i in ((documents, items.limit(0)), (documents.limit(0), items), (documents.limit(0), items.limit(0))):
        found = search.search(search.index(d), i)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
