"""The toxicity classifier on small made-up texts whose insults are invented words."""

import random

import numpy as np
import pytest

from eventloom.llm import toxicity

SCHEMA = "doc_id long, text string, score double, is_toxic boolean, pieces string"


@pytest.fixture(scope="module")
def learnt(spark):
    # Made up for the test: toxic texts hold forms of "blorgh" and "snivvek".
    dice = random.Random(3)
    words = ["".join(dice.choices("aeioulmnrst", k=dice.randint(3, 9))) for _ in range(400)]
    insults = [stem + end for stem in ("blorgh", "snivvek") for end in ("", "er", "ing", "ish")]
    rows, labels = [], []
    for i in range(300):
        text = dice.choices(words, k=dice.randint(60, 140))
        if i % 3 == 0:
            text[10::25] = dice.choices(insults, k=len(text[10::25]))
        rows.append((i, " ".join(text), 0.0, False, "p"))
        labels.append((i, int(i % 3 == 0)))
    labels += [(None, 1), (7, None), (9, 1), (9, 1), (9, 0), (100_000, 1)]
    documents = spark.createDataFrame(rows + [(8, rows[8][1], 0.0, True, "p"), (1, None, 0.0, True, "p")], SCHEMA)
    return toxicity.trained_model(documents, spark.createDataFrame(labels, "doc_id long, toxic int")), words


def test_new_forms_of_insults_are_toxic(learnt):
    model, words = learnt
    clean = " ".join(words[100:200])
    assert model.log_odds(clean) < 0 < model.log_odds(clean + " blorghest snivveks blorghly Snivvekky!" * 2)


def test_odd_texts_have_defined_scores(spark, learnt):
    model, words = learnt
    rows = [(None, words[0], 0.0, False, "p"), (1, None, 0.0, False, "p"), (2, "", 0.0, False, "p"), (3, " \n", 0.0, False, "p"),
            (4, "x", 0.0, False, "p"), (5, "snivvek " * 200_000, 0.0, False, "p"), (5, "snivvek " * 200_000, 0.0, False, "p")]
    found = toxicity.scored(spark.createDataFrame(rows, SCHEMA), model).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == 7 and all(0 <= r["score"] <= 1 for r in found)
    assert scores[1] == scores[2] == scores[3] == pytest.approx(101 / 301, abs=0.01)
    assert scores[5] > 0.7
    assert toxicity.scored(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_pieces_equal_brute_force_in_portions_of_any_size(monkeypatch):
    text = "An été of x 漢字 snivvekking"
    padded = [f" {w} " for w in text.lower().split()]
    expected = sum(max(0, len(w) - n + 1) for w in padded for n in toxicity.PIECE_LENGTHS)
    whole = np.sort(np.concatenate(list(toxicity.pieces(text))))
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 1)
    assert len(whole) == expected
    assert np.array_equal(whole, np.sort(np.concatenate(list(toxicity.pieces(text)))))


def test_labels_of_one_kind_or_none(spark):
    documents = spark.createDataFrame([(1, "a b c", 0.0, False, "p")], SCHEMA)
    for labels, low, high in (([], 0.5, 0.5), ([(1, 0)], 0, 0.1), ([(1, 1)], 0.9, 1)):
        model = toxicity.trained_model(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert low <= toxicity.scored(documents, model).first()["score"] <= high
