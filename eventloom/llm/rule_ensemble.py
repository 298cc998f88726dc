"""A quality classifier made of few readable rules.

Small decision trees are grown on statistics of labelled texts. Every path from a root
to a node is a conjunction of thresholds, and a logistic model with a lasso penalty keeps the few that matter.
What comes out is a column expression, so texts are scored without a model at hand.
"""

from __future__ import annotations

import math
import operator
import re
import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import stored

#: Labelled texts that the rules are learnt from at most, picked by a hash of their ids.
TRAINING_ROWS = 20_000
LASSO = 0.002
#: The regression ends after so many steps, or once a step betters its loss by less than this share.
STEPS = 30
TOLERANCE = 1e-4
#: Statistics of a text, all but the first per word: its words (logarithm), characters in words, different words, words that
#: equal the one before, lines found before, symbols, ! and ?, runs of three capitals, numbers, and other punctuation.
FIGURES = ("words", "word_length", "distinct_words", "doubled_words", "repeated_lines",
           "symbols", "exclamations", "capitals", "numbers", "punctuation")
CONTINUATION = bytes(range(0x80, 0xC0))
CAPITALS = bytes(b if chr(b) in string.ascii_uppercase else 32 for b in range(256))
DIGITS = bytes(b if chr(b) in string.digits else 32 for b in range(256))
CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")

Conjunction = tuple[tuple[str, str, float], ...]


def figures_of(text: bytes) -> tuple[float, ...]:
    """The figures of one UTF-8 text, in the order of ``FIGURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n = len(words) or 1
    return (
        math.log1p(len(words)),
        len(b"".join(words).translate(None, CONTINUATION)) / n,
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        (len(lines) - len(set(lines))) / n,
        (len(text) - len(text.translate(None, b"#*$%&|<>"))) / n,
        (text.count(b"!") + text.count(b"?")) / n,
        sum(len(run) >= 3 for run in text.translate(CAPITALS).split()) / n,
        len(text.translate(DIGITS).split()) / n,
        (len(text) - len(text.translate(None, b".,;:"))) / n)


def statistics(text: Column) -> Column:
    """A struct of figures of a text, each nearly free of its length; null counts as empty."""
    @F.arrow_udf(", ".join(f"{name} double" for name in FIGURES))
    def measured(texts: pa.Array) -> pa.Array:
        rows = [figures_of(t.as_py() or b"") for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.float64()) for k in range(len(FIGURES))], list(FIGURES))

    return measured(text.cast("binary"))


@dataclass(frozen=True)
class RuleModel:
    """Conjunctions of thresholds on ``statistics``, with logistic weights."""

    rules: tuple[tuple[Conjunction, float], ...]
    intercept: float

    def score(self) -> Column:
        """The probability of a good text, over the columns of ``statistics``."""
        total = sum((F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: Conjunction) -> Column:
    condition = F.lit(True)
    for name, sign, bound in rule:
        condition &= F.col(name) <= bound if sign == "<=" else F.col(name) > bound
    return condition


def tree_paths(description: str, names: list[str]) -> set[Conjunction]:
    """The path to every node but the roots, from the text that describes a tree or a forest."""
    paths: set[Conjunction] = set()
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        if found := CONDITION.match(line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(found[2])], found[3], float(found[4])))]
            paths.add(tuple(sorted(c for _, c in path)))
        elif "Tree" in line:
            path = []
    return paths


def fit(labelled: DataFrame, trees: int = 16, depth: int = 3) -> RuleModel:
    """Learn rules from rows with the columns of ``statistics`` and ``good``, 0.0 or 1.0.

    With labels of one kind the score is their constant share, and 0.5 without any.
    """
    names = [c for c in labelled.columns if c != "good"]
    rows, good = labelled.agg(F.count("good"), F.sum("good")).first()
    if not good or good == rows:
        return RuleModel((), 0.0 if not rows else 6.0 if good else -6.0)
    vectors = VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="good", numTrees=trees, maxDepth=depth, seed=1).fit(vectors)
    rules = sorted(tree_paths(forest.toDebugString, names))
    held = labelled.select("good", F.array(*[holds(r).cast("double") for r in rules]).alias("held"))
    # Few combinations of rules occur, so the regression goes over each of them once, with its count as weight.
    combinations = held.groupBy("good", "held").agg(F.count("*").cast("double").alias("rows")).coalesce(1)
    model = LogisticRegression(featuresCol="rules", labelCol="good", weightCol="rows", elasticNetParam=1.0, regParam=LASSO,
                               standardization=False, maxIter=STEPS, tol=TOLERANCE).fit(
        combinations.select("good", "rows", array_to_vector("held").alias("rules")))
    kept = tuple((rule, float(w)) for rule, w in zip(rules, model.coefficients) if abs(w) > 1e-6)
    return RuleModel(kept, float(model.intercept))


def trained_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Learn from at most ``rows`` labelled documents.

    Labels that are null are ignored, and an id with several labels gets the more frequent one.
    """
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.round(F.avg("quality")).alias("good")).where("good IS NOT NULL")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    figures = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("good", statistics(F.col("text")).alias("figures"))
    return fit(stored(figures.select("good", "figures.*"), "labelled-statistics"))


def scored(documents: DataFrame, model: RuleModel) -> DataFrame:
    """(doc_id, score) for every row of ``documents``; a null text is scored as an empty one."""
    figures = documents.select("doc_id", statistics(F.col("text")).alias("figures")).select("doc_id", "figures.*")
    return figures.select("doc_id", model.score().alias("score"))
