"""Quality rules applied as a short-circuit cascade.

Every rule is a Boolean column over a text that is true if the text is to be
rejected. A text goes as soon as one rule rejects it, so the order of the rules
changes only the work done, never the verdict. Each rule is timed on a small
sample, its share of rejected rows is counted there, and the rules run in the order
that minimises the expected cost: most rejections per second first. All of it is
built-in column expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import WHITE_SPACE, spaced_words

SYMBOLS = r"[#*$%&|<>]"
#: Rows on which rules are timed. The sample decides their order, not their verdicts.
SAMPLE_ROWS = 2000
REPEATED_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps the text column to a Boolean column; null counts as false."""

    name: str
    rejects: Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = REPEATED_WINDOW) -> Column:
    """Words that lie in a window of words found at two or more places of the text.

    Windows are compared by 64-bit hashes, sorted so that equal ones are neighbours.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def covered(sorted_windows: Column) -> Column:
        same = F.filter(sorted_windows, lambda x, k: F.coalesce(
            (x["hash"] == F.get(sorted_windows, k - 1)["hash"]) | (x["hash"] == F.get(sorted_windows, k + 1)["hash"]),
            x["hash"] == F.get(sorted_windows, k - 1)["hash"], x["hash"] == F.get(sorted_windows, k + 1)["hash"], F.lit(False)))
        starts = F.sort_array(F.transform(same, lambda x: x["at"]))
        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(starts, nothing, lambda done, i: F.struct(
            (done["words"] + i + window - F.greatest(i, done["end"])).alias("words"), (i + window).alias("end")))["words"]

    def counted(h: Column) -> Column:
        placed = F.transform(h, lambda x, k: F.struct(x.alias("hash"), k.alias("at")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(F.sort_array(placed), covered))

    return let(words, lambda w: F.when(F.size(w) >= window, let(hashes(w), counted)).otherwise(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def counts(text: Column) -> Column:
    """A struct of what the base rules and their reports count in one text."""
    text = F.coalesce(text, F.lit(""))
    return let(spaced_words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))


def _per_word(pattern: str, most: float) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern)) > most * F.size(spaced_words(text))


def _stutters(text: Column) -> Column:
    pairs = let(spaced_words(text), lambda w: F.struct(
        F.size(w).alias("words"), F.size(F.filter(w, lambda x, k: F.coalesce(x == F.get(w, k - 1), F.lit(False)))).alias("same")))
    return let(pairs, lambda p: p["same"] > 0.3 * p["words"])


#: The two rules whose verdicts are always reported on their own.
BASE_RULES = (
    Rule("few words", lambda text: F.size(spaced_words(text)) < 50),
    Rule("repeated words", lambda text: let(spaced_words(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w))),
)
#: Prose hardly uses symbols or exclamation marks, capitals or doubled words; junk is full of them.
STYLE_RULES = (
    Rule("symbols", _per_word(SYMBOLS, 0.1)),
    Rule("exclamation marks", _per_word("!", 0.2)),
    Rule("capitals", _per_word(r"\p{Lu}{3,}", 0.3)),
    Rule("doubled words", _stutters),
    Rule("repeated lines", lambda text: let(
        F.size(F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")),
        lambda n: repeated_lines(text) > 0.5 * n)),
)


def by_rejections_per_cost(documents: DataFrame, rules: Sequence[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` in the order in which a cascade over these documents is cheapest."""
    sample = documents.select("text").sample(0.1, seed=7).limit(rows).repartition(4).persist()
    try:
        total = max(1, sample.count())

        def measured(rule: Rule) -> tuple[float, float]:
            rejected = F.count(F.when(rule.rejects(F.coalesce("text", F.lit(""))), 1))
            began = time.perf_counter()
            share = sample.agg(rejected).first()[0] / total
            return share, time.perf_counter() - began

        measured(Rule("nothing", lambda text: F.length(text) < 0))  # the first job also pays for starting up
        figures = {rule.name: measured(rule) for rule in rules}
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -figures[rule.name][0] / figures[rule.name][1])


def rejected(text: Column, ordered: Sequence[Rule]) -> Column:
    """Whether any rule rejects the text; later rules run only if the earlier ones don't."""
    text = F.coalesce(text, F.lit(""))
    verdict = F.lit(False)
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(text), True).otherwise(verdict)
    return verdict


def quality_report(documents: DataFrame, rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Counts and verdict of each row: doc_id, the five counts, base_failed, kept.

    A null text counts as empty and has no words, so it fails the base rules. The
    result has one row for each input row, repeated ones included; other columns are ignored.
    """
    ordered = by_rejections_per_cost(documents, rules)
    # A generator of one row: the optimiser can't copy the counts into each use of them.
    counted = documents.select("doc_id", "text", F.inline(F.array(counts(F.col("text")))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected(F.col("text"), ordered)))
            .drop("text"))


def passing(documents: DataFrame, rules: Sequence[Rule] = (*BASE_RULES, *STYLE_RULES)) -> DataFrame:
    """The rows that no rule rejects, with all their columns."""
    ordered = by_rejections_per_cost(documents, rules)
    return documents.where(~rejected(F.col("text"), ordered))
