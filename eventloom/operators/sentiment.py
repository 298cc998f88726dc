"""Sentiment scoring of posts against stop, positive and negative word lists.

Per post: split the text into tokens, lower-case them, keep only tokens made
wholly of ASCII a-z (``good!``, ``#good`` and ``café`` vanish rather than
being cleaned), remove stop words, then score +1 per positive word and -1 per
negative word. Repeats count and a word in both lists is positive.

The word lists are small dimension data. They are loaded once and their size
is checked against a bound: within it they travel with the plan as literal
sets, so scoring is a per-row expression with no shuffle and no join; beyond
it (``LexiconTable``) posts are exploded into words, joined to the lists and
regrouped, with the same results.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import (PLAIN_WORD, hashtags, plain_words, score_line, score_words,
                                      tokens, without)

# Upper bound on word-list entries shipped with a plan as literal sets.
# Sentiment lexicons hold a few thousand words; larger lists are joined.
MAX_LEXICON_ENTRIES = 20_000


class LexiconTooLarge(ValueError):
    pass


@dataclass(frozen=True)
class Lexicon:
    stop: frozenset[str]
    positive: frozenset[str]
    negative: frozenset[str]


@dataclass(frozen=True)
class LexiconTable:
    """Word lists too large to ship with a plan, kept as a DataFrame.

    ``flags`` has one row per word: is_stop, is_positive, is_negative.
    """
    flags: DataFrame


def lexicon_for(lexicons: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES) -> Lexicon | LexiconTable:
    """Literal sets when the lists are within the bound, else a joinable table."""
    try:
        return collect_lexicon(lexicons, max_entries)
    except LexiconTooLarge:
        entries = load_lexicon(lexicons)
        flags = entries.groupBy("word").agg(
            F.max(F.col("list_name") == "stop").alias("is_stop"),
            F.max(F.col("list_name") == "positive").alias("is_positive"),
            F.max(F.col("list_name") == "negative").alias("is_negative"))
        return LexiconTable(flags)


def load_lexicon(lexicons: DataFrame) -> DataFrame:
    """Distinct (list_name, word) lines, never trimmed or lower-cased."""
    return lexicons.select("list_name", "word").distinct()


def read_word_list(spark, path: str, list_name: str) -> DataFrame:
    """A plain text word list, one entry per line, as (list_name, word) rows."""
    return (spark.read.text(path)
            .select(F.lit(list_name).alias("list_name"), F.col("value").alias("word"))
            .distinct())


def collect_lexicon(lexicons: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES) -> Lexicon:
    """Bring the three word sets to the driver after checking their size."""
    entries = load_lexicon(lexicons).where(F.col("list_name").isin("stop", "positive", "negative"))
    n = entries.count()
    if n > max_entries:
        raise LexiconTooLarge(
            f"{n} word-list entries exceed the bound of {max_entries} for lists shipped with a plan")
    sets: dict[str, set[str]] = {"stop": set(), "positive": set(), "negative": set()}
    for row in entries.collect():
        if row.word is not None:
            sets[row.list_name].add(row.word)
    return Lexicon(frozenset(sets["stop"]), frozenset(sets["positive"]), frozenset(sets["negative"]))


def meaningful_words(text: str, lexicon: Lexicon):
    """Column: normalised words of the text with stop words removed."""
    return without(plain_words(tokens(text)), lexicon.stop)


def with_words_and_score(posts: DataFrame, lexicon: Lexicon | LexiconTable, text: str = "text") -> DataFrame:
    """Adds ``words`` and ``score``; rows with null text are skipped.

    Both columns come out of a one-row ``inline`` generator. A later filter
    on them then stays above the generator instead of being inlined into the
    scan's filter, which would tokenise and score every post twice.
    """
    if isinstance(lexicon, LexiconTable):
        return _joined_words_and_score(posts, lexicon, text)
    words = meaningful_words(text, lexicon)
    score = score_words(words, lexicon.positive, lexicon.negative).cast("int")
    computed = F.inline(F.array(F.struct(words.alias("words"), score.alias("score"))))
    return posts.where(F.col(text).isNotNull()).select("*", computed)


def _joined_words_and_score(posts: DataFrame, lexicon: LexiconTable, text: str) -> DataFrame:
    """Scoring against large word lists with a join on the word.

    Each distinct (post_id, text) is exploded into its normalised words with
    their positions, joined to the per-word flags (Spark broadcasts the flags
    when their size allows, and splits skewed frequent words otherwise), and
    regrouped per post; the result joins back to every row of the post.
    """
    rows = posts.where(F.col(text).isNotNull())
    distinct = rows.select("post_id", text).distinct()
    words = distinct.select("post_id", text, F.posexplode(plain_words(tokens(text))).alias("pos", "word"))
    flagged = words.join(lexicon.flags, "word", "left").where(~F.coalesce("is_stop", F.lit(False)))
    weight = (F.when(F.coalesce("is_positive", F.lit(False)), 1)
              .when(F.coalesce("is_negative", F.lit(False)), -1).otherwise(0))
    per_post = (flagged.groupBy("post_id", text)
                .agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("kept"),
                     F.sum(weight).cast("int").alias("score")))
    per_post = per_post.select("post_id", text, F.col("kept.word").alias("words"), "score")
    joined = rows.join(per_post, ["post_id", text], "left")
    return joined.withColumn("words", F.coalesce("words", F.array().cast("array<string>"))) \
        .withColumn("score", F.coalesce("score", F.lit(0)))


def normalize_words(posts: DataFrame, text: str = "text") -> DataFrame:
    """post_id and the post's normalised words; null for null text."""
    return posts.select("post_id", plain_words(tokens(text)).alias("words"))


def remove_stop_words(posts: DataFrame, lexicon: Lexicon | LexiconTable, text: str = "text") -> DataFrame:
    """post_id and words without stop words, for posts with a word left."""
    words = with_words_and_score(posts, lexicon, text).select("post_id", "words")
    return words.where(F.size("words") > 0)


def score_sentiment(posts: DataFrame, lexicon: Lexicon | LexiconTable, text: str = "text") -> DataFrame:
    """post_id and score for every post with text (neutral ones included)."""
    return with_words_and_score(posts, lexicon, text).select("post_id", "score")


def opinionated_posts(posts: DataFrame, lexicon: Lexicon | LexiconTable, text: str = "text",
                      keep: Iterable[str] = ("post_id", "created_at")) -> DataFrame:
    """Non-neutral posts with their original text and score."""
    scored = with_words_and_score(posts, lexicon, text)
    return (scored.where((F.size("words") > 0) & (F.col("score") != 0))
            .select(*keep, text, "score"))


def sentiment_report(scored: DataFrame, color: bool = False, text: str = "text") -> DataFrame:
    """One readable line per scored post: '[ nn ] first line...'."""
    return scored.select("post_id", score_line("score", text, color).alias("line"))


def sentiment_by_window(posts: DataFrame, lexicon: Lexicon | LexiconTable, size_s: int = 25, ts: str = "created_at") -> DataFrame:
    """Per tumbling window: positive and negative posts and the score total."""
    scored = opinionated_posts(posts, lexicon, keep=(ts,))
    return (scored.groupBy(F.window(ts, f"{size_s} seconds").alias("w"))
            .agg(F.count(F.when(F.col("score") > 0, 1)).alias("positive_posts"),
                 F.count(F.when(F.col("score") < 0, 1)).alias("negative_posts"),
                 F.sum("score").cast("long").alias("score_sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "positive_posts", "negative_posts", "score_sum"))


def sentiment_by_hashtag(posts: DataFrame, lexicon: Lexicon | LexiconTable, text: str = "text") -> DataFrame:
    """Per tag: rows using it (once per row) and their mean sentiment score."""
    scored = with_words_and_score(posts, lexicon, text)
    per_tag = scored.select("score", F.explode(F.array_distinct(hashtags(tokens(text)))).alias("tag"))
    return (per_tag.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").cast("double").alias("mean_score")))


def lexicon_audit(lexicons: DataFrame) -> DataFrame:
    """Entries that can never match, repeat, or sit in conflicting lists."""
    lines = lexicons.groupBy("list_name", "word").agg(F.count(F.lit(1)).alias("copies"))
    unmatchable = lines.where(~F.coalesce(F.col("word").rlike(PLAIN_WORD), F.lit(False))) \
        .select("list_name", "word", F.lit("unmatchable").alias("issue"))
    repeated = lines.where(F.col("copies") > 1).select("list_name", "word", F.lit("repeated").alias("issue"))
    per_word = (lines.groupBy("word")
                .agg(F.max(F.col("list_name") == "positive").alias("in_pos"),
                     F.max(F.col("list_name") == "negative").alias("in_neg"),
                     F.max(F.col("list_name") == "stop").alias("in_stop")))
    flagged = lines.join(per_word, "word")
    both = flagged.where(F.col("in_pos") & F.col("in_neg") & F.col("list_name").isin("positive", "negative")) \
        .select("list_name", "word", F.lit("both_polarities").alias("issue"))
    stop_polar = flagged.where(F.col("in_stop") & F.col("list_name").isin("positive", "negative")) \
        .select("list_name", "word", F.lit("stop_and_polar").alias("issue"))
    return unmatchable.unionByName(repeated).unionByName(both).unionByName(stop_polar)


def lexicon_from_labels(posts: DataFrame, min_posts: int = 20, min_lean: float = 0.5,
                        text: str = "text", label: str = "sentiment_label") -> DataFrame:
    """Words whose mean rating leans clearly positive or negative.

    Each rated post counts once (copies share a post_id) and each word counts
    once per post.
    """
    rated = (posts.where(F.col(label).isNotNull() & F.col(text).isNotNull())
             .select("post_id", label, F.array_distinct(plain_words(tokens(text))).alias("words"))
             .distinct())
    per_word = (rated.select(label, F.explode("words").alias("word"))
                .groupBy("word")
                .agg(F.count(F.lit(1)).alias("posts"), F.avg(label).cast("double").alias("mean_label")))
    return (per_word.where((F.col("posts") >= min_posts) & (F.abs("mean_label") >= min_lean))
            .withColumn("polarity", F.when(F.col("mean_label") > 0, "positive").otherwise("negative")))


__all__ = [
    "Lexicon", "LexiconTable", "LexiconTooLarge", "collect_lexicon", "lexicon_for", "lexicon_audit", "lexicon_from_labels", "load_lexicon",
    "normalize_words", "opinionated_posts", "read_word_list", "remove_stop_words", "score_sentiment",
    "sentiment_by_hashtag", "sentiment_by_window", "sentiment_report",
]
