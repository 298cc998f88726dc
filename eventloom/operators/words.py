"""Tokens and word counts over text columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import plain_words, tokens


def tokenize(rows: DataFrame, text: str = "text", keep: Iterable[str] = ("post_id",)) -> DataFrame:
    """The kept columns and ``tokens``, the text's space-separated tokens."""
    return rows.select(*keep, tokens(text).alias("tokens"))


def tokenize_exploded(rows: DataFrame, text: str = "text", keep: Iterable[str] = ("post_id",)) -> DataFrame:
    """One row per token with its 0-based position in the text."""
    exploded = rows.select(*keep, F.posexplode(tokens(text)).alias("pos", "token"))
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def word_count(rows: DataFrame, text: str, by: Iterable[str] = ()) -> DataFrame:
    """Occurrences of each raw token per group; case-sensitive, '' counts.

    Counting uses map-side partial aggregation, so a very frequent token
    costs one row per map task in the shuffle.
    """
    by = list(by)
    words = rows.select(*by, F.explode(tokens(text)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def word_index(lines: DataFrame) -> DataFrame:
    """(file_path, word, n, files, weight): the plain words of each file, weighed by how few files have them.

    The weight is n times the natural logarithm of all files over those with the word. Lines are known by
    file and number; words are counted in each task before the shuffle.
    """
    once = lines.select("file_path", "line_no", "line").distinct()
    counts = (once.select("file_path", F.explode(plain_words(tokens("line"))).alias("word"))
              .groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("n")))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    everything = lines.agg(F.count_distinct("file_path").alias("all_files"))  # one row
    return (counts.join(files, "word").crossJoin(F.broadcast(everything))
            .select("file_path", "word", "n", "files", (F.col("n") * F.log(F.col("all_files") / F.col("files"))).alias("weight")))
