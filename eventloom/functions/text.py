"""Column expressions for post and line text.

Tokens follow the classic ``String.split(" ")`` rule of the JVM: only the
space U+0020 separates tokens (tabs, newlines and U+0001 do not), leading and
inner empty tokens are kept, trailing empty tokens are dropped, ``""`` gives
one empty token and an all-space text gives none. Everything here is a
built-in expression, so it runs inside whole-stage code generation (array
lambdas are interpreted but stay in the JVM).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A keyword matches a whole piece of text split on runs of anything that is
# not a Unicode letter, a Unicode digit or an underscore.
KEYWORD_SEPARATORS = r"[^\p{L}\p{N}_]+"

# A word usable for sentiment is one or more ASCII letters a-z, nothing else.
# \A and \z anchor the whole token; '$' would also accept a trailing newline.
PLAIN_WORD = r"\A[a-z]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Space-separated tokens of a text, as an array; null for null text."""
    t = _col(text)
    trimmed = F.rtrim(t)  # rtrim removes trailing U+0020 only
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def hashtags(token_array: Column) -> Column:
    """Tokens that start with '#', kept exactly and in order, repeats kept."""
    return F.filter(token_array, lambda tok: tok.startswith("#"))


def plain_words(token_array: Column) -> Column:
    """Tokens lower-cased, keeping only those made wholly of ASCII a-z."""
    return F.filter(F.transform(token_array, F.lower), lambda w: w.rlike(PLAIN_WORD))


def without(words: Column, excluded: Iterable[str]) -> Column:
    """Words not in a fixed word set; order and repeats are kept."""
    excluded = sorted(set(excluded))
    if not excluded:
        return words
    return F.filter(words, lambda w: ~w.isin(excluded))


def score_words(words: Column, positive: Iterable[str], negative: Iterable[str]) -> Column:
    """+1 per positive word, -1 per negative word; a word in both is positive."""
    positive = sorted(set(positive))
    negative = sorted(set(negative) - set(positive))
    def weight(w: Column) -> Column:
        expr = F.lit(0)
        if negative:
            expr = F.when(w.isin(negative), F.lit(-1)).otherwise(expr)
        if positive:
            expr = F.when(w.isin(positive), F.lit(1)).otherwise(expr)
        return expr
    return F.aggregate(words, F.lit(0), lambda acc, w: acc + weight(w))


def keyword_pieces(text: str | Column) -> Column:
    """Lower-cased pieces of a text split on non-letter, non-digit runs."""
    return F.transform(F.split(_col(text), KEYWORD_SEPARATORS), F.lower)


def normalize_keywords(keywords: Iterable[str]) -> list[str]:
    """Keywords lower-cased and de-duplicated, in first-seen order."""
    seen: dict[str, None] = {}
    for k in keywords:
        if k is not None and k != "":
            seen.setdefault(k.lower(), None)
    return list(seen)


def matches_any(text: str | Column, keywords: Iterable[str]) -> Column:
    """True when any keyword equals a whole piece of the text, ignoring case."""
    kws = normalize_keywords(keywords)
    if not kws:
        return F.lit(True)
    pieces = keyword_pieces(text)
    hit = F.exists(pieces, lambda p: p.isin(kws))
    return F.coalesce(hit, F.lit(False))


def matched_keywords(text: str | Column, keywords: Iterable[str]) -> Column:
    """The keywords (lower-cased) that a text matches, each at most once."""
    kws = normalize_keywords(keywords)
    pieces = keyword_pieces(text)
    return F.filter(F.array(*[F.lit(k) for k in kws]), lambda k: F.array_contains(pieces, k))


def first_line_preview(text: str | Column, width: int = 80) -> Column:
    """The text up to its first newline, cut to ``width`` code points."""
    return F.substring(F.substring_index(_col(text), "\n", 1), 1, width)


def score_line(score: str | Column, text: str | Column, color: bool = False) -> Column:
    """'[ <score> ] <start of first line>...' with the score as %2d."""
    number = F.format_string("%2d", _col(score))
    if color:
        green, red, reset = "\u001b[32m", "\u001b[31m", "\u001b[0m"
        s = _col(score)
        number = (F.when(s > 0, F.concat(F.lit(green), number, F.lit(reset)))
                  .when(s < 0, F.concat(F.lit(red), number, F.lit(reset)))
                  .otherwise(number))
    return F.concat(F.lit("[ "), number, F.lit(" ] "), first_line_preview(text), F.lit("..."))
