"""Edge cases of tokenising, hashtags, keywords, sentiment and reports.

All texts here are made up for the tests.
"""

import datetime as dt

import pytest

from eventloom.functions.text import matches_any, score_line, tokens
from eventloom.operators import hashtags as H
from eventloom.operators import sentiment as S
from eventloom.operators.words import tokenize_exploded, word_count


def _texts(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")


@pytest.mark.parametrize("text, expected", [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\nb c", ["a\nb", "c"]),
    ("a\t ", ["a\t"]),
    (None, None),
])
def test_tokens_follow_single_space_split(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(tokens("t").alias("x")).first().x
    assert got == expected


def test_tokenize_exploded_positions(spark):
    df = tokenize_exploded(_texts(spark, " a  b", "", "   ", None))
    rows = sorted((r.post_id, r.pos, r.token) for r in df.collect())
    assert rows == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (1, 0, "")]


def test_word_count_per_batch_is_case_sensitive_and_counts_empty_token(spark):
    batch0 = spark.createDataFrame([("a b a",), ("a  b",)], "value string")
    batch1 = spark.createDataFrame([("A a ",), ("",), ("   ",)], "value string")
    got0 = {(r.word, r.n) for r in word_count(batch0, "value").collect()}
    got1 = {(r.word, r.n) for r in word_count(batch1, "value").collect()}
    assert got0 == {("a", 3), ("b", 2), ("", 1)}
    assert got1 == {("A", 1), ("a", 1), ("", 1)}


def test_keyword_match_is_whole_word_and_case_insensitive(spark):
    df = _texts(spark, "I like #BigData!", "bigdatax", "big data", None, "")
    got = [r.post_id for r in df.where(matches_any("text", ["bigdata"])).collect()]
    assert got == [0]
    assert H.filter_keywords(df, []).count() == 5


def _hashtag_posts(spark):
    rows = [(1, "#a #a #b"), (24, "#A x#c #"), (25, "#a #b,"), (60, "#b")]
    return spark.createDataFrame(
        [(i, dt.datetime.fromtimestamp(s, dt.timezone.utc), t) for i, (s, t) in enumerate(rows)],
        "post_id long, created_at timestamp, text string")


def _by_window(df):
    out = {}
    for r in df.collect():
        out.setdefault(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), {})[r.tag] = r.n
    return out


def test_tumbling_and_sliding_tag_counts(spark):
    tags = H.extract_hashtags(_hashtag_posts(spark))
    assert _by_window(H.tumbling_tag_counts(tags, 25)) == {
        0: {"#a": 2, "#": 1, "#A": 1, "#b": 1}, 25: {"#a": 1, "#b,": 1}, 50: {"#b": 1}}
    assert _by_window(H.sliding_tag_counts(tags, 50, 25)) == {
        -25: {"#a": 2, "#": 1, "#A": 1, "#b": 1},
        0: {"#a": 3, "#": 1, "#A": 1, "#b": 1, "#b,": 1},
        25: {"#a": 1, "#b": 1, "#b,": 1},
        50: {"#b": 1}}


def test_trending_ranks_ties_by_tag_and_reports_distinct_total(spark):
    top = H.trending_hashtags(_hashtag_posts(spark), 50, 25, k=3)
    first = sorted((r.rank, r.tag, r.n, r.distinct_tags) for r in top.collect()
                   if r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() == 0)
    assert first == [(1, "#a", 3, 5), (2, "#", 1, 5), (3, "#A", 1, 5)]
    report = H.trend_report(top, 50)
    lines = {(r.line_no, r.line) for r in report.collect()
             if r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() == 0}
    assert (0, "Popular topics in last 50 seconds (5 total):") in lines
    assert (1, "#a (3 tweets)") in lines


def test_hashtag_cooccurrence_counts_distinct_posts(spark):
    posts = spark.createDataFrame(
        [(1, "#a #b #a"), (1, "#a #b #a"), (2, "#b #a #c"), (3, "#c"), (4, None)], "post_id long, text string")
    got = {(r.tag_a, r.tag_b, r.posts) for r in H.hashtag_cooccurrence(posts).collect()}
    assert got == {("#a", "#b", 2), ("#a", "#c", 1), ("#b", "#c", 1)}


LEXICON = S.Lexicon(stop=frozenset({"the", "a", "fine"}),
                    positive=frozenset({"good", "mixed", "fine"}),
                    negative=frozenset({"bad", "awful", "mixed"}))


@pytest.mark.parametrize("text, score", [
    ("Good good BAD", 1),
    ("good bad", None),
    ("good! #good café", None),
    ("the a", None),
    ("mixed", 1),
    ("fine", None),
    ("bad  bad awful", -3),
    ("good\n bad", -1),
])
def test_opinionated_posts_golden(spark, text, score):
    rows = S.opinionated_posts(_texts(spark, text), LEXICON, keep=("post_id",)).collect()
    assert [r.score for r in rows] == ([] if score is None else [score])


def test_score_keeps_neutral_and_empty_posts(spark):
    got = {r.post_id: r.score for r in S.score_sentiment(_texts(spark, "the a", "good bad", None), LEXICON).collect()}
    assert got == {0: 0, 1: 0}


def test_sentiment_report_line(spark):
    df = spark.createDataFrame([(1, "ab\ncd", 1), (2, "x" * 100, -3), (3, "é" * 90, 12)],
                               "post_id long, text string, score int")
    got = {r.post_id: r.line for r in S.sentiment_report(df).collect()}
    assert got[1] == "[  1 ] ab..."
    assert got[2] == "[ -3 ] " + "x" * 80 + "..."
    assert got[3] == "[ 12 ] " + "é" * 80 + "..."
    colored = df.select(score_line("score", "text", color=True).alias("l")).first().l
    assert colored.startswith("[ \u001b[32m 1\u001b[0m ] ")


def test_lexicon_audit_flags(spark):
    lex = spark.createDataFrame(
        [("good", "positive"), ("good", "positive"), ("Great", "positive"), ("mixed", "positive"),
         ("mixed", "negative"), ("and", "stop"), ("and", "positive"), ("", "stop")], "word string, list_name string")
    got = {(r.list_name, r.word, r.issue) for r in S.lexicon_audit(lex).collect()}
    assert got == {("positive", "good", "repeated"), ("positive", "Great", "unmatchable"),
                   ("positive", "mixed", "both_polarities"), ("negative", "mixed", "both_polarities"),
                   ("positive", "and", "stop_and_polar"), ("stop", "", "unmatchable")}


def test_normalize_words_drops_rather_than_cleans(spark):
    df = S.normalize_words(_texts(spark, "Good! good café GOOD x1 #tag a\tb end\n", None))
    rows = {r.post_id: r.words for r in df.collect()}
    assert rows == {0: ["good", "good"], 1: None}


def test_keyword_post_counts_once_per_keyword(spark):
    posts = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 5, 12, 0, 1, tzinfo=dt.timezone.utc), "Metro greve METRO"),
         (2, dt.datetime(2024, 3, 5, 12, 0, 2, tzinfo=dt.timezone.utc), "rer-metro"),
         (3, dt.datetime(2024, 3, 5, 12, 0, 30, tzinfo=dt.timezone.utc), None)],
        "post_id long, created_at timestamp, text string")
    got = {(r.keyword, r.posts) for r in H.keyword_post_counts(posts, ["metro", "greve", "rer"]).collect()}
    assert got == {("metro", 2), ("greve", 1), ("rer", 1)}


def test_score_expression_has_no_python(spark):
    df = S.opinionated_posts(_texts(spark, "good"), LEXICON, keep=("post_id",))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_large_word_lists_take_the_join_path_with_equal_results(spark, data_dir):
    from eventloom.operators import classify as C
    from eventloom.sources.tables import read_source

    posts = read_source(spark, data_dir, "posts")
    lexicons = read_source(spark, data_dir, "lexicons")
    literal = S.lexicon_for(lexicons)
    joined = S.lexicon_for(lexicons, max_entries=1)
    assert isinstance(literal, S.Lexicon) and isinstance(joined, S.LexiconTable)

    def rows(df):
        return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())

    assert rows(S.opinionated_posts(posts, literal)) == rows(S.opinionated_posts(posts, joined))
    assert rows(S.score_sentiment(posts, literal)) == rows(S.score_sentiment(posts, joined))
    assert rows(S.remove_stop_words(posts, literal)) == rows(S.remove_stop_words(posts, joined))
    assert rows(S.sentiment_by_hashtag(posts, literal)) == rows(S.sentiment_by_hashtag(posts, joined))
    features = ["post_id", "positive_words", "negative_words"]
    assert rows(C.with_features(posts, literal).select(features)) == rows(C.with_features(posts, joined).select(features))


def test_hive_text_records_parse_and_skip(spark):
    from eventloom.operators.validations import parse_hive_text_records

    sep = "\u0001"
    # Made-up warehouse text lines: a record, a record with a null, prose, a bad number.
    lines = spark.createDataFrame([(sep.join(["89", "Oyxc1T0c3K", "Bateau", "0", "8", "12:00", "4"]),),
                                   (sep.join(["5", "\\N", "Bus", "3", "\\N", "09:15", "1"]),),
                                   ("some prose line",),
                                   (sep.join(["x", "a", "Bus", "3", "1", "09:15", "1"]),)], "line string")
    got = [tuple(r) for r in parse_hive_text_records(lines).collect()]
    assert sorted(got, key=str) == sorted([(89, "Oyxc1T0c3K", "Bateau", 0, 8, "12:00", 4),
                                           (5, None, "Bus", 3, None, "09:15", 1)], key=str)
