"""Hashtag extraction, windowed counts, ranking and trending reports.

A hashtag is a space-separated token starting with '#', kept exactly: case,
trailing punctuation and a bare '#' make distinct tags, and a tag repeated in
one post counts each time. Windows are half-open ``[start, end)`` intervals
aligned to 1970-01-01 UTC on an event-time column.

Plan shape: tag occurrences are aggregated per (window, tag) with map-side
partial aggregation, so a hot tag or a burst window costs one row per map
task. Ranking then needs only the aggregated counts, and a partial
``WindowGroupLimit`` keeps at most k rows per window from every map task
before the second shuffle. The number of distinct tags per window is a
separate, tiny aggregate joined to the top-k rows, so no task ever holds all
tags of a window. The counts are checkpointed so both branches read them
without recomputing them from the posts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.text import hashtags, keyword_pieces, matched_keywords, matches_any, normalize_keywords, tokens
from eventloom.operators.ranking import rank_within_groups
from eventloom.session import ensure_checkpoint_dir


def extract_hashtags(posts: DataFrame, text: str = "text", keep: Iterable[str] = ("post_id", "created_at")) -> DataFrame:
    """One row per hashtag occurrence: the kept columns and ``tag``."""
    keep = list(keep)
    return posts.select(*keep, F.explode(hashtags(tokens(text))).alias("tag"))


def _window(ts: str, size_s: int, slide_s: int | None) -> Column:
    if slide_s is None or slide_s == size_s:
        return F.window(ts, f"{size_s} seconds")
    return F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")


def windowed_counts(rows: DataFrame, key: str, ts: str, size_s: int, slide_s: int | None = None,
                    count_name: str = "n") -> DataFrame:
    """Occurrences of ``key`` per window: window_start, window_end, key, n."""
    return (
        rows.groupBy(_window(ts, size_s, slide_s).alias("w"), key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, count_name)
    )


def tumbling_tag_counts(tags: DataFrame, size_s: int = 25, ts: str = "created_at") -> DataFrame:
    """Tag occurrences per tumbling window."""
    return windowed_counts(tags, "tag", ts, size_s)


def sliding_tag_counts(tags: DataFrame, size_s: int = 50, slide_s: int = 25, ts: str = "created_at") -> DataFrame:
    """Tag occurrences over the last ``size_s`` seconds, every ``slide_s``."""
    return windowed_counts(tags, "tag", ts, size_s, slide_s)


def _rank_window(by: tuple[str, ...] = ("window_start",)) -> Window:
    # Descending count, then tag ascending; string order is UTF-8 byte order,
    # which is code point order.
    return Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("tag").asc())


def rank_tags(counts: DataFrame) -> DataFrame:
    """Every tag of every window with its rank 1..m, no gaps or ties.

    A window may hold most of the tags of a burst, so the full ranking does
    not send a window to one task: it uses a range-partitioned ranking.
    """
    return rank_within_groups(counts, "window_start", [F.col("n").desc(), F.col("tag").asc()])


def _top_rank(counts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return counts.withColumn("rank", F.row_number().over(_rank_window(by)).cast("int"))


def distinct_tags_per_window(counts: DataFrame) -> DataFrame:
    """Number of distinct tags in each window (the report's 'total').

    Each row of the counts is one tag of one window.
    """
    return (counts.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("distinct_tags")))


def top_tags(counts: DataFrame, k: int = 10, by: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """The k best-ranked tags of each window, with the window's distinct-tag total.

    ``by`` names the window's key columns. Filtering the row number lets
    Spark keep k rows per window in every task before the shuffle.
    """
    top = _top_rank(counts, by).where(F.col("rank") <= k)
    totals = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("distinct_tags"))
    return (top.join(totals, list(by))
            .select(*by, *[c for c in ("window_end", "tag", "n", "rank", "distinct_tags") if c not in by]))


def trending_hashtags(posts: DataFrame, size_s: int, slide_s: int | None = None, k: int = 10,
                      ts: str = "created_at", text: str = "text") -> DataFrame:
    """Top-k hashtags per window with the distinct-tag total of the window.

    The per-(window, tag) counts feed both the ranking and the totals. They
    are checkpointed once to the shared checkpoint folder, which is far
    cheaper than scanning and tokenising the posts a second time, and keeps
    the lineage of the two branches short.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    tags = extract_hashtags(posts, text=text, keep=[ts])
    counts = windowed_counts(tags, "tag", ts, size_s, slide_s).checkpoint()
    return top_tags(counts, k)


def multi_window_counts(tags: DataFrame, ts: str, sizes: list[tuple[int, int | None]]) -> DataFrame:
    """Tag occurrences per window for several window sizes in one pass.

    ``sizes`` holds (size, slide) pairs, slide None for tumbling windows; a
    slide must divide its size. Each occurrence expands into the start of
    every window containing it, tagged with its size, so one aggregation
    counts all sizes: window_seconds, window_start, window_end, tag, n.
    """
    us = F.unix_micros(F.col(ts))
    windows = []
    for size, slide in sizes:
        step = slide or size
        if size % step:
            raise ValueError(f"slide {step} does not divide window size {size}")
        last = us - F.pmod(us, F.lit(step * 1_000_000))
        for i in range(size // step):
            windows.append(F.struct(F.lit(size).alias("window_seconds"),
                                    (last - i * step * 1_000_000).alias("start_us")))
    expanded = tags.where(F.col(ts).isNotNull()).select("tag", F.explode(F.array(*windows)).alias("w"))
    counts = (expanded.groupBy(F.col("w.window_seconds").alias("window_seconds"),
                               F.col("w.start_us").alias("start_us"), "tag")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select(
        F.col("window_seconds").cast("int").alias("window_seconds"),
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.col("window_seconds") * 1_000_000).alias("window_end"),
        "tag", "n")


def trend_reports(posts: DataFrame, sizes: list[tuple[int, int | None]], k: int = 10,
                  ts: str = "created_at", text: str = "text") -> DataFrame:
    """Report lines for several window sizes from one pass over the posts.

    The counts of all sizes are checkpointed once and feed both the top-k
    ranking and the distinct-tag totals.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    tags = extract_hashtags(posts, text=text, keep=[ts])
    counts = multi_window_counts(tags, ts, sizes).checkpoint()
    top = top_tags(counts, k, by=("window_seconds", "window_start"))
    header = (top.where(F.col("rank") == 1)
              .select("window_seconds", "window_start", F.lit(0).cast("int").alias("line_no"),
                      F.format_string("Popular topics in last %d seconds (%d total):",
                                      F.col("window_seconds"), F.col("distinct_tags")).alias("line")))
    lines = top.select("window_seconds", "window_start", F.col("rank").cast("int").alias("line_no"),
                       F.format_string("%s (%d tweets)", F.col("tag"), F.col("n")).alias("line"))
    return header.unionByName(lines)


def trend_report(top: DataFrame, window_seconds: int) -> DataFrame:
    """Printed report lines for top-k rows of one window size.

    Per window, line 0 is 'Popular topics in last <s> seconds (<total> total):'
    and line r is '<tag> (<n> tweets)' for the tag of rank r.
    """
    header = (top.where(F.col("rank") == 1)
              .select(F.lit(window_seconds).cast("int").alias("window_seconds"), "window_start",
                      F.lit(0).cast("int").alias("line_no"),
                      F.format_string("Popular topics in last %d seconds (%d total):",
                                      F.lit(window_seconds), F.col("distinct_tags")).alias("line")))
    lines = top.select(F.lit(window_seconds).cast("int").alias("window_seconds"), "window_start",
                       F.col("rank").cast("int").alias("line_no"),
                       F.format_string("%s (%d tweets)", F.col("tag"), F.col("n")).alias("line"))
    return header.unionByName(lines)


def filter_keywords(posts: DataFrame, keywords: Iterable[str], text: str = "text") -> DataFrame:
    """Posts matching any keyword as a whole word, ignoring case; [] keeps all."""
    keywords = list(keywords)
    if not keywords:
        return posts
    return posts.where(matches_any(text, keywords))


def keyword_post_counts(posts: DataFrame, keywords: Iterable[str], size_s: int = 25,
                        ts: str = "created_at", text: str = "text") -> DataFrame:
    """Posts matching each keyword per tumbling window; a post counts once per keyword."""
    hits = posts.select(ts, F.explode(matched_keywords(text, keywords)).alias("keyword"))
    return (windowed_counts(hits, "keyword", ts, size_s, count_name="posts")
            .select("keyword", "window_start", "window_end", "posts"))


def distinct_post_tags(posts: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct post_id with the sorted set of its distinct tags."""
    tagged = posts.select("post_id", F.array_sort(F.array_distinct(hashtags(tokens(text)))).alias("tags"))
    # Copies of a post are identical, so (post_id, tags) rows repeat exactly.
    return tagged.where(F.size("tags") >= 1).distinct()


def hashtag_cooccurrence(posts: DataFrame, text: str = "text") -> DataFrame:
    """Per unordered pair of different tags, the distinct posts holding both.

    Pairs are formed inside each post from its own sorted tag set (the output
    itself is made of these pairs); posts are de-duplicated first so copies
    count once, and pair counts use partial aggregation.
    """
    per_post = distinct_post_tags(posts, text).where(F.size("tags") >= 2)
    firsts = per_post.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = firsts.select(
        "tag_a",
        F.explode(F.slice("tags", F.col("i") + 2, F.size("tags") - F.col("i") - 1)).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_bursts(tags: DataFrame, ts: str = "created_at", size_s: int = 25, history: int = 20,
                   factor: float = 5.0, min_n: int = 3) -> DataFrame:
    """Tags whose count in a window is at least ``factor`` times their recent mean.

    The baseline is the tag's mean count over the ``history`` windows before
    (missing windows count as zero). Counts are aggregated first, so the
    per-tag series has one row per window the tag appears in.
    """
    counts = windowed_counts(tags, "tag", ts, size_s).withColumn("start_us", F.unix_micros("window_start"))
    step = size_s * 1_000_000
    previous = Window.partitionBy("tag").orderBy("start_us").rangeBetween(-history * step, -step)
    scored = counts.withColumn("baseline", F.coalesce(F.sum("n").over(previous), F.lit(0)) / F.lit(float(history)))
    return (scored.where((F.col("n") >= min_n) & (F.col("n") >= F.col("baseline") * factor))
            .select("tag", "window_start", "window_end", "n", F.col("baseline").cast("double").alias("baseline")))


def keyword_suggestions(posts: DataFrame, keywords: Iterable[str], least_score: float = 3.84, text: str = "text") -> DataFrame:
    """(word, matching, others, score): words that are more frequent in posts matching the keywords than in the others.

    ``matching`` and ``others`` count the posts with the word on either side, ``score`` is the log-likelihood ratio of that difference
    (3.84: one chance in twenty). An empty entry in each post's word list counts the posts themselves, so one pass gives all figures.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    keywords = normalize_keywords(keywords)
    words = F.coalesce(F.array_distinct(F.filter(keyword_pieces(text), lambda w: w != "")), F.array().cast("array<string>"))
    per_post = posts.select("post_id", words.alias("words")).distinct()
    matches = F.exists("words", lambda w: w.isin(keywords)) if keywords else F.lit(False)
    counts = (per_post.select(matches.alias("matches"), F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
              .groupBy("word").agg(F.count(F.when(F.col("matches"), 1)).alias("matching"), F.count(F.when(~F.col("matches"), 1)).alias("others"))
              .checkpoint())
    m, n = counts.where(F.col("word") == "").select("matching", "others").first() or (0, 0)

    def part(observed: Column, side: int, having: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed * F.lit(float(m + n)) / (F.lit(float(side)) * having))).otherwise(0.0)

    a, b = F.col("matching"), F.col("others")
    score = 2 * (part(a, m, a + b) + part(b, n, a + b) + part(m - a, m, m + n - a - b) + part(n - b, n, m + n - a - b))
    exact = "decimal(19,0)"
    more = a.cast(exact) * F.lit(n).cast(exact) > b.cast(exact) * F.lit(m).cast(exact)
    return (counts.where((F.col("word") != "") & ~F.col("word").isin(keywords) & more)
            .withColumn("score", score).where(F.col("score") >= least_score))


def coordinated_accounts(posts: DataFrame, seconds: int = 10, min_posts: int = 2, text: str = "text") -> DataFrame:
    """(user_a, user_b, joint_a, joint_b, share): accounts that push the same hashtags within ``seconds`` of each other.

    A post is joint with another account that uses one of its tags at most ``seconds`` earlier or later; each account must have
    ``min_posts`` such posts. Time is cut into blocks of that length, and an account's use of a tag in a block is one row with its first
    and last instant: posts are compared with these rows instead of with each other. Accounts with too few tagged posts don't take part.
    """
    reach = int(seconds * 1_000_000)
    block_us = max(reach, 1)
    once = posts.select("post_id", "user_id", F.unix_micros("created_at").alias("us"), F.array_distinct(hashtags(tokens(text))).alias("tags")).distinct()
    totals = once.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.size("tags") > 0, 1)).alias("tagged"))
    active = totals.where(F.col("tagged") >= min_posts).select("user_id")
    uses = (once.where(F.size("tags") > 0).join(active, "user_id")
            .select("post_id", "user_id", "us", F.floor(F.col("us") / block_us).alias("block"), F.explode("tags").alias("tag")))
    spans = (uses.groupBy("tag", "block", F.col("user_id").alias("other")).agg(F.min("us").alias("first"), F.max("us").alias("last"))
             .select("tag", "other", "first", "last", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("block")))
    near = (F.col("first") <= F.col("us") + reach) & (F.col("last") >= F.col("us") - reach)
    joint = (uses.join(spans, ["tag", "block"]).where((F.col("user_id") != F.col("other")) & near)
             .select("user_id", "other", "post_id").distinct())
    own = F.col("user_id") < F.col("other")
    pairs = (joint.groupBy(F.least("user_id", "other").alias("user_a"), F.greatest("user_id", "other").alias("user_b"))
             .agg(F.count(F.when(own, 1)).alias("joint_a"), F.count(F.when(~own, 1)).alias("joint_b"))
             .where((F.col("joint_a") >= min_posts) & (F.col("joint_b") >= min_posts)))
    for side in "ab":
        pairs = pairs.join(totals.select(F.col("user_id").alias(f"user_{side}"), F.col("posts").alias(f"posts_{side}")), f"user_{side}")
    return pairs.select("user_a", "user_b", "joint_a", "joint_b",
                        ((F.col("joint_a") + F.col("joint_b")) / (F.col("posts_a") + F.col("posts_b"))).alias("share"))
