"""Jobs over the post stream table (``posts``) and its word lists (``lexicons``).

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected except the checked, fixed-size word lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.timekeys import floor_to, seconds_between
from eventloom.operators import classify as C
from eventloom.operators.frequent import frequent_items
from eventloom.operators import graph as G
from eventloom.operators import hashtags as H
from eventloom.operators import sentiment as S
from eventloom.operators import words as W
from eventloom.session import ensure_checkpoint_dir
from eventloom.sources.tables import read_source

JOBS = (
    "tokenize", "tokenize_exploded", "extract_hashtags", "word_count", "tumbling_tag_counts",
    "sliding_tag_counts", "rank_tags", "distinct_tags_per_window", "trending_hashtags_tumbling",
    "trending_hashtags_sliding", "trend_report", "keyword_trending_hashtags", "filter_keywords",
    "keyword_post_counts", "hashtag_cooccurrence", "late_posts", "normalize_words", "remove_stop_words",
    "score_sentiment", "opinionated_posts", "sentiment_report", "sentiment_by_window", "sentiment_by_hashtag",
    "load_lexicon", "lexicon_audit", "lexicon_from_labels", "approx_distinct_users_per_hour",
    "approx_top_hashtags", "hashtag_communities", "post_sentiment_classifier", "hashtag_bursts", "landed_word_index",
    "keyword_suggestions", "coordinated_accounts",
)

TRACKED_KEYWORDS = ("metro", "greve")
WINDOW_KEYWORDS = ("metro", "greve", "rer")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "posts")


def _lexicon(spark: SparkSession, data_dir: str) -> S.Lexicon | S.LexiconTable:
    return S.lexicon_for(read_source(spark, data_dir, "lexicons"))


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.extract_hashtags(_posts(spark, data_dir), keep=["post_id", "created_at"])


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's space-separated tokens, in order (null for null text)."""
    return W.tokenize(_posts(spark, data_dir))


def tokenize_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each post with its 0-based position."""
    return W.tokenize_exploded(_posts(spark, data_dir))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag occurrence with the post's id and time."""
    return _tags(spark, data_dir)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each raw token per post language (null language is a group)."""
    return W.word_count(_posts(spark, data_dir), "text", by=["lang"]).select("lang", "word", "n")


def tumbling_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per 25-second window."""
    return H.tumbling_tag_counts(_tags(spark, data_dir), 25)


def sliding_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences over the last 50 seconds, every 25 seconds."""
    return H.sliding_tag_counts(_tags(spark, data_dir), 50, 25)


def rank_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag of every 25-second window, ranked by count then tag."""
    return H.rank_tags(H.tumbling_tag_counts(_tags(spark, data_dir), 25))


def distinct_tags_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hashtags per 50-second window sliding by 25 seconds."""
    return H.distinct_tags_per_window(H.sliding_tag_counts(_tags(spark, data_dir), 50, 25))


def trending_hashtags_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags per 25-second window with the window's distinct-tag total."""
    return H.trending_hashtags(_posts(spark, data_dir), 25, None, k=10)


def trending_hashtags_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags per 50-second window sliding by 25 seconds, with totals."""
    return H.trending_hashtags(_posts(spark, data_dir), 50, 25, k=10)


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines for 25-second tumbling and 50-second sliding windows, in one pass."""
    return H.trend_reports(_posts(spark, data_dir), [(25, None), (50, 25)], k=10)


def keyword_trending_hashtags(spark: SparkSession, data_dir: str,
                              keywords: Sequence[str] = TRACKED_KEYWORDS) -> DataFrame:
    """Trending hashtags (50 s every 25 s) among posts matching the keywords."""
    posts = H.filter_keywords(_posts(spark, data_dir), keywords)
    return H.trending_hashtags(posts, 50, 25, k=10)


def filter_keywords(spark: SparkSession, data_dir: str,
                    keywords: Sequence[str] = TRACKED_KEYWORDS) -> DataFrame:
    """Posts whose text holds any keyword as a whole word, ignoring case."""
    return H.filter_keywords(_posts(spark, data_dir), keywords).select("post_id", "text")


def keyword_post_counts(spark: SparkSession, data_dir: str,
                        keywords: Sequence[str] = WINDOW_KEYWORDS) -> DataFrame:
    """Posts matching each keyword per 25-second window."""
    return H.keyword_post_counts(_posts(spark, data_dir), keywords, 25)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts holding each pair of different hashtags."""
    return H.hashtag_cooccurrence(_posts(spark, data_dir))


def late_posts(spark: SparkSession, data_dir: str, threshold_s: float = 30.0) -> DataFrame:
    """Posts that reached the stream more than 30 seconds after they were written."""
    posts = _posts(spark, data_dir).select("post_id", "created_at", "received_at")
    delayed = posts.withColumn("delay_seconds", seconds_between("created_at", "received_at"))
    return delayed.where(F.col("delay_seconds") > threshold_s).distinct()


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's lower-cased tokens made wholly of ASCII a-z."""
    return S.normalize_words(_posts(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's normalised words without stop words, for posts with a word left."""
    return S.remove_stop_words(_posts(spark, data_dir), _lexicon(spark, data_dir))


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment score of every post with text: positive words minus negative words."""
    return S.score_sentiment(_posts(spark, data_dir), _lexicon(spark, data_dir))


def opinionated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-neutral posts with their original text and score."""
    return S.opinionated_posts(_posts(spark, data_dir), _lexicon(spark, data_dir))


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable line per non-neutral post: '[ score ] start of first line...'."""
    return S.sentiment_report(opinionated_posts(spark, data_dir))


def sentiment_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative posts and the score total per 25-second window."""
    return S.sentiment_by_window(_posts(spark, data_dir), _lexicon(spark, data_dir), 25)


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts using each hashtag and their mean sentiment score."""
    return S.sentiment_by_hashtag(_posts(spark, data_dir), _lexicon(spark, data_dir))


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct lines of each word list, untrimmed and case kept."""
    return S.load_lexicon(read_source(spark, data_dir, "lexicons"))


def lexicon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-list entries that can never match, repeat, or sit in conflicting lists."""
    return S.lexicon_audit(read_source(spark, data_dir, "lexicons"))


def lexicon_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose mean rating over rated posts leans clearly positive or negative."""
    return S.lexicon_from_labels(_posts(spark, data_dir))


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posting accounts per hour, estimated with HyperLogLog++ (1% RSD)."""
    posts = _posts(spark, data_dir)
    return (posts.groupBy(floor_to("created_at", 3600).alias("hour_start"))
            .agg(F.approx_count_distinct("user_id", 0.01).cast("double").alias("users_est")))


def approx_top_hashtags(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Hashtags holding at least ``share`` of all tag occurrences, with counts.

    One pass over the posts with a summary of bounded size per task (see operators.frequent).
    """
    top = frequent_items(_tags(spark, data_dir), "tag", share)
    return top.select(F.col("item").alias("tag"), "n_est")


def hashtag_communities(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    """Tags linked by at least ``min_posts`` shared posts, grouped into components."""
    pairs = H.hashtag_cooccurrence(_posts(spark, data_dir)).where(F.col("posts") >= min_posts)
    components = G.connected_components(pairs, "tag_a", "tag_b")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (components.join(sizes, "component")
            .select(F.col("vertex").alias("tag"), F.col("component").alias("community"), "size"))


def post_sentiment_classifier(spark: SparkSession, data_dir: str, report=print) -> DataFrame:
    """Predicted sentiment of every post with text, from a model of rated posts.

    Posts whose post_id is a multiple of 5 are held out from training; the
    accuracy on the rated ones among them is reported. Features are computed
    per row and copies of a post are dropped on the small feature rows, so
    the post text is never shuffled.
    """
    posts = _posts(spark, data_dir).where(F.col("text").isNotNull() & (F.col("text") != ""))
    ensure_checkpoint_dir(spark)
    featured = (C.with_features(posts, _lexicon(spark, data_dir))
                .select("post_id", "sentiment_label", *C.FEATURES).distinct()
                .checkpoint())
    held_out = F.pmod(F.col("post_id"), F.lit(5)) == 0
    model = C.train_sentiment(featured, held_out)
    if report:
        report(f"held-out accuracy: {model.held_out_accuracy}")
    return C.predict_sentiment(model, featured)


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags at least five times as frequent in a 25-second window as over the 20 before."""
    return H.hashtag_bursts(_tags(spark, data_dir))


def landed_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each landed text file, weighed by how typical they are of it."""
    return W.word_index(read_source(spark, data_dir, "landed_lines"))


def keyword_suggestions(spark: SparkSession, data_dir: str, keywords: Sequence[str] = TRACKED_KEYWORDS) -> DataFrame:
    """Words that stand clearly more often in posts matching the keywords than in others: further keywords to track."""
    return H.keyword_suggestions(_posts(spark, data_dir), keywords)


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that repeatedly use the same hashtags within seconds of each other, to tell campaigns from trends."""
    return H.coordinated_accounts(_posts(spark, data_dir))
