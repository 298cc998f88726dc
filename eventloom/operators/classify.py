"""A post sentiment classifier trained on rated posts with Spark ML.

Features are the post's counts of positive and negative words (after the
same normalisation and stop-word removal as the lexicon score). A
multinomial logistic regression learns from the rated posts where those
counts should cut between negative, neutral and positive, which beats both
the raw score sign and a hashed bag of words on held-out rated posts.
Feature extraction is a per-row expression and training aggregates
gradients across the cluster; only the six coefficients and three
intercepts live on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import plain_words, tokens, without
from eventloom.operators.sentiment import Lexicon, LexiconTable


@dataclass
class SentimentModel:
    model: PipelineModel
    held_out_accuracy: float | None


def with_features(posts: DataFrame, lexicon: Lexicon | LexiconTable, text: str = "text") -> DataFrame:
    """Adds ``positive_words`` and ``negative_words`` (a word in both is positive)."""
    if isinstance(lexicon, LexiconTable):
        return _joined_features(posts, lexicon, text)
    positive = sorted(lexicon.positive)
    negative = sorted(set(lexicon.negative) - set(lexicon.positive))
    words = without(plain_words(tokens(text)), lexicon.stop)

    def count_in(values: list[str]) -> Column:
        if not values:
            return F.lit(0.0)
        return F.coalesce(F.size(F.filter(words, lambda w: w.isin(values))).cast("double"), F.lit(0.0))

    return posts.withColumn("positive_words", count_in(positive)).withColumn("negative_words", count_in(negative))


def _joined_features(posts: DataFrame, lexicon: LexiconTable, text: str) -> DataFrame:
    words = (posts.select("post_id", text).distinct()
             .select("post_id", text, F.explode(plain_words(tokens(text))).alias("word")))
    flagged = words.join(lexicon.flags, "word").where(~F.col("is_stop"))
    counts = flagged.groupBy("post_id", text).agg(
        F.sum(F.col("is_positive").cast("double")).alias("positive_words"),
        F.sum((F.col("is_negative") & ~F.col("is_positive")).cast("double")).alias("negative_words"))
    joined = posts.join(counts, ["post_id", text], "left")
    return joined.fillna(0.0, ["positive_words", "negative_words"])


def _pipeline(reg: float, max_iter: int) -> Pipeline:
    assemble = VectorAssembler(inputCols=["positive_words", "negative_words"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                            regParam=reg, maxIter=max_iter)
    return Pipeline(stages=[assemble, lr])


FEATURES = ["positive_words", "negative_words"]


def train_sentiment(featured: DataFrame, held_out: Column, label: str = "sentiment_label",
                    reg: float = 0.0, max_iter: int = 50) -> SentimentModel:
    """Fit on rated rows outside ``held_out``; measure accuracy on rated held-out rows.

    ``featured`` holds the feature columns of ``with_features`` and the label.
    """
    rated = (featured.where(F.col(label).isNotNull())
             .withColumn("label_index", (F.col(label) + 1).cast("double")))
    model = _pipeline(reg, max_iter).fit(rated.where(~held_out))
    scored = model.transform(rated.where(held_out))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label_index")).cast("double"))).first()[0]
    return SentimentModel(model, acc)


def predict_sentiment(model: SentimentModel, featured: DataFrame) -> DataFrame:
    """post_id and predicted sentiment in {-1, 0, 1} for every featured row."""
    scored = model.model.transform(featured)
    return scored.select("post_id", (F.col("prediction") - 1).cast("int").alias("predicted"))
