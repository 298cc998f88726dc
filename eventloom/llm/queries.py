"""The corpus operators applied to whole tables: functions of (spark, data_dir).

``data_dir`` holds ``documents.parquet``, ``benchmark.parquet``, ``labels.parquet`` and
``pages.parquet``. Each function returns the columns that its reports need.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import cascade, decontaminate, licenses, packing, pitman_yor, repeats, rule_ensemble, search, secret_spans, simhash, toxicity, whitening, wrappers
from eventloom.sources.tables import read_source


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    return cascade.quality_report(read_source(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_source(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = decontaminate.report(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens.

    The tokenizer file is read from the folder in the environment variable TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(read_source(spark, data_dir, "documents"), tokenizer_file)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed patterns, and the places of all that were found."""
    documents = read_source(spark, data_dir, "documents")
    tagger = secret_spans.trained_tagger(documents)
    found = documents.select("doc_id", secret_spans.secret_spans(F.col("text"), tagger).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.report(read_source(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality classifier's score of every document; a fifth of the ids is held out from learning."""
    documents = read_source(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = rule_ensemble.trained_model(documents, read_source(spark, data_dir, "labels").where(~held_out))
    scores = rule_ensemble.scored(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.main_text(read_source(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language model's log probability of every document; a fifth of the ids is held out from learning."""
    documents = read_source(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    scores = pitman_yor.scored(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes that an earlier one has are gone."""
    kept = repeats.without_repeats(read_source(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity classifier's score of every document; a third of the ids is held out from learning."""
    documents = read_source(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    model = toxicity.trained_model(documents, read_source(spark, data_dir, "labels").where(~held_out))
    scores = toxicity.scored(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every complete embedding."""
    found = whitening.whitened(read_source(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return search.search(search.index(read_source(spark, data_dir, "documents")), read_source(spark, data_dir, "benchmark"))
