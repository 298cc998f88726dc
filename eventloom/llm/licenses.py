"""License phrases and notices in documents, found by voting for diagonals.

Hashes of all runs of k consecutive words are joined with those of the templates. A hit
at word i of the document and word j of the template votes for the diagonal i - j, which is
where the template would start. A diagonal with a vote from every run of the template is a
verbatim copy. Dropped or added words move the rest of a notice to a neighbouring diagonal, so the votes of
neighbours are merged, and the span they cover counts if enough of the notice is there
and it is about as long as the notice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.texts import plain_words, word_count


@dataclass(frozen=True)
class Template:
    """Words, in lower case without punctuation, that stand for a license. At most 60."""

    label: str
    words: str
    run: int


#: Names of licenses, found where their words stand next to each other.
PHRASES = (
    Template("gpl", "gnu general public license", 2),
    Template("apache", "apache license", 2),
    Template("cc-by", "cc by", 2),
    Template("mit", "mit license", 2),
)
#: Openings of the notices that licenses ask to be kept.
NOTICES = (
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                    "public license as published by the free software foundation", 4),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", 4),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                    "documentation files the software to deal in the software without restriction", 4),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
                    "the following conditions are met", 4),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", 4),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", 4),
    Template("gpl", "this work is licensed under the gnu general public license version 3", 4),
    Template("apache", "licensed under the apache license version 2 0", 4),
)
#: Diagonals this close belong to one copy with words added or dropped.
NEIGHBOURS = 6
#: Share of a notice's runs that must be found.
LEAST_FOUND = 0.6


def template_runs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """(template, label, verbatim, runs, length, size, words, at): every run of consecutive words of every template."""
    rows = []
    for n, t in enumerate(templates):
        words = t.words.split()
        runs = len(words) - t.run + 1
        if not 1 <= runs <= 60:
            raise ValueError(f"a template has {t.run} to {59 + t.run} words: {t.words}")
        rows += [(n, t.label, t in PHRASES, runs, len(words), t.run, words[i:i + t.run], i) for i in range(runs)]
    return spark.createDataFrame(rows, "template int, label string, verbatim boolean, runs int, length int, size int, words array<string>, at int")


def diagonals(documents: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Votes of every document for the places where a template may start, as a bit for each run."""
    runs = template_runs(documents.sparkSession, templates).withColumn("hash", F.xxhash64("words"))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), plain_words(F.col("text")).alias("all"))
    places = texts.select("doc_id", "text_key", "all", F.posexplode("all").alias("place", "first"))
    sizes = sorted({t.run for t in templates})
    hashed = places.select("doc_id", "text_key", "all", "place", F.explode(F.array(*[
        F.struct(F.lit(k).alias("size"), F.xxhash64(F.slice("all", F.col("place") + 1, k)).alias("hash")) for k in sizes])).alias("run"))
    hits = (hashed.join(F.broadcast(runs), (F.col("run.hash") == F.col("hash")) & (F.col("run.size") == runs["size"]))
            .where(F.slice("all", F.col("place") + 1, F.col("size")) == F.col("words")))
    return (hits.groupBy("doc_id", "text_key", "template", "label", "verbatim", "runs", "length", (F.col("place") - F.col("at")).alias("start"))
            .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes"),
                 F.min("place").alias("from"), F.max(F.col("place") + F.col("size")).alias("to")))


def spans(documents: DataFrame, templates: tuple[Template, ...] = (*PHRASES, *NOTICES)) -> DataFrame:
    """(doc_id, text_key, label, verbatim, from, to, found) of each copy of a template.

    ``from`` and ``to`` are word numbers from 0, the end exclusive; ``found`` is the share of the template's
    runs that are there; phrases count only verbatim. text_key is a hash of the text and tells
    rows of the same id apart; rows that repeat exactly count once.
    """
    one_text = Window.partitionBy("doc_id", "text_key", "template", "verbatim").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(one_text) > NEIGHBOURS, F.lit(True)) | F.col("verbatim")
    merged = (diagonals(documents, templates).withColumn("apart", apart.cast("int"))
              .withColumn("copy", F.sum("apart").over(one_text))
              .groupBy("doc_id", "text_key", "template", "label", "verbatim", "runs", "length", "copy")
              .agg((F.bit_count(F.bit_or("votes")) / F.col("runs")).alias("found"), F.min("from").alias("from"), F.max("to").alias("to")))
    long_enough = (F.col("to") - F.col("from")).between(F.col("length") * LEAST_FOUND, F.col("length") / LEAST_FOUND)
    return (merged.where(F.when(F.col("verbatim"), F.col("found") == 1).otherwise((F.col("found") >= LEAST_FOUND) & long_enough))
            .select("doc_id", "text_key", "label", "verbatim", "from", "to", "found"))


def report(documents: DataFrame, templates: tuple[Template, ...] = (*PHRASES, *NOTICES)) -> DataFrame:
    """One row for every row of ``documents``: its words, the places of phrases, and all labels.

    A null or empty text has no words and no labels. ``score`` is the largest share of a template found.
    """
    named = F.col("verbatim")

    def labels(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    found = (spans(documents, templates).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
             .agg(F.count(F.when(named, 1)).alias("n_base"), F.min(F.when(named, F.col("from"))).cast("long").alias("first_word"),
                  F.max(F.when(named, F.col("from"))).cast("long").alias("last_word"), labels(named).alias("base_labels"),
                  labels(F.lit(True)).alias("labels"), F.max("found").alias("score")))
    words = documents.select("doc_id", F.xxhash64("text").alias("text_key"), word_count(F.col("text").cast("binary")).alias("n_words"))
    return (words.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .drop("id", "key", "text_key").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
