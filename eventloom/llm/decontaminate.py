"""Finding benchmark passages in documents by a prefix-filtered join.

Every window of consecutive item words is a set of words that a document must
contain in full, so a document that lacks the window's rarest word can't hold it.
Benchmark words are counted over all documents, each window is filed under its rarest
word (its necessary prefix), and only places of these words in documents
are joined. A place survives if the window fits between the document's first and
last word there, and counts if all words of the window are the same.

The windows are broadcast in blocks of bounded size, and each block is looked up in
all documents. A larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import plain_words, plain_words_of, stored, word_count

WINDOW = 10
#: Windows that are broadcast at a time: some 50 MB.
BLOCK_WINDOWS = 100_000
#: Different words that a task counts before it passes their counts on.
COUNTED_WORDS = 500_000


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, words): windows of each item; an item of fewer words is one window."""
    words = benchmark.select(F.col("item_id").cast("string"), plain_words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1))
    return words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words")).distinct()


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, count) over all texts."""
    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(plain_words_of(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    partial = documents.select(F.col("text").cast("binary")).mapInArrow(counted, "word binary, count long")
    return partial.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("count").alias("count"))


def under_rarest_word(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each window's rarest word over all documents, and the words that stand before it."""
    vocabulary = windows.select(F.explode("words").alias("word")).distinct()
    found = word_counts(documents).join(vocabulary, "word")
    placed = windows.select("item_id", "words", F.posexplode("words").alias("before", "word"))
    rank = F.struct(F.coalesce("count", F.lit(0)), "word", "before")
    rarest = placed.join(found, "word", "left").groupBy("item_id", "words").agg(F.min(rank).alias("rarest"))
    return rarest.select("item_id", "words", F.col("rarest.word").alias("word"), F.col("rarest.before").alias("before"))


def occurrences(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, start, end): for each document the places of windows, and apart from them their items."""
    places: dict[bytes, set[tuple[int, int]]] = {}
    items: dict[bytes, list[str]] = {}
    for row in windows.select("item_id", F.array_join("words", " ").alias("words"), F.size("words").alias("size"), "word", "before").toLocalIterator():
        places.setdefault(row["word"].encode(), set()).add((row["before"], row["size"]))
        items.setdefault(row["words"].encode(), []).append(row["item_id"])
    shared = documents.sparkSession.sparkContext.broadcast((places, items))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, items = shared.value
        for batch in batches:
            rows: list[tuple] = []
            for n, text in enumerate(batch.column(2)):
                words = plain_words_of(text.as_py())
                if places.keys().isdisjoint(words):
                    continue
                held = set()
                for at in [i for i, word in enumerate(words) if word in places]:
                    for before, size in places[words[at]]:
                        start = at - before
                        if start >= 0 and start + size <= len(words) and (window := b" ".join(words[start:start + size])) in items:
                            held.add(window)
                            rows.append((n, None, start, start + size))
                rows += [(n, item, None, None) for item in {i for window in held for i in items[window]}]
            own = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own), batch.column(1).take(own), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.int32())],
                ["doc_id", "text_key", "item_id", "start", "end"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")).mapInArrow(
        found, f"doc_id {kind}, text_key long, item_id string, start int, end int")


def _covered(places: Column) -> Column:
    """Words covered by a sorted array of (start, end)."""
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(places, nothing, lambda done, x: F.struct(
        (done["words"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], done["end"]))).alias("words"),
        F.greatest(done["end"], x["end"]).alias("end")))["words"]


def contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, n_hit, items) of each document that holds a benchmark window.

    n_hit counts the document's words inside any occurrence, items lists the item ids as sorted
    strings. Rows that repeat exactly give one row; text_key is a hash
    of the text and tells rows of the same id apart. Null texts have no words, items
    without an id are ignored, and an empty benchmark finds nothing.
    """
    windows = stored(under_rarest_word(item_windows(benchmark.where("item_id IS NOT NULL"), window), documents), "windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    block = F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks))
    hits = reduce(DataFrame.unionByName, (occurrences(documents, windows.where(block == b)) for b in range(blocks)))
    places = F.sort_array(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end"))))
    return (hits.groupBy("doc_id", "text_key")
            .agg(_covered(places).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items")))


def report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``documents``, repeated ones included."""
    found = contaminated(documents, benchmark, window).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    words = documents.select("doc_id", F.xxhash64("text").alias("text_key"), word_count(F.col("text").cast("binary")).alias("n_words"))
    return (words.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark window, with all their columns."""
    found = contaminated(documents, benchmark, window).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    keyed = documents.withColumn("__text", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__key"))
    return keyed.join(found, same, "left_anti").select(*documents.columns)
