"""Ranked word search over whole texts with bit-sliced signatures.

An index holds the documents in blocks of similar length. Each document sets a few bits for every term it has, and for
every term it has often; a block stores these bits in slices, one bit of all its documents each. Combining a term's slices
marks every document that may hold the term, and sometimes one that doesn't. The marks of an item's terms, weighted
and added up, are therefore an upper bound of each document's score. Documents whose bound can't reach the
best ones found so far are ruled out, and all others are scored exactly from their texts, which lie in the same row.
"""

from __future__ import annotations

import math
import zlib
from bisect import insort
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from eventloom.llm.texts import plain_words_of, stored

TOP = 20
#: A block ends at so many documents, or once their texts reach so many bytes.
BLOCK_DOCUMENTS, BLOCK_BYTES = 1_024, 1 << 18
#: Spark reads a stored index in portions of so many bytes, as its rows are large.
PORTION_BYTES = 1 << 23
#: Terms also set bits if a document has them at least so many times.
LEVELS = (1, 2, 3, 5)
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
BITS_PER_KEY = 8
#: Items are searched together until their texts reach so many bytes, which bounds what goes to the tasks.
ITEM_BYTES = 1 << 20
#: One block in so many is searched first, for scores that the best documents of all have to beat.
FIRST_SHARE = 16


def slice_numbers(hashes: np.ndarray, level: int, slices: int) -> np.ndarray:
    """The slices, one row for each hash function, that terms with these hashes have at a level."""
    own = hashes ^ np.uint32(level * 0x27D4EB2F & 0xFFFFFFFF)
    return np.stack([own * np.uint32(h) >> np.uint32(33 - slices.bit_length()) for h in HASHES])


def term_hashes(terms: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms))


def signatures(counts: list[Counter]) -> tuple[int, bytes]:
    """The number of slices for documents with these terms, and the slices one after another."""
    levels = []
    for c in counts:
        hashes, times = term_hashes(c), np.fromiter(c.values(), np.int64, len(c))
        levels.append([hashes[times >= level] for level in LEVELS])
    keys = max(sum(map(len, own)) for own in levels)
    slices = 1 << max(6, (keys * BITS_PER_KEY - 1).bit_length())
    bits = np.zeros((slices, len(counts)), np.uint8)
    for d, own in enumerate(levels):
        for level, hashes in zip(LEVELS, own):
            bits[slice_numbers(hashes, level, slices), d] = 1
    return slices, np.packbits(bits, axis=1).tobytes()


def index(documents: DataFrame) -> DataFrame:
    """The stored search index of ``documents``: (ids, sizes, texts, slices, signatures), a row for each block.

    Rows whose text is null or has no term are left out; repeated rows stay repeated.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            order = sorted((k for k, t in enumerate(texts) if t), key=lambda k: len(texts[k]))
            while order:
                places, counts, size = [], [], 0
                while order and len(places) < BLOCK_DOCUMENTS and size < BLOCK_BYTES:
                    k = order.pop()
                    if words := plain_words_of(texts[k]):
                        places.append(k)
                        counts.append(Counter(words))
                        size += len(texts[k])
                if places:
                    slices, bits = signatures(counts)
                    ends = pa.array([0, len(places)], pa.int32())
                    columns = (batch.column(0).take(pa.array(places)), pa.array([c.total() for c in counts], pa.int64()),
                               pa.array([texts[k] for k in places], pa.binary()))
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.ListArray.from_arrays(ends, c) for c in columns), pa.array([slices], pa.int32()), pa.array([bits], pa.binary())],
                        ["ids", "sizes", "texts", "slices", "signatures"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("binary"))
    return stored(rows.mapInArrow(blocks, f"ids array<{kind}>, sizes array<long>, texts array<binary>, slices int, signatures binary"),
                  "search-index", **{"parquet.block.size": PORTION_BYTES})


@dataclass(frozen=True)
class Terms:
    """The terms of the items that are searched together, and what the score takes from the whole index.

    ``items`` holds the places and the weights of each item's different terms; a repeated term weighs as often as it stands there.
    """

    terms: list[bytes]
    items: list[tuple[np.ndarray, np.ndarray]]
    documents: int
    words: int

    def shortness(self, size):
        """How much a document's length, in terms, lowers its score."""
        return 75 + 25 * size * self.documents // self.words


def gain(times, shortness):
    """What a term that a document has so many times adds to its score, for each unit of weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * shortness)


def item_terms(blocks: DataFrame, texts: list[bytes | None]) -> Terms:
    """Look up how many documents hold each term of ``texts``; terms that none holds are dropped."""
    counted = [Counter(plain_words_of(t)) for t in texts]
    wanted = frozenset(t for c in counted for t in c)

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).flatten():
                documents.update(wanted.intersection(plain_words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(documents), pa.binary()), pa.array(list(documents.values()), pa.int64())], ["term", "n"])

    found = blocks.select("texts").mapInArrow(holding, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    documents = {bytes(r["term"]): r["n"] for r in found.collect()}
    n, words = blocks.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)),
                          F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(1))).first()
    places = {t: k for k, t in enumerate(sorted(documents))}
    weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in documents.items()}
    items = []
    for c in counted:
        own = [t for t in c if t in places]
        items.append((np.array([places[t] for t in own], np.int64), np.array([c[t] * weights[t] for t in own], np.float64)))
    return Terms(list(places), items, n, words)


def best_of_blocks(blocks: DataFrame, terms: Terms, top: int, to_beat: dict[int, tuple]) -> DataFrame:
    """(item, score, doc_id): the best documents of each task, whole numbers for items.

    A document is named by (-score, id is null, id), so the smaller the name, the better. ``to_beat`` has the name of the
    last document that can still be among the best for an item, if known.
    """
    hashes = term_hashes(terms.terms)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in terms.items]
        kind = None
        for batch in batches:
            kind = batch.column(0).type.value_type
            for ids, sizes, texts, slices, bits in zip(*batch.columns):
                ids, sizes, texts, slices = ids.as_py(), np.array(sizes.as_py()), texts.values, slices.as_py()
                rows = np.frombuffer(bits.as_buffer(), np.uint8).reshape(slices, -1)
                marks = np.stack([np.bitwise_and.reduce(rows[slice_numbers(hashes, level, slices)]) for level in LEVELS])
                shortness = terms.shortness(sizes)
                # Who has a term often enough for one level, but not for the next, has it once less than that at most.
                most = [gain(n - 1, shortness) for n in LEVELS[1:]] + [gain(np.maximum(sizes, LEVELS[-1]), shortness)]
                steps = np.diff(most, axis=0, prepend=0)
                counts: dict[int, Counter] = {}
                for item, (places, weights) in enumerate(terms.items):
                    if not len(places):
                        continue
                    bounds = (steps * (weights @ np.unpackbits(marks[:, places], axis=2, count=len(ids)))).sum(axis=0)
                    last = best[item][top - 1] if len(best[item]) == top else (0,)
                    last = min(last, to_beat.get(item, last))
                    likely = np.flatnonzero((bounds > 0) & (bounds >= -last[0]))
                    for d in likely[np.argsort(-bounds[likely], kind="stable")].tolist():
                        name = ids[d] is None, ids[d]
                        if -bounds[d] > last[0]:
                            break
                        if (-bounds[d], *name) > last and len(last) > 1:
                            continue
                        if d not in counts:
                            counts[d] = Counter(plain_words_of(texts[d].as_py()))
                        own, short = counts[d], int(shortness[d])
                        score = sum(int(w) * gain(own[t], short) for k, w in zip(places.tolist(), weights) if (t := terms.terms[k]) in own)
                        found = -score, *name
                        if score and (found <= last or len(last) == 1):
                            insort(best[item], found)
                            del best[item][top:]
                            if len(best[item]) == top:
                                last = min(last, best[item][-1])
        if kind is not None:
            rows = [(item, -found[0], found[2]) for item, own in enumerate(best) for found in own]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                                              pa.array([r[2] for r in rows], kind)], ["item", "score", "doc_id"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return ranked(blocks.mapInArrow(searched, f"item int, score long, doc_id {kind}"), top)


def ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def together(items: DataFrame) -> Iterator[list[Row]]:
    """The items in groups whose texts are of bounded size altogether."""
    group, size = [], 0
    for item in items.toLocalIterator():
        group.append(item)
        size += len(item["text"] or b"")
        if size >= ITEM_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def search(blocks: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for the text of every item.

    ``blocks`` is an ``index``. A rare term weighs more than a common one, a term found again adds less than before, and
    long documents score lower. Equal scores go by ascending doc_id, nulls last. Items
    that are equal in id and text count once; those without a term in any document give no rows.
    """
    texts = items.select("item_id", F.col("text").cast("binary")).distinct()
    parts = []
    for group in together(texts):
        terms = item_terms(blocks, [r["text"] for r in group])
        first = best_of_blocks(blocks.where(F.pmod(F.xxhash64("ids"), F.lit(FIRST_SHARE)) == 0), terms, top, {})
        to_beat = {r["item"]: (-r["score"], r["doc_id"] is None, r["doc_id"]) for r in first.where(F.col("rank") == top).collect()}
        names = blocks.sparkSession.createDataFrame([(k, r["item_id"]) for k, r in enumerate(group)],
                                                    f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = best_of_blocks(blocks, terms, top, to_beat).join(F.broadcast(names), "item")
        parts.append(stored(found.select("item_id", "rank", "doc_id", "score"), "search-results"))
    if not parts:
        kinds = items.schema["item_id"].dataType.simpleString(), blocks.schema["ids"].dataType.elementType.simpleString()
        return blocks.sparkSession.createDataFrame([], f"item_id {kinds[0]}, rank int, doc_id {kinds[1]}, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found
