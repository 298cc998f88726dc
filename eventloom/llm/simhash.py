"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint has bit i set if more than half of the document's shingle hashes
have it. Documents are linked if their fingerprints differ in at most
``radius`` bits, and every document gets the smallest id it can reach.

The 64 bits are cut into blocks. Fingerprints within the radius agree on all
blocks but ``radius`` of them, so each fingerprint is filed once for every choice of
``radius`` blocks to leave out, under the bits of the others. With eight-bit blocks and a radius
of 2 a bucket can hold at most 2^16 fingerprints, however large the corpus: the
bound comes from the number of free bits, so no bucket is capped or dropped. Copies
share a fingerprint and are filed once.

Inside a bucket the fingerprints are stored as vertical bit planes, and
one is compared with all others at once: the planes that differ are added up in
carry-save counters, and the comparison stops as soon as every counter is past the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.texts import stored
from eventloom.operators.graph import connected_components

BITS = 64
BLOCK_BITS = 8
HASH_SEED = 42
#: Shingle hashes whose bits are counted at a time.
COUNTED_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle + 1))
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), COUNTED_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), HASH_SEED)
                  for i in starts[first:first + COUNTED_AT_ONCE]]
        counts += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts)).view(">i8")[0])


def within_radius(planes: list[int], everyone: int, value: int, radius: int) -> int:
    """The set of fingerprints, as a bit mask, at most ``radius`` bits from ``value``.

    Bit k of ``planes[b]`` is bit b of fingerprint k. ``counters[d]`` marks the
    fingerprints that differ in more than d of the planes seen so far.
    """
    counters = [0] * (radius + 1)
    for b, plane in enumerate(planes):
        carry = plane ^ (everyone if value >> b & 1 else 0)
        for d in range(radius + 1):
            counters[d], carry = counters[d] | carry, counters[d] & carry
        if counters[radius] == everyone:
            return 0
    return everyone & ~counters[radius]


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly the fingerprints that chains of close ones connect."""
    first = values[0]
    free = 0
    for v in values:
        free |= (v ^ first) & (1 << BITS) - 1
    bits = [b for b in range(BITS) if free >> b & 1]
    table = np.array([[v >> b & 1 for b in bits] for v in values], np.uint8)
    planes = [int.from_bytes(np.packbits(table[:, b], bitorder="little").tobytes(), "little") for b in range(len(bits))]
    own = [sum(int(x) << b for b, x in enumerate(row)) for row in table]
    waiting, links = (1 << len(values)) - 1, []
    while waiting:
        start = waiting.bit_length() - 1
        waiting &= ~(1 << start)
        reached = [start]
        while reached and waiting:
            k = reached.pop()
            close = within_radius(planes, (1 << len(values)) - 1, own[k], radius) & waiting
            waiting &= ~close
            while close:
                near = close.bit_length() - 1
                close &= ~(1 << near)
                reached.append(near)
                links.append((values[k], values[near]))
    return links


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row; text_key is a hash of the text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], ["doc_id", "text_key", "fingerprint"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {kind}, text_key long, fingerprint long")


def near_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b): links that connect the values of the column ``fingerprint`` within the radius."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for bucket in batch.column(0) for x in spanning_links(bucket.as_py(), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[side] for x in links], pa.int64()) for side in (0, 1)], ["a", "b"])

    blocks = range(BITS // BLOCK_BITS)
    keys = []
    for n, free in enumerate(combinations(blocks, radius)):
        mask = sum(((1 << BLOCK_BITS) - 1) << BLOCK_BITS * b for b in blocks if b not in free)
        signed = mask - (1 << BITS) if mask >> BITS - 1 else mask
        keys.append(F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    buckets = (distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
               .groupBy("key.choice", "key.bits").agg(F.collect_list("fingerprint").alias("members"))
               .where(F.size("members") > 1).select("members"))
    return buckets.mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id) for every row of ``documents``.

    Words are lower-cased in A-Z and split at ASCII white space; a text of fewer words than a
    shingle is one shingle. Null, empty and blank texts have fingerprint 0 and link like
    any other. component_id is the smallest doc_id reachable, null only if no
    document of the group has an id. Repeated rows stay repeated; an empty table
    gives an empty result.
    """
    marked = stored(fingerprints(documents, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    groups = (connected_components(near_links(distinct, radius), "a", "b")
              .withColumnsRenamed({"vertex": "fingerprint", "component": "group"}))
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = grouped.groupBy("group").agg(F.min("smallest").alias("component_id"))
    component = grouped.join(smallest, "group").select("fingerprint", "component_id", "group")
    return marked.join(component, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "group")


def one_of_each_group(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, that of the smallest id.

    Null ids come last; equal ids are told apart by their texts, and of rows
    that repeat exactly one stays. All columns are kept as they are.
    """
    found = near_duplicates(documents, shingle, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = found.groupBy("group").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("__id"), F.col("first.text_key").alias("__key"))
    keyed = documents.withColumn("__text", F.xxhash64("text"))
    same = Window.partitionBy("__key", "__id").orderBy("__key", "__id")
    kept = keyed.join(first, (F.col("__text") == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    return kept.withColumn("__nth", F.row_number().over(same)).where("__nth = 1").select(*documents.columns)
