"""Removing passages that an earlier document already has, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller id.
The decision comes from longest-previous-factor values: in suffix order the longest match of a suffix with an earlier
document is with the nearest earlier one before or after it. Ties are kept in document order, so all
suffixes that match in ``length`` bytes stand together and the first of them is the earliest document.

No task sorts the suffixes of the whole corpus. A window of ``length`` bytes is filed under the smallest hash of
the short strings in it, so equal windows meet in one place, and neighbours that share this
anchor travel as one stretch of text. First only the anchors are counted; just the
stretches whose anchor occurs in different texts are then sent and sorted. Exact copies of a text need neither: all of their
bytes go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.texts import stored

LENGTH = 50
#: Bytes of the short strings that are hashed: shorter ones meet by chance, longer ones make more stretches.
SEED_BYTES = 16
#: Bytes of a text that are looked at together, and windows that a stretch has at most.
BLOCK, LONGEST_STRETCH = 1 << 20, 4096
#: Windows that a task sorts at a time.
SORTED_AT_ONCE = 400_000
LAST_ID = (1 << 63) - 1


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchors, starts, ends): runs of windows with the same anchor, by the windows' first bytes, the end exclusive."""
    for at in range(0, max(0, len(text) - length + 1), BLOCK):
        b = np.frombuffer(text, np.uint8, min(BLOCK + length - 1, len(text) - at), at).astype(np.uint64)
        two = b[:-1] | b[1:] << np.uint64(8)
        four = two[:-2] | two[2:] << np.uint64(16)
        eight = four[:-4] | four[4:] << np.uint64(32)
        with np.errstate(over="ignore"):
            lowest = eight[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
            lowest = (lowest ^ lowest >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            lowest ^= lowest >> np.uint64(32)
        wide, seen = length - SEED_BYTES + 1, 1
        while seen < wide:
            step = min(seen, wide - seen)
            lowest, seen = np.minimum(lowest[:-step], lowest[step:]), seen + step
        new = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, [len(lowest)]])
        cuts = np.unique(np.concatenate([new, np.arange(0, len(lowest), LONGEST_STRETCH)]))
        yield lowest[cuts[:-1]].view(np.int64), cuts[:-1] + at, cuts[1:] + at


def earlier_matches(texts: list[bytes], documents: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of every stretch: the stretch, the place in it, and whether an earlier document has it too.

    ``documents`` must not decrease.
    """
    sizes = np.array([len(t) - length + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"".join(texts), np.uint8), length)
    suffixes = windows[np.arange(len(owner)) + owner * (length - 1)].view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    start = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    first = documents[owner[order[start]]][np.cumsum(start) - 1]
    matched = np.empty(len(owner), bool)
    matched[order] = documents[owner[order]] > first
    return owner, place, matched


def anchors(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, text_key), once for each text."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_numpy(), batch.column(1)):
                for hashes, _, _ in stretches(text.as_py() or b"", length):
                    own = np.unique(hashes)
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), key))], ["anchor", "text_key"])

    return texts.select("text_key", "bytes").mapInArrow(found, "anchor long, text_key long")


def shared_stretches(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, rank, text_key, start, stretch) for ``texts`` with the column ``shared``, the anchors to send."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank, key, text, shared in zip(*(batch.column(i) for i in range(4))):
                data = text.as_py()
                wanted = shared.values.to_numpy()
                for hashes, starts, ends in stretches(data, length):
                    some = np.flatnonzero(np.isin(hashes, wanted))
                    pieces = [data[a:b + length - 1] for a, b in zip(starts[some].tolist(), ends[some].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[some]), pa.array([rank.as_py()] * len(some), pa.int64()), pa.array([key.as_py()] * len(some), pa.int64()),
                         pa.array(starts[some]), pa.array(pieces, pa.binary())], ["anchor", "rank", "text_key", "start", "stretch"])

    return texts.select("rank", "text_key", "bytes", "shared").mapInArrow(
        cut, "anchor long, rank long, text_key long, start long, stretch binary")


def repeated_parts(found: DataFrame, length: int) -> DataFrame:
    """(rank, text_key, from, to): bytes of the stretches that an earlier document has.

    Stretches come sorted by anchor and document. Of an anchor with more windows than are sorted at a time, those
    stretches that brought something new stay for comparison with the later ones.
    """
    def compared(rows: list[tuple]) -> tuple[pa.RecordBatch, list[tuple]]:
        rows = sorted(rows, key=lambda r: r[1])
        owner, place, matched = earlier_matches([r[4] for r in rows], np.array([r[1] for r in rows]), length)
        brought = set(np.unique(owner[~matched]).tolist())
        owner, place = owner[matched], place[matched]
        new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(place) > 1)])[:len(owner)]
        last = np.append(np.flatnonzero(new)[1:], len(owner))[:new.sum()] - 1
        where = [rows[i] for i in owner[new].tolist()]
        starts = np.array([r[3] for r in where], np.int64)
        out = pa.RecordBatch.from_arrays(
            [pa.array([r[1] for r in where], pa.int64()), pa.array([r[2] for r in where], pa.int64()),
             pa.array(starts + place[new]), pa.array(starts + place[last] + length)], ["rank", "text_key", "from", "to"])
        return out, [r for i, r in enumerate(rows) if i in brought]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED_AT_ONCE:
                    done = [r for r in held if r[0] != row[0]]
                    rest = [r for r in held if r[0] == row[0]]
                    if done:
                        yield compared(done)[0]
                    if sum(len(r[4]) - length + 1 for r in rest) >= SORTED_AT_ONCE // 2:
                        out, rest = compared(rest)
                        yield out
                    held, size = rest, min(SORTED_AT_ONCE // 2, sum(len(r[4]) - length + 1 for r in rest))
                held.append(row)
                size += len(row[4]) - length + 1
        if held:
            yield compared(held)[0]

    return (found.repartition("anchor").sortWithinPartitions("anchor", "rank")
            .mapInArrow(matches, "rank long, text_key long, from long, to long"))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(rank, text_key, spans): (from, to) of what to remove, sorted; spans may overlap."""
    first = texts.groupBy("text_id", "text_key").agg(F.min("rank").alias("rank"))
    same = Window.partitionBy("anchor")
    shared = anchors(texts, length).withColumn("differ", F.min("text_key").over(same) < F.max("text_key").over(same)).where("differ")
    by_text = shared.groupBy("text_key").agg(F.collect_set("anchor").alias("shared"))
    wanted = stored(by_text.join(first, "text_key").select("text_key", "rank", "shared"), "shared-anchors")
    parts = repeated_parts(shared_stretches(texts.join(wanted, ["text_key", "rank"]), length), length)
    return stored(parts.groupBy("rank", "text_key").agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("spans")), "repeated-spans")


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``documents``.

    ``kept`` holds the remaining bytes; a character of several bytes may lose some of them. Null texts are
    empty, null ids count as the largest, and rows with the same id don't take anything from each other.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("rank"),
                             content.alias("bytes"), F.xxhash64(content).alias("text_key"), F.md5(content).alias("text_id"))
    spans = repeated_spans(texts, length)
    size = F.octet_length("bytes").cast("long")
    rows = texts.select("rank", "text_key", "text_id", size.alias("size"))
    earliest = rows.groupBy("text_id").agg(F.min("rank").alias("earliest"))
    copies = (rows.join(earliest, "text_id").where((F.col("rank") > F.col("earliest")) & (F.col("size") >= length))
              .select("rank", "text_key", F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("size").alias("to"))).alias("spans")).distinct())
    # Only small rows are joined until here, so the texts themselves are moved once.
    nothing = F.array().cast("array<struct<from:long,to:long>>")
    cut = (texts.select("doc_id", "rank", "text_key", "bytes").join(spans.unionByName(copies), ["rank", "text_key"], "left")
           .withColumn("gone", merged(F.coalesce("spans", nothing))))
    left = F.aggregate("gone", F.struct(F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("at")), lambda done, s: F.struct(
        F.concat(done["kept"], F.substring("bytes", done["at"].cast("int") + 1, (s["from"] - done["at"]).cast("int"))).alias("kept"), s["to"].alias("at")))
    rest = F.when(F.size("gone") == 0, F.col("bytes")).otherwise(
        F.transform(F.array(left), lambda x: F.concat(x["kept"], F.substring("bytes", x["at"].cast("int") + 1, size.cast("int"))))[0])
    removed = F.aggregate("gone", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return cut.select("doc_id", size.alias("n_bytes"), removed.alias("n_removed"), F.size("gone").cast("long").alias("n_spans"), rest.alias("kept"))


def merged(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch made one."""
    @F.pandas_udf("array<struct<from:long,to:long>>")
    def joined(column: pd.Series) -> pd.Series:
        out = []
        for spans in column:
            whole: list[dict] = []
            for s in spans:
                if whole and s["from"] <= whole[-1]["to"]:
                    whole[-1]["to"] = max(whole[-1]["to"], s["to"])
                else:
                    whole.append(dict(s))
            out.append(whole)
        return pd.Series(out, dtype=object)

    return joined(spans)
