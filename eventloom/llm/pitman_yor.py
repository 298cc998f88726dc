"""A hierarchical Pitman-Yor language model, sampled by Gibbs, that scores texts by their probability.

Every word is a customer of the restaurant of the word before it, and whoever opens a table there becomes a customer of
the root restaurant, the parent that all contexts share. The end of a text is the context of its first word,
so each word is as often a context as it is a word.

Given the totals of all restaurants, pairs of words don't depend on each other. All are seated anew in parallel in each
sweep, and only sums over all words go through the driver. A pair that occurs once has one
table, so only the others are seated. Random numbers are hashes of word, context and sweep: a lost task seats everybody as
before, and no seating has to be stored. After a burn-in the tables of the sweeps are averaged.

Texts are packed into blocks, each with a list of its different words. A block sends its words and pairs once each, however often
it has them, to buckets that add them up over all blocks and answer in the same order. Each pair is seated by the first
block that learns it. Between the steps all numbers are compressed arrays, so a corpus needs little more disk than its texts.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.texts import spaced_words, stored, stored_for_now

#: Tokens of a block of texts, and tokens for each bucket that words and pairs are counted in.
BLOCK, BUCKET = 1 << 19, 1 << 19
#: The texts are scored in this many steps, so that only a part of them is shuffled at once.
STEPS = 4
DISCOUNT, STRENGTH = 0.6, 20.0
SWEEPS, BURN_IN = 5, 2
#: Customers of one word and restaurant that are seated one by one; the tables of the others are drawn together.
ONE_BY_ONE = 48
END = "\n"


def token_hashes(text: Column) -> Column:
    """Hashes of a text's words, lower-cased in A-Z, and of the end that follows them."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.concat(spaced_words(lowered), F.array(F.lit(END))), lambda w: F.xxhash64(w))


def contexts_of(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The token before each token; for the first one of a text its last, which is the end."""
    before = np.roll(tokens, 1)
    before[starts[:-1]] = tokens[starts[1:] - 1]
    return before


def pair_terms(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each pair."""
    with np.errstate(over="ignore"):
        x = contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ words.view(np.uint64)
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)).view(np.int64)


def _uniform(words: np.ndarray, contexts: np.ndarray, draw: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on nothing but the arguments."""
    with np.errstate(over="ignore"):
        x = words.astype(np.uint64) + (contexts.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(draw + 1)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53 + 2.0**-54


def seated(customers: np.ndarray, pull: np.ndarray, words: np.ndarray, contexts: np.ndarray, draw: int) -> np.ndarray:
    """Tables of ``customers`` of one word, if a new table weighs ``pull`` and an old one its customers less the discount."""
    tables = np.ones(len(customers))
    for n in range(1, min(ONE_BY_ONE, int(customers.max(initial=1)))):
        some = np.flatnonzero(customers > n)
        new = _uniform(words[some], contexts[some], draw + n) < pull[some] / (pull[some] + n - DISCOUNT * tables[some])
        tables[some] += new
    many = customers > ONE_BY_ONE
    mean = pull[many] * np.log((pull[many] + customers[many]) / (pull[many] + ONE_BY_ONE))
    u, v = (_uniform(words[many], contexts[many], draw + ONE_BY_ONE + k) for k in (0, 1))
    tables[many] += np.round(np.maximum(0, mean + np.sqrt(mean) * np.sqrt(-2 * np.log(u)) * np.cos(2 * np.pi * v)))
    return np.minimum(tables, customers)


def by_merging(totals: DataFrame) -> DataFrame:
    """``totals``, to be joined by a shuffle even if its files are small: they hold far more words than the session's process can gather."""
    return totals.hint("merge")


def with_totals(pairs: DataFrame, totals: DataFrame, pull: Column, root: Column) -> DataFrame:
    """Join to each pair ``pull`` of its context and ``root`` of its word, both expressions over ``totals``."""
    totals = by_merging(totals)
    return (pairs.join(totals.select(F.col("word").alias("context"), pull.alias("pull")), "context")
            .join(totals.select("word", root.alias("root")), "word"))


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes after their count; the lowest bytes of all numbers stand together, then the next ones and so on."""
    planes = values.astype(np.int64).view(np.uint8).reshape(len(values), 8).T
    return np.int64(len(values)).tobytes() + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(cell: pa.BinaryScalar) -> np.ndarray:
    content = cell.as_buffer()
    size = int(np.frombuffer(content, np.int64, 1)[0])
    planes = np.frombuffer(pa.decompress(content[8:], 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(size)


def lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all cells of a packed column, and the bounds of each cell in them."""
    cells = [unpacked(cell) for cell in column]
    return np.concatenate(cells), np.cumsum([0, *map(len, cells)])


def as_lists(bounds: np.ndarray | list[int], values: np.ndarray) -> pa.Array:
    """Pack the numbers between each two bounds into a cell."""
    return pa.array([packed(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def in_blocks(texts: DataFrame) -> DataFrame:
    """Pack the rows of (doc_id, text, learnt, asked) into blocks of about ``BLOCK`` tokens.

    A block has its different words in order and for each token its place among them.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, starts = batch.column("tokens").flatten().to_numpy(), batch.column("tokens").offsets.to_numpy()
            starts = starts - starts[0]
            cuts = np.unique(np.append(np.searchsorted(starts[:-1], np.arange(0, starts[-1], BLOCK)), len(starts) - 1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                words, places = np.unique(tokens[starts[a]:starts[b]], return_inverse=True)
                flags = [batch.column(c).slice(a, b - a).to_numpy(zero_copy_only=False) for c in ("learnt", "asked")]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch.column("doc_id").slice(a, b - a)), pa.array([len(places)]),
                     *(as_lists([0, len(v)], v) for v in (*flags, np.diff(starts[a:b + 1]), places, words))],
                    ["doc_id", "size", "learnt", "asked", "length", "token", "word"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.select("doc_id", "learnt", "asked", token_hashes(F.col("text")).alias("tokens")).mapInArrow(
        joined, f"doc_id array<{kind}>, size long, learnt binary, asked binary, length binary, token binary, word binary")
    return stored(rows.withColumn("block", F.monotonically_increasing_id()), "text-blocks")


class Block:
    """The tokens of a block as numbers of its words, and its different pairs in the order of their terms."""

    def __init__(self, row: pa.RecordBatch | pa.Table, words: np.ndarray) -> None:
        self.tokens, self.lengths, self.words = lists(row.column("token"))[0], lists(row.column("length"))[0], words
        contexts = contexts_of(self.tokens, np.append(0, np.cumsum(self.lengths)))
        self.terms, first, self.pairs = np.unique(pair_terms(words[contexts], words[self.tokens]), return_index=True, return_inverse=True)
        self.contexts, self.followers = contexts[first], self.tokens[first]

    def learnt(self, row: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Which tokens are of texts to learn from."""
        return np.repeat(lists(row.column("learnt"))[0].astype(bool), self.lengths)


def sent(block: int, buckets: int, keys: np.ndarray, **counts: np.ndarray) -> pa.RecordBatch:
    """Rows that take sorted keys and their counts to the buckets, each of which has an equal range of all hashes."""
    bounds = np.searchsorted(((keys >> 32) + (1 << 31)) * buckets >> 32, np.arange(buckets + 1))
    some = np.flatnonzero(np.diff(bounds))
    bounds = np.append(bounds[some], len(keys))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(some), block)), pa.array(some), as_lists(bounds, keys), *(as_lists(bounds, c) for c in counts.values())],
        ["block", "bucket", "key", *counts])


def answers(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    """What the buckets sent back to a block, in the order of its keys."""
    rows = rows.sort_by("bucket")
    return [lists(rows.column(c))[0] for c in columns]


def pair_counts(texts: DataFrame, buckets: int) -> tuple[DataFrame, Callable[[], None]]:
    """For every pair of each block its count in all texts to learn from, and once more in the first block that learns it."""
    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1)
                block = Block(row, lists(row.column("word"))[0])
                yield sent(row.column("block")[0].as_py(), buckets, block.terms, count=np.bincount(block.pairs[block.learnt(row)], minlength=len(block.terms)))

    def added(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        (keys, bounds), (counts, _) = lists(rows.column("key")), lists(rows.column("count"))
        place = np.unique(keys, return_inverse=True)[1]
        total = np.bincount(place, counts)[place]
        learnt = np.flatnonzero(counts)
        first = learnt[np.unique(place[learnt], return_index=True)[1]]
        own = np.zeros(len(keys))
        own[first] = total[first]
        return pa.table([rows.column("block"), rows.column("bucket"), as_lists(bounds, total), as_lists(bounds, own)], ["block", "bucket", "seen", "own"])

    rows = texts.select("block", "learnt", "length", "token", "word").mapInArrow(asked, "block long, bucket long, key binary, count binary")
    return stored_for_now(rows.groupBy("bucket").applyInArrow(added, "block long, bucket long, seen binary, own binary"), "pair-counts")


def restaurants(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """For each block its words and what it seats: pairs that occur once, added up by word, and the others one by one.

    ``seen`` has the counts of all pairs of the block, whichever block seats them.
    """
    def split(row: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(row, lists(row.column("word"))[0])
        seen, own = answers(found, "seen", "own")
        size, once, more = len(block.words), own == 1, own > 1
        columns = {"count": np.bincount(block.tokens[block.learnt(row)], minlength=size),
                   "lone_tables": np.bincount(block.contexts[once], minlength=size), "lone_customers": np.bincount(block.followers[once], minlength=size),
                   "context": block.contexts[more], "follower": block.followers[more], "customers": own[more], "seen": seen}
        return pa.table([row.column("block"), row.column("word"), *(as_lists([0, len(v)], v) for v in columns.values())], ["block", "word", *columns])

    rows = texts.select("block", "learnt", "length", "token", "word").groupBy("block").cogroup(counts.groupBy("block"))
    kind = "block long, word binary, " + ", ".join(f"{c} binary" for c in ("count", "lone_tables", "lone_customers", "context", "follower", "customers", "seen"))
    return stored(rows.applyInArrow(split, kind), "restaurants")


class Sweep(NamedTuple):
    """Sums over all restaurants after a sweep."""

    size: int
    tokens: int
    customers: int
    root_tables: int

    @property
    def new(self) -> float:
        """The weight of a new table at the root."""
        return (STRENGTH + DISCOUNT * self.root_tables) / (self.size + 1)

    @property
    def new_word(self) -> float:
        """The root's probability of a word never seen."""
        return self.new / (STRENGTH + self.customers)

    def pull_and_root(self, tables: np.ndarray, customers: np.ndarray, root_tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pull of new tables in the restaurants of words, and the root's probabilities of the words."""
        return STRENGTH + DISCOUNT * tables, (customers - DISCOUNT * root_tables) / (STRENGTH + self.customers) + self.new_word


def sampled(seats: DataFrame, buckets: int) -> tuple[list[DataFrame], list[Sweep]]:
    """Run the Gibbs sampler: for each sweep the totals of every block's words, and the sums over all words.

    The totals of sweeps before ``BURN_IN`` are removed as soon as the next ones are there.
    """
    def tables_of(row: pa.Table | pa.RecordBatch, tables: np.ndarray | None) -> pa.RecordBatch:
        words, count, lone_tables, lone_customers, contexts, followers = (
            lists(row.column(c))[0] for c in ("word", "count", "lone_tables", "lone_customers", "context", "follower"))
        return sent(row.column("block")[0].as_py(), buckets, words, count=count, tables=lone_tables + np.bincount(contexts, tables, len(words)),
                    customers=lone_customers + np.bincount(followers, tables, len(words)))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """At first each pair has one table."""
        for batch in batches:
            for n in range(batch.num_rows):
                yield tables_of(batch.slice(n, 1), None)

    def seated_anew(row: pa.Table, found: pa.Table, number: int, last: Sweep) -> pa.Table:
        words, contexts, followers, customers = (lists(row.column(c))[0] for c in ("word", "context", "follower", "customers"))
        pull, root = last.pull_and_root(*answers(found, "tables", "customers", "root_tables"))
        tables = seated(customers, pull[contexts] * root[followers], words[followers], words[contexts], 2 * number << 8)
        return pa.Table.from_batches([tables_of(row, tables)])

    def added(rows: pa.Table, number: int, last: Sweep | None) -> pa.Table:
        """Add up the words of a bucket and seat them at the root, at first at one table each."""
        keys, bounds = lists(rows.column("key"))
        words, place = np.unique(keys, return_inverse=True)
        count, tables, customers = (np.bincount(place, lists(rows.column(c))[0]).astype(int) for c in ("count", "tables", "customers"))
        root = seated(customers, np.full(len(words), last.new), words, np.zeros(len(words), int), (2 * number + 1) << 8) if last else np.minimum(customers, 1)
        sums = [np.append(int(np.sum(v)), np.zeros(len(bounds) - 2, int)) for v in (count > 0, count, customers, root)]
        return pa.table([rows.column("block"), rows.column("bucket"), *(as_lists(bounds, v[place]) for v in (count, tables, customers, root)), *map(pa.array, sums)],
                        ["block", "bucket", "count", "tables", "customers", "root_tables", *(f"all_{c}" for c in Sweep._fields)])

    message = "block long, bucket long, key binary, count binary, tables binary, customers binary"
    kind = "block long, bucket long, count binary, tables binary, customers binary, root_tables binary, " + ", ".join(f"all_{c} long" for c in Sweep._fields)
    totals, sweeps, removals = [], [], []
    seats = seats.drop("seen")
    for number in range(-1, SWEEPS):
        last = sweeps[-1] if sweeps else None
        if last:
            rows = seats.groupBy("block").cogroup(totals[-1].groupBy("block")).applyInArrow(lambda row, found: seated_anew(row, found, number, last), message)
        else:
            rows = seats.mapInArrow(first, message)
        found, remove = stored_for_now(rows.groupBy("bucket").applyInArrow(lambda rows: added(rows, number, last), kind), "word-totals")
        sweeps.append(Sweep(*found.agg(*(F.coalesce(F.sum(f"all_{c}"), F.lit(0)) for c in Sweep._fields)).first()))
        totals.append(found.select("block", "bucket", "count", "tables", "customers", "root_tables"))
        removals.append(remove)
        if 0 < len(totals) - 1 <= BURN_IN:
            removals[-2]()
    return totals, sweeps


def scored(documents: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score every row of ``documents`` by a model of the texts in ``training``, or of those documents for which it is true.

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability by smoothed word counts) and score (log10 probability by the model). A null or empty text is its end alone; repeated
    rows stay repeated; without training texts all words are new and equally likely.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    own = F.coalesce(training, F.lit(False)) if isinstance(training, Column) else F.lit(False)
    rows = documents.select("doc_id", "text", own.alias("learnt"), F.lit(True).alias("asked"))
    if not isinstance(training, Column):
        rows = rows.unionByName(training.select(F.lit(None).cast(kind).alias("doc_id"), "text", F.lit(True).alias("learnt"), F.lit(False).alias("asked")))
    texts = in_blocks(rows)
    buckets = 1 + (texts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // BUCKET)
    counts, remove = pair_counts(texts, buckets)
    seats = restaurants(texts, counts)
    remove()
    totals, sweeps = sampled(seats, buckets)
    tokens, new_word = sweeps[0].tokens, float(np.mean([s.new_word for s in sweeps[BURN_IN + 1:]]))
    new_base = float(np.log10(0.5 / (tokens + 0.5 * (sweeps[0].size + 1))))

    def summed(row: pa.Table, found: pa.Table) -> pa.Table:
        """Add up for each text of a block what its words and pairs are worth."""
        words = lists(row.column("word"))[0]
        block, seen = Block(row, words), lists(row.column("seen"))[0]
        pulls, roots = {}, {}
        for s in range(BURN_IN, SWEEPS + 1):
            count, *of_sweep = answers(found.filter(pc.equal(found.column("sweep"), s)), "count", "tables", "customers", "root_tables")
            pulls[s], roots[s] = sweeps[s].pull_and_root(*of_sweep)
        pull, root = (np.mean([v[s] for s in range(BURN_IN + 1, SWEEPS + 1)], axis=0) for v in (pulls, roots))
        known = np.flatnonzero(seen)
        more = np.flatnonzero(seen > 1)
        tables = np.ones(len(seen))
        c, w = block.contexts[more], block.followers[more]
        tables[more] = np.mean([seated(seen[more], pulls[s][c] * roots[s][w], words[w], words[c], 2 * s << 8) for s in range(BURN_IN, SWEEPS)], axis=0)
        gains = np.zeros(len(seen))
        gains[known] = np.log10(1 + (seen[known] - DISCOUNT * tables[known]) / (pull[block.contexts[known]] * root[block.followers[known]]))
        values = np.log10(pull / (STRENGTH + count) * root)
        starts, asked = np.append(0, np.cumsum(block.lengths))[:-1], lists(row.column("asked"))[0].astype(bool)
        base, score, old = (np.add.reduceat(v, starts)[asked] for v in (
            np.log10((count + 0.5) / 0.5)[block.tokens] + new_base, values[block.tokens] + gains[block.pairs], (count > 0).astype(int)[block.tokens]))
        ids = pa.concat_arrays(row.column("doc_id").chunks).flatten().filter(pa.array(asked))
        return pa.table([ids, pa.array(block.lengths[asked].astype(int)), pa.array(old), pa.array(base), pa.array(score)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    found = reduce(DataFrame.unionByName, (totals[s].withColumn("sweep", F.lit(s)) for s in range(BURN_IN, SWEEPS + 1)))
    parts = []
    for step in range(STEPS):
        own = F.pmod(F.xxhash64("block"), F.lit(STEPS)) == step
        whole = texts.where(own).select("block", "doc_id", "asked", "length", "token").join(by_merging(seats.where(own).select("block", "word", "seen")), "block")
        rows = whole.groupBy("block").cogroup(found.where(own).groupBy("block"))
        parts.append(stored(rows.applyInArrow(summed, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"), "text-scores"))
    sums = reduce(DataFrame.unionByName, parts)
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
