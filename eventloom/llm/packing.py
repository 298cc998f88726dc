"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised in parallel, each followed by an end id, and cut into pieces:
whole sequences from the start, and one last piece of what is left. Only the histogram
of piece lengths, at most one count for each length, reaches the driver. There
the pieces are placed longest first, all of one length at a time, each into the
shortest pack that still has room. The packs are kept as patterns with counts (so many
sequences of these piece lengths), and the patterns are joined back to
the pieces by length and rank within the length.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.texts import stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

LENGTH = 2048
END_ID = 1
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 800_000
#: ASCII punctuation but the underscore, which some tokenizers take for a letter.
PUNCTUATION = string.punctuation.replace("_", "").encode()
#: The last of the Latin letters that Unicode has in one piece with their accents.
LAST_LETTER = "\u024f"


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Letters(dict[int, str]):
    """How a tokenizer's model sees each letter, for ``str.translate``; a space for what may not be part of a unit of letters.

    Letters up to ``LAST_LETTER`` are looked up one by one: none of them joins its neighbour when a text is normalised.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter, units = chr(code), []
        if letter.isalpha() and letter <= LAST_LETTER:
            units = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
        self[code] = units[0][0] if len(units) == 1 else " "
        return self[code]


class WordIds(dict[bytes, bytes]):
    """The ids of a text, as little-endian 32-bit integers, encoded word by word.

    Only for lower-casing tokenizers that drop white space and never join what it parts,
    so that a text's ids are those of its words in a row, and that part letters from the punctuation after them.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = Letters(self.tokenizer)

    def __call__(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        """Encode a new word and remember it."""
        stem = word.rstrip(PUNCTUATION)
        # Letters alone are one unit of the vocabulary's model, so only other words need the whole tokenizer.
        unit = stem.decode().translate(self.letters)
        if not unit or " " in unit:
            ids = as_bytes(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        elif stem == word:
            ids = as_bytes([token.id for token in self.model.tokenize(unit)])
        else:
            ids = self[stem] + self[word[len(stem):]]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids


@cache
def word_ids_of(tokenizer_file: str) -> WordIds:
    """One for each Python worker, so that its later tasks find the tokenizer loaded and the words known."""
    return WordIds(tokenizer_file)


def pieces(documents: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): every document's pieces of at most ``length`` ids.

    The tokenizer file must be readable under the same path on every executor.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        word_ids = word_ids_of(tokenizer_file)
        for batch in batches:
            rows: list[tuple] = []
            for n, text in enumerate(batch.column(1)):
                ids = word_ids(text.as_py() or b"") + as_bytes([END_ID])
                total = len(ids) // 4
                rows += [(n, at, min(length, total - at), zlib.crc32(ids[4 * at:4 * (at + length)]), total) for at in range(0, total, length)]
            numbers = [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(numbers[0]), *numbers[1:]], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def shortest_pack_first(histogram: dict[int, int], length: int = LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns and how often each is used, for ``histogram[piece length]`` pieces.

    Lengths go longest first. Pieces of one length are spread over the packs of
    the shortest fill, as many at once as there are packs or pieces.
    """
    open_packs: dict[int, Counter[tuple[int, ...]]] = {0: Counter()}
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            fill = min((f for f, packs in open_packs.items() if f and packs and f + size <= length), default=0)
            if not fill:
                open_packs.setdefault(size, Counter())[(size,)] += left
                break
            pattern, count = next(iter(open_packs[fill].items()))
            taken = min(left, count)
            open_packs[fill][pattern] -= taken
            if taken == count:
                del open_packs[fill][pattern]
            open_packs.setdefault(fill + size, Counter())[(*pattern, size)] += taken
            left -= taken
    return [(pattern, count) for packs in open_packs.values() for pattern, count in packs.items()]


def ranked_within_length(cut: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0.

    Pieces are dealt into buckets by hash and numbered there; the counts of the earlier
    buckets are added. So a length that most pieces share is still numbered by many tasks.
    """
    buckets = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    nth = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")) - 1
    return dealt.withColumn("nth", nth).join(before, ["length", "bucket"]).withColumn("rank", F.col("nth") + F.col("before")).drop("nth", "before", "bucket")


def packed(documents: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of every piece.

    Each sequence is filled from offset 0 without gaps; what is short of ``length`` is
    padding. A null or empty text is its end id alone. Repeated rows are packed as often
    as they occur, an empty table gives no pieces, and other columns are ignored.
    """
    spark = documents.sparkSession
    cut = stored(pieces(documents, tokenizer_file, length), "pieces")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    slots, sequence, used = [], 0, Counter()
    for pattern, count in shortest_pack_first(histogram, length):
        offset, at = 0, Counter()
        for size in pattern:
            # The pattern's sequences take the next pieces of this length, ``count`` for each of its places.
            slots.append((size, used[size], used[size] + count, sequence, offset))
            used[size] += count
            offset += size
        sequence += count
    plan = spark.createDataFrame(slots, "length long, first long, next long, sequence long, offset long")
    # Each length has few ranges; the range that holds a rank is found by a search in their sorted starts.
    ranges = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "sequence", "offset"))).alias("ranges"))
    ranked = ranked_within_length(cut).join(F.broadcast(ranges), "length")
    own = F.element_at(F.filter("ranges", lambda r: r["first"] <= F.col("rank")), -1)
    return (ranked.withColumn("own", own)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("own.sequence") + F.col("rank") - F.col("own.first")).alias("sequence_id"), F.col("own.offset").alias("offset")))
