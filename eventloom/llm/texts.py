"""Word columns and intermediate tables shared by the corpus operators.

Two notions of a word are used. Spaced words are runs of anything but the six
ASCII white-space characters. Plain words are runs of ASCII letters, digits and
all non-ASCII characters, with A-Z lower-cased and every other letter as it is.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.session import fresh_location, shuffles_freed

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_CLASS = r"[\x20\x09-\x0D]"
SEPARATORS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
SEPARATOR_CLASS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: For every byte of a UTF-8 text its lower case, or a space if it separates plain words.
PLAIN_BYTES = bytes(b + 32 if chr(b) in string.ascii_uppercase else 32 if chr(b) in SEPARATORS else b for b in range(256))


def _split(text: Column, edges: str, separator: str) -> Column:
    inner = F.btrim(text, F.lit(edges))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, separator + "+"))


def spaced_words(text: Column) -> Column:
    """The spaced words of a text; none for null."""
    return _split(F.coalesce(text, F.lit("")), WHITE_SPACE, WHITE_SPACE_CLASS)


def plain_words(text: Column) -> Column:
    """The plain words of a text; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return _split(lowered, SEPARATORS, SEPARATOR_CLASS)


def plain_words_of(text: bytes | None) -> list[bytes]:
    """The plain words of a UTF-8 text inside a task; none for null."""
    return (text or b"").translate(PLAIN_BYTES).split()


def word_count(text: Column) -> Column:
    """The number of plain words of a text given as binary; 0 for null."""
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([len(plain_words_of(t.as_py())) for t in texts], pa.int64())

    return counted(text)


def stored(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` once to a new folder on shared storage and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    The folder lies below ``spark.checkpoint.dir`` and is the caller's to expire. ``options`` go to the Parquet writer.
    """
    return stored_for_now(df, name, **options)[0]


def stored_for_now(df: DataFrame, name: str, **options: str | int) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``stored``, with a function that removes the new folder once nothing reads it any more."""
    spark = df.sparkSession
    location = fresh_location(spark, name)
    with shuffles_freed(spark):
        df.write.options(**options).parquet(location)

    def remove() -> None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    return spark.read.schema(df.schema).parquet(location), remove
