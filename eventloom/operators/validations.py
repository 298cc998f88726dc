"""The paced validation record: ridership per day id and transport mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Transport modes of the paced record, in their reported spelling.
MODES = ("Bus", "Metro", "RER", "Tram", "Bateau", "Bus_Nuit")
WHITESPACE = " \t\n\r\f\u000b"


def canonical_mode(col: str | Column) -> Column:
    """The mode in its reported spelling, matched ignoring case and padding."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[x for m in MODES for x in (F.lit(m.lower()), F.lit(m))])
    return F.try_element_at(lookup, F.lower(F.btrim(c, F.lit(WHITESPACE))))


def ridership_by_mode_day(validations: DataFrame) -> DataFrame:
    """Rows and validations per (day id, mode); unknown modes group as null."""
    return (validations.groupBy("id_date", canonical_mode("id_type_transport").alias("mode"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("nbr_validation").cast("long").alias("validations")))


# Hive's default text format: fields joined by U+0001, SQL NULL written as \N.
HIVE_FIELD_SEPARATOR = "\u0001"
HIVE_NULL = "\\N"
_INT_FIELDS = {"id_titretransport", "id_date", "id_tranchehoraire", "nbr_validation"}
_FIELD_ORDER = ("id_titretransport", "id_lecteurcarte", "id_type_transport", "id_date", "id_tranchehoraire",
                "h_validation", "nbr_validation")


def parse_hive_text_records(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Paced validation records from warehouse text lines, typed; other lines are left out.

    A line is a record when it holds exactly seven fields and each integer
    field is empty-free digits (or the null marker); ``\\N`` becomes null.
    """
    fields = F.split(F.col(text), HIVE_FIELD_SEPARATOR, -1)
    parts = []
    ok = F.size(fields) == len(_FIELD_ORDER)
    for i, name in enumerate(_FIELD_ORDER):
        raw = F.get(fields, i)
        value = F.when(raw != HIVE_NULL, raw)
        if name in _INT_FIELDS:
            ok = ok & ((raw == HIVE_NULL) | (raw.rlike(r"\A-?[0-9]+\z") & raw.try_cast("int").isNotNull()))
            value = value.try_cast("int")
        parts.append(value.alias(name))
    # A one-row inline generator keeps the validity filter above the parse,
    # so each line is split once.
    parsed = lines.select(*keep, F.inline(F.array(F.struct(F.coalesce(ok, F.lit(False)).alias("__ok"), *parts))))
    return parsed.where("__ok").drop("__ok")


def repeated_rows(validations: DataFrame) -> DataFrame:
    """Each distinct paced record stored more than once, with its number of copies.

    Generated records are random, so exact repeats come from batches appended
    twice. Copies collapse in the map-side partial aggregation, so even a very
    large group of copies costs one row per task in the shuffle.
    """
    cols = validations.columns
    counted = validations.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)
