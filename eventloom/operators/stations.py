"""Stations by their taps: peak loads, types of use, and complaints against ridership.

A tap belongs to the station of its reader. Taps of unknown readers, of readers without a station and without
an instant are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import timekeys as K
from eventloom.functions.text import keyword_pieces
from eventloom.operators import sentiment as S
from eventloom.operators.taps import distinct_readers, reader_taps
from eventloom.session import ensure_checkpoint_dir

MODES = ("Bus", "Metro", "RER", "Tram", "Bateau", "Bus_Nuit")


def station_taps(taps: DataFrame, readers: DataFrame, /, *counted_by: str | Column, per_reader: bool = True,
                 **totals: Column) -> DataFrame:
    """(station, *counted_by, *totals) of taps with an instant.

    Taps are first added up for each reader and value of ``counted_by``, so the join has one row for each of these, whatever
    a busy reader brings. Values that a reader hardly repeats, such as instants, leave about as many rows as there are taps:
    without ``per_reader`` these sums and their shuffle are left out.
    """
    timed = reader_taps(taps.where(F.col("tapped_at").isNotNull()), "tapped_at", "validations", "ticket_type")
    stations = (distinct_readers(readers.select("id_lecteur", "station")).where(F.col("station").isNotNull())
                .withColumnRenamed("id_lecteur", "reader_id"))
    sums = [total.alias(name) for name, total in totals.items()]
    if not per_reader:
        return timed.join(stations, "reader_id").groupBy("station", *counted_by).agg(*sums)
    by_reader = timed.groupBy("reader_id", *counted_by).agg(*sums)
    groups = [c for c in by_reader.columns if c != "reader_id" and c not in totals]
    return (by_reader.join(stations, "reader_id").groupBy("station", *groups)
            .agg(*[F.sum(name).alias(name) for name in totals]))


def peak_load(taps: DataFrame, readers: DataFrame, minutes: int = 15) -> DataFrame:
    """(station, peak_start, validations): the busiest ``minutes`` of each station, from the instant of a tap on.

    The earliest of several equal peaks counts. A station's time is cut into blocks of four times that length; each block also gets
    the first ``minutes`` of the next one, so that a busy station is spread over many tasks and no sum misses a tap.
    """
    length = minutes * 60 * K.MICROS_PER_SECOND
    size = 4 * length

    def block_start(us: Column) -> Column:
        return us - F.pmod(us, F.lit(size))

    us = F.col("us")
    instants = station_taps(taps, readers, F.unix_micros("tapped_at").alias("us"), per_reader=False, validations=F.sum("validations"))
    own = instants.withColumn("block", F.explode(F.sequence(block_start(us - length), block_start(us), F.lit(size))))
    following = Window.partitionBy("station", "block").orderBy("us").rangeBetween(0, length - 1)
    loads = own.withColumn("load", F.sum("validations").over(following)).where(us < F.col("block") + size)
    peak = F.max(F.struct("load", (-us).alias("earlier"))).alias("peak")
    return loads.groupBy("station").agg(peak).select(
        "station", F.timestamp_micros(-F.col("peak.earlier")).alias("peak_start"), F.col("peak.load").cast("long").alias("validations"))


def _squared_distance(profile: Column, centre: list[float]) -> Column:
    return sum(((profile[h] - F.lit(c)) * (profile[h] - F.lit(c)) for h, c in enumerate(centre)), F.lit(0.0))


def station_types(taps: DataFrame, readers: DataFrame, k: int = 4) -> DataFrame:
    """(station, taps, station_type): stations in ``k`` groups by the shares of their taps in each UTC hour.

    Every station is in the group whose mean profile is nearest to its own. The first centres are profiles that lie far apart; then
    stations and centres move in turn until nothing changes, which must happen as each step brings stations and centres
    closer. With fewer different profiles than ``k`` there are that many groups.
    """
    ensure_checkpoint_dir(taps.sparkSession)
    hourly = station_taps(taps, readers, K.utc_hour("tapped_at").alias("hour"), taps=F.count(F.lit(1)))
    counts = hourly.groupBy("station").agg(F.sum("taps").cast("long").alias("taps"), *[
        F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("taps"))), F.lit(0)).alias(f"h{h}") for h in range(24)])
    profiles = counts.select("station", "taps", F.array(*[F.col(f"h{h}") / F.col("taps") for h in range(24)]).alias("profile")).checkpoint()
    profile = F.col("profile")

    def farthest(centres: list[list[float]]) -> tuple[float, list[float]] | None:
        """The profile that is farthest from its nearest centre."""
        apart = F.array_min(F.array(*[_squared_distance(profile, c) for c in centres])) if centres else F.lit(1.0)
        found = profiles.select(apart.alias("apart"), "profile").agg(F.max(F.struct("apart", "profile")).alias("far")).first()["far"]
        return found and (found["apart"], list(found["profile"]))

    centres: list[list[float]] = []
    while len(centres) < k and (found := farthest(centres)) and found[0] > 1e-18:
        centres.append(found[1])
    if not centres:
        return profiles.select("station", "taps", F.lit(None).cast("int").alias("station_type"))

    def typed() -> DataFrame:
        distances = F.array(*[_squared_distance(profile, c) for c in centres])
        return profiles.withColumn("station_type", F.array_position(distances, F.array_min(distances)).cast("int"))

    while True:
        means = {r["station_type"]: list(r)[1:] for r in typed().groupBy("station_type").agg(*[F.avg(profile[h]) for h in range(24)]).collect()}
        moved = [means.get(t + 1) for t in range(len(centres))]
        if None in moved:  # a centre that lost all its stations starts anew where the worst fit is
            moved[moved.index(None)] = farthest([c for c in moved if c])[1]
            moved = [new or old for new, old in zip(moved, centres)]
        step = max(abs(a - b) for new, old in zip(moved, centres) for a, b in zip(new, old))
        centres = moved
        if step < 1e-9:
            return typed().select("station", "taps", "station_type")


def complaints_and_ridership(posts: DataFrame, lexicon: S.Lexicon | S.LexiconTable, taps: DataFrame, readers: DataFrame) -> DataFrame:
    """(day, slot, mode, posts, complaints, taps, usual_taps) for every half-hour slot in which posts name a transport mode.

    Complaints are posts of negative sentiment. usual_taps is the mean for the same slot and mode over all other days
    with taps, days without any in that slot included; it comes from totals, so no two days are ever joined.
    """
    named = posts.select("post_id", "created_at", "text").distinct()
    scores = S.score_sentiment(named, lexicon).distinct()
    pieces = keyword_pieces("text")
    modes = F.filter(F.array(*[F.when(F.array_contains(pieces, m.lower()), F.lit(m)) for m in MODES]), lambda m: m.isNotNull())
    voices = (named.select("post_id", K.utc_date("created_at").alias("day"), K.time_slot("created_at").alias("slot"), F.explode(modes).alias("mode"))
              .join(scores, "post_id", "left").groupBy("day", "slot", "mode")
              .agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("score") < 0, 1)).alias("complaints")))

    timed = taps.where(F.col("tapped_at").isNotNull())
    days = timed.select(K.utc_date("tapped_at").alias("day")).distinct()
    per_reader = reader_taps(timed, "tapped_at").groupBy(
        "reader_id", K.utc_date("tapped_at").alias("day"), K.time_slot("tapped_at").alias("slot")).agg(F.count(F.lit(1)).alias("taps"))
    known = distinct_readers(readers.select("id_lecteur", "mode")).withColumnRenamed("id_lecteur", "reader_id")
    per_day = per_reader.join(known, "reader_id").groupBy("day", "slot", "mode").agg(F.sum("taps").alias("taps"))
    overall = per_day.groupBy("slot", "mode").agg(F.sum("taps").alias("all_taps"))
    other_days = F.col("all_days") - F.when(F.col("has_taps"), 1).otherwise(0)
    taps_here = F.coalesce("taps", F.lit(0))
    return (voices.join(per_day, ["day", "slot", "mode"], "left").join(overall, ["slot", "mode"], "left")
            .join(days.withColumn("has_taps", F.lit(True)), "day", "left").crossJoin(days.agg(F.count(F.lit(1)).alias("all_days")))
            .select("day", "slot", "mode", "posts", "complaints", taps_here.cast("long").alias("taps"),
                    F.when(other_days > 0, (F.coalesce("all_taps", F.lit(0)) - taps_here) / other_days).cast("double").alias("usual_taps")))


def open_ridership(taps: DataFrame, readers: DataFrame, min_taps: int = 5) -> DataFrame:
    """(station, day, ticket, taps) without numbers below ``min_taps``, for publication.

    Tickets with fewer taps are merged into 'other'; while that is still too small, the ticket with the fewest taps joins it.
    A station and day with too few taps in all is left out. The tickets of a station and day are few, so they are
    settled within one row.
    """
    counts = station_taps(taps, readers, K.utc_date("tapped_at").alias("day"), "ticket_type", taps=F.count(F.lit(1)))
    # Fewest taps first; among equals the lowest ticket type, unknown ones last.
    ticket = F.struct(F.col("taps"), F.col("ticket_type").isNull().alias("unknown"), F.col("ticket_type"))
    lists = counts.groupBy("station", "day").agg(F.array_sort(F.collect_list(ticket)).alias("tickets"))
    small = F.aggregate("tickets", F.struct(F.lit(0).cast("long").alias("taps"), F.lit(0).alias("n")), lambda merged, t: F.when(
        (t["taps"] < min_taps) | (merged["n"] > 0) & (merged["taps"] < min_taps),
        F.struct((merged["taps"] + t["taps"]).alias("taps"), (merged["n"] + 1).alias("n"))).otherwise(merged))
    merged = lists.withColumn("other", small).where((F.col("other.n") == 0) | (F.col("other.taps") >= min_taps))
    name = lambda t: F.when(t["unknown"], F.lit("unknown")).otherwise(t["ticket_type"].cast("string"))
    kept = F.transform(F.slice("tickets", F.col("other.n") + 1, F.size("tickets")), lambda t: F.struct(name(t).alias("ticket"), t["taps"].alias("taps")))
    other = F.when(F.col("other.n") > 0, F.array(F.struct(F.lit("other").alias("ticket"), F.col("other.taps").alias("taps"))))
    rows = F.concat(kept, F.coalesce(other, F.slice(kept, 1, 0)))
    return merged.select("station", "day", F.inline(rows))
