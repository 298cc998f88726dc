"""Card-reader taps: de-duplication, reader activity, delays and keys.

Raw taps arrive with repeated deliveries (copies share a ``tap_id`` and are
identical), padded or null reader ids, missing instants and late arrivals.
Every job here counts a tap once: copies are dropped with one hash-aggregated
``distinct`` after the columns a job needs are projected and rows it would
ignore are filtered, and all per-reader or per-day counts then use partial
aggregation, so a reader holding a large share of taps costs one row per map
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions import timekeys as K

WHITESPACE = " \t\n\r\f\u000b"
FUNCTION_CODES = ("F1", "F2", "F3", "F4", "F5", "F6")
MIN_TICKET_TYPE, MAX_TICKET_TYPE = 1, 29


def clean_reader(col: str | Column) -> Column:
    """Reader id with surrounding white space removed; '' and null become null."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.btrim(c, F.lit(WHITESPACE))
    return F.when(trimmed != "", trimmed)


def distinct_taps(taps: DataFrame) -> DataFrame:
    """One row per tap_id.

    Copies of a tap are identical in every column, so a distinct over the
    columns a job projected drops them; it runs as a hash aggregate, where
    de-duplicating on the id alone would sort every partition.
    """
    return taps.distinct()


def reader_taps(taps: DataFrame, *cols: str) -> DataFrame:
    """Distinct taps with a usable reader, as (reader_id, *cols)."""
    rows = taps.select("tap_id", clean_reader("reader_id").alias("reader_id"), *cols)
    return distinct_taps(rows.where(F.col("reader_id").isNotNull()))


def busiest_readers(taps: DataFrame, k: int = 10) -> DataFrame:
    """The k readers with the most distinct taps; ties by reader id."""
    per_reader = (reader_taps(taps, "validations").groupBy("reader_id")
                  .agg(F.count(F.lit(1)).alias("taps"), F.sum("validations").cast("long").alias("validations")))
    order = Window.orderBy(F.col("taps").desc(), F.col("reader_id").asc())
    ranked = per_reader.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k)


def distinct_readers(readers: DataFrame) -> DataFrame:
    """One row per reader id; repeated rows of the reader table are copies."""
    return readers.distinct()


def reader_daily_activity(taps: DataFrame, readers: DataFrame) -> DataFrame:
    """Taps and validations per reader and UTC day, with station and mode.

    Taps are aggregated before the join, so the join sees one row per
    (reader, day) and a hot reader cannot skew it.
    """
    daily = (reader_taps(taps.where(F.col("tapped_at").isNotNull()), "tapped_at", "validations")
             .groupBy("reader_id", K.utc_date("tapped_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("taps"), F.sum("validations").cast("long").alias("validations")))
    dim = distinct_readers(readers).select(F.col("id_lecteur").alias("reader_id"), "station", "mode")
    return (daily.join(dim, "reader_id", "left")
            .select("reader_id", "day", "station", "mode", "taps", "validations"))


def orphan_reader_taps(taps: DataFrame, readers: DataFrame) -> DataFrame:
    """Readers seen in taps but absent from the reader table, with their taps."""
    per_reader = reader_taps(taps).groupBy("reader_id").agg(F.count(F.lit(1)).alias("taps"))
    known = readers.select(F.col("id_lecteur").alias("reader_id")).distinct()
    return per_reader.join(known, "reader_id", "left_anti")


def timed_taps(taps: DataFrame, *cols: str) -> DataFrame:
    """Distinct taps with an instant, with their delay in seconds and UTC day."""
    rows = distinct_taps(taps.where(F.col("tapped_at").isNotNull())
                         .select("tap_id", "tapped_at", "received_at", *cols))
    return (rows.withColumn("delay", K.seconds_between("tapped_at", "received_at"))
            .withColumn("day", K.utc_date("tapped_at")))


def tap_delay_by_day(taps: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per day: distinct taps, taps later than the threshold and the longest delay."""
    return (timed_taps(taps).groupBy("day")
            .agg(F.count(F.lit(1)).alias("taps"),
                 F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late_taps"),
                 F.max("delay").alias("max_delay_seconds")))


def approx_distinct_readers_per_day(taps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of active readers and exact distinct taps."""
    rows = reader_taps(taps.where(F.col("tapped_at").isNotNull()), "tapped_at")
    return (rows.groupBy(K.utc_date("tapped_at").alias("day"))
            .agg(F.approx_count_distinct("reader_id", rsd).cast("double").alias("readers_est"),
                 F.count(F.lit(1)).alias("taps")))


def approx_tap_delay_quantiles(taps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact tap count and approximate median and 95th percentile delay.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    each task sends a bounded summary per day; the rank error is at most
    1/accuracy of the day's taps.
    """
    quantiles = F.percentile_approx("delay", [0.5, 0.95], accuracy)
    return (timed_taps(taps).groupBy("day")
            .agg(F.count(F.lit(1)).alias("taps"), quantiles.alias("q"))
            .select("day", "taps", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p95_delay")))


def with_time_slot(taps: DataFrame, ts: str = "tapped_at") -> DataFrame:
    """Adds ``slot``: the half-hour slot 1..48 of a service day starting at 03:00."""
    return taps.withColumn("slot", K.time_slot(ts))


def with_calendar_keys(taps: DataFrame, ts: str = "tapped_at") -> DataFrame:
    """Adds the day key yyyyMMdd, the time HHmmss and the month key yyyyMM."""
    return (taps.withColumn("id_jour", K.day_key(ts))
            .withColumn("h_validation", K.time_key(ts))
            .withColumn("mois", K.month_key(ts)))


def history_records(taps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Taps as 8-column history records, plus the taps without an instant.

    Returns (records, quarantine); each distinct tap gives one row in one of
    the two.
    """
    # Filtering before de-duplicating lets each side shuffle only its rows.
    quarantine = (distinct_taps(taps.where(F.col("tapped_at").isNull()))
                  .withColumn("reason", F.lit("missing tapped_at")))
    timed = distinct_taps(taps.where(F.col("tapped_at").isNotNull()))
    records = timed.select(
        F.col("ticket_type").cast("int").alias("id_titre"),
        F.col("reader_id").alias("id_lecteur"),
        F.col("function_code").alias("id_function"),
        K.day_key("tapped_at").alias("id_jour"),
        K.time_slot("tapped_at").alias("id_tranche"),
        K.time_key("tapped_at").alias("h_validation"),
        K.month_key("tapped_at").alias("mois"),
        F.col("validations").cast("int").alias("nbre_validation"),
    )
    return records, quarantine


def tap_problem(df: DataFrame) -> Column:
    """Why a raw tap cannot be loaded, or null when it is good."""
    function = F.upper(F.btrim(F.col("function_code"), F.lit(WHITESPACE)))
    return (F.when(F.col("tapped_at").isNull(), "missing tapped_at")
            .when(clean_reader("reader_id").isNull(), "missing reader_id")
            .when(F.col("ticket_type").isNull(), "missing ticket_type")
            .when(~F.col("ticket_type").between(MIN_TICKET_TYPE, MAX_TICKET_TYPE), "ticket_type out of range")
            .when(F.coalesce(~function.isin(*FUNCTION_CODES), F.lit(True)), "bad function_code"))


def checked_taps(taps: DataFrame) -> DataFrame:
    """Distinct taps with ``reason``: why the tap cannot be loaded, or null."""
    return distinct_taps(taps).withColumn("reason", tap_problem(taps))


def clean_taps(checked: DataFrame) -> DataFrame:
    """Good taps with the reader id trimmed and the function code normalised."""
    return (checked.where(F.col("reason").isNull())
            .select("tap_id", "tapped_at", "received_at",
                    clean_reader("reader_id").alias("reader_id"),
                    "ticket_type",
                    F.upper(F.btrim(F.col("function_code"), F.lit(WHITESPACE))).alias("function_code"),
                    "validations"))


def validate_taps(taps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw taps into clean distinct taps and a quarantine with reasons.

    Clean taps have the reader id trimmed (case kept) and the function code
    trimmed and upper-cased. Each tap_id appears once on either side.
    """
    checked = checked_taps(taps)
    return clean_taps(checked), checked.where(F.col("reason").isNotNull())


def hourly_taps(taps: DataFrame) -> DataFrame:
    """Distinct taps per UTC hour of the tap instant."""
    rows = distinct_taps(taps.where(F.col("tapped_at").isNotNull()).select("tap_id", "tapped_at"))
    return rows.groupBy(K.floor_to("tapped_at", 3600).alias("hour_start")).agg(F.count(F.lit(1)).alias("taps"))


def forecast_hourly_taps(taps: DataFrame, spark, start_us: int, hours: int = 168) -> DataFrame:
    """Expected taps for each hour of [start, start + hours) from all earlier taps.

    The model is a weekly profile: for each hour of the week, the mean of the
    same hour over all weeks since the first tap, an hour without taps counting as zero. It is scaled
    by the ratio of the most recent week's volume to the profile's. ``start`` is a full hour.
    Only taps before ``start`` are read for training.
    """
    start = F.timestamp_micros(F.lit(start_us))
    hour_us, week = 3600 * K.MICROS_PER_SECOND, 7 * 24
    back = F.floor((F.unix_micros("hour_start") - F.lit(start_us)) / hour_us)
    history = (hourly_taps(taps.where(F.col("tapped_at") < start))
               .select("taps", back.alias("hour"), F.pmod(back, F.lit(week)).alias("place")))
    by_place = history.groupBy("place").agg(
        F.sum("taps").alias("taps"), F.sum(F.when(F.col("hour") >= -week, F.col("taps"))).alias("last_week"), F.min("hour").alias("first"))
    whole = Window.partitionBy()  # at most 168 rows
    profile = (by_place.withColumn("weeks", F.floor((F.col("place") - F.min("first").over(whole)) / week))
               .withColumn("mean_taps", F.col("taps") / F.col("weeks"))
               .select("place", (F.col("mean_taps") * F.coalesce(F.sum("last_week").over(whole) / F.sum("mean_taps").over(whole), F.lit(1.0))).alias("expected")))
    targets = spark.range(hours).select(
        F.timestamp_micros(F.lit(start_us) + F.col("id") * hour_us).alias("hour_start"), (F.col("id") % week).alias("place"))
    return (targets.join(profile, "place", "left")
            .select("hour_start", F.coalesce("expected", F.lit(0.0)).cast("double").alias("forecast")))


def mode_hourly(taps: DataFrame, readers: DataFrame) -> DataFrame:
    """Distinct taps and validations per transport mode and UTC hour.

    Taps are first reduced to one row per (reader, hour), so the reader join
    sees a bounded number of rows per reader; unknown readers give mode null.
    """
    per_reader = (reader_taps(taps.where(F.col("tapped_at").isNotNull()), "tapped_at", "validations")
                  .groupBy("reader_id", K.floor_to("tapped_at", 3600).alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("taps"), F.sum("validations").alias("validations")))
    dim = distinct_readers(readers).select(F.col("id_lecteur").alias("reader_id"), "mode")
    return (per_reader.join(dim, "reader_id", "left")
            .groupBy("mode", "hour_start")
            .agg(F.sum("taps").cast("long").alias("taps"), F.sum("validations").cast("long").alias("validations")))


def late_share_by_reader(taps: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per reader: distinct timed taps, those arriving late, and the late share."""
    rows = timed_taps(taps, "reader_id").withColumn("reader_id", clean_reader("reader_id"))
    per_reader = (rows.where(F.col("reader_id").isNotNull()).groupBy("reader_id")
                  .agg(F.count(F.lit(1)).alias("taps"),
                       F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late_taps")))
    return per_reader.withColumn("late_share", (F.col("late_taps") / F.col("taps")).cast("double"))


def station_daily(taps: DataFrame, readers: DataFrame) -> DataFrame:
    """Distinct taps and validations per station, line and UTC day.

    Taps are reduced to one row per (reader, day) before the reader join;
    readers missing from the table or without a station group under null.
    """
    per_reader = (reader_taps(taps.where(F.col("tapped_at").isNotNull()), "tapped_at", "validations")
                  .groupBy("reader_id", K.utc_date("tapped_at").alias("day"))
                  .agg(F.count(F.lit(1)).alias("taps"), F.sum("validations").alias("validations")))
    dim = distinct_readers(readers).select(F.col("id_lecteur").alias("reader_id"), "station", "line_code")
    return (per_reader.join(dim, "reader_id", "left")
            .groupBy("station", "line_code", "day")
            .agg(F.sum("taps").cast("long").alias("taps"), F.sum("validations").cast("long").alias("validations")))


def outage_hours(taps: DataFrame, first_hour: int = 6, last_hour: int = 22) -> DataFrame:
    """Service hours with no tap, on days when the reader tapped at least once.

    Taps are reduced to the distinct (reader, day, hour) cells first; each
    active (reader, day) then expands into its service hours, and an anti
    join on the cells keeps the silent ones. Work is bounded by readers x
    days x hours, whatever a hot reader's tap volume.
    """
    cells = (reader_taps(taps.where(F.col("tapped_at").isNotNull()), "tapped_at")
             .select("reader_id", K.utc_date("tapped_at").alias("day"), K.utc_hour("tapped_at").alias("hour"))
             .distinct())
    days = cells.select("reader_id", "day").distinct()
    hours = days.select("reader_id", "day", F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour - 1))).alias("hour"))
    silent = hours.join(cells, ["reader_id", "day", "hour"], "left_anti")
    day_start_us = F.unix_date("day").cast("long") * K.MICROS_PER_DAY
    start = F.timestamp_micros(day_start_us + F.col("hour").cast("long") * 3600 * K.MICROS_PER_SECOND)
    return silent.select("reader_id", "day", start.alias("hour_start"))


def expected_taps(taps: DataFrame, as_of_us: int, settled_days: int = 3) -> DataFrame:
    """(day, taps_received, taps_expected): final taps of each UTC day that has ended by an instant, while late ones are on their way.

    Only taps received by then are read. The estimate is a chain ladder: from all days old enough it takes by how much the taps of a
    day grow from each of its first ``settled_days`` days after its end to the next, and lets younger days grow by the same
    factors. Days that are settled keep their number.
    """
    day_us = K.MICROS_PER_DAY
    rows = distinct_taps(taps.where(F.col("tapped_at").isNotNull() & (F.unix_micros("received_at") <= as_of_us))
                         .select("tap_id", "tapped_at", "received_at"))
    number = F.floor(F.unix_micros("tapped_at") / day_us)
    # Whole days between the end of the tap's day, at the time of day of the estimate, and its arrival, rounded up.
    step = F.ceil((F.unix_micros("received_at") - (number + 1) * day_us - as_of_us % day_us) / day_us)
    days = (rows.select(number.alias("number"), step.alias("step")).groupBy("number")
            .agg(F.count(F.lit(1)).alias("taps_received"), *[F.count(F.when(F.col("step") <= j, 1)).alias(f"by_{j}") for j in range(settled_days + 1)])
            .withColumn("age", F.lit(as_of_us // day_us - 1) - F.col("number")).where(F.col("age") >= 0))
    whole = Window.partitionBy()  # a row for each day
    expected = F.col("taps_received").cast("double")
    for j in range(settled_days):
        later, earlier = (F.sum(F.when(F.col("age") > j, F.col(f"by_{k}"))).over(whole) for k in (j + 1, j))
        expected *= F.when(F.col("age") <= j, F.coalesce(F.try_divide(later, earlier), F.lit(1.0))).otherwise(1.0)
    return days.select(F.date_from_unix_date(F.col("number").cast("int")).alias("day"), "taps_received", expected.alias("taps_expected"))
