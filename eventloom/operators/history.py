"""The bulk validation history record: ridership counts and key audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventloom.functions.randomness import draw
from eventloom.functions.timekeys import slot_of
from eventloom.session import ensure_checkpoint_dir

SIX_DIGITS = r"\A[0-9]{6}\z"


def ridership_by_day_slot(history: DataFrame) -> DataFrame:
    """Rows and validations per stored (day key, slot); null keys left out."""
    rows = history.where(F.col("id_jour").isNotNull() & F.col("id_tranche").isNotNull())
    return (rows.groupBy("id_jour", "id_tranche")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("nbre_validation").cast("long").alias("validations")))


def ridership_by_month_function(history: DataFrame) -> DataFrame:
    """Rows and validations per stored (month key, function code)."""
    return (history.groupBy("mois", "id_function")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("nbre_validation").cast("long").alias("validations")))


def _valid_day_key(day: Column) -> Column:
    y = F.floor(day / 10000)
    m = F.pmod(F.floor(day / 100), F.lit(100))
    d = F.pmod(day, F.lit(100))
    in_range = day.between(10000101, 99991231) & m.between(1, 12) & (d >= 1)
    # make_date is only evaluated on rows whose month is valid.
    last_day = F.dayofmonth(F.last_day(F.make_date(y.cast("int"), m.cast("int"), F.lit(1))))
    return F.when(in_range, d <= last_day).otherwise(F.lit(False))


def key_status(history: DataFrame) -> Column:
    """The first problem of a history row's keys, or 'ok'."""
    day, slot, time, month = (F.col(c) for c in ("id_jour", "id_tranche", "h_validation", "mois"))
    hh = F.substring(time, 1, 2).cast("int")
    mm = F.substring(time, 3, 2).cast("int")
    ss = F.substring(time, 5, 2).cast("int")
    good_time = time.rlike(SIX_DIGITS) & (hh <= 23) & (mm <= 59) & (ss <= 59)
    return (F.when(day.isNull() | slot.isNull() | time.isNull() | month.isNull(), "missing")
            .when(~_valid_day_key(day), "bad_day")
            .when(~good_time, "bad_time")
            .when(month != F.floor(day / 100), "month_mismatch")
            .when(slot != slot_of(hh, mm), "slot_mismatch")
            .otherwise("ok"))


def audit_keys(history: DataFrame) -> DataFrame:
    """Every history row with its ``status``."""
    return history.withColumn("status", key_status(history))


def repaired_keys(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired records, rows beyond repair as they are).

    The day and the time of a row decide its month and slot, and leading zeros that a time lost come back.
    A row is beyond repair if its day is no calendar date or its time none of the day. Repaired rows that are equal are one record.
    """
    time = F.lpad("h_validation", 6, "0")
    hh, mm, ss = (F.substring(time, start, 2).cast("int") for start in (1, 3, 5))
    digits = F.coalesce(F.col("h_validation").rlike(r"\A[0-9]{1,6}\z"), F.lit(False))
    good = digits & F.when(digits, (hh <= 23) & (mm <= 59) & (ss <= 59)) & F.coalesce(_valid_day_key(F.col("id_jour")), F.lit(False))
    marked = history.withColumn("__good", good)
    fixed = {"h_validation": time, "mois": F.floor(F.col("id_jour") / 100).cast("int"), "id_tranche": slot_of(hh, mm)}
    repaired = marked.where("__good").select(*[fixed.get(c, F.col(c)).alias(c) for c in history.columns]).distinct()
    return repaired, marked.where("NOT __good").drop("__good")


STATUSES = ("missing", "bad_day", "bad_time", "month_mismatch", "slot_mismatch", "ok")


def status_counts(audited: DataFrame) -> DataFrame:
    """Rows per key-audit status."""
    return audited.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_and_count(audited: DataFrame, write) -> DataFrame:
    """Write the failing rows with ``write`` and count every status in the same pass.

    The counts are observed metrics of the write's own scan, so the history
    is read once; the result has one row per status that occurs.
    """
    observation = Observation("key_audit")
    metrics = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES]
    write(audited.observe(observation, *metrics).where(F.col("status") != "ok"))
    counts = observation.get
    rows = [(s, int(counts[s])) for s in STATUSES if counts[s] > 0]
    return audited.sparkSession.createDataFrame(rows, "status string, rows long")


def numbered_values(dim: DataFrame, column: str) -> DataFrame:
    """The column's values numbered 0..m-1 in value order, duplicates kept.

    The values are range-sorted across the cluster; each row's number is its
    partition's offset plus its position inside the partition. Only one count
    per partition reaches the driver, so no task or the driver holds the
    table. Equal values are interchangeable, so the numbering is
    deterministic.
    """
    ordered = (dim.select(column).where(F.col(column).isNotNull()).orderBy(column)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint()
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).orderBy("__pid").collect()
    offsets, running = [], 0
    for row in sizes:
        offsets.append((row["__pid"], running))
        running += row["n"]
    spark = dim.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "__pid int, __offset long")
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offset_df), "__pid")
            .select((F.col("__offset") + position).alias("idx"), column))


#: Copies of one row that are written out together.
COPIES_AT_ONCE = 100_000


def numbered_copies(rows: DataFrame, number: str) -> DataFrame:
    """``rows`` with the copies of each row numbered from 0 in the column ``number``.

    Equal rows can't be told apart, so row and number identify a record however the table is
    stored. Copies are counted before the shuffle, and a row with very many is spread over several tasks.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    blocks = counted.withColumn("__from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__copies") - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
    last = F.least(F.col("__copies"), F.col("__from") + COPIES_AT_ONCE) - 1
    few = blocks.where(F.col("__copies") <= COPIES_AT_ONCE)
    many = blocks.where(F.col("__copies") > COPIES_AT_ONCE).repartition("__from")
    return few.unionByName(many).select(*rows.columns, F.explode(F.sequence("__from", last)).alias(number))


def sample_foreign_key(rows: DataFrame, dim: DataFrame, column: str, dim_column: str, seed: int,
                       identity: Sequence[str | Column] | None = None) -> DataFrame:
    """Replace ``column`` with a value drawn uniformly from the dimension's rows.

    Draws are with replacement over the dimension's rows, so a value listed
    twice is twice as likely. Each row's draw hashes (seed, identity), so it
    does not depend on partitioning. Without ``identity``, a row is known by its
    values and the number of its copy. Drawn indexes are uniform, so neither side of the
    join is skewed.
    """
    ensure_checkpoint_dir(dim.sparkSession)
    numbered = numbered_values(dim, dim_column)
    m = numbered.count()
    if m == 0:
        raise ValueError("the dimension table has no values to draw from")
    columns = rows.columns
    if identity is None:
        rows = numbered_copies(rows, "__copy")
        # Nulls are skipped by the hash, so their places are part of it.
        identity = [*columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns]), "__copy"]
    drawn = rows.withColumn("__idx", F.pmod(draw(seed, column, identity), F.lit(m)))
    joined = drawn.join(numbered.withColumnRenamed("idx", "__idx").withColumnRenamed(dim_column, "__value"),
                        "__idx")
    return joined.select(*[F.col("__value").alias(c) if c == column else F.col(c) for c in columns])
