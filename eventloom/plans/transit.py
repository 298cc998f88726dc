"""Jobs over transit data: raw taps, readers, bulk history and paced validations."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import randomness as R
from eventloom.functions import timekeys as K
from eventloom.operators import history as Hs
from eventloom.operators import sentiment as S
from eventloom.operators import stations as St
from eventloom.operators import taps as T
from eventloom.operators import validations as V
from eventloom.session import fresh_location
from eventloom.sinks.tables import append_new_keys, append_table, replace_partitions
from eventloom.sources import generators as G
from eventloom.sources.tables import read_source

JOBS = (
    "busiest_readers", "reader_daily_activity", "orphan_reader_taps", "tap_delay_by_day",
    "approx_distinct_readers_per_day", "approx_tap_delay_quantiles", "with_time_slot", "with_calendar_keys",
    "ridership_by_day_slot", "ridership_by_month_function", "paced_ridership_by_mode_day", "ridership_forecast",
    "validation_history_audit", "validation_history_from_taps", "taps_ingest", "with_random_columns",
    "with_random_time", "sample_foreign_key", "reader_mode_hourly", "late_tap_share_by_reader",
    "station_daily_ridership", "reader_outage_hours", "landed_validation_records", "paced_repeated_rows",
    "station_peak_load", "station_types", "ridership_open_data", "complaints_and_ridership", "validation_history_repair",
    "ridership_nowcast",
)

RANDOM_SEED = 42
# Random columns for taps: a ticket type, a function code, a mode and a card id.
TAP_RANDOM_SPECS = {
    "ticket": R.IntSpec(1, 29),
    "func": R.CodeSpec("F", 1, 6),
    "mode": R.ChoiceSpec(("Bus", "Metro", "RER", "Tram", "Bateau", "Bus_Nuit")),
    "card": R.AlnumSpec(10),
}
FORECAST_START = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)


def _epoch_us(t: dt.datetime) -> int:
    return int(t.timestamp()) * 1_000_000


def _taps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "taps")


def _table_name(job: str) -> str:
    return f"eventloom_{job}_{uuid.uuid4().hex[:10]}"


def busiest_readers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The readers with the most distinct taps, ranked (ties by reader id)."""
    return T.busiest_readers(_taps(spark, data_dir), k).select("reader_id", "taps", "validations", "rank")


def reader_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps and validations per reader and day, with station and mode."""
    return T.reader_daily_activity(_taps(spark, data_dir), read_source(spark, data_dir, "readers"))


def orphan_reader_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers seen in taps but missing from the reader table, with their taps."""
    return T.orphan_reader_taps(_taps(spark, data_dir), read_source(spark, data_dir, "readers"))


def tap_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct taps, taps over an hour late and the longest delay."""
    return T.tap_delay_by_day(_taps(spark, data_dir))


def approx_distinct_readers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated active readers per day, with exact distinct taps."""
    return T.approx_distinct_readers_per_day(_taps(spark, data_dir))


def approx_tap_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of tap delays per day."""
    return T.approx_tap_delay_quantiles(_taps(spark, data_dir))


def with_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tap with its half-hour slot of a service day starting at 03:00."""
    return T.with_time_slot(_taps(spark, data_dir)).select("tap_id", "tapped_at", "slot")


def with_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tap with its day key, HHmmss time and month key."""
    return T.with_calendar_keys(_taps(spark, data_dir)).select("tap_id", "id_jour", "h_validation", "mois")


def ridership_by_day_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and validations per stored day key and slot of the bulk history."""
    return Hs.ridership_by_day_slot(read_source(spark, data_dir, "validation_history"))


def ridership_by_month_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and validations per stored month key and function code."""
    return Hs.ridership_by_month_function(read_source(spark, data_dir, "validation_history"))


def paced_ridership_by_mode_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and validations per day id and transport mode of paced records."""
    return V.ridership_by_mode_day(read_source(spark, data_dir, "validations"))


def ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly taps forecast for the week starting 2024-03-25 00:00 UTC."""
    return T.forecast_hourly_taps(_taps(spark, data_dir), spark, _epoch_us(FORECAST_START), hours=168)


def validation_history_audit(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Status counts of the history keys; failing rows go to a quarantine table."""
    audited = Hs.audit_keys(read_source(spark, data_dir, "validation_history"))
    location = location or fresh_location(spark, "validation_history_audit")
    quarantine = _table_name("history_quarantine")
    return Hs.quarantine_and_count(
        audited, lambda failing: append_table(failing, quarantine, path=f"{location}/quarantine"))


def validation_history_from_taps(spark: SparkSession, data_dir: str, location: str | None = None,
                                 table: str | None = None) -> DataFrame:
    """History records derived from taps, appended to ``table`` (by default a new one) and read back."""
    records, quarantine = T.history_records(_taps(spark, data_dir))
    location = location or fresh_location(spark, "validation_history_from_taps")
    target = table or _table_name("history_from_taps")
    append_table(quarantine, target + "_quarantine", path=f"{location}/quarantine")
    append_table(records, target, path=f"{location}/records")
    return spark.table(target)


def taps_ingest(spark: SparkSession, data_dir: str, location: str | None = None,
                table: str | None = None) -> DataFrame:
    """Clean distinct taps appended to a table (reruns add no tap twice)."""
    # One de-duplication feeds both writes; lost blocks are recomputed.
    checked = T.checked_taps(_taps(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    location = location or fresh_location(spark, "taps_ingest")
    table = table or _table_name("taps_clean")
    append_new_keys(checked.where(F.col("reason").isNotNull()), table + "_quarantine", ["tap_id"], path=f"{location}/quarantine")
    clean = T.clean_taps(checked).withColumn("tap_day", K.utc_date("tapped_at"))
    append_new_keys(clean, table, ["tap_id"], path=f"{location}/clean", partition_col="tap_day")
    checked.unpersist()
    return spark.table(table).drop("tap_day")


def with_random_columns(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """Each tap with reproducible random ticket, function, mode and card columns."""
    taps = _taps(spark, data_dir).select("tap_id")
    return G.with_random_columns(taps, ["tap_id"], TAP_RANDOM_SPECS, seed)


def with_random_time(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED,
                     start: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc),
                     end: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                     steps: int | None = None) -> DataFrame:
    """Each tap with a reproducible random instant, date and time of day."""
    taps = _taps(spark, data_dir).select("tap_id")
    return G.with_random_time(taps, ["tap_id"], seed, start, end, steps)


def sample_foreign_key(spark: SparkSession, data_dir: str, seed: int = RANDOM_SEED) -> DataFrame:
    """History rows with id_lecteur drawn from the reader table's rows.

    The same rows give the same result however many files they are stored in.
    """
    history = read_source(spark, data_dir, "validation_history")
    readers = read_source(spark, data_dir, "readers")
    return Hs.sample_foreign_key(history, readers, "id_lecteur", "id_lecteur", seed)


def reader_mode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps per transport mode and hour, for peak-hour planning per mode."""
    return T.mode_hourly(_taps(spark, data_dir), read_source(spark, data_dir, "readers"))


def late_tap_share_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each reader's taps arriving over an hour late (connectivity problems)."""
    return T.late_share_by_reader(_taps(spark, data_dir))


def station_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps and validations per station, line and day, for station planning."""
    return T.station_daily(_taps(spark, data_dir), read_source(spark, data_dir, "readers"))


def reader_outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between 06:00 and 22:00 UTC without a tap, on a reader's active days."""
    return T.outage_hours(_taps(spark, data_dir))


def landed_validation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paced validation records parsed back from warehouse text files that landed.

    Each landed line is read once (a file listed twice is one file); lines
    that are not 7-field records are left out.
    """
    lines = read_source(spark, data_dir, "landed_lines").select("file_path", "line_no", "line").distinct()
    return V.parse_hive_text_records(lines, "line", keep=("file_path", "line_no"))


def paced_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paced records stored more than once (batches appended twice), with their copies."""
    return V.repeated_rows(read_source(spark, data_dir, "validations"))


def station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest 15 minutes of each station over the whole period, for crowd planning."""
    return St.peak_load(_taps(spark, data_dir), read_source(spark, data_dir, "readers"))


def station_types(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Stations in types by the hours in which they are used, such as commuter or evening stations."""
    return St.station_types(_taps(spark, data_dir), read_source(spark, data_dir, "readers"), k)


def ridership_open_data(spark: SparkSession, data_dir: str, min_taps: int = 5) -> DataFrame:
    """Taps per station, day and ticket type for publication, small numbers merged."""
    return St.open_ridership(_taps(spark, data_dir), read_source(spark, data_dir, "readers"), min_taps)


def complaints_and_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints about a transport mode beside its taps and usual taps, per day and half-hour slot."""
    lexicon = S.lexicon_for(read_source(spark, data_dir, "lexicons"))
    return St.complaints_and_ridership(read_source(spark, data_dir, "posts"), lexicon, _taps(spark, data_dir), read_source(spark, data_dir, "readers"))


def validation_history_repair(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The history with its times, slots and months put right, each record once; rows beyond repair go to quarantine."""
    repaired, beyond = Hs.repaired_keys(read_source(spark, data_dir, "validation_history"))
    location = location or fresh_location(spark, "validation_history_repair")
    target = _table_name("history_repaired")
    append_table(beyond, target + "_quarantine", path=f"{location}/quarantine")
    append_table(repaired, target, path=f"{location}/records")
    return spark.table(target)


def backfill_history_months(taps: DataFrame, table: str) -> list[int]:
    """Replace the months of a history table that taps cover by records made from them; returns these months.

    The table is partitioned by ``mois``. All other months stay as they are, and running it again on the same taps changes nothing.
    """
    records, _ = T.history_records(taps)
    return replace_partitions(records, table, "mois")


def ridership_nowcast(spark: SparkSession, data_dir: str, as_of: dt.datetime = FORECAST_START) -> DataFrame:
    """Each past day's taps received by an instant and their expected final number, while late ones are on their way."""
    return T.expected_taps(_taps(spark, data_dir), _epoch_us(as_of))
