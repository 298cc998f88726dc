"""Session set-up and shared storage locations.

Every job in this package works on instants in UTC and never depends on the
session time zone for its results; the builder below still pins the zone to
UTC so that shown timestamps read the same everywhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "eventloom",
                  shuffle_partitions: int | None = None,
                  hive: bool = False, rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    Adaptive execution stays on so that shuffle partition counts, join
    strategies and skewed partitions are re-planned from runtime statistics.
    ``rocksdb_state`` keeps streaming state in RocksDB instead of the JVM
    heap, for streams with large state such as cumulative word counts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if hive:
        builder = builder.enableHiveSupport()
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, streaming state and intermediate tables go below it, never
    to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "for checkpoints and intermediate tables")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/eventloom/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared root.

    Sessions without a local SparkContext (Spark Connect) checkpoint to the
    server's own setting and are left as they are.
    """
    try:
        context = spark.sparkContext
    except Exception:
        return
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(spark)}/rdd")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each write made inside as soon as it ends.

    Jobs of several stored steps then need disk for their largest step, not for all of them. Spark before 4.1
    ignores the setting and frees the files when the session's process collects its garbage.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
