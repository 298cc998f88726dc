"""Publish key/value rows to a Kafka topic from the executors.

Each task writes its own rows to the brokers; nothing passes through the
driver. The number of rows sent is counted with an observed metric of the
same write, and the rate is taken over the completed write in floating
point.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eventloom.operators.webhits import to_keyed_messages
from eventloom.sources.generators import generate_web_hits


def publish_messages(df: DataFrame, topic: str, brokers: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write (key, value) rows to ``topic``; return messages, seconds, per_second.

    A null key stays null. Needs Spark's Kafka connector on the classpath.
    """
    observation = Observation("published")
    rows = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    rows = rows.observe(observation, F.count(F.lit(1)).alias("messages"))
    writer = rows.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    start = time.perf_counter()
    writer.save()
    seconds = time.perf_counter() - start
    messages = int(observation.get["messages"])
    return df.sparkSession.createDataFrame(
        [(messages, seconds, messages / seconds if seconds > 0 else None)],
        "messages long, seconds double, per_second double")


def publish_web_hits(spark, n: int, topic: str, brokers: str, seed: int, start_ms: int,
                     step_ms: int = 1) -> DataFrame:
    """Generate n web hits and publish them keyed by client IP."""
    hits = generate_web_hits(spark, n, seed, start_ms, step_ms)
    return publish_messages(to_keyed_messages(hits), topic, brokers)
