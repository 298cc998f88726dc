"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with hooking and pointer jumping: every vertex starts with the
smallest id among itself and its neighbours. Each round takes the smallest
label over the neighbours, and all vertices with one label move together to the
smallest that any of them has met, or to the label of their label. Labels
only decrease and stay inside the component, so the fixed point labels each
vertex with the smallest id of its component. Since whole groups move, the number
of rounds grows with the logarithm of the number of vertices in practice, also
for long chains.

Each round is three joins and two grouped minima with partial aggregation; a
hub vertex with many edges is handled by adaptive skew-join splitting. The
labels are written to shared storage every round, so the
lineage stays short and a lost executor recomputes one round at most. Read
back, they have the size of their files for the planner: estimates that pass through
all joins of all rounds double their digits each time until they fill the memory
of the session's process.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import fresh_location


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge between two different vertices, once each."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex on an edge; component = smallest vertex id."""
    spark = edges.sparkSession
    folder = fresh_location(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        # Small files can hold many vertices, so no join may gather them in one process because of their size.
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}").hint("merge")

    e = stored(undirected(edges, src, dst), "edges")
    labels = stored(e.groupBy(F.col("a").alias("vertex")).agg(F.least(F.col("a"), F.min("b")).alias("label")), "labels-0")
    for turn in count(1):
        met = (e.join(labels.withColumnRenamed("vertex", "a"), "a")
               .groupBy(F.col("b").alias("vertex")).agg(F.min("label").alias("met")))
        step = labels.join(met, "vertex")
        lower = (step.select("label", F.col("met").alias("lower"))
                 .unionByName(labels.select(F.col("vertex").alias("label"), F.col("label").alias("lower")))
                 .groupBy("label").agg(F.min("lower").alias("lower")))
        moved = step.join(lower.hint("merge"), "label").select("vertex", F.least("label", "met", "lower").alias("label"))
        # Only the last two rounds are needed, so they take turns in two folders.
        moved = stored(moved, f"labels-{turn % 2}")
        changed = (moved.join(labels.withColumnRenamed("label", "old"), "vertex")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = moved
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
