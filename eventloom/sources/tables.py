"""Batch sources: Parquet tables in a folder and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.sources import schemas


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, name: str, streaming: bool = False) -> DataFrame:
    """Scan a catalog table, or follow its appends as a stream.

    The stream form returns each appended row once; over a finished table its
    result equals the batch scan.
    """
    if streaming:
        return spark.readStream.table(name)
    return spark.table(name)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each known table of ``data_dir`` as a temporary view for Spark SQL.

    Views read with the declared schemas; tables absent from the folder are
    skipped. Returns the registered view names.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    names = []
    for name in schemas.BY_NAME:
        path = jvm_path(f"{data_dir.rstrip('/')}/{name}.parquet")
        if path.getFileSystem(conf).exists(path):
            read_source(spark, data_dir, name).createOrReplaceTempView(name)
            names.append(name)
    return names
