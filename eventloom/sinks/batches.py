"""Batches of a stream that reach their folders exactly once.

A stream may run its last batch again after a stop. Here a batch is first written to a folder of its own, which one rename
then declares complete; only after that its files move to where readers see them. A batch that runs again finds the complete
folder and moves what is still there, so no row is repeated or lost wherever the run broke off. This needs a file system
that renames folders in one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that it lies in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder and those above it, unless they are there."""
    p, fs = hadoop_path(spark, path)
    fs.mkdirs(p)


def land_once(spark: SparkSession, batch_id: int, log: str, write: Callable[[str], None], folder_of: Callable[[str], str]) -> None:
    """Run ``write(folder)`` for a batch and move its files on, once for each ``batch_id``.

    ``folder_of`` names the folder for the files of a partition folder that ``write`` makes, one level deep, or for those
    outside any (``""``, a folder that exists). All these folders lie in folders that are there already. ``log`` must be in the same file system and belong to one stream; it
    keeps an empty folder for each batch.
    """
    complete, fs = hadoop_path(spark, f"{log}/{batch_id}")
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # looked up once, as batches may have thousands of folders
    if not fs.exists(complete):
        attempt = f"{log}/_attempt-{batch_id}-{uuid.uuid4().hex[:12]}"
        write(attempt)
        _rename(fs, new_path(attempt), complete)

    def visible(folder) -> list:
        # Not listFiles: it asks for each file's permissions, which starts a process on some local file systems.
        return [status for status in fs.listStatus(folder) if not status.getPath().getName().startswith(("_", "."))]

    def move(files: list, place: str) -> None:
        for status in files:
            _rename(fs, status.getPath(), new_path(f"{place}/batch-{batch_id}-{status.getPath().getName()}"))

    found = visible(complete)
    folders = [status.getPath() for status in found if status.isDirectory()]
    for folder in folders:
        place = folder_of(folder.getName())
        if fs.exists(new_path(place)):
            move(visible(folder), place)
        else:
            _rename(fs, folder, new_path(place))
    if len(folders) < len(found):
        move([status for status in found if not status.isDirectory()], folder_of(""))


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")
