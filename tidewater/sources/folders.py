"""Numbered output folders in any store that Spark can write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def newest_part(spark: SparkSession, folder: str, name: str, before: int | None = None) -> DataFrame | None:
    """The complete ``folder/name=N`` with the largest N (below ``before``), or None.

    The folder is listed through the same file system interface that Spark writes with, so
    URIs of shared stores work like local paths.
    """
    files, path = _files(spark, folder)
    for number in sorted(_numbers(files, path(folder), name), reverse=True):
        part = f"{folder.rstrip('/')}/{name}={number}"
        if (before is None or number < before) and files.exists(path(f"{part}/_SUCCESS")):
            return spark.read.parquet(part)
    return None


def next_number(spark: SparkSession, folder: str, name: str) -> int:
    """A number above all N of ``folder/name=N``, complete or not."""
    files, path = _files(spark, folder)
    return max(_numbers(files, path(folder), name), default=-1) + 1


def _files(spark: SparkSession, folder: str):
    """The file system of ``folder`` and its class of paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _numbers(files, root, name: str) -> list[int]:
    names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
    return [int(n.split("=")[1]) for n in names if n.startswith(f"{name}=")]
