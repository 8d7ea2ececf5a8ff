"""Folders on whatever file system their path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the path in its form."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def has_entries(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def rename_folder(spark: SparkSession, old: str, new: str) -> None:
    """Move a folder to a path of the same file system that does not exist yet."""
    fs, source = file_system(spark, old)
    _, target = file_system(spark, new)
    if fs.exists(target) or not fs.rename(source, target):
        raise RuntimeError(f"cannot move {old} to {new}")
