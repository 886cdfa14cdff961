"""Small file operations through Hadoop's file system, so that they reach any store Spark reads."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it takes it."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, location = file_system(spark, path)
    return bool(fs.exists(location))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, location = file_system(spark, path)
    return bool(fs.exists(location)) and bool(fs.getFileStatus(location).isDirectory())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in order; none if it does not exist."""
    fs, location = file_system(spark, folder)
    return sorted(found.getPath().getName() for found in fs.listStatus(location)) if fs.exists(location) else []


def read_text(spark: SparkSession, path: str) -> str:
    fs, location = file_system(spark, path)
    stream = fs.open(location)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that must not exist yet, whole or not at all; of two writers of one path, the second fails."""
    fs, draft = file_system(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(draft, hadoop.Path(path), spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that they wrote in the same run."""
    fs, location = file_system(spark, path)
    fs.delete(location, True)
