"""Small text files and folder listings in the storage that Spark itself reads: local disk, HDFS or an object store."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def _at(path: str):
    """(JVM, file system, path object) for a path of the running session."""
    spark = SparkSession.active()
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(path: str) -> bool:
    _, store, place = _at(path)
    return store.exists(place)


def names(folder: str) -> list[str]:
    """Names of the files and folders directly in a folder; none if it does not exist."""
    _, store, place = _at(folder)
    return sorted(s.getPath().getName() for s in store.listStatus(place)) if store.exists(place) else []


def read_text(path: str) -> str:
    jvm, store, place = _at(path)
    source = store.open(place)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def write_text(path: str, text: str) -> None:
    """Replace the file in one step as far as the storage allows: readers see the old text or the new one."""
    _, store, place = _at(path)
    out = store.create(place, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def qualified(path: str) -> str:
    """The path with its scheme; one without a scheme lies in the session's default file system."""
    _, store, place = _at(path)
    return store.makeQualified(place).toString()


def size(path: str) -> int:
    """Bytes of a file."""
    _, store, place = _at(path)
    return store.getFileStatus(place).getLen()


def task_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for use within a task; `path` must be qualified."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
