"""Metadata operations on any Hadoop-compatible file system. These helpers do not process table data."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_safe_path_segment(name: str) -> bool:
    """Return whether ``name`` can be used in a path without escaping or risk of path traversal."""
    return re.fullmatch(r"[A-Za-z0-9_-]+", name) is not None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_lines(spark: SparkSession, uri: str) -> Iterator[str]:
    """Yield a file's lines, decompressing by file extension. Each line costs a JVM call, so read only the first few."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(uri)
    )
    stream = hadoop_path.getFileSystem(conf).open(hadoop_path)
    try:
        if codec := getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(conf).getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        reader = getattr(jvm, "java.io.BufferedReader")(
            getattr(jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        )
        yield from iter(reader.readLine, None)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file. An interrupted write leaves the file empty."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the text written by ``write_text``, or an empty string if the file does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def set_flag(spark: SparkSession, path: str, raised: bool = True) -> None:
    """Write a flag file: one byte if set, empty if unset. An interrupted write reads as unset."""
    write_text(spark, path, "1" if raised else "")


def is_flag_set(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0


def list_set_flags(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the set flags in a directory. Usually none are set, so check its total size first."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path) or fs.getContentSummary(hadoop_path).getLength() == 0:
        return []
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.getLen() > 0
    ]


class ManagedFolder:
    """A directory that the current run is about to create. The library only deletes directories of this type."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _resolve_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
