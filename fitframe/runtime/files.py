"""File I/O and listing on any file system Spark is configured for (local, HDFS or an object store)."""

from __future__ import annotations

import gzip
import re
from contextlib import closing

import numpy as np
from pyspark.sql import SparkSession

_CHUNK_BYTES = 1 << 20


class _ChunkedStream:
    """File-like wrapper for a Hadoop stream. Uses small chunks because the JVM copies each buffer several times."""

    def __init__(self, stream):
        self._stream = stream

    def read(self, size: int) -> bytes:
        return bytes(self._stream.readNBytes(min(size, _CHUNK_BYTES)))

    def write(self, content: bytes) -> None:
        for offset in range(0, len(content), _CHUNK_BYTES):
            self._stream.write(content[offset : offset + _CHUNK_BYTES])


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Return a glob pattern that matches exactly this path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match ``pattern``."""
    fs, path = _resolve_path(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write(spark: SparkSession, location: str, content: str | bytes) -> None:
    """Write a small file, encoding text as UTF-8. Fails if the file already exists."""
    fs, path = _resolve_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def write_array(spark: SparkSession, location: str, array: np.ndarray) -> None:
    """Write an array of any size to a gzipped ``.npy`` file. Fails if the file already exists."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.create(path, False)) as stream, gzip.open(
        _ChunkedStream(stream), "wb", compresslevel=1
    ) as file:
        np.lib.format.write_array(file, array, allow_pickle=False)


def read_array(spark: SparkSession, location: str) -> np.ndarray:
    """Read a gzipped ``.npy`` file written by ``write_array``."""
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as stream, gzip.open(_ChunkedStream(stream)) as file:
        return np.lib.format.read_array(file, allow_pickle=False)
