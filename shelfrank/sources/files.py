"""File utilities for any Hadoop-compatible file system (HDFS, S3, local)."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.frames import union_with_label


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows` from a sample of its files; return 0 for a stream."""
    paths = [] if rows.isStreaming else sorted(rows.inputFiles())
    sampled_files = [
        _resolve_hadoop_path(rows.sparkSession, unquote(path))
        for path in paths[:: 1 + len(paths) // 64]
    ]
    sizes = [
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in sampled_files
    ]
    return sum(sizes) * len(paths) // max(1, len(sizes))


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first `limit` bytes of any file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    return read_bytes(spark, path).decode("utf-8")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def fingerprints(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, str]:
    """Return a digest of the file paths, sizes and modification times under each named path.

    Spark lists the files and aggregates their metadata without reading their contents.
    """
    for path in paths.values():
        if not exists(spark, path):
            raise FileNotFoundError(f"No such file or folder: {path}")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    file_listing = union_with_label(
        "name", {name: reader.load(path) for name, path in paths.items()}
    )
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return dict.fromkeys(paths, "") | dict(
        file_listing.groupBy("name").agg(digest).collect()
    )


def require_shared_path(spark: SparkSession, path: str) -> None:
    """Raise `ValueError` if `path` resolves to node-local storage when running on a cluster.

    Use an explicit ``file:`` scheme for a directory that is mounted on every node.
    """
    is_local = _resolve_hadoop_path(spark, path)[
        0
    ].getScheme() == "file" and not path.startswith("file:")
    if is_local and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"{path} is on this machine only; name a location that the cluster shares"
        )


class ManagedDirectory:
    """A directory with a unique random name. These are the only directories this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """The directory path, which does not exist until the first write."""
        return self._path

    def remove(self) -> None:
        """Recursively delete the directory."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)
