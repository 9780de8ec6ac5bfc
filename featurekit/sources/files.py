"""Helpers for directory listings and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark creates this file last, once every task of a write has been committed.
SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Mark a directory populated by multiple writes as complete."""
    _write_bytes(spark, f"{folder}/{SUCCESS_MARKER}", b"")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document."""
    _write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(_read_bytes(spark, path))


def append_files(spark: SparkSession, path: str, source_paths: Iterable[str]) -> None:
    """Append the source files to the small file at ``path`` using a buffered raw byte copy."""
    existing_content = _read_bytes(spark, path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as target:
        target.write(existing_content)
        for source_fs, source in (
            resolve_hadoop_path(spark, source) for source in source_paths
        ):
            with closing(source_fs.open(source)) as stream:
                stream.transferTo(target)


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
