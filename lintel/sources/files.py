"""Utilities for small JSON files and directory listings on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def normalize_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, decoded path without its scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def children(
    spark: SparkSession, directory: str, holding: str | None = None
) -> list[str]:
    """Return sorted entry names in ``directory``, optionally only subdirectories with an entry named ``holding``."""
    fs, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/*/{holding or ''}"
    )
    paths = [status.getPath() for status in fs.globStatus(pattern) or []]
    return sorted((path.getParent() if holding else path).getName() for path in paths)


def list_empty_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield relative paths of zero-byte files under ``directory``, skipping hidden paths as Spark does."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    listing = fs.listFiles(hadoop_path, True)
    prefix_length = len(normalize_path(spark, directory).rstrip("/")) + 1
    while listing.hasNext():
        if (status := listing.next()).getLen() == 0:
            path = status.getPath().toUri().getPath()[prefix_length:]
            if not any(name.startswith(("_", ".")) for name in path.split("/")):
                yield path


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, serializing datetimes as ISO 8601 strings. Fails if the file already exists."""
    content = json.dumps(document, indent=2, default=datetime.isoformat).encode()
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no document at {path}.")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def delete_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a scratch or checkpoint directory. It must belong to this run and no longer be in use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.delete(hadoop_path, True)
