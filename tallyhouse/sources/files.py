"""Path and metadata file helpers that use the same Hadoop file system as Spark."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether any file at or under ``path`` is non-empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getContentSummary(hadoop_path).getLength() > 0
    )


def write_note(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as a version number, to a JSON metadata file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps({"value": value}).encode())


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the value written by ``write_note``, or None if the file is missing or truncated."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)["value"]
    except json.JSONDecodeError:
        return None
