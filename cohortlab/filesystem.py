"""Helpers for marker files, manifests and listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

from cohortlab.errors import InvalidArgument


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and host that Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_new_paths(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast if an output path already exists or is given more than once."""
    output_paths = [path.rstrip("/") for path in paths if path is not None]
    for path in output_paths:
        if output_paths.count(path) > 1:
            raise InvalidArgument(f"{path} is given for two outputs")
        if exists(spark, path):
            raise InvalidArgument(
                f"{path} already exists; outputs are never overwritten"
            )


def get_base_folder(spark: SparkSession, path: str) -> str:
    """Return the deepest folder containing everything a file, folder or glob matches, without scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not hadoop_path.isRoot() and not fs.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getPath().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file by writing a temp file and renaming it, so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    create_file(spark, temp_path, json.dumps(content))
    require_new_paths(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not (fs.isDirectory(hadoop_path.getParent()) and fs.exists(hadoop_path)):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted when the application exits, and return its path."""
    path = f"{parent.rstrip('/')}/{name}"
    require_new_paths(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
