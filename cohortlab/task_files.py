"""Executor-side file access through PyArrow, which supports local and mounted folders, HDFS, S3 and GCS."""

from __future__ import annotations

import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value, so executors need PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_BUFFER_BYTES = 2**20


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not percent-encoded, to a file system and the path within it."""
    scheme, separator, rest = path.partition(":")
    if not separator or "/" in scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def concatenate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's ``parts`` into a temporary file, then rename it to ``target`` once it is complete."""
    for batch in batches:
        for row in batch.to_pylist():
            target_fs, target_path = locate(row["target"])
            folder = target_path.rpartition("/")[0]
            target_fs.create_dir(folder)
            with target_fs.open_output_stream(
                temp_path := f"{folder}/.{uuid.uuid4().hex}"
            ) as output_stream:
                for part_fs, part_path in map(locate, row["parts"]):
                    with part_fs.open_input_stream(part_path) as input_stream:
                        shutil.copyfileobj(
                            input_stream, output_stream, COPY_BUFFER_BYTES
                        )
            target_fs.move(temp_path, target_path)
        yield batch
