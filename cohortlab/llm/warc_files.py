"""List WARC files and find record-aligned split points in those too large for a single task.

A payload can itself look like WARC records, so a header found mid-file is not necessarily a record boundary. Each task
therefore guesses the first record in its byte range and scans from header to header until it leaves the range. A guess
is confirmed if a chain of scans from the start of the file ends at that offset. Otherwise the range is rescanned from
the offset where the chain ended.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from cohortlab.llm.batches import OutputSchema, iter_rows
from cohortlab.llm.warc_records import CorruptArchiveError, RecordStream
from cohortlab.runtime import create_small_df
from cohortlab.task_files import locate

WARC_SUFFIXES = (".warc", ".warc.gz")
BUFFER_BYTES = 2**18
RANGES_SCHEMA = "path string, size bigint, start bigint, is_record boolean"
RANGE_SCANS_SCHEMA = OutputSchema(
    path=pa.string(), start=pa.int64(), end=pa.int64(), n_records=pa.int64()
)

# A record's byte offset and the number of records before it.
SplitPoint = tuple[int, int]
FILE_START: SplitPoint = (0, 0)


def list_archives(location: str) -> list[tuple[int, str]]:
    """Return (size, path) for a single archive or for all archives under a directory, largest first."""
    filesystem, root = locate(location)
    archives = [filesystem.get_file_info(root)]
    if not archives[0].is_file:
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        archives = [
            info
            for info in entries
            if info.is_file and info.base_name.endswith(WARC_SUFFIXES)
        ]
    return sorted(((info.size, info.path) for info in archives), reverse=True)


@contextmanager
def open_archive(
    location: str, path: str, size: int, start: int
) -> Iterator[RecordStream]:
    """Open an archive under ``location`` as a record stream beginning at byte offset ``start``."""
    filesystem, _ = locate(location)
    with io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES) as file:
        yield RecordStream(file, size, start)


def find_split_points(
    spark: SparkSession, location: str, split_bytes: int
) -> dict[str, list[SplitPoint]]:
    """Return split points about ``split_bytes`` apart for each large archive.

    An archive is split only if it exceeds both twice ``split_bytes`` and twice the average bytes per core; smaller files
    are not worth the extra header scan. Split points never fall inside a gzip member or after a corrupt header.
    """
    files = list_archives(location)
    bytes_per_core = (
        sum(size for size, _ in files) // spark.sparkContext.defaultParallelism
    )
    sizes = {
        path: size
        for size, path in files
        if size > 2 * max(split_bytes, bytes_per_core)
    }
    split_points = {path: [FILE_START] for path in sizes}
    scans = {}
    ranges = [
        (path, size, start, start == 0)
        for path, size in sizes.items()
        for start in range(0, size, split_bytes)
    ]
    while ranges:
        ranges_df = create_small_df(spark, ranges, RANGES_SCHEMA).repartitionByRange(
            len(ranges), "path", "start"
        )
        scans_df = ranges_df.mapInArrow(
            lambda batches: RANGE_SCANS_SCHEMA.batches(
                _scan_ranges(batches, location, split_bytes)
            ),
            RANGE_SCANS_SCHEMA.spark,
        )
        scans |= {(scan.path, scan.start): scan for scan in scans_df.collect()}
        ranges = []
        for path, file_splits in split_points.items():
            while (scan := scans.get((path, file_splits[-1][0]))) and scan.end < sizes[
                path
            ]:
                file_splits.append((scan.end, file_splits[-1][1] + scan.n_records))
            if scan is None:
                ranges.append((path, sizes[path], file_splits[-1][0], True))
    return split_points


def _scan_ranges(
    ranges: Iterable[pa.RecordBatch], location: str, split_bytes: int
) -> Iterator[tuple[str, int, int, int]]:
    for path, size, start, is_record_start in iter_rows(ranges):
        range_end = (start // split_bytes + 1) * split_bytes
        n_records = 0
        with open_archive(location, path, size, start) as stream:
            first_offset = (
                start if is_record_start else stream.find_record(start, range_end)
            )
            if first_offset is None:
                continue
            try:
                for headers in stream.heads(range_end):
                    stream.skip_block(int(headers["content-length"]))
                    n_records += 1
                end = stream.next_offset()
            except CorruptArchiveError:
                end = size
        yield path, first_offset, end, n_records
