"""A Spark data source for web archives: ``*.warc`` and ``*.warc.gz`` files on any file system that PyArrow supports.

The reader packs whole files, or splits of very large ones, into partitions and supports filter pushdown on header
columns. It parses each record's header first and skips the block without decoding it if the record is filtered out.
"""

from __future__ import annotations

import json
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col, spark_partition_id, to_json
from pyspark.sql.types import StructType

from cohortlab import filesystem
from cohortlab.errors import require_integer
from cohortlab.llm.batches import OutputSchema, batch_by_size, iter_rows
from cohortlab.llm.warc_files import (
    BUFFER_BYTES,
    FILE_START,
    find_split_points,
    list_archives,
    open_archive,
)
from cohortlab.llm.warc_records import (
    CorruptArchiveError,
    RecordStream,
    decode_http,
    encode_record,
)
from cohortlab.task_files import locate

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    header_columns: Mapping[str, str] | None = None,
    payloads: bool = True,
    ignore_corrupt: bool = False,
    partition_bytes: int = 2**27,
) -> DataFrame:
    """Read the records that match ``where`` from an archive, or from all archives under a directory.

    The columns are those of ``HEADER_COLUMNS`` and ``header_columns`` (column name to field name), ``content_length``,
    all ``headers`` by lowercase name, ``http_status``, the ``payload``, and the record's ``file`` and ``record_no``.
    An HTTP message's payload is its decoded body. If ``payloads`` is False, no block is decoded, and ``http_status``
    and ``payload`` are null. A corrupt file raises an error unless ``ignore_corrupt`` is set, in which case the
    records before the corruption are returned.

    A file large enough to cause a straggler task is read in splits of about ``partition_bytes``, yielding the same
    rows. Finding the split points eagerly runs a Spark job. An ignored corrupt payload then truncates only its split.

    Only predicates on header columns passed in ``where`` are pushed down. Spark 4.1 reuses the filters last pushed
    into a Python source for all its later scans, so pushdown is blocked for filters applied to the result.
    """
    require_integer("partition_bytes", partition_bytes, 1)
    register(spark)
    qualified_path = filesystem.qualify_path(spark, path)
    records = spark.read.format(WarcSource.name()).load(
        qualified_path,
        cuts=json.dumps(find_split_points(spark, qualified_path, partition_bytes)),
        header_columns=json.dumps(dict(header_columns or {})),
        payloads=payloads,
        ignore_corrupt=ignore_corrupt,
        partition_bytes=partition_bytes,
        min_partitions=spark.sparkContext.defaultParallelism,
    )
    # Pushdown barrier: the predicate is always true, but Spark never pushes a filter past a nondeterministic one.
    return records.where(where).where(spark_partition_id() >= 0)


def write_warc(
    records: DataFrame, path: str, *, file_bytes: int = 2**27, level: int = 3
) -> None:
    """Write rows of ``headers`` (a map) and ``block`` to a new directory, in files of up to about ``file_bytes``.

    Content-Length is added, null fields are omitted and a null block is written as empty. Files are committed only
    after every task has succeeded, so task retries do not produce duplicate records.
    """
    spark = records.sparkSession
    filesystem.require_new_paths(spark, path)
    register(spark)
    rows = records.select(to_json("headers"), col("block").cast("binary"))
    writer = rows.write.format(WarcSource.name()).mode("append")
    writer.save(
        filesystem.qualify_path(spark, path), file_bytes=file_bytes, level=level
    )


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable the Python filter pushdown that it requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark looks Python sources up in the calling thread's active session, and a new thread has none.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


class WarcSource(ds.DataSource):
    """The ``warc`` data source. Its options are the keyword arguments of ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return WarcReader(self.options).layout.spark

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten")
        return WarcWriter(self.options)


class _WarcPartition(NamedTuple):
    """A file split: the records between two byte offsets of a file of ``size`` bytes."""

    path: str
    size: int
    start: int
    end: int
    records_before: int


class WarcReader(ds.DataSourceReader):
    """Plans and reads the input partitions of one scan."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._options = options
        columns = HEADER_COLUMNS | json.loads(options.get("header_columns", "{}"))
        self._fields = {column: field.lower() for column, field in columns.items()}
        self._filters: list[ds.Filter] = []
        self.layout = OutputSchema(
            **dict.fromkeys(columns, pa.string()),
            content_length=pa.int64(),
            headers=pa.map_(pa.string(), pa.string()),
            http_status=pa.int32(),
            payload=pa.binary(),
            file=pa.string(),
            record_no=pa.int64(),
        )

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [
            condition for condition in filters if self._is_on_header(condition)
        ]
        return [condition for condition in filters if not self._is_on_header(condition)]

    def partitions(self) -> Sequence[ds.InputPartition]:
        """Pack file splits into partitions. A file is one split unless the ``cuts`` option lists its split points."""
        files = list_archives(self._options["path"])
        split_points = json.loads(self._options.get("cuts", "{}"))
        splits = []
        for size, path in files:
            starts, records_before = zip(*split_points.get(path, [FILE_START]))
            splits += (
                _WarcPartition(path, size, *bounds)
                for bounds in zip(starts, [*starts[1:], size], records_before)
            )
        bytes_per_core = sum(size for size, _ in files) // int(
            self._options.get("min_partitions", 1)
        )
        max_bytes = min(
            int(self._options.get("partition_bytes", 2**27)), bytes_per_core // 2
        )
        groups = list(
            batch_by_size(splits, lambda split: split.end - split.start, max_bytes)
        )
        return [ds.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        return self.layout.batches(
            chain.from_iterable(map(self._read_piece, partition.value))
        )

    def _is_on_header(self, condition: ds.Filter) -> bool:
        if isinstance(condition, ds.Not):
            return self._is_on_header(condition.child)
        is_supported = type(condition) in (
            *COMPARISONS,
            ds.IsNull,
            ds.IsNotNull,
            ds.EqualNullSafe,
        )
        return is_supported and ".".join(condition.attribute) in (
            *self._fields,
            "content_length",
        )

    def _read_piece(self, split: _WarcPartition) -> Iterator[tuple]:
        with open_archive(
            self._options["path"], split.path, split.size, split.start
        ) as stream:
            try:
                yield from self._read_records(stream, split)
            except CorruptArchiveError as error:
                if self._options.get("ignore_corrupt", "false").lower() != "true":
                    raise CorruptArchiveError(f"{split.path}: {error}") from error

    def _read_records(
        self, stream: RecordStream, split: _WarcPartition
    ) -> Iterator[tuple]:
        include_payloads = self._options.get("payloads", "true").lower() == "true"
        for record_no, headers in enumerate(
            stream.heads(split.end), split.records_before + 1
        ):
            row: dict[str, Any] = {
                column: headers.get(field) for column, field in self._fields.items()
            }
            row["content_length"] = length = int(headers["content-length"])
            matches_filters = all(
                _evaluate_filter(condition, row) for condition in self._filters
            )
            status = payload = None
            if matches_filters and include_payloads:
                payload = stream.read_block(length)
                if (
                    headers.get("content-type", "")
                    .lower()
                    .startswith("application/http")
                ):
                    status, payload = decode_http(payload)
            else:
                stream.skip_block(length)
            if matches_filters:
                yield *row.values(), list(
                    headers.items()
                ), status, payload, split.path, record_no


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    """The final paths of the files written by one successful task."""

    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes temporary ``.draft`` files, which readers ignore, and renames those of successful tasks on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 2**27))
        self._level = int(options.get("level", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        fs, output_dir = locate(self._path)
        fs.create_dir(output_dir)
        members = (
            encode_record(json.loads(headers or "{}"), block or b"", self._level)
            for headers, block in iter_rows(iterator)
        )
        paths = []
        for first_member in members:
            paths.append(f"{output_dir}/part-{uuid.uuid4().hex}.warc.gz")
            with fs.open_output_stream(
                f"{paths[-1]}.draft", compression=None, buffer_size=BUFFER_BYTES
            ) as file:
                size = file.write(first_member)
                while size < self._file_bytes and (member := next(members, None)):
                    size += file.write(member)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        fs, output_dir = locate(self._path)
        fs.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            fs.move(f"{path}.draft", path)
        fs.open_output_stream(f"{output_dir}/_SUCCESS").close()


def _evaluate_filter(condition: ds.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if compare := COMPARISONS.get(type(condition)):
        return (
            None
            if value is None or condition.value is None
            else compare(value, condition.value)
        )
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (value is None) == isinstance(condition, ds.IsNull)
