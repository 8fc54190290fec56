"""Streaming sources for Parquet tables and folders of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cohortlab.filesystem import escape_glob
from cohortlab.sources.lines import scan_text

# A backlog is processed in micro-batches of at most this many files.
FILES_PER_MICRO_BATCH = 1000
# By default Spark ignores files over a week older than the newest it has seen, but late files must always be processed.
MAX_FILE_AGE = "3650000d"

# The path of a Parquet table, or any streaming DataFrame with the same columns.
StreamSource = str | DataFrame


def open_stream(spark: SparkSession, source: StreamSource, schema: str) -> DataFrame:
    """Read a table as a stream of its existing files and any files added to its folder later."""
    if isinstance(source, DataFrame):
        return source
    folder, separator, name = source.rstrip("/").rpartition("/")
    # The file source accepts a folder or a glob but not a plain file, so wrap the name in a glob that matches only it.
    pattern = "{" + escape_glob(name) + "}"
    return (
        _create_stream_reader(spark)
        .schema(schema)
        .parquet(f"{folder}{separator}{pattern}")
    )


def open_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's existing and newly added text files as a stream. Line numbers must be assigned afterwards."""
    return scan_text(_create_stream_reader(spark), folder)


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_MICRO_BATCH, maxFileAge=MAX_FILE_AGE
    )
