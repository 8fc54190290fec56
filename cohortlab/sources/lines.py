"""Read text files into a line table: ``source_file``, ``line_no`` (1-based) and ``line_text``."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cohortlab import filesystem
from cohortlab.joins import join_lookup
from cohortlab.runtime import compute_checksum, materialize

LINE_COLUMNS = ("source_file", "line_no", "line_text")
LINES_SCHEMA = "source_file string, line_no bigint, line_text string"
# A line table may also include each line's collection site and arrival time.
DELIVERED_LINES_SCHEMA = f"{LINES_SCHEMA}, site string, received_at timestamp"

# A text file, a folder or glob of text files, a Parquet line table (*.parquet), or a line table DataFrame.
LineSource = str | DataFrame
# Folders of part files: a line source containing one or more folders, or a list of folder paths.
FolderSource = LineSource | Sequence[str]

# Matches the path suffix of part files written by this library. Their folder is always read as one logical file.
_PART_FILE_PATTERN = r"/file=[^/]+/part-[^/]+\z"


def read_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Load any supported line source as a line table."""
    if isinstance(source, DataFrame):
        return source
    if _is_parquet_path(source):
        return spark.read.parquet(source)
    return read_text_lines(spark, source)


def read_text_lines(
    spark: SparkSession, path: str, *, line_end: str | None = None
) -> DataFrame:
    """Read text files into a line table, using each file's modification time as ``received_at``.

    ``source_file`` is the file's path relative to the requested folder. LF, CRLF and CR line endings are all
    recognized, unless ``line_end`` specifies a single separator.
    """
    return number_lines(scan_text(spark.read, path, line_end), path)


def read_folders(spark: SparkSession, source: FolderSource) -> DataFrame:
    """Read each folder as one logical ``source_file``, concatenating its part files in name order."""
    if isinstance(source, DataFrame):
        return _concat_parts(source)
    paths = [source] if isinstance(source, str) else list(source)
    if all(map(_is_parquet_path, paths)):
        return _concat_parts(spark.read.parquet(*paths))
    root = posixpath.commonpath(
        posixpath.dirname(filesystem.get_base_folder(spark, path)) or "/"
        for path in paths
    )
    return _number_lines(
        scan_text(spark.read, paths), root.rstrip("/"), is_part=lit(True)
    )


def parent_folder(path: Column | str) -> Column:
    """Return the path up to its last slash, or an empty string if it has none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def fingerprint(spark: SparkSession, source: LineSource) -> str:
    """Return a checksum of the file paths, sizes and modification times under a path, or of a DataFrame's lines."""
    if isinstance(source, DataFrame):
        return compute_checksum(source.select(*LINE_COLUMNS))
    files = spark.read.format("binaryFile").load(source, recursiveFileLookup=True)
    return compute_checksum(files.select("path", "length", "modificationTime"))


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _concat_parts(lines: DataFrame) -> DataFrame:
    parts = lines.groupBy("source_file").agg(F.max("line_no").alias("n_lines"))
    running_total = F.sum("n_lines").over(
        Window.partitionBy(parent_folder("source_file")).orderBy("source_file")
    )
    offsets = materialize(
        parts.select("source_file", (running_total - col("n_lines")).alias("shift"))
    )
    joined = join_lookup(
        lines, offsets, ["source_file"], max_rows=offsets.count(), spread_by=["line_no"]
    )
    updated_cols = {
        "source_file": parent_folder("source_file"),
        "line_no": col("line_no") + col("shift"),
    }
    return joined.withColumns(updated_cols).drop("shift")


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    line_end: str | None = None,
) -> DataFrame:
    """Read text lines along with the input split metadata that ``number_lines`` requires."""
    return reader.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line_text"),
    )


def number_lines(scan: DataFrame, path: str) -> DataFrame:
    """Convert ``scan_text`` output, or one micro-batch of it, to a line table without moving a file into one task.

    Rows are numbered within each input split, then joined to a table of per-split offsets.
    """
    return _number_lines(
        scan,
        filesystem.get_base_folder(scan.sparkSession, path),
        col("uri").rlike(_PART_FILE_PATTERN),
    )


def _number_lines(scan: DataFrame, root: str, is_part: Column) -> DataFrame:
    rows = _freeze_input_splits(
        scan.withColumn("row_id", monotonically_increasing_id())
    )
    path = _uri_to_path(col("uri"))
    logical_file = when(is_part, parent_folder(path)).otherwise(path)
    # Sort by path length first, because Spark's part numbers get a sixth digit after 99,999.
    path_length = when(path.rlike(_PART_FILE_PATTERN), length(path))
    file_window = Window.partitionBy(logical_file).orderBy(
        path_length, path, "split_start"
    )
    splits = materialize(
        rows.groupBy("uri", "split_start")
        .agg(count("*").alias("n_lines"), F.max("row_id").alias("last_row_id"))
        .select(
            "uri",
            "split_start",
            substr(logical_file, lit(len(root) + 2)).alias("source_file"),
            (F.sum("n_lines").over(file_window) - col("last_row_id")).alias("shift"),
        )
    )
    joined = join_lookup(
        rows,
        splits,
        ["uri", "split_start"],
        max_rows=splits.count(),
        spread_by=["split_start"],
    )
    return joined.selectExpr(
        "source_file", "row_id + shift AS line_no", "line_text", "received_at"
    )


def _freeze_input_splits(scan: DataFrame) -> DataFrame:
    """Pin the scan's input splits so that row ids stay deterministic across actions and retries.

    Otherwise Spark recomputes the splits for each action, and they change when the cluster is resized.
    """
    session = scan.sparkSession
    return DataFrame(
        session._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()),
        session,
    )


def _uri_to_path(uri: Column) -> Column:
    encoded_path = regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def write_lines(
    df: DataFrame, line: Column, path: str, *, single_file: bool = False
) -> None:
    """Write one line per row to a new folder. With ``single_file``, only the final stage runs in a single task."""
    lines = df.select(line.alias("line_text"))
    (lines.repartition(1) if single_file else lines).write.text(path)
