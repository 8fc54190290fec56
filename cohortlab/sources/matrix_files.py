"""Write matrices as text: one folder of ordered part files per matrix, with a single header as the first line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    right,
    sort_array,
    struct,
    when,
)

from cohortlab import filesystem, task_files
from cohortlab.joins import join_lookup
from cohortlab.runtime import create_scratch_folder
from cohortlab.sources.lines import number_lines, scan_text

# Parquet table mapping each output ``file`` to its ``source_file``. Spark's text reader skips it.
MANIFEST_PATH = "_contents/files"
# File systems limit name length, so a folder name keeps at most this many characters of the source file name.
MAX_NAME_LENGTH = 150
SINGLE_PART_NAME = "part-00000.txt"


@dataclass(frozen=True)
class MatrixFiles:
    """Matrix files to write: a line table of patient ``lines``, and each file's nullable ``header_text``."""

    lines: DataFrame
    headers: DataFrame

    def write(self, path: str, *, single_file: bool = False) -> None:
        """Write each file to ``file=<name>/``, header first and lines in order, even if it has no patient lines.

        Lines are range-partitioned, so a large file spans several parts; the readers treat the folder as one logical
        file. With ``single_file``, the parts are then concatenated, with each file's bytes copied by a single task.
        """
        spark = self.lines.sparkSession
        parts_path = f"{create_scratch_folder(spark)}/parts" if single_file else path
        headers = self.headers.selectExpr(
            "source_file", "bigint(NULL) AS line_no", "header_text AS line_text"
        )
        rows = (
            headers.dropna(subset="line_text")
            .union(self.lines.select(*headers.columns))
            .withColumn("file", _folder())
        )
        sorted_rows = rows.repartitionByRange("file", "line_no").sortWithinPartitions(
            "file", "line_no"
        )
        sorted_rows.select("file", "line_text").write.partitionBy("file").text(
            parts_path
        )
        if single_file:
            _concat_part_files(spark, parts_path, path)
        headers.select("source_file", _folder().alias("file")).write.parquet(
            f"{path}/{MANIFEST_PATH}"
        )


def _folder() -> Column:
    """Return a file's folder name. Non-portable names are sanitized and get a hash suffix to avoid collisions."""
    sanitized = regexp_replace(
        right("source_file", lit(MAX_NAME_LENGTH)), r"[^\w.-]|\._|\A_|\A\z", "-"
    )
    return concat_ws(
        "~", sanitized, when(sanitized != col("source_file"), md5("source_file"))
    )


def _extract_file_name(path_col: str) -> Column:
    return regexp_extract(path_col, r"file=([^/]+)(?:/[^/]+)?\z", 1).alias("file")


def _concat_part_files(spark: SparkSession, parts_path: str, path: str) -> None:
    part_files = spark.read.format("binaryFile").load(
        parts_path, recursiveFileLookup=True
    )
    sorted_paths = sort_array(collect_list(struct(length("path"), "path")))["path"]
    target = concat(
        lit(f"{filesystem.qualify_path(spark, path)}/file="),
        "file",
        lit(f"/{SINGLE_PART_NAME}"),
    )
    copies = (
        part_files.groupBy(_extract_file_name("path"))
        .agg(sorted_paths.alias("parts"))
        .withColumn("target", target)
    )
    # These rows are tiny but expensive to process, so prevent Spark from coalescing their partitions.
    copies = copies.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file"
    )
    copies.mapInArrow(task_files.concatenate, copies.schema).write.format("noop").mode(
        "append"
    ).save()


def read_written_matrix(
    spark: SparkSession, path: str, *, numbered: bool = False
) -> DataFrame:
    """Read back ``MatrixFiles.write`` output as ``source_file``, ``line_text`` and, if ``numbered``, ``line_no``."""
    manifest = spark.read.schema("source_file string, file string").parquet(
        f"{path}/{MANIFEST_PATH}"
    )
    scan = scan_text(spark.read, path, line_end="\n")
    if numbered:
        rows = number_lines(scan, path).select(
            _extract_file_name("source_file"), "line_no", "line_text"
        )
    else:
        rows = scan.select(_extract_file_name("uri"), "line_text")
    return join_lookup(
        rows, manifest, ["file"], max_rows=manifest.count(), spread_by=rows.columns
    ).drop("file")
