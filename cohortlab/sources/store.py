"""Versioned Parquet tables for merge and streaming jobs, on any file system and without a table format library.

A store is a folder of related tables. A commit writes its rows to new ``batch=...`` subfolders, then publishes a small
manifest listing the folders to read, which makes it atomic across tables. Files are never overwritten or deleted;
superseded rows are dropped at read time (merge-on-read). A store supports only one writer at a time.

Concurrently with each commit, earlier batches of tables with a key or lookup column are compacted, so the batch count
grows logarithmically with the number of commits. Large batches are split into buckets of bounded size, and a lookup
reads only the buckets for its keys.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cohortlab import filesystem
from cohortlab.errors import InvalidArgument
from cohortlab.joins import join_lookup
from cohortlab.runtime import concurrently, map_concurrently, create_small_df

# Compaction fan-in: this many batches at the same level (``times_merged``) are merged into one.
MERGED_AT_ONCE = 4
BYTES_PER_BUCKET = 4 * 2**20
MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class Table:
    """A stored table's schema and merge semantics. Tables are append-only by default.

    With a ``key``, rows are upserted or, if the table is ``additive``, summed per key. With ``restated_by``, committing
    a key to that other table invalidates all earlier rows with that key in this one. A ``snapshot`` table is fully
    replaced on each write. ``lookup`` is the column that rows are usually looked up by, and is used for bucketing.
    """

    schema: str
    key: tuple[str, ...] = ()
    additive: bool = False
    restated_by: str | None = None
    snapshot: bool = False
    lookup: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        """The column names."""
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class _Batch:
    """A folder containing a table's rows from commits ``first`` through ``last``."""

    name: str
    first: int
    last: int
    times_merged: int
    n_buckets: int
    n_bytes: int


@dataclass(frozen=True)
class _Manifest:
    """Store state after ``version`` commits: the ``last_change`` name and each table's batches, oldest first."""

    version: int
    last_change: str | None
    tables: dict[str, Table]
    batches: dict[str, list[_Batch]]

    @staticmethod
    def path(store: str, version: int) -> str:
        return f"{store}/manifests/{version:010d}.json"

    @classmethod
    def latest(cls, spark: SparkSession, store: str) -> _Manifest | None:
        """Load the latest manifest, if any. Versions are contiguous, so exponential search avoids listing them."""

        def is_latest_or_beyond(version: int) -> bool:
            return not filesystem.exists(spark, cls.path(store, version + 1))

        bound = 0
        while not is_latest_or_beyond(bound):
            bound = 2 * bound + 1
        if not bound:
            return None
        data = filesystem.read_json(
            spark,
            cls.path(store, bisect_left(range(bound), True, key=is_latest_or_beyond)),
        )
        tables = {
            name: Table(**table | {"key": tuple(table["key"])})
            for name, table in data["tables"].items()
        }
        batches = {
            name: [_Batch(**batch) for batch in entries]
            for name, entries in data["batches"].items()
        }
        return cls(**data | {"tables": tables, "batches": batches})

    def publish(self, spark: SparkSession, store: str) -> None:
        filesystem.write_json(spark, self.path(store, self.version), asdict(self))


_Scan = Callable[[str, Sequence[_Batch]], DataFrame]


@dataclass(frozen=True)
class Store:
    """A set of named ``tables`` stored under ``path``."""

    spark: SparkSession
    path: str
    tables: Mapping[str, Table]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open an existing store using the table definitions in its manifest."""
        manifest = _Manifest.latest(spark, path)
        if manifest is None:
            raise InvalidArgument(f"{path} holds no store")
        return cls(spark, path, manifest.tables)

    @property
    def last_change(self) -> str | None:
        """The name of the latest committed change."""
        return self._manifest().last_change

    def commit(self, change_name: str, **table_dfs: DataFrame) -> None:
        """Atomically write rows to the given tables."""
        self._write(replace(self._manifest(), last_change=change_name), table_dfs)

    def compact(self) -> None:
        """Rewrite each table's current rows as one batch. Readers skip earlier batches, which can then be archived."""
        empty_manifest = replace(
            self._manifest(), batches={table: [] for table in self.tables}
        )
        self._write(empty_manifest, {table: self.read(table) for table in self.tables})

    def read(self, table: str, *, newest_only: bool = False) -> DataFrame:
        """Return a snapshot of a table's current rows, unaffected by later commits.

        With ``newest_only``, read only the latest batch. Right after a commit to the table, it holds that commit's rows.
        """
        manifest = self._manifest()
        batches = (
            manifest.batches[table][-1:] if newest_only else manifest.batches[table]
        )
        return self._current(table, manifest, batches, self._scan).select(
            *self.tables[table].columns
        )

    def find(self, table: str, keys: DataFrame, n_keys: int | None = None) -> DataFrame:
        """Semi-join the current rows to ``keys`` on all its columns, which must be part of the table's key, if any.

        ``keys`` is counted unless ``n_keys`` is given. If it is small, the table is not shuffled. If it includes the
        table's ``lookup`` column, only the matching buckets are read.
        """
        manifest = self._manifest()
        definition = self.tables[table]
        if manifest.batches[table] and n_keys is None:
            n_keys = keys.count()
        if not (manifest.batches[table] and n_keys):
            return create_small_df(self.spark, [], definition.schema)

        @cache
        def get_buckets(column: str) -> list[int]:
            return [
                row[0]
                for row in keys.select(_bucket_id(column, MAX_BUCKETS))
                .distinct()
                .collect()
            ]

        def get_folders(name: str, batch: _Batch) -> list[str]:
            folder = self._folder(name, batch.name)
            column = self.tables[name].lookup
            if batch.n_buckets == 1 or column not in keys.columns:
                return [folder]
            bucket_paths = {
                f"{folder}/bucket={bucket % batch.n_buckets}"
                for bucket in get_buckets(column)
            }
            return [
                path
                for path in sorted(bucket_paths)
                if filesystem.exists(self.spark, path)
            ]

        def scan_matching(name: str, batches: Sequence[_Batch]) -> DataFrame:
            rows = self._rows(
                name,
                [folder for batch in batches for folder in get_folders(name, batch)],
            )
            return join_lookup(
                rows,
                keys,
                keys.columns,
                max_rows=n_keys,
                spread_by=["row_no"],
                how="left_semi",
            )

        return self._current(
            table, manifest, manifest.batches[table], scan_matching
        ).select(*definition.columns)

    def _manifest(self) -> _Manifest:
        manifest = _Manifest.latest(self.spark, self.path)
        if manifest is None:
            return _Manifest(
                0, None, dict(self.tables), {table: [] for table in self.tables}
            )
        if manifest.tables != self.tables:
            raise InvalidArgument(f"{self.path} is the store of another kind of job")
        return manifest

    def _write(self, base: _Manifest, table_dfs: Mapping[str, DataFrame]) -> None:
        version = base.version + 1

        def write_table(table: str) -> _Batch:
            return self._write_batch(
                table,
                table_dfs[table].withColumn("commit_no", lit(version)),
                version,
                version,
            )

        new_batches, compacted_batches = concurrently(
            self.spark,
            lambda: map_concurrently(self.spark, write_table, table_dfs),
            lambda: concurrently(
                self.spark,
                *(partial(self._merged, table, base) for table in self.tables),
            ),
        )
        batches = dict(zip(self.tables, compacted_batches, strict=True))
        for table, batch in zip(table_dfs, new_batches, strict=True):
            batches[table] = (
                [batch] if self.tables[table].snapshot else [*batches[table], batch]
            )
        replace(base, version=version, batches=batches).publish(self.spark, self.path)

    def _merged(self, table: str, manifest: _Manifest) -> list[_Batch]:
        """Apply tiered compaction and bucketing to a table's newest batches, and return the updated batch list."""
        definition = self.tables[table]
        batches = manifest.batches[table]
        if not (batches and (definition.key or definition.lookup)):
            return batches
        older, level, n_peers = (
            batches[:-1],
            batches[-1].times_merged,
            MERGED_AT_ONCE - 1,
        )
        while [batch.times_merged for batch in older[-n_peers:]] == [level] * n_peers:
            older, level = older[:-n_peers], level + 1
        to_merge = batches[len(older) :]
        n_full_buckets = (
            sum(batch.n_bytes for batch in to_merge) // BYTES_PER_BUCKET
            if definition.lookup
            else 0
        )
        n_buckets = min(2 ** n_full_buckets.bit_length(), MAX_BUCKETS)
        if len(to_merge) == 1 and (n_buckets == 1 or to_merge[0].n_buckets > 1):
            return batches
        rows = self._current(table, manifest, to_merge, self._scan)
        return [
            *older,
            self._write_batch(
                table, rows, to_merge[0].first, to_merge[-1].last, level, n_buckets
            ),
        ]

    def _write_batch(
        self,
        table: str,
        rows: DataFrame,
        first_commit: int,
        last_commit: int,
        level: int = 0,
        n_buckets: int = 1,
    ) -> _Batch:
        # The random suffix prevents a retry from colliding with files left by an interrupted attempt.
        name = f"{last_commit:010d}-{uuid.uuid4().hex}"
        definition = self.tables[table]
        rows = rows.selectExpr(*definition.columns, "commit_no")
        folder = self._folder(table, name)
        if n_buckets == 1:
            rows.write.parquet(folder)
        else:
            bucketed = rows.withColumn(
                "bucket", _bucket_id(definition.lookup, n_buckets)
            ).hint("rebalance", "bucket")
            bucketed.write.partitionBy("bucket").parquet(folder)
        return _Batch(
            name,
            first_commit,
            last_commit,
            level,
            n_buckets,
            filesystem.size(self.spark, folder),
        )

    def _folder(self, table: str, batch_name: str) -> str:
        return f"{self.path}/{table}/batch={batch_name}"

    def _scan(self, table: str, batches: Sequence[_Batch]) -> DataFrame:
        return self._rows(table, [self._folder(table, batch.name) for batch in batches])

    def _rows(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, including each row's ``commit_no`` and its ``row_no`` within its file."""
        schema = f"{self.tables[table].schema}, commit_no int"
        if not folders:
            return create_small_df(self.spark, [], f"{schema}, row_no bigint")
        rows = self.spark.read.schema(schema).parquet(
            *map(filesystem.escape_glob, folders), recursiveFileLookup=True
        )
        return rows.withColumn("row_no", col("_metadata.row_index"))

    def _current(
        self, table: str, manifest: _Manifest, batches: Sequence[_Batch], scan: _Scan
    ) -> DataFrame:
        """Read a table's latest batches with ``scan``, merging by key and dropping rows superseded by later commits."""
        definition = self.tables[table]
        rows = scan(table, batches)
        if definition.key and len(batches) > 1:
            agg_template = (
                "sum({0}) AS {0}"
                if definition.additive
                else "max_by({0}, commit_no) AS {0}"
            )
            agg_exprs = [
                expr(agg_template.format(name))
                for name in definition.columns
                if name not in definition.key
            ]
            rows = rows.groupBy(*definition.key).agg(
                F.max("commit_no").alias("commit_no"), *agg_exprs
            )
        if not (definition.restated_by and batches):
            return rows
        later_batches = [
            batch
            for batch in manifest.batches[definition.restated_by]
            if batch.last > batches[0].first
        ]
        if not later_batches:
            return rows
        key = self.tables[definition.restated_by].key
        restated = scan(definition.restated_by, later_batches)
        latest_commits = restated.groupBy(*key).agg(F.max("commit_no").alias("since"))
        joined = join_lookup(
            rows,
            latest_commits,
            key,
            max_rows=restated.count(),
            spread_by=rows.columns,
            how="left",
        )
        return joined.where("since IS NULL OR commit_no >= since")


def _bucket_id(column: str, n_buckets: int) -> Column:
    """Return the bucket id. Values are hashed as strings so that integers of any width map to the same bucket."""
    return pmod(xxhash64(col(column).cast("string")), lit(n_buckets))
