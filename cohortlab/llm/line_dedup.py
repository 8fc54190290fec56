"""Remove lines shared by many documents, using an index that supports incremental inserts and deletes.

A line's *key* is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. It is stored as 128
bits of its SHA-256 digest, in the columns ``high`` and ``low``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from hashlib import sha256
from struct import unpack_from

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cohortlab.errors import require_integer
from cohortlab.joins import join_salted
from cohortlab.llm.batches import OutputSchema, iter_rows, values_of
from cohortlab.llm.cuckoo import CuckooFilter
from cohortlab.llm.frames import (
    drop_null_ids,
    load_tables,
    save_tables,
    get_shuffle_partitions,
    unique_column_name,
    encode_utf8,
)
from cohortlab.runtime import materialize, create_small_df, repartition_if_needed

KEY = ["high", "low"]
REFERENCES = OutputSchema(high=pa.int64(), low=pa.int64(), doc_id=pa.int64())
FILTERS = OutputSchema(shard=pa.int32(), content=pa.binary())
CLEANED = OutputSchema(text=pa.binary(), n_lines=pa.int64(), n_dropped=pa.int64())
SCHEMAS = {
    "references": "high bigint, low bigint, doc_id bigint",
    "counts": "high bigint, low bigint, n_docs bigint, keeper bigint",
    "filters": "shard int, content binary",
}
# To limit skew, a shard with more probes than this, or than half the average per shuffle partition, has its probes
# salted across replicas of its filter.
PROBES_PER_GROUP = 250_000


@dataclass(frozen=True)
class LineDedupConfig:
    """A key is a *duplicate* if it has at least ``min_chars`` code points and is in at least ``min_docs`` documents."""

    min_chars: int
    min_docs: int
    n_shards: int

    def key_of(self, line: bytes) -> tuple[int, int] | None:
        """Return the line's hashed key, or None if the normalized line is shorter than ``min_chars``."""
        key = line.strip().lower()
        if (
            len(key) < 4 * self.min_chars
            and len(key.decode(errors="replace")) < self.min_chars
        ):
            return None
        return unpack_from("<qq", sha256(key).digest())

    def list_references(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches with one ``(high, low, doc_id)`` row per distinct key in each text."""
        for batch in batches:
            flat_values = (
                value
                for doc_id, text in iter_rows([batch])
                for key in set(map(self.key_of, text.split(b"\n"))) - {None}
                for value in (*key, doc_id)
            )
            yield REFERENCES.batch(*np.fromiter(flat_values, np.int64).reshape(-1, 3).T)

    def clean(
        self, text: bytes, keys_to_drop: list[dict[str, int]] | None
    ) -> tuple[bytes | None, int, int]:
        """Drop lines by key and return ``(text, n_lines, n_dropped)``. The text is None if no keys are given."""
        if not keys_to_drop:
            return None, text.count(b"\n") + 1, 0
        keys = {(key["high"], key["low"]) for key in keys_to_drop}
        lines = text.split(b"\n")
        retained_lines = [line for line in lines if self.key_of(line) not in keys]
        return b"\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the duplicate lines in a set of documents. Every update returns a new index.

    ``references`` has one row per (key, document) pair. ``counts`` has each key's exact ``n_docs`` and its ``keeper``,
    the largest id among those documents. ``filters`` has one cuckoo filter per shard, holding only duplicate keys: a
    key is inserted when its count reaches the threshold and deleted when it falls below. The filters only select which
    lines to look up in ``counts``, so a false positive never drops a line.
    """

    rules: LineDedupConfig
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        *,
        min_chars: int = 20,
        min_docs: int = 3,
        n_shards: int | None = None,
    ) -> LineIndex:
        """Create an empty index. ``n_shards`` defaults to the number of shuffle partitions."""
        config = LineDedupConfig(
            min_chars,
            min_docs,
            get_shuffle_partitions(spark) if n_shards is None else n_shards,
        )
        for name, value in asdict(config).items():
            require_integer(name, value, 1)
        return cls(
            config,
            **{
                name: create_small_df(spark, [], schema).limit(0)
                for name, schema in SCHEMAS.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by ``save``."""
        settings, tables = load_tables(spark, path, **SCHEMAS)
        return cls(LineDedupConfig(**settings), **tables)

    def save(self, path: str) -> None:
        """Write the index to a new folder."""
        save_tables(
            path,
            asdict(self.rules),
            references=self.references,
            counts=self.counts,
            filters=self.filters,
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. Rows with the same id count as one document, so inserts are idempotent."""
        new_references = (
            self._references_of(docs)
            .distinct()
            .join(self.references, [*KEY, "doc_id"], "left_anti")
        )
        new_references = materialize(new_references)
        partial_counts = self.counts.union(
            new_references.select(*KEY, lit(1), "doc_id")
        )
        counts = partial_counts.groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )
        return self._changed_to(
            self.references.union(new_references), materialize(counts)
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Delete documents by ``doc_id``, as if they had never been inserted. Unknown ids are ignored."""
        deleted_ids = doc_ids.select(col("doc_id").cast("long"))
        references = materialize(
            self.references.join(deleted_ids, "doc_id", "left_anti").select(
                *KEY, "doc_id"
            )
        )
        affected_keys = materialize(
            self.references.join(deleted_ids, "doc_id", "left_semi")
            .select(*KEY)
            .distinct()
        )
        affected_references = join_salted(
            references, affected_keys, KEY, spread_by=["doc_id"], how="left_semi"
        )
        new_counts = affected_references.groupBy(*KEY).agg(count("*"), F.max("doc_id"))
        return self._changed_to(
            references,
            materialize(
                self.counts.join(affected_keys, KEY, "left_anti").union(new_counts)
            ),
        )

    def dedup(self, docs: DataFrame, report: str | None = None) -> DataFrame:
        """Remove duplicate lines from ``text``, retaining each only in its key's ``keeper`` document.

        Lines are split on ``\\n``. A null or empty text counts as one empty line and is unchanged; a text whose lines
        are all dropped becomes empty. Every row with a non-null id is returned, with its other columns. If ``report``
        is given, a struct column of that name holds the original ``n_lines`` and ``n_dropped``. The documents do not
        have to be in the index.
        """
        return self._without_repeats(
            docs, materialize(self._references_of(docs)), report
        )

    def _without_repeats(
        self, docs: DataFrame, references: DataFrame, report: str | None
    ) -> DataFrame:
        """Run ``dedup`` using the documents' already materialized references."""
        candidates = materialize(self._passing_filters(references))
        duplicates = join_salted(
            candidates, self._repeated(self.counts), KEY, spread_by=["doc_id"]
        )
        temp_col = unique_column_name(docs, "unwanted")
        config = self.rules
        duplicates_by_doc = duplicates.where("doc_id != keeper").groupBy("doc_id")
        keys_to_drop = duplicates_by_doc.agg(collect_set(struct(*KEY)).alias(temp_col))

        @arrow_udf(CLEANED.spark)
        def clean(texts: pa.Array, keys: pa.Array) -> pa.Array:
            return pa.array(
                map(config.clean, values_of(texts), values_of(keys)),
                pa.struct(CLEANED.arrow),
            )

        cleaned = (
            drop_null_ids(docs)
            .join(keys_to_drop, "doc_id", "left")
            .withColumn(temp_col, clean(encode_utf8("text"), temp_col))
        )
        columns = {"text": coalesce(col(temp_col)["text"].cast("string"), "text")}
        if report is not None:
            columns[report] = col(temp_col).dropFields("text")
        return cleaned.withColumns(columns).drop(temp_col)

    def _references_of(self, docs: DataFrame) -> DataFrame:
        texts = drop_null_ids(docs).select(
            col("doc_id").cast("long"), encode_utf8("text")
        )
        return repartition_if_needed(texts).mapInArrow(
            self.rules.list_references, REFERENCES.spark
        )

    def _repeated(self, counts: DataFrame) -> DataFrame:
        return counts.where(col("n_docs") >= self.rules.min_docs)

    def _shard(self) -> Column:
        return pmod("high", lit(self.rules.n_shards)).cast("int").alias("shard")

    def _changed_to(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        """Update the filters with keys that crossed the threshold, rebuilding any that overflow from ``counts``."""
        old_duplicates = self._repeated(self.counts)
        new_duplicates = self._repeated(counts)
        deltas = new_duplicates.select(*KEY, lit(1).alias("change")).union(
            old_duplicates.select(*KEY, lit(-1))
        )
        changes = (
            deltas.groupBy(*KEY)
            .agg(F.sum("change").alias("change"))
            .where("change != 0")
        )
        changes = changes.select(self._shard(), "low", "change")
        by_shard = self.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
        updated = materialize(by_shard.applyInArrow(_update_filter, FILTERS.spark))
        overflowed = broadcast(updated.where("content IS NULL").select("shard"))
        members = new_duplicates.select(self._shard(), "low").join(
            overflowed, "shard", "left_semi"
        )
        rebuilt = members.groupBy("shard").applyInArrow(_build_filter, FILTERS.spark)
        filters = materialize(updated.where("content IS NOT NULL").union(rebuilt))
        return replace(self, references=references, counts=counts, filters=filters)

    def _passing_filters(self, references: DataFrame) -> DataFrame:
        probes = references.select("*", self._shard())
        probes_per_replica = min(
            PROBES_PER_GROUP,
            references.count() // (2 * get_shuffle_partitions(references.sparkSession))
            + 1,
        )
        replica_counts = broadcast(
            probes.groupBy("shard").agg(
                ceil(count("*") / probes_per_replica).alias("n_copies")
            )
        )
        probes = probes.join(replica_counts, "shard").withColumn(
            "copy", pmod(xxhash64("doc_id", "low"), "n_copies")
        )
        filters = self.filters.join(replica_counts, "shard").selectExpr(
            "*", "explode(sequence(0L, n_copies - 1)) AS copy"
        )
        probes, filters = (df.drop("n_copies") for df in (probes, filters))
        probes, filters = (
            df.toDF(*df.columns).groupBy("shard", "copy") for df in (probes, filters)
        )
        return filters.cogroup(probes).applyInArrow(_probe_filter, REFERENCES.spark)


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_docs: int = 3,
    report: str | None = None,
) -> DataFrame:
    """Index the documents and remove their duplicate lines; see ``LineIndex.dedup``."""
    index = LineIndex.empty(
        docs.sparkSession, min_chars=min_chars, min_docs=min_docs
    ).insert(docs)
    return index._without_repeats(docs, index.references, report)


def _build_filter(members: pa.Table) -> pa.Table:
    return FILTERS.table(
        [members["shard"][0]], [bytes(CuckooFilter.holding(members["low"].to_numpy()))]
    )


def _update_filter(held: pa.Table, changes: pa.Table) -> pa.Table:
    if not held.num_rows:
        return _build_filter(changes)
    shard_filter = CuckooFilter(held["content"][0].as_py())
    hashes = changes["low"].to_numpy()
    is_insert = changes["change"].to_numpy() > 0
    shard_filter.delete(hashes[~is_insert])
    return FILTERS.table(
        [held["shard"][0]],
        [bytes(shard_filter) if shard_filter.insert(hashes[is_insert]) else None],
    )


def _probe_filter(held: pa.Table, probes: pa.Table) -> pa.Table:
    if not held.num_rows:
        return REFERENCES.table_of_rows([])
    is_candidate = CuckooFilter(held["content"][0].as_py()).contains(
        probes["low"].to_numpy()
    )
    return probes.select(REFERENCES.arrow.names).filter(is_candidate)
