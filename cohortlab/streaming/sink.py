"""Exactly-once delivery of micro-batches into a store."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortlab import filesystem
from cohortlab.errors import InvalidArgument, SlotMismatchError
from cohortlab.models.boosting import Classifier
from cohortlab.runtime import compute_checksum, set_defaults
from cohortlab.sources.catalogue import Catalogue, Slots
from cohortlab.sources.store import Store

# Late records are always accepted, so state is never evicted and must be kept on disk. Session config takes precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """A running streaming query and the store it writes to."""

    query: StreamingQuery
    store: Store

    def wait(self) -> Store:
        """Block until the query terminates, then return the store."""
        self.query.awaitTermination()
        return self.store


def start(
    stream_df: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame], Mapping[str, DataFrame]],
    interval: str | None,
) -> StreamingJob:
    """Start a query that commits each micro-batch to the store. ``compute_changes`` returns the rows for each table.

    With a trigger ``interval`` such as "5 minutes" the query keeps running; otherwise it stops after processing all
    available data. The checkpoint is kept in the store, so the same call resumes a stopped query. Commits are
    idempotent: a replayed micro-batch is detected by its batch id and not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_name = f"micro-batch-{batch_id}"
        if store.last_change == commit_name:
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.commit(commit_name, **compute_changes(batch_df))

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.path}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_defaults(stream_df.sparkSession, STATE_SETTINGS):
        return StreamingJob(writer.foreachBatch(process_batch).start(), store)


def pin_clusters(
    store: Store, catalogue: Catalogue, blocks: Sequence[Slots] = ()
) -> None:
    """Pin the store to the clusters used for its running sums, and raise if it is pinned to different ones."""
    if not _pin_metadata(
        store, "clusters", [compute_checksum(catalogue.listings), blocks]
    ):
        raise SlotMismatchError(
            f"{store.path} holds scores of other clusters or genes; start a new store"
        )


def pin_model(store: Store, classifier: Classifier) -> None:
    """Pin the store to the model used for its predictions, and raise if it is pinned to a different one."""
    if not _pin_metadata(store, "model", classifier.rules):
        raise InvalidArgument(
            f"{store.path} holds the predictions of another model; start a new store"
        )


def _pin_metadata(store: Store, name: str, content: object) -> bool:
    """Save the digest of ``content`` under ``name`` on first use, and return whether it matches the saved digest."""
    path = f"{store.path}/_{name}.json"
    digest = hashlib.sha256(json.dumps(content).encode()).hexdigest()
    pinned_digest = filesystem.read_json(store.spark, path)
    if pinned_digest is None:
        filesystem.write_json(store.spark, path, digest)
    return pinned_digest in (None, digest)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
