"""Remove substrings that also occur in an earlier document, using suffix arrays over shards of the corpus.

A *window* is a ``min_bytes``-byte substring of one document. Identical windows must be shuffled to the same shard, and
text that cannot be a duplicate should not be sent to any shard:

1. Documents are packed into compressed *blocks*. A window's *anchor* is its minimizer (the minimum hash of its shorter
   substrings), so identical windows have the same anchor, and adjacent windows usually do.
2. Each block's distinct anchors are shuffled. An anchor found in several documents gets a *route*: a partition key
   derived from the location of its first occurrence. The anchors of a duplicated passage therefore share a route.
3. Blocks are cut into *segments* (``STRETCHES`` rows), runs of windows with the same route, which are partitioned into
   shards by route. For a skewed route, segments are deduplicated first and the rest are repartitioned window by window.
4. Each shard builds its suffix array by external induced sorting and reports windows that also occur under a smaller id.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from cohortlab.errors import require_integer
from cohortlab.joins import join_lookup, join_salted
from cohortlab.llm.batches import (
    GOLDEN_RATIO_64,
    OutputSchema,
    sliding_uint64,
    decode_binary_arrays,
    batch_by_size,
    iter_rows,
    find_run_bounds,
    mix_hash64,
)
from cohortlab.llm.frames import (
    drop_null_ids,
    get_shuffle_partitions,
    materialize_to_storage,
    encode_utf8,
)
from cohortlab.llm.induced_sorting import build_suffix_array
from cohortlab.llm.spilling import CHUNK_SIZE, SpillableBuffer, MemoryBudget
from cohortlab.runtime import materialize, repartition_if_needed

BLOCKS = OutputSchema(
    block=pa.int64(),
    n_bytes=pa.int64(),
    doc_ids=pa.binary(),
    ends=pa.binary(),
    data=pa.binary(),
)
ANCHORS = OutputSchema(
    bucket=pa.int64(), block=pa.int64(), tags=pa.binary(), places=pa.binary()
)
ROUTES = OutputSchema(
    block=pa.int64(), bucket=pa.int64(), tags=pa.binary(), routes=pa.binary()
)
# Null text marks a segment as a known duplicate of one in a document with a smaller id.
STRETCHES = OutputSchema(
    route=pa.int64(),
    text=pa.binary(),
    doc_id=pa.int64(),
    block=pa.int64(),
    start=pa.int32(),
    n_bytes=pa.int32(),
)
SPANS = OutputSchema(block=pa.int64(), start=pa.int32(), n_bytes=pa.int32())
RESULT = OutputSchema(
    doc_id=pa.int64(),
    n_bytes=pa.int64(),
    removed=pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    kept=pa.binary(),
)
ORIGIN = np.dtype(
    [("doc_id", np.int64), ("block", np.int64), ("shift", np.int64), ("end", np.int64)]
)

# Anchors whose first occurrences fall in the same byte range of this size share a route.
PLACE_BYTES = 512
# Maximum windows per segment. Induced sorting handles a repeated byte or word one step at a time, so long runs are split.
STRETCH_WINDOWS = 128
# Maximum segments a shard buffers per route while determining whether they need sorting.
MAX_WAITING = 1024
# Routes up to this size are not worth splitting just to balance tasks, however small the corpus.
SMALL_ROUTE_BYTES = 2**17
NO_ANCHOR = np.uint64(2**64 - 1)
NO_ROUTE = -1
SEPARATOR, FIRST_BYTE = 1, 2

Segment = tuple[int, bytes | None, int, int, int, int]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = 2**22,
    shard_bytes: int = 2**22,
    memory_items: int = 2**23,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and the ``kept`` bytes, which
    may start or end mid-character. Substrings are matched against the original input and never span documents. Null
    text is treated as empty. Texts shorter than ``min_bytes`` are preserved, as are repeats within one document or
    among rows with the same id. Rows with a null id are dropped.

    ``shard_bytes`` is the average amount of text sorted per task. Regardless of shard size, no array or queue in the
    sort keeps more than ``memory_items`` entries in memory. The three tuning parameters do not affect the result.
    """
    require_integer("min_bytes", min_bytes, 2)
    for name, value in {
        "block_bytes": block_bytes,
        "shard_bytes": shard_bytes,
        "memory_items": memory_items,
    }.items():
        require_integer(name, value, 1)
    texts = repartition_if_needed(
        drop_null_ids(docs).select(col("doc_id").cast("long"), encode_utf8("text")),
        "doc_id",
    )
    with_row_ids = texts.select(monotonically_increasing_id(), "*")
    blocks = materialize(
        with_row_ids.mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes), BLOCKS.spark
        )
    )
    finder = _DuplicateFinder(
        min_bytes, max(1, blocks.count() // 2), block_bytes, MemoryBudget(memory_items)
    )

    anchors = blocks.mapInArrow(finder.list_anchors, ANCHORS.spark)
    routes = anchors.groupBy("bucket").applyInArrow(_route_shared_anchors, ROUTES.spark)
    with_routes = blocks.groupBy("block").cogroup(routes.groupBy("block"))
    segments = materialize_to_storage(
        with_routes.applyInArrow(
            lambda block, block_routes: finder.cut(block, block_routes), STRETCHES.spark
        )
    )

    # Sort by hash before text: lexicographic order would create long ascending runs, which slow down induced sorting.
    sort_keys = ["route", xxhash64("text"), "text", "doc_id"]
    shards = _into_shards(segments, finder, shard_bytes).sortWithinPartitions(
        *sort_keys
    )
    spans = shards.mapInArrow(finder.search_shard, SPANS.spark)
    return (
        blocks.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInArrow(_remove_spans, RESULT.spark)
    )


def _into_shards(
    stretches: DataFrame, finder: _DuplicateFinder, shard_bytes: int
) -> DataFrame:
    """Repartition segments into one partition per shard.

    Hot routes (over half a shard, or over twice the average bytes per task) are split into windows to reduce skew.
    """
    spark = stretches.sparkSession
    segment_sizes = stretches.select(
        "route", xxhash64("text").alias("hash"), length("text").alias("size")
    ).dropna()
    by_route = segment_sizes.groupBy(segment_sizes.columns).count().groupBy("route")
    route_sizes = materialize(
        by_route.agg(
            F.sum("size").alias("size"), expr("sum(size * count) AS with_copies")
        )
    )
    bytes_per_task = (
        route_sizes.agg(F.sum("with_copies")).first()[0] or 0
    ) // get_shuffle_partitions(spark)
    is_hot = col("with_copies") > min(
        shard_bytes // 2, max(2 * bytes_per_task, SMALL_ROUTE_BYTES)
    )
    size_after_split = when(is_hot, col("size") * finder.min_bytes / 2).otherwise(
        col("size")
    )
    total_bytes, n_hot = route_sizes.agg(
        F.sum(size_after_split), count_if(is_hot)
    ).first()
    if n_hot:
        hot_routes = route_sizes.where(is_hot).select(
            "route", lit(True).alias("is_hot")
        )
        flagged = join_lookup(
            stretches,
            hot_routes,
            ["route"],
            max_rows=n_hot,
            spread_by=["block"],
            how="left",
        )
        needs_split = col("is_hot").isNotNull() & col("text").isNotNull()
        hot_segments = materialize(
            _deduplicate_across_blocks(flagged.where(needs_split))
        )
        windows = hot_segments.where("text IS NOT NULL").mapInArrow(
            finder.split, STRETCHES.spark
        )
        stretches = (
            flagged.where(~needs_split)
            .drop("is_hot")
            .union(hot_segments.where("text IS NULL"))
            .union(windows)
        )
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / shard_bytes),
    )
    return stretches.repartition(n_shards, "route")


def _deduplicate_across_blocks(stretches: DataFrame) -> DataFrame:
    """Among identical segments, keep the text and route only for the smallest id.

    The join is salted so that no single task receives all the duplicates.
    """
    min_ids = stretches.groupBy("text").agg(F.min("doc_id").alias("least_id"))
    is_original = col("doc_id") == col("least_id")
    route = when(is_original, col("route")).otherwise(xxhash64("block", "start"))
    with_min_ids = join_salted(stretches, min_ids, ["text"], spread_by=["block"])
    deduplicated = with_min_ids.withColumns(
        {"route": route, "text": when(is_original, col("text"))}
    )
    return deduplicated.select(STRETCHES.arrow.names)


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows in batch_by_size(
        iter_rows(batches), lambda row: len(row[2]) + 16, block_bytes
    ):
        row_ids, doc_ids, texts = zip(*rows)
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        data = pa.compress(b"".join(texts), "zstd", asbytes=True)
        yield BLOCKS.batch(
            row_ids[:1],
            ends[-1:],
            [np.array(doc_ids, np.int64).tobytes()],
            [ends.tobytes()],
            [data],
        )


class _TextBlock:
    """A decompressed block: the concatenated texts, with each document's id and byte offsets."""

    def __init__(self, row: tuple) -> None:
        self.number, n_bytes, doc_ids, ends, data = row
        self.doc_ids = np.frombuffer(doc_ids, np.int64)
        self.ends = np.frombuffer(ends, np.int64)
        self.starts = np.append(0, self.ends[:-1])
        self.data = pa.decompress(data, n_bytes, "zstd", asbytes=True)

    def doc_ids_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.doc_ids[self.ends.searchsorted(offsets, "right")]


@dataclass(frozen=True)
class _DuplicateFinder:
    """The deduplication steps that run on executors."""

    min_bytes: int
    n_buckets: int
    block_bytes: int
    space: MemoryBudget

    def anchor_runs(
        self, block: _TextBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return runs of windows with the same anchor: start, exclusive end, and the anchor packed as bucket and tag.

        Hash collisions in this shortened form are harmless: they only send extra text to a shard.
        """
        width = self.min_bytes // 2
        words = sliding_uint64(block.data)
        crosses_boundary = np.zeros(len(words), bool)
        for start, end in zip(block.starts.tolist(), block.ends.tolist()):
            crosses_boundary[max(start, end - self.min_bytes + 1) : end] = True
        runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for chunk_start in range(0, len(words) - self.min_bytes + 1, CHUNK_SIZE):
            word_hashes = mix_hash64(
                words[chunk_start : chunk_start + CHUNK_SIZE + self.min_bytes - 1]
                << np.uint64(8 * max(0, 8 - width))
            )
            hashes = word_hashes[: len(word_hashes) - width + 1]
            for offset in range(width - 8, 0, -8):
                hashes = (
                    hashes * GOLDEN_RATIO_64
                    + word_hashes[offset : offset + len(hashes)]
                )
            hashes, n_covered = hashes >> np.uint64(1), 1
            while shift := min(n_covered, self.min_bytes - width + 1 - n_covered):
                hashes = np.minimum(hashes[:-shift], hashes[shift:])
                n_covered = n_covered + shift
            hashes[crosses_boundary[chunk_start : chunk_start + len(hashes)]] = (
                NO_ANCHOR
            )
            starts, ends = find_run_bounds(hashes)
            has_anchor = hashes[starts] != NO_ANCHOR
            runs.append(
                (
                    starts[has_anchor] + chunk_start,
                    ends[has_anchor] + chunk_start,
                    hashes[starts[has_anchor]],
                )
            )
        starts, ends, anchors = map(np.concatenate, zip(*runs))
        return (
            starts,
            ends,
            (mix_hash64(anchors) % np.uint64(self.n_buckets << 32)).astype(np.int64),
        )

    def list_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct anchors, grouped by bucket.

        The lowest bit of a ``places`` entry is set if the anchor occurs in more than one of the block's documents.
        """
        for block in map(_TextBlock, iter_rows(batches)):
            offsets, _, anchors = self.anchor_runs(block)
            order = anchors.argsort()
            anchors = anchors[order]
            doc_ids = block.doc_ids_at(offsets)[order]
            offsets = offsets[order]
            run_starts, _ = find_run_bounds(anchors)
            is_shared = np.minimum.reduceat(doc_ids, run_starts) != np.maximum.reduceat(
                doc_ids, run_starts
            )
            locations = (
                np.minimum.reduceat(offsets, run_starts) // PLACE_BYTES * 2 + is_shared
            ).astype(np.uint16)
            buckets, tags = anchors[run_starts] >> 32, anchors[run_starts].astype(
                np.uint32
            )
            yield from ANCHORS.batches(
                (
                    buckets[start],
                    block.number,
                    tags[start:end].tobytes(),
                    locations[start:end].tobytes(),
                )
                for start, end in zip(*find_run_bounds(buckets))
            )

    def cut(self, packed_block: pa.Table, block_routes: pa.Table) -> pa.Table:
        """Extract a block's segments, skipping windows that have no route."""
        if not block_routes.num_rows:
            return STRETCHES.table_of_rows([])
        block = _TextBlock(next(iter_rows([packed_block])))
        block_routes = block_routes.sort_by("bucket")
        tags, row_indices = decode_binary_arrays(block_routes["tags"], np.uint32)
        shared_anchors = block_routes["bucket"].to_numpy()[row_indices] << 32 | tags
        starts, ends, anchors = self.anchor_runs(block)
        match_indices = np.minimum(
            shared_anchors.searchsorted(anchors), len(shared_anchors) - 1
        )
        routes = decode_binary_arrays(block_routes["routes"], np.uint32)[0][
            match_indices
        ].astype(np.int64)
        routes[shared_anchors[match_indices] != anchors] = NO_ROUTE
        doc_indices = block.ends.searchsorted(starts, "right")
        run_starts, run_ends = find_run_bounds(routes + (doc_indices << 33))

        def iter_segments() -> Iterator[Segment]:
            columns = (
                routes[run_starts],
                block.doc_ids[doc_indices[run_starts]],
                starts[run_starts],
                ends[run_ends - 1],
            )
            for route, doc_id, start, end in zip(
                *(column[columns[0] != NO_ROUTE].tolist() for column in columns)
            ):
                for offset in range(start, end, STRETCH_WINDOWS):
                    text = block.data[
                        offset : min(offset + STRETCH_WINDOWS, end) + self.min_bytes - 1
                    ]
                    yield route, text, doc_id, block.number, offset, len(text)

        return STRETCHES.table_of_rows(_deduplicate_segments(iter_segments()))

    def split(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode segments into single-window segments, each routed by a hash of its full text."""
        windows = (
            (
                zlib.crc32(window := text[i : i + self.min_bytes]),
                window,
                doc_id,
                block,
                start + i,
                self.min_bytes,
            )
            for _, text, doc_id, block, start, n_bytes in iter_rows(batches)
            for i in range(n_bytes - self.min_bytes + 1)
        )
        for batch in batch_by_size(
            windows, lambda _: self.min_bytes + 16, self.block_bytes
        ):
            yield from STRETCHES.batches(_deduplicate_segments(batch))

    def search_shard(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove for a shard. Identical segments must be adjacent and sorted by ascending id."""
        text = SpillableBuffer(self.space, np.int16)
        segment_ids = SpillableBuffer(self.space, np.int32)
        origins = SpillableBuffer(self.space, ORIGIN)

        def buffer_originals_and_yield_duplicates() -> Iterator[tuple[int, int, int]]:
            for batch in batch_by_size(
                _prune_shard_segments(iter_rows(batches)),
                itemgetter(5),
                self.space.step,
            ):
                yield from (segment[3:] for segment in batch if segment[1] is None)
                if originals := [
                    segment for segment in batch if segment[1] is not None
                ]:
                    _, contents, doc_ids, blocks, starts, sizes = zip(*originals)
                    padded_sizes = np.add(sizes, 1)
                    ends = text.length + np.cumsum(padded_sizes) - 1
                    symbols = np.frombuffer(
                        b" ".join([*contents, b""]), np.uint8
                    ) + np.int16(FIRST_BYTE)
                    symbols[ends - text.length] = SEPARATOR
                    segment_ids.append(
                        (origins.length + np.arange(len(padded_sizes))).repeat(
                            padded_sizes
                        )
                    )
                    origins.append(
                        np.rec.fromarrays(
                            [doc_ids, blocks, starts - (ends - sizes), ends], ORIGIN
                        )
                    )
                    text.append(symbols)

        yield from SPANS.batches(buffer_originals_and_yield_duplicates())
        if origins.length:
            text.append([0])
            yield from self._repeated_spans(
                text.finish(), segment_ids.finish(), origins.finish()
            )

    def _repeated_spans(
        self, text: np.ndarray, segment_ids: np.ndarray, origins: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        suffix_array, lcp = build_suffix_array(
            text, 256 + FIRST_BYTE, self.min_bytes, self.space
        )

        def iter_matching_windows() -> (
            Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
        ):
            """Yield the 1-based group id, position and document id of windows that match a suffix array neighbour."""
            last_group, matches_previous = 0, False
            for chunk in self.space.slices(len(suffix_array)):
                matches = np.append(matches_previous, lcp[chunk] >= self.min_bytes)
                groups = last_group + np.cumsum(matches[1:] > matches[:-1])
                last_group = groups[-1]
                matches_previous = matches[-1]
                indices = (matches[1:] | matches[:-1]).nonzero()[0]
                positions = suffix_array[chunk][indices]
                segments = origins.take(segment_ids.take(positions))
                in_bounds = positions + self.min_bytes <= segments["end"]
                yield groups[indices][in_bounds], positions[in_bounds], segments[
                    "doc_id"
                ][in_bounds]

        min_ids = self.space.zeros(len(suffix_array) // 2 + 1, np.int64)
        min_ids.fill(np.iinfo(np.int64).max)
        for groups, _, doc_ids in iter_matching_windows():
            np.minimum.at(min_ids, groups, doc_ids)
        is_duplicate = self.space.zeros(len(text), bool)
        for groups, positions, doc_ids in iter_matching_windows():
            is_duplicate[positions] = doc_ids > min_ids[groups]
        for chunk in self.space.slices(len(text)):
            starts, ends = find_run_bounds(is_duplicate[chunk])
            is_duplicate_run = is_duplicate[chunk][starts]
            positions, n_bytes = (
                starts[is_duplicate_run] + chunk.start,
                (ends - starts)[is_duplicate_run] + self.min_bytes - 1,
            )
            segments = origins[segment_ids[positions]]
            yield SPANS.batch(segments["block"], positions + segments["shift"], n_bytes)


def _deduplicate_segments(stretches: Iterable[Segment]) -> Iterator[Segment]:
    """Among identical segments, keep the text and route only for the smallest id.

    Duplicates can go to any shard, so they get an arbitrary route. Overlapping duplicates are merged.
    """
    min_ids: dict[bytes, int] = {}
    duplicates: list[list[int]] = []
    for route, text, doc_id, block, start, n_bytes in sorted(
        stretches, key=itemgetter(2, 3, 4)
    ):
        if min_ids.setdefault(text, doc_id) == doc_id:
            yield route, text, doc_id, block, start, n_bytes
        elif (
            duplicates
            and duplicates[-1][:2] == [doc_id, block]
            and start < duplicates[-1][3]
        ):
            duplicates[-1][3] = start + n_bytes
        else:
            duplicates.append([doc_id, block, start, start + n_bytes])
    for doc_id, block, start, end in duplicates:
        yield block + start, None, doc_id, block, start, end - start


def _prune_shard_segments(stretches: Iterable[Segment]) -> Iterator[Segment]:
    """Yield a shard's segments, nulling the text of those that duplicate a segment with a smaller id.

    If a route's remaining segments all have the same id, they cannot duplicate each other and are dropped, unless there
    are more than ``MAX_WAITING`` of them.
    """
    for route, route_segments in groupby(stretches, itemgetter(0)):
        pending: list[Segment] = []
        needs_sorting = False
        for text, identical_segments in groupby(route_segments, itemgetter(1)):
            min_id = None
            for segment in identical_segments:
                doc_id = segment[2]
                min_id = doc_id if min_id is None else min_id
                if text is None or doc_id > min_id:
                    yield route, None, *segment[2:]
                    continue
                pending.append(segment)
                needs_sorting = (
                    needs_sorting
                    or doc_id != pending[0][2]
                    or len(pending) > MAX_WAITING
                )
                if needs_sorting:
                    yield from pending
                    pending.clear()


def _route_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Assign routes to a bucket's anchors that occur in more than one document, and return them grouped by block."""
    bucket = bucket.sort_by("block")
    blocks = bucket["block"].to_numpy()
    (tags, row_indices), (locations, _) = decode_binary_arrays(
        bucket["tags"], np.uint32
    ), decode_binary_arrays(bucket["places"], np.uint16)
    sorted_keys = np.sort(tags.astype(np.int64) << 31 | np.arange(len(tags)))
    order = sorted_keys & (2**31 - 1)
    starts, ends = find_run_bounds(sorted_keys >> 31)
    first_indices = order[starts]
    routes = (
        mix_hash64(blocks[row_indices[first_indices]].astype(np.uint64))
        + (locations[first_indices] >> 1)
    ).astype(np.uint32)
    is_shared = (ends - starts > 1) | (locations[first_indices] & 1 == 1)
    assigned_routes = np.empty(len(tags), np.int64)
    assigned_routes[order] = np.where(
        is_shared, routes.astype(np.int64), NO_ROUTE
    ).repeat(ends - starts)
    shared_indices = (assigned_routes != NO_ROUTE).nonzero()[0]
    tags, row_indices, routes, bucket_id = (
        tags[shared_indices],
        row_indices[shared_indices],
        assigned_routes[shared_indices].astype(np.uint32),
        bucket["bucket"][0],
    )
    return ROUTES.table_of_rows(
        (
            blocks[row_indices[start]],
            bucket_id,
            tags[start:end].tobytes(),
            routes[start:end].tobytes(),
        )
        for start, end in zip(*find_run_bounds(row_indices))
    )


def _remove_spans(packed_block: pa.Table, spans: pa.Table) -> pa.Table:
    """Return a block's documents with the given spans removed."""
    block = _TextBlock(next(iter_rows([packed_block])))
    spans_by_doc: list[list[tuple[int, int]]] = [[] for _ in block.ends]
    spans = spans.sort_by("start")
    doc_indices = block.ends.searchsorted(spans["start"].to_numpy(), "right")
    starts = spans["start"].to_numpy() - block.starts[doc_indices]
    for doc_index, start, end in zip(
        doc_indices.tolist(),
        starts.tolist(),
        (starts + spans["n_bytes"].to_numpy()).tolist(),
    ):
        doc_spans = spans_by_doc[doc_index]
        if doc_spans and start <= doc_spans[-1][1]:
            doc_spans[-1] = doc_spans[-1][0], max(end, doc_spans[-1][1])
        else:
            doc_spans.append((start, end))

    def iter_documents() -> Iterator[tuple]:
        for doc_id, doc_start, doc_end, doc_spans in zip(
            block.doc_ids.tolist(), block.starts, block.ends, spans_by_doc
        ):
            text, bounds = block.data[doc_start:doc_end], [
                0,
                *(bound for span in doc_spans for bound in span),
                None,
            ]
            yield doc_id, len(text), doc_spans, b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )

    return RESULT.table_of_rows(iter_documents())
