"""Detect benchmark contamination in documents using only built-in DataFrame functions.

An item's *containment* in a document is the fraction of its distinct word shingles that appear in the document. Items
are short and documents are long, so Jaccard similarity is uninformative; candidates come from containment MinHash.

Items are partitioned by size, and each partition has its own MinHash sketch length. A sketch holds an item's smallest
shingle hashes, one or two more than the partition's largest item is allowed to miss. A document that contains the item
must therefore match part of the sketch, so there are no false negatives. A document's sketch is every hash up to the
maximum sketch hash of the partitions small enough to fit in it. Candidates are then verified on the actual shingles.

Benchmarks contain duplicates and templated text, which would inflate the number of hits. Items are therefore
deduplicated by shingle *set*, and a sketch includes boilerplate shingles only after all of the item's other shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cohortlab.errors import InvalidArgument, require_integer
from cohortlab.functions.arrays import bind_once
from cohortlab.joins import can_broadcast, can_broadcast_bytes, join_lookup, join_salted
from cohortlab.llm.frames import drop_null_ids
from cohortlab.runtime import materialize

LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]+"
# Ratio between the maximum item sizes of consecutive partitions.
SIZE_RATIO = 1.5
# Minimum number of matching sketch hashes, so that a single boilerplate shingle does not produce a candidate.
MIN_HITS = 2
# A shingle shared by more than this many distinct items is treated as boilerplate.
STOCK_ITEMS = 16


def find_contamination(
    docs: DataFrame, items: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the document-item pairs whose containment over ``width``-word shingles is at least ``threshold``.

    ``items`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so matching ignores case,
    punctuation and line breaks. Returns ``doc_id``, ``item_id``, the item's ``n_shingles``, ``n_shared`` and
    ``containment``. Null texts and texts with fewer than ``width`` words have no shingles and never match. Rows with
    the same ID are treated as one document or item, and rows with a null ID are dropped.
    """
    shingle_sets = _build_shingle_sets(items, width)
    matches = _find_contained_sets(docs, shingle_sets, width, threshold)
    pairs = join_lookup(
        matches,
        shingle_sets.drop("shingles"),
        ["set_id"],
        max_rows=shingle_sets.count(),
        spread_by=["doc_id"],
    )
    return pairs.select("doc_id", "item_id", "n_shingles", "n_shared", "containment")


def decontaminate(
    docs: DataFrame, items: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_ids = materialize(
        _find_contained_sets(
            docs, _build_shingle_sets(items, width), width, threshold
        ).select("doc_id")
    )
    return _filter_by_ids(drop_null_ids(docs), contaminated_ids, "left_anti")


def _build_shingle_sets(items: DataFrame, width: int) -> DataFrame:
    """Return each ``item_id`` with its distinct ``shingles`` and their digest as ``set_id``."""
    require_integer("width", width, 1)
    exploded = items.where("item_id IS NOT NULL").select(
        "item_id", explode(_shingle_array(width, _shingle_with_hash)).alias("each")
    )
    shingle_sets = (
        exploded.distinct()
        .groupBy("item_id")
        .agg(sort_array(collect_list("each")).alias("shingles"))
    )
    return materialize(
        shingle_sets.withColumn(
            "set_id", unhex(sha2(array_join("shingles.shingle", "\n"), 256))
        )
    )


def _find_contained_sets(
    docs: DataFrame, shingle_sets: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the same matches as ``find_contamination``, keyed by ``set_id`` instead of ``item_id``."""
    if not 0 < threshold <= 1:
        raise InvalidArgument(
            f"threshold must be above 0 and at most 1, not {threshold!r}"
        )
    texts = drop_null_ids(docs).select("doc_id", "text")
    shingles = materialize(
        shingle_sets.dropDuplicates(["set_id"]).select("set_id", inline("shingles"))
    )
    n_item_shingles, n_bytes = shingles.selectExpr(
        "count(*)", "sum(octet_length(shingle))"
    ).first()
    candidates = materialize(
        _candidates(texts, _build_sketches(shingles, n_item_shingles, threshold), width)
    )

    if can_broadcast_bytes(n_bytes or 0):
        candidate_shingles = join_lookup(
            candidates,
            shingles,
            ["set_id"],
            max_rows=n_item_shingles,
            spread_by=["doc_id"],
        )
    else:
        candidate_shingles = join_salted(
            candidates, shingles, ["set_id"], spread_by=["doc_id"]
        )
    doc_shingles = _filter_by_ids(texts, candidates, "left_semi").select(
        "doc_id", inline(_shingle_array(width, _shingle_with_hash))
    )
    if can_broadcast(n_item_shingles):
        doc_shingles = doc_shingles.join(
            broadcast(shingles.select("hash")), "hash", "left_semi"
        )
    shared_shingles = candidate_shingles.join(
        doc_shingles.select("doc_id", "shingle").distinct(),
        ["doc_id", "shingle"],
        "left_semi",
    )
    overlap_counts = shared_shingles.groupBy("doc_id", "set_id", "n_shingles").agg(
        count("*").alias("n_shared")
    )
    scored = overlap_counts.withColumn(
        "containment", col("n_shared") / col("n_shingles")
    )
    return scored.where(col("containment") >= threshold)


def _filter_by_ids(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """Filter documents by materialized IDs, broadcasting the IDs when possible to avoid shuffling text."""
    ids = matches.select("doc_id").distinct()
    return docs.join(
        broadcast(ids) if can_broadcast(matches.count()) else ids.hint("merge"),
        "doc_id",
        how,
    )


def _shingle_array(width: int, encode: Callable[..., Column]) -> Column:
    """Build an array column by applying ``encode`` to the words of each shingle in ``text``."""

    def encode_shingles(words: Column) -> Column:
        first_words = F.slice(words, 1, greatest(F.size(words) - width + 1, lit(0)))
        return transform(
            first_words,
            lambda word, start: encode(
                word, *(get(words, start + i) for i in range(1, width))
            ),
        )

    return bind_once(
        regexp_extract_all(lower("text"), lit(LETTERS_AND_DIGITS), 0), encode_shingles
    )


def _shingle_with_hash(*words: Column) -> Column:
    return struct(
        concat_ws(" ", *words).alias("shingle"), xxhash64(*words).alias("hash")
    )


def _build_sketches(shingles: DataFrame, n_rows: int, threshold: float) -> DataFrame:
    """Return one row per sketch hash of each set, with the set's partition and the minimum hits for a candidate."""

    def min_overlap(n_shingles: Column) -> Column:
        return ceil(n_shingles * threshold - 1e-9)

    boilerplate = (
        shingles.groupBy("hash")
        .agg(count("*").alias("n_sets"))
        .where(col("n_sets") > STOCK_ITEMS)
    )
    flagged = join_lookup(
        shingles,
        boilerplate,
        ["hash"],
        max_rows=n_rows // STOCK_ITEMS,
        spread_by=["set_id"],
        how="left",
    )
    # Non-boilerplate shingles have a null count, so they sort first.
    hashes_by_set = flagged.groupBy("set_id").agg(
        expr("sort_array(collect_list(struct(n_sets, hash))).hash AS hashes")
    )
    size = F.size("hashes").cast("long")
    partition = floor(log(SIZE_RATIO, size))
    max_size = floor(F.pow(lit(SIZE_RATIO), partition + 1))
    sketch_length = least(size, max_size - min_overlap(max_size) + MIN_HITS)
    return materialize(
        hashes_by_set.select(
            "set_id",
            partition.alias("partition"),
            size.alias("n_shingles"),
            min_overlap(size).alias("min_shared"),
            (sketch_length - (size - min_overlap(size))).alias("min_hits"),
            posexplode(F.slice("hashes", 1, sketch_length.cast("int"))).alias(
                "slot", "hash"
            ),
        )
    )


def _candidates(texts: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """Return the ``doc_id`` and ``set_id`` pairs whose sketches share at least ``min_hits`` hashes."""
    partition_stats = (
        sketches.groupBy("partition")
        .agg(F.min("min_shared"), F.max("hash"), count("*"))
        .collect()
    )
    upper_bounds = [
        when(F.size("hashes") >= min_shared, max_hash)
        for _, min_shared, max_hash, _ in partition_stats
    ]
    null_bound = lit(None).cast("long")
    hashed = texts.select("doc_id", _shingle_array(width, xxhash64).alias("hashes"))
    hashed = hashed.withColumn(
        "ceiling", greatest(null_bound, null_bound, *upper_bounds)
    )
    doc_sketches = hashed.select(
        "doc_id", "ceiling", explode_outer("hashes").alias("hash")
    ).where("hash <= ceiling")
    n_hashes = sum(n_rows for *_, n_rows in partition_stats)
    hits = join_lookup(
        doc_sketches, sketches, ["hash"], max_rows=n_hashes, spread_by=["doc_id"]
    )
    pairs = hits.groupBy("doc_id", "set_id", "n_shingles", "min_hits").agg(
        F.size(collect_set("slot")).alias("hits")
    )
    return pairs.where("hits >= min_hits").select("doc_id", "set_id", "n_shingles")
