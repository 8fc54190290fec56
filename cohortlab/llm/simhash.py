"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002), using meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if some bit-flipped *variant* is within half of r of both.
Each distinct fingerprint is exploded into its variants, and fingerprints that share a variant are linked. The number of
fingerprints per variant is bounded by the number of variants per fingerprint, however many duplicates the corpus has.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    expr,
    posexplode,
    when,
)
from xxhash import xxh64_intdigest

from cohortlab.errors import InvalidArgument, require_integer
from cohortlab.functions.arrays import nested_literal
from cohortlab.joins import join_salted
from cohortlab.llm.batches import values_of
from cohortlab.llm.frames import drop_null_ids, deduplicate_by_id, encode_utf8
from cohortlab.operators.graphs import connected_components
from cohortlab.runtime import materialize, repartition_if_needed

SEED = 42
BITS = 64
# At this distance each fingerprint already has 43,745 variants.
MAX_DISTANCE = 6
SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, width: int = 3) -> Column:
    """Compute the 64-bit SimHash as a signed integer. A bit is set if over half of the shingles' XXH64 hashes set it.

    Shingles are ``width`` words joined by a space, with A-Z lowercased; repeated shingles count each time. A text with
    fewer words is a single shingle, and a text that is null or has no words has fingerprint zero.
    """
    require_integer("width", width, 1)

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_compute_simhash(text, width) for text in values_of(texts)),
                "<i8",
            )
        )

    return simhash(encode_utf8(text))


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return enough (``fingerprint``, ``hub``) edges to connect all distinct fingerprints within ``max_distance`` bits.

    Fingerprints that share a variant are linked to one *hub*: the smallest of those within half the distance (rounded
    down) of the variant. The hub is within ``max_distance`` of all the others, so the edge count is linear rather than
    quadratic in the number of fingerprints.
    """
    if max_distance not in range(MAX_DISTANCE + 1):
        raise InvalidArgument(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance!r}"
        )
    hub_radius = max_distance // 2
    radius = max_distance - max_distance // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius + 1)
        for bits in combinations(range(BITS), n_bits)
    ]
    masks = nested_literal(
        np.array(flip_masks, np.uint64).view(np.int64).tolist(), "array<bigint>"
    )
    # Shuffle the mask index instead of the fingerprint: it is much smaller, and the fingerprint can be recovered from it.
    variants = fingerprints.select(
        "fingerprint", posexplode(masks).alias("mask_no", "mask")
    )
    variants = variants.selectExpr(
        "fingerprint ^ mask AS variant", "mask_no"
    ).repartition("variant")
    mask = masks[col("mask_no")]
    original = col("variant").bitwiseXOR(mask)
    hub = F.min(when(bit_count(mask) <= hub_radius, original)).over(
        Window.partitionBy("variant")
    )
    pairs = (
        variants.select(original.alias("fingerprint"), hub.alias("hub"))
        .where("fingerprint != hub")
        .distinct()
    )
    return pairs.where(expr("bit_count(fingerprint ^ hub)") <= max_distance)


def group_near_duplicates(
    docs: DataFrame, *, width: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, including documents with no
    words. If several rows share an id, the minimum fingerprint is used. Rows with a null id are dropped.
    """
    texts = repartition_if_needed(drop_null_ids(docs).select("doc_id", "text"))
    fingerprints = texts.select(
        "doc_id", fingerprint("text", width).alias("fingerprint")
    )
    fingerprints = materialize(
        fingerprints.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    links = link_fingerprints(nodes, max_distance).join(
        nodes.toDF("hub", "other").hint("merge"), "hub"
    )
    edges = links.join(nodes.hint("merge"), "fingerprint").select("node", "other")
    roots = connected_components(edges, may_broadcast=False)
    components = nodes.join(roots.hint("merge"), "node", "left")
    components = components.select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    grouped = join_salted(
        fingerprints, components, ["fingerprint"], spread_by=["doc_id"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, from each ``group_near_duplicates`` group."""
    groups = group_near_duplicates(docs, width=width, max_distance=max_distance)
    return deduplicate_by_id(docs).join(
        groups.where("doc_id = component_id").hint("merge"), "doc_id", "left_semi"
    )


def _compute_simhash(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(width, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
