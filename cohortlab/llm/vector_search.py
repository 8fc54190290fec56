"""Exact top-k search with vector-approximation files (VA-files; Weber et al., 1998).

Vectors are hash-partitioned into blocks. Each block quantizes every dimension into roughly equal-frequency cells and
stores each vector's cell codes. Scanning the codes gives bounds on each vector's score; candidates are then scored
exactly, in descending order of upper bound, until no bound can beat the kth exact score. Each query batch is compared
with each vector block once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cohortlab.errors import InvalidArgument, require_integer
from cohortlab.llm.batches import OutputSchema
from cohortlab.llm.frames import load_tables, save_tables
from cohortlab.runtime import materialize

BLOCKS_SCHEMA = OutputSchema(
    block=pa.int64(),
    ids=pa.binary(),
    codes=pa.binary(),
    cells=pa.binary(),
    vectors=pa.binary(),
)
MATCHES_SCHEMA = OutputSchema(
    query_id=pa.int64(), vec_id=pa.int64(), score=pa.float64()
)
METRICS = ("inner_product", "euclidean")
BOUNDS_PER_BATCH = 2**19
# Bounds are widened by this relative tolerance, which is well above the rounding error of a dot product.
ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class VectorIndex:
    """A VA-file index over a table of ``vec_id`` and ``embedding``, with one VA-file per row of ``blocks``."""

    blocks: DataFrame
    n_blocks: int
    block_rows: int
    max_k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_k: int = 20,
        *,
        bits: int = 5,
        block_values: int = 2**20,
    ) -> VectorIndex:
        """Index vectors for searches of up to ``max_k`` results, with ``2 ** bits`` cells per dimension.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Ties are broken by smaller
        id, so among identical vectors only the first ``max_k + 1`` can ever be returned, and only those are stored.
        ``block_values`` is the approximate maximum number of vector components per block.
        """
        require_integer("max_k", max_k, 1)
        require_integer("block_values", block_values, 1)
        if bits not in range(1, 9):
            raise InvalidArgument(f"bits must be from 1 to 8, not {bits!r}")
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        rows = materialize(
            _clean_vectors(vectors)
            .withColumn("copy_no", duplicate_rank)
            .where(col("copy_no") <= max_k + 1)
        )
        n_rows, n_dims = rows.agg(count("*"), F.max(size("embedding"))).first()
        block_rows = max(1, block_values // (n_dims or 1))
        n_blocks = max(
            math.ceil(n_rows / block_rows),
            vectors.sparkSession.sparkContext.defaultParallelism,
        )
        by_block = rows.select(
            _hash_bucket(n_blocks).alias("block"), "vec_id", "embedding"
        ).groupBy("block")
        blocks = by_block.applyInArrow(
            lambda block: _quantize_block(block, 2**bits), BLOCKS_SCHEMA.spark
        )
        return cls(materialize(blocks), n_blocks, block_rows, max_k)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by ``save``."""
        settings, tables = load_tables(spark, path, blocks=BLOCKS_SCHEMA.spark.toDDL())
        return cls(**tables, **settings)

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        settings = {
            "n_blocks": self.n_blocks,
            "block_rows": self.block_rows,
            "max_k": self.max_k,
        }
        save_tables(path, settings, blocks=self.blocks)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        *,
        metric: str = "inner_product",
        exclude_self: bool = True,
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the inner product or the negative squared Euclidean distance. Ties are broken by smaller id.
        Queries have the same schema as the indexed table and are cleaned the same way. With ``exclude_self``, a query
        never matches its own id. Shorter vectors are zero-padded.
        """
        require_integer("k", k, 1)
        if k > self.max_k or metric not in METRICS:
            raise InvalidArgument(
                f"this index finds up to {self.max_k} results, by one of {METRICS}"
            )
        queries = materialize(_clean_vectors(queries))
        n_batches = max(1, math.ceil(queries.count() / self.block_rows))
        blocks = self.blocks.withColumn("batch", _explode_buckets(n_batches))
        queries = queries.select(
            "*",
            _hash_bucket(n_batches).alias("batch"),
            _explode_buckets(self.n_blocks).alias("block"),
        )
        cogrouped = blocks.groupBy("block", "batch").cogroup(
            queries.groupBy("block", "batch")
        )
        matches = cogrouped.applyInArrow(
            lambda block, batch: _search_block(
                block, batch, k, metric == "euclidean", exclude_self
            ),
            MATCHES_SCHEMA.spark,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and null or non-finite vectors, then deduplicate by id, keeping the minimum vector."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    finite = typed.where(
        col("vec_id").isNotNull() & forall("embedding", lambda x: F.abs(x) < math.inf)
    )
    return finite.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_buckets - 1)))


def _matrix(rows: pa.Table, min_dims: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((rows.num_rows, max(lengths.max(), min_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix


def _quantize_block(rows: pa.Table, n_cells: int) -> pa.Table:
    """Build a block's VA-file: ascending ids, each vector's cell codes, each cell's min and max, and the raw vectors."""
    rows = rows.sort_by("vec_id")
    vectors = _matrix(rows)
    codes = np.empty(vectors.shape, np.uint8)
    cells = np.empty((2, vectors.shape[1], n_cells))
    for dimension, values in enumerate(np.sort(vectors.T)):
        lows = values[np.arange(n_cells) * len(values) // n_cells]
        highs = np.append(
            values[np.maximum(values.searchsorted(lows[1:]) - 1, 0)], values[-1]
        )
        codes[:, dimension], cells[:, dimension] = lows.searchsorted(
            vectors[:, dimension], "right"
        ) - 1, (lows, highs)
    arrays = rows["vec_id"].to_numpy(), codes, cells, vectors
    return BLOCKS_SCHEMA.table(
        [rows["block"][0]], *([array.tobytes()] for array in arrays)
    )


def _search_block(
    block: pa.Table, batch: pa.Table, k: int, euclidean: bool, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` vectors in one block for each query in one batch."""
    if not block.num_rows or not batch.num_rows:
        return MATCHES_SCHEMA.table_of_rows([])
    ids = np.frombuffer(block["ids"][0].as_py(), np.int64)
    codes = np.frombuffer(block["codes"][0].as_py(), np.uint8).reshape(len(ids), -1)
    vectors = np.frombuffer(block["vectors"][0].as_py()).reshape(codes.shape)
    n_dims = codes.shape[1]
    lows, highs = np.frombuffer(block["cells"][0].as_py()).reshape(2, n_dims, -1)[
        :, np.arange(n_dims), codes
    ]
    centres = (lows + highs) / 2
    radii = (highs - lows) / 2 + ROUNDING_TOLERANCE * np.maximum(-lows, highs)
    query_ids = batch["vec_id"].to_numpy()
    queries = _matrix(batch, n_dims)
    min_sq_norms = np.square(np.maximum(np.abs(centres) - radii, 0)).sum(axis=1)
    max_sq_norms = np.square(np.abs(centres) + radii).sum(axis=1)

    def compute_exact_scores(query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        if euclidean:
            return (
                -np.square(vectors[indices] - query[:n_dims]).sum(axis=1)
                - np.square(query[n_dims:]).sum()
            )
        return (vectors[indices] * query[:n_dims]).sum(axis=1)

    matches = []
    chunk_size = max(1, BOUNDS_PER_BATCH // len(ids))
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        chunk_ids = query_ids[start : start + chunk_size]
        estimates = chunk[:, :n_dims] @ centres.T
        margins = np.abs(chunk[:, :n_dims]) @ radii.T
        lower_bounds = estimates - margins
        upper_bounds = estimates + margins
        if euclidean:
            query_sq_norms = np.square(chunk).sum(axis=1, keepdims=True)
            lower_bounds = (
                2 * lower_bounds
                - max_sq_norms
                - query_sq_norms * (1 + ROUNDING_TOLERANCE)
            )
            upper_bounds = (
                2 * upper_bounds
                - min_sq_norms
                - query_sq_norms * (1 - ROUNDING_TOLERANCE)
            )
        is_excluded = (chunk_ids[:, None] == ids) & exclude_self
        lower_bounds[is_excluded] = -np.inf
        thresholds = np.partition(lower_bounds, max(0, len(ids) - k), axis=1)[
            :, [max(0, len(ids) - k)]
        ]
        for query_id, query, bounds, is_candidate in zip(
            chunk_ids, chunk, upper_bounds, (upper_bounds >= thresholds) & ~is_excluded
        ):
            candidates = is_candidate.nonzero()[0]
            candidates = candidates[np.argsort(-bounds[candidates], kind="stable")]
            top_k = candidates[:0]
            scores = np.zeros(0)
            n_to_score = k
            while len(candidates) and (
                len(top_k) < k or bounds[candidates[0]] >= scores[-1]
            ):
                top_k = np.append(top_k, candidates[:n_to_score])
                scores = np.append(
                    scores, compute_exact_scores(query, candidates[:n_to_score])
                )
                order = np.lexsort((top_k, -scores))[:k]
                top_k = top_k[order]
                scores = scores[order]
                candidates = candidates[n_to_score:]
                n_to_score = 2 * n_to_score
            matches.append((np.full(len(top_k), query_id), ids[top_k], scores))
    return MATCHES_SCHEMA.table(*map(np.concatenate, zip(*matches)))
