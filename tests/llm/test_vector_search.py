"""Tests that vector index search returns exactly the same results as a brute-force scan."""

import math

import numpy as np
import pytest

from cohortlab.errors import InvalidArgument
from cohortlab.llm.vector_search import VectorIndex
from cohortlab.runtime import create_small_df
from tests.llm.corpora import add_colliding_columns

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (905, [1.0, None]),
    (910, [math.nan]),
    (915, [-math.inf, 0.0]),
    (None, [1.0]),
]


def brute_force(rows, k, metric):
    padded = {vec_id: np.pad(vector, (0, 9 - len(vector))) for vec_id, vector in rows}
    score_fn = {
        "inner_product": np.dot,
        "euclidean": lambda a, b: -np.square(a - b).sum(),
    }[metric]
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(padded.items())
        if query_id % 5 == 0
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-score_fn(query, vector), vec_id)
                for vec_id, vector in padded.items()
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(("metric", "bits"), [("inner_product", 2), ("euclidean", 3)])
def test_search_matches_brute_force_with_ties_and_duplicates(spark, metric, bits):
    vectors = (
        np.random.default_rng(bits).integers(-9, 10, (500, 6)).astype(float).tolist()
    )
    vectors += [[9.0] * 6] * 200 + [[0.0] * 6, [], [3.0, -2.0], [1.0] * 9] * 5
    rows = list(
        zip(np.random.default_rng(0).permutation(len(vectors)).tolist(), vectors)
    )
    vectors_df = add_colliding_columns(
        create_small_df(spark, [*rows, rows[0], *INVALID_VECTORS], SCHEMA)
    )
    index = VectorIndex.build(vectors_df, 7, bits=bits, block_values=900)
    neighbors_df = index.search(vectors_df.where("vec_id % 5 = 0"), 7, metric=metric)
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force(rows, 7, metric)


@pytest.mark.parametrize("rows", [[], [(0, [1.0]), (1, [2.0]), (5, [-1.0])]])
def test_search_returns_all_neighbors_when_fewer_than_k(spark, rows):
    vectors_df = create_small_df(spark, rows, SCHEMA)
    index = VectorIndex.build(vectors_df)
    neighbors_df = index.search(vectors_df.where("vec_id % 5 = 0"))
    assert sorted(map(tuple, neighbors_df.collect())) == brute_force(
        rows, 20, "inner_product"
    )
    with pytest.raises(InvalidArgument):
        index.search(vectors_df, 21)


def test_index_is_searchable_after_save_and_load(spark, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, [-1.0, 5.0])]
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    VectorIndex.build(vectors_df, 1).save(str(tmp_path / "index"))
    neighbors_df = VectorIndex.load(spark, str(tmp_path / "index")).search(
        vectors_df, 1
    )
    assert sorted(map(tuple, neighbors_df.collect())) == [
        (1, 1, 2, 2.0),
        (2, 1, 3, 3.0),
        (3, 1, 2, 3.0),
    ]
