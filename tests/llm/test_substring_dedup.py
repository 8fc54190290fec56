"""Test induced sorting and substring deduplication against brute force, including under tight memory budgets."""

import random
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from cohortlab.llm import substring_dedup
from cohortlab.llm.induced_sorting import build_suffix_array
from cohortlab.llm.spilling import MemoryBudget
from cohortlab.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def brute_force(rows, min_bytes):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    min_id_by_substring = {}
    for doc_id, data in sorted(texts):
        for i in range(len(data) - min_bytes + 1):
            min_id_by_substring.setdefault(data[i : i + min_bytes], doc_id)
    result = []
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            if min_id_by_substring[data[i : i + min_bytes]] < doc_id:
                removed_mask[i : i + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        result.append(
            (doc_id, len(data), list(zip(boundaries[::2], boundaries[1::2])), retained)
        )
    return sorted(result)


def collect_results(df):
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(max_examples=120, deadline=None, database=None)
@given(
    unit=st.lists(st.integers(1, 4), max_size=40),
    repeats=st.integers(1, 4),
    cap=st.sampled_from([1, 5, 300]),
    max_items=st.sampled_from([3, 16, 999]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(unit, repeats, cap, max_items):
    text = unit * repeats + [0]
    suffix_array, lcp = build_suffix_array(
        np.array(text, np.int16), 5, cap, MemoryBudget(max_items)
    )
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array.tolist() == expected
    assert lcp.tolist()[:-1] == [
        min(cap, len(commonprefix([text[a:], text[b:]]))) for a, b in pairwise(expected)
    ]


def test_sorts_oversized_shard_with_bounded_memory():
    text = np.append(
        np.tile(np.random.default_rng(0).integers(1, 5, 50_000, np.int16), 4),
        np.int16(0),
    )
    expected = build_suffix_array(text, 5, 50, MemoryBudget(len(text)))
    tracemalloc.start()
    suffix_array, lcp = build_suffix_array(text, 5, 50, MemoryBudget(2048))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(suffix_array, expected[0]) and np.array_equal(
        lcp, expected[1]
    )
    assert peak_bytes < suffix_array.nbytes / 2


@pytest.mark.parametrize(
    ("min_bytes", "sizes"),
    [
        (50, {}),
        (50, {"block_bytes": 3000, "shard_bytes": 5000, "memory_items": 512}),
        (7, {"block_bytes": 9000}),
    ],
)
def test_removed_bytes_match_brute_force(spark, min_bytes, sizes):
    rng = random.Random(min_bytes)
    passages = [generate_text(rng, 120, "bb") for _ in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 3000,
        "a" * 2500,
        "ab" * 700,
        "ba" * 30,
        passages[0],
        passages[0],
        "q" * 49,
        "q" * 49,
    ]
    for _ in range(60):
        excerpts = (
            rng.choice(passages)[
                (start := rng.randrange(200)) : start + rng.randint(40, 130)
            ]
            for _ in range(2)
        )
        texts.append(generate_text(rng, 2).join(excerpts) + generate_text(rng, 8))
    # Matches must not span documents: a passage split across two documents must not match its full copy in a third.
    split_passage = generate_text(rng, 30, "aa")[:80]
    texts += [
        split_passage[:40],
        split_passage[40:],
        split_passage,
        generate_text(rng, 9000) + passages[1],
        generate_text(rng, 30, "cc") * 2,
    ]
    doc_ids = rng.sample(range(-50, 200), len(texts))
    duplicate_row = (2**62, generate_text(rng, 30, "cc"))
    rows = [*zip(doc_ids, texts), duplicate_row, duplicate_row, (None, passages[2])]
    assert collect_results(
        remove_duplicate_substrings(documents(spark, rows), min_bytes, **sizes)
    ) == brute_force(rows, min_bytes)


@pytest.fixture
def loads(monkeypatch):
    """Return a list that records the number of text bytes assigned to each shard."""
    shard_sizes = []
    original_fn = substring_dedup._into_shards

    def record_shard_sizes(*args):
        shards_df = original_fn(*args)
        sizes_df = shards_df.groupBy(spark_partition_id()).agg(F.sum(length("text")))
        shard_sizes.extend(size or 0 for _, size in sizes_df.collect())
        return shards_df

    monkeypatch.setattr(substring_dedup, "_into_shards", record_shard_sizes)
    return shard_sizes


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, loads):
    rng = random.Random(1)
    passage = generate_text(rng, 30)[:70]
    rows = [
        (doc_id, generate_text(rng, 6) + passage + generate_text(rng, 6))
        for doc_id in range(150)
    ]
    assert collect_results(
        remove_duplicate_substrings(documents(spark, rows), shard_bytes=20_000)
    ) == brute_force(rows, 50)
    assert max(loads) < sum(loads) / 8


def test_duplicate_in_every_block_does_not_exceed_shard_size(spark, loads):
    rows = list(enumerate([generate_text(random.Random(2), 40)[:100]] * 200))
    assert collect_results(
        remove_duplicate_substrings(
            documents(spark, rows), block_bytes=100, shard_bytes=4000
        )
    ) == brute_force(rows, 50)
    assert max(loads) < 4000


def test_sorts_only_routes_with_distinct_segments_from_multiple_doc_ids(monkeypatch):
    rows = [
        (1, b"aa", 5),
        (1, b"aa", 6),
        (1, b"bb", 5),
        (2, b"cc", 5),
        (2, b"cd", 5),
        (2, b"dd", 7),
        (3, None, 8),
    ]

    def prune_segments():
        return [
            segment[:3]
            for segment in substring_dedup._prune_shard_segments(
                (*row, 0, 0, 2) for row in rows
            )
        ]

    assert prune_segments() == [(1, None, 6), *rows[3:]]
    monkeypatch.setattr(substring_dedup, "MAX_WAITING", 1)
    assert prune_segments() == [(1, None, 6), rows[0], *rows[2:]]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
