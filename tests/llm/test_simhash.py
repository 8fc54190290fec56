"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cohortlab.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from cohortlab.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    colliding_columns_unchanged,
    generate_text,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64_intdigest(b' '.join(shingle), seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_connected_components_match_all_pairs_comparison(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [0]
    for _ in range(120):
        fingerprints.append(
            rng.choice(fingerprints[-3:])
            ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(1, 4)))
        )
    signed_rows = [(value - (value >> 63 << 64),) for value in set(fingerprints)]
    edges = link_fingerprints(
        create_small_df(spark, signed_rows, "fingerprint bigint"), max_distance
    ).collect()
    reference_edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert reference_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == reference_components(fingerprints, reference_edges)


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    words = generate_text(rng, 900).split()
    near_duplicates = []
    for _ in range(40):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        near_duplicates.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE\tTwo",
        *near_duplicates,
        *[generate_text(rng, 50)] * 30,
        generate_text(rng, 70_000),
        "same " * 70_000,
    ]
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts))
    result = group_near_duplicates(
        documents(spark, [*rows, rows[12], (None, "x")])
    ).collect()
    expected = brute_force(rows)
    assert (
        sorted(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
        )
        == expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10


def test_keeps_one_row_per_group(spark):
    rows = [
        (4, "a b c d"),
        (2, "A B  C d"),
        (2, "A B  C d"),
        (7, "quite another text"),
        (8, None),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        2,
        7,
        8,
    ] and colliding_columns_unchanged(deduplicated)
    assert drop_near_duplicates(documents(spark, [])).collect() == []
