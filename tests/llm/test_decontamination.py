"""Test containment search against a brute-force comparison of every benchmark item with every document."""

import random
import re

import pytest

from cohortlab.llm import decontamination
from cohortlab.llm.decontamination import decontaminate, find_contamination
from cohortlab.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    colliding_columns_unchanged,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def leaky_corpus():
    """Return synthetic documents and benchmark items with full, high and low overlap."""
    rng = random.Random(0)
    items = [
        generate_text(rng, n_words)
        for n_words in (3, 5, 6, 8, 9, 14, 19, 24, 29, 54, 300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 20_000)} {items[5].upper().replace(' ', ', ')}! {generate_text(rng, 50)}",
    ]
    for item in items:
        words = item.split()
        min_words = 4 + -(-4 * (len(words) - 4) // 5)
        texts += [
            f"{generate_text(rng, 30)}\n{' '.join(words[:n])} {generate_text(rng, 9)}"
            for n in (len(words), min_words, min_words - 1, 6)
        ]
    return list(enumerate(texts)), list(enumerate([*items, items[7], None, ""]))


@pytest.mark.parametrize("plan", ["broadcast", "shuffled"])
def test_contaminated_pairs_match_brute_force(spark, request, plan):
    if plan == "shuffled":
        request.getfixturevalue("nothing_broadcast")
    rows, items = leaky_corpus()
    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for item_id, item_shingles in (
            (item_id, shingles(text)) for item_id, text in items
        )
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    ]
    docs_df = documents(spark, [*rows, rows[-4], (None, items[6][1])])
    matches_df = find_contamination(
        docs_df,
        create_small_df(spark, [*items, items[4], (None, items[6][1])], ITEMS_SCHEMA),
    )
    assert sorted(map(tuple, matches_df.collect())) == expected
    assert any(row[4] == 0.8 for row in expected)


def test_shared_template_and_duplicate_items_add_no_candidates(spark, monkeypatch):
    rng = random.Random(1)
    template = generate_text(rng, 25)
    questions = [f"{template} {generate_text(rng, 25)}" for _ in range(40)]
    items = list(enumerate(questions + questions[:1] * 30))
    rows = list(
        enumerate(
            [questions[0], *(f"{template} {generate_text(rng, 60)}" for _ in range(50))]
        )
    )
    candidate_counts = []
    original_fn = decontamination._candidates

    def record_candidate_count(*args):
        candidate_counts.append((pairs_df := original_fn(*args)).count())
        return pairs_df

    monkeypatch.setattr(decontamination, "_candidates", record_candidate_count)
    matches = find_contamination(
        documents(spark, rows), create_small_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert sorted(row[:2] for row in matches) == [
        (0, item_id) for item_id in (0, *range(40, 70))
    ]
    assert candidate_counts == [1]


def test_drops_only_contaminated_documents(spark):
    item = "which made-up answer belongs to this made-up question"
    docs_df = documents(
        spark,
        [
            (1, f"Quiz: {item}?"),
            (2, "which made-up answer belongs elsewhere"),
            (3, None),
        ],
    )
    clean_rows = decontaminate(
        docs_df, create_small_df(spark, [(1, item)], ITEMS_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        2,
        3,
    ] and colliding_columns_unchanged(clean_rows)
    assert decontaminate(docs_df, create_small_df(spark, [], ITEMS_SCHEMA)).count() == 3
    assert (
        decontaminate(
            documents(spark, []), create_small_df(spark, [(1, item)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
