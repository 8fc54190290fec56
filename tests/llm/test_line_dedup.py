"""Test line deduplication against brute force, including after index inserts and deletes."""

import random
from collections import defaultdict

import numpy as np

from cohortlab.llm import line_dedup
from cohortlab.llm.cuckoo import CuckooFilter
from cohortlab.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    colliding_columns_unchanged,
    generate_text,
)


def key_of(line):
    return "".join(
        c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r")
    )


def brute_force(rows):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[key_of(line)].add(doc_id)
    canonical_id_by_key = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_id_by_key.get(key_of(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(result, key=str)


def to_sorted_tuples(rows):
    return sorted(((row.doc_id, row.text, *row.lines) for row in rows), key=str)


def make_docs_with_shared_lines(doc_ids, seed):
    line_pool = [generate_text(random.Random(line_seed), 8) for line_seed in range(150)]
    rng = random.Random(seed)
    return [
        (doc_id, "\n".join([line_pool[0], *rng.choices(line_pool, k=6)]))
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_has_no_false_negatives_after_deletes():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 60_000)
    initial_members = hashes[:8000]
    added_members = hashes[8000:14_000]
    non_members = hashes[14_000:]
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding(initial_members)))
    assert cuckoo.insert(added_members) and cuckoo.contains(hashes[:14_000]).all()
    assert cuckoo.contains(non_members).mean() < 0.001
    cuckoo.delete(initial_members)
    assert (
        cuckoo.contains(added_members).all()
        and cuckoo.contains(initial_members).mean() < 0.001
    )
    cuckoo.delete(added_members)
    assert not any(bytes(cuckoo)) and not cuckoo.insert(non_members[:17_000])


def test_cuckoo_filter_deletes_colliding_entries_individually():
    colliding_hashes = (7 << 48) + (np.arange(6) << 30) + 5
    cuckoo = CuckooFilter.holding(colliding_hashes)
    cuckoo.delete(colliding_hashes[:5])
    assert cuckoo.contains(colliding_hashes).all()
    cuckoo.delete(colliding_hashes[5:])
    assert not cuckoo.contains(colliding_hashes).any()


def test_dropped_lines_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBES_PER_GROUP", 500)
    min_length_line, short_line = "É" * 20, "é" * 19
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{min_length_line}\n{short_line}"] * 3,
        min_length_line.lower(),
        f" {min_length_line}",
    ]
    texts += [
        " The Same Line In Many Forms\r",
        "the same line in many forms\n" * 2,
        "\tTHE SAME LINE IN MANY FORMS\f",
    ]
    texts += ["thrice in only two documents\n" * 3] * 2
    texts += ["\n".join(f"line {n} of a very long text" for n in range(9000))]
    rows = [
        *enumerate(texts),
        *make_docs_with_shared_lines(range(100, 160), 0),
        *[(500, "in three rows of one document")] * 3,
    ]
    result = dedup_lines(
        documents(spark, [*rows, (None, min_length_line)]), report="lines"
    ).collect()
    assert to_sorted_tuples(result) == brute_force(
        rows
    ) and colliding_columns_unchanged(result)


def test_insertions_and_deletions_are_reversible(spark, tmp_path):
    first_batch = make_docs_with_shared_lines(range(15), 1)
    second_batch = make_docs_with_shared_lines(range(15, 90), 2)
    initial_index = LineIndex.empty(spark, n_shards=2).insert(
        documents(spark, first_batch)
    )
    initial_index.insert(documents(spark, second_batch + first_batch[:3])).save(
        str(tmp_path / "index")
    )
    combined_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert to_sorted_tuples(
        combined_index.dedup(
            documents(spark, first_batch + second_batch), "lines"
        ).collect()
    ) == brute_force(first_batch + second_batch)

    reverted_index = combined_index.delete(
        documents(spark, [*second_batch, (999, "never added")])
    )
    assert sorted(reverted_index.counts.collect()) == sorted(
        initial_index.counts.collect()
    )
    assert sorted(reverted_index.references.collect()) == sorted(
        initial_index.references.collect()
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.content, np.uint16))
        for row in reverted_index.filters.collect()
    )
    assert n_fingerprints == initial_index.counts.where("n_docs >= 3").count()
    assert to_sorted_tuples(
        reverted_index.dedup(documents(spark, first_batch), "lines").collect()
    ) == brute_force(first_batch)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
