"""Test that corpus mixing samples each source to exactly its budget."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from cohortlab.errors import InvalidArgument
from cohortlab.llm.frames import WORD_PATTERN
from cohortlab.llm.mixing import mix_corpus, plan_mix
from cohortlab.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    colliding_columns_unchanged,
    generate_text,
    add_colliding_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def count_words(text):
    return len(re.findall(WORD_PATTERN, text or ""))


def corpus():
    rng = random.Random(0)
    doc_counts = {"Z": 3, "a": 120, "": 6, "é": 20, "\U0001f600": 2, "￿": 9, None: 12}
    rows = [
        (generate_text(rng, rng.randint(1, 40)), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [(text, "a") for text in EDGE_CASE_TEXTS] + [
        (None, "wordless"),
        (generate_text(rng, 3000), "a"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[s] for s in sources if s not in capped),
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in capped and budget_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return sizes, {
                source: float(capped.get(source, budget_per_weight * weights[source]))
                for source in sources
            }
        capped |= newly_capped


def test_source_totals_match_capped_targets(spark):
    rows = corpus()
    rows += [rows[5], (None, "no id", "a")]
    plan = plan_mix(
        add_colliding_columns(create_small_df(spark, rows, SCHEMA)), (5, 2, 1)
    ).collect()
    sizes, targets = expected_targets(rows[:-1])
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(
        (i, count_words(text)) for i, text, _ in rows[:-1]
    )
    assert (
        1 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = target // max(sizes[source], 1)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_plan_is_unchanged_with_many_range_partitions_and_no_broadcast(spark, request):
    docs_df = create_small_df(spark, corpus(), SCHEMA)
    expected = sorted(plan_mix(docs_df, (5, 2, 1)).collect())
    request.getfixturevalue("nothing_broadcast")
    request.getfixturevalue("fixed_partitions")
    assert sorted(plan_mix(docs_df.repartition(5), (5, 2, 1)).collect()) == expected


def test_mix_repeats_and_truncates_texts(spark):
    rows = [
        (1, " a b\n\nc  d ", "rare"),
        (2, "w " * 10, "common"),
        (3, "not wanted", "other"),
        (4, None, None),
    ]
    docs_df = add_colliding_columns(create_small_df(spark, rows, SCHEMA))
    mixed_df = mix_corpus(docs_df, {"rare": 11, "common": 5, None: 1})
    assert not re.search(
        r"\bExchange", mixed_df._jdf.queryExecution().executedPlan().toString()
    )
    mixed_rows = mixed_df.orderBy("doc_id", "epoch").collect()
    assert [(row.doc_id, row.epoch, row.taken, row.text) for row in mixed_rows] == [
        (1, 1, 4, " a b\n\nc  d "),
        (1, 2, 4, " a b\n\nc  d "),
        (1, 3, 3, " a b\n\nc"),
        (2, 1, 5, "w w w w w"),
    ]
    assert colliding_columns_unchanged(mixed_rows)


def test_mix_matches_plan_with_duplicate_rows_and_ids(spark, fixed_partitions):
    rows = [(1, "a b c", "copies")] * 40 + [
        (2, "d e", "x"),
        (2, "f g h i j k l", "x"),
        (2, None, "x"),
        (2, "m", None),
    ]
    docs_df = add_colliding_columns(
        create_small_df(spark, [*rows, *corpus()[:30]], SCHEMA)
    ).repartition(4)
    planned_counts = Counter()
    mixed_counts = Counter()
    for row in plan_mix(docs_df, (5, 2, 1), share=0.1).collect():
        planned_counts[row.doc_id, row.source] += row.taken
    for row in (mixed_rows := mix_corpus(docs_df, (5, 2, 1), share=0.1).collect()):
        mixed_counts[row.doc_id, row.source] += count_words(row.text)
    assert mixed_counts == planned_counts and 3 < planned_counts[1, "copies"] < 120
    assert all(
        row.taken == count_words(row.text) for row in mixed_rows
    ) and colliding_columns_unchanged(mixed_rows)


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    docs_df = create_small_df(spark, [], SCHEMA)
    assert mix_corpus(docs_df, (1,)).collect() == []
    with pytest.raises(InvalidArgument):
        plan_mix(docs_df, (1, -1))
