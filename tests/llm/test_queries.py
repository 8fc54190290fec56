"""Test the built-in corpus queries and the pipeline on sample and synthetic tables."""

import math
import random
from hashlib import sha256

import pytest

import corpus_pipeline
from cohortlab.llm import queries, queries_sql
from cohortlab.llm.frames import materialize_to_storage
from cohortlab.runtime import create_small_df
from tests.comparison import assert_same_rows, run_queries, run_sql
from tests.llm import test_simhash, test_substring_dedup
from tests.llm.corpora import (
    colliding_columns_unchanged,
    generate_text,
    add_colliding_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def sample_documents(spark, sample_study):
    return queries.table(spark, sample_study, "documents")


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.exact_top_k, queries.warc_round_trip]
)
def test_query_matches_reference_sql(spark, sample_study, query):
    expected = run_sql(getattr(queries_sql, query.__name__.upper()), sample_study)
    assert_same_rows(query(spark, sample_study).toArrow(), expected)


def test_substring_digests_match_brute_force(spark, sample_study, sample_documents):
    deduplicated = test_substring_dedup.brute_force(
        sample_documents.select("doc_id", "text").collect(), 50
    )
    expected = [
        (doc_id, n, n - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, n, spans, retained in deduplicated
    ]
    assert (
        sorted(map(tuple, queries.substring_dedup(spark, sample_study).collect()))
        == expected
    )


def test_simhash_groups_match_brute_force(spark, sample_study, sample_documents):
    groups = test_simhash.brute_force(
        sample_documents.select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_study).collect()))
        == expected
    )


def test_language_id_is_accurate_on_held_out_documents(
    spark, sample_study, sample_documents
):
    rows = (
        queries.language_id(spark, sample_study)
        .where("held_out")
        .join(sample_documents, "doc_id")
        .collect()
    )
    assert len(rows) > 100 and sum(
        row.lang == row.lang_pred for row in rows
    ) >= 0.98 * len(rows)


def test_quality_predictions_agree_with_unseen_labels(spark, sample_study):
    labels_df = queries.table(spark, sample_study, "labels")
    rows = (
        queries.quality_scores(spark, sample_study).join(labels_df, "doc_id").collect()
    )
    assert sum(row.keep == row.quality for row in rows) >= 0.97 * len(rows)


@pytest.mark.parametrize("text", [None, "one"])
def test_all_queries_handle_minimal_input(spark, tmp_path, text):
    tables = {
        "documents": (
            [(doc_id, text, None, None, None) for doc_id in range(3)],
            DOCUMENTS_SCHEMA,
        ),
        "benchmark": ([(0, text)], "item_id bigint, text string"),
        "pages": (
            [(page_id, None, text) for page_id in range(3)],
            "page_id bigint, url string, html string",
        ),
        "embeddings": (
            [(0, [0.5]), (1, None), (20, [math.inf])],
            "vec_id bigint, embedding array<float>",
        ),
    }
    for name, (rows, schema) in tables.items():
        add_colliding_columns(create_small_df(spark, rows, schema)).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    per_row_queries = "source_mix line_dedup substring_dedup simhash_groups quality_scores language_id warc_round_trip".split()
    expected = dict.fromkeys(per_row_queries, 3) | {
        "exact_top_k": 0,
        "benchmark_contamination": 0,
    }
    results = run_queries(
        spark, [getattr(queries, name) for name in expected], str(tmp_path)
    )
    assert {name: len(result.result()) for name, result in results.items()} == expected


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    footer = generate_text(rng, 9)
    item = generate_text(rng, 20)
    duplicate_text = generate_text(rng, 80)
    texts = {doc_id: f"{generate_text(rng, 60)}\n{footer}" for doc_id in range(10)}
    texts |= {
        10: None,
        11: "1 2 3",
        12: duplicate_text,
        13: duplicate_text.upper(),
        14: f"{generate_text(rng, 200)} {item}",
    }
    rows = [
        (doc_id, text, "aa", ("x", None)[doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    create_small_df(spark, [(0, item)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = add_colliding_columns(
        create_small_df(
            spark,
            [*rows, rows[0], (None, duplicate_text, None, None, None)],
            DOCUMENTS_SCHEMA,
        )
    )
    input_dtypes = docs_df.dtypes
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_storage(stage(spark, docs_df, str(tmp_path)))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and colliding_columns_unchanged(
            output_rows
        )
        dropped_ids_by_stage.append(
            sorted(texts.keys() - {row.doc_id for row in output_rows})
        )
    assert dropped_ids_by_stage == [[10, 11], [10, 11], [10, 11, 13], [10, 11, 13, 14]]
    assert [row.doc_id for row in output_rows if footer in row.text] == [9]
    assert all(row.n_chars == len(row.text) for row in output_rows)
    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    n_words = sum(len(row.text.split()) for row in output_rows)
    assert sum(
        len(row.text.split()) for row in mixed_rows if row.source == "x"
    ) == round(n_words * 5 / 7)


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_small_df(spark, [], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
