"""Test code lengths against a reference PPM coder and language identification on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cohortlab import joins
from cohortlab.llm import language
from cohortlab.llm.language import LanguageModel, filter_by_language
from cohortlab.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    colliding_columns_unchanged,
    generate_text,
    add_colliding_columns,
)

SCHEMA = "text string, lang string"
TRAINING = [
    (generate_text(random.Random(seed), 60, lang), lang)
    for lang in SYLLABLES
    for seed in range(8)
]


def code_length(text, lang, order=3):
    context_counts = defaultdict(Counter)
    for padded in (
        b"\xff" * order + train_text.encode()
        for train_text, train_lang in TRAINING
        if train_lang == lang
    ):
        for i in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[i - depth : i]][padded[i]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts.get(data[i - depth : i]) for depth in range(order, -1, -1)),
        ):
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits += math.log2(total / (counts[data[i]] or len(counts)))
            if data[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING, (None, "aa"), ("", "dd"), ("kaki", None)]
    return LanguageModel.train(
        add_colliding_columns(create_small_df(spark, rows, SCHEMA))
    )


def test_code_lengths_and_scores_match_reference_coder(spark, model):
    texts = [
        "e",
        "kaki schung",
        "Zebra 日本語\x00",
        *(generate_text(random.Random(99), 15, lang) for lang in SYLLABLES),
    ]
    for text, prediction in (
        model.identify(documents(spark, enumerate(texts)), "best")
        .select("text", "best")
        .collect()
    ):
        bits = {lang: code_length(text, lang) for lang in SYLLABLES}
        assert prediction.lang == min(
            bits, key=bits.get
        ) and prediction.bits == pytest.approx(min(bits.values()))
        assert prediction.score == pytest.approx(
            1 / sum(2 ** (prediction.bits - lang_bits) for lang_bits in bits.values())
        )


def test_code_length_of_long_text_is_independent_of_chunking(model, monkeypatch):
    text = generate_text(random.Random(5), 400, "cc")
    monkeypatch.setattr(language, "GRAMS_AT_ONCE", 100)
    trees = language._trees(model.counts.toArrow())
    predictions = language._predict_languages(
        pa.array([b"", text.encode()]), trees, model.order
    ).to_pylist()
    assert predictions[1]["bits"] == pytest.approx(code_length(text, "cc"))


def test_drops_texts_without_letters_and_unselected_languages(spark, model):
    rng = random.Random(50)
    docs_df = documents(
        spark,
        enumerate(
            [
                None,
                "",
                "12 + 3 ²!",
                generate_text(rng, 9, "aa"),
                generate_text(rng, 300_000, "bb"),
            ]
        ),
    )
    rejected_rows = (
        model.identify(docs_df.where("doc_id < 3")).select("prediction").collect()
    )
    assert [tuple(row[0]) for row in rejected_rows] == [("und", 0.0, None)] * 3
    filtered_rows = filter_by_language(docs_df, model).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [
        3,
        4,
    ] and colliding_columns_unchanged(filtered_rows)
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["aa"]).collect()
    ] == [3]


def test_max_bits_per_byte_rejects_unseen_languages(spark, model):
    texts = [
        "Zo",
        *(generate_text(random.Random(60), 30, lang) for lang in SYLLABLES),
        "日本語の文" * 9,
        "ελληνικά " * 9,
    ]
    docs_df = documents(spark, enumerate(texts))
    assert filter_by_language(docs_df, model).count() == len(texts)
    assert sorted(
        row.doc_id
        for row in filter_by_language(docs_df, model, max_bits_per_byte=8).collect()
    ) == [0, 1, 2, 3]


@pytest.mark.parametrize(("order", "broadcast_rows"), [(3, 0), (5, 300)])
def test_code_lengths_match_when_trees_exceed_broadcast_threshold(
    spark, monkeypatch, order, broadcast_rows
):
    large_model = LanguageModel.train(
        create_small_df(spark, TRAINING, SCHEMA), order=order
    )
    lang_by_text = {
        generate_text(random.Random(seed), 8, lang): lang
        for lang in SYLLABLES
        for seed in range(20, 40)
    }
    rows = list(
        enumerate(
            [
                *lang_by_text,
                *EDGE_CASE_TEXTS,
                generate_text(random.Random(1), 400, "cc"),
            ]
        )
    )
    docs_df = documents(spark, [*rows, *rows[-3:], (None, "kaki"), (0, "schung")])
    expected_by_text = {
        row.text: row.best for row in large_model.identify(docs_df, "best").collect()
    }
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(language, "GRAMS_AT_ONCE", 1000)
    result = large_model.identify(docs_df, "best").collect()
    assert (
        large_model.n_branch_grams > broadcast_rows
        and len(result) == len(rows) + 5
        and colliding_columns_unchanged(result)
    )
    for actual, expected in ((row.best, expected_by_text[row.text]) for row in result):
        assert (actual.lang, actual.bits is None) == (
            expected.lang,
            expected.bits is None,
        )
        assert (actual.score, actual.bits or 0) == pytest.approx(
            (expected.score, expected.bits or 0), rel=1e-9
        )
    assert all(
        row.best.lang == lang_by_text[row.text]
        for row in result
        if row.text in lang_by_text
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    docs_df = documents(spark, [(1, "kaki schung")])
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.identify(docs_df).collect() == model.identify(docs_df).collect()


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = LanguageModel.train(create_small_df(spark, [], SCHEMA))
    assert (
        empty_model.identify(documents(spark, [(1, "some text")]))
        .first()
        .prediction.lang
        == "und"
    )
    assert [
        row.doc_id
        for row in filter_by_language(
            documents(spark, [(1, "a"), (2, "1")]), empty_model
        ).collect()
    ] == [1]


def test_empty_input_returns_no_rows(spark, model):
    assert filter_by_language(documents(spark, []), model).collect() == []
