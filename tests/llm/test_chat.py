"""Test that conversation formatting round-trips exactly. All turns are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from cohortlab.llm import chat
from cohortlab.llm.chat import (
    CONTROL_STRINGS,
    PARTS_TYPE,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from cohortlab.runtime import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, add_colliding_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def extract_loss_spans(row):
    return [unescape(row.text[start:end]) for start, end in row.loss_spans]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *CONTROL_STRINGS,
                *(text[1:] for text in CONTROL_STRINGS),
                "<",
                "[",
                "\\",
                "a",
            ]
        )
    )
)
def test_escape_round_trips_and_leaves_no_control_strings(fragments):
    escaped = escape("".join(fragments))
    assert unescape(escaped) == "".join(fragments) and not any(
        text in escaped for text in CONTROL_STRINGS
    )


def test_turns_and_loss_mask_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "<\\/s>",
        "ends in [",
        "<image>",
        " " * 300_000,
        "é" * 300_000,
    ]
    turns = [(role, text) for text in texts for role in ("user", "assistant")]
    rows = [(1, turn_no, *turn) for turn_no, turn in enumerate(turns)][::-1]
    rows += [
        (2, None, "user", "last"),
        (2, 5, None, "b"),
        (2, 5, None, "a"),
        (2, 5, None, "a"),
        (2, 0, "[/ROLE]x", ""),
    ]
    turns_df = add_colliding_columns(
        create_small_df(spark, [*rows, (None, 0, "user", "left out")], SCHEMA)
    )
    first, second = format_conversations(turns_df).orderBy("conv_id").collect()
    assert list(parse_turns(first.text)) == [(role, text or "") for role, text in turns]
    assert (
        extract_loss_spans(first) == [text for text in texts if text]
        and first.attachments == []
    )
    assert list(parse_turns(second.text)) == [
        ("[/ROLE]x", ""),
        ("", "a"),
        ("", "a"),
        ("", "b"),
        ("user", "last"),
    ]
    assert (first.n_turns, second.n_turns, second.loss_spans) == (len(turns), 5, [])


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"kind": "image", "uri": "a.png", "width": 700, "height": 336},
        {"kind": "text", "text": "hello"},
        None,
        {"kind": "audio", "uri": "b.wav", "seconds": 2.5},
        {"kind": "video", "uri": "c.mp4"},
    ]
    answer = [
        {"kind": "text", "text": "yes"},
        {"kind": "document", "uri": "d.pdf", "pages": 3},
        {"text": "no"},
    ]
    split_control_parts = [
        {"kind": "text", "text": "[IN"},
        {"kind": "text", "text": "ST]"},
    ]
    rows = [
        (1, 0, "user", question),
        (1, 1, "assistant", answer),
        (1, 2, "user", None),
        (2, 0, "user", split_control_parts),
    ]
    turns_df = create_small_df(
        spark, rows, f"conv_id bigint, turn bigint, role string, parts {PARTS_TYPE}"
    )
    row, split_control_row = (
        format_conversations(turns_df, "parts").orderBy("conv_id").collect()
    )
    assert (
        row.text
        == "<s>[INST]<image>hello<audio><document>[/INST][ANSWER]yes<document>no</s>[INST][/INST]"
    )
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ] == [
        ("a.png", 3 * 576),
        ("b.wav", 125),
        ("c.mp4", 1024),
        ("d.pdf", 3 * 1024),
    ]
    assert all(
        row.text.startswith(f"<{attachment.kind}>", attachment.start)
        for attachment in row.attachments
    )
    assert extract_loss_spans(row) == ["yes", "no"] and row.n_tokens == 7 + 3 + sum(
        attachment.n_tokens for attachment in row.attachments
    )
    assert list(parse_turns(split_control_row.text)) == [("user", "[INST]")]


def test_splits_large_conversation_into_bounded_segments_across_tasks(
    spark, fixed_partitions
):
    rows = [
        (1, turn_no, ("user", "assistant")[turn_no % 2], f"turn {turn_no}")
        for turn_no in range(2000)
    ]
    turns_df = create_small_df(
        spark,
        [*rows, *[(0, 7, "user", "again")] * 900, (2, 0, "user", "short")],
        SCHEMA,
    )
    formatted = (
        format_conversations(turns_df, segment_chars=1000)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert (
        max(len(row.text) for row in formatted) < 1100
        and sum(row.n_turns for row in formatted) == 2901
    )
    assert sorted(row[:2] for row in formatted if row.text.startswith("<s>")) == [
        (0, 0),
        (1, 0),
        (2, None),
    ]
    segments = sorted(row for row in formatted if row.conv_id == 1)
    assert len({row.task for row in segments}) > 4
    assert list(parse_turns("".join(row.text for row in segments))) == [
        row[2:] for row in rows
    ]
    assert [text for row in segments for text in extract_loss_spans(row)] == [
        row[3] for row in rows[1::2]
    ]


def test_formats_each_turn_once_when_split_and_unsplit_rows_are_collected_separately(
    spark, monkeypatch
):
    def patch_with_row_counter(name):
        original_fn = getattr(chat, name)
        n_rows = spark.sparkContext.accumulator(0)

        def wrapper(*args, **kwargs):
            for row in original_fn(*args, **kwargs):
                n_rows.add(1)
                yield row

        monkeypatch.setattr(chat, name, wrapper)
        return n_rows

    n_flattened = patch_with_row_counter("_flatten")
    n_assembled = patch_with_row_counter("_assemble")
    rows = [
        (min(turn_no, 50), turn_no, "user", f"turn {turn_no}") for turn_no in range(200)
    ]
    formatted_df = format_conversations(
        create_small_df(spark, rows, SCHEMA), segment_chars=1000
    )
    unsplit, segments = (
        formatted_df.where(f"segment_no IS {null_check}").collect()
        for null_check in ("NULL", "NOT NULL")
    )
    assert (len(unsplit), sum(row.n_turns for row in segments)) == (50, 150)
    assert (n_flattened.value, n_assembled.value) == (200, len(unsplit) + len(segments))


def test_tied_turns_sort_identically_in_split_and_unsplit_conversations(spark):
    texts = ["", "<s!", "<s>", "Z", "a", "\uffee", "\U0001f600"]
    images = [
        (None, 1),
        (None, 700),
        ("", 1),
        ("a.png", 1),
        ("a.png", 700),
        ("b.png", 1),
    ]
    parts = [{"kind": "text", "text": text} for text in texts]
    parts += [{"kind": "image", "uri": uri, "width": width} for uri, width in images]
    rows = [(1, None, "user", [part]) for part in reversed(parts)]
    turns_df = create_small_df(
        spark, rows, f"conv_id bigint, turn bigint, role string, parts {PARTS_TYPE}"
    )
    (unsplit,) = format_conversations(turns_df, "parts").collect()
    segments = (
        format_conversations(turns_df, "parts", segment_chars=40)
        .orderBy("segment_no")
        .collect()
    )
    assert len(segments) > 1 and unsplit.text == "".join(row.text for row in segments)
    expected = [(uri, 576 if width == 1 else 3 * 576) for uri, width in images]
    for formatted in ([unsplit], segments):
        assert [
            (attachment.uri, attachment.n_tokens)
            for row in formatted
            for attachment in row.attachments
        ] == expected


def test_task_count_scales_with_text_size_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(chat, "CHARS_PER_TASK", 10_000)
    n_cores = spark.sparkContext.defaultParallelism
    turns_df = spark.range(200 * n_cores).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "space(80) AS text"
    )
    assert (
        format_conversations(turns_df).select(spark_partition_id()).distinct().count()
        == 2 * n_cores
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_small_df(spark, [], SCHEMA)).collect() == []
