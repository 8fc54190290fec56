"""Format conversations for training, with turn markers, attachment placeholders, a loss mask and token counts.

A conversation is rendered as ``<s>[INST]What is this? <image>[/INST][ANSWER]A cell.</s>``. Control strings inside
text are escaped with a backslash after their first character, as is anything that already looks escaped. This
prevents text from injecting a turn and makes the escaping lossless.
"""

from __future__ import annotations

import base64
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from cohortlab.errors import require_integer
from cohortlab.joins import join_lookup
from cohortlab.llm.batches import OutputSchema, iter_rows
from cohortlab.llm.frames import with_prefix_sums
from cohortlab.runtime import materialize, repartition_if_needed

FlattenFn = Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]]

BEGIN = "<s>"
ASSISTANT = "assistant"
MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between ROLE and ROLE_END.
ROLE = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[/TURN]"
PLACEHOLDERS = {"image": "<image>", "audio": "<audio>", "document": "<document>"}
TURN_STRINGS = (
    BEGIN,
    ROLE,
    ROLE_END,
    TURN_END,
    *(marker for pair in MARKERS.values() for marker in pair),
)
CONTROL_STRINGS = (*TURN_STRINGS, *PLACEHOLDERS.values())
# Approximate number of characters that the markers add to a turn.
MARKER_CHARS = 16
# Sized so that a task can sort its text in memory and format it in a few seconds.
CHARS_PER_TASK = 2**25

_TO_ESCAPE = re.compile(
    "|".join(
        rf"{re.escape(text[0])}\\*{re.escape(text[1:])}" for text in CONTROL_STRINGS
    )
)
_ESCAPED = re.compile(
    "|".join(
        rf"{re.escape(text[0])}\\+{re.escape(text[1:])}" for text in CONTROL_STRINGS
    )
)
_TURN_STRING = re.compile(f"({'|'.join(map(re.escape, TURN_STRINGS))})")

# Pre-tokenization pattern for byte-level BPE vocabularies. The non-capturing group does not affect the matches, but
# lets the tokenizer try all lookahead-free alternatives at once instead of backtracking through them.
PIECES = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Huge pre-tokens overflow the tokenizer's stack, so long texts are chunked, splitting before a space where possible.
_TOKENIZER_PART = re.compile(r".{1,8192}(?:\Z|(?<=\S)(?= ))|.{8192}", re.DOTALL)

PARTS_TYPE = "array<struct<kind string, text string, uri string, width int, height int, seconds double, pages int>>"
SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
ATTACHMENT_FIELDS = {
    "kind": pa.string(),
    "uri": pa.string(),
    "start": pa.int64(),
    "n_tokens": pa.int64(),
}
ATTACHMENTS = pa.list_(pa.struct(ATTACHMENT_FIELDS))
TURNS = OutputSchema(
    conv_id=pa.int64(),
    turn=pa.int64(),
    role=pa.string(),
    body=pa.string(),
    attachments=ATTACHMENTS,
    n_tokens=pa.int64(),
)
SEGMENTS = OutputSchema(
    conv_id=pa.int64(),
    segment_no=pa.int64(),
    n_turns=pa.int64(),
    text=pa.string(),
    loss_spans=SPANS,
    attachments=ATTACHMENTS,
    n_tokens=pa.int64(),
)


@dataclass(frozen=True)
class TokenCosts:
    """Token costs of attachment placeholders. A missing or non-positive size counts as one tile, second or page."""

    tile_pixels: int = 336
    per_tile: int = 576
    per_second: int = 50
    per_page: int = 1024


@dataclass(frozen=True)
class Text:
    """A plain text part."""

    text: str | None

    def accept(self, visitor: TurnFlattener) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: TurnFlattener) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: TurnFlattener) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment, with its page count."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: TurnFlattener) -> None:
        visitor.visit_document(self)


PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


class TurnFlattener:
    """Visitor that flattens the ordered parts of a turn into its body, attachments and token count."""

    def __init__(self, count_tokens: Callable[[str], int], costs: TokenCosts) -> None:
        self._count_tokens = count_tokens
        self._costs = costs
        self._texts: list[str] = []
        self._pieces: list[str] = []
        self._attachments: list[tuple[str, str | None, int, int]] = []
        self._n_chars = self._n_tokens = 0

    def visit_text(self, part: Text) -> None:
        # Buffer adjacent text parts and escape them together, since a control string may span a part boundary.
        self._texts.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        tiles_x, tiles_y = (
            math.ceil(_size(side) / self._costs.tile_pixels)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, tiles_x * tiles_y * self._costs.per_tile)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio", part.uri, math.ceil(_size(part.seconds) * self._costs.per_second)
        )

    def visit_document(self, part: Document) -> None:
        self._attach("document", part.uri, _size(part.pages) * self._costs.per_page)

    def finish(self) -> tuple[str, list[tuple[str, str | None, int, int]], int]:
        """Return the body, the attachments as ``(kind, uri, offset, n_tokens)`` tuples, and the total token count."""
        self._flush_texts()
        return "".join(self._pieces), self._attachments, self._n_tokens

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._flush_texts()
        self._attachments.append((kind, uri, self._n_chars, n_tokens))
        self._add(PLACEHOLDERS[kind], n_tokens)

    def _flush_texts(self) -> None:
        text, self._texts = escape("".join(self._texts)), []
        self._add(text, self._count_tokens(text))

    def _add(self, piece: str, n_tokens: int) -> None:
        self._pieces.append(piece)
        self._n_chars += len(piece)
        self._n_tokens += n_tokens


def format_conversations(
    turns: DataFrame,
    content: str = "text",
    *,
    vocabulary: str | None = None,
    costs: TokenCosts = TokenCosts(),
    segment_chars: int = 2**20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and a ``content`` column (a string or ``PARTS_TYPE``).

    Returns ``conv_id``, ``segment_no``, ``n_turns``, the formatted ``text``, the ``loss_spans`` covering the
    assistant's text, the ordered ``attachments``, and ``n_tokens``, which counts expanded placeholders and one token
    per marker. Offsets are in code points. Each conversation produces one row with a null ``segment_no``, unless it
    exceeds ``segment_chars``: it is then split at turn boundaries into segments of about that size, which have
    increasing numbers starting at 0 and are formatted in parallel. Filtering on whether ``segment_no`` is null lets
    Spark prune the other branch of the plan.

    Turns are ordered by ``turn`` (nulls last), then by role and body; duplicate rows are kept as separate turns. Null
    roles and contents are treated as empty, null parts are skipped, and a part of unknown kind is treated as a
    document if it has a URI and as text otherwise. Rows with a null ``conv_id`` are dropped. ``vocabulary`` is the
    path to a BPE ranks file and defaults to the one in ``TOKENIZER_DIR``.
    """
    require_integer("segment_chars", segment_chars, 1)
    ranks = Path(
        vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    ).read_bytes()
    key_cols = (col(name).cast("long") for name in ("conv_id", "turn"))
    role = coalesce("role", lit("")).alias("role")
    rows = turns.where(col("conv_id").isNotNull()).select(
        *key_cols, role, col(content).alias("content")
    )
    sizes = rows.groupBy("conv_id").agg(F.sum(_turn_chars("content")).alias("n_chars"))
    # Aggregate all short conversations into a single row with a null id.
    long_id = when(col("n_chars") > segment_chars, col("conv_id")).alias("conv_id")
    sizes = materialize(sizes.groupBy(long_id).agg(F.sum("n_chars").alias("n_chars")))
    n_long, short_chars = sizes.selectExpr(
        "count(conv_id)", "sum(n_chars) FILTER (WHERE conv_id IS NULL)"
    ).first()
    flatten = partial(_flatten, ranks=ranks, costs=costs)
    if not n_long:
        return _format_unsegmented(rows, flatten, short_chars or 0)
    long_ids = sizes.select("conv_id").dropna()
    short_rows, long_rows = (
        join_lookup(
            rows,
            long_ids,
            ["conv_id"],
            max_rows=n_long,
            spread_by=["turn", "content"],
            how=how,
        )
        for how in ("left_anti", "left_semi")
    )
    unsegmented = _format_unsegmented(short_rows, flatten, short_chars or 0)
    return unsegmented.union(
        _format_segmented(long_rows, flatten, n_long, segment_chars)
    )


def escape(text: str) -> str:
    """Escape all control strings in the text."""
    if "<" not in text and "[" not in text:
        return text
    return _TO_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return (
        _ESCAPED.sub(lambda match: match[0][0] + match[0][2:], text)
        if "\\" in text
        else text
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped body of each turn in a formatted conversation."""
    role_by_marker = {opening: role for role, (opening, _) in MARKERS.items()}
    pieces = _TURN_STRING.split(formatted)
    for before, marker, after in zip(pieces[::2], pieces[1::2], pieces[2::2]):
        if marker in role_by_marker or marker == ROLE_END:
            yield role_by_marker.get(marker) or unescape(before), unescape(after)


def _turn_chars(content: str) -> Column:
    return coalesce(length(col(content).cast("string")), lit(0)) + MARKER_CHARS


def _turn_sort_columns() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "body", "attachments"]


def _format_unsegmented(rows: DataFrame, flatten: FlattenFn, n_chars: int) -> DataFrame:
    """Return one row per conversation, using one shuffle and one pass. ``n_chars`` is the total size of the turns."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(1, math.ceil(n_chars / (n_cores * CHARS_PER_TASK)))
    sorted_rows = rows.repartition(n_partitions, "conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("turn"), "role"
    )
    formatted = sorted_rows.mapInArrow(
        lambda batches: SEGMENTS.batches(
            _assemble(_to_unsegmented_turns(flatten(batches)))
        ),
        SEGMENTS.spark,
    )
    # A literal null lets Spark prune this branch when filtering for a non-null segment_no.
    return formatted.withColumn("segment_no", lit(None).cast("long"))


def _format_segmented(
    rows: DataFrame, flatten: FlattenFn, n_conversations: int, segment_chars: int
) -> DataFrame:
    """Return one row per segment, assigning turns to segments by their character offset within the conversation."""
    turns = repartition_if_needed(rows).mapInArrow(
        lambda batches: TURNS.batches(flatten(batches)), TURNS.spark
    )
    with_row_ids = materialize(turns.withColumn("row", monotonically_increasing_id()))
    with_offsets = with_prefix_sums(
        with_row_ids,
        ["conv_id", *_turn_sort_columns(), "row"],
        {"start": _turn_chars("body")},
    )
    conv_starts = with_offsets.groupBy("conv_id").agg(F.min("start").alias("first"))
    with_offsets = join_lookup(
        with_offsets,
        conv_starts,
        ["conv_id"],
        max_rows=n_conversations,
        spread_by=["turn", "body"],
    )
    segment_keys = ["conv_id", "segment_no"]
    with_segments = with_offsets.selectExpr(
        *turns.columns, f"(start - first) div {segment_chars} AS segment_no"
    )
    sorted_turns = with_segments.repartition(*segment_keys).sortWithinPartitions(
        *segment_keys, *_turn_sort_columns()
    )
    projected = sorted_turns.select(*segment_keys, *turns.columns[2:])
    segments = projected.mapInArrow(
        lambda batches: SEGMENTS.batches(_assemble(iter_rows(batches))), SEGMENTS.spark
    )
    # A non-nullable column lets Spark prune this branch when filtering for a null segment_no.
    return segments.withColumn("segment_no", coalesce("segment_no", lit(0)))


def _size(value: float | None) -> float:
    return value if value is not None and 0 < value < math.inf else 1


def _parse_part(part: dict[str, Any]) -> Text | Image | Audio | Document:
    part_type = PART_TYPES.get(part.get("kind"), Document if part.get("uri") else Text)
    return part_type(*(part.get(field.name) for field in fields(part_type)))


def _flatten(
    batches: Iterable[pa.RecordBatch], ranks: bytes, costs: TokenCosts
) -> Iterator[tuple]:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "chat", pat_str=PIECES, mergeable_ranks=merges, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        return sum(
            len(encoding.encode_ordinary(chunk))
            for chunk in _TOKENIZER_PART.findall(text)
        )

    for conv_id, turn, role, content in iter_rows(batches):
        visitor = TurnFlattener(count_tokens, costs)
        for part in (
            map(_parse_part, filter(None, content))
            if isinstance(content, list)
            else [Text(content)]
        ):
            part.accept(visitor)
        body, attachments, n_tokens = visitor.finish()
        n_marker_tokens = 2 if role in MARKERS else 3 + count_tokens(escape(role))
        attachment_dicts = [
            dict(zip(ATTACHMENT_FIELDS, attachment)) for attachment in attachments
        ]
        yield conv_id, turn, role, body, attachment_dicts, n_tokens + n_marker_tokens


def _to_unsegmented_turns(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Replace each turn number with a null segment number, breaking ties on turn number and role by content."""
    for _, tied_turns in groupby(turns, itemgetter(0, 1, 2)):
        for conv_id, _, role, body, attachments, n_tokens in sorted(
            tied_turns, key=_content_sort_key
        ):
            yield conv_id, None, role, body, attachments, n_tokens


def _content_sort_key(turn: tuple) -> tuple:
    """Return a sort key that matches Spark's ordering of bodies and attachments: by code point, null URIs first."""
    _, _, _, body, attachments, _ = turn
    return body, [
        (item["uri"] is not None, item["uri"], item["n_tokens"]) for item in attachments
    ]


def _assemble(sorted_turns: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, segment_no), turns in groupby(sorted_turns, itemgetter(0, 1)):
        prefix = "" if segment_no else BEGIN
        n_chars = len(prefix)
        n_tokens = int(bool(prefix))
        turn_texts = []
        loss_spans = []
        all_attachments = []
        for _, _, role, body, attachments, turn_tokens in turns:
            opening, closing = MARKERS.get(role) or (
                ROLE + escape(role) + ROLE_END,
                TURN_END,
            )
            start = n_chars + len(opening)
            shifted_attachments = [
                attachment | {"start": start + attachment["start"]}
                for attachment in attachments
            ]
            if role == ASSISTANT:
                starts = [
                    start,
                    *(
                        item["start"] + len(PLACEHOLDERS[item["kind"]])
                        for item in shifted_attachments
                    ),
                ]
                ends = [
                    *(item["start"] for item in shifted_attachments),
                    start + len(body),
                ]
                loss_spans += [span for span in zip(starts, ends) if span[0] < span[1]]
            turn_texts.append(opening + body + closing)
            all_attachments += shifted_attachments
            n_chars = n_chars + len(turn_texts[-1])
            n_tokens = n_tokens + turn_tokens
        yield conv_id, segment_no, len(turn_texts), prefix + "".join(
            turn_texts
        ), loss_spans, all_attachments, n_tokens
