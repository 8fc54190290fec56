"""Tests for WARC round trips, filter pushdown, and skipping payloads without decoding them.

All pages and records are synthetic, and some are deliberately corrupted.
"""

import gzip
import io
import random
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col, spark_partition_id

from cohortlab.errors import InvalidArgument
from cohortlab.llm.page_archive import archive_pages, read_pages
from cohortlab.llm.warc_records import (
    CorruptArchiveError,
    RecordStream,
    decode_http,
    encode_record,
)
from cohortlab.llm.warc_source import WarcReader, read_warc, write_warc
from cohortlab.runtime import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, add_colliding_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
BLOCKS = [
    b"",
    RECORD_LIKE_PAYLOAD.encode(),
    random.Random(0).randbytes(70_000),
    b"x" * 9000,
    b"end",
]
MEMBERS = [
    encode_record({"WARC-Type": "resource", "No": str(i)}, block, 3)
    for i, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "members with lengths": b"".join(MEMBERS),
    "members without": b"".join(
        gzip.compress(gzip.decompress(member)) for member in MEMBERS
    ),
    "one member": gzip.compress(gzip.decompress(b"".join(MEMBERS))),
    "plain": gzip.decompress(b"".join(MEMBERS)),
}


def read_blocks(data, indices):
    stream = RecordStream(io.BytesIO(data), len(data))
    handlers = {True: stream.read_block, False: stream.skip_block}
    return [
        handlers[int(headers["no"]) in indices](int(headers["content-length"]))
        for headers in iter(stream.read_head, None)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [{0, 1, 2, 3, 4}, {1, 3}, {2}, set()])
def test_blocks_are_read_or_skipped_in_every_layout(layout, wanted):
    assert read_blocks(LAYOUTS[layout], wanted) == [
        block if i in wanted else None for i, block in enumerate(BLOCKS)
    ]
    with pytest.raises(CorruptArchiveError):
        read_blocks(LAYOUTS[layout][:40_000], wanted)


def test_skipped_payload_is_not_decompressed():
    corrupted = bytearray(LAYOUTS["members with lengths"])
    corrupted[30_000:30_100] = bytes(100)
    assert read_blocks(corrupted, {3})[3] == BLOCKS[3]
    with pytest.raises(CorruptArchiveError):
        read_blocks(corrupted, {2})


def test_http_bodies_are_decoded():
    body = gzip.compress(b"<p>hello</p>")
    chunks = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        body[:5],
        len(body) - 5,
        body[5:],
    )
    headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: Chunked\r\nContent-Encoding: gzip\r\n\r\n"
    assert decode_http(headers + chunks) == (404, b"<p>hello</p>")
    assert decode_http(headers + b"already decoded") == (404, b"already decoded")


def test_pushed_filters_follow_sql_null_semantics(tmp_path):
    uris = ["http://a.example/", "https://b.example/x", None]
    (tmp_path / "one.warc.gz").write_bytes(
        b"".join(encode_record({"WARC-Target-URI": uri}, b"", 1) for uri in uris)
    )

    def get_matches(predicate):
        reader = WarcReader({"path": str(tmp_path)})
        assert reader.pushFilters(
            [predicate, payload_filter := ds.IsNotNull(("payload",))]
        ) == [payload_filter]
        return [
            record_no
            for partition in reader.partitions()
            for batch in reader.read(partition)
            for record_no in batch["record_no"].tolist()
        ]

    uri_col = ("target_uri",)
    assert get_matches(ds.Not(ds.StringStartsWith(uri_col, "https"))) == [1]
    assert get_matches(ds.Not(ds.EqualNullSafe(uri_col, uris[0]))) == [2, 3]
    assert (
        get_matches(ds.In(uri_col, (uris[1], None))) == [2]
        and get_matches(ds.Not(ds.In(uri_col, (uris[1], None)))) == []
    )
    assert get_matches(ds.IsNull(uri_col)) == [3] and get_matches(
        ds.StringContains(uri_col, "b.ex")
    ) == [2]


def test_spark_pushes_down_header_filters_and_reads_files_in_parallel(spark, tmp_path):
    path = str(tmp_path / "an archive 100%")
    rows = [
        ({"WARC-Type": ("resource", "metadata")[i % 2], "No": str(i)}, b"x" * i)
        for i in range(60)
    ]
    records_df = spark.createDataFrame(
        rows, "headers map<string, string>, block binary"
    )
    write_warc(records_df.coalesce(2), path, file_bytes=900)
    predicate = (
        (col("record_type") == "metadata")
        & (col("content_length") > 40)
        & (col("no") != "45")
    )
    filtered_df = read_warc(spark, path, predicate, header_columns={"no": "No"})
    rows = filtered_df.select("payload", spark_partition_id()).collect()
    assert sorted(len(payload) for payload, _ in rows) == [41, 43, *range(47, 60, 2)]
    assert len({partition for _, partition in rows}) > 1
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Filter (.*)", plan) == ["(SPARK_PARTITION_ID() >= 0)"]
    with pytest.raises(InvalidArgument):
        write_warc(filtered_df, path)


@pytest.mark.parametrize(
    ("where", "n_records"), [("true", 5), ("content_length > 0", 4)]
)
def test_filters_do_not_leak_into_later_queries(spark, tmp_path, where, n_records):
    (tmp_path / "one.warc").write_bytes(LAYOUTS["plain"])
    records_df = read_warc(spark, str(tmp_path), where)
    large_df = records_df.where("content_length > 100")
    small_df = records_df.where("content_length <= 100")
    assert (large_df.count(), records_df.count(), large_df.union(small_df).count()) == (
        2,
        n_records,
        n_records,
    )


def test_corrupt_files_raise_unless_ignored_and_draft_files_are_skipped(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(LAYOUTS["plain"][:40_000])
    (tmp_path / "lost-task.warc.gz.draft").write_bytes(MEMBERS[0])
    assert read_warc(spark, str(tmp_path), ignore_corrupt=True).count() == 2
    with pytest.raises(PythonException, match="cut.warc"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_large_file_with_nested_archives_is_split_across_partitions(
    spark, tmp_path, layout
):
    rng = random.Random(1)
    nested_archive = (
        encode_record({"No": "inner"}, b"not a record of this file", 3) * 40
    )
    blocks = [
        rng.choice(
            [nested_archive, gzip.decompress(nested_archive), b"", rng.randbytes(3000)]
        )
        for _ in range(40)
    ]
    blocks.insert(9, rng.randbytes(50_000))
    # Compression level 0 leaves the nested records visible in the file's raw bytes.
    members = [
        encode_record({"No": str(i)}, block, 0) for i, block in enumerate(blocks)
    ]
    uncompressed = list(map(gzip.decompress, members))
    chunks_by_layout = {
        "members with lengths": members,
        "members without": [
            gzip.compress(b"".join(uncompressed[i : i + 2]), 0)
            for i in range(0, len(uncompressed), 2)
        ],
        "one member": [gzip.compress(b"".join(uncompressed), 0)],
        "plain": uncompressed,
    }
    (tmp_path / "large.warc").write_bytes(b"".join(chunks_by_layout[layout]))
    records_df = read_warc(spark, str(tmp_path), partition_bytes=20_000)
    rows = sorted(
        records_df.select("record_no", "payload", spark_partition_id()).collect()
    )
    assert [row[:2] for row in rows] == list(enumerate(blocks, 1))
    n_partitions = len({row[2] for row in rows})
    assert n_partitions == 1 if layout == "one member" else n_partitions > 2


def test_truncated_large_file_returns_records_before_truncation(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes((LAYOUTS["plain"] * 4)[:-40_000])
    assert (
        read_warc(
            spark, str(tmp_path), ignore_corrupt=True, partition_bytes=60_000
        ).count()
        == 17
    )


def test_page_archive_round_trip(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        None,
        *["é" * 50] * 3,
        *["a" * 99] * 2,
        RECORD_LIKE_PAYLOAD * 4,
    ]
    htmls += [generate_text(random.Random(0), 200_000)] * 2
    rows = [(100 - i, f"https://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (200, None, "é" * 50),
        (201, "https://example.org/\r\nWARC-Type: forged", ""),
        rows[12],
        rows[11],
    ]
    archive_pages(
        add_colliding_columns(
            create_small_df(spark, [*rows, (None, "", "x")], PAGES_SCHEMA)
        ),
        str(tmp_path / "pages"),
    )
    min_id_by_html = {
        html: page_id
        for page_id, _, html in sorted(rows, reverse=True)
        if len((html or "").encode()) >= 100
    }
    expected = [
        (
            page_id,
            (url or "about:blank").replace("\r\n", "%0D%0A"),
            *(
                ("response", None)
                if min_id_by_html.get(html, page_id) == page_id
                else ("revisit", min_id_by_html[html])
            ),
            (html or "").encode(),
        )
        for page_id, url, html in rows
    ]
    assert sorted(
        map(tuple, read_pages(spark, str(tmp_path / "pages")).collect())
    ) == sorted(expected)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "pages").glob("*.warc.gz")
    )
    assert archive_bytes.count(htmls[-1].encode()) == 1


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path / "pages"))
    assert read_pages(spark, str(tmp_path / "pages")).collect() == []
