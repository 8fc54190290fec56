"""Archive web pages as WARC records with payload deduplication, and read them back."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from cohortlab.joins import can_broadcast, join_salted
from cohortlab.llm.frames import encode_utf8
from cohortlab.llm.warc_source import read_warc, write_warc
from cohortlab.runtime import materialize, repartition_if_needed

PAGE_ID_FIELD = "Page-ID"
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
# Standard WARC profile URI for a revisit record whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a ``response``, and the others
    as ``revisit`` records that refer to it. All other pages are written as responses.

    Records are timestamped with ``date``, which defaults to the current time. A null URL becomes ``about:blank``,
    duplicate rows produce duplicate records, and rows with a null ``page_id`` are dropped.
    """
    payload = encode_utf8("html")
    hashed = repartition_if_needed(
        pages.where(col("page_id").isNotNull()).select("page_id", "url", "html")
    ).select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    candidates = materialize(
        hashed.where(length("payload") >= min_revisit_bytes).select("page_id", "digest")
    )
    originals = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), count("*").alias("n_copies")
    )
    duplicates = join_salted(
        candidates,
        originals.where("n_copies > 1").drop("n_copies"),
        ["digest"],
        spread_by=["page_id"],
    )
    revisits = materialize(duplicates.where("page_id != original_id").distinct())
    revisits = (
        broadcast(revisits)
        if can_broadcast(revisits.count())
        else revisits.hint("merge")
    )

    is_revisit = col("original_id").isNotNull()
    timestamp_utc = (date or datetime.now()).astimezone(timezone.utc)
    header_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(timestamp_utc.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": coalesce("url", lit(DEFAULT_URL)),
        "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex("digest"))),
        "WARC-Refers-To": when(is_revisit, _record_id("original_id")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    headers = map_from_arrays(lit(list(header_fields)), array(*header_fields.values()))
    block = when(is_revisit, lit(HTTP_RESPONSE_HEADER)).otherwise(
        concat(lit(HTTP_RESPONSE_HEADER), "payload")
    )
    records = hashed.join(revisits, ["page_id", "digest"], "left")
    write_warc(records.select(headers.alias("headers"), block.alias("block")), path)


def read_pages(
    spark: SparkSession, path: str, extract: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Read archived pages as rows of ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content``.

    For a revisit, ``refers_to`` and ``content`` hold the page id and content of the referenced response; both are null
    if that response is missing. The content is the raw payload, or the result of ``extract`` if provided. Extraction
    runs before the join, so only the extracted content needs to be shuffled.
    """

    def read_by_type(record_type: str, payloads: bool) -> DataFrame:
        type_filter = col("record_type") == record_type
        records = read_warc(
            spark,
            path,
            type_filter,
            header_columns={"page_id": PAGE_ID_FIELD},
            payloads=payloads,
        )
        return records.withColumns(
            {"page_id": col("page_id").try_cast("long"), "url": col("target_uri")}
        )

    base_cols = ["page_id", "url", "record_type"]
    content = extract(col("payload")) if extract else col("payload")
    responses = materialize(
        read_by_type("response", payloads=True).select(
            *base_cols, "record_id", content.alias("content")
        )
    )
    revisits = materialize(
        read_by_type("revisit", payloads=False).select(
            *base_cols, col("refers_to").alias("record_id")
        )
    )
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", "content"
    ).dropDuplicates(["record_id"])
    revisit_pages = join_salted(
        revisits, originals, ["record_id"], spread_by=["page_id", "url"], how="left"
    )
    response_pages = responses.withColumn("refers_to", lit(None).cast("long"))
    return response_pages.unionByName(revisit_pages).select(
        *base_cols, "refers_to", "content"
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID from the page id and payload digest."""
    md5_hex = md5(concat(col(page_id_col).cast("string").cast("binary"), "digest"))
    return regexp_replace(
        md5_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
