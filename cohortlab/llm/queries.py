"""Queries that run each corpus operator with its production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html). Where an operator returns texts, its query returns their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    rint,
    sha2,
    size,
    struct,
    transform,
)

from cohortlab.llm.decontamination import find_contamination
from cohortlab.llm.frames import encode_utf8
from cohortlab.llm.language import LanguageModel
from cohortlab.llm.line_dedup import dedup_lines
from cohortlab.llm.mixing import plan_mix
from cohortlab.llm.page_archive import archive_pages, read_pages
from cohortlab.llm.quality import QualityModel
from cohortlab.llm.simhash import group_near_duplicates
from cohortlab.llm.substring_dedup import remove_duplicate_substrings
from cohortlab.llm.vector_search import VectorIndex
from cohortlab.runtime import create_scratch_folder, repartition_if_needed

SOURCE_WEIGHTS = (5, 2, 1)
VECTOR_SCALE = 64
QUERY_EVERY = 20
N_NEIGHBOURS = 20
MIN_QUALITY = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language identification training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    plan = plan_mix(table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, retaining them only in the one with the largest id."""
    docs = dedup_lines(
        table(spark, folder, "documents").select("doc_id", "text"), report="lines"
    )
    return docs.select(
        "doc_id", "lines.*", sha2(encode_utf8("text"), 256).alias("kept_sha256")
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, with components quantized to steps of 1/64."""
    vectors = table(spark, folder, "embeddings").withColumn(
        "embedding", transform("embedding", _floor_as_double)
    )
    queries = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    neighbors = VectorIndex.build(vectors, N_NEIGHBOURS).search(queries, N_NEIGHBOURS)
    return neighbors.withColumn("score", col("score").try_cast("long"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result per document."""
    return remove_duplicate_substrings(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = group_near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being good prose using weak supervision, and flag whether to keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = repartition_if_needed(docs).select(
        "doc_id", QualityModel.train(docs).score("text").alias("score")
    )
    return scored.withColumn("keep", col("score") >= MIN_QUALITY)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not held out."""
    docs = table(spark, folder, "documents")
    model = LanguageModel.train(docs.where(~is_held_out()))
    predictions = model.identify(
        repartition_if_needed(docs.select("doc_id", "text")), "best"
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("best.lang").alias("lang_pred"),
        "best.score",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages, read them back, and return each payload's size and digest."""
    path = f"{create_scratch_folder(spark)}/archive"
    archive_pages(table(spark, folder, "pages"), path)
    return read_pages(spark, path, _size_and_digest).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def _floor_as_double(component: Column) -> Column:
    """Scale and floor a component, returning a double because an integer cannot represent infinity or NaN."""
    scaled = component.cast("double") * VECTOR_SCALE
    return rint(scaled) - (rint(scaled) > scaled).cast("int")


def _size_and_digest(payload: Column) -> Column:
    return struct(
        length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
