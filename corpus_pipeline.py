"""Build a training mix from raw documents in five stages, each of which consumes the previous stage's full output.

Run it as ``python corpus_pipeline.py FOLDER OUTPUT``, where FOLDER contains ``documents.parquet`` and
``benchmark.parquet``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cohortlab.llm.decontamination import decontaminate
from cohortlab.llm.frames import materialize_to_storage
from cohortlab.llm.language import LanguageModel, filter_by_language
from cohortlab.llm.line_dedup import dedup_lines
from cohortlab.llm.mixing import mix_corpus
from cohortlab.llm.queries import SOURCE_WEIGHTS, is_held_out, table
from cohortlab.llm.simhash import drop_near_duplicates
from cohortlab.runtime import build_session, repartition_if_needed


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, compress under no trained language, or have an ambiguous language."""
    return filter_by_language(
        repartition_if_needed(docs),
        LanguageModel.train(docs.where(~is_held_out())),
        max_bits_per_byte=8,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three documents, keeping each in the last document, and update ``n_chars``."""
    deduplicated = dedup_lines(docs)
    if "n_chars" in docs.columns:
        deduplicated = deduplicated.withColumn("n_chars", length("text").cast("long"))
    return deduplicated


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash of three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, width=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of a benchmark item."""
    return decontaminate(
        docs, table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document and ``epoch`` that uses it, with its text and words ``taken``."""
    return mix_corpus(docs, SOURCE_WEIGHTS)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the training mix as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
