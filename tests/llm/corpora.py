"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlab.runtime import create_small_df

SYLLABLES = {
    "aa": ["ka", "ki", "to", "na", "mi", "ru", "so", "te"],
    "bb": ["sch", "ung", "ei", "ber", "ü", "keit", "ge", "en"],
    "cc": ["eau", "que", "é", "tion", "le", "oi", "ç", "re"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "12 34 !",
    "\x00\x00",
    "Ünï \U0001f600 İß   ǅ",
    "one two",
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "size high low shard hash hashes shingle fingerprint component_id salt draw name start unwanted prediction use "
    "row_no block route item_id score count a.b row cut room epochs digest"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of random words built from the language's syllables."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and all of ``COLLIDING_COLUMNS``."""
    return add_colliding_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    ).repartition(n_partitions)


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``COLLIDING_COLUMNS``, each with its own name as a literal value."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in COLLIDING_COLUMNS
            if name not in df.columns
        ),
    )


def colliding_columns_unchanged(rows: Iterable) -> bool:
    """Return whether the collected rows still have the values set by ``add_colliding_columns``."""
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
