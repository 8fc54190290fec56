"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from cohortlab.runtime import create_small_df

# Lookup tables hold a few ids and numbers per row, so this limit corresponds to roughly 100 MB.
BROADCAST_ROWS = 1_000_000
# Tables with variable-length strings or arrays are limited by size in bytes instead.
BROADCAST_BYTES = 256 * 2**20
SALTS = 1024


def can_broadcast(max_rows: int) -> bool:
    """Return whether a narrow table of at most ``max_rows`` rows is small enough to broadcast."""
    return max_rows <= BROADCAST_ROWS


def can_broadcast_bytes(max_bytes: int) -> bool:
    """Return whether a table of at most ``max_bytes`` bytes is small enough to broadcast."""
    return max_bytes <= BROADCAST_BYTES


def build_id_lookup(
    df: DataFrame, ids: Sequence[str], key: str, index_col: str
) -> DataFrame:
    """Build a broadcast lookup table that maps already validated and collected ids to zero-based indices."""
    return broadcast(
        create_small_df(
            df.sparkSession, enumerate(ids), f"{index_col} int, {key} string"
        )
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    max_rows: int,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table of at most ``max_rows`` rows: a broadcast join if it is small, else a salted join."""
    if can_broadcast(max_rows):
        return facts.join(broadcast(lookup), list(on), how)
    return join_salted(facts, lookup, on, spread_by=spread_by, how=how)


def join_to_edges(
    values: DataFrame,
    edges: DataFrame,
    on: Sequence[str],
    *,
    max_rows: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join one value per key to at most ``max_rows`` edges, broadcasting the edges if they fit, else salting them."""
    if can_broadcast(max_rows):
        return values.join(broadcast(edges), list(on))
    return join_salted(edges, values, on, spread_by=spread_by)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Shuffle join that spreads each key's fact rows across tasks, salting by a hash of the ``spread_by`` columns.

    Lookup rows are replicated only for the salt values that occur with their key, so rare keys add no extra rows.
    """
    salted_facts = facts.withColumn("salt", pmod(xxhash64(*spread_by), lit(SALTS)))
    salted_lookup = (
        salted_facts.select(*on, "salt").distinct().join(lookup.hint("merge"), list(on))
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*on, "salt"], how).drop(
        "salt"
    )
