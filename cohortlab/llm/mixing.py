"""Mix sources to target weights, sampling each source's exact word budget over multiple epochs if needed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from cohortlab.errors import InvalidArgument, require_integer
from cohortlab.functions.arrays import evaluate_once
from cohortlab.joins import join_lookup
from cohortlab.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    drop_null_ids,
    unique_column_name,
    with_prefix_sums,
)
from cohortlab.runtime import materialize

# Weights by source name, or a sequence cycled over the sources in code point order, with the null source last.
Weights = Mapping[str | None, float] | Sequence[float]
# Null-safe join and sort key for a source: two non-null columns, so the null source matches itself and sorts last.
SOURCE_KEY_COLUMNS = ["is_unnamed", "name"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each document.

    The total budget, ``share`` times the corpus word count, is split across sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by weight. A source's
    budget is its target rounded to a whole word. Each full epoch uses all of the source's documents. The remaining
    budget is filled in an order determined by a hash of ``seed`` and ``doc_id``, and the document that crosses the
    budget is truncated.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (summed over all epochs) for
    each row. A null text has size 0, null is treated as its own source, sources missing from ``weights`` contribute
    nothing, and duplicate rows are counted separately. Rows with a null id are dropped.
    """
    allocations = _allocate_word_budgets(docs, weights, share, max_epochs, seed)
    return allocations.select(
        "doc_id",
        _source_name().alias("source"),
        "size",
        "source_size",
        "target",
        _words_taken().alias("taken"),
    )


def mix_corpus(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the corpus planned by ``plan_mix``, with the input columns and one row per epoch that uses a document.

    Adds ``epoch`` (1-based) and ``taken`` (the row's word count), replacing any columns of the same name. A document
    that crosses its source's budget is truncated after the last word that fits. Documents without words are dropped,
    and rows that share an id each count once.

    Each row only needs its source's cutoff in the sampling order, so texts are not shuffled unless there are too many
    sources to broadcast.
    """
    cutoffs = materialize(
        _find_source_cutoffs(
            _allocate_word_budgets(docs, weights, share, max_epochs, seed), seed
        )
    )
    n_sources, n_tied_cutoffs = cutoffs.agg(
        count("*"), count_if(col("cut.n_rows") > 1)
    ).first()
    rows = drop_null_ids(docs).select(
        struct("*").alias("row"), "doc_id", *_source_key()
    )
    rows = join_lookup(
        rows, cutoffs, SOURCE_KEY_COLUMNS, max_rows=n_sources, spread_by=["doc_id"]
    )
    is_at_cutoff = _sampling_key(seed).eqNullSafe(col("cut.turn"))
    remaining_budget = (
        when(is_at_cutoff, col("cut.room"))
        .when(_sampling_key(seed) < col("cut.turn"), col("size"))
        .otherwise(0)
    )
    rows = rows.withColumn("size", evaluate_once(count_words("row.text"))).withColumn(
        "room", remaining_budget
    )
    if n_tied_cutoffs:
        rows = rows.where(~is_at_cutoff).unionByName(
            _allocate_cutoff_budget(rows.where(is_at_cutoff), n_sources)
        )

    temp_col = unique_column_name(docs, "use")
    rows = rows.withColumn("taken", _words_taken()).where("taken > 0")
    epochs = sequence(lit(1), ceil(col("taken") / col("size")).cast("int"))
    epoch_words = least("size", col("taken") - (col("epoch") - 1) * col("size")).alias(
        "words"
    )
    epoch_rows = rows.withColumn("epoch", explode(epochs)).select(
        "row.*", struct("epoch", "size", epoch_words).alias(temp_col)
    )
    n_words = col(temp_col)["words"]
    text = when(
        n_words < col(temp_col)["size"], _truncate_to_words(col("text"), n_words)
    ).otherwise(col("text"))
    return epoch_rows.withColumns(
        {"text": text, "epoch": col(temp_col)["epoch"], "taken": n_words}
    ).drop(temp_col)


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _allocate_word_budgets(
    docs: DataFrame, weights: Weights, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Compute each row's size, its source's target and full ``epochs``, and its remaining budget.

    The ``room`` column holds the budget left in the final, partial epoch when sampling reaches the row.
    """
    require_integer("max_epochs", max_epochs, 1)
    values = [share, *(weights.values() if isinstance(weights, Mapping) else weights)]
    if not weights or not all(0 <= value < math.inf for value in values):
        raise InvalidArgument(
            "a mix needs weights, and they and the share must be finite and not negative"
        )
    doc_sizes = _with_row_numbers(
        drop_null_ids(docs).select(
            "doc_id", *_source_key(), count_words("text").alias("size")
        )
    )
    source_sizes = materialize(
        doc_sizes.groupBy(*SOURCE_KEY_COLUMNS).agg(F.sum("size").alias("source_size"))
    )
    sources = with_prefix_sums(
        source_sizes,
        SOURCE_KEY_COLUMNS,
        {"place": lit(1), "source_start": col("source_size")},
    )
    sources = materialize(sources.withColumn("weight", _source_weight(weights)))
    sources = sources.withColumn("target", _target_words(sources, share, max_epochs))

    hashed = doc_sizes.withColumn("draw", _sampling_key(seed)["draw"])
    offsets = with_prefix_sums(
        hashed,
        [*SOURCE_KEY_COLUMNS, "draw", "doc_id", "size", "row_no"],
        {"start": col("size")},
    )
    offsets = join_lookup(
        offsets,
        sources,
        SOURCE_KEY_COLUMNS,
        max_rows=sources.count(),
        spread_by=["row_no"],
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    remaining_budget = budget % epoch_size - (col("start") - col("source_start"))
    return offsets.withColumns(
        {"epochs": call_function("div", budget, epoch_size), "room": remaining_budget}
    )


def _find_source_cutoffs(allocations: DataFrame, seed: int) -> DataFrame:
    """Return each source's full ``epochs`` and its cutoff.

    The ``cut`` struct holds the last sampling key with budget left (``turn``), that budget (``room``), and the number
    of rows with that key (``n_rows``).
    """
    doc_budgets = allocations.groupBy(*SOURCE_KEY_COLUMNS, "epochs", "doc_id").agg(
        F.max("room").alias("room"), count("*").alias("n_rows")
    )
    candidate = when(
        col("room") > 0, struct(_sampling_key(seed).alias("turn"), "room", "n_rows")
    )
    return doc_budgets.groupBy(*SOURCE_KEY_COLUMNS, "epochs").agg(
        F.max(candidate).alias("cut")
    )


def _allocate_cutoff_budget(rows: DataFrame, n_sources: int) -> DataFrame:
    """Reduce each cutoff row's remaining budget (``room``) by the sizes of earlier rows with the same id and source."""
    sort_keys = [*SOURCE_KEY_COLUMNS, "size", xxhash64("row.text"), "row_no"]
    offsets = with_prefix_sums(
        _with_row_numbers(rows), sort_keys, {"start": col("size")}
    )
    source_offsets = offsets.groupBy(*SOURCE_KEY_COLUMNS).agg(
        F.min("start").alias("first_start")
    )
    offsets = join_lookup(
        offsets,
        source_offsets,
        SOURCE_KEY_COLUMNS,
        max_rows=n_sources,
        spread_by=["row_no"],
    )
    return offsets.withColumn("room", expr("room - (start - first_start)")).select(
        rows.columns
    )


def _with_row_numbers(rows: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``row_no``, a tiebreaker that lets range boundaries fall between duplicates."""
    return materialize(rows.withColumn("row_no", monotonically_increasing_id()))


def _sampling_key(seed: int) -> Column:
    return struct(xxhash64(lit(seed), "doc_id").alias("draw"), "doc_id")


def _words_taken() -> Column:
    return expr("epochs * size + least(size, greatest(room, 0))")


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    words = regexp_extract_all(text, lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0)
    return array_join(F.slice(words, 1, n_words.cast("int")), "")


def _source_key() -> list[Column]:
    name = col("source").cast("string")
    return [name.isNull().alias("is_unnamed"), coalesce(name, lit("")).alias("name")]


def _source_name() -> Column:
    return when(~col("is_unnamed"), col("name"))


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            (col("place") % len(weights)).cast("int")
        ]
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit([*named_weights]).cast("array<string>"),
        lit([*named_weights.values()]).cast("array<double>"),
    )
    null_source_weight = when(col("is_unnamed"), float(weights.get(None, 0)))
    return coalesce(
        null_source_weight, try_element_at(weight_map, col("name")), lit(0.0)
    )


def _target_words(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    size = col("source_size")
    weight = col("weight")
    cap = size * max_epochs
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = weight * words_per_weight >= cap
        sum_exprs = (
            size * float(share),
            when(is_capped, cap),
            when(~is_capped, weight),
            is_capped.cast("int"),
        )
        total_budget, capped_words, uncapped_weight, n_capped = sources.agg(
            *map(F.sum, sum_exprs)
        ).first()
        if not uncapped_weight or n_capped <= prev_n_capped:
            return least(weight * words_per_weight, cap.cast("double"))
        words_per_weight = (total_budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped
