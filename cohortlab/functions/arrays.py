"""Array column expressions. Each is O(n) or O(n log n) in the array length."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    get,
    lit,
    named_struct,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested list or dict as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst may otherwise inline a column into a lambda that references it and re-evaluate it for every element.
    """
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator so that downstream filters reuse it instead of re-evaluating its expression."""
    return explode(array(value))


def total(values: Column | str) -> Column:
    """Sum the non-null elements of an array. Returns null if there are none."""
    return aggregate(values, lit(None).cast("double"), _add_ignoring_nulls)


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two values, ignoring nulls. Returns null if both are null."""
    return coalesce(left + right, left, right)


def sum_arrays(arrays: Column) -> Column:
    """Sum equal-length arrays element-wise, skipping null arrays and elements. Returns null if no arrays remain."""

    def add_elementwise(left: Column, right: Column) -> Column:
        return coalesce(zip_with(left, right, _add_ignoring_nulls), left, right)

    return aggregate(arrays, lit(None).cast("array<double>"), add_elementwise)


def count_non_null(values: Column | str) -> Column:
    """Count the non-null elements of an array."""
    return size(array_compact(values))


def fill_nulls_with_zero(values: Column | str) -> Column:
    """Replace nulls with 0 in an array of doubles."""
    return transform(values, lambda value: coalesce(value, lit(0.0)))


def array_prefix_sums(values: Column, length: int) -> Column:
    """Compute the inclusive prefix sums of an array of ``length`` doubles. Each pass doubles the summed window."""

    def add_shifted(offset: int) -> Callable[[Column], Column]:
        return lambda sums: transform(
            sums, lambda value, i: value + coalesce(get(sums, i - offset), lit(0.0))
        )

    for power in range(max(length - 1, 0).bit_length()):
        values = bind_once(values, add_shifted(2**power))
    return values


def scatter(positions: Column, values: Column, width: Column) -> Column:
    """Scatter values into a null-filled array of ``width`` elements. Positions must be 1-based and ascending."""
    gaps = zip_with(
        array_append(positions, width + 1),
        array_prepend(positions, 0),
        lambda pos, prev: pos - prev - 1,
    )
    segments = zip_with(
        gaps,
        values,
        lambda gap, value: concat(array_repeat(lit(None), gap), array(value)),
    )
    return when(size(positions) == width, values).otherwise(
        F.slice(flatten(segments), 1, width)
    )


def collect_scattered(
    position: Column | str, value: Column | str, width: Column
) -> Column:
    """Aggregate rows with distinct positions from 1 to ``width`` into one array, with null at missing positions."""
    entries = sort_array(
        collect_list(named_struct(lit("place"), position, lit("value"), value))
    )
    return scatter(entries["place"], entries["value"], width)
