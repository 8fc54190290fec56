"""Array computations that have no fast Spark built-in, each applied to the Arrow batches of one task."""

from __future__ import annotations

import itertools
import sys
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from cohortlab.functions.text import NUMBER_PATTERN

# Pickle these functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# To bound memory usage, headers are resolved in chunks of about PIECE_BYTES. Lines are parsed and summed in slices of
# about SLICE_TERMS fields and terms, since each takes many times more memory than its text.
PIECE_BYTES = 4_000_000
SLICE_TERMS = 200_000
# Approximate per-line overhead of the id columns, in bytes.
LINE_BYTES = 64
# Terms are accumulated in a dense line-by-set matrix unless it would have more than this many entries per term.
DENSE_ENTRIES_PER_TERM = 8


class SetIndex(NamedTuple):
    """A sparse (CSR) gene-by-set matrix: gene i belongs to the 0-based sets ``set_nos[starts[i]:starts[i + 1]]``.

    ``first_field`` is the offset of the first gene field in a line.
    """

    genes: pa.Array
    starts: np.ndarray
    set_nos: np.ndarray
    width: int
    first_field: int

    def count_sets(self, gene_indices: np.ndarray) -> np.ndarray:
        """Return the number of set memberships of each given gene."""
        return self.starts[gene_indices + 1] - self.starts[gene_indices]


class HeaderLayout(NamedTuple):
    """Per-line header layout: the header of line i has ``lengths[i]`` fields, starting at ``genes[starts[i]]``.

    ``genes`` holds each field's gene index in a ``SetIndex``, or -1 if the field is not an indexed gene.
    """

    genes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def of_lines(self, lines: slice) -> HeaderLayout:
        """Return the layout for a slice of the lines."""
        return HeaderLayout(self.genes, self.starts[lines], self.lengths[lines])


class NumericCells(NamedTuple):
    """Numeric cells in line order, as parallel arrays of line index, gene index in a ``SetIndex``, and value."""

    lines: np.ndarray
    genes: np.ndarray
    numbers: np.ndarray


def build_set_index(
    members: pa.Table, set_ids: Sequence[str], first_field: int
) -> SetIndex:
    """Index the (``set_id``, ``gene_id``) pairs of the given sets, numbering the sets in ``set_ids`` order."""
    set_nos = pc.index_in(members["set_id"], pa.array(set_ids, members["set_id"].type))
    encoded_genes = (
        members["gene_id"]
        .filter(set_nos.is_valid())
        .combine_chunks()
        .dictionary_encode()
    )
    gene_nos = encoded_genes.indices.to_numpy()
    starts = np.append(0, np.bincount(gene_nos).cumsum())
    set_nos_by_gene = set_nos.drop_null().to_numpy()[gene_nos.argsort()]
    return SetIndex(
        encoded_genes.dictionary, starts, set_nos_by_gene, len(set_ids), first_field
    )


def sum_sets(
    batches: Iterable[pa.RecordBatch],
    index: SetIndex,
    known_headers: Mapping[str, str],
    outputs: list[str],
) -> Iterator[pa.RecordBatch]:
    """Replace each line's ``header_id``, ``header_text`` and ``values`` with per-set sums, dropping lines with none.

    A header missing from ``known_headers`` must be inlined on the first line of each consecutive run with its id.
    ``values`` is either the raw line text or an array with one double per field. ``outputs`` selects from
    ``dense_sums`` and ``dense_means``, which cover every set, and the aligned sparse ``set_nos``, ``sums``, ``counts``.
    """
    dense_entries = (
        index.width if any(name.startswith("dense") for name in outputs) else 0
    )
    for lines, headers in _with_headers(_pieces(batches, known_headers), known_headers):
        layout = _build_header_layout(headers, index)
        values = lines["values"]
        passthrough = lines.drop_columns(["header_id", "header_text", "values"])
        for span in _slice_by_size(
            _estimate_max_work(layout, values, index) + dense_entries, SLICE_TERMS
        ):
            yield _with_sums(
                passthrough[span],
                _parse_numeric_cells(layout.of_lines(span), values[span], index),
                index,
                outputs,
            )


def _pieces(
    batches: Iterable[pa.RecordBatch], known_headers: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by byte size, since line sizes can differ a thousandfold between files."""
    for batch in filter(len, batches):
        for span in _slice_by_size(
            _row_bytes(batch["values"])
            + _header_bytes(batch, known_headers)
            + LINE_BYTES,
            PIECE_BYTES,
        ):
            yield batch[span]


def _slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive row slices whose sizes each sum to roughly ``limit``."""
    split_points = np.flatnonzero(np.diff(sizes.cumsum() // limit)) + 1
    return itertools.starmap(slice, itertools.pairwise([0, *split_points, len(sizes)]))


def _header_bytes(
    lines: pa.RecordBatch, known_headers: Mapping[str, str]
) -> np.ndarray:
    """Return the size of the known or inline header for the first line of each run sharing it, and 0 for the rest."""
    header_ids = lines["header_id"].dictionary_encode()
    header_indices = header_ids.indices.to_numpy()
    sizes = np.array(
        [
            len(known_headers.get(header_id, ""))
            for header_id in header_ids.dictionary.to_pylist()
        ]
    )
    return np.where(
        np.diff(header_indices, prepend=-1), sizes[header_indices], 0
    ) + _row_bytes(lines["header_text"])


def _row_bytes(column: pa.Array) -> np.ndarray:
    """Return the byte size of each string or array of doubles, or 0 for null."""
    if pa.types.is_nested(column.type):
        return 8 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def _with_headers(
    chunks: Iterable[pa.RecordBatch], known_headers: Mapping[str, str]
) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray]]:
    previous_header: dict[str, str] = {}
    for lines in chunks:
        inline_headers = (
            lines.select(["header_id", "header_text"]).drop_null().to_pydict().values()
        )
        text_by_id, ids = (
            ChainMap(
                dict(zip(*inline_headers, strict=True)), previous_header, known_headers
            ),
            lines["header_id"].dictionary_encode(),
        )
        yield lines, pa.DictionaryArray.from_arrays(
            ids.indices,
            [text_by_id[header_id] for header_id in ids.dictionary.to_pylist()],
        )
        last_id = lines["header_id"][-1].as_py()
        previous_header = {last_id: text_by_id[last_id]}


def _build_header_layout(headers: pa.DictionaryArray, index: SetIndex) -> HeaderLayout:
    """Map header fields to gene indices. Many lines share a header, so each distinct one is processed only once."""
    header_indices = headers.indices.to_numpy()
    fields = pc.split_pattern(headers.dictionary, ",")
    gene_indices = pc.index_in(fields.flatten(), index.genes).fill_null(-1).to_numpy()
    return HeaderLayout(
        gene_indices,
        *(extent[header_indices] for extent in _offsets_and_lengths(fields)),
    )


def _estimate_max_work(
    layout: HeaderLayout, values: pa.Array, index: SetIndex
) -> np.ndarray:
    """Return an upper bound on each line's count of header-covered fields plus their terms, without parsing it."""
    cumulative_work = np.append(
        0, np.where(layout.genes >= 0, 1 + index.count_sets(layout.genes), 1).cumsum()
    )
    n_fields = np.minimum(layout.lengths, _row_bytes(values) + 1)
    return cumulative_work[layout.starts + n_fields] - cumulative_work[layout.starts]


def _with_sums(
    lines: pa.RecordBatch, cells: NumericCells, index: SetIndex, outputs: list[str]
) -> pa.RecordBatch:
    """Append one array column per name in ``outputs`` and drop the lines that have no sums."""
    size = len(lines) * index.width
    flat_indices, sums, counts = _multiply(cells, index, size)
    dense_offsets = np.arange(len(lines) + 1) * index.width
    sparse_offsets = flat_indices.searchsorted(dense_offsets)
    n_sums = np.diff(sparse_offsets)

    def to_dense(values: np.ndarray) -> pa.ListArray:
        entries = np.zeros(size)
        is_null = np.ones(size, bool)
        entries[flat_indices], is_null[flat_indices] = values, False
        return pa.ListArray.from_arrays(dense_offsets, pa.array(entries, mask=is_null))

    def to_sparse(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(sparse_offsets, values)

    column_builders = {
        "dense_sums": lambda: to_dense(sums),
        "dense_means": lambda: to_dense(sums / counts),
        "set_nos": lambda: to_sparse(
            (flat_indices - np.repeat(dense_offsets[:-1], n_sums)).astype(np.int32)
        ),
        "sums": lambda: to_sparse(sums.astype(float, copy=False)),
        "counts": lambda: to_sparse(counts),
    }
    for name in outputs:
        lines = lines.append_column(name, column_builders[name]())
    return lines if n_sums.all() else lines.filter(n_sums > 0)


def _parse_numeric_cells(
    layout: HeaderLayout, values: pa.Array, index: SetIndex
) -> NumericCells:
    """Extract the finite numeric cells of indexed genes. Cells in other columns are never parsed."""
    # Truncate each line to the shorter of its own field count and its header's.
    fields = (
        values if pa.types.is_nested(values.type) else pc.split_pattern(values, ",")
    )
    starts, lengths = _offsets_and_lengths(fields)
    n_cells = (np.minimum(lengths, layout.lengths) - index.first_field).clip(min=0)
    line_indices = np.repeat(np.arange(len(values)), n_cells)
    gene_indices = layout.genes[
        _concat_ranges(layout.starts + index.first_field, n_cells)
    ]

    is_indexed = gene_indices >= 0
    numbers = _as_doubles(
        fields.flatten().take(
            _concat_ranges(starts + index.first_field, n_cells)[is_indexed]
        )
    )
    is_finite = np.isfinite(numbers)
    return NumericCells(
        line_indices[is_indexed][is_finite],
        gene_indices[is_indexed][is_finite],
        numbers[is_finite],
    )


def _offsets_and_lengths(arrays: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each array's start offset in the flattened values, and its length."""
    lengths = arrays.value_lengths().to_numpy()
    return lengths.cumsum() - lengths, lengths


def _as_doubles(cells: pa.Array) -> np.ndarray:
    """Convert strings or doubles to a NumPy array of doubles, with NaN for nulls and non-numeric strings."""
    if not pa.types.is_floating(cells.type):
        numeric_strings = pc.if_else(
            pc.match_substring_regex(cells, rf"\A(?:{NUMBER_PATTERN})\z"), cells, None
        )
        cells = pc.ascii_trim(numeric_strings, " ").cast(pa.float64())
    return cells.to_numpy(zero_copy_only=False)


def _multiply(
    cells: NumericCells, index: SetIndex, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted flat indices, sums and term counts of the populated entries of the line-by-set matrix."""
    n_sets = index.count_sets(cells.genes)
    bins = (
        np.repeat(cells.lines * index.width, n_sets)
        + index.set_nos[_concat_ranges(index.starts[cells.genes], n_sets)]
    )
    terms = np.repeat(cells.numbers, n_sets)
    if size > DENSE_ENTRIES_PER_TERM * len(terms):
        flat_indices, bins = np.unique(bins, return_inverse=True)
        return flat_indices, np.bincount(bins, terms), np.bincount(bins)
    counts = np.bincount(bins)
    flat_indices = np.flatnonzero(counts)
    return flat_indices, np.bincount(bins, terms)[flat_indices], counts[flat_indices]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )


def percentiles(lines: pa.Array) -> pa.Array:
    """Return each value's ascending rank in its array divided by the count of values. Ties get their average rank."""
    values = lines.flatten().to_numpy(zero_copy_only=False)
    offsets = np.append(0, lines.value_lengths().to_numpy().cumsum())
    percentile_ranks = np.empty(len(values))
    for start, end in itertools.pairwise(offsets):
        line = values[start:end]
        sorted_values = np.sort(line[~np.isnan(line)])
        ranks = (
            sorted_values.searchsorted(line, "left")
            + 1
            + sorted_values.searchsorted(line, "right")
        ) / 2
        percentile_ranks[start:end] = ranks / max(len(sorted_values), 1)
    return pa.ListArray.from_arrays(
        offsets, pa.array(percentile_ranks, mask=np.isnan(values))
    )


def sum_products(
    batches: Iterable[pa.RecordBatch],
    powers: Mapping[str, tuple[int, int]],
    upper_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Sum ``left[i] ** p * right[j] ** q`` over the rows where both elements are present, for each named pair (p, q).

    All rows of a task must belong to one tile, whose origin is (``left_start``, ``right_start``).
    """
    totals, batch = dict.fromkeys(powers, 0.0), None
    for batch in batches:
        left = _elementwise_powers(batch["left"], {p for p, _ in powers.values()})
        right = _elementwise_powers(batch["right"], {q for _, q in powers.values()})
        for name, (p, q) in powers.items():
            totals[name] += left[p].T @ right[q]
    if batch is not None:
        left_nos, right_nos = np.indices(
            next(iter(totals.values())).shape, dtype=np.int32
        )
        left_nos = left_nos + batch["left_start"][0].as_py()
        right_nos = right_nos + batch["right_start"][0].as_py()
        columns = {"left_no": left_nos, "right_no": right_nos, **totals}
        upper_mask = left_nos <= right_nos
        yield pa.record_batch(
            {
                name: matrix[upper_mask | (not upper_only)]
                for name, matrix in columns.items()
            }
        )


def _elementwise_powers(
    arrays: pa.ListArray, exponents: set[int]
) -> dict[int, np.ndarray]:
    """Stack the arrays into a matrix and raise it to each exponent. Nulls become 0, so exponent 0 masks non-nulls."""
    matrix = arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    is_present = ~np.isnan(matrix)
    filled = np.where(is_present, matrix, 0.0)
    return {
        exponent: filled ** exponent if exponent else is_present.astype(float)
        for exponent in exponents
    }
