"""Language identification using prediction by partial matching, or PPM (Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed. Each
longer context costs an escape, weighted by its number of distinct bytes, and excludes those bytes from the shorter
contexts. The model is static during encoding, and the language with the shortest total code length is predicted.

An n-gram (``gram``) packs a context and its next byte into one little-endian integer, so a right shift by 8 bits drops
the oldest byte. Contexts shorter than two bytes form a tree's *trunk*, and contexts ending in the same two bytes form a
*branch*. Scoring an n-gram needs only the trunk and one branch, each with at most 65,792 n-grams per language at the
default order. Trees that are too large for a single task are therefore sharded by branch rather than pruned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from cohortlab import joins
from cohortlab.errors import InvalidArgument, require_integer
from cohortlab.functions.arrays import evaluate_once
from cohortlab.llm.batches import (
    BATCH_BYTES,
    OutputSchema,
    sliding_uint64,
    batch_by_size,
    iter_rows,
    find_run_bounds,
    values_of,
)
from cohortlab.llm.frames import (
    load_tables,
    save_tables,
    get_shuffle_partitions,
    unique_column_name,
    encode_utf8,
)
from cohortlab.runtime import materialize, repartition_if_needed

UNDETERMINED = "und"
LETTER = r"\p{L}"
# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
BEFORE_START = b"\xff"
MAX_ORDER = 6
BRANCH_DEPTH = 2
ABOVE_ALL_GRAMS = 2**63 - 1
GRAMS_AT_ONCE = 2**20
# Tolerance added to a text's bit limit, so that very short texts are not rejected because of one rare letter.
SPARE_BITS = 64
COUNTS = OutputSchema(lang=pa.string(), gram=pa.int64(), n=pa.int64())
PREDICTION = OutputSchema(lang=pa.string(), score=pa.float64(), bits=pa.float64())
# Each ``bits`` list has one element per language.
LENGTHS = OutputSchema(gram=pa.int64(), bits=pa.list_(pa.float64()))
PIECES = OutputSchema(
    digest=pa.binary(),
    piece_no=pa.int32(),
    bits=pa.list_(pa.float64()),
    gram=pa.list_(pa.int64()),
    n=pa.list_(pa.int64()),
)


class ContextTree:
    """PPM model for one language, storing n-gram code lengths and context escape costs in bits for each depth."""

    def __init__(
        self, depths: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> None:
        """Build the tree from entries sorted by depth and n-gram, which must include each n-gram's backoff n-gram."""
        self._levels = []
        parent_level = None
        for depth, (start, end) in enumerate(zip(*find_run_bounds(depths))):
            level_grams = grams[start:end]
            level_counts = counts[start:end]
            contexts, first_idx, context_idx, n_distinct = np.unique(
                level_grams & _mask(depth), True, True, True
            )
            mass = np.bincount(context_idx, level_counts) + n_distinct
            if parent_level is None:
                exclusion_factor = np.maximum(256 - n_distinct, 1) / 256
            else:
                parent_grams, parent_counts, parent_mass = parent_level
                parent_idx = parent_grams.searchsorted(level_grams >> 8)
                total_mass = parent_mass[parent_idx[first_idx]]
                exclusion_factor = (
                    total_mass - np.bincount(context_idx, parent_counts[parent_idx])
                ) / total_mass
            self._levels.append(
                (
                    level_grams,
                    np.log2(mass[context_idx] / level_counts),
                    contexts,
                    np.log2(mass / n_distinct * exclusion_factor),
                )
            )
            parent_level = level_grams, level_counts, mass[context_idx]

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.full(len(grams), 8.0)
        for depth, (level_grams, level_bits, contexts, escape_bits) in enumerate(
            self._levels
        ):
            backoff_grams = grams >> 8 * (order - depth)
            bits += _lookup(contexts, escape_bits, backoff_grams & _mask(depth), 0.0)
            bits = _lookup(level_grams, level_bits, backoff_grams, bits)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree of maximum depth ``order`` for each of ``languages``, stored as n-gram ``counts``."""

    order: int
    languages: Sequence[str]
    n_branch_grams: int
    counts: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, *, order: int = 3) -> LanguageModel:
        """Count the n-grams of every ``text`` with a non-null ``lang``. Rows are not deduplicated."""
        if order not in range(MAX_ORDER + 1):
            raise InvalidArgument(f"order must be from 0 to {MAX_ORDER}, not {order!r}")
        texts = repartition_if_needed(
            docs.where(col("lang").isNotNull()).select(
                col("lang").cast("string"), encode_utf8("text")
            )
        )
        max_order_counts = texts.mapInArrow(
            lambda batches: _count_ngrams(batches, order), COUNTS.spark
        )
        max_order_counts = max_order_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("n")
        )
        backoff_counts = max_order_counts.withColumn(
            "depth", explode(lit(list(range(order + 1))))
        )
        backoff_counts = backoff_counts.withColumn(
            "gram", expr(f"shiftright(gram, 8 * ({order} - depth))")
        )
        counts = materialize(
            backoff_counts.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))
        )
        n_branch_grams = count_if(col("depth") >= BRANCH_DEPTH)
        return cls(
            order,
            *counts.agg(sort_array(collect_set("lang")), n_branch_grams).first(),
            counts,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        settings, tables = load_tables(
            spark, path, counts="lang string, depth int, gram bigint, n bigint"
        )
        return cls(**settings, **tables)

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        settings = {
            "order": self.order,
            "languages": self.languages,
            "n_branch_grams": self.n_branch_grams,
        }
        save_tables(path, settings, counts=self.counts)

    def identify(self, docs: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a struct ``output_col`` with the predicted ``lang``, its posterior ``score`` and code length in ``bits``.

        Priors are uniform, and ties are broken by language name. Null texts and texts without letters get ``und`` with
        score 0, as does every text if the model is empty. The trees are sent to every task if they are small enough to
        broadcast; their size affects only the query plan, not the result.
        """
        text = encode_utf8(when(col("text").rlike(LETTER), col("text")))
        if not joins.can_broadcast(self.n_branch_grams):
            return self._identify_by_branch(docs, text, output_col)
        trees = _trees(self.counts.toArrow())
        order = self.order

        @arrow_udf(PREDICTION.spark)
        def identify_language(texts: pa.Array) -> pa.Array:
            return _predict_languages(texts, trees, order)

        return docs.withColumn(output_col, evaluate_once(identify_language(text)))

    def _identify_by_branch(
        self, docs: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        """Identify languages using an in-memory lookup table for frequent n-grams and a join for the rest."""
        order, languages = self.order, self.languages
        trunk = self.counts.where(col("depth") < BRANCH_DEPTH).toArrow()
        totals = materialize(
            self.counts.where(col("depth") == order)
            .groupBy("gram")
            .agg(F.sum("n").alias("n"))
        )
        frequent_grams = totals.where(
            col("n")
            >= _find_count_threshold(totals, joins.BROADCAST_ROWS // len(languages))
        )
        lookup_table = (
            self._code_lengths(frequent_grams, trunk).toArrow().sort_by("gram")
        )

        digest = unhex(sha2(text, 256)).alias("digest")
        chunks = docs.select(digest, text).mapInArrow(
            lambda batches: _score_frequent_ngrams(
                batches, lookup_table, len(languages), order
            ),
            PIECES.spark,
        )
        chunks = materialize(chunks.dropDuplicates(["digest", "piece_no"]))
        rare_grams = chunks.select("digest", inline(arrays_zip("gram", "n")))
        rare_grams = joins.join_salted(
            rare_grams,
            self._code_lengths(rare_grams, trunk),
            ["gram"],
            spread_by=["digest"],
        )
        partial_bits = rare_grams.select("digest", "bits", "n").union(
            chunks.select("digest", "bits", lit(1))
        )
        total_bits = array(
            *(F.sum(col("bits")[i] * col("n")) for i in range(len(languages)))
        )
        bits_by_digest = partial_bits.groupBy("digest").agg(total_bits.alias("bits"))

        @arrow_udf(PREDICTION.spark)
        def choose_language(bits: pa.Array) -> pa.Array:
            is_valid = bits.is_valid().to_numpy(zero_copy_only=False)
            lengths = np.zeros((len(bits), len(languages)))
            lengths[is_valid] = (
                pc.list_flatten(bits).to_numpy().reshape(-1, len(languages))
            )
            return _select_best_language(lengths.T, is_valid, languages)

        rows = docs.drop(output_col).select(struct("*").alias("row"), digest)
        rows = joins.join_salted(
            rows, bits_by_digest, ["digest"], spread_by=["row.doc_id"], how="left"
        )
        return rows.select(
            "row.*", evaluate_once(choose_language("bits")).alias(output_col)
        )

    def _code_lengths(self, grams: DataFrame, trunk: pa.Table) -> DataFrame:
        """Compute the per-language ``bits`` of each distinct ``gram`` by cogrouping it with its branch's shard."""
        order = self.order
        n_shards = max(
            get_shuffle_partitions(grams.sparkSession),
            self.n_branch_grams // GRAMS_AT_ONCE,
        )
        branch_key = expr(
            f"shiftright(gram, 8 * (depth - {BRANCH_DEPTH})) & {_mask(BRANCH_DEPTH)}"
        )
        sides = (
            self.counts.where(col("depth") >= BRANCH_DEPTH),
            grams.select("gram").distinct().withColumn("depth", lit(order)),
        )
        sides = (
            side.withColumn("shard", pmod(xxhash64(branch_key), lit(n_shards)))
            for side in sides
        )
        grouped_branches, grouped_queries = (
            side.toDF(*side.columns).groupBy("shard") for side in sides
        )

        def score_shard(entries: pa.Table, queries: pa.Table) -> pa.Table:
            trees = _trees(
                pa.concat_tables(
                    [trunk, entries.select(trunk.column_names).cast(trunk.schema)]
                )
            )
            query_grams = np.sort(queries["gram"].to_numpy())
            return LENGTHS.table(
                query_grams,
                list(
                    np.stack(
                        [
                            tree.code_lengths(query_grams, order)
                            for tree in trees.values()
                        ],
                        1,
                    )
                ),
            )

        return grouped_branches.cogroup(grouped_queries).applyInArrow(
            score_shard, LENGTHS.spark
        )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    *,
    min_score: float = 0.5,
    max_bits_per_byte: float = math.inf,
) -> DataFrame:
    """Keep rows whose text is in one of ``languages`` with a score of at least ``min_score``, preserving all columns.

    Scores are relative to the trained languages, so a text in an unseen language can still score 1. Set
    ``max_bits_per_byte`` to reject such texts; at 8, a text is dropped if even its best encoding exceeds its raw size.

    All trained languages are accepted by default. Null texts and texts without letters are always dropped. An empty
    model keeps all other rows, unless ``languages`` is specified.
    """
    if not model.languages and languages is None:
        return docs.where(col("text").rlike(LETTER))
    prediction_col = unique_column_name(docs, "prediction")
    predictions = model.identify(docs, prediction_col)
    lang = col(prediction_col)["lang"]
    is_target_language = lang.isin(
        list(model.languages if languages is None else languages)
    ) & (lang != UNDETERMINED)
    is_within_bit_limit = (
        col(prediction_col)["bits"]
        <= octet_length("text") * float(max_bits_per_byte) + SPARE_BITS
    )
    return predictions.where(
        is_target_language
        & is_within_bit_limit
        & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _trees(entries: pa.Table) -> dict[str, ContextTree]:
    """Build one context tree per language from n-gram count rows, ordered by language name."""
    entries = entries.sort_by(
        [(name, "ascending") for name in ("lang", "depth", "gram")]
    )
    langs, *columns = (column.to_numpy() for column in entries.columns)
    return {
        langs[start]: ContextTree(*(c[start:end] for c in columns))
        for start, end in zip(*find_run_bounds(langs))
    }


def _predict_languages(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> pa.Array:
    bits = np.zeros((max(1, len(trees)), len(texts)))
    for rows, starts, grams in _iter_ngrams(values_of(texts), order):
        encoded = pc.dictionary_encode(grams)
        distinct_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        sort_idx = distinct_grams.argsort()
        lengths = np.empty(len(distinct_grams))
        for totals, tree in zip(bits, trees.values()):
            lengths[sort_idx] = tree.code_lengths(distinct_grams[sort_idx], order)
            np.add.at(totals, rows, np.add.reduceat(lengths.take(indices), starts))
    return _select_best_language(
        bits, (pc.binary_length(texts).to_numpy() > 0) & bool(trees), list(trees)
    )


def _select_best_language(
    bits: np.ndarray, is_valid: np.ndarray, languages: Sequence[str]
) -> pa.Array:
    """Build predictions from a code length matrix with one row per language and one column per text."""
    min_bits = bits.min(axis=0)
    langs = pa.array([*languages, UNDETERMINED]).take(
        np.where(is_valid, bits.argmin(axis=0), len(languages))
    )
    scores = is_valid / np.exp2(min_bits - bits).sum(axis=0)
    return PREDICTION.batch(
        langs, scores, pa.array(min_bits, mask=~is_valid)
    ).to_struct_array()


def _score_frequent_ngrams(
    batches: Iterable[pa.RecordBatch],
    lookup_table: pa.Table,
    n_languages: int,
    order: int,
) -> Iterator[pa.RecordBatch]:
    """For each text chunk, yield the total bits of its n-grams in ``lookup_table`` and the rest with their counts."""
    frequent_grams = np.append(lookup_table["gram"].to_numpy(), ABOVE_ALL_GRAMS)
    lengths = pc.list_flatten(lookup_table["bits"]).to_numpy().reshape(-1, n_languages)

    def score_chunks() -> Iterator[tuple]:
        for digest, text in iter_rows(batches):
            for chunk_idx, (_, _, grams) in enumerate(_iter_ngrams([text], order)):
                distinct_grams, counts = np.unique(grams, return_counts=True)
                indices = frequent_grams.searchsorted(distinct_grams)
                is_frequent = frequent_grams[indices] == distinct_grams
                bits = (counts[is_frequent, None] * lengths[indices[is_frequent]]).sum(
                    axis=0
                )
                yield digest, chunk_idx, bits, distinct_grams[~is_frequent], counts[
                    ~is_frequent
                ]

    for batch in batch_by_size(
        score_chunks(), lambda chunk: 16 * (len(chunk[-1]) + n_languages), BATCH_BYTES
    ):
        yield PIECES.batch(*zip(*batch))


def _mask(n_bytes: int) -> int:
    return 2 ** (8 * n_bytes) - 1


def _lookup(
    keys: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    indices = np.minimum(keys.searchsorted(queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def _iter_ngrams(
    texts: Iterable[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield one n-gram per byte in batches of about a million, with each chunk's text index and offset in the batch."""
    chunks = (
        (row, sliding_uint64(chunk)[: len(chunk) - order])
        for row, padded in enumerate(BEFORE_START * order + text for text in texts)
        for start in range(0, len(padded) - order, GRAMS_AT_ONCE)
        for chunk in [padded[start : start + GRAMS_AT_ONCE + order]]
    )
    for batch in batch_by_size(chunks, lambda chunk: len(chunk[1]) + 16, GRAMS_AT_ONCE):
        rows, windows = zip(*batch)
        grams = np.concatenate(windows).view(np.int64)
        grams &= _mask(order + 1)
        yield np.array(rows), np.cumsum([0, *map(len, windows[:-1])]), grams


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    gram_dtype = np.uint32 if order < 4 else np.int64
    for rows in batch_by_size(
        iter_rows(batches), lambda row: len(row[1]) + 64, 16 * GRAMS_AT_ONCE
    ):
        texts_by_language = defaultdict(list)
        for lang, text in rows:
            texts_by_language[lang].append(text)
        for lang, texts in texts_by_language.items():
            for _, _, grams in _iter_ngrams(texts, order):
                distinct_grams, counts = np.unique(
                    grams.astype(gram_dtype), return_counts=True
                )
                yield COUNTS.batch(
                    pa.repeat(lang, len(counts)),
                    distinct_grams.astype(np.int64),
                    counts,
                )


def _find_count_threshold(counts: DataFrame, max_entries: int) -> int:
    """Return a count threshold that at most ``max_entries`` n-grams meet, using a histogram with log2 buckets."""
    buckets = counts.groupBy(floor(log2("n"))).agg(F.max("n"), count("*")).collect()
    for _, max_count, n_grams in sorted(buckets, reverse=True):
        max_entries -= n_grams
        if max_entries < 0:
            return max_count + 1
    return 1
