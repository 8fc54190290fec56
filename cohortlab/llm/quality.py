"""A weakly supervised quality classifier that needs no manual labels (Ratner et al., 2016).

Overlapping heuristic labeling functions vote on every document. Expectation-maximization uses their agreement to
estimate each function's accuracy on good and bad text (Dawid and Skene, 1979). The posteriors then serve as soft labels
for a linear model over hashed words and word shapes, which also scores documents on which every function abstains.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from cohortlab.errors import InvalidArgument, require_integer
from cohortlab.llm.batches import (
    GOLDEN_RATIO_64,
    OutputSchema,
    sliding_uint64,
    batch_by_size,
    find_run_bounds,
    mix_hash64,
    values_of,
)
from cohortlab.llm.frames import load_tables, save_tables, encode_utf8
from cohortlab.runtime import repartition_if_needed

# Character class bit flags. A word's shape is the bitwise OR of its bytes' classes.
LOWER, UPPER, NON_ASCII, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(7))
LETTER = LOWER | UPPER | NON_ASCII
BYTES_BY_CHAR_CLASS = {
    0: b" \t\n\v\f\r",
    LOWER: b"abcdefghijklmnopqrstuvwxyz",
    UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    NON_ASCII: bytes(range(128, 256)),
    DIGIT: b"0123456789",
    STOP: b".!?",
    PAUSE: b",;:'\"()-",
}
CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, chars in BYTES_BY_CHAR_CLASS.items()
            if byte in chars
        ),
        SYMBOL,
    )
    for byte in range(256)
)

BAD, GOOD, ABSTAIN = range(3)
# Ratios computed over fewer words than this are mostly noise.
MIN_WORDS = 12
# There are at most 3 ** MAX_LABELING_FUNCTIONS vote patterns, and the label model only needs their counts.
MAX_LABELING_FUNCTIONS = 12
TEXT_BYTES_PER_BATCH = 2**19
EXAMPLES_PER_TASK = 2500
ITERATIONS = 100
LEARNING_RATE = 0.5
PENALTY = 2e-5
VOTE_PATTERNS_SCHEMA = OutputSchema(pattern=pa.int64(), n_docs=pa.int64())
WEIGHTS_SCHEMA = OutputSchema(feature=pa.int64(), weighted=pa.float64())


class WordBatch:
    """Tokenized texts as per-word arrays: ``text`` index, ``length``, ``shape`` and case-insensitive ``hash``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        data = b" ".join([b"", *texts, b""])
        char_classes = np.frombuffer(data.translate(CHAR_CLASS_TABLE), np.uint8)
        starts, ends = (bounds[1::2] for bounds in find_run_bounds(char_classes > 0))
        self.counts = np.diff(
            starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
        )
        self.text = np.arange(len(texts)).repeat(self.counts)
        self.length = ends - starts
        self.shape = np.bitwise_or.reduceat(char_classes, starts)
        windows = sliding_uint64(data.lower())
        unused_bits = (8 * np.maximum(8 - self.length, 0)).astype(np.uint64)
        prefix = windows[starts] << unused_bits
        suffix = windows[np.maximum(ends - 8, starts)] << unused_bits
        self.hash = mix_hash64(
            mix_hash64(mix_hash64(prefix)) + suffix + self.length.astype(np.uint64)
        )
        self.is_repeat = self.hash == self.previous(self.hash)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one within each text, using 0 for the first word."""
        return np.roll(values, 1) * (np.diff(self.text, prepend=-1) == 0)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words for which ``mask`` is true."""
        return np.bincount(self.text[mask], minlength=len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def repeated_pair_share(self) -> np.ndarray:
        """Return the fraction of each text's word bigrams that already occurred earlier in that text."""
        bigrams = mix_hash64(
            self.previous(self.hash) * GOLDEN_RATIO_64 + self.hash
        ) >> np.uint64(24)
        return self.share(
            np.diff(np.sort(self.text << 40 | bigrams.astype(np.int64)), prepend=-1)
            == 0
        )

    def features(self, n_bits: int) -> np.ndarray:
        """Return three hashed features per word: the word, its extended shape, and the bigram of extended shapes.

        The extended shape combines the word's shape, repeat flag and bucketed length.
        """
        extended_shape = (
            self.shape + 128 * self.is_repeat + 256 * np.minimum(self.length // 2, 8)
        ).astype(np.uint64)
        raw_features = np.stack(
            [
                self.hash,
                extended_shape,
                (self.previous(extended_shape) + np.uint64(1) << np.uint64(16))
                + extended_shape,
            ]
        )
        return (raw_features * GOLDEN_RATIO_64 >> np.uint64(64 - n_bits)).view(np.int64)

    @property
    def feature_value(self) -> np.ndarray:
        """The per-text value of one feature occurrence, smoothed so that very short texts stay near the intercept."""
        return 1 / (self.counts + MIN_WORDS)


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes good if its measure is within ``good``, bad if outside ``tolerable``, or else abstains."""

    name: str
    measure: Callable[[WordBatch], np.ndarray]
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def votes(self, words: WordBatch) -> np.ndarray:
        """Return the vote for each text, abstaining on texts with fewer than ``MIN_WORDS`` words."""
        value = self.measure(words)
        is_good, is_tolerable = (
            (low <= value) & (value <= high)
            for low, high in (self.good, self.tolerable)
        )
        return np.select(
            [words.counts < MIN_WORDS, is_good, is_tolerable],
            [ABSTAIN, GOOD, ABSTAIN],
            BAD,
        )


# Heuristics for prose in writing systems that separate words with spaces.
LABELING_FUNCTIONS = (
    LabelingFunction(
        "symbols", lambda w: w.share(w.shape & SYMBOL > 0), (0, 0.03), (0, 0.15)
    ),
    LabelingFunction(
        "capitals",
        lambda w: w.share(w.shape & (LOWER | UPPER) == UPPER),
        (0, 0.1),
        (0, 0.35),
    ),
    LabelingFunction(
        "no_letters", lambda w: w.share(w.shape & LETTER == 0), (0, 0.08), (0, 0.3)
    ),
    LabelingFunction(
        "only_letters", lambda w: w.share(w.shape <= LETTER), (0.6, 1), (0.45, 1)
    ),
    LabelingFunction(
        "short_words",
        lambda w: w.share((w.shape <= LETTER) & (w.length <= 3)),
        (0.12, 0.6),
        (0.05, 0.8),
    ),
    LabelingFunction(
        "sentence_ends",
        lambda w: w.share(w.shape & STOP > 0),
        (0.02, 0.25),
        (0.005, 0.5),
    ),
    LabelingFunction(
        "repeated_words", lambda w: w.share(w.is_repeat), (0, 0.05), (0, 0.2)
    ),
    LabelingFunction(
        "repeated_pairs", WordBatch.repeated_pair_share, (0, 0.3), (0, 0.65)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each labeling function's accuracy per class (bad, good)."""

    labellers: Sequence[LabelingFunction]
    good_share: float
    accuracies: np.ndarray

    @classmethod
    def estimate(
        cls,
        labeling_functions: Sequence[LabelingFunction],
        votes: np.ndarray,
        n_docs: np.ndarray,
    ) -> LabelModel:
        """Fit the model by expectation-maximization over vote patterns, one per row, weighted by ``n_docs``.

        A pattern is initialized as bad if any function votes bad. Three pseudo-counts per function, two of them
        correct, break the symmetry between the classes and keep every estimate strictly between 0 and 1.
        """
        p_good = (votes != BAD).all(axis=1).astype(float)
        for _ in range(1000):
            class_counts = np.stack([1 - p_good, p_good]) * n_docs
            n_correct = np.stack(
                [
                    class_counts[BAD] @ (votes == BAD),
                    class_counts[GOOD] @ (votes == GOOD),
                ]
            )
            accuracies = (n_correct + 2) / (class_counts @ (votes != ABSTAIN) + 3)
            model = cls(
                labeling_functions,
                (class_counts[GOOD].sum() + 2) / (n_docs.sum() + 3),
                accuracies,
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes. Abstentions are ignored."""
        specificity, sensitivity = self.accuracies
        log_likelihood_ratio = (votes == GOOD) @ np.log(
            sensitivity / (1 - specificity)
        ) + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        return _sigmoid(
            log_likelihood_ratio + math.log(self.good_share / (1 - self.good_share))
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over hashed features, and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        *,
        max_examples: int = 20_000,
        n_bits: int = 16,
    ) -> QualityModel:
        """Fit the label model on the ``text`` of all documents, then train a classifier with ``2 ** n_bits`` weights.

        The classifier trains on at most ``max_examples`` distinct texts, sampled by hash. The sample is partitioned
        across tasks that each fit a local model, and their weights are averaged. Texts without words are ignored; if
        no training examples remain, every text with words scores 0.5.
        """
        require_integer("max_examples", max_examples, 1)
        if not 0 < len(
            labeling_functions
        ) <= MAX_LABELING_FUNCTIONS or n_bits not in range(1, 23):
            raise InvalidArgument(
                f"a quality model takes 1 to {MAX_LABELING_FUNCTIONS} labellers and 1 to 22 bits"
            )
        texts = repartition_if_needed(docs.select(encode_utf8("text").alias("text")))
        partial_counts = texts.mapInArrow(
            lambda batches: _count_vote_patterns(batches, labeling_functions),
            VOTE_PATTERNS_SCHEMA.spark,
        )
        pattern_counts = (
            partial_counts.groupBy("pattern").sum("n_docs").toArrow().sort_by("pattern")
        )
        patterns, n_docs = (column.to_numpy() for column in pattern_counts.columns)
        label_model = LabelModel.estimate(
            labeling_functions,
            patterns[:, None] // 3 ** np.arange(len(labeling_functions)) % 3,
            n_docs,
        )

        total_docs = max(1, int(n_docs.sum()))
        n_tasks = math.ceil(min(total_docs, max_examples) / EXAMPLES_PER_TASK)
        sample = texts.withColumn(
            "draw", pmod(xxhash64("text"), lit(total_docs))
        ).where(col("draw") < max_examples)
        by_task = sample.distinct().groupBy(col("draw") % n_tasks)
        local_models = by_task.applyInArrow(
            lambda rows: _fit_local_model(
                rows, max_examples // n_tasks, label_model, n_bits
            ),
            WEIGHTS_SCHEMA.spark,
        )
        features, weighted_sums = (
            local_models.groupBy("feature").sum("weighted").toArrow().columns
        )
        weights = np.zeros(2**n_bits + 2)
        weights[features.to_numpy()] = weighted_sums.to_numpy()
        weights = np.round(weights / max(1, weights[-1]), 9)
        return cls(label_model, weights[:-2], float(weights[-2]))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    ) -> QualityModel:
        """Load a model written by ``save``. Labeling functions are not serialized, so pass those used in training."""
        settings, tables = load_tables(
            spark, path, weights="feature bigint, weight double"
        )
        if settings["labellers"] != [lf.name for lf in labeling_functions]:
            raise InvalidArgument(
                f"{path} was taught by the labellers {settings['labellers']}"
            )
        label_model = LabelModel(
            labeling_functions, settings["good_share"], np.array(settings["accuracies"])
        )
        return cls(
            label_model,
            tables["weights"].toArrow().sort_by("feature")["weight"].to_numpy(),
            settings["intercept"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder, so that later batches can be scored on the same scale."""
        settings = {
            "labellers": [lf.name for lf in self.labels.labellers],
            "good_share": self.labels.good_share,
            "accuracies": self.labels.accuracies.tolist(),
            "intercept": self.intercept,
        }
        weights = pa.table(
            {"feature": np.arange(len(self.weights)), "weight": self.weights}
        )
        save_tables(path, settings, weights=spark.createDataFrame(weights))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, or 0 if it is null or has no words."""
        weights, intercept = self.weights, self.intercept

        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for words in _iter_word_batches(values_of(texts)):
                word_weights = weights[
                    words.features(len(weights).bit_length() - 1)
                ].sum(axis=0)
                logits = (
                    np.bincount(words.text, word_weights, len(words.counts))
                    * words.feature_value
                    + intercept
                )
                scores.append(_sigmoid(logits) * (words.counts > 0))
            return pa.array(np.concatenate(scores))

        return score_quality(encode_utf8(text))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _iter_word_batches(texts: Iterable[bytes]) -> Iterator[WordBatch]:
    return map(
        WordBatch,
        batch_by_size(texts, lambda text: len(text) + 16, TEXT_BYTES_PER_BATCH),
    )


def _build_vote_matrix(
    words: WordBatch, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    return np.stack([lf.votes(words) for lf in labeling_functions], axis=1)


def _count_vote_patterns(
    batches: Iterable[pa.RecordBatch], labeling_functions: Sequence[LabelingFunction]
) -> Iterator[pa.RecordBatch]:
    for words in _iter_word_batches(
        text for batch in batches for text in values_of(batch["text"])
    ):
        patterns = _build_vote_matrix(words, labeling_functions) @ 3 ** np.arange(
            len(labeling_functions)
        )
        yield VOTE_PATTERNS_SCHEMA.batch(
            *np.unique(patterns[words.counts > 0], return_counts=True)
        )


def _fit_local_model(
    rows: pa.Table, max_rows: int, label_model: LabelModel, n_bits: int
) -> pa.Table:
    """Fit one task's logistic regression with Adam.

    Returns the weights, the intercept and a trailing 1, each multiplied by the example count for weighted averaging.
    """
    chunks, n_examples = [], 0
    for words in _iter_word_batches(
        values_of(
            rows.sort_by([("draw", "ascending"), ("text", "ascending")])["text"][
                :max_rows
            ]
        )
    ):
        packed_indices, counts = np.unique(
            words.text << n_bits | words.features(n_bits), return_counts=True
        )
        text_indices = packed_indices >> n_bits
        has_words = words.counts > 0
        posteriors = label_model.posterior(
            _build_vote_matrix(words, label_model.labellers)
        )[has_words]
        example_ids = n_examples + np.cumsum(has_words) - 1
        chunks.append(
            (
                example_ids[text_indices],
                packed_indices % 2**n_bits,
                counts * words.feature_value[text_indices],
                posteriors,
            )
        )
        n_examples += len(posteriors)
    if not n_examples:
        return WEIGHTS_SCHEMA.table_of_rows([])
    chunks.append(
        (np.arange(n_examples), np.full(n_examples, 2**n_bits), np.ones(n_examples), [])
    )
    examples, features, values, targets = map(np.concatenate, zip(*chunks))

    weights, first_moment, second_moment = np.zeros((3, 2**n_bits + 1))
    for step in range(1, ITERATIONS + 1):
        errors = (
            _sigmoid(np.bincount(examples, weights[features] * values)) - targets
        ) / n_examples
        gradient = np.bincount(features, errors[examples] * values) + PENALTY * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    return WEIGHTS_SCHEMA.table(
        np.arange(len(weights) + 1), np.append(weights, 1) * n_examples
    )
