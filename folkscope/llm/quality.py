"""Document quality filtering with two heuristic rules and logistic regression on hashed word and character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.calibration import Calibration, sigmoid
from folkscope.llm.frames import (
    add_computed_columns,
    map_batches,
    materialize,
    slice_text_batches,
)
from folkscope.llm.texts import TEXT_SEPARATOR, TextBuffer, ngram_buckets

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
CHARACTER_NGRAMS = (2, 4)
BUCKET_BITS = 18
# One in this many labeled rows is held out from training and used for calibration.
CALIBRATION_FOLDS = 5
ROWS_PER_TRAINER = 1_000
EPOCHS = 8
LEARNING_RATE = 4.0
WEIGHT_DECAY = 0.02

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. They are fixed, so the result never depends on other documents."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per n-gram bucket. A text's margin is the sum of its mean weight per n-gram type."""

    weights: np.ndarray
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = 8_000,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> "QualityModel":
        """Train on the full text of at most ``max_rows`` labeled documents, sampled by a hash of their ids.

        ``labels`` maps ids to a ``label`` of 1 (good) or 0. Each partition of the sample is fitted by stochastic
        gradient descent, the weights are averaged, and the result is calibrated on the held-out rows.

        Null ids and labels are ignored. If an id has several labels or texts, the minimum is used. Unless the
        training set contains both classes, the model predicts a probability of 0.5 for every text.
        """
        texts_df = docs.select(
            F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text")
        )
        labels_df = labels.select(
            F.col(id_column).alias("id"), (F.col(label).cast("int") > 0).alias("good")
        ).dropna()
        matched_labels_df = (
            labels_df.groupBy("id")
            .agg(F.min("good").alias("good"))
            .join(texts_df, "id", "left_semi")
        )
        sampled_labels_df = F.broadcast(
            matched_labels_df.orderBy(F.xxhash64("id"), "id").limit(max_rows)
        )
        sample_df = materialize(
            texts_df.join(sampled_labels_df, "id")
            .groupBy("id", "good")
            .agg(F.min("text").alias("text"))
        )
        is_held_out = F.crc32(F.col("id").cast("string")) % CALIBRATION_FOLDS == 0
        train_df = sample_df.filter(~is_held_out)

        num_rows, num_classes = train_df.agg(
            F.count("*"), F.count_distinct("good")
        ).first()
        if num_classes < 2:
            return cls(np.zeros(2**BUCKET_BITS, np.float32))
        num_partitions = ceil(num_rows / ROWS_PER_TRAINER)
        partitioned_df = train_df.repartitionById(
            num_partitions, F.pmod(F.hash("id"), F.lit(num_partitions))
        ).sortWithinPartitions("id")
        weight_rows = map_batches(
            partitioned_df, _fit_partition, "weights binary"
        ).collect()
        model = cls(
            np.mean(
                [np.frombuffer(row.weights, np.float32) for row in weight_rows], axis=0
            )
        )

        scored_df = add_computed_columns(
            sample_df.filter(is_held_out),
            model._describe_margins,
            "margin double",
            F.col("text"),
        )
        calibration_data = (
            scored_df.select("margin", F.col("good").cast("double"))
            .toArrow()
            .sort_by("margin")
        )
        return replace(
            model,
            calibration=Calibration.fit(
                calibration_data["margin"].to_numpy(),
                calibration_data["good"].to_numpy(),
            ),
        )

    def margins(self, texts: TextBuffer) -> np.ndarray:
        """Return the uncalibrated log-odds that each text is good."""
        return sum(
            arrays.segment_sums(
                self.weights.take(buckets), arrays.lengths_to_offsets(counts), float
            )
            / np.maximum(counts, 1)
            for buckets, counts in _hash_ngram_features(texts)
        )

    def _describe_margins(self, texts: pa.Array) -> pa.StructArray:
        return arrays.to_struct_array(margin=self.margins(TextBuffer(texts)))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document, without a shuffle.

    * ``n_words``: number of words, split on ASCII whitespace; ``word_chars``: number of code points in them.
    * ``n_symbols``: number of characters in ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by an 8-gram that occurs more than once in the text.
    * ``base_failed``: the text has too few words, or too many repeated words.
    * ``quality_probability``: the model's calibrated probability that the text is good.
    * ``kept``: the text passes the rules and its probability is at or above the threshold.

    A null or empty text has all counts equal to 0 and fails the rules. Duplicate rows get the same result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(column: pa.Array) -> pa.StructArray:
        texts = TextBuffer(column)
        metrics = _compute_text_metrics(texts)
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        failed = (n_words < thresholds.min_words) | (
            100 * n_repeat_words > thresholds.max_repeat_percent * n_words
        )
        probability = broadcast_model.value.calibration(
            broadcast_model.value.margins(texts)
        )
        is_kept = ~failed & (probability >= thresholds.min_probability)
        return arrays.to_struct_array(
            **metrics, base_failed=failed, kept=is_kept, quality_probability=probability
        )

    return add_computed_columns(docs, score_batch, _QUALITY_SCHEMA, F.col(text))


def _compute_text_metrics(texts: TextBuffer) -> dict[str, np.ndarray]:
    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    words = texts.words
    continuation_bytes = count_bytes(texts.data >> 6 == 0b10)
    return {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": count_bytes(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cut(texts.starts, texts.ends)
            ],
            np.int64,
        ),
        "n_repeat_words": _count_repeated_words(texts),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(texts: TextBuffer) -> np.ndarray:
    window_starts, text_indices = texts.words.windows(REPEAT_WINDOW)
    window_hashes = arrays.RollingHash(texts.word_hashes).at(
        window_starts, REPEAT_WINDOW
    ) + text_indices.astype(np.uint64)
    order = np.argsort(window_hashes)
    duplicate_starts = window_starts[
        order[arrays.mark_duplicate_rows(arrays.mark_run_starts(window_hashes[order]))]
    ]
    is_covered = np.zeros(len(texts.word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[duplicate_starts + offset] = True
    return arrays.segment_sums(is_covered, texts.words.offsets)


def _hash_ngram_features(texts: TextBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ordered bucket indices and per-text counts for word unigrams, bigrams and each character n-gram width."""
    hashes = texts.word_hashes
    shift_bits = 64 - BUCKET_BITS
    yield (hashes >> shift_bits).view(np.int64), texts.words.counts

    bigram_starts, _ = texts.words.windows(2)
    # Hashing the difference maps every doubled word to the same bucket, so one weight covers repetition of any word.
    bigram_hashes = arrays.mix64(hashes[bigram_starts + 1] - hashes[bigram_starts])
    yield (bigram_hashes >> shift_bits).view(np.int64), np.maximum(
        texts.words.counts - 1, 0
    )

    code_points, offsets = texts.code_points()
    for width in CHARACTER_NGRAMS:
        counts = np.maximum(np.diff(offsets) - len(TEXT_SEPARATOR) - width + 1, 0)
        buckets = ngram_buckets(code_points, width, BUCKET_BITS)
        yield np.concatenate(
            [buckets[start : start + count] for start, count in zip(offsets, counts)]
        ), counts


def _sparse_feature_rows(texts: TextBuffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their frequencies, whose dot product with the weights is its margin."""
    for feature_groups in zip(
        *(
            np.split(buckets, np.cumsum(counts)[:-1])
            for buckets, counts in _hash_ngram_features(texts)
        )
    ):
        buckets, counts = zip(
            *(
                np.unique(group.astype(np.int32), return_counts=True)
                for group in feature_groups
            )
        )
        unique_buckets, inverse = np.unique(
            np.concatenate(buckets), return_inverse=True
        )
        yield unique_buckets, np.bincount(
            inverse,
            np.concatenate(
                [group_counts / group_counts.sum() for group_counts in counts]
            ),
        ).astype(np.float32)


def _fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit logistic regression on one partition. Updates are normalized so long and short texts have equal effect."""
    examples = [
        (buckets, values, label)
        for batch in slice_text_batches(batches)
        for (buckets, values), label in zip(
            _sparse_feature_rows(TextBuffer(batch["text"])), batch["good"].to_pylist()
        )
        if len(buckets)
    ]
    weights = np.zeros(2**BUCKET_BITS, np.float32)
    for epoch in range(EPOCHS):
        weights *= 1 - WEIGHT_DECAY
        for index in np.random.default_rng(epoch).permutation(len(examples)):
            buckets, values, label = examples[index]
            error = label - sigmoid(weights[buckets] @ values)
            weights[buckets] += LEARNING_RATE * error / (values @ values) * values
    yield pa.record_batch({"weights": [weights.tobytes()]})
