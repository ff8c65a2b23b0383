"""Language identification for whole documents and for spans within mixed-language documents."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.frames import add_computed_columns, map_batches, slice_text_batches
from folkscope.llm.scripts import SCRIPTS, Letters
from folkscope.llm.texts import TextBuffer, ngram_buckets, slice_by_bytes

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 16
# A language is a candidate for a word if at least this fraction of the language's letters are in the word's script.
MIN_SCRIPT_SHARE = 0.02
# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01
# Cap on one word's penalty against a candidate language, so that a name or loanword does not start a new span.
MAX_WORD_EVIDENCE = 6.0

_NUM_BUCKETS = 2**BUCKET_BITS
_IMPOSSIBLE_SCORE = -1e4
# Texts are decoded in batches, sized so that text bytes times the number of languages is about this value.
_LATTICE_SIZE = 2**24
# Maximum number of (word, language) scores to cache. Above this, scores are computed on demand in blocks.
_SCORES_HELD = 2**22
# Maximum number of languages whose counts a task buffers. Counts for further languages are flushed immediately.
_MAX_BUFFERED_LANGUAGES = 128
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class _Words:
    """The words in a batch of texts.

    ``counts`` holds the word count of each text, and ``firsts`` holds each word's offset into ``letter_buckets``.
    """

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    letter_buckets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        def extract_words(text_chunk: pa.Array) -> tuple[np.ndarray, ...]:
            code_points, offsets = TextBuffer(text_chunk).code_points()
            letters = Letters.of(code_points)
            counts = np.diff(np.searchsorted(letters.word_starts, offsets))
            text_starts = np.repeat(offsets[:-1], counts)
            scripts = letters.scripts[letters.word_starts]
            return (
                counts,
                letters.word_starts - text_starts,
                letters.word_ends - text_starts,
                scripts,
                _hash_letter_ngrams(letters),
            )

        chunked_columns = zip(
            *(extract_words(texts[chunk]) for chunk in slice_by_bytes(texts))
        )
        counts, starts, ends, *other_columns = (
            np.concatenate(column, axis=-1) for column in chunked_columns
        )
        return cls(
            counts,
            starts,
            ends,
            *other_columns,
            arrays.lengths_to_offsets(ends - starts)[:-1]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The scripts and character n-gram profile of each language, ordered by descending training frequency.

    A profile stores the hash buckets and log-probabilities of the observed n-grams, at six bytes per bucket and so
    at most 384 KB.
    """

    languages: list[str]
    written_in: np.ndarray
    profiles: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(
        cls, docs: DataFrame, *, text: str = "text", lang: str = "lang"
    ) -> "LanguageModel":
        """Count scripts and hashed character n-grams over all rows with a non-null ``lang`` and at least one letter.

        Supports any number of languages. Counts are pre-aggregated within each task, so only the partial counts are
        shuffled, however skewed the language distribution is.
        """
        labelled = docs.select(
            F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
        )
        labelled = labelled.filter(F.col("lang").isNotNull())
        partial_counts = map_batches(
            labelled, _count_features, "lang string, feature int, n long"
        )
        totals = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
        observed = F.sort_array(F.collect_list(F.struct("feature", "n")))
        table = (
            totals.groupBy("lang")
            .agg(F.sum("n").alias("size"), observed["feature"], observed["n"])
            .toArrow()
        )
        names, _, features, feature_counts = table.sort_by(
            [("size", "descending"), ("lang", "ascending")]
        ).columns

        written_in = np.zeros((len(names), len(SCRIPTS)), bool)
        profiles = []
        for lang_scripts, lang_features, lang_counts in zip(
            written_in, features, feature_counts
        ):
            counts = np.bincount(
                lang_features.values,
                lang_counts.values.to_numpy(),
                _NUM_BUCKETS + len(SCRIPTS),
            )
            ngram_freqs, script_freqs = (
                part / part.sum() for part in np.split(counts, [_NUM_BUCKETS])
            )
            lang_scripts[:], buckets = script_freqs >= MIN_SCRIPT_SHARE, np.flatnonzero(
                ngram_freqs
            )
            profiles.append(
                (buckets.astype(np.uint16), _smoothed_log(ngram_freqs[buckets]))
            )
        return cls(names.to_pylist(), written_in, profiles)

    def score_words(self, words: _Words, word_indices: np.ndarray) -> np.ndarray:
        """Return each language's log-likelihood for each selected word, relative to the word's best candidate.

        The candidates are the languages written in the word's script. If there are none, all languages score equally.
        """
        candidates = self.written_in[:, words.scripts[word_indices]]
        lengths = words.ends[word_indices] - words.starts[word_indices]
        word_offsets = arrays.lengths_to_offsets(lengths)[:-1]
        buckets = words.letter_buckets.take(
            arrays.concat_ranges(words.firsts[word_indices], lengths), axis=1
        ).astype(np.intp)
        scores = np.full(candidates.shape, np.finfo(np.float32).min)
        for language in np.flatnonzero(candidates.any(axis=1)):
            log_probabilities = np.full(_NUM_BUCKETS, _smoothed_log(0))
            log_probabilities.put(*self.profiles[language])
            letter_scores = sum(
                log_probabilities.take(bucket_row) for bucket_row in buckets
            ) / len(NGRAM_SIZES)
            np.copyto(
                scores[language],
                np.add.reduceat(letter_scores, word_offsets),
                where=candidates[language],
            )
        scores = np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE)
        scores[~candidates & candidates.any(axis=0)] = _IMPOSSIBLE_SCORE
        return scores


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = 10.0,
    text: str = "text"
) -> DataFrame:
    """Add ``lang_pred, score, lang_spans``, computed from the text alone and without a shuffle.

    Words are labelled by Viterbi decoding of their scores, where each language switch costs ``switch_penalty`` nats.
    ``lang_spans`` lists the single-language spans as code point offsets, end exclusive. ``lang_pred`` is the language
    with the most words, with ties broken by training frequency. ``score`` is its fraction of the words times its
    posterior probability on those words.

    A text that is null or has no letters gets ``und``, a score of 0 and no spans, as does every text if the model is
    empty. A text in an unknown script gets the most frequent language and a chance-level score.
    For long texts, a task stores one bit per word and language.
    """
    if not model.languages:
        model = LanguageModel([UNDETERMINED], np.zeros((1, len(SCRIPTS)), bool), [])
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.StructArray:
        return _predict_languages(texts, broadcast_model.value, switch_penalty)

    return add_computed_columns(
        docs,
        predict,
        _PREDICTION_SCHEMA,
        F.col(text),
        slice_bytes=_LATTICE_SIZE // max(len(model.languages), 4),
    )


def viterbi(
    score_func: Callable[[np.ndarray], np.ndarray],
    lengths: np.ndarray,
    switch_penalty: float,
    block: int,
) -> np.ndarray:
    """Return the Viterbi state of each item in a batch of concatenated sequences with the given ``lengths``.

    ``score_func`` maps item indices to a (state, item) score matrix and is called on about ``block`` items at a time.
    Only a one-bit backpointer is stored per state and item: whether the best path into that state at the next step
    comes from the same state.

    All sequences are decoded in lockstep. Items are reordered by time step, longest sequence first, so the active
    sequences always form a contiguous slice.
    """
    active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_offsets = arrays.lengths_to_offsets(active_counts)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = step_offsets[arrays.concat_ranges(0, lengths)] + np.repeat(
        rank, lengths
    )
    items = np.empty_like(positions)
    states = np.empty_like(positions)
    items[positions] = np.arange(len(positions))
    first_steps = np.flatnonzero(
        arrays.mark_run_starts(step_offsets[:-1] // block)
    ).tolist()

    blocks, prev_scores = [], None
    for first, stop in pairwise([*first_steps, len(active_counts)]):
        block_slice = slice(step_offsets[first], step_offsets[stop])
        step_bounds = step_offsets[first : stop + 1]
        path_scores = score_func(items[block_slice])
        for start, end in pairwise((step_bounds - block_slice.start).tolist()):
            if prev_scores is not None:
                prev_scores = prev_scores[:, : end - start]
                path_scores[:, start:end] += np.maximum(
                    prev_scores - prev_scores.max(axis=0), -switch_penalty
                )
            prev_scores = path_scores[:, start:end]
        states[block_slice] = path_scores.argmax(axis=0)
        blocks.append(
            (
                block_slice,
                step_bounds,
                np.packbits(
                    path_scores >= path_scores.max(axis=0) - switch_penalty, axis=1
                ),
            )
        )

    next_states = states[:0]
    for block_slice, step_bounds, backpointers in reversed(blocks):
        stay_mask = np.unpackbits(backpointers, axis=1).view(bool)
        block_states = states[block_slice]
        columns = np.arange(len(block_states))
        for end, start in pairwise((step_bounds - block_slice.start)[::-1].tolist()):
            continuing = slice(start, start + len(next_states))
            np.copyto(
                block_states[continuing],
                next_states,
                where=stay_mask[next_states, columns[continuing]],
            )
            next_states = block_states[start:end]
    return states[positions]


def _smoothed_log(frequencies: np.ndarray | float) -> np.ndarray:
    return np.log((1 - SMOOTHING) * frequencies + SMOOTHING / _NUM_BUCKETS).astype(
        np.float32
    )


def _hash_letter_ngrams(letters: Letters) -> np.ndarray:
    """Return the hash bucket of the n-gram around each letter, per n-gram size. N-grams may include adjacent spaces."""
    is_letter = letters.scripts > 0
    buckets = np.empty((len(NGRAM_SIZES), is_letter.sum()), np.uint16)
    for bucket_row, width in zip(buckets, NGRAM_SIZES):
        all_buckets = ngram_buckets(letters.points, width, BUCKET_BITS)
        bucket_row[:] = all_buckets[is_letter[width // 2 :][: len(all_buckets)]]
    return buckets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + len(SCRIPTS), np.int64))

    def flush_language() -> pa.RecordBatch:
        lang, lang_counts = counts.popitem()
        features = np.flatnonzero(lang_counts)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(features)),
                "feature": features.astype(np.int32),
                "n": lang_counts[features],
            }
        )

    by_language = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for batch in slice_text_batches(by_language):
        letters = Letters.of(TextBuffer(batch["text"]).code_points()[0])
        lang_counts = counts[batch["lang"][0].as_py()]
        for buckets in _hash_letter_ngrams(letters):
            lang_counts[:_NUM_BUCKETS] += np.bincount(buckets, minlength=_NUM_BUCKETS)
        np.add.at(
            lang_counts[_NUM_BUCKETS:],
            letters.scripts[letters.word_starts],
            letters.word_ends - letters.word_starts,
        )
        if len(counts) == _MAX_BUFFERED_LANGUAGES:
            yield flush_language()
    while counts:
        yield flush_language()


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.StructArray:
    words = _Words.of(texts)
    num_languages = len(model.languages)
    counts = words.counts
    starts = words.starts
    ends = words.ends
    score_func = partial(model.score_words, words)
    block = _SCORES_HELD // max(num_languages, 64) + 1
    blocks = np.array_split(np.arange(len(starts)), len(starts) // block + 1)
    if len(starts) * num_languages <= _SCORES_HELD:
        score_func = partial(np.hstack([*map(score_func, blocks)]).take, axis=1)
    states = viterbi(score_func, counts, switch_penalty, block)
    text_ids = arrays.lengths_to_segment_ids(counts)

    votes = np.bincount(
        text_ids * num_languages + states, minlength=len(texts) * num_languages
    ).reshape(len(texts), -1)
    predictions = votes.argmax(axis=1)
    matches_prediction = states == predictions[text_ids]
    offsets = arrays.lengths_to_offsets(counts)
    log_likelihoods = np.zeros((num_languages, len(texts)))
    for indices in blocks:
        run_starts = np.flatnonzero(arrays.mark_run_starts(text_ids[indices]))
        log_likelihoods[:, text_ids[indices[run_starts]]] += np.add.reduceat(
            score_func(indices) * matches_prediction[indices], run_starts, 1, float
        )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    posterior = odds[predictions, np.arange(len(texts))] / odds.sum(axis=0)

    names = np.array(model.languages, object)
    is_known = names != UNDETERMINED
    run_starts = arrays.mark_run_starts(text_ids, states)
    first_words = np.flatnonzero(run_starts & is_known[states])
    last_words = np.flatnonzero(np.roll(run_starts, -1) & is_known[states])
    spans = arrays.to_struct_array(
        start=starts[first_words],
        end=ends[last_words],
        lang=pa.array(names[states[first_words]], pa.string()),
    )
    return arrays.to_struct_array(
        lang_pred=pa.array(
            np.where(counts > 0, names[predictions], UNDETERMINED), pa.string()
        ),
        score=is_known[predictions]
        * posterior
        * votes.max(axis=1)
        / np.maximum(counts, 1),
        lang_spans=arrays.to_list_array(np.searchsorted(first_words, offsets), spans),
    )
