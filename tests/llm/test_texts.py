import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from folkscope.llm import arrays
from folkscope.llm.calibration import Calibration, sigmoid
from folkscope.llm.texts import TextBuffer, slice_by_bytes
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\t\0é😀", max_size=40), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    buffer = TextBuffer(pa.array(texts, pa.string()))
    words = [
        word.decode() for word in buffer.cut(buffer.words.starts, buffer.words.ends)
    ]
    assert words == [word for text in texts for word in split_words(text)]
    assert buffer.words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, buffer.word_hashes)))
        == len(set(words))
        == len(set(buffer.word_hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * 100] + [
        "a" * position + "b" + "a" * (99 - position) for position in range(100)
    ]
    assert len(set(TextBuffer(pa.array([" ".join(words)])).word_hashes)) == len(words)


def test_slices_cover_every_row_exactly_once():
    slices = list(
        slice_by_bytes(pa.array(["x" * 50, None, "", "y" * 500, "z"]), slice_bytes=60)
    )
    assert len(slices) > 1 and [
        row for row_slice in slices for row in range(5)[row_slice]
    ] == [0, 1, 2, 3, 4]


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8))
def test_merged_spans_preserve_coverage_and_are_disjoint_and_non_adjacent(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged = arrays.merge_spans(starts, starts + lengths)
    assert set(np.flatnonzero(arrays.within_spans(np.arange(40), *merged))) == set(
        arrays.concat_ranges(starts, lengths)
    )
    assert (merged[0][1:] > merged[1][:-1]).all()


def test_calibration_corrects_overconfidence_and_uses_defaults_for_empty_input():
    np_rng = np.random.default_rng(0)
    margins = np_rng.normal(0, 8, 20_000)
    fitted = Calibration.fit(
        margins, np_rng.random(len(margins)) < sigmoid(margins / 4 + 1)
    )
    assert abs(fitted.slope - 0.25) < 0.02 and abs(fitted.intercept - 1) < 0.1
    assert Calibration.fit(np.zeros(0), np.zeros(0)) == Calibration()
