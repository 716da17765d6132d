import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm.batches import slice_by_weight
from stopwise.llm.words import Words, window_hashes
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none()
    | st.text("ab \t\n\x00\x1cé\u00a0", max_size=30)
    | st.text("ab", min_size=60, max_size=80)
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_text_and_hashes_whole_words(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 14))
@settings(deadline=None)
def test_window_hashes_match_only_for_equal_windows(sequence, length):
    hashes = window_hashes(Words.of(pa.array([" ".join(sequence)])).hashes(), length)
    windows = [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_weight(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
