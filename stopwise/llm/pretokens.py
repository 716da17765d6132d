"""Vectorized pre-tokenization for byte-level BPE. Merges never cross a pre-token boundary."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm.batches import to_binary_array, flatten_text_bytes, concat_ranges

# Each match of this pattern is a pre-token: contractions, letters, digits, other symbols and whitespace.
# Boundaries are derived from the classes of adjacent characters, which is several times faster than the regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"

_MARK, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = range(0xD800, 0xE000)


def char_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    code_points = np.delete(np.arange(0x110000, dtype="<u4"), _SURROGATES)
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(char_start_mask(data)), len(data))
    ).view(pa.string())
    classes = np.full(0x110000, _MARK, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    # Arrow treats the four information separators as whitespace, but SPLIT_PATTERN does not.
    classes[0x1C:0x20] = _MARK
    return classes


@dataclass(frozen=True)
class Splitter:
    """Pre-tokenizer for SPLIT_PATTERN. Special tokens stay intact, and the text on each side is split independently."""

    classes: np.ndarray
    specials: tuple[bytes, ...]

    @classmethod
    def knowing(cls, special_tokens: Sequence[bytes] = ()) -> "Splitter":
        return cls(
            _character_classes(), tuple(sorted(special_tokens, key=len, reverse=True))
        )

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        classes = self.classes[:256].take(data)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        code_points = np.frombuffer(
            data[concat_ranges(lead_offsets, widths)]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        classes[concat_ranges(lead_offsets, widths)] = np.repeat(
            self.classes[code_points], widths
        )
        return classes

    def _special_spans(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pattern = re.compile(b"|".join(map(re.escape, self.specials)))
        text = data.data
        if not self.specials or not pattern.search(text):
            return np.zeros((0, 2), np.int64)
        spans = (
            match.span()
            for start, end in zip(bounds, bounds[1:])
            for match in pattern.finditer(text, start, end)
        )
        return np.array(list(spans), np.int64).reshape(-1, 2)

    def _boundaries(self, data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts, given a mask of the boundaries between texts."""
        classes = self._byte_classes(data)
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run if text follows. A plain space is prepended to that text.
        last_spaces = np.flatnonzero(
            (classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
        )
        is_start[last_spaces[data[last_spaces] == 0x20] + 1] = False
        for _ in range(2):
            last_spaces -= ~char_start_mask(data[last_spaces])
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[data[matches + offset] == contraction[offset]]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return is_start

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat binary array of pre-tokens and each text's offset into it. Nulls are treated as empty."""
        data, bounds = flatten_text_bytes(texts)
        special_spans = self._special_spans(data, bounds)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[bounds] = is_text_boundary[special_spans] = True
        is_start = self._boundaries(data, is_text_boundary)
        is_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        offsets = np.flatnonzero(is_start)
        return to_binary_array(data, offsets), np.searchsorted(offsets, bounds)
