r"""Vectorized pre-tokenization of text batches, equivalent to the byte-level tokenizer pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on a few surrounding characters, so all boundaries are computed at
once. Letters and numbers are classified with Arrow's tables, which match the Unicode version of
the ``tokenizers`` library; Python's tables are older and those of ``regex`` are newer.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode's White_Space property.
_WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
# All letters and numbers are in the first four Unicode planes.
_PLANES_END = 0x40000


class PreTokenizer:
    """Splits texts into words, always treating each of ``added_tokens`` as a separate word."""

    def __init__(self, added_tokens: Iterable[str]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_token = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        code_points = np.r_[:0xD800, 0xE000:_PLANES_END]
        characters = pa.array(list(map(chr, code_points.tolist())))
        self._kinds = np.full(_PLANES_END, _OTHER, np.uint8)
        self._kinds[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _LETTER
        self._kinds[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _NUMBER
        self._kinds[_WHITE_SPACE] = _SPACE

    def cut(self, texts: list[str]) -> pa.ListArray:
        """Split each text into a list of UTF-8 encoded words."""
        joined = "".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        added_spans = [
            (start + match.start(), start + match.end())
            for text, start in zip(texts, text_starts.tolist())
            for match in self._added_token.finditer(text)
        ]
        forced_splits = np.zeros(len(joined) + 1, bool)
        forced_splits[text_starts] = forced_splits[np.array(added_spans, np.int64)] = (
            True
        )
        splits = self._cuts(
            np.frombuffer(f"{joined}.".encode("utf-32-le"), np.uint32), forced_splits
        )
        for start, end in added_spans:
            splits[start + 1 : end] = False

        encoded = np.frombuffer(f"{joined}.".encode(), np.uint8)
        byte_splits = np.zeros(len(encoded), bool)
        byte_splits[encoded & 0xC0 != 0x80] = splits
        offsets = np.flatnonzero(byte_splits).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded)]
        words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        list_offsets = np.flatnonzero(splits).searchsorted(text_starts).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, words)

    def _cuts(self, code_points: np.ndarray, forced_splits: np.ndarray) -> np.ndarray:
        """Return a mask of the code points that start a word; no word crosses ``forced_splits``."""
        chunks = np.array_split(code_points, len(code_points) // 2**18 + 1)
        char_classes = np.concatenate(
            [self._kinds.take(chunk, mode="clip") for chunk in chunks]
        )
        splits = forced_splits.copy()
        splits[1:] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word; a plain space joins that word.
        last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~forced_splits[1:]
        )
        splits[:-1] |= last_space
        splits[1:] &= ~(last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(splits & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(letter))
                    & ~forced_splits[matches + i]
                ]
            splits[matches + 1], splits[matches + 1 + len(suffix)] = False, True
        return splits
