"""Pre-tokenization: split text into words, whose boundaries BPE merges never cross."""

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from panelytics.llm.batches import iter_values

# The standard byte-level BPE pattern: English contractions; runs of letters, digits or symbols
# with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
_SIGN, _LETTER, _DIGIT, _SPACE = range(4)
# This is a word boundary in any context, so long texts can be safely chunked here.
_SAFE_BOUNDARY_PATTERN = re.compile(r"\w(?=[ \n])")
_PIECE_LENGTH = 1 << 18


class PreTokenizer:
    """Splits text into the matches of a regex pattern.

    Custom patterns use the regex engine. The default pattern has an equivalent vectorized fast
    path that splits where the character class changes and is several times faster.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._kinds = _build_char_class_table() if pattern == SPLIT_PATTERN else None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words, and each text's start offset plus a final end offset.

        Texts and words are UTF-8 bytes. Invalid UTF-8 is replaced with U+FFFD.
        """
        word_arrays = [pa.array([], pa.binary())]
        offsets = [0]
        for text_bytes in iter_values(texts):
            text_word_arrays = list(self._words(text_bytes.decode(errors="replace")))
            word_arrays += text_word_arrays
            offsets.append(offsets[-1] + sum(map(len, text_word_arrays)))
        return pa.concat_arrays(word_arrays), np.array(offsets)

    def _words(self, text: str) -> Iterator[pa.Array]:
        if self._kinds is None:
            yield pa.array(
                (match[0] for match in self._pattern.finditer(text)), pa.binary()
            )
            return
        start = 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + _PIECE_LENGTH)
            stop = boundary.end() if boundary else len(text)
            yield self._words_by_kind(text[start:stop])
            start = stop

    def _words_by_kind(self, text: str) -> pa.Array:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        char_classes = self._kinds.take(code_points)
        is_boundary = np.ones(len(text) + 1, bool)
        # A plain space attaches to the next word; whitespace before a word splits off its last char.
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE)
        for contraction in _CONTRACTION_PATTERN.finditer(text):
            if is_boundary[contraction.start()]:
                is_boundary[contraction.start() + 1], is_boundary[contraction.end()] = (
                    False,
                    True,
                )

        text_bytes, (offsets,) = text.encode(), is_boundary.nonzero()
        if len(text_bytes) > len(text):
            is_first_byte = np.frombuffer(text_bytes + b" ", np.uint8) >> 6 != 0b10
            offsets = is_first_byte.nonzero()[0][offsets]
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(text_bytes),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_char_class_table() -> np.ndarray:
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = np.full(len(all_chars), _SIGN, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _DIGIT: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
