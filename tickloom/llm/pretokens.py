"""Pre-tokenization: split texts into the words within which byte-level BPE merges are applied.

This is a vectorized implementation of the standard split pattern, based on the character class of each byte::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.arrays import binary_array, flatten_bytes

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _character_class(code_point: int) -> int:
    """Classify a code point by probing the tokenizers library, as Python may use a different Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _SPACE


class WordSplitter:
    """Pre-tokenizer for valid UTF-8. A special token is always a separate word and terminates the preceding text."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._ascii_classes = bytes(
            _character_class(byte) if byte < 128 else _UNKNOWN for byte in range(256)
        )
        self._wide_classes: dict[int, int] = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, in order, and the word count of each text."""
        data, offsets = flatten_bytes(texts)
        raw, size = data.tobytes() + bytes(4), len(data)
        padded = np.frombuffer(raw, np.uint8)
        classes = self._classes(raw)
        special_spans = self._special_spans(raw, offsets)
        is_hard_boundary = np.zeros(len(raw), bool)
        is_hard_boundary[offsets] = True
        is_hard_boundary[[boundary for span in special_spans for boundary in span]] = (
            True
        )
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word, and attach it to that word if it is a space.
        is_whitespace = classes == _SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:]
        )
        is_word_start[last_whitespace + 1] = padded[last_whitespace] != ord(" ")
        for _ in range(2):
            last_whitespace -= (padded[last_whitespace] & 0xC0) == 0x80
        is_word_start[last_whitespace] = True

        apostrophes = np.flatnonzero(is_word_start & (padded == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for byte_offset, byte in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + byte_offset] == byte)
                    & ~is_hard_boundary[matches + byte_offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, stop in special_spans:
            is_word_start[start + 1 : stop] = False
        word_offsets = np.flatnonzero(is_word_start[: size + 1])
        return binary_array(data, word_offsets), np.diff(
            np.searchsorted(word_offsets, offsets)
        )

    def _classes(self, raw: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(raw, np.uint8)
        classes = np.frombuffer(raw.translate(self._ascii_classes), np.uint8).copy()
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = (
            2
            + (data[lead_positions] >= 0xE0).astype(int)
            + (data[lead_positions] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_positions[widths == width]
            code_points = data[starts].astype(np.int32) & (0x7F >> width)
            for byte_offset in range(1, width):
                code_points = code_points << 6 | data[starts + byte_offset] & 0x3F
            distinct, inverse = np.unique(code_points, return_inverse=True)
            for code_point in set(distinct.tolist()) - self._wide_classes.keys():
                self._wide_classes[code_point] = _character_class(code_point)
            char_classes = np.array(
                [self._wide_classes[code_point] for code_point in distinct.tolist()],
                np.uint8,
            )[inverse]
            for byte_offset in range(width):
                classes[starts + byte_offset] = char_classes
        return classes

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if not (self._specials and self._specials.search(raw)):
            return []
        text_bounds = zip(offsets.tolist(), offsets[1:].tolist())
        return [
            match.span()
            for start, stop in text_bounds
            for match in self._specials.finditer(raw, start, stop)
        ]
