"""Vectorized pre-tokenization of text batches for byte-level BPE.

The result is equivalent to repeatedly matching `SPLIT_PATTERN`. Whether a match starts at a given
character depends only on nearby characters, so all starts can be found with array comparisons.
"""

import sys

import numpy as np
import pyarrow as pa
import regex

from stocktake.llm.arrays import binary_array, flatten_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


class PreTokenizer:
    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        classes = np.full(len(code_points), _OTHER, np.uint8)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_BLANK, r"\s+"),
        ):
            for match in regex.finditer(pattern, characters):
                classes[match.start() : match.end()] = char_class
        self._ascii_classes = classes[:256].copy()
        self._range_ends = np.flatnonzero(np.diff(classes, append=-1))
        self._range_classes = classes[self._range_ends]

    def _classes(
        self, data: np.ndarray, char_offsets: np.ndarray, lead_bytes: np.ndarray
    ) -> np.ndarray:
        """Return the class of each character, given its byte offset and UTF-8 lead byte."""
        classes = self._ascii_classes.take(lead_bytes)
        multibyte_idx = np.flatnonzero(lead_bytes >= 0xC0)
        multibyte_leads = lead_bytes[multibyte_idx].astype(np.int64)
        n_continuation = 1 + (multibyte_leads >= 0xE0) + (multibyte_leads >= 0xF0)
        code_points = multibyte_leads & (0x3F >> n_continuation)
        for offset in (1, 2, 3):
            low_bits = (
                data.take(char_offsets[multibyte_idx] + offset, mode="clip") & 0x3F
            )
            code_points = np.where(
                offset <= n_continuation, code_points << 6 | low_bits, code_points
            )
        range_idx = np.searchsorted(self._range_ends, code_points)
        classes[multibyte_idx] = self._range_classes.take(range_idx, mode="clip")
        return classes

    def split(
        self, texts: pa.Array, skip_split: np.ndarray | None = None
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the per-text offsets into them.

        Texts for which `skip_split` is true are not split.
        """
        data, text_offsets = flatten_bytes(texts)
        is_lead_byte = np.append(data & 0xC0 != 0x80, True)
        is_lead_byte[text_offsets] = True
        char_offsets = np.flatnonzero(is_lead_byte)
        lead_bytes = data[char_offsets[:-1]]
        classes = self._classes(data, char_offsets, lead_bytes)
        text_starts = np.searchsorted(char_offsets, text_offsets)
        is_text_start = np.zeros(len(char_offsets), bool)
        is_text_start[text_starts] = True

        # Each run of one character class is a match, including one leading space. A whitespace run
        # followed by non-whitespace is split before its last character.
        is_token_start = is_text_start.copy()
        class_changes = classes[1:] != classes[:-1]
        is_token_start[1:-1] |= class_changes & (lead_bytes[:-1] != ord(" "))
        is_token_start[:-2] |= (
            class_changes & (classes[:-1] == _BLANK) & ~is_text_start[1:-1]
        )

        apostrophes = np.flatnonzero(is_token_start[:-1] & (lead_bytes == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[lead_bytes[matches + offset] == letter]
            is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        if skip_split is not None and skip_split.any():
            is_token_start[:-1] &= is_text_start[:-1] | ~np.repeat(
                skip_split, np.diff(text_starts)
            )
        token_offsets = char_offsets.compress(is_token_start)
        return binary_array(data, token_offsets), np.searchsorted(
            token_offsets, text_offsets
        )


def dictionary_encode_words(
    arrays: list[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary of words in first-seen order, and each array's indices into it."""
    encoded = pa.chunked_array(arrays, pa.binary()).dictionary_encode()
    non_empty = [chunk for chunk in encoded.chunks if len(chunk)]
    indices = (chunk.indices.to_numpy() for chunk in non_empty)
    dictionary = non_empty[-1].dictionary if non_empty else pa.array([], pa.binary())
    return dictionary, [
        next(indices) if len(array) else np.zeros(0, np.int32) for array in arrays
    ]
