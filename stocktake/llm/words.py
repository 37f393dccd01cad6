"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktake.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

WordRule = Callable[[np.ndarray], np.ndarray]

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def non_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating only ASCII whitespace as a delimiter."""
    return (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, matching 0-9, a-z and any non-ASCII byte."""
    return (
        _in_char_range(data, "0", "9") | _in_char_range(data, "a", "z") | (data > 0x7F)
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return _mix64(
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths) + lengths.view(np.uint64) * _GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, num_extra_blocks)
    offsets = concat_ranges(1, num_extra_blocks) << 3
    block_hashes = _mix64(
        hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
        + offsets.view(np.uint64)
    )
    np.add.at(hashes, span_ids, block_hashes)
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of `hashes`."""
    ngram_hashes = hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _GOLDEN_GAMMA
        ngram_hashes[:-offset] += hashes[offset:]
    return _mix64(ngram_hashes)


class WordSpans:
    """Byte spans of the words in a batch of texts. A null text has no words.

    `data` holds the concatenated, newline-terminated texts, which start at `text_offsets`. A-Z is
    lowercased unless `keep_case` is set. Word i is ``data[starts[i]:ends[i]]``, and text t has
    `counts[t]` words starting at word index `offsets[t]`.
    """

    def __init__(self, texts: pa.Array, rule: WordRule, keep_case: bool = False):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.text_offsets = flatten_bytes(
            terminated if keep_case else pc.ascii_lower(terminated)
        )
        self._edges = np.flatnonzero(np.diff(rule(self.data), prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.BinaryArray:
        gaps_and_words = binary_array(self.data, np.concatenate([[0], self._edges]))
        return gaps_and_words.take(np.arange(1, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def lookup_vocabulary_ids(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
