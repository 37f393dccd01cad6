"""Extract language-independent features from each line of a text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stocktake.llm.arrays import segment_ids, run_start_mask
from stocktake.llm.words import WordSpans, hash_ngrams, non_blank

# Byte classes whose proportions are used as features. Unlisted bytes count as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "enclosing": b"\"'()-",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_INDEX = {name: index for index, name in enumerate(_BYTE_CLASSES)}
_CLASS_BY_LISTED_BYTE = {
    byte: _CLASS_INDEX[name]
    for name, members in _BYTE_CLASSES.items()
    for byte in members
}
_BYTE_CLASS_LOOKUP = np.array(
    [_CLASS_BY_LISTED_BYTE.get(byte, _CLASS_INDEX["symbol"]) for byte in range(256)],
    np.uint8,
)

FEATURES = (
    *_BYTE_CLASSES,
    "length",
    "share_of_text",
    "brevity",
    "word_length",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "opens_with_capital",
    "ends_with_stop",
)


class LineFeatures(NamedTuple):
    """Features of non-blank lines. The lines of text t span `offsets[t]` to `offsets[t + 1]`."""

    offsets: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray


def _count_duplicates_per_group(
    hashes: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the duplicate hashes in each group, excluding first occurrences."""
    group_bits = np.uint64(max(n_groups, 1).bit_length())
    hash_bits = np.uint64(64) - group_bits
    keys = np.sort((group_ids.view(np.uint64) << hash_bits) | (hashes >> group_bits))
    return np.bincount(
        (keys[~run_start_mask(keys)] >> hash_bits).view(np.int64), minlength=n_groups
    )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return each non-blank line's zero-based number within its text, byte size and `FEATURES`."""
    words = WordSpans(texts, non_blank, keep_case=True)
    byte_classes = _BYTE_CLASS_LOOKUP.take(words.data)
    n_classes = len(_BYTE_CLASSES)
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    bin_ids = np.repeat(
        np.arange(len(line_offsets) - 1) * n_classes, np.diff(line_offsets)
    )
    bin_ids += byte_classes
    class_counts = np.bincount(
        bin_ids, minlength=(len(line_offsets) - 1) * n_classes
    ).reshape(-1, n_classes)
    class_counts[:, _CLASS_INDEX["blank"]] -= 1

    first_words = np.searchsorted(words.starts, line_offsets)
    non_blank_idx = np.flatnonzero(np.diff(first_words))
    start = first_words[non_blank_idx]
    end = first_words[non_blank_idx + 1]
    class_counts = class_counts[non_blank_idx]
    word_counts = end - start
    sizes = class_counts.sum(axis=1)
    first_lines = np.searchsorted(line_offsets, words.text_offsets)
    offsets = np.searchsorted(non_blank_idx, first_lines)

    hashes = words.hashes()
    line_ids = segment_ids(word_counts)
    text_ids = segment_ids(np.diff(offsets))
    repeats_previous = ~run_start_mask(hashes) & ~run_start_mask(line_ids)
    features = np.column_stack(
        [
            np.sqrt(class_counts / sizes[:, None]),
            np.minimum(np.log(sizes) / 8, 1),
            sizes / np.bincount(text_ids, sizes)[text_ids],
            1 / word_counts,
            np.minimum(
                np.log((sizes - class_counts[:, _CLASS_INDEX["blank"]]) / word_counts)
                / 4,
                1,
            ),
            _count_duplicates_per_group(hashes, line_ids, len(non_blank_idx))
            / word_counts,
            np.bincount(line_ids[repeats_previous], minlength=len(non_blank_idx))
            / np.maximum(word_counts - 1, 1),
            _count_duplicates_per_group(
                hash_ngrams(hashes, 3), line_ids, len(non_blank_idx)
            )
            / word_counts,
            byte_classes[words.starts[start]] == _CLASS_INDEX["upper"],
            byte_classes[words.ends[end - 1] - 1] == _CLASS_INDEX["stop"],
        ]
    )
    return LineFeatures(
        offsets,
        non_blank_idx - first_lines[text_ids],
        sizes,
        features.astype(np.float32),
    )
