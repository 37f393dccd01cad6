"""Licence scanning as an exact containment join between blocks of text and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words
are sorted by block frequency across the corpus, rarest first. Three filters select the candidate
pairs to verify, with no false negatives (Xiao et al., WWW 2008):

- prefix: the block must contain at least one of the template's rarest words;
- length: the block must contain at least as many vocabulary words as the required overlap;
- position: at least that many must remain in the block, counting from the first shared word.

The templates are the small side of the join and ship in the task closure, so no text is shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.arrays import (
    chunks,
    group_offsets,
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    sorted_distinct,
    struct_array,
)
from stocktake.llm.columns import chunked_udf, text_or_empty, with_struct_fields
from stocktake.llm.license_templates import TEMPLATES, LicenseTemplate
from stocktake.llm.words import WordSpans, alphanumeric, lookup_vocabulary_ids

MAX_TEMPLATE_WORDS = 1_000_000

_RESULT_TYPE = (
    "n_words long,"
    " matches array<struct<word: long, label: string, verbatim: boolean, containment: double>>"
)


class _SlidingBlocks:
    """Texts split into overlapping blocks of ``2 * stride`` words that start every `stride` words.

    Out-of-vocabulary words cannot match any template and are omitted. `members` holds the sorted,
    distinct values of ``block * len(vocabulary) + token``.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array, stride: int):
        self.words = words = WordSpans(texts, alphanumeric)
        self.tokens = lookup_vocabulary_ids(vocabulary, words.values())
        block_counts = -(-words.counts // stride)
        self.first_words = (
            np.repeat(words.offsets[:-1], block_counts)
            + concat_ranges(0, block_counts) * stride
        )
        known_positions = np.flatnonzero(self.tokens >= 0)
        text_ids = words.text_of(known_positions)
        block_in_text = (known_positions - words.offsets[text_ids]) // stride
        block_ids = lengths_to_offsets(block_counts)[text_ids] + block_in_text
        block_keys = block_ids * len(vocabulary) + self.tokens[known_positions]
        previous_block_keys = block_keys[block_in_text > 0] - len(vocabulary)
        self.members = sorted_distinct(
            np.concatenate([block_keys, previous_block_keys])
        )


def _sort_vocabulary_by_frequency(
    docs: DataFrame, vocabulary: pa.Array, stride: int
) -> pa.Array:
    """Sort the vocabulary by the number of blocks in `docs` that contain each word, rarest first."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in chunks(batch["text"]):
                tokens = _SlidingBlocks(texts, vocabulary, stride).members % len(
                    vocabulary
                )
                counts += np.bincount(tokens, minlength=len(vocabulary))
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "blocks": counts[counts > 0]}
        )

    totals = (
        docs.select(text_or_empty().alias("text"))
        .mapInArrow(count_blocks, "token long, blocks long")
        .groupBy("token")
        .agg(F.sum("blocks").alias("blocks"))
        .toArrow()
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    frequencies[totals["token"].to_numpy()] = totals["blocks"].to_numpy()
    return vocabulary.take(np.argsort(frequencies, kind="stable"))


def _tokenize_templates(templates: Sequence[LicenseTemplate]) -> WordSpans:
    return WordSpans(
        pa.array([template.text for template in templates], pa.string()), alphanumeric
    )


class _TemplateIndex:
    """Templates stored as sorted token sets, with an inverted index on their prefixes."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        share: Fraction,
        stride: int,
    ):
        self.vocabulary, self.stride = vocabulary, stride
        self.labels = pa.array([template.label for template in templates], pa.string())
        self.verbatim = np.array([template.verbatim for template in templates])
        words = _tokenize_templates(templates)
        tokens = lookup_vocabulary_ids(vocabulary, words.values())
        self.wordings = np.split(tokens, words.offsets[1:-1])

        members = sorted_distinct(segment_ids(words.counts) * len(vocabulary) + tokens)
        template_ids, self.tokens = np.divmod(members, len(vocabulary))
        self.sizes = np.bincount(template_ids)
        self.starts = lengths_to_offsets(self.sizes)[:-1]
        min_overlaps = [math.ceil(share * size) for size in self.sizes.tolist()]
        self.needed = np.where(self.verbatim, self.sizes, min_overlaps)

        prefixes = concat_ranges(self.starts, self.sizes - self.needed + 1)
        prefixes = prefixes[np.argsort(self.tokens[prefixes], kind="stable")]
        self.postings = template_ids[prefixes]
        self.posting_offsets = group_offsets(self.tokens[prefixes], len(vocabulary))

    def _candidates(self, blocks: _SlidingBlocks) -> tuple[np.ndarray, np.ndarray]:
        """Return the (block, template) pairs that pass the prefix, length and positional filters."""
        block_ids, tokens = np.divmod(blocks.members, len(self.vocabulary))
        block_offsets = group_offsets(block_ids, len(blocks.first_words))
        posting_counts = np.diff(self.posting_offsets)[tokens]
        member_idx = segment_ids(posting_counts)
        template_ids = self.postings[
            concat_ranges(self.posting_offsets[tokens], posting_counts)
        ]

        length_mask = (
            np.diff(block_offsets)[block_ids[member_idx]] >= self.needed[template_ids]
        )
        member_idx = member_idx[length_mask]
        template_ids = template_ids[length_mask]
        position_mask = (
            block_offsets[block_ids[member_idx] + 1] - member_idx
            >= self.needed[template_ids]
        )
        pair_keys = (block_ids[member_idx] * len(self.sizes) + template_ids)[
            position_mask
        ]
        return np.divmod(sorted_distinct(pair_keys), len(self.sizes))

    def _overlaps(
        self, blocks: _SlidingBlocks, block_ids: np.ndarray, template_ids: np.ndarray
    ) -> np.ndarray:
        pair_ids = segment_ids(self.sizes[template_ids])
        tokens = self.tokens[
            concat_ranges(self.starts[template_ids], self.sizes[template_ids])
        ]
        lookup_keys = block_ids[pair_ids] * len(self.vocabulary) + tokens
        nearest_keys = blocks.members.take(
            np.searchsorted(blocks.members, lookup_keys), mode="clip"
        )
        return np.bincount(
            pair_ids[nearest_keys == lookup_keys], minlength=len(block_ids)
        )

    def _verbatim_starts(
        self, blocks: _SlidingBlocks, block_starts: np.ndarray, template_id: int
    ) -> np.ndarray:
        """Return the positions in the first half of each given block where an exact match starts."""
        phrase = self.wordings[template_id]
        n_starts = (
            blocks.words.offsets[blocks.words.text_of(block_starts) + 1]
            - block_starts
            - len(phrase)
            + 1
        )
        starts = concat_ranges(block_starts, np.clip(n_starts, 0, self.stride))
        for offset, token in enumerate(phrase):
            starts = starts[blocks.tokens[starts + offset] == token]
        return starts

    def match_templates(self, texts: pa.Array) -> pa.Array:
        blocks = _SlidingBlocks(texts, self.vocabulary, self.stride)
        block_ids, template_ids = self._candidates(blocks)
        overlaps = self._overlaps(blocks, block_ids, template_ids)
        joined = np.column_stack(
            [blocks.first_words[block_ids], template_ids, overlaps]
        )
        joined = joined[overlaps >= self.needed[template_ids]]

        is_verbatim = self.verbatim[joined[:, 1]]
        match_arrays = [joined[~is_verbatim]]
        for template_id in sorted_distinct(joined[is_verbatim, 1]):
            starts = self._verbatim_starts(
                blocks, joined[joined[:, 1] == template_id, 0], template_id
            )
            match_arrays.append(
                np.column_stack(
                    np.broadcast_arrays(starts, template_id, self.sizes[template_id])
                )
            )
        word_positions, template_ids, overlaps = np.unique(
            np.concatenate(match_arrays), axis=0
        ).T

        text_ids = blocks.words.text_of(word_positions)
        matches = struct_array(
            word=word_positions - blocks.words.offsets[text_ids],
            label=self.labels.take(template_ids),
            verbatim=self.verbatim[template_ids],
            containment=overlaps / self.sizes[template_ids],
        )
        matches_by_text = list_array(matches, group_offsets(text_ids, len(texts)))
        return struct_array(n_words=blocks.words.counts, matches=matches_by_text)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.9,
    block_words: int = 48,
) -> DataFrame:
    """Scan each row's full `text` for the templates and add `n_words` and `matches` columns.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Blocks of
    `block_words` words overlap by half, so a phrase always fits within one block regardless of
    line wrapping. Templates must not be longer than half a block.

    Each match has the template's `label`, the fraction of its distinct words found in the block
    (`containment`, at least `threshold`) and the zero-based index of the block's first `word`. A
    verbatim template produces one match per occurrence, with its start position as `word`. Matches
    are sorted by `word`, then by template order.

    A null or empty text has no words and no matches. All rows are kept, including duplicates.
    Existing `n_words` and `matches` columns are overwritten, and other columns are preserved.
    """
    stride = block_words // 2
    words = _tokenize_templates(templates)
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not templates or not 1 <= words.counts.min() <= words.counts.max() <= stride:
        raise ValueError(f"there must be templates, each of 1 to {stride} words")
    if len(words) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan with at most {MAX_TEMPLATE_WORDS} template words at a time"
        )
    vocabulary = _sort_vocabulary_by_frequency(docs, words.values().unique(), stride)
    index = _TemplateIndex(templates, vocabulary, Fraction(str(threshold)), stride)
    return with_struct_fields(
        docs, chunked_udf(index.match_templates, _RESULT_TYPE)(text_or_empty())
    )
