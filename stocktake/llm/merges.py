"""Parse a byte-level BPE vocabulary and encode words by applying merges in rank order."""

import base64
import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from stocktake.llm.arrays import (
    chunks,
    flatten_bytes,
    group_offsets,
    list_array,
    concat_ranges,
    run_start_mask,
)
from stocktake.llm.words import lookup_vocabulary_ids

# Exclusive upper bound on token ids. The vocabulary is shipped to every executor.
MAX_TOKENS = 1 << 21

# Words up to this length use the vectorized merge, whose cost is quadratic in word length.
_SHORT_WORD_BYTES = 48


def parse_ranks(text: str) -> dict[bytes, int]:
    """Parse the contents of a ``.tiktoken`` file: one Base64-encoded token and its rank per line."""
    fields = text.split()
    return dict(
        zip(map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True)
    )


def build_token_table(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    """Return an array of token bytes indexed by token id, with nulls for unused ids."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    if (
        len(tokens_by_id) < len(ranks)
        or not 0 <= min(tokens_by_id) <= max(tokens_by_id) < MAX_TOKENS
    ):
        raise ValueError(f"ranks must be distinct and lie from 0 to below {MAX_TOKENS}")
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())


class Merger:
    """BPE word encoder. A word in the vocabulary maps directly to its token. Other words are split
    into bytes, and adjacent pairs are merged (lowest rank, then leftmost) until no merge applies.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._tokens = build_token_table(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = [
            (ranks[token[:split]] * MAX_TOKENS + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pair_keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(pair_keys.copy())
        self._merged = np.append(merged_ids, MAX_TOKENS)
        self._merged_by_pair: dict[int, int] = {}

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        encoded = [self._encode_chunk(chunk) for chunk in chunks(words)]
        return (
            pa.concat_arrays(encoded) if encoded else pa.array([], pa.list_(pa.int32()))
        )

    def _encode_chunk(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        vocab_ids = lookup_vocabulary_ids(self._tokens, words)
        is_long = lengths > _SHORT_WORD_BYTES
        short_idx = np.flatnonzero((vocab_ids < 0) & ~is_long)
        ids = self._byte_ids[
            data[concat_ranges(offsets[short_idx], lengths[short_idx])]
        ]
        encoded = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0])]
        encoded += self._merge_side_by_side(
            np.repeat(short_idx, lengths[short_idx]), ids
        )
        for word_idx in np.flatnonzero((vocab_ids < 0) & is_long):
            ids = self._merge_long(
                self._byte_ids[data[offsets[word_idx] : offsets[word_idx + 1]]]
            )
            encoded.append((np.full(len(ids), word_idx), ids))
        word_idx, ids = map(np.concatenate, zip(*encoded))
        order = np.argsort(word_idx, kind="stable")
        return list_array(
            ids[order].astype(np.int32), group_offsets(word_idx[order], len(words))
        )

    def _merged_with_next(self, ids: np.ndarray) -> np.ndarray:
        """Return the id of each token merged with the next, or `MAX_TOKENS` if they cannot merge."""
        positions = self._pairs.get_indexer(ids[:-1] * MAX_TOKENS + ids[1:])
        return self._merged[np.append(positions, -1)]

    def _merge_side_by_side(self, word_idx: np.ndarray, ids: np.ndarray) -> list[tuple]:
        """Apply one merge per word in each vectorized step, moving finished words to the result."""
        encoded = []
        while len(ids):
            starts = np.flatnonzero(run_start_mask(word_idx))
            lengths = np.diff(starts, append=len(ids))
            merged_ids = self._merged_with_next(ids)
            merged_ids[starts[1:] - 1] = MAX_TOKENS
            min_ranks = np.repeat(np.minimum.reduceat(merged_ids, starts), lengths)
            is_active = min_ranks < MAX_TOKENS
            encoded.append((word_idx[~is_active], ids[~is_active]))
            merge_idx = np.flatnonzero(is_active & (merged_ids == min_ranks))
            merge_idx = merge_idx[run_start_mask(word_idx[merge_idx])]
            ids[merge_idx], is_active[merge_idx + 1] = merged_ids[merge_idx], False
            word_idx = word_idx.compress(is_active)
            ids = ids.compress(is_active)
        return encoded

    def _merge_long(self, byte_ids: np.ndarray) -> np.ndarray:
        """Encode a single word in O(n log n) time using a heap of candidate merges."""
        if not self._merged_by_pair:
            self._merged_by_pair = dict(
                zip(self._pairs.tolist(), self._merged.tolist())
            )
        size, ids = len(byte_ids), byte_ids.tolist()
        candidates = self._merged_with_next(byte_ids).tolist()
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            (token, pos) for pos, token in enumerate(candidates) if token < MAX_TOKENS
        )

        def update_candidate(pos: int) -> None:
            pair_key = (
                ids[pos] * MAX_TOKENS + ids[next_pos[pos]]
                if next_pos[pos] < size
                else None
            )
            candidates[pos] = self._merged_by_pair.get(pair_key)
            if candidates[pos] is not None:
                heapq.heappush(heap, (candidates[pos], pos))

        while heap:
            token, pos = heapq.heappop(heap)
            if candidates[pos] == token:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos], candidates[right_pos] = token, None, None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                update_candidate(pos)
                if prev_pos[pos] >= 0:
                    update_candidate(prev_pos[pos])
        return np.array([token for token in ids if token is not None])
