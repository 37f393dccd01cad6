"""Distributed byte-level BPE that encodes each distinct word in the corpus once.

1. Each task splits a block of documents into pre-tokens (words), records the word index at each
   position, and hash-partitions the block's distinct words into buckets.
2. Each bucket receives all requests for its words, encodes each word once, and returns the token
   ids to the requesting blocks.
3. Each block joins the token ids to its word positions and reassembles the documents.

Words are deduplicated per block, so frequent words do not become hot keys. Words and positions are
shuffled as compressed arrays: one row per position would take several times the size of the text.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from stocktake.llm.arrays import (
    binary_array,
    chunk_slices,
    flatten_bytes,
    flat_lists,
    batch_by_size,
    concat_lists,
    list_array,
    lengths_to_offsets,
    run_start_mask,
)
from stocktake.llm.columns import chunked_udf, text_or_empty
from stocktake.llm.merges import Merger, build_token_table
from stocktake.llm.pretokens import PreTokenizer, dictionary_encode_words
from stocktake.llm.words import hash_spans
from stocktake.session import get_shuffle_partitions

# Message kinds emitted per block: distinct words grouped by bucket (later replaced by token ids);
# the bucket of each word; and, for each chunk of documents, the word index at every position.
_WORDS, _BUCKETS, _POSITIONS = range(3)

# `route` and `home` are a message's target partition ids in the first and second shuffle.
_MESSAGE_SCHEMA = pa.schema(
    {
        "route": pa.int32(),
        "home": pa.int32(),
        "block": pa.int64(),
        "kind": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "values": pa.binary(),
    }
)

_ANSWERED_AT_ONCE_BYTES = 4 << 20
_DECODE_CHUNK_SIZE = 1 << 18

# A golden-ratio stride spreads any number of blocks evenly across partitions.
_INVERSE_GOLDEN_RATIO = (5**0.5 - 1) / 2


def _compress(array: np.ndarray) -> bytes:
    """Compress an array with zstd, grouping bytes by significance so small values compress well."""
    planes = array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _decompress(compressed: bytes, dtype: type = np.int32) -> np.ndarray:
    planes = pa.decompress(compressed[8:], int.from_bytes(compressed[:8]), "zstd")
    by_significance = np.frombuffer(planes, np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(by_significance, axis=1).view(dtype).ravel()


def _encode_payload(values: np.ndarray, offsets: np.ndarray) -> dict:
    return {
        "lengths": _compress(np.diff(offsets).astype(np.int32)),
        "values": _compress(values),
    }


def _decode_payload(
    message: dict, dtype: type = np.int32
) -> tuple[np.ndarray, np.ndarray]:
    return _decompress(message["values"], dtype), lengths_to_offsets(
        _decompress(message["lengths"])
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str, limit: int
) -> Iterator:
    return (
        batch[rows] for batch in batches for rows in chunk_slices(batch[column], limit)
    )


def _pretokenize_block(
    chunks: list[pa.RecordBatch], pretokenizer: PreTokenizer, num_buckets: int
) -> Iterator[dict]:
    """Yield one block's messages, indexing words by descending frequency to improve compression."""
    parts, offsets = zip(*(pretokenizer.split(chunk["text"]) for chunk in chunks))
    words, chunk_indices = dictionary_encode_words(list(parts))
    counts = np.zeros(len(words), np.int64)
    for indices in chunk_indices:
        np.add.at(counts, indices, 1)
    data, word_offsets = flatten_bytes(words)
    bucket_ids = (
        hash_spans(data, word_offsets[:-1], word_offsets[1:]) % num_buckets
    ).astype(np.int32)
    freq_order = np.argsort(bucket_ids - counts * num_buckets)
    freq_rank = np.empty(len(words), np.int32)
    freq_rank[freq_order] = np.arange(len(words))

    for chunk, indices, text_offsets in zip(chunks, chunk_indices, offsets):
        doc_ids = chunk["doc_id"].to_pylist()
        yield {
            "kind": _POSITIONS,
            "doc_ids": doc_ids,
            **_encode_payload(freq_rank[indices], text_offsets),
        }
    bucket_ids = bucket_ids[freq_order]
    yield {
        "kind": _BUCKETS,
        **_encode_payload(bucket_ids, np.array([0, len(bucket_ids)])),
    }
    bucket_order = np.argsort(bucket_ids, kind="stable")
    words = words.take(freq_order[bucket_order])
    bucket_ids = bucket_ids[bucket_order]
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids)]
    ):
        yield {
            "kind": _WORDS,
            "route": bucket_ids[start],
            **_encode_payload(*flatten_bytes(words[start:end])),
        }


def _route_messages(
    messages: list[dict], serial: int, num_partitions: int
) -> pa.RecordBatch:
    """Assign a block id and target partitions to one block's messages.

    The block id is a content hash, so a retried task's messages only match an identical block.
    Blocks are spread across partitions by `serial`, their sequence number within the task. Hash
    partitioning would give some partitions several blocks and leave others empty.
    """
    source_partition = TaskContext.get().partitionId()
    digest = xxhash.xxh3_64(seed=source_partition << 32 | serial)
    for message in messages:
        digest.update(message["lengths"] + message["values"])
    block_id = digest.intdigest() >> 2
    home_partition = (
        source_partition + round(serial * _INVERSE_GOLDEN_RATIO * num_partitions)
    ) % num_partitions
    rows = [
        {
            "block": block_id,
            "home": home_partition,
            "route": (block_id + i) % num_partitions,
            **message,
        }
        for i, message in enumerate(messages)
    ]
    return pa.RecordBatch.from_pylist(rows, _MESSAGE_SCHEMA)


def _encode_words(
    batches: Iterator[pa.RecordBatch], merger: Merger
) -> Iterator[pa.RecordBatch]:
    """Replace words with token ids, caching the results. Other message kinds pass through."""
    cached_words = pa.array([], pa.binary())
    cached_ids = merger.encode(cached_words)
    chunks = _iter_chunks(batches, "values", _ANSWERED_AT_ONCE_BYTES // 4)
    for chunk_group in batch_by_size(
        chunks, lambda chunk: chunk.nbytes, _ANSWERED_AT_ONCE_BYTES
    ):
        messages = pa.Table.from_batches(chunk_group).to_pylist()
        requests = [message for message in messages if message["kind"] == _WORDS]
        if requests:
            requested_words = [
                binary_array(*_decode_payload(message, np.uint8))
                for message in requests
            ]
            cached_words, (_, *request_indices) = dictionary_encode_words(
                [cached_words, *requested_words]
            )
            cached_ids = pa.concat_arrays(
                [cached_ids, merger.encode(cached_words[len(cached_ids) :])]
            )
            for message, indices in zip(requests, request_indices):
                message.update(_encode_payload(*flat_lists(cached_ids.take(indices))))
        yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reassemble one block's tokenized documents from all of its messages."""
    messages = pa.Table.from_batches(batches).sort_by("route")
    responses, (bucket_message,), chunks = (
        messages.filter(pc.equal(messages["kind"], kind)).to_pylist()
        for kind in (_WORDS, _BUCKETS, _POSITIONS)
    )
    bucket_ids, _ = _decode_payload(bucket_message)
    encoded_words = [list_array(*_decode_payload(response)) for response in responses]
    ids = pa.chunked_array(encoded_words, pa.list_(pa.int32())).combine_chunks()
    if len(ids) != len(bucket_ids):
        raise RuntimeError("the input changed between two attempts of a task")
    ids = ids.take(np.argsort(np.argsort(bucket_ids, kind="stable")))
    for chunk in chunks:
        columns = [
            pa.array(chunk["doc_ids"], pa.int64()),
            concat_lists(ids, *_decode_payload(chunk)),
        ]
        yield pa.record_batch(columns, names=["doc_id", "token_ids"])
    pa.default_memory_pool().release_unused()


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    block_bytes: int = 32 << 20,
    max_buckets: int = 4096,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into one (doc_id, token_ids) row each, in no particular order.

    Token ids match tiktoken's output for `ranks` and `pretokens.SPLIT_PATTERN`, without special
    tokens. Null or empty text produces no tokens. Null and duplicate doc ids are preserved, and
    other columns are ignored.

    Each task buffers `block_bytes` of text at a time. There is one bucket per shuffle partition, up
    to `max_buckets`. Each bucket keeps its share of the corpus's distinct words in memory and adds
    one message per block. Neither setting affects the result.
    """
    if min(block_bytes, max_buckets) < 1:
        raise ValueError(
            "a block needs at least one byte, and the words at least one bucket"
        )
    pretokenizer = PreTokenizer()
    merger = Merger(ranks)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = min(num_partitions, max_buckets)

    def pretokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(batches, "text", max(block_bytes // 128, 1))
        for serial, block in enumerate(
            batch_by_size(chunks, lambda chunk: chunk.nbytes, block_bytes)
        ):
            yield _route_messages(
                list(_pretokenize_block(block, pretokenizer, num_buckets)),
                serial,
                num_partitions,
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_words(batches, merger)

    # Sort so that a retried task produces the same blocks regardless of input row order.
    return (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pretokenize_partition, from_arrow_schema(_MESSAGE_SCHEMA))
        .repartitionById(num_partitions, "route")
        .mapInArrow(encode_words, from_arrow_schema(_MESSAGE_SCHEMA))
        .repartitionById(num_partitions, "home")
        .groupBy("home", "block")
        .applyInArrow(_reassemble_documents, "doc_id long, token_ids array<int>")
    )


def decode_token_ids(token_ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; unknown ids raise an error.

    Each task looks up the token bytes in a small table indexed by token id.
    """
    token_table = build_token_table(ranks)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_table)))
        token_bytes = token_table.take(ids) if in_range.true_count == len(ids) else None
        if token_bytes is None or token_bytes.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, byte_offsets = flatten_bytes(token_bytes)
        decoded = binary_array(data, byte_offsets[flat_lists(id_lists)[1]])
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return chunked_udf(decode, "binary", _DECODE_CHUNK_SIZE)(token_ids)
