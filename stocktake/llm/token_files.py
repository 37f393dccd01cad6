"""Read and write token ids as ORC files sorted by document id.

ORC stores the ids in stripes with integer run-length encoding. Each stripe can be read by a
separate task, and its row index and Bloom filters enable data skipping when filtering by id.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from stocktake.files import Folder, join_path, escape_glob, read_text
from stocktake.llm.arrays import (
    chunks,
    flat_lists,
    batch_by_size,
    group_offsets,
    concat_lists,
    list_array,
    struct_array,
)
from stocktake.llm.columns import text_or_empty
from stocktake.llm.pretokens import PreTokenizer, dictionary_encode_words

MAX_TOKENIZER_BYTES = 256 << 20

# Broadcast the file start offsets for up to this many files to avoid a shuffle join on read.
_MAX_BROADCAST_FILES = 2_000_000

_TOKENS_SCHEMA = (
    "doc_id long, file int, offset long, n_tokens long, token_ids array<int>"
)

_ENCODE_CHUNK_BYTES = 24 << 20
_TOKENIZER_CALL_BYTES = 64 << 10


def _splits_by_pattern(config: dict) -> bool:
    """Check whether the tokenizer encodes each match of the byte-level regex independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
    )


class _Encoder:
    """Encodes texts with the tokenizers library, deduplicating pieces before tokenizing them.

    With a `pre_tokenizer`, the pieces are pre-tokens. Without one, or if a text contains an added
    token, the whole text is a single piece.
    """

    def __init__(self, tokenizer_json: str, pre_tokenizer: PreTokenizer | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._splitter = pre_tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if self._splitter is None:
            return texts.cast(pa.binary()), np.arange(len(texts) + 1)
        has_added_token = np.zeros(len(texts), bool)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            has_added_token |= pc.match_substring(texts, token.content).to_numpy(
                zero_copy_only=False
            )
        return self._splitter.split(texts, has_added_token)

    def _ids_by_piece(self, pieces: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        piece_indices = np.fromiter(encoding.word_ids, np.int64)
        return list_array(
            np.fromiter(encoding.ids, np.int32),
            group_offsets(piece_indices, len(pieces)),
        )

    def encode(self, text_chunks: list[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode each chunk into an array with one list of token ids per text."""
        chunk_pieces, offsets = zip(*map(self._pieces, text_chunks))
        unique_pieces, piece_indices = dictionary_encode_words(list(chunk_pieces))
        encoded = map(self._ids_by_piece, chunks(unique_pieces, _TOKENIZER_CALL_BYTES))
        ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
        return (concat_lists(ids, *chunk) for chunk in zip(piece_indices, offsets))


def _tokenize_documents(
    sorted_docs: DataFrame, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Tokenize documents into output rows, each with its token `offset` within the partition."""
    pre_tokenizer = (
        PreTokenizer() if _splits_by_pattern(json.loads(tokenizer_json)) else None
    )
    tokenizer_broadcast = sorted_docs.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens_emitted = None, 0
        text_chunks = (texts for batch in batches for texts in chunks(batch))
        for chunk_group in batch_by_size(
            text_chunks, lambda texts: texts.nbytes, _ENCODE_CHUNK_BYTES
        ):
            encoder = encoder or _Encoder(tokenizer_broadcast.value, pre_tokenizer)
            for ids, offsets in map(flat_lists, encoder.encode(chunk_group)):
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield struct_array(
                    offset=tokens_emitted + offsets[:-1],
                    n_tokens=np.diff(offsets),
                    token_ids=list_array(ids, offsets),
                )
                tokens_emitted += len(ids)

    tokenize_udf = arrow_udf(
        tokenize, "offset long, n_tokens long, token_ids array<int>"
    )
    encoded = tokenize_udf.asNondeterministic()(make_valid_utf8("text")).alias(
        "encoded"
    )
    tokenized = sorted_docs.select(
        "doc_id", spark_partition_id().alias("file"), encoded
    )
    return tokenized.select("doc_id", "file", "encoded.*")


def _read_orc_table(
    spark: SparkSession, path: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(escape_glob(join_path(path, name)))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize `docs` (doc_id, text) and write to `path`, which must not contain token files yet.

    `tokenizer_file` is a JSON definition for the tokenizers library. No special tokens are added
    except for `end_id` at the end of each document, so a null or empty text yields only `end_id`.
    Documents are sorted by ascending id, nulls last. Rows with duplicate ids are all kept, ordered
    by text hash. Other columns are ignored.

    Each shuffle partition becomes a file, with an index entry and a Bloom filter on `doc_id` for
    every `row_index_stride` documents. A file manifest is written last as a completion marker.
    """
    spark = docs.sparkSession
    tokenizer_json = read_text(spark, tokenizer_file)
    if len(tokenizer_json) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"'{tokenizer_file}' is too large to send to every executor")
    if Folder(spark, join_path(path, "tokens")).exists():
        raise FileExistsError(f"'{path}' holds token files already")

    sort_columns = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_docs = texts.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    _tokenize_documents(sorted_docs, tokenizer_json, end_id).write.options(
        **options
    ).orc(join_path(path, "tokens"))

    by_file = _read_orc_table(spark, path, "tokens", _TOKENS_SCHEMA).groupBy("file")
    manifest = by_file.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    file_start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest.withColumn("file_start", file_start).write.orc(join_path(path, "manifest"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read tokenized documents as doc_id, `start` (global token offset), n_tokens and token_ids.

    Filters on `doc_id` are pushed down to the ORC statistics and Bloom filters.
    """
    file_starts = _read_orc_table(spark, path, "manifest", "file int, file_start long")
    if file_starts.count() <= _MAX_BROADCAST_FILES:
        file_starts = broadcast(file_starts)
    start = (col("file_start") + col("offset")).alias("start")
    tokens = _read_orc_table(spark, path, "tokens", _TOKENS_SCHEMA)
    return tokens.join(file_starts, "file").select(
        "doc_id", start, "n_tokens", "token_ids"
    )
