"""Queries that run each operator on a corpus directory and summarize its output for auditing.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Texts and token ids are reported as digests
so that two runs can be compared without transferring the full data.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from stocktake.files import read_text
from stocktake.llm.arrays import flat_lists
from stocktake.llm.bpe import decode_token_ids, encode_texts
from stocktake.llm.chat_template import extract_span_texts, parse_turns
from stocktake.llm.columns import chunked_udf, text_or_empty
from stocktake.llm.crf import LinearChainCRF
from stocktake.llm.decontamination import find_contamination
from stocktake.llm.jaccard_join import find_near_duplicate_groups
from stocktake.llm.language_model import score_texts
from stocktake.llm.licenses import scan_licenses
from stocktake.llm.merges import parse_ranks
from stocktake.llm.neighbours import nearest_neighbours
from stocktake.llm.quality import fit_quality_model, score_quality
from stocktake.llm.reply_trees import format_conversations
from stocktake.llm.sharding import assign_shards, shard_for_key
from stocktake.llm.tables import in_fold, read_table, get_tokenizer_path
from stocktake.llm.token_files import read_token_files, write_token_files
from stocktake.workspace import resolve_work_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# The fold held out from each model's training data, as (fold index, number of folds).
_QUALITY_HOLDOUT_FOLD = (2, 4)
_LANGUAGE_HOLDOUT_FOLD = (2, 7)


def _sha256_of_joined(values: Column | str, separator: str) -> Column:
    return sha2(array_join(values, separator), 256)


def train_quality_model(docs: DataFrame, data_dir: str) -> LinearChainCRF:
    """Train a quality model on `docs`, holding out a quarter of the labels in `data_dir`."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~in_fold(*_QUALITY_HOLDOUT_FOLD)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is in the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_QUALITY_HOLDOUT_FOLD).alias("held_out")
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select("doc_id", held_out, "score", "predicted")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels from verbatim matches (base) and from all templates."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    verbatim_matches = F.filter(matches, lambda match: match["verbatim"])
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(verbatim_matches).cast("long").alias("n_base"),
        array_min(verbatim_matches["word"]).alias("first_word"),
        array_max(verbatim_matches["word"]).alias("last_word"),
        format_labels(verbatim_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["containment"]), lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_of_joined("item_ids", ",").alias("items_sha256"),
        "contaminated",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, then parse the output to summarize its turns and loss mask."""
    turns, loss_text = col("turns"), col("masked")
    parsed = format_conversations(conversations).withColumns(
        {
            "turns": parse_turns(col("formatted")),
            "masked": array_join(
                extract_span_texts(col("formatted"), col("loss_spans")), ""
            ),
        }
    )
    lines = transform(
        turns, lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    return parsed.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        _sha256_of_joined(lines, "").alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each id divisible by `query_every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's BPE `token_ids`, with digests of the ids and the decoded bytes."""
    ranks = parse_ranks(
        read_text(docs.sparkSession, get_tokenizer_path(RANKS_FILE, tokenizer_dir))
    )
    return encode_texts(docs, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256_of_joined(col("token_ids").cast("array<string>"), ",").alias(
            "ids_sha256"
        ),
        sha2(decode_token_ids("token_ids", ranks), 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_decode(docs, tokenizer_dir).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.75)."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six of seven folds."""
    return score_texts(
        read_table(spark, data_dir, "documents"), in_fold(*_LANGUAGE_HOLDOUT_FOLD)
    )


def _ids_crc32(lists: pa.Array) -> pa.Array:
    ids, offsets = flat_lists(lists)
    ids = ids.astype("<u4")
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token files to `work_dir`, then read them back and summarize each document."""
    docs = read_table(spark, data_dir, "documents")
    path = resolve_work_folder(spark, work_dir, "tokens")
    write_token_files(
        docs, path, get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), end_id
    )
    checksum = chunked_udf(_ids_crc32, "long")("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after resharding to ``shards + 1``."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(docs, shards, tie_breakers=["size", "text_crc32"])
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", shards + 1))
