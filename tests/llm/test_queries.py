"""Test the corpus queries on the sample tables against plain SQL and the tokenizer libraries."""

import hashlib
import itertools
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from stocktake.llm import queries
from stocktake.llm.merges import parse_ranks
from stocktake.llm.pretokens import SPLIT_PATTERN
from stocktake.llm.tables import get_tokenizer_path
from stocktake.plain_sql import load_plain_sql
from tests.llm.support import collect_sorted
from tests.support import assert_same_rows, read_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    return [row["text"] for row in rows]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["benchmark_overlap", "near_duplicates"])
def test_query_matches_plain_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_plain_sql(name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_bpe_digests_match_tiktoken(spark, sample_dir, texts):
    ranks = parse_ranks(Path(get_tokenizer_path(queries.RANKS_FILE)).read_text())
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert [
        row[1:] for row in collect_sorted(queries.bpe_round_trip(spark, sample_dir))
    ] == [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for ids, text in zip(map(encoding.encode_ordinary, texts), texts)
    ]


def test_exported_token_ids_match_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        row[1:] for row in collect_sorted(queries.token_export(spark, sample_dir))
    ] == [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for start, ids in zip(
            itertools.accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]


def test_resharding_moves_documents_only_to_new_shard(spark, sample_dir, texts):
    rows = collect_sorted(queries.document_shards(spark, sample_dir))
    encoded = [text.encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(b) + 1, zlib.crc32(b), "key") for b in encoded
    ]
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_neighbour_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    scores = matrix @ matrix.T - 9 * np.eye(len(rows))
    expected = {
        (q, vec_id)
        for q in range(0, len(rows), 20)
        for vec_id in np.argsort(-scores[q])[:20]
    }
    actual = queries.embedding_neighbours(spark, sample_dir).collect()
    assert len(actual) == len(expected)
    assert sum((row.query_id, row.vec_id) in expected for row in actual) >= 0.9 * len(
        expected
    )
