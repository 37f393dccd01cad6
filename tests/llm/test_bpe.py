"""Test that BPE token IDs match tiktoken and decode back to the original bytes."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from stocktake.llm import bpe
from stocktake.llm.bpe import decode_token_ids, encode_texts
from stocktake.llm.merges import Merger, parse_ranks
from stocktake.llm.pretokens import SPLIT_PATTERN
from stocktake.llm.queries import RANKS_FILE
from stocktake.llm.tables import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_from_rows,
    documents,
    random_prose,
)
from tests.support import get_final_plan, table


@pytest.fixture(scope="module")
def ranks():
    return parse_ranks(Path(get_tokenizer_path(RANKS_FILE)).read_text())


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("seed", range(5))
def test_short_and_long_words_match_tiktoken_with_random_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)})
    tokens += [bytes([byte]) for byte in range(256)]
    ranks = dict(zip(tokens, rng.sample(range(1000), len(tokens))))
    words = [
        "".join(rng.choices("aab", k=length))
        for length in range(1, 120)
        for _ in range(3)
    ]
    actual = Merger(ranks).encode(pa.array(words, pa.binary())).to_pylist()
    assert actual == list(map(make_reference_encoder(ranks, ".+"), words))


@pytest.mark.parametrize("options", [{}, {"block_bytes": 2_000}, {"max_buckets": 3}])
def test_round_trips_edge_case_and_duplicate_rows(spark, ranks, options):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 20_000),
        *(random_prose(rng, 4) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (20, "another"), (None, "no id")]
    docs = make_documents_from_rows(spark, rows, 3).withColumns(
        {"token_ids": lit(1), "block": lit(2)}
    )
    encoded = encode_texts(docs, ranks, **options)
    actual = encoded.withColumn(
        "decoded", decode_token_ids("token_ids", ranks)
    ).collect()
    encode = make_reference_encoder(ranks)
    assert Counter(
        (doc_id, tuple(ids), bytes(data)) for doc_id, ids, data in actual
    ) == Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_each_distinct_word_is_encoded_once(spark, ranks, monkeypatch):
    encoded_count = spark.sparkContext.accumulator(0)

    class CountingMerger(Merger):
        def encode(self, words):
            encoded_count.add(len(words))
            return super().encode(words)

    monkeypatch.setattr(bpe, "Merger", CountingMerger)
    monkeypatch.setattr(bpe, "_ANSWERED_AT_ONCE_BYTES", 2_000)
    texts = [random_prose(random.Random(seed), 9) for seed in range(200)]
    encode_texts(documents(spark, texts, 4), ranks, block_bytes=5_000).collect()
    assert encoded_count.value == len(
        {w for text in texts for w in regex.findall(SPLIT_PATTERN, text)}
    )


def test_blocks_are_partitioned_evenly_in_two_shuffles(spark, ranks):
    docs = spark.range(80, numPartitions=8).selectExpr(
        "id AS doc_id", "'word ' || id AS text"
    )
    encoded = encode_texts(docs, ranks).withColumn("task", spark_partition_id())
    assert Counter(row.task for row in encoded.collect()) == dict.fromkeys(range(8), 10)
    assert get_final_plan(encoded).count("Exchange") == 2


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words(spark, ranks, texts):
    actual = encode_texts(documents(spark, texts), ranks).collect()
    assert [row.token_ids for row in actual] == [[]] * len(texts)


def test_decode_preserves_null_and_rejects_unknown_ids(spark, ranks):
    def decode(*id_lists):
        df = table(spark, "ids array<int>", [(ids,) for ids in id_lists]).coalesce(1)
        return [row[0] for row in df.select(decode_token_ids("ids", ranks)).collect()]

    assert decode(None, [], [ranks[b"\xc3"]]) == [None, b"", b"\xc3"]
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        decode([len(ranks)])
