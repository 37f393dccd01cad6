"""Test that token files store the tokenizer's IDs in order, in splittable, indexed ORC stripes."""

import itertools
import random

import pytest
from pyarrow import orc
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from stocktake.llm.queries import TOKENIZER_FILE
from stocktake.llm.tables import get_tokenizer_path
from stocktake.llm.token_files import read_token_files, write_token_files
from stocktake.session import session_options
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_from_rows,
    documents,
    random_prose,
)
from tests.support import get_final_plan

END_ID = 2


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_round_trips_edge_case_and_duplicate_rows(
    spark, small_partitions, tmp_path, name
):
    rng = random.Random(0)
    tokenizer_path = get_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 5_000),
        *(random_prose(rng, 9) for _ in range(100)),
    ]
    rows = [*enumerate(texts, -3), (500, "twice"), (500, "twice"), (None, "no id")]
    docs_df = make_documents_from_rows(spark, rows, 3).withColumns(
        {"file": lit("x"), "start": lit(1)}
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_path, END_ID)
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1

    encode = Tokenizer.from_file(tokenizer_path).encode
    token_ids = [
        [*encode(text or "", add_special_tokens=False).ids, END_ID] for _, text in rows
    ]
    offsets = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, token_ids)
    ]
    assert collect_sorted(read_token_files(spark, str(tmp_path)), "start") == expected
    orc_columns = [
        orc.read_table(file)["token_ids"]
        for file in sorted(tmp_path.glob("tokens/*.orc"))
    ]
    assert [ids for column in orc_columns for ids in column.to_pylist()] == token_ids
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_path, END_ID)


def test_stripes_are_indexed_and_read_in_parallel(spark, tmp_path):
    rng = random.Random(1)
    docs_df = documents(spark, [random_prose(rng, 2) for _ in range(6000)])
    with session_options(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs_df, str(tmp_path), get_tokenizer_path(TOKENIZER_FILE), END_ID, 1 << 16
        )
    (file,) = tmp_path.glob("tokens/*.orc")

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert len(reader.getStripes()) > 2 and reader.getRowIndexStride() == 1000
    assert all(
        kind in footer for kind in ("ROW_INDEX", "BLOOM_FILTER_UTF8", "DIRECT_V2")
    )

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        tokens_df = read_token_files(spark, str(tmp_path))
        assert tokens_df.select(spark_partition_id()).distinct().count() > 2
        assert "EqualTo(doc_id,4321)" in get_final_plan(
            tokens_df.where("doc_id = 4321")
        )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(TOKENIZER_FILE), END_ID
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
