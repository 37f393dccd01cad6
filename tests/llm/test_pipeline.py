"""Test that each pipeline stage removes exactly the documents injected to trigger it."""

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stocktake.llm.tables import read_table
from tests.llm.support import make_documents_from_rows, random_prose
from tests.support import sorted_rows, table


def write_corpus(spark, folder, docs, labels, items):
    extra_columns = {
        name: lit("kept") for name in ("score", "found", "row_key", "token_ids")
    }
    tables = {
        "documents": make_documents_from_rows(spark, docs).withColumns(extra_columns),
        "labels": table(spark, "doc_id long, quality int", labels),
        "benchmark": table(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    item = random_prose(rng, 4)
    clean = [(n, random_prose(rng, 20)) for n in range(40)]
    clean += [(40, random_prose(rng, 9000)), (None, random_prose(rng, 9))]
    # Synthetic spam, duplicates and a document contaminated with a benchmark item.
    spam = [(n, f"BUY NOW!!! $$$ {n} " * 30) for n in range(100, 120)] + [
        (120, None),
        (121, ""),
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1]),
        (201, clean[2][1] + " One more sentence."),
    ]
    contaminated = [(300, f"{random_prose(rng, 9)} {item} {random_prose(rng, 9)}")]
    labels = [(n, int(n < 100)) for n in [*range(30), *range(100, 115)]]
    folder = write_corpus(
        spark, tmp_path, clean + spam + duplicates + contaminated, labels, [(1, item)]
    )

    docs = read_table(spark, folder, "documents")
    expected_by_stage = [clean + duplicates + contaminated, clean + contaminated, clean]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert sorted(map(tuple, docs.collect()), key=repr) == sorted(
            (row + ("kept",) * 4 for row in expected), key=repr
        )

    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in clean
    ]
    assert (
        sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256")
        == digests
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, docs):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, docs, [], [])
        ).collect()
        == []
    )
