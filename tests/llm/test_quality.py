"""Test the line quality classifier for exact marginals, held-out accuracy and a score per row."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from stocktake.llm.crf import LinearChainCRF
from stocktake.llm.quality import fit_quality_model, filter_by_quality, score_quality
from stocktake.llm.queries import document_quality
from stocktake.llm.tables import in_fold, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_from_rows,
    documents,
    random_words,
    random_prose,
)
from tests.support import read_rows, sorted_rows, table

LABEL_SCHEMA = "doc_id long, quality int"


def random_junk_text(rng):
    # Synthetic spam.
    return " ".join(
        f"{word.upper()}!!! $$$" for word in random_words(rng, rng.randint(5, 20))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    qualities = [int(doc_id % 3 > 0) for doc_id in range(150)]
    texts = [
        "\n".join(
            random_prose(rng, 2) if is_good else random_junk_text(rng) for _ in range(4)
        )
        for is_good in qualities
    ]
    labels = [*enumerate(qualities), (0, 0), (1, None), (None, 0), (2, 7), (999, 1)]
    return fit_quality_model(
        documents(spark, [*texts, None]), table(spark, LABEL_SCHEMA, labels)
    )


@pytest.mark.parametrize("agreement", [-1.5, 0.0, 2.0])
def test_marginals_match_brute_force_enumeration(agreement):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12, 2))
    offsets = np.array([0, 1, 1, 8, 12])
    crf = LinearChainCRF(rng.normal(size=6), 0.3, agreement)
    expected = []
    for start, end in itertools.pairwise(offsets):
        context_windows = [
            [i, max(i - 1, start), min(i + 1, end - 1)] for i in range(start, end)
        ]
        emissions = [
            features[indices].ravel() @ crf.weights + crf.bias
            for indices in context_windows
        ]
        label_sequences = np.array(list(itertools.product([0, 1], repeat=end - start)))
        agreement_counts = (label_sequences[:, 1:] == label_sequences[:, :-1]).sum(
            axis=1
        )
        weights = np.exp(label_sequences @ emissions + agreement * agreement_counts)
        expected.extend(weights @ label_sequences / weights.sum())
    assert crf.marginals(features, offsets) == pytest.approx(expected)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = collect_sorted(document_quality(spark, sample_dir))
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert len(predictions) > 5 and predictions.count(label) >= 0.9 * len(
            predictions
        )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)

    flipped = when(in_fold(2, 4), 1 - col("quality")).otherwise(col("quality"))
    flipped_labels = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, sample_dir, "documents").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rescored = collect_sorted(document_quality(spark, str(tmp_path)))
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in rows], abs=1e-12
    )


def test_lines_are_weighted_by_length_regardless_of_position(spark, model):
    rng = random.Random(2)
    lines = (
        [random_prose(rng, 3) for _ in range(3000)]
        + [""]
        + [random_junk_text(rng) for _ in range(3000)]
    )
    (row,) = score_quality(documents(spark, ["\n".join(lines)]), model).collect()
    sizes = [len(line.encode()) for line in lines]
    assert row.n_lines == 6000 and row.bad_lines == list(range(3001, 6001))
    assert row.score == pytest.approx(sum(sizes[:3000]) / sum(sizes), abs=0.01)


def test_short_texts_are_not_misclassified_as_spam_footers(spark):
    rng = random.Random(4)
    good_texts = [
        random_prose(rng, 1 if doc_id % 10 == 0 else 8) for doc_id in range(100)
    ]
    bad_texts = [
        "\n".join(
            [
                random_prose(rng, 1),
                random_junk_text(rng),
                random_junk_text(rng),
                random_prose(rng, 1),
            ]
        )
        for _ in range(100)
    ]
    labels = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id < 100)) for doc_id in range(200)]
    )
    trained_model = fit_quality_model(documents(spark, good_texts + bad_texts), labels)
    assert (
        filter_by_quality(
            documents(spark, [random_prose(rng, 1) for _ in range(50)]), trained_model
        ).count()
        == 50
    )


def test_edge_case_rows_and_column_name_collisions(spark, model):
    good_text = random_prose(random.Random(3), 5)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, good_text),
        (50, good_text),
        (None, good_text),
    ]
    docs = make_documents_from_rows(spark, rows).withColumns(
        {"SCORE": lit("x"), "record": lit(1)}
    )
    scored = collect_sorted(score_quality(docs, model))
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 == row.record for row in scored
    )
    assert [row.score for row in scored[:4]] == [0, 0, 0, 0]
    filtered_df = filter_by_quality(docs, model).where(col("text") == good_text)
    assert sorted_rows(filtered_df) == [
        (50, good_text, "x", 1),
        (50, good_text, "x", 1),
        (None, good_text, "x", 1),
    ]


def test_empty_tables(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    assert score_quality(documents(spark, []), untrained_model).count() == 0
    assert sorted_rows(
        filter_by_quality(documents(spark, ["any text", None]), untrained_model)
    ) == [(0, "any text")]
