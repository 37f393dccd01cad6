"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, posexplode, xxhash64

from stocktake.llm.arrays import flat_lists, list_array, segment_ids, struct_array
from stocktake.llm.columns import chunked_udf, text_or_empty, with_struct_fields
from stocktake.llm.crf import LinearChainCRF, fit_crf
from stocktake.llm.line_features import FEATURES, extract_line_features
from stocktake.operators.joins import skew_join

THRESHOLD = 0.7

_TRAINING_CHAIN_LINES = 32

# Prior log odds that a line is good, so lines default to good in the absence of labels.
_PRIOR_LOG_ODDS = 2.0


def _features_by_line(texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    vectors = list_array(
        lines.features.ravel(), np.arange(len(lines.sizes) + 1) * len(FEATURES)
    )
    return list_array(vectors, lines.offsets)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 60_000,
) -> LinearChainCRF:
    """Fit a CRF on `docs` (doc_id, text) and `labels` (doc_id, quality: 1 for good, 0 for bad).

    Training uses a hash-based sample of at most `max_documents` labelled ids and at most
    `max_lines` of their lines, which are sampled in contiguous segments. Each line inherits its
    document's label. Segments are concatenated into training sequences so that the model also
    sees label transitions within a sequence.

    Rows with a null id or a quality other than 0 or 1 are ignored. An id with conflicting labels
    is treated as bad. If there are no labels, the model predicts that every line is good.
    """
    valid_labels = labels.where(col("quality").isin(0, 1))
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    doc_labels = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").cast("double").alias("quality")
    )
    sampled_labels = (
        skew_join(doc_labels, texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    features_udf = chunked_udf(_features_by_line, "array<array<float>>")
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .select(
            "quality",
            xxhash64("text").alias("text_hash"),
            features_udf("text").alias("lines"),
        )
        .select("quality", "text_hash", posexplode("lines").alias("line", "features"))
        .withColumn(
            "stretch", xxhash64("text_hash", expr(f"line div {_TRAINING_CHAIN_LINES}"))
        )
        .orderBy("stretch", "quality", "line")
        .limit(max_lines)
        .toArrow()
    )
    features, _ = flat_lists(sample["features"].combine_chunks())
    return fit_crf(
        features.reshape(-1, len(FEATURES)),
        sample["quality"].to_numpy(),
        np.append(np.arange(0, len(sample), _TRAINING_CHAIN_LINES), len(sample)),
        prior_bias=_PRIOR_LOG_ODDS,
    )


def _predict_quality(model: LinearChainCRF, threshold: float) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        good_probs = model.marginals(lines.features, lines.offsets)
        text_indices = segment_ids(np.diff(lines.offsets))
        text_sizes = np.maximum(np.bincount(text_indices, lines.sizes, len(texts)), 1)
        scores = (
            np.bincount(text_indices, good_probs * lines.sizes, len(texts)) / text_sizes
        )
        bad_indices = np.flatnonzero(good_probs < 0.5)
        return struct_array(
            score=scores,
            predicted=(scores >= threshold).astype(np.int32),
            n_lines=np.diff(lines.offsets),
            bad_lines=list_array(
                lines.numbers[bad_indices], np.searchsorted(bad_indices, lines.offsets)
            ),
        )

    result_type = "score double, predicted int, n_lines long, bad_lines array<long>"
    return chunked_udf(predict_batch, result_type)(text_or_empty())


def score_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = THRESHOLD
) -> DataFrame:
    """Add quality columns computed solely from each row's full `text`, without a shuffle.

    `score` is the length-weighted mean probability that a line is good, and `predicted` is 1 when
    it is at least `threshold`. `n_lines` counts the non-blank lines, and `bad_lines` lists the
    zero-based line numbers of those that are more likely bad than good.

    A null, empty or blank text has no lines and scores 0. All rows are kept, including duplicates.
    Existing columns are preserved unless they share a name with an output column.
    """
    return with_struct_fields(docs, _predict_quality(model, threshold))


def filter_by_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` predicts to be good, without adding columns."""
    return docs.where(_predict_quality(model, threshold)["predicted"] == 1)
