"""Test that multi-shuffle operators return the same results after partial shuffle output loss.

Spark reruns only the tasks whose output was lost with an executor, so the recomputed rows must be
consistent with the output that the other tasks produced earlier.
"""

import pytest
from pyspark.sql import DataFrame

from stocktake import workspace
from stocktake.llm import queries
from stocktake.llm.tables import read_table
from tests.support import assert_same_rows, sample_data_dir


class ShuffleOutputLossInjector:
    """Unregisters one map output from each shuffle that has run since the last injection."""

    def __init__(self, spark):
        self._spark = spark
        self._context = spark._jsc.sc()
        self._seen = self._context.newShuffleId()
        self.count = 0

    def _forget(self):
        tracker = self._context.env().mapOutputTracker()
        server_id = self._context.env().blockManager().shuffleServerId()
        first_shuffle_id, self._seen = self._seen, self._context.newShuffleId()
        for shuffle_id in range(first_shuffle_id, self._seen):
            if num_outputs := tracker.getNumAvailableOutputs(shuffle_id):
                tracker.unregisterMapOutput(
                    shuffle_id, shuffle_id % num_outputs, server_id
                )
                self.count += num_outputs - tracker.getNumAvailableOutputs(shuffle_id)

    def recovered(self, df):
        """Return the rows of a full run and a DataFrame that reruns its RDD after shuffle loss."""
        original_rows = df.collect()
        self._forget()
        rdd = df._jdf.queryExecution().toRdd()
        schema = df._jdf.schema()
        recovered_jdf = self._spark._jsparkSession.internalCreateDataFrame(
            rdd, schema, False
        )
        return original_rows, DataFrame(recovered_jdf, self._spark)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Split the smallest sample into several files so that each shuffle has multiple map tasks."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark", "embeddings", "conversations"):
        df = read_table(spark, sample_data_dir("sf0.001"), name)
        df.repartition(3).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def formatted_conversations(spark, data_dir):
    return queries.conversation_digests(read_table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        formatted_conversations,
        queries.embedding_neighbours,
        queries.bpe_round_trip,
        queries.near_duplicates,
        queries.text_likelihoods,
        queries.document_shards,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, corpus_dir, monkeypatch, query
):
    injector = ShuffleOutputLossInjector(spark)
    original_write = workspace._write

    def write_after_loss(df):
        expected, recovered_df = injector.recovered(df)
        saved_df, folder = original_write(recovered_df)
        assert_same_rows(saved_df.collect(), expected)
        return saved_df, folder

    monkeypatch.setattr(workspace, "_write", write_after_loss)
    monkeypatch.setattr(workspace, "_FREE_SHUFFLES", {})
    expected, recovered_df = injector.recovered(query(spark, corpus_dir))
    assert_same_rows(recovered_df.collect(), expected)
    assert expected and injector.count
