"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
All stages except the last only filter rows, preserving the input schema and values.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stocktake.llm.decontamination import drop_contaminated
from stocktake.llm.jaccard_join import drop_near_duplicates
from stocktake.llm.quality import filter_by_quality
from stocktake.llm.queries import encode_and_decode, train_quality_model
from stocktake.llm.tables import read_table
from stocktake.session import get_or_create_session
from stocktake.workspace import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier, including null and blank documents."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest-ID document in each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty documents are kept.

    The entire document is dropped because the text around a test item often leaks its answer.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs, with digests of the IDs and decoded text. Null text is treated as empty."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
