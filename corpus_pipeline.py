"""Pipeline from raw documents to training shards: ``spark-submit corpus_pipeline.py CORPUS OUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Its output is materialized as Parquet and read back as the next stage's ``docs``. This truncates
the lineage, so losing an executor never recomputes more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from courtledger.llm.corpus import read_corpus
from courtledger.llm.decontamination import drop_contaminated
from courtledger.llm.quality import drop_low_quality
from courtledger.llm.queries import (
    MAX_BIT_DISTANCE,
    NUM_SHARDS,
    SHINGLE_WORDS,
    build_training_mix,
)
from courtledger.llm.sharding import shard_documents, write_shards
from courtledger.llm.simhash import drop_near_duplicates
from courtledger.workspace import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the corpus's benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix."""
    return build_training_mix(docs).whole_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the resulting documents."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first ``num_stages``, deleting each intermediate result once the next is written."""
    if not num_stages:
        return read_corpus(spark, sf_dir, "documents")
    _, last_stage = STAGES[num_stages - 1]
    with scratch_scope() as materialize:
        return materialize(
            last_stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir)
        )


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the shards")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    write_shards(run(spark, args.corpus), args.out)


if __name__ == "__main__":
    main()
