"""Convert raw documents to training tokens: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes the SparkSession, the previous stage's output and the data directory. Its result is
materialized to the cluster's shared storage and read back by the next stage, so losing an executor only
reruns a task, never a whole stage. Every stage except the last preserves the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import jobs, line_dedup, mixing, simhash, toxicity
from tickloom.llm.tables import read_table, read_training_labels
from tickloom.session import build_session
from tickloom.workspace import ScratchTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop toxic documents. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_training_labels(spark, sf_dir))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near-duplicate lines and recompute ``n_chars``. Emptied documents are kept."""
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each SimHash group. Texts with no words, including nulls, form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights. Texts with no words are dropped."""
    return mixing.mix(docs, jobs.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token IDs and verification checksums for every row, including duplicates. Null text has no tokens."""
    return jobs.tokenize_with_checksums(
        docs.select("doc_id", "text"), jobs.load_vocabulary()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchTables() as scratch:
        for name, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
            scratch.release_all_but(docs)
        return scratch.keep(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data_dir).write.parquet(options.output)
