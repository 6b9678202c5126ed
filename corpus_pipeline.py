"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every
stage except the last returns a subset of its input rows, unmodified.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.corpus import read_table, checkpoint_to_storage
from cohortkit.llm.decontamination import drop_contaminated
from cohortkit.llm.jobs import (
    train_languages_on_split,
    round_trip,
    train_toxicity_on_split,
)
from cohortkit.llm.language import filter_known_languages
from cohortkit.llm.simhash import drop_near_duplicates
from cohortkit.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(
        docs, train_toxicity_on_split(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not in one of the corpus's known languages."""
    return filter_known_languages(docs, train_languages_on_split(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add checksums of the token IDs and the decoded text."""
    return round_trip(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet after each one."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
