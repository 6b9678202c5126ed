"""Jobs that run each operator with its production settings on a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import bpe
from cohortkit.llm.chat import format_chats
from cohortkit.llm.corpus import is_in_fold, read_table
from cohortkit.llm.decontamination import flag_contaminated
from cohortkit.llm.extraction import extract_main_text, train_extractor
from cohortkit.llm.language import (
    LanguagePrototypes,
    identify_languages,
    train_language_prototypes,
)
from cohortkit.llm.licenses import label_licenses
from cohortkit.llm.ranks import read_ranks
from cohortkit.llm.repetition import evaluate_repetition
from cohortkit.llm.shards import read_shard_index, write_shards
from cohortkit.llm.simhash import find_near_duplicate_groups
from cohortkit.llm.starter_pages import generate_synthetic_pages
from cohortkit.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from cohortkit.sources.workspace import new_scratch_path


def _tokenizer_path(filename: str, folder: str | None) -> Path:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR to it"
        )
    return Path(folder) / filename


def _is_toxicity_holdout() -> Column:
    return is_in_fold(3, 1)


def _is_language_holdout() -> Column:
    return is_in_fold(4, 2)


def train_toxicity_on_split(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return train_toxicity_model(docs, labels.where(~_is_toxicity_holdout()))


def train_languages_on_split(docs: DataFrame) -> LanguagePrototypes:
    """Train language prototypes on three quarters of the documents, using ``lang`` as the label."""
    return train_language_prototypes(docs.where(~_is_language_holdout()))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and ID and decoded-text checksums."""
    tokenizer = bpe.ByteLevelBpe.from_file(
        _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    token_ids = F.col("token_ids")
    return bpe.encode(docs, tokenizer).select(
        "doc_id",
        (F.octet_length(token_ids) / bpe.TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2(token_ids, 256).alias("ids_sha256"),
        F.sha2(bpe.decode(docs.sparkSession, token_ids, tokenizer), 256).alias(
            "decoded_sha256"
        ),
        token_ids,
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive terms."""
    return label_licenses(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity_on_split(docs, read_table(spark, folder, "labels"))
    )
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return format_chats(read_table(spark, folder, "conversations"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    return round_trip(read_table(spark, folder, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def training_shards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards and return the sequence index.

    ``output`` defaults to a new folder under ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "shards")
    ranks = read_ranks(_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    write_shards(read_table(spark, folder, "documents"), output, ranks)
    return read_shard_index(spark, output)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that are contaminated with a benchmark item."""
    benchmark_df = read_table(spark, folder, "benchmark")
    return flag_contaminated(read_table(spark, folder, "documents"), benchmark_df)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    predictions_df = identify_languages(docs, train_languages_on_split(docs))
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(read_table(spark, folder, "documents")).drop(
        "repeated_spans"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page with a model trained on synthetic pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(
        pages, train_extractor(generate_synthetic_pages(spark))
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
