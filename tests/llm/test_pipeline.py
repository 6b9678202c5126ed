"""Tests for the corpus pipeline. All documents, including the abusive one, are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm.corpus import read_table, checkpoint_to_storage
from cohortkit.sources.literals import create_literal_df
from tests.llm.making import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_doc_ids,
    generate_random_text,
)


def write_corpus(spark, corpus_dir, doc_rows, benchmark_rows):
    lang = F.when(F.col("doc_id") % 7 != 0, "xx")
    make_documents_df(spark, doc_rows).withColumn("lang", lang).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_literal_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = create_literal_df(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    clean_texts = [generate_random_text(rng, 300) for _ in range(10)]
    benchmark_text = generate_random_text(rng, 30)
    rows = [
        *enumerate(clean_texts),
        *EDGE_CASE_ROWS,
        (2, clean_texts[2]),
        (10, f"{generate_random_text(rng, 50)} you stupid idiot, you moron"),
        (11, clean_texts[3].upper()),
        (
            12,
            f"{generate_random_text(rng, 200)} {benchmark_text} {generate_random_text(rng, 200)}",
        ),
        (None, generate_random_text(rng, 50_000)),
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, [(0, benchmark_text)]
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus):
    docs_df = input_df = read_table(spark, corpus, "documents")
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = checkpoint_to_storage(stage(spark, docs_df, corpus))
        doc_ids_by_stage[name] = collect_doc_ids(docs_df)
    clean_ids = [None, *range(10)]
    assert doc_ids_by_stage == {
        "toxicity": [
            None,
            None,
            0,
            1,
            2,
            *range(2, 10),
            11,
            12,
            901,
            902,
            903,
            904,
            904,
        ],
        "language_id": [None, 0, 1, 2, *range(2, 10), 11, 12],
        "simhash_near_dedup": [*clean_ids, 12],
        "decontamination": clean_ids,
        "bpe": clean_ids,
    }
    assert docs_df.where(
        "n_tokens > 0 AND length(token_ids) = 4 * n_tokens"
    ).count() == len(clean_ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result_df.isEmpty() and "ids_sha256" in result_df.columns
