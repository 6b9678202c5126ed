import random
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm.jobs import language_id
from cohortkit.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_prototypes,
    letter_vector,
)
from cohortkit.sources.literals import create_literal_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.making import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka ki ku ta to mi",
    "bb": "sch ö rn ber eit",
    "cc": "да по ли ра ст",
}


def make_examples_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_random_text(rng, 50, syllables))
        for lang, syllables in [*SYLLABLES.items()] * 10
    ]
    return make_examples_df(spark, [*rows, (None, "zz"), ("dd", None), ("ee", "123")])


@pytest.fixture(scope="module")
def prototypes(training):
    return train_language_prototypes(training)


def test_prototypes_are_independent_of_partitioning(training, prototypes):
    assert prototypes.languages == ("aa", "bb", "cc")
    assert np.array_equal(
        train_language_prototypes(training.repartition(3)).vectors, prototypes.vectors
    )


def test_score_is_cosine_similarity_of_trigram_profile_and_prototype(spark, prototypes):
    trigram_counts = Counter(
        f" {word} "[n : n + 3]
        for word in ("kakaka", "to", "ö")
        for n in range(len(word))
    )
    profile = sum(
        round(8 * count**0.5)
        * np.prod(
            [
                np.roll(letter_vector(ord(c), 2048), 2 - n)
                for n, c in enumerate(trigram)
            ],
            axis=0,
        )
        for trigram, count in trigram_counts.items()
    )
    cosine = prototypes.vectors[0] @ profile / np.linalg.norm(profile)
    result_df = identify_languages(
        make_documents_df(spark, [(1, "KAkaka,  to 7Ö")]), prototypes
    )
    assert collect_sorted_rows(result_df) == [(1, "aa", pytest.approx(cosine))]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, prototypes
):
    rng = random.Random(1)
    mixed_text = f"{generate_random_text(rng, 500, SYLLABLES['aa'])} {generate_random_text(rng, 400_000, SYLLABLES['cc'])}"
    known_language_rows = [(1, mixed_text), (None, "Schörn"), (None, "Schörn")]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (905, "1 \u0301"), *known_language_rows]
    )
    result_df = identify_languages(docs_df, prototypes)
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == sort_rows(
        [(doc_id, "und", False) for doc_id, _ in [*EDGE_CASE_ROWS, (905, "")]]
        + [(1, "cc", True), (None, "bb", True), (None, "bb", True)]
    )
    unknown_language_df = make_documents_df(
        spark, [(2, generate_random_text(rng, 300, "αβ γδ εζ ηθ"))]
    )
    filtered_df = filter_known_languages(docs_df.union(unknown_language_df), prototypes)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_documents_df(spark, known_language_rows)
    )


def test_ties_are_broken_alphabetically(spark):
    tied_prototypes = train_language_prototypes(
        make_examples_df(spark, [("yy", "same words"), ("xx", "same words")])
    )
    assert (
        identify_languages(
            make_documents_df(spark, [(1, "words")]), tied_prototypes
        ).first()["lang_pred"]
        == "xx"
    )


def test_handles_empty_training_data_and_empty_input(spark, prototypes):
    empty_prototypes = train_language_prototypes(make_examples_df(spark, []))
    result_df = identify_languages(
        make_documents_df(spark, [(1, "text")]), empty_prototypes
    )
    assert collect_sorted_rows(result_df) == [(1, "und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), prototypes).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, sample_data):
    docs_df = spark.read.parquet(f"{sample_data}/documents.parquet")
    held_out_df = (
        language_id(spark, sample_data).where("held_out").join(docs_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 0.2 < count / docs_df.count() < 0.3 and accuracy >= 0.98
