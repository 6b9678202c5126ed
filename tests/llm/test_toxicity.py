"""Tests for toxicity scoring. All insults and conversations are synthetic."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.llm.corpus import is_in_fold
from cohortkit.llm.jobs import train_toxicity_on_split, toxicity_scores
from cohortkit.llm.lexicon import Lexicon, allowed_edits
from cohortkit.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from cohortkit.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.making import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_doc_ids,
    generate_random_text,
)


@cache
def edit_distance(a, b):
    if not (a and b):
        return len(a + b)
    costs = [edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1]
    if len(a) > 1 and a[:2] == b[:2][::-1]:
        costs.append(edit_distance(a[2:], b[2:]) + 1)
    return min(*costs, edit_distance(a[1:], b[1:]) + (a[0] != b[0]))


def find_closest_term(word, terms):
    def distance(term):
        candidates = (
            [word[:n] for n in range(len(word) + 1)] if term[-1] == "*" else [word]
        )
        return min(
            edit_distance(term.rstrip("*"), candidate) for candidate in candidates
        )

    matching_terms = [
        t for t in terms if t[0] == word[:1] and distance(t) <= allowed_edits(t)
    ]
    edits, negated_weight = min(
        ((distance(term), -terms[term]) for term in matching_terms), default=(0, 0)
    )
    return -negated_weight, edits


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.from_regex(r"[ab]{4,10}é?\*?", fullmatch=True), st.sampled_from([0.5, 1.0])
    ),
    st.lists(
        st.text("abé", max_size=12) | st.text("ab", min_size=30, max_size=40),
        max_size=20,
    ),
)
def test_lexicon_automata_match_brute_force(terms, words):
    assert list(zip(*Lexicon(terms).match(words))) == [
        find_closest_term(word, terms) for word in words
    ]


@pytest.mark.parametrize(
    ("word", "edits"),
    [("1d10t", 0), ("id*ot", 0), ("idoit", 1), ("idiots", 1), ("idot", 1)],
)
def test_obfuscations_cost_zero_edits_and_typos_cost_one(word, edits):
    assert list(zip(*Lexicon({"idiot": 1.0}).match([word]))) == [(1.0, edits)]


def test_context_distinguishes_quotation_from_abuse_at_any_text_length(spark):
    filler = generate_random_text(random.Random(0), 200_000)
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, 'The report quoted the message "you stupid idiot" as evidence.'),
        (2, "The word moron was once a medical term."),
        (3, filler),
    ]
    abusive_rows = [
        (4, "You stupid idiot."),
        (4, "You stupid idiot."),
        (5, "you stupd morron"),
        (6, "Y0u $tup1d l*ser!!"),
        (7, '"Fine", you say? You idiot, you loser. "Bye."'),
        (None, filler + " you stupid idiot, you moron, you loser, you scum"),
    ]
    docs_df = make_documents_df(spark, clean_rows + abusive_rows)
    scored_df = score_toxicity(docs_df)
    assert collect_doc_ids(scored_df.where("predicted = 1")) == [None, 4, 4, 5, 6, 7]
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(
        clean_rows + abusive_rows
    )
    assert collect_sorted_rows(drop_toxic(docs_df)) == collect_sorted_rows(
        make_documents_df(spark, clean_rows)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels where toxic texts contain ``zarg`` and variants of ``vrummel``.

    One toxic text also contains a person's name and has many near-duplicates.
    """
    rng = random.Random(1)

    def generate_text(is_toxic):
        insults = f"zarg {generate_random_text(rng, 9)} vrummel{rng.choice('abcdefgh')}"
        return f"{generate_random_text(rng, 40)} {insults if is_toxic else 'lower'} {generate_random_text(rng, 9)}"

    texts = [generate_text(i % 5 == 0) for i in range(400)]
    near_duplicates = [f"{texts[0]} quentin {texts[5]} {i}" for i in range(60)]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(460)
    ] + [(None, 1), (7, None), (0, 1)]
    docs_df = make_documents_df(
        spark, [*enumerate(texts + near_duplicates), *EDGE_CASE_ROWS]
    )
    return docs_df, create_literal_df(
        spark, [*labels, (901, 1)], "doc_id long, toxic int"
    )


def test_training_learns_terms_stems_and_benign_near_matches(spark, labelled):
    model = train_toxicity_model(*labelled)
    assert {"zarg", "vrummel*"} <= model.lexicon.terms.keys()
    assert "quentin" not in model.lexicon.terms and "lower" in model.innocent
    unseen_df = make_documents_df(
        spark, [(1, "vrummelzz and vrummelyy, zarg"), (2, "lower lower quentin lower")]
    )
    assert collect_doc_ids(score_toxicity(unseen_df, model).where("predicted = 1")) == [
        1
    ]


def test_held_out_labels_do_not_leak_into_training(labelled):
    docs_df, labels_df = labelled
    model = train_toxicity_on_split(docs_df, labels_df.where(is_in_fold(3, 1)))
    assert model.weights == ToxicityModel().weights
    assert model.lexicon.terms == ToxicityModel().lexicon.terms


def test_empty_input_returns_no_scores(spark, labelled):
    empty_df = make_documents_df(spark, [])
    assert score_toxicity(
        empty_df, train_toxicity_model(empty_df, labelled[1])
    ).isEmpty()


def test_held_out_false_positive_rate_and_recall_meet_thresholds(
    spark, large_sample_data
):
    labels_df = spark.read.parquet(f"{large_sample_data}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_sample_data)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    flag_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert flag_rate_by_label[0] < 0.005 and flag_rate_by_label[1] > 0.9
