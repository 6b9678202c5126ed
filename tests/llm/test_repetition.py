import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm.repetition import (
    RepetitionRules,
    evaluate_repetition,
    build_suffix_array,
)
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.making import EDGE_CASE_ROWS, make_documents_df, generate_random_text


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    suffix_array, lcp_array = build_suffix_array(np.array(symbols, np.int64))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp_array) == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def compute_repetition_brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]

    def find_repeated_positions(length):
        ngrams = [tuple(words[n : n + length]) for n in range(len(words) - length + 1)]
        ngram_counts = Counter(ngrams)
        return {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(length)
        }

    num_chars = sum(map(len, words))
    num_repeated_words = len(find_repeated_positions(8))
    longest_repeat = next(
        length
        for length in range(len(words) + 1)
        if not find_repeated_positions(length + 1)
    )
    coverage = sum(len(words[n]) for n in find_repeated_positions(5)) / max(
        num_chars, 1
    )
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    counts = (
        len(words),
        num_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        num_repeated_words,
        base_failed,
        not base_failed and coverage <= 0.3,
        coverage,
        longest_repeat,
    )


def test_all_metrics_match_brute_force(spark):
    rng = random.Random(0)
    separators = [
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\u2003",
        "\x1c",
        " # ",
        "<😀>",
    ]

    def generate_text():
        phrases = [
            generate_random_text(rng, rng.randint(1, 12))
            for _ in range(rng.randint(1, 25))
        ]
        return "".join(
            rng.choice(phrases) + rng.choice(separators)
            for _ in range(rng.randint(0, 15))
        )

    rows = [
        *EDGE_CASE_ROWS,
        (500, "a " * 40),
        (501, "a " * 40),
        *((doc_id, generate_text()) for doc_id in range(200)),
    ]
    actual = collect_sorted_rows(
        evaluate_repetition(make_documents_df(spark, rows)).drop("repeated_spans")
    )
    assert actual == sort_rows(compute_repetition_brute_force(*row) for row in rows)
    assert {row[6:8] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_long_distant_repeat_rejects_otherwise_valid_text(spark):
    passage = " ".join(f"p{n}" for n in range(201))
    text = f"{passage} {' '.join(map(str, range(300_000)))} {passage}"
    docs_df = make_documents_df(spark, [(1, text)])
    result = evaluate_repetition(docs_df).first()
    assert (result["base_failed"], result["kept"], result["longest_repeat"]) == (
        False,
        False,
        201,
    )
    assert result["repeated_spans"] == [(0, 201), (300_201, 300_402)]
    assert evaluate_repetition(docs_df, RepetitionRules(max_repeat_words=201)).first()[
        "kept"
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(make_documents_df(spark, [])).isEmpty()
