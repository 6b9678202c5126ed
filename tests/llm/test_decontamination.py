import random
import re
from collections import Counter
from itertools import product

import pytest

from cohortkit.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from cohortkit.sources.literals import create_literal_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.making import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

RNG = random.Random(0)
BENCHMARK_ITEMS = dict(
    enumerate(
        generate_random_text(RNG, length) for length in (7, 14, 15, 16, 17, 40, 59, 300)
    )
)


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS.items()):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def test_detects_items_at_every_alignment_and_across_segments(spark, written_plans):
    rng = random.Random(2)
    cases = list(
        product(BENCHMARK_ITEMS, (*range(9), 1300, 1500, 1529, 1535, 1536, 1537))
    )
    rows = [
        (
            doc_id,
            f"{generate_random_text(rng, offset)}\n{BENCHMARK_ITEMS[item_id].upper().replace(' ', ', ')} {generate_random_text(rng, offset % 2)}",
        )
        for doc_id, (item_id, offset) in enumerate(cases)
    ]
    expected = [
        (doc_id, item_id, offset, 1.0) for doc_id, (item_id, offset) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        find_contamination(make_documents_df(spark, rows), make_benchmark_df(spark))
    ) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", "".join(written_plans)
    )


def test_detects_long_item_with_one_word_replaced(spark):
    words = BENCHMARK_ITEMS[5].split()
    rows = [
        (i, " ".join(["before"] * (i % 4) + [*words[:i], "x", *words[i + 1 :]]))
        for i in range(len(words))
    ]
    assert drop_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark)
    ).isEmpty()


def find_leaks_brute_force(rows, items, rule):
    """Score every sliding window and return ``(start_word, similarity)`` by document and item."""

    def shingles(words):
        return set(map(" ".join, zip(*(words[i:] for i in range(rule.shingle_words)))))

    item_frequency = Counter(
        s for text in set(items.values()) for s in shingles(text.split())
    )
    item_features = {
        item_id: (shingles(text.split()), len(text.split()))
        for item_id, text in items.items()
    }

    def cosine_similarity(item_shingles, passage_shingles):
        shared_weight, item_weight, passage_weight = (
            sum(
                len(s) / (item_frequency[s] if s in item_shingles else 1)
                for s in shingle_set
            )
            for shingle_set in (
                item_shingles & passage_shingles,
                item_shingles,
                passage_shingles,
            )
        )
        return shared_weight and round(
            shared_weight / (item_weight * passage_weight) ** 0.5, 6
        )

    leaks = {}
    for doc_id, text in rows:
        words = text.split()
        doc_shingles = shingles(words)
        for item_id, (item_shingles, length) in item_features.items():
            if item_shingles & doc_shingles:
                scores = [
                    cosine_similarity(item_shingles, shingles(words[i : i + length]))
                    for i in range(len(words))
                ]
                if (best_score := max(scores)) >= rule.min_similarity:
                    leaks[doc_id, item_id] = (
                        scores.index(best_score),
                        pytest.approx(best_score, abs=1e-6),
                    )
    return leaks


def assert_leaks_match_brute_force(spark, rows, items, rule=ContaminationRule()):
    leaks = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items.items()), rule
    )
    actual = {
        (doc_id, item_id): tuple(rest) for doc_id, item_id, *rest in leaks.collect()
    }
    expected = find_leaks_brute_force(rows, items, rule)
    num_missed = len(expected.keys() - actual.keys())
    assert (
        expected and not num_missed
    ), f"{num_missed} of {len(expected)} leaks were missed"
    assert actual == expected


def generate_edited_copies(rng, text):
    # Synthetic copies, deliberately corrupted by replacing, deleting, inserting and moving words.
    words = text.split()
    first, second = sorted(rng.sample(range(len(words)), 2))
    for positions in (
        {rng.randrange(3)},
        {len(words) - 1 - rng.randrange(3)},
        {first},
        {first, second},
    ):
        yield " ".join("x" if i in positions else word for i, word in enumerate(words))
    yield " ".join(words[:first] + words[first + 1 :])
    yield " ".join([*words[:second], "x", *words[second:]])
    yield " ".join(words[first:] + words[:first])


@pytest.mark.parametrize(
    ("lengths", "rule"),
    [
        ([*range(7, 65), 130], ContaminationRule()),
        ([5, 6, 15, 21, 40], ContaminationRule(min_similarity=0.5)),
        ([3, 4, 15, 21, 40], ContaminationRule(shingle_words=3)),
    ],
)
def test_detects_edited_items_at_every_length_and_alignment(spark, lengths, rule):
    rng = random.Random(4)
    items = {length: generate_random_text(rng, length) for length in lengths}
    texts = [
        f"{generate_random_text(rng, offset)} {edited} {generate_random_text(rng, rng.randrange(9))}"
        for item, offset in product(items.values(), range(8))
        for edited in generate_edited_copies(rng, item)
    ]
    assert_leaks_match_brute_force(spark, list(enumerate(texts)), items, rule)


def test_detects_edited_items_with_shared_or_repeated_words_across_segments(spark):
    rng = random.Random(5)
    instruction = generate_random_text(rng, 14)
    repeated_phrase = generate_random_text(rng, 6)
    items = {n: f"{instruction} {generate_random_text(rng, n)}" for n in (1, 2, 4, 9)}
    items[0] = (
        f"{repeated_phrase} {repeated_phrase} {generate_random_text(rng, 9)} {repeated_phrase}"
    )
    texts = [
        f"{generate_random_text(rng, offset)} {edited} {repeated_phrase}"
        for item, offset in product(items.values(), (0, 1525))
        for edited in generate_edited_copies(rng, item)
    ]
    assert_leaks_match_brute_force(spark, list(enumerate(texts)), items)


def test_scores_candidates_by_weighted_shingle_cosine_similarity(spark):
    def shingles(words):
        return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}

    words = BENCHMARK_ITEMS[6].split()
    edited = [*words[:30], "changed", *words[31:]]
    overlapping_item = [*words[:8], *"and then something else entirely".split()]
    weights = {
        s: len(s) / (1 + (s in shingles(overlapping_item)))
        for s in shingles(words) | shingles(edited)
    }
    shared_weight, item_weight, passage_weight = (
        sum(map(weights.get, shingle_set))
        for shingle_set in (
            shingles(words) & shingles(edited),
            shingles(words),
            shingles(edited),
        )
    )
    docs = make_documents_df(
        spark, [(1, " ".join(edited)), (2, " ".join(reversed(words)))]
    )
    leaks = find_contamination(
        docs,
        make_benchmark_df(
            spark, [(6, BENCHMARK_ITEMS[6]), (7, " ".join(overlapping_item))]
        ),
    )
    assert collect_sorted_rows(leaks) == [
        (
            1,
            6,
            0,
            pytest.approx(
                shared_weight / (item_weight * passage_weight) ** 0.5, abs=1e-6
            ),
        )
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(3)
    items = [
        (0, None),
        (1, ""),
        (2, "too short"),
        (3, "just five words will do"),
        (None, BENCHMARK_ITEMS[5]),
    ]
    clean = [
        *EDGE_CASE_ROWS,
        (1, "too short"),
        (2, " ".join(BENCHMARK_ITEMS[5].split()[:15])),
    ]
    contaminated = [
        (2, BENCHMARK_ITEMS[5]),
        (2, BENCHMARK_ITEMS[5]),
        (
            None,
            f"{generate_random_text(rng, 60_000)} {items[3][1]} {BENCHMARK_ITEMS[5]}",
        ),
    ]
    docs = make_documents_df(spark, clean + contaminated)
    benchmark = make_benchmark_df(spark, items + items)
    assert collect_sorted_rows(flag_contaminated(docs, benchmark)) == sort_rows(
        [(doc_id, False, 0, 0.0) for doc_id, _ in clean]
        + [(2, True, 1, 1.0), (2, True, 1, 1.0), (None, True, 2, 1.0)]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(make_documents_df(spark, clean))


def test_scans_benchmark_in_blocks_when_over_broadcast_limit(spark, written_plans):
    items = [(item_id, BENCHMARK_ITEMS[item_id]) for item_id in (1, 2, 3)]
    rule = ContaminationRule(broadcast_bytes=1)
    leaks = find_contamination(
        make_documents_df(spark, items), make_benchmark_df(spark, items), rule
    )
    assert collect_sorted_rows(leaks) == [
        (item_id, item_id, 0, 1.0) for item_id, _ in items
    ]
    assert len(written_plans) > 2


def test_empty_inputs_have_no_contamination(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
    flags = flag_contaminated(
        make_documents_df(spark, [(1, BENCHMARK_ITEMS[5])]),
        make_benchmark_df(spark, []),
    )
    assert collect_sorted_rows(flags) == [(1, False, 0, 0.0)]
