"""Test invariants of control matching, nearest neighbours and raking, where valid results may vary."""

import random
from collections import Counter

import numpy as np
import pytest

from cohortkit import DIABETES_STUDY, Tables
from cohortkit.analyses.controls import (
    matched_controls,
    raking_weights,
    similar_patients,
)
from cohortkit.models.propensity import (
    FEATURES,
    matched_balance,
    build_propensity_features,
    propensity_matching,
)
from cohortkit.operators.matching import match_within_caliper
from cohortkit.operators.neighbours import (
    generate_candidate_pairs,
    find_nearest_neighbours,
)
from cohortkit.session import session_settings
from cohortkit.sources.literals import create_literal_df
from tests.comparing import fetch_sql_rows, collect_sorted_rows

parametrize_datasets = pytest.mark.parametrize(
    "data", ["sample", "awkward"], indirect=True
)
PROFILES_SQL = """SELECT patient_id, exposed, list(DISTINCT left(code, 3))
    FROM cohort JOIN slots USING (patient_id) WHERE year(event_date) = 2009 GROUP BY ALL"""


@parametrize_datasets
def test_pair_count_per_stratum_equals_smaller_arm_size(spark, data):
    patients = fetch_sql_rows(
        data,
        """SELECT patient_id, sex, year(birth_date), exposed
        FROM cohort JOIN latest_people USING (patient_id)
        WHERE sex IS NOT NULL AND birth_date IS NOT NULL""",
    )
    group_by_id = {row[0]: row[1:] for row in patients}
    group_sizes = Counter(group_by_id.values())
    pairs = collect_sorted_rows(matched_controls(spark, data))

    assert sorted(pair[:3] for pair in pairs) == sorted(
        (sex, year, pair_index + 1)
        for (sex, year, exposed), size in group_sizes.items()
        if exposed
        for pair_index in range(min(size, group_sizes[sex, year, False]))
    )
    for sex, year, _, exposed_id, control_id in pairs:
        assert (group_by_id[exposed_id], group_by_id[control_id]) == (
            (sex, year, True),
            (sex, year, False),
        )
    assert (
        len({patient_id for pair in pairs for patient_id in pair[3:]})
        == 2 * len(pairs)
        > 0
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert collect_sorted_rows(matched_controls(spark, data)) == pairs


def assert_maximal_matching(rows, caliper):
    rows_by_id = {patient_id: rest for patient_id, *rest in rows}
    assert len(rows_by_id) == len(rows)
    for patient_id, (exposed, score, partner_id) in rows_by_id.items():
        if partner_id is not None:
            other_exposed, other_score, other_partner_id = rows_by_id[partner_id]
            assert other_partner_id == patient_id and other_exposed != exposed
            assert abs(score - other_score) <= caliper
    exposed, unexposed = (
        np.array(
            [
                score
                for _, arm, score, partner_id in rows
                if arm == target_arm and partner_id is None
            ]
        )
        for target_arm in (True, False)
    )
    assert (np.abs(exposed[:, None] - unexposed[None, :]) >= caliper).all()


SCORE_GENERATORS = {
    "sparse": lambda rng: rng.random(),
    "dense": lambda rng: rng.gauss(0.3, 0.02),
    "on_borders": lambda rng: rng.randrange(101) / 100,
    "mostly_tied": lambda rng: rng.choice(
        [0.25, 0.25, 0.2599, 0.2601, rng.random() / 2]
    ),
}


@pytest.mark.parametrize("scores", SCORE_GENERATORS)
def test_matching_is_symmetric_within_caliper_maximal_and_deterministic(spark, scores):
    rng = random.Random(scores)
    exposure_probs = [rng.random() for _ in range(101)]
    patients = []
    for i in range(600):
        score = SCORE_GENERATORS[scores](rng)
        patients.append(
            (f"P{i}", rng.random() < exposure_probs[int(score * 100)], score)
        )

    def run_matching(rows):
        df = create_literal_df(
            spark, rows, "patient_id string, exposed boolean, score double"
        )
        return collect_sorted_rows(match_within_caliper(df, 0.01))

    rows = run_matching(patients)
    assert sorted(row[:3] for row in rows) == sorted(patients)
    assert_maximal_matching(rows, 0.01)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert run_matching(patients[::-1]) == rows


@parametrize_datasets
def test_propensity_matching_is_maximal(spark, data):
    rows = collect_sorted_rows(propensity_matching(spark, data))
    assert any(partner_id is not None for *_, partner_id in rows)
    assert_maximal_matching(rows, 0.01)


def test_covariate_balance_is_computed_on_matched_patients_and_improves(
    spark, large_sample_data
):
    tables = Tables.from_parquet(spark, large_sample_data)
    cohort_pdf = build_propensity_features(
        tables, DIABETES_STUDY, "lipid_disorder"
    ).toPandas()
    partner_ids = propensity_matching(spark, tables).toPandas()["partner_id"]
    pooled_std = cohort_pdf.groupby("exposed")[list(FEATURES)].var(ddof=0).mean() ** 0.5

    def approx_standardised_differences(patients_pdf):
        means = patients_pdf.groupby("exposed")[list(FEATURES)].mean()
        return pytest.approx(
            ((means.loc[True] - means.loc[False]) / pooled_std).to_dict()
        )

    balance_pdf = matched_balance(spark, tables).toPandas().set_index("feature")
    before = balance_pdf["difference_before"]
    after = balance_pdf["difference_after"]
    assert before.to_dict() == approx_standardised_differences(cohort_pdf)
    assert after.to_dict() == approx_standardised_differences(
        cohort_pdf[cohort_pdf["patient_id"].isin(partner_ids)]
    )
    assert after.abs().max() < 0.1 < before.abs().max()


def compute_good_neighbour_rate(
    matches, queries, candidates, min_similarity_ratio=0.75
):
    def jaccard(left, right):
        intersection_size = len(left & right)
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            if intersection_size
            else 0.0
        )

    assert sorted(query_id for query_id, _, _ in matches) == sorted(queries)
    good_count = 0
    for query_id, neighbour_id, similarity in matches:
        assert similarity == pytest.approx(
            jaccard(queries[query_id], candidates[neighbour_id])
        )
        best_similarity = max(
            jaccard(queries[query_id], items) for items in candidates.values()
        )
        good_count += similarity >= min_similarity_ratio * best_similarity - 1e-12
    return good_count / len(matches)


def fetch_profiles_by_arm(data):
    rows = fetch_sql_rows(data, PROFILES_SQL)
    return [
        {patient_id: set(items) for patient_id, arm, items in rows if arm == target_arm}
        for target_arm in (True, False)
    ]


def make_item_sets_df(spark, profiles):
    rows = [(profile_id, sorted(items)) for profile_id, items in profiles.items()]
    return create_literal_df(spark, rows, "id string, items array<string>")


@pytest.mark.parametrize(
    "data", ["tiny_sample", "sample", "large_sample", "awkward"], indirect=True
)
def test_at_least_90_percent_of_patients_get_a_near_optimal_neighbour(spark, data):
    matches = collect_sorted_rows(similar_patients(spark, data))
    assert compute_good_neighbour_rate(matches, *fetch_profiles_by_arm(data)) >= 0.9


def test_candidate_pair_count_scales_roughly_linearly(spark):
    rng = random.Random(0)
    items = list(map(str, range(200)))
    weights = [1 / rank for rank in range(1, 201)]

    def count_candidate_pairs(size):
        arms = (
            {
                f"{prefix}{i}": set(rng.choices(items, weights, k=12))
                for i in range(size)
            }
            for prefix in "sc"
        )
        return generate_candidate_pairs(
            *(make_item_sets_df(spark, arm) for arm in arms), orders=8
        ).count()

    assert count_candidate_pairs(5000) < 25 * count_candidate_pairs(500)


def test_nearest_neighbours_returns_no_rows_without_candidates(spark):
    assert (
        collect_sorted_rows(
            find_nearest_neighbours(
                make_item_sets_df(spark, {"a": {"1"}}), make_item_sets_df(spark, {})
            )
        )
        == []
    )


@parametrize_datasets
def test_raking_matches_patient_level_iterative_proportional_fitting(spark, data):
    patients = fetch_sql_rows(
        data,
        """SELECT sex, race, if(age < 65, 'under65', if(age < 75, '65to74', '75up')), exposed
        FROM cohort_ages WHERE is_latest AND age IS NOT NULL AND sex || race IS NOT NULL""",
    )
    exposed = [patient[:3] for patient in patients if patient[3]]
    weights = np.ones(len(exposed))
    for margin in [0, 1, 2] * 50:
        for value, target in Counter(patient[margin] for patient in patients).items():
            indices = [
                i for i, patient in enumerate(exposed) if patient[margin] == value
            ]
            if indices:
                weights[indices] *= target / weights[indices].sum()

    rows = collect_sorted_rows(raking_weights(spark, data))
    assert {row[:3]: row[3] for row in rows} == Counter(exposed)
    assert {row[:3]: row[4] for row in rows} == pytest.approx(
        dict(zip(exposed, weights)), rel=1e-9
    )
