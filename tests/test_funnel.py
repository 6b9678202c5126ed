"""Test the three attrition steps on synthetic patients, each covering one cohort edge case."""

import random
from dataclasses import replace

import pytest

from cohortkit import DIABETES_STUDY, AgeRule, DiagnosisRule, Followup, Tables
from cohortkit.plans import cohorts
from cohortkit.plans.attrition import (
    attrition_funnel,
    patient_disposition,
    rule_disagreements,
)
from cohortkit.plans.variants import funnel_all_slots, union_empty_source
from cohortkit.sources.layouts import ALL_TABLES, CARRIER, INPATIENT
from tests.building import (
    generate_edge_case_rows,
    make_claim,
    make_drug,
    make_fill,
    person,
    write_table,
    write_tables,
)
from tests.comparing import collect_sorted_rows

ADMITTING = "admtng_icd9_dgns_cd"
LINE_12 = "line_icd9_dgns_cd_12"


def make_patient_rows(
    patient_id, claims=(("20090315",),), fills=(("20090601",),), births=("19400101",)
):
    return [
        *(make_claim(patient_id, *values) for values in claims),
        *(make_fill(patient_id, *values) for values in fills),
        *(person(patient_id, birth_date) for birth_date in births),
    ]


EDGE_CASE_ROWS = [
    make_drug(),
    *make_patient_rows(
        "first_day", [("20090315", "25000", "inpatient", ADMITTING)], [("20090316",)]
    ),
    *make_patient_rows(
        "on_index",
        [("20090315", "250", "outpatient", "icd9_dgns_cd_10")],
        [("20090315",)],
    ),
    *make_patient_rows(
        "anniversary",
        [("20090315", "250", "carrier", "line_icd9_dgns_cd_13")],
        [("20100315",)],
    ),
    *make_patient_rows("last_day_just_65", fills=[("20100314",)], births=["19440315"]),
    *make_patient_rows("a_day_short", births=["19440316"]),
    *make_patient_rows("leap_birthday", [("20090228",)], births=["19440229"]),
    *make_patient_rows("line_12", [("20090315", "25000", "carrier", LINE_12)]),
    *make_patient_rows("other_years", [("20081231",), ("20100101",)]),
    *make_patient_rows("not_a_prefix", [("20090315", "V2501"), ("20090315", " 250")]),
    *make_patient_rows(
        "three_claims",
        claims=[("20081101",), ("20090201",), ("20090901",)],
        fills=[("20090115",), ("20100301",)],
    ),
    *make_patient_rows(
        "three_fills", fills=[("20090401",), ("20090401",), ("20090501",)]
    ),
    *make_patient_rows("lost_zeros", fills=[("20090601", "42")]),
    *make_patient_rows("not_enrolled", births=[]),
    *make_patient_rows("two_births", births=["19400101", "19600101"]),
    *make_patient_rows("impossible_date", [("20090230",)]),
    *make_patient_rows("blank_birth", births=[None]),
    *make_patient_rows(None),
]
EXPECTED_DISPOSITIONS = {
    "first_day": (3, "included"),
    "on_index": (1, "no_fill_in_window"),
    "anniversary": (1, "no_fill_in_window"),
    "last_day_just_65": (3, "included"),
    "a_day_short": (2, "too_young"),
    "leap_birthday": (2, "too_young"),
    "three_claims": (1, "no_fill_in_window"),
    "three_fills": (3, "included"),
    "lost_zeros": (1, "no_listed_fill"),
    "not_enrolled": (2, "no_beneficiary"),
    "two_births": (3, "included"),
    "impossible_date": (1, "no_index_date"),
    "blank_birth": (2, "no_birth_date"),
    None: (1, "no_id"),
}


@pytest.fixture(scope="module")
def edges(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edges"), EDGE_CASE_ROWS)


def get_funnel_counts(spark, data, study=DIABETES_STUDY):
    return [
        patient_count
        for _, _, patient_count in collect_sorted_rows(
            attrition_funnel(spark, data, study)
        )
    ]


def get_last_steps(spark, data, study=DIABETES_STUDY):
    progress_df = study.progress(Tables.from_parquet(spark, data))
    return dict(progress_df.select("patient_id", "last_step").collect())


def test_disposition_reports_last_step_and_reason_per_patient(spark, edges):
    actual = {
        row[0]: tuple(row[2:]) for row in patient_disposition(spark, edges).collect()
    }
    assert actual == EXPECTED_DISPOSITIONS
    assert get_funnel_counts(spark, edges) == [14, 8, 4]


@pytest.mark.parametrize(
    ("change", "moved"),
    [
        ({"diagnosis": DiagnosisRule(("250",))}, {"line_12": 3}),
        ({"age": AgeRule(method="days365")}, {"a_day_short": 3, "leap_birthday": 3}),
        ({"age": AgeRule(birth_row="last")}, {"two_births": 2}),
        ({"followup": Followup(closed_ends=True)}, {"on_index": 3, "anniversary": 3}),
        ({"followup": Followup(months=14)}, {"anniversary": 3, "three_claims": 3}),
    ],
)
def test_rule_change_affects_only_boundary_patients(spark, edges, change, moved):
    expected = {
        patient_id: step for patient_id, (step, _) in EXPECTED_DISPOSITIONS.items()
    } | moved
    assert get_last_steps(spark, edges, replace(DIABETES_STUDY, **change)) == expected


def test_leap_day_rules_differ_on_the_last_day_of_february(spark, tables_of):
    data = tables_of(
        make_drug(), *make_patient_rows("leap", [("20080229",)], [("20090228",)])
    )
    clamped_study = replace(DIABETES_STUDY, period="2008")
    assert get_last_steps(spark, data, clamped_study) == {"leap": 1}
    rollover_study = replace(clamped_study, followup=Followup(leap_day="rollover"))
    assert get_last_steps(spark, data, rollover_study) == {"leap": 3}


def test_text_rules_disagree_on_age_duplicate_beneficiaries_and_invalid_dates(
    spark, edges
):
    assert collect_sorted_rows(rule_disagreements(spark, edges)) == [
        ("a_day_short", 2, 3),
        ("impossible_date", 1, 2),
        ("leap_birthday", 2, 3),
        ("two_births", 3, 2),
    ]


def test_only_text_rules_match_null_code_to_empty_code_list_entry(spark, tables_of):
    data = tables_of(
        make_drug(""), *make_patient_rows("blank", fills=[("20090601", None)])
    )
    assert collect_sorted_rows(rule_disagreements(spark, data)) == [("blank", 1, 3)]


def test_including_skipped_diagnosis_slot_can_exclude_a_patient(spark, tables_of):
    claims = [("20090105", "250", "carrier", LINE_12), ("20091201",)]
    data = tables_of(make_drug(), *make_patient_rows("moved", claims, [("20100601",)]))
    expected = [(1, 1, 1, 0, 0), (2, 1, 0, 0, 1), (3, 1, 0, 0, 1)]
    assert collect_sorted_rows(funnel_all_slots(spark, data)) == expected


def test_missing_claim_table_raises_unless_job_allows_it(spark, tmp_path):
    for layout in ALL_TABLES:
        if layout is not INPATIENT:
            write_table(tmp_path / f"{layout.name}.parquet", layout, EDGE_CASE_ROWS)
    counts_by_subset = {
        row[:3]: row[3:] for row in union_empty_source(spark, tmp_path).collect()
    }
    assert (
        counts_by_subset[True, True, True]
        == counts_by_subset[False, True, True]
        == (13, 7, 3)
    )
    assert counts_by_subset[True, False, False] == (0, 0, 0)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        attrition_funnel(spark, tmp_path)


def test_tables_can_be_built_from_dataframes(spark, edges):
    carrier_df = Tables.from_parquet(spark, edges)[CARRIER]
    assert get_funnel_counts(spark, Tables.from_frames(spark, carrier=carrier_df)) == [
        12,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="carier"):
        Tables.from_frames(spark, carier=carrier_df)


@pytest.mark.parametrize("seed", [1, 2])
def test_cohorts_are_nested_consistent_and_invariant_to_duplicates_and_row_order(
    spark, tables_of, seed
):
    rows = generate_edge_case_rows(seed, patients=60)
    data = tables_of(*rows)

    def collect_members(job):
        return {tuple(row[:2]) for row in job(spark, data).collect()}

    indexed = collect_members(cohorts.cohort_indexed)
    exposed = collect_members(cohorts.cohort_exposed)
    eligible = collect_members(cohorts.cohort_age_eligible)
    assert set() < eligible < exposed < indexed
    assert collect_members(cohorts.first_event_per_patient) == indexed
    assert collect_members(cohorts.join_exposures) == exposed
    assert get_funnel_counts(spark, data) == [len(indexed), len(exposed), len(eligible)]

    duplicated_rows = random.Random(seed).sample(rows * 2, 2 * len(rows))
    assert get_last_steps(spark, tables_of(*duplicated_rows)) == get_last_steps(
        spark, data
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: replace(DIABETES_STUDY, period="last year"),
        lambda: Followup(leap_day="skip"),
        lambda: AgeRule(method="lunar"),
        lambda: AgeRule(birth_row="first"),
        lambda: DiagnosisRule("250"),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises((TypeError, ValueError)):
        make()
