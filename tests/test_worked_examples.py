"""Test job outputs against hand-calculated results for four synthetic patients.

Patient A is diagnosed on 29 February 2008 and 1 March 2009, and fills the study drug within the
follow-up window. B is diagnosed on 1 March 2009, a day before turning 65, and fills it exactly one
year later, which is outside the window. C has the diagnosis only in the diagnosis column that the
study excludes, and D only on a claim with an invalid date.
"""

import pytest

from cohortkit.catalog import JOBS
from tests.building import (
    DRUG_CODE,
    make_claim,
    condition,
    make_drug,
    make_fill,
    person,
    write_tables,
)

INPUT_ROWS = [
    make_drug(),
    make_drug("2", "other_statin"),
    make_drug("3", "other_statin"),
    condition("diabetes", "250"),
    condition("hypertension", "401"),
    person("A", "19440229", row_seq=1),
    person("A", "19500101", row_seq=2),
    person("B", "19440302", "20090410", row_seq=3),
    make_claim("A", "20080229", clm_id="1", prvdr_num="Y"),
    make_claim(
        "A",
        "20090301",
        source="inpatient",
        clm_id="2",
        prvdr_num="X",
        clm_thru_dt="20090303",
        clm_pmt_amt="12.5",
        icd9_dgns_cd_2="4019",
    ),
    make_claim(
        "B", "20090301", "2504", slot="line_icd9_dgns_cd_13", clm_id="3", prvdr_num="Y"
    ),
    make_claim("B", "20081201", "4019", source="outpatient", clm_id="4"),
    make_claim("C", "20090601", " 250", clm_id="5", line_icd9_dgns_cd_12="250"),
    make_claim("D", "20090230", clm_id="6"),
    make_fill("A", "20090228", pde_id="1"),
    make_fill("A", "20090401", supply="10", pde_id="2"),
    make_fill("B", "20100301", pde_id="3"),
    make_fill("B", "20100220", "2", pde_id="4"),
    make_fill("E", "20090101", "42", pde_id="5"),
]

# Each case is (job name, SQL filter on the job output, expected rows as space-separated values).
EXAMPLES = [
    ("cohort_diagnosed", "true", ["A", "B", "D"]),
    ("distinct_patients", "true", ["A", "B", "C", "D"]),
    ("earliest_event_date", "true", ["A 2008-02-29", "B 2009-03-01", "D None"]),
    (
        "project_events",
        "record_id = '2'",
        [
            "inpatient A 2 2009-03-01 12.50 2011-01-07",
            "prescription A 2 2009-04-01 None 2011-01-07",
        ],
    ),
    (
        "normalize_dates",
        "claim_id IN ('2', '6')",
        [
            "inpatient A 2 20090301 20090303 2009-03-01 2009-03-03",
            "carrier D 6 20090230 None None None",
        ],
    ),
    (
        "filter_study_period",
        "source != 'inpatient'",
        ["carrier B 3 20090301", "carrier C 5 20090601", "carrier D 6 20090230"],
    ),
    (
        "filter_code_prefix",
        "source = 'carrier'",
        ["carrier A 1 20080229 25000", "carrier D 6 20090230 25000"],
    ),
    (
        "filter_any_diagnosis",
        "patient_id != 'D'",
        ["inpatient A 2 20090301 X 12.50", "carrier B 3 20090301 Y None"],
    ),
    (
        "union_claim_sources",
        "source = 'carrier'",
        ["carrier B 3 20090301 2009-03-01", "carrier D 6 20090230 None"],
    ),
    (
        "diagnosis_hits",
        "source = 'carrier'",
        [
            "carrier B 3 2009-03-01 line_icd9_dgns_cd_13 2504",
            "carrier D 6 None icd9_dgns_cd_1 25000",
        ],
    ),
    (
        "filter_code_set",
        "fill_id > '1'",
        [f"A 2 20090401 {DRUG_CODE} 10", f"B 3 20100301 {DRUG_CODE} 30"],
    ),
    (
        "drug_exposures",
        "true",
        [
            f"A 2009-02-28 {DRUG_CODE}",
            f"A 2009-04-01 {DRUG_CODE}",
            f"B 2010-03-01 {DRUG_CODE}",
        ],
    ),
    ("filter_followup_window", "true", ["A 2009-03-01 2009-04-01 2010-03-01"]),
    ("semi_join_exposed", "true", ["A 2009 2009-03-01"]),
    ("followup_end_rollover", "study_year = 2008", ["A 2008 2008-02-29 2009-03-01"]),
    (
        "followup_end",
        "true",
        [
            "A 2008 2008-02-29 2009-02-28 2009-03-01 0 1",
            "A 2009 2009-03-01 2010-03-01 2010-03-01 1 1",
            "B 2009 2009-03-01 2010-03-01 2010-03-01 0 0",
        ],
    ),
    (
        "age_calendar",
        "true",
        ["A 2009-03-01 1944-02-29 65", "B 2009-03-01 1944-03-02 64"],
    ),
    (
        "age_days365",
        "true",
        ["A 2009-03-01 1944-02-29 65.047", "B 2009-03-01 1944-03-02 65.041"],
    ),
    ("filter_min_age", "true", ["A 2009-03-01 65"]),
    (
        "join_demographics",
        "patient_id = 'A'",
        ["1 A 2009-03-01 1944-02-29 65 65.047", "2 A 2009-03-01 1950-01-01 59 59.203"],
    ),
    (
        "join_latest_demographics",
        "patient_id = 'A'",
        ["A 2009-03-01 1950-01-01 None 1 1 None False"],
    ),
    (
        "funnel_by_index_month",
        "month(index_month) BETWEEN 2 AND 4",
        ["2009-02-01 0 0 0 0", "2009-03-01 2 1 1 1", "2009-04-01 0 0 0 1"],
    ),
    ("cohort_new_users", "true", ["B 2009-03-01 2010-02-20 other_statin"]),
    (
        "column_profile",
        "source = 'carrier' AND column_name = 'icd9_dgns_cd_1'",
        ["carrier icd9_dgns_cd_1 4 1 2 4 5"],
    ),
    ("beneficiary_conflicts", "true", ["A bene_birth_dt 2 19440229 19500101"]),
    (
        "delivery_lag",
        "source = 'carrier'",
        ["carrier 19 1 0.333", "carrier 22 1 0.667", "carrier 35 1 1.0"],
    ),
    (
        "code_near_misses",
        "true",
        ["diagnosis  250 250 1 1", f"drug 42 {DRUG_CODE} 1 1"],
    ),
    (
        "code_list_usage",
        "true",
        [f"lovastatin {DRUG_CODE} 3", "other_statin 2 1", "other_statin 3 0"],
    ),
    (
        "slot_yield",
        "source = 'carrier' AND hits > 0",
        [
            "carrier icd9_dgns_cd_1 1 1 1",
            "carrier line_icd9_dgns_cd_12 1 1 1",
            "carrier line_icd9_dgns_cd_13 1 1 1",
        ],
    ),
    (
        "baseline_features",
        "true",
        ["A 2009-03-01 0 0 0 1 0 ", "B 2009-03-01 0 1 0 0 1 hypertension"],
    ),
    ("covariate_balance", "true", ["401 0 1 None"]),
    (
        "condition_prevalence",
        "list_name = 'diabetes'",
        [
            "diabetes 2008 1 1 2 0.5",
            "diabetes 2009 3 2 3 1.0",
            "diabetes 2010 0 0 0 None",
        ],
    ),
    ("exposure_by_provider", "true", ["X 1 1 1.0", "Y 1 0 0.0"]),
    (
        "fill_prior_diagnosis",
        "patient_id = 'A'",
        ["A 2009-02-28 2008-02-29 2009-03-01 365", "A 2009-04-01 2009-03-01 None 31"],
    ),
    ("concurrent_drug_use", "true", ["2 1 1 21 21 0.5"]),
    (
        "patient_month_panel",
        "panel_month < DATE '2009-05-01' OR patient_id = 'B'",
        [
            "A 2009-03-01 2009-03-01 31 1 3 29 1 False",
            "A 2009-04-01 2009-03-01 30 0 0 10 2 False",
            "B 2009-03-01 2009-03-01 31 1 0 0 1 False",
            "B 2009-04-01 2009-03-01 10 0 0 0 2 True",
        ],
    ),
]


@pytest.fixture(scope="module")
def four_patients(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("four-patients"), INPUT_ROWS)


def collect_as_lines(df) -> list[str]:
    def format_value(value) -> str:
        return str(round(value, 3) if isinstance(value, float) else value)

    return sorted(" ".join(map(format_value, row)) for row in df.collect())


@pytest.mark.parametrize(
    ("name", "kept", "expected"), EXAMPLES, ids=[case[0] for case in EXAMPLES]
)
def test_job_returns_expected_rows(spark, four_patients, name, kept, expected):
    assert collect_as_lines(JOBS[name](spark, four_patients).where(kept)) == sorted(
        expected
    )


def test_comorbidity_sets_excludes_study_diagnosis(spark, four_patients):
    result_df = JOBS["comorbidity_sets"](
        spark, four_patients, min_patients=1, max_size=2
    )
    assert collect_as_lines(result_df) == ["401 1 1 0.5"]
