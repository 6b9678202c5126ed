"""Boundary tests for each rule, using synthetic patient histories with hand-computed results."""

from decimal import Decimal

import pytest

from cohortkit.analyses.outcomes import outcome_rates, time_to_first_fill
from cohortkit.analyses.treatment import drug_adherence, drug_eras, treatment_pathways
from cohortkit.analyses.utilization import cost_before_after, hospital_stays
from cohortkit.plans.definitions import (
    cohort_confirmed,
    cohort_incident,
    cohort_reentry,
)
from tests.building import make_claim, condition, day, make_drug, make_fill, person
from tests.comparing import collect_sorted_rows


def test_drug_era_allows_30_day_gap_but_not_31(spark, tables_of):
    fills = [
        ("20090101", "10"),
        ("20090105", "2"),
        ("20090210", "1"),
        ("20090314", "1"),
    ]
    data_dir = tables_of(
        make_drug(), *(make_fill("A", date, supply=supply) for date, supply in fills)
    )
    assert [row[2:] for row in collect_sorted_rows(drug_eras(spark, data_dir))] == [
        (day("2009-01-01"), day("2009-02-10"), 3, 11),
        (day("2009-03-14"), day("2009-03-14"), 1, 1),
    ]


def test_early_refills_carry_over_until_window_end(spark, tables_of):
    # 60 covered days from 1 October, a gap, then 10 days of the last fill before 1 January.
    fills = [
        ("20091001", "30"),
        ("20091001", "5"),
        ("20091002", "30"),
        ("20091222", "90"),
    ]
    data_dir = tables_of(
        make_drug(),
        make_claim("A", "20090101"),
        *(make_fill("A", date, supply=supply) for date, supply in fills),
    )
    assert collect_sorted_rows(drug_adherence(spark, data_dir)) == [
        ("A", day("2009-10-01"), 92, 70, 70 / 92)
    ]


def test_adjacent_stays_merge_and_readmission_window_is_30_days(spark, tables_of):
    claims = [
        ("20090101", "20090103", "401"),
        ("20090104", "20081231", "250"),
        ("20090203", None, "401"),
        ("20090306", "20090307", None),
    ]
    data_dir = tables_of(
        *(
            make_claim("A", start, code, "inpatient", clm_thru_dt=end)
            for start, end, code in claims
        )
    )
    assert [
        row[1:] for row in collect_sorted_rows(hospital_stays(spark, data_dir))
    ] == [
        (day("2009-01-01"), day("2009-01-04"), True, True),
        (day("2009-02-03"), day("2009-02-03"), False, False),
        (day("2009-03-06"), day("2009-03-07"), False, False),
    ]


def test_confirmation_requires_second_claim_30_to_365_days_later(spark, tables_of):
    second_date_by_gap = {
        "29": "20090130",
        "30": "20090131",
        "365": "20100101",
        "366": "20100102",
    }
    data_dir = tables_of(
        *(
            make_claim(gap, date)
            for gap in second_date_by_gap
            for date in ("20090101", second_date_by_gap[gap])
        )
    )
    assert [
        row[0] for row in collect_sorted_rows(cohort_confirmed(spark, data_dir))
    ] == ["30", "365"]


def test_only_diagnosis_within_baseline_marks_patient_prevalent(spark, tables_of):
    prior_claims = {
        "diagnosed_365_before": ("20080601", "250"),
        "diagnosed_366_before": ("20080531", "250"),
        "seen_364_before": ("20080602", "401"),
        "seen_365_before": ("20080601", "401"),
    }
    rows = [
        make_claim(patient_id, *claim_args)
        for patient_id in prior_claims
        for claim_args in (prior_claims[patient_id], ["20090601"])
    ]
    incident_ids = [
        row[0] for row in collect_sorted_rows(cohort_incident(spark, tables_of(*rows)))
    ]
    assert incident_ids == ["diagnosed_366_before", "seen_365_before"]


def test_claims_within_window_do_not_extend_it(spark, tables_of):
    dates = ["20080229", "20090227", "20090228", "20100227", "20150101"]
    data_dir = tables_of(
        make_drug(),
        make_fill("A", "20100227"),
        *(make_claim("A", date) for date in dates),
    )
    assert [
        row[1:] for row in collect_sorted_rows(cohort_reentry(spark, data_dir))
    ] == [
        (1, day("2008-02-29"), day("2009-02-28"), False),
        (2, day("2009-02-28"), day("2010-02-28"), True),
        (3, day("2015-01-01"), day("2016-01-01"), False),
    ]


def test_correction_can_reassign_payment_to_another_patient(spark, tables_of):
    data_dir = tables_of(
        make_claim(
            "A", "20090601", clm_id="1", clm_pmt_amt="100", load_date=day("2009-06-05")
        ),
        make_claim("B", "20090601", clm_id="1", clm_pmt_amt="70"),
        *[make_fill("A", "20090531", tot_rx_cst_amt="1.25")] * 2,
        make_fill("A", "20100601", tot_rx_cst_amt="9"),
    )
    costs_by_patient = {
        row[0]: row[2:]
        for row in collect_sorted_rows(cost_before_after(spark, data_dir))
    }
    assert costs_by_patient == {"A": (0, Decimal("2.50"), 0, 0), "B": (0, 0, 70, 0)}


def test_drugs_started_on_same_day_share_pathway_step(spark, tables_of):
    data_dir = tables_of(
        *(
            make_drug("1", "metformin"),
            make_drug("1", "lovastatin"),
            make_drug("2", "insulin"),
        ),
        *(make_claim("A", "20090101"), make_claim("B", "20090101")),
        *(
            make_fill("A", "20090101", "2"),
            make_fill("A", "20090102", "1"),
            make_fill("A", "20200101", "2"),
        ),
    )
    expected = [("lovastatin+metformin>insulin", 1, 0.5), ("none", 1, 0.5)]
    assert collect_sorted_rows(treatment_pathways(spark, data_dir)) == expected


def test_person_time_is_untreated_through_first_fill_and_censored_at_death(
    spark, tables_of
):
    data_dir = tables_of(
        *(
            make_drug(),
            condition("stroke", "434"),
            *(make_claim(patient_id, "20091231") for patient_id in "ABC"),
        ),
        *(
            make_fill("A", "20100110"),
            make_claim("A", "20100115", "434"),
            person("B", death="20100105"),
        ),
    )
    stroke_rates = [
        row[1:]
        for row in collect_sorted_rows(outcome_rates(spark, data_dir))
        if row[0] == "stroke"
    ]
    assert stroke_rates == [
        (False, 10 + 5 + 365, 0, 0.0),
        (True, 5, 1, pytest.approx(365250 / 5)),
    ]
    survival_curve = sorted(collect_sorted_rows(time_to_first_fill(spark, data_dir)))
    assert survival_curve == [
        (5, 3, 0, 1, 1.0),
        (10, 2, 1, 0, 0.5),
        (365, 1, 0, 1, 0.5),
    ]
