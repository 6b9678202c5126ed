"""Check the physical plan properties that jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from cohortkit.catalog import JOBS
from cohortkit.sources.layouts import CLAIM_TABLES, PATIENT_TABLES

SINGLE_SCAN_JOBS = [
    "attrition_funnel",
    "cohort_age_eligible",
    "patient_disposition",
    "rule_disagreements",
    "union_empty_source",
    "funnel_all_slots",
    "funnel_as_of",
    "funnel_sensitivity",
    "funnel_by_strata",
    "study_batch",
    "study_overlap",
    "count_patients",
    "time_to_first_fill",
    "outcome_rates",
]


@pytest.fixture
def plan_of(spark, sample_data, no_broadcast, capsys):
    def explain(name):
        JOBS[name](spark, sample_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_scan_node(plan, table_name):
    return next(
        block for block in plan.split("\n\n") if f"/{table_name}.parquet" in block
    )


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_each_large_table_is_scanned_once_and_joined_by_key(plan_of, name):
    plan = plan_of(name)
    scan_counts = Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan))
    assert [scan_counts[layout.name] for layout in PATIENT_TABLES] == [1] * len(
        PATIENT_TABLES
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|ExistingRDD", plan)


@pytest.mark.parametrize(
    "name",
    [
        "event_audit",
        "propensity_scores",
        "condition_prevalence",
        "patient_clusters",
        "approx_heavy_keys",
    ],
)
def test_multi_pass_jobs_scan_claim_tables_once(plan_of, monkeypatch, name):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    scan_counts = Counter(re.findall(r"Location: .*/(\w+)\.parquet", plan_of(name)))
    assert [scan_counts[layout.name] for layout in CLAIM_TABLES] == [1] * len(
        CLAIM_TABLES
    )
    assert scan_counts["prescription"] <= 1


def test_study_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("attrition_funnel")
    carrier_scan = find_scan_node(plan, "carrier")
    prescription_scan = find_scan_node(plan, "prescription")
    assert "StringStartsWith(clm_from_dt,2009)" in carrier_scan
    assert "StringStartsWith(line_icd9_dgns_cd_13,250)" in carrier_scan
    assert not re.search(
        "clm_id|clm_pmt_amt|load_date|line_icd9_dgns_cd_12", carrier_scan
    )
    assert "GreaterThanOrEqual(srvc_dt,20090101)" in prescription_scan
    assert (
        "struct<desynpuf_id:string,srvc_dt:string,prod_srvc_id:string>"
        in prescription_scan
    )


@pytest.mark.parametrize("name", ["attrition_funnel", "cohort_age_eligible"])
def test_study_pre_aggregates_by_patient_before_shuffling(plan_of, name):
    plan = plan_of(name)
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan) == ["patient_id"] * 3
    assert len(re.findall(r" Exchange \(\d+\)\n.*Aggregate", plan)) == plan.count(
        "- Exchange ("
    )
    assert plan.count("- BroadcastExchange (") <= 1


@pytest.mark.parametrize(
    "name", ["event_audit", "cost_before_after", "approx_cost_quantiles"]
)
def test_record_level_joins_salt_the_skewed_patient_id_key(plan_of, name):
    assert re.search(r"hashpartitioning\(patient_id#\d+, _salt", plan_of(name))
