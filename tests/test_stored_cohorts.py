"""Tests for incremental cohort refreshes, resumable studies, and analyst extracts and samples."""

import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortkit import DIABETES_STUDY, AgeRule, Study, Tables
from cohortkit.plans.extracts import cohort_extract, patient_sample
from cohortkit.plans.stored import ResumableStudy, StoredCohort, cohort_refresh
from cohortkit.sources.layouts import (
    BENEFICIARY,
    CARRIER,
    DRUG_LISTS,
    EVENT_TABLES,
    PATIENT_ID_COLUMN,
    PATIENT_TABLES,
)
from cohortkit.sources.store import VersionStore
from tests.building import make_claim, day, make_drug, make_fill, person, write_table
from tests.comparing import fetch_sql_rows, sort_rows, collect_sorted_rows


def test_late_claim_can_remove_patient_from_final_cohort(spark, tables_of, tmp_path):
    early_load_date = day("2010-06-30")
    data_dir = tables_of(
        make_drug(),
        person("A"),
        make_claim("A", "20091201", load_date=early_load_date),
        make_fill("A", "20100601", load_date=early_load_date),
        make_claim("A", "20090105"),
        make_fill("B", "20090601", load_date=early_load_date),
        make_claim("B", "20090105"),
    )
    for _ in ("first run", "retry"):
        assert collect_sorted_rows(
            cohort_refresh(spark, data_dir, folder=f"{tmp_path}/cohort")
        ) == [
            ("A", day("2009-12-01"), 3, day("2009-01-05"), 1, "changed"),
            ("B", None, 0, day("2009-01-05"), 2, "new"),
        ]


def test_out_of_order_and_repeated_refreshes_match_full_run(
    spark, awkward_data, tmp_path
):
    tables = Tables.from_parquet(spark, awkward_data)
    cutoff = day("2009-12-31")
    late_delivery = tables.delivered(after=cutoff)
    early_delivery = tables.delivered(through=cutoff)
    for delivery in (late_delivery, early_delivery, late_delivery):
        StoredCohort(spark, str(tmp_path)).refresh(delivery)
    cohort_df = StoredCohort(spark, str(tmp_path)).read()
    assert collect_sorted_rows(cohort_df) == sort_rows(
        fetch_sql_rows(awkward_data, "FROM progress")
    )


def test_study_resumes_from_failed_step(spark, awkward_data, tmp_path, monkeypatch):
    tables = Tables.from_parquet(spark, awkward_data)
    beneficiary_df = tables[BENEFICIARY]
    failing_df = beneficiary_df.withColumn(
        "bene_birth_dt", F.raise_error("disk lost").cast("string")
    )
    with pytest.raises(Exception, match="disk lost"):
        ResumableStudy(spark, str(tmp_path)).run(tables.replace(beneficiary=failing_df))

    # Remove the methods that compute the first two steps, so their saved results must be reused.
    with monkeypatch.context() as patch:
        patch.delattr(Study, "diagnosed")
        patch.delattr(Study, "reachable_fills")
        reloaded_tables = Tables.from_parquet(spark, awkward_data)
        resumed_df = ResumableStudy(spark, str(tmp_path)).run(reloaded_tables)
    expected_sql = """SELECT step, patient_id, index_date, step < 3
        FROM range(1, 4) steps(step) JOIN progress ON last_step >= step"""
    assert collect_sorted_rows(resumed_df) == sort_rows(
        fetch_sql_rows(awkward_data, expected_sql)
    )

    other_study = replace(DIABETES_STUDY, age=AgeRule(40))
    rerun_df = ResumableStudy(spark, str(tmp_path), other_study).run(
        tables, through_step=1
    )
    assert collect_sorted_rows(rerun_df.select("reused").distinct()) == [(False,)]


def test_step_is_recomputed_when_inputs_change(spark, tables_of, tmp_path):
    data_dir = tables_of(
        make_drug(),
        person("A"),
        make_claim("A", "20090301"),
        make_fill("A", "20090401"),
    )

    def run_study():
        steps_df = ResumableStudy(spark, f"{tmp_path}/study").run(
            Tables.from_parquet(spark, data_dir)
        )
        return collect_sorted_rows(steps_df.select("step", "patient_id", "reused"))

    assert run_study() == [(1, "A", False), (2, "A", False), (3, "A", False)]
    write_table(
        Path(data_dir, "drug_lists.parquet"), DRUG_LISTS, [make_drug("another code")]
    )
    assert run_study() == [(1, "A", True)]
    write_table(
        Path(data_dir, "carrier.parquet"), CARRIER, [make_claim("B", "20090301")]
    )
    assert run_study() == [(1, "B", False)]


def test_extract_includes_all_raw_columns_and_is_overwritten_on_rerun(
    spark, tables_of, tmp_path
):
    def make_patient_rows(patient_id):
        return [
            make_drug(),
            person(patient_id),
            make_claim(patient_id, "20090301"),
            make_fill(patient_id, "20090401"),
        ]

    extract_dir = f"{tmp_path}/extract"
    cohort_extract(spark, tables_of(*make_patient_rows("old")), folder=extract_dir)
    cohort_extract(
        spark,
        tables_of(*make_patient_rows("new"), make_claim("new", "20080229")),
        folder=extract_dir,
    )
    version_dir = VersionStore(spark, extract_dir).current()
    assert collect_sorted_rows(spark.read.parquet(f"{version_dir}/cohort")) == [
        ("new", day("2009-03-01"))
    ]
    records = []
    for layout in EVENT_TABLES:
        events_df = spark.read.parquet(f"{version_dir}/{layout.name}")
        assert events_df.columns == [
            *layout.text_columns,
            "load_date",
            "index_date",
            "day_offset",
        ]
        records += collect_sorted_rows(
            events_df.select(PATIENT_ID_COLUMN, "day_offset")
        )
    assert records == [("new", 0), ("new", 31)]


def test_sample_includes_all_records_for_about_five_percent_of_patients(
    spark, large_sample_data, tmp_path
):
    sampled = collect_sorted_rows(
        patient_sample(spark, large_sample_data, folder=str(tmp_path))
    )
    population = fetch_sql_rows(
        large_sample_data,
        """SELECT desynpuf_id, count_if(kind = 1), count_if(kind = 2), count_if(kind = 3)
        FROM (SELECT desynpuf_id, 1 AS kind FROM raw_claims
              UNION ALL SELECT desynpuf_id, 2 FROM prescription
              UNION ALL SELECT desynpuf_id, 3 FROM beneficiary)
        WHERE desynpuf_id IS NOT NULL GROUP BY ALL""",
    )
    assert set(sampled) <= set(population)
    assert abs(len(sampled) - 0.05 * len(population)) <= 5 * math.sqrt(
        0.0475 * len(population)
    )
    version_dir = VersionStore(spark, str(tmp_path)).current()
    for name in (f"{layout.name}.parquet" for layout in PATIENT_TABLES):
        source_df = spark.read.parquet(f"{large_sample_data}/{name}")
        assert spark.read.parquet(f"{version_dir}/{name}").dtypes == source_df.dtypes


def test_sampling_depends_only_on_patient_id(spark, tables_of):
    def get_sampled_ids(*rows):
        return {
            row[0]
            for row in patient_sample(spark, tables_of(*rows), fraction=0.3).collect()
        }

    patient_ids = [f"P{i}" for i in range(100)]
    ids_from_claims = get_sampled_ids(
        make_claim(None, "x"),
        *(make_claim(patient_id, "x") for patient_id in patient_ids),
    )
    assert (
        get_sampled_ids(*map(person, patient_ids[:50] * 2))
        == ids_from_claims & set(patient_ids[:50])
        != set()
    )
    assert None not in ids_from_claims
