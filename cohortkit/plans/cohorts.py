"""Jobs that return the cohort at each study step and the records that qualify its patients."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import column_names_array
from cohortkit.functions.dates import completed_years, years_of_365_days
from cohortkit.operators.cohorts import (
    Followup,
    join_followup_events,
    get_index_dates,
    patients,
    filter_exposed,
)
from cohortkit.operators.demographics import (
    filter_by_age,
    parse_beneficiaries,
    with_demographics,
    with_latest_demographics,
)
from cohortkit.operators.events import (
    diagnosis_claims,
    get_earliest_events,
    filter_by_period,
    matching_slot_events,
)
from cohortkit.operators.joins import join_patients
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import BENEFICIARY, CLAIM_TABLES
from cohortkit.sources.tables import DataSource, Tables, load_tables


def cohort_diagnosed(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the patients with the study's diagnosis on a claim in the study period."""
    return patients(study.qualifying_claims(load_tables(spark, data)))


def cohort_indexed(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return each diagnosed patient's index date, or null if no qualifying date can be parsed."""
    return study.diagnosed(load_tables(spark, data))


def drug_exposures(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return all fills of the study drug in any year, including duplicates."""
    return study.fills(load_tables(spark, data)).select(
        "patient_id", "event_date", "code"
    )


def cohort_exposed(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the diagnosed patients who filled the study drug within their follow-up window."""
    tables = load_tables(spark, data)
    return filter_exposed(
        study.cohort(tables), study.reachable_fills(tables), study.followup
    )


def cohort_age_eligible(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the final cohort: diagnosed, exposed and at least the minimum age at index."""
    tables = load_tables(spark, data)
    exposed = cohort_exposed(spark, tables, study)
    eligible = filter_by_age(
        exposed, parse_beneficiaries(tables[BENEFICIARY]), study.age
    )
    return eligible.select("patient_id", "index_date")


def union_claim_sources(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Union the qualifying claims from all three claim tables, one row per source row."""
    return study.qualifying_claims(load_tables(spark, data)).selectExpr(
        "source", "patient_id", "record_id AS claim_id", "raw_date", "event_date"
    )


def _get_diagnosis_matches(tables: Tables, study: Study) -> DataFrame:
    return filter_by_period(
        matching_slot_events(tables, study.diagnosis), study.period
    ).selectExpr(
        "source",
        "patient_id",
        "record_id AS claim_id",
        "event_date",
        "slot",
        "code",
        "slot_no",
    )


def diagnosis_hits(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the step 1 matches: one row per matching diagnosis slot of a claim in the period."""
    return _get_diagnosis_matches(load_tables(spark, data), study).drop("slot_no")


def first_event_per_patient(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the claim and slot that determine each patient's index date.

    Same-day ties are broken by source (inpatient, outpatient, carrier), slot, claim ID and code.
    """
    source_rank = F.array_position(
        column_names_array([table.name for table in CLAIM_TABLES]), F.col("source")
    )
    matches = _get_diagnosis_matches(load_tables(spark, data), study)
    index_events = get_earliest_events(
        matches, source_rank, "slot_no", "claim_id", "code"
    )
    return index_events.select(
        "patient_id", "event_date", "source", "slot", "claim_id", "code"
    )


def join_exposures(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the study drug fills within each patient's follow-up window, including duplicates."""
    tables = load_tables(spark, data)
    fills = join_followup_events(
        study.cohort(tables), study.reachable_fills(tables), study.followup
    )
    return fills.selectExpr(
        "patient_id", "index_date", "event_date", "code", "day_offset AS days_after"
    )


def join_demographics(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the cohort's beneficiary rows, with age at index in calendar and 365-day years."""
    tables = load_tables(spark, data)
    return with_demographics(
        study.cohort(tables), parse_beneficiaries(tables[BENEFICIARY])
    ).select(
        "row_seq",
        "patient_id",
        "index_date",
        "birth_date",
        completed_years("birth_date", "index_date").alias("age"),
        years_of_365_days("birth_date", "index_date").alias("age_days365"),
    )


def join_latest_demographics(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return each cohort patient's latest beneficiary row, with an age eligibility flag."""
    tables = load_tables(spark, data)
    joined = with_latest_demographics(
        study.cohort(tables), parse_beneficiaries(tables[BENEFICIARY])
    )
    return joined.withColumn("old_enough", study.age.is_met()).drop("row_seq")


def compute_yearly_index_dates(tables: Tables, study: Study) -> DataFrame:
    """Compute an index date per patient and ``study_year``, excluding null IDs and dates."""
    claims = diagnosis_claims(tables, study.diagnosis)
    index_dates = get_index_dates(claims, F.year("event_date").alias("study_year"))
    return index_dates.where("patient_id IS NOT NULL AND index_date IS NOT NULL")


def followup_end(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the window end and fill count per patient and study year under both leap day rules."""
    tables = load_tables(spark, data)
    clamped = replace(study.followup, leap_day="clamp")
    rollover = replace(study.followup, leap_day="rollover")
    daily_fills = (
        study.fills(tables)
        .groupBy("patient_id", "event_date")
        .count()
        .groupBy("patient_id")
        .agg(F.collect_list(F.struct("event_date", "count")).alias("days"))
    )

    def count_fills_within(followup: Followup) -> Column:
        counts = F.filter("days", lambda day: followup.contains(day["event_date"]))[
            "count"
        ]
        zero = F.lit(0).cast("bigint")
        return F.coalesce(F.aggregate(counts, zero, lambda acc, x: acc + x), zero)

    joined = join_patients(
        compute_yearly_index_dates(tables, study), daily_fills, "left"
    )
    return joined.select(
        "patient_id",
        "study_year",
        "index_date",
        clamped.end().alias("end_clamped"),
        rollover.end().alias("end_rollover"),
        count_fills_within(clamped).alias("fills_clamped"),
        count_fills_within(rollover).alias("fills_rollover"),
    )
