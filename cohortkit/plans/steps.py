"""Individual study steps exposed as standalone jobs.

Use these to inspect a step's input and output rows when debugging an unexpected count.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import completed_years, years_of_365_days
from cohortkit.operators.cohorts import (
    collect_fill_days,
    get_index_dates,
    patients,
    filter_exposed,
)
from cohortkit.operators.demographics import filter_by_age, parse_beneficiaries
from cohortkit.operators.events import (
    all_events,
    claim_events,
    diagnosis_claims,
    filter_by_period,
    to_events,
    union_all,
    with_parsed_dates,
)
from cohortkit.operators.joins import join_patients
from cohortkit.plans.cohorts import compute_yearly_index_dates
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import BENEFICIARY, CLAIM_TABLES
from cohortkit.sources.tables import DataSource, load_tables

_CLAIM_COLUMNS = ("source", "patient_id", "record_id AS claim_id", "raw_date")


def project_events(spark: SparkSession, data: DataSource) -> DataFrame:
    """Project all claims and fills onto a common schema, with typed dates and amounts."""
    return all_events(load_tables(spark, data)).drop("raw_date")


def normalize_dates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the raw and parsed service start and end dates of every claim."""
    tables = load_tables(spark, data)
    claims = union_all(
        to_events(tables[schema], schema, F.col("clm_thru_dt").alias("raw_thru_date"))
        for schema in CLAIM_TABLES
    ).selectExpr(*_CLAIM_COLUMNS, "raw_thru_date")
    return with_parsed_dates(claims, from_date="raw_date", thru_date="raw_thru_date")


def filter_study_period(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the claims in the study period, regardless of diagnosis."""
    return filter_by_period(
        claim_events(load_tables(spark, data)), study.period
    ).selectExpr(*_CLAIM_COLUMNS)


def filter_code_prefix(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    slot: str = "icd9_dgns_cd_1",
) -> DataFrame:
    """Return claims from any year with the study's diagnosis in ``slot`` (default: primary)."""
    tables = load_tables(spark, data)
    claims = union_all(
        to_events(tables[schema], schema, F.col(slot).alias("code"))
        for schema in CLAIM_TABLES
        if slot in schema.slots
    )
    return claims.where(study.diagnosis.matches_code("code")).selectExpr(
        *_CLAIM_COLUMNS, "code"
    )


def filter_any_diagnosis(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return claims in the period with the diagnosis in any slot, with provider and paid amount."""
    return study.qualifying_claims(load_tables(spark, data)).selectExpr(
        *_CLAIM_COLUMNS, "provider", "paid"
    )


def filter_code_set(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the fills whose code is on the study's drug list, with fill ID and raw date."""
    return study.fills(load_tables(spark, data)).selectExpr(
        "patient_id", "record_id AS fill_id", "raw_date", "code", "supply_days"
    )


def distinct_patients(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the distinct patients with at least one claim, who are the candidates for step 1."""
    return patients(claim_events(load_tables(spark, data)))


def earliest_event_date(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return each patient's earliest diagnosis date, including claims outside the study period."""
    claims = diagnosis_claims(load_tables(spark, data), study.diagnosis)
    return get_index_dates(claims).withColumnRenamed("index_date", "first_date")


def followup_end_rollover(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the follow-up window per patient and study year, rolling 29 February to 1 March."""
    followup = replace(study.followup, leap_day="rollover")
    index_dates = compute_yearly_index_dates(load_tables(spark, data), study)
    return index_dates.withColumn("window_end", followup.end())


def filter_followup_window(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the distinct fill dates in each patient's follow-up window, with the window bounds."""
    tables = load_tables(spark, data)
    patient_fill_days = join_patients(
        study.cohort(tables), collect_fill_days(study.reachable_fills(tables))
    )
    return patient_fill_days.select(
        "patient_id",
        "index_date",
        F.explode(F.filter("fill_days", study.followup.contains)).alias("event_date"),
        study.followup.end().alias("window_end"),
    )


def semi_join_exposed(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Apply step 2 to every study year, keeping index dates with a fill in their follow-up window."""
    tables = load_tables(spark, data)
    return filter_exposed(
        compute_yearly_index_dates(tables, study), study.fills(tables), study.followup
    )


def age_calendar(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return each cohort patient's resolved birth date and age at index in completed years."""
    tables = load_tables(spark, data)
    cohort = study.with_birth_dates(study.cohort(tables), tables)
    return cohort.withColumn("age", completed_years("birth_date", "index_date"))


def age_days365(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return each cohort patient's resolved birth date and age at index in 365-day years."""
    tables = load_tables(spark, data)
    cohort = study.with_birth_dates(study.cohort(tables), tables)
    return cohort.withColumn("age", years_of_365_days("birth_date", "index_date"))


def filter_min_age(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return the age-eligible cohort patients and their ages, regardless of exposure."""
    tables = load_tables(spark, data)
    eligible = filter_by_age(
        study.cohort(tables), parse_beneficiaries(tables[BENEFICIARY]), study.age
    )
    return eligible.select("patient_id", "index_date", study.age.age().alias("age"))
