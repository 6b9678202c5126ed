"""Attrition funnel jobs: patient counts after each study step, and reasons for exclusion."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.cohorts import with_exposure, with_fill_days
from cohortkit.operators.demographics import parse_beneficiaries
from cohortkit.operators.events import union_all
from cohortkit.operators.funnel import (
    FUNNEL_STEPS,
    count_steps,
    count_steps_by,
    step_count_aggs,
)
from cohortkit.operators.joins import join_patients
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.plans.text_rules import compare_steps_by_rule_set
from cohortkit.sources.layouts import BENEFICIARY
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.tables import DataSource, load_tables

_STRATA_COLUMNS = ("sex", "race", "esrd")


def attrition_funnel(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Count the patients remaining after each of the three steps, scanning each table once."""
    labels = [
        f"{study.condition.capitalize()} diagnosis in {study.period}",
        f"{study.drug_list.capitalize()} fill within {study.followup.months} months",
        f"Age >= {study.age.minimum} at index",
    ]
    counts = count_steps(study.progress(load_tables(spark, data)))
    label = F.element_at(F.lit(labels), F.col("step"))
    return counts.select("step", label.alias("label"), "patients")


def patient_disposition(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return each diagnosed patient's last completed step and first exclusion reason, if any."""
    tables = load_tables(spark, data)
    birth_dates = study.age.birth_dates(parse_beneficiaries(tables[BENEFICIARY]))
    exposure_status = with_exposure(
        study.diagnosed(tables), study.fills(tables), study.followup
    )
    patients = join_patients(
        exposure_status, birth_dates.withColumn("enrolled", F.lit(True)), "left"
    )
    reason = (
        F.when(F.isnull("patient_id"), "no_id")
        .when(F.isnull("index_date"), "no_index_date")
        .when(F.isnull("fill_days"), "no_listed_fill")
        .when(~F.col("exposed"), "no_fill_in_window")
        .when(F.isnull("enrolled"), "no_beneficiary")
        .when(F.isnull("birth_date"), "no_birth_date")
        .when(~study.age.is_met(), "too_young")
        .otherwise("included")
    )
    return patients.select(
        "patient_id",
        "index_date",
        study.last_step().alias("last_step"),
        reason.alias("reason"),
    )


def rule_disagreements(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return patients with a non-null ID whose last step differs between study and text rules."""
    steps = compare_steps_by_rule_set(study, load_tables(spark, data))
    return steps.where("main_step != text_step").withColumnRenamed(
        "text_step", "alternate_step"
    )


def funnel_by_strata(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Compute the funnel by sex, race and renal status, with all subtotals.

    Strata come from each patient's latest beneficiary row. Missing values are reported as
    ``'unknown'``; null marks a column that is rolled up in a subtotal.
    """
    tables = load_tables(spark, data)
    demographics = (
        parse_beneficiaries(tables[BENEFICIARY])
        .groupBy("patient_id")
        .agg(
            study.age.deciding_birth_date().alias("birth_date"),
            *(F.max_by(name, "row_seq").alias(name) for name in _STRATA_COLUMNS),
        )
    )
    strata_counts = (
        with_fill_days(study.diagnosed(tables), study.reachable_fills(tables))
        .transform(join_patients, demographics, "left")
        .withColumn("last_step", study.last_step())
        .fillna("unknown", _STRATA_COLUMNS)
        .groupBy(*_STRATA_COLUMNS)
        .agg(*step_count_aggs())
    )
    sum_aggs = [F.sum(name).alias(name) for name in FUNNEL_STEPS]
    # cube() returns no grand total for empty input, so union in a row of zeros.
    zero_row = create_literal_df(
        spark, [(0, 0, 0)], ", ".join(f"{name} bigint" for name in FUNNEL_STEPS)
    )
    return (
        union_all([strata_counts.cube(*_STRATA_COLUMNS).agg(*sum_aggs), zero_row])
        .groupBy(*_STRATA_COLUMNS)
        .agg(*sum_aggs)
    )


def _get_study_months(study: Study) -> list[datetime.date]:
    months = (
        datetime.date(year, month, 1) for year in study.years for month in range(1, 13)
    )
    return [month for month in months if f"{month:%Y%m}".startswith(study.period[:6])]


def funnel_by_index_month(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Compute the funnel for each month of the period, with a running total of the final cohort."""
    progress = study.progress(load_tables(spark, data)).where("index_date IS NOT NULL")
    months = create_literal_df(spark, zip(_get_study_months(study)), "index_month date")
    counts = count_steps_by(
        progress.withColumn("index_month", F.trunc("index_date", "MM")), months
    )
    return counts.withColumn(
        "aged_so_far", F.sum("aged").over(Window.orderBy("index_month"))
    )
