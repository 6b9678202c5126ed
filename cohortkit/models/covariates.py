"""Demographic covariates shared by the exposure and outcome models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import completed_years
from cohortkit.operators.demographics import (
    parse_beneficiaries,
    with_latest_demographics,
)
from cohortkit.plans.study import Study
from cohortkit.sources.layouts import BENEFICIARY
from cohortkit.sources.tables import Tables

DEMOGRAPHIC_TERMS = ("age", "female", "esrd")


def build_demographic_covariates(
    tables: Tables, study: Study, cohort: DataFrame | None = None
) -> DataFrame:
    """Return the cohort with demographic covariates from each patient's latest beneficiary row.

    Patients whose birth date is missing or after the index date are dropped. ``age`` is the age on
    the index date, centred at 75 and scaled to decades. ``female`` and ``esrd`` are binary
    indicators that default to 0 when unknown. If ``cohort`` is given, its columns are preserved.
    """
    arms = study.arms(tables, cohort)
    return (
        with_latest_demographics(arms, parse_beneficiaries(tables[BENEFICIARY]))
        .where("birth_date <= index_date")
        .select(
            *arms.columns,
            "death_date",
            ((completed_years("birth_date", "index_date") - 75) / 10).alias("age"),
            F.expr("double(sex <=> '2') AS female"),
            F.expr("double(esrd <=> 'Y') AS esrd"),
        )
    )
