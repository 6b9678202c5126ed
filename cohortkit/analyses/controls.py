"""Matching and weighting to make exposed patients comparable with the rest of the cohort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.analyses.conditions import build_diagnosis_profiles
from cohortkit.functions.dates import completed_years
from cohortkit.operators.cohorts import with_exposure
from cohortkit.operators.demographics import (
    parse_beneficiaries,
    with_latest_demographics,
)
from cohortkit.operators.matching import match_within_strata
from cohortkit.operators.neighbours import find_nearest_neighbours
from cohortkit.operators.raking import rake
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import BENEFICIARY
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import materialize


def matched_controls(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Match exposed patients 1:1 to unexposed controls on sex and birth year."""
    tables = load_tables(spark, data)
    patients = (
        with_latest_demographics(
            study.arms(tables), parse_beneficiaries(tables[BENEFICIARY])
        )
        .select(
            "patient_id", "exposed", "sex", F.year("birth_date").alias("birth_year")
        )
        .dropna()
    )
    return match_within_strata(patients, ["sex", "birth_year"])


def similar_patients(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Find each exposed patient's nearest unexposed neighbour by diagnosis categories.

    The search is approximate, but ``similarity`` is the pair's exact Jaccard index.
    """
    tables = load_tables(spark, data)
    cohort = build_diagnosis_profiles(tables, study)
    # Hash the categories: intersecting integer arrays is several times faster than string arrays.
    profiles = materialize(
        with_exposure(cohort, study.reachable_fills(tables), study.followup).selectExpr(
            "patient_id AS id",
            "transform(categories, name -> xxhash64(name)) AS items",
            "exposed",
        )
    )
    neighbours = find_nearest_neighbours(
        profiles.where("exposed"), profiles.where("NOT exposed")
    )
    return neighbours.withColumnRenamed("id", "patient_id")


def raking_weights(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    sweeps: int = 50,
) -> DataFrame:
    """Compute weights that calibrate the exposed arm to the cohort's sex, race and age marginals."""
    tables = load_tables(spark, data)
    age = completed_years("birth_date", "index_date")
    age_band = F.when(age < 65, "under65").when(age < 75, "65to74").otherwise("75up")
    margin_cols = ["sex", "race", "age_band"]
    cell_counts = (
        with_latest_demographics(
            study.arms(tables), parse_beneficiaries(tables[BENEFICIARY])
        )
        .dropna(subset=["birth_date", "sex", "race"])
        .withColumn("age_band", age_band)
        .groupBy(*margin_cols)
        .agg(F.count_if("exposed").alias("sampled"), F.count("*").alias("population"))
    )
    weighted_cells = rake(cell_counts, margin_cols, sweeps).where("sampled > 0")
    return weighted_cells.selectExpr(*margin_cols, "sampled AS patients", "weight")
