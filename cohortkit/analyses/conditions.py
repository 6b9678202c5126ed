"""Condition prevalence and comorbidity analyses."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import diagnosis_category
from cohortkit.operators.code_lists import with_prefix_matches
from cohortkit.operators.events import (
    filter_valid_events,
    filter_by_period,
    slot_events,
    union_all,
)
from cohortkit.operators.itemsets import find_frequent_itemsets
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import DIAGNOSIS_LISTS
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize


def condition_prevalence(
    spark: SparkSession, data: DataSource, years: Sequence[int] = (2008, 2009, 2010)
) -> DataFrame:
    """Compute patient counts, new patient counts and prevalence per listed condition and year.

    ``population`` is the number of patients with any claim that year. It is computed in the same
    aggregation, using a null ``list_name`` group that includes every claim.
    """
    tables = load_tables(spark, data)
    years = sorted(set(years))
    diagnosis_lists = tables[DIAGNOSIS_LISTS]
    slots = filter_by_period(slot_events(tables, every_claim=True), *map(str, years))
    patient_conditions = (
        with_prefix_matches(
            slots.where("patient_id IS NOT NULL"), diagnosis_lists, "left"
        )
        .withColumn("list_name", F.expr("explode(array(list_name, NULL))"))
        .where("list_name IS NOT NULL OR slot_no = 0")
        .withColumn("service_year", F.year("event_date"))
        .groupBy("patient_id", "list_name")
        .agg(
            F.min("service_year").alias("first_year"),
            *(F.expr(f"bool_or(service_year = {year}) AS in_{year}") for year in years),
        )
    )
    yearly_counts_sql = ", ".join(f"""struct(
            {year} AS service_year,
            count_if(in_{year}) AS patients,
            count_if(first_year = {year}) AS new_patients)""" for year in years)
    return (
        union_all([patient_conditions, diagnosis_lists.select("list_name")])
        .groupBy("list_name")
        .agg(F.expr(f"array({yearly_counts_sql}) AS years"))
        .select("list_name", F.inline("years"))
        .withColumn(
            "population", F.expr("max(patients) OVER (PARTITION BY service_year)")
        )
        .where("list_name IS NOT NULL")
        .withColumn("prevalence", F.try_divide("patients", "population"))
    )


def build_diagnosis_profiles(tables: Tables, study: Study) -> DataFrame:
    """Return the cohort with each patient's distinct diagnosis ``categories`` in the study period.

    The cohort and the categories are computed in a single scan. Profile size is bounded by the
    number of categories in the code system, regardless of the number of claims.
    """
    slots = filter_valid_events(filter_by_period(slot_events(tables), study.period))
    return study.cohort_with(
        slots, F.collect_set(diagnosis_category("code")).alias("categories")
    )


def comorbidity_sets(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    min_support: float = 0.02,
    min_patients: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of diagnosis categories in the cohort, excluding the study diagnosis."""
    study_categories = F.transform(
        F.lit(list(study.diagnosis.prefixes)), lambda prefix: diagnosis_category(prefix)
    )
    profiles = build_diagnosis_profiles(load_tables(spark, data), study)
    baskets = materialize(
        profiles.select(F.array_except("categories", study_categories).alias("items"))
    )
    cohort_size = baskets.count()
    # Use exact arithmetic: floating-point error in a value like 0.02 could raise the threshold by one.
    min_count = max(min_patients, math.ceil(Fraction(str(min_support)) * cohort_size))
    return find_frequent_itemsets(baskets, min_count, max_size).select(
        F.array_join("items", "+").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("count").alias("patients"),
        F.try_divide("count", F.lit(cohort_size)).alias("support"),
    )
