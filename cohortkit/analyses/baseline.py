"""Baseline characteristics of cohort patients before their index date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import diagnosis_category
from cohortkit.operators.code_lists import with_prefix_matches
from cohortkit.operators.events import (
    claim_events,
    coded_records,
    explode_codes,
    union_all,
)
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import CLAIM_TABLES, DIAGNOSIS_LISTS, PRESCRIPTION
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import materialize


def baseline_features(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Compute each cohort patient's days of care by source, distinct drugs and listed conditions.

    Claims and fills are joined to the cohort once, and only records in the baseline window have
    their codes exploded. The per-patient sets of days and conditions are bounded by the window
    length and the number of code lists, respectively.
    """
    tables = load_tables(spark, data)
    cohort = materialize(study.cohort(tables))
    is_fill = f"source = '{PRESCRIPTION.name}'"
    # Keep the first code slot even when null, so that records without codes are still counted.
    slots = (
        study.baseline(cohort, coded_records(tables))
        .selectExpr("*", "posexplode(codes) AS (slot_no, value)")
        .where("slot_no = 0 OR value IS NOT NULL")
        .selectExpr(
            *cohort.columns,
            "source",
            "event_date",
            f"IF({is_fill}, value, NULL) AS product",
            f"IF({is_fill}, NULL, value) AS code",
        )
    )
    day_count_aggs = [
        F.expr(
            f"size(collect_set(event_date) FILTER (WHERE source = '{name}')) AS {name}_days"
        )
        for name in (layout.name for layout in CLAIM_TABLES)
    ]
    return (
        union_all([with_prefix_matches(slots, tables[DIAGNOSIS_LISTS], "left"), cohort])
        .groupBy(*cohort.columns)
        .agg(
            *day_count_aggs,
            F.expr("int(count(DISTINCT product)) AS products"),
            F.expr("size(collect_set(list_name)) AS condition_count"),
            F.expr("array_join(sort_array(collect_set(list_name)), ',') AS conditions"),
        )
    )


def standardized_mean_difference(p1: Column, p2: Column) -> Column:
    """Return the difference of two proportions in pooled standard deviations.

    The result is null if the pooled variance is zero.
    """
    pooled_variance = (p1 * (1 - p1) + p2 * (1 - p2)) / 2
    return F.try_divide(p1 - p2, F.sqrt(pooled_variance))


def covariate_balance(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Compare the exposed and unexposed arms on each baseline diagnosis category.

    An absolute ``std_difference`` above about 0.1 indicates a possible confounder.
    """
    tables = load_tables(spark, data)
    arms = materialize(study.arms(tables))
    exposed_count, unexposed_count = arms.selectExpr(
        "count_if(exposed)", "count_if(NOT exposed)"
    ).first()
    category_counts = (
        explode_codes(study.baseline(arms, claim_events(tables)))
        .select("patient_id", "exposed", diagnosis_category("code").alias("category"))
        .distinct()
        .groupBy("category")
        .agg(
            F.expr("count_if(exposed) AS exposed_with"),
            F.expr("count_if(NOT exposed) AS unexposed_with"),
        )
    )
    std_difference = standardized_mean_difference(
        F.try_divide("exposed_with", F.lit(exposed_count)),
        F.try_divide("unexposed_with", F.lit(unexposed_count)),
    )
    return category_counts.withColumn("std_difference", std_difference)
