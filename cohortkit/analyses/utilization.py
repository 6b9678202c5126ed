"""Healthcare utilization analyses: costs, providers and hospital stays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.ordering import latest_version_agg, hash_prefixed_keys
from cohortkit.functions.parsing import parse_date
from cohortkit.operators.cohorts import join_cohort_events, with_exposure
from cohortkit.operators.events import all_events, to_events, union_all
from cohortkit.operators.timelines import merge_intervals
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import INPATIENT, PRESCRIPTION
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import materialize


def get_current_payments(events: DataFrame) -> DataFrame:
    """Return payments after corrections, keeping the latest version per source and record ID.

    Rows with a null ``record_id`` cannot be deduplicated, so all of them count. They are summed
    by patient and date in the same aggregation, so the events are scanned only once.
    """
    is_missing_id = F.isnull("record_id")
    patient_date_key = F.when(is_missing_id, F.struct("patient_id", "event_date"))
    return (
        events.groupBy(*hash_prefixed_keys("record_id"), "source", patient_date_key)
        .agg(
            latest_version_agg().alias("kept"),
            F.expr("sum(paid) FILTER (WHERE record_id IS NULL) AS total"),
        )
        .select(
            "source",
            "kept.patient_id",
            "kept.event_date",
            F.when(is_missing_id, F.col("total"))
            .otherwise(F.col("kept.paid"))
            .alias("paid"),
        )
    )


def cost_before_after(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    days: int = 365,
) -> DataFrame:
    """Sum each cohort patient's claim and fill payments before and on or after the index date."""
    tables = load_tables(spark, data)
    cohort = materialize(study.cohort(tables))
    events = all_events(tables)
    payments = join_cohort_events(
        cohort, get_current_payments(events), keys_like=events
    )
    is_fill = F.col("source") == PRESCRIPTION.name
    offset = F.col("day_offset")
    type_filters = {"claims": ~is_fill, "fills": is_fill}
    period_filters = {
        "before": offset.between(-days, -1),
        "after": offset.between(0, days - 1),
    }
    cost_aggs = [
        F.coalesce(F.sum(F.when(type_filter & period_filter, F.col("paid"))), F.lit(0))
        .cast("decimal(28,2)")
        .alias(f"{event_type}_{period}")
        for period, period_filter in period_filters.items()
        for event_type, type_filter in type_filters.items()
    ]
    return union_all([payments, cohort]).groupBy(*cohort.columns).agg(*cost_aggs)


def exposure_by_provider(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Count cohort patients per provider and compute the share exposed to the study drug.

    Each patient is attributed to the provider with the most distinct qualifying claim dates in
    the study period, with ties broken by the lowest provider number. The provider is null only
    if none of the patient's qualifying claims has one.
    """
    tables = load_tables(spark, data)
    visits = (
        study.qualifying_claims(tables)
        .where("patient_id IS NOT NULL")
        .groupBy("patient_id", "provider")
        .agg(F.collect_set("event_date").alias("days"))
        .where("size(days) > 0")
    )
    cohort = visits.groupBy("patient_id").agg(
        F.expr("min(array_min(days)) AS index_date"),
        F.expr(
            "min_by(provider, struct(provider IS NULL, -size(days), provider)) AS provider"
        ),
    )
    return (
        with_exposure(cohort, study.reachable_fills(tables), study.followup)
        .groupBy("provider")
        .agg(F.count("*").alias("patients"), F.count_if("exposed").alias("exposed"))
        .withColumn("exposed_share", F.expr("exposed / patients"))
    )


def hospital_stays(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    readmission_days: int = 30,
) -> DataFrame:
    """Merge inpatient claims into continuous stays, with diagnosis and readmission flags.

    A claim whose end date is null or precedes its start date covers only its start date.
    """
    claims = to_events(
        load_tables(spark, data)[INPATIENT],
        INPATIENT,
        parse_date("clm_thru_dt").alias("thru_date"),
        study.diagnosis.matches_claim(INPATIENT).alias("matches"),
    )
    intervals = claims.where("patient_id IS NOT NULL").selectExpr(
        "patient_id",
        "event_date AS first_day",
        "greatest(event_date, thru_date) AS last_day",
        "coalesce(matches, false) AS has_diagnosis",
    )
    next_admission = F.lead("first_day").over(
        Window.partitionBy("patient_id").orderBy("first_day")
    )
    is_readmitted = F.datediff(next_admission, "last_day") <= readmission_days
    return merge_intervals(intervals, ["patient_id"], flags=["has_diagnosis"]).select(
        "patient_id",
        F.col("first_day").alias("admit_date"),
        F.col("last_day").alias("discharge_date"),
        F.col("has_diagnosis").alias(f"with_{study.condition}"),
        F.coalesce(is_readmitted, F.lit(False)).alias("readmitted"),
    )
