"""Alternative cohort definitions, stricter or broader than the first claim in the study period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.code_lists import filter_lists_by_name, with_drug_lists
from cohortkit.operators.cohorts import with_fill_days
from cohortkit.operators.events import (
    claim_events,
    filter_valid_events,
    diagnosis_claims,
    fill_events,
    union_all,
)
from cohortkit.operators.joins import join_patients
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import DRUG_LISTS, INPATIENT
from cohortkit.sources.tables import DataSource, load_tables


def cohort_incident(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return incident cases: patients observed for the full baseline with no diagnosis during it.

    The index date is the first diagnosis in the period, so any earlier diagnosis precedes the
    period and only the latest one matters. The job therefore needs one aggregation and no join.
    """
    tables = load_tables(spark, data)
    events = union_all([claim_events(tables, study.diagnosis), fill_events(tables)])
    event_date = F.col("event_date")
    raw_date = F.col("raw_date")
    has_diagnosis = F.col("has_diagnosis")
    history = events.groupBy("patient_id").agg(
        F.min(
            F.when(has_diagnosis & raw_date.startswith(study.period), event_date)
        ).alias("index_date"),
        F.min(F.when(event_date >= study.data_start, event_date)).alias("first_seen"),
        F.max(F.when(has_diagnosis & (raw_date < study.period), event_date)).alias(
            "last_prior"
        ),
    )
    has_full_baseline = F.datediff("index_date", "first_seen") >= study.baseline_days
    passes_washout = F.isnull("last_prior") | (
        F.datediff("index_date", "last_prior") > study.baseline_days
    )
    return history.where(
        F.isnotnull("patient_id") & has_full_baseline & passes_washout
    ).drop("last_prior")


def cohort_confirmed(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    min_gap_days: int = 30,
    max_gap_days: int = 365,
) -> DataFrame:
    """Return patients whose diagnosis is confirmed by one inpatient or two non-inpatient claims.

    A code on a single visit may only be a rule-out diagnosis. ``confirmed_date`` is the first date
    with an inpatient claim, or with a non-inpatient claim that follows another by ``min_gap_days``
    to ``max_gap_days``, inclusive.
    """
    claims = diagnosis_claims(load_tables(spark, data), study.diagnosis)
    is_inpatient = F.col("source") == INPATIENT.name
    claim_days = claims.groupBy("patient_id", "event_date").agg(
        F.bool_or(is_inpatient).alias("stay"), F.bool_or(~is_inpatient).alias("visit")
    )
    # Unlike a sliding window frame, two running counts scale linearly with a patient's claim days.
    date_window = Window.partitionBy("patient_id").orderBy(F.unix_date("event_date"))
    visits_at_least_min_gap, visits_beyond_max_gap = (
        F.count_if("visit").over(
            date_window.rangeBetween(Window.unboundedPreceding, -gap)
        )
        for gap in (min_gap_days, max_gap_days + 1)
    )
    return (
        filter_valid_events(claim_days)
        .withColumn(
            "confirms",
            F.col("stay")
            | (F.col("visit") & (visits_at_least_min_gap > visits_beyond_max_gap)),
        )
        .groupBy("patient_id")
        .agg(
            F.expr("min(event_date) FILTER (WHERE confirms) AS confirmed_date"),
            F.expr("min(event_date) FILTER (WHERE stay) AS first_stay"),
            F.expr("min(event_date) AS first_date"),
        )
        .where("confirmed_date IS NOT NULL")
        .selectExpr(
            "patient_id",
            "confirmed_date",
            "IF(first_stay = confirmed_date, 'inpatient', 'two_claims') AS basis",
            "first_date",
        )
    )


def cohort_new_users(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    comparator: str = "other_statin",
) -> DataFrame:
    """Return new users: patients whose first-ever fill from either drug list is during follow-up.

    ``arm`` names the list they started on, either the study drug or the comparator. Patients who
    started both on the same day are excluded.
    """
    tables = load_tables(spark, data)
    drug_lists = filter_lists_by_name(tables[DRUG_LISTS], [study.drug_list, comparator])

    def first_fill_date(list_name: str) -> Column:
        return F.min(F.when(F.col("list_name") == list_name, F.col("event_date")))

    start_dates = (
        with_drug_lists(fill_events(tables), drug_lists)
        .groupBy("patient_id")
        .agg(
            first_fill_date(study.drug_list).alias("own"),
            first_fill_date(comparator).alias("other"),
        )
        .where("own IS DISTINCT FROM other")
        .withColumn("start_date", F.least("own", "other"))
    )
    arm = F.when(F.expr("own = start_date"), study.drug_list).otherwise(comparator)
    return (
        join_patients(study.cohort(tables), start_dates)
        .where(study.followup.contains(F.col("start_date")))
        .select("patient_id", "index_date", "start_date", arm.alias("arm"))
    )


def cohort_reentry(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Return all cohort entries, allowing re-entry at the first diagnosis once follow-up ends.

    Each entry depends on the previous one, so entries are computed by folding over the patient's
    sorted distinct claim dates. This takes one shuffle regardless of the number of entries.
    """
    tables = load_tables(spark, data)
    followup = study.followup

    def append_if_new_entry(entries: Column, claim_date: Column) -> Column:
        in_followup = claim_date < followup.end(F.try_element_at(entries, F.lit(-1)))
        return F.when(in_followup, entries).otherwise(
            F.concat(entries, F.array(claim_date))
        )

    claim_dates = F.sort_array(F.collect_set("event_date"))
    patient_entries = (
        diagnosis_claims(tables, study.diagnosis)
        .where("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.aggregate(
                claim_dates, F.array().cast("array<date>"), append_if_new_entry
            ).alias("entries")
        )
    )
    return (
        with_fill_days(patient_entries, study.fills(tables))
        .selectExpr(
            "patient_id", "fill_days", "posexplode(entries) AS (position, index_date)"
        )
        .select(
            "patient_id",
            F.expr("position + 1 AS entry_no"),
            "index_date",
            followup.end().alias("window_end"),
            followup.contains_any("fill_days").alias("exposed"),
        )
    )
