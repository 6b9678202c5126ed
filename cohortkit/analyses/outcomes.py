"""Time to treatment, outcome incidence rates and sequence symmetry analysis."""

import datetime
from collections.abc import Sequence
from itertools import product
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import first_day_after
from cohortkit.operators.code_lists import filter_lists_by_name, with_prefix_matches
from cohortkit.operators.cohorts import get_index_dates, with_fill_days
from cohortkit.operators.demographics import (
    parse_beneficiaries,
    with_latest_demographics,
)
from cohortkit.operators.events import slot_events, union_all
from cohortkit.operators.joins import join_patients, small_table_join
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import BENEFICIARY, DIAGNOSIS_LISTS
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize

CARDIOVASCULAR_OUTCOMES = ("infarction", "stroke", "heart_failure")


def _with_observation_period(
    cohort: DataFrame, tables: Tables, study: Study
) -> DataFrame:
    """Add each patient's ``first_fill`` after the index date and their ``observed_until`` date."""
    cohort_fills = with_fill_days(cohort, study.fills(tables))
    return with_latest_demographics(
        cohort_fills, parse_beneficiaries(tables[BENEFICIARY]), "left"
    ).select(
        *cohort.columns,
        first_day_after("fill_days", F.col("index_date")).alias("first_fill"),
        F.least("death_date", F.lit(study.data_end)).alias("observed_until"),
    )


def cohort_with_onsets(
    tables: Tables, study: Study, outcomes: Sequence[str]
) -> DataFrame:
    """Return the cohort with an ``onsets`` array holding the first diagnosis date of each outcome.

    Each entry in ``outcomes`` is the name of a diagnosis list.
    """
    prefixes = filter_lists_by_name(tables[DIAGNOSIS_LISTS], outcomes)
    slots = with_prefix_matches(slot_events(tables), prefixes, "left").where(
        F.isnotnull("list_name") | study.diagnosis.matches_slot()
    )
    onset_aggs = [
        F.struct(
            F.lit(name).alias("outcome"),
            F.min(F.when(F.col("list_name") == name, F.col("event_date"))).alias(
                "outcome_date"
            ),
        )
        for name in dict.fromkeys(outcomes)
    ]
    return study.cohort_with(slots, F.array(onset_aggs).alias("onsets"))


def kaplan_meier(durations: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve from ``follow_day`` durations and ``event`` flags.

    Patients are aggregated by day first, so the unpartitioned windows process at most one row per
    day of follow-up.
    """
    daily_counts = durations.groupBy("follow_day").agg(
        F.expr("count_if(event) AS events"), F.expr("count_if(NOT event) AS censored")
    )
    at_risk = F.sum(F.expr("events + censored")).over(
        Window.orderBy(F.desc("follow_day"))
    )
    survival = F.product(F.expr("1 - events / at_risk")).over(
        Window.orderBy("follow_day")
    )
    risk_table = daily_counts.select(
        "follow_day", at_risk.alias("at_risk"), "events", "censored"
    )
    return risk_table.withColumn("survival", survival)


def time_to_first_fill(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Estimate the proportion of the cohort yet to fill the study drug, by days since the index date.

    Patients are censored at death or at the end of the data.
    """
    tables = load_tables(spark, data)
    durations = (
        _with_observation_period(study.cohort(tables), tables, study)
        .where("observed_until > index_date")
        .selectExpr(
            "datediff(least(first_fill, observed_until), index_date) AS follow_day",
            "coalesce(first_fill <= observed_until, false) AS event",
        )
    )
    return kaplan_meier(durations).withColumnRenamed("survival", "untreated_share")


def outcome_rates(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    outcomes: Sequence[str] = CARDIOVASCULAR_OUTCOMES,
) -> DataFrame:
    """Compute first-outcome rates per 1,000 person-years, before and after starting the study drug.

    Person-time up to and including the day of the first fill counts as untreated, to avoid
    immortal time bias.
    """
    tables = load_tables(spark, data)
    risk_intervals = (
        _with_observation_period(
            cohort_with_onsets(tables, study, outcomes), tables, study
        )
        .select("*", F.inline("onsets"))
        .withColumn("exit_date", F.least("outcome_date", "observed_until"))
        .selectExpr(
            "outcome",
            "outcome_date",
            """stack(2,
                false, index_date, least(first_fill, exit_date),
                true, first_fill, exit_date) AS (treated, since, until)""",
        )
        .where("until > since")
    )
    group_keys = product(outcomes, (False, True))
    return (
        union_all(
            [
                risk_intervals,
                create_literal_df(spark, group_keys, "outcome string, treated boolean"),
            ]
        )
        .groupBy("outcome", "treated")
        .agg(
            F.expr("coalesce(sum(datediff(until, since)), 0) AS person_days"),
            F.expr("count_if(outcome_date = until) AS events"),
        )
        .withColumn(
            "rate", F.try_divide(F.col("events") * 1000 * 365.25, "person_days")
        )
    )


def _count_starts_around_onset(drug_starts: DataFrame, days: int) -> DataFrame:
    """Count patients who started the drug within ``days`` before and after each ``onset`` date."""
    return (
        drug_starts.groupBy("index_date")
        .count()
        .withColumn("gap", F.explode(F.sequence(F.lit(-days), F.lit(days))))
        .groupBy(F.date_add("index_date", "gap").alias("onset"))
        .agg(
            F.expr("sum(IF(gap > 0, count, 0D)) AS started_before"),
            F.expr("sum(IF(gap < 0, count, 0D)) AS started_after"),
        )
    )


def sequence_symmetry(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    days: int = 180,
    confidence: float = 0.95,
) -> DataFrame:
    """Screen the listed conditions for side effects of the drug using sequence symmetry analysis.

    Among patients whose first fill and first diagnosis are within ``days`` of each other,
    ``crude_ratio`` is the ratio of drug-first to condition-first patients (Hallas, 1996). Time
    trends in prescribing or diagnosis bias it, so it is divided by ``null_ratio``, the ratio
    expected from pairing every drug start with every patient's onset (Tsiropoulos et al., 2009).
    The resulting ``sequence_ratio`` is 1 for an unrelated condition. A Wilson interval above 1 is
    a safety signal, and one below 1 suggests an indication for the drug.

    Each patient is their own control. The data must cover ``days`` on both sides of the first
    fill, preceded by a run-in period of another ``days`` to establish that a diagnosis is new.
    """
    tables = load_tables(spark, data)
    diagnosis_lists = tables[DIAGNOSIS_LISTS]
    window_length = datetime.timedelta(days)
    has_full_window = F.col("index_date").between(
        study.data_start + 2 * window_length, study.data_end - window_length
    )
    drug_starts = materialize(
        get_index_dates(study.fills(tables)).dropna().where(has_full_window)
    )
    onsets = (
        with_prefix_matches(
            slot_events(tables).where("patient_id IS NOT NULL"), diagnosis_lists
        )
        .groupBy("patient_id", "list_name")
        .agg(F.min("event_date").alias("onset"))
    )
    onset_gaps = small_table_join(
        join_patients(onsets, drug_starts, "left"),
        materialize(_count_starts_around_onset(drug_starts, days)),
        "onset",
    ).withColumn("gap", F.datediff("onset", "index_date"))

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    n_after = F.col("drug_first")
    n_before = F.col("condition_first")
    half_width = z * F.sqrt(
        F.try_divide(n_after * n_before, n_after + n_before) + z * z / 4
    )
    lower_offset = z * z / 2 - half_width
    upper_offset = z * z / 2 + half_width
    unadjusted_ratios = {
        "sequence_ratio": F.col("crude_ratio"),
        "ci_low": (n_after + lower_offset) / (n_before + upper_offset),
        "ci_high": (n_after + upper_offset) / (F.nullifzero(n_before) + lower_offset),
    }
    drug_first = F.count_if(F.col("gap").between(1, days))
    condition_first = F.count_if(F.col("gap").between(-days, -1))
    return (
        union_all([onset_gaps, diagnosis_lists.select("list_name")])
        .groupBy("list_name")
        .agg(
            drug_first.alias("drug_first"),
            condition_first.alias("condition_first"),
            F.try_divide(drug_first, condition_first).alias("crude_ratio"),
            F.try_divide(F.sum("started_before"), F.sum("started_after")).alias(
                "null_ratio"
            ),
        )
        .withColumns(
            {
                name: F.try_divide(ratio, "null_ratio")
                for name, ratio in unadjusted_ratios.items()
            }
        )
    )
