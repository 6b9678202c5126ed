"""Sensitivity analyses that vary a study's sources, slots, cutoff dates and criteria.

Each job computes all of its variants from a single scan of each table. Variants are evaluated with
conditional aggregates and exploded into rows only after aggregating to one row per patient.
"""

import datetime
from collections.abc import Sequence
from dataclasses import replace
from itertools import compress, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.quoting import literal
from cohortkit.operators.cohorts import with_fill_days
from cohortkit.operators.demographics import AgeRule, parse_beneficiaries
from cohortkit.operators.events import filter_by_period, matching_slot_events, union_all
from cohortkit.operators.funnel import FUNNEL_STEPS, count_steps_by
from cohortkit.operators.joins import join_patients
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import BENEFICIARY, CLAIM_TABLES
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.tables import DataSource, load_tables

_QUARTER_ENDS = ((3, 31), (6, 30), (9, 30), (12, 31))
_DELIVERY_YEARS = 3


def _compute_index_date_variants(
    claims_df: DataFrame, variants: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return a ``variants`` array per patient, with their index date for each matching variant.

    A variant is a pair of SQL strings: its label columns and the predicate that selects its claims.
    """
    variants_sql = ", ".join(
        f"CASE WHEN bool_or({predicate}) THEN"
        f" struct({labels}, min(event_date) FILTER (WHERE {predicate}) AS index_date) END"
        for labels, predicate in variants
    )
    return claims_df.groupBy("patient_id").agg(
        F.expr(f"array_compact(array({variants_sql})) AS variants")
    )


def union_empty_source(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Compute the funnel for each subset of the claim tables to show each source's contribution.

    A claim table that is missing from the input directory is treated as empty.
    """
    tables = load_tables(spark, data).with_optional_claims()
    sources = [table_schema.name for table_schema in CLAIM_TABLES]
    subsets = list(product((False, True), repeat=len(sources)))
    variants = [
        (
            ", ".join(
                f"{is_included} AS has_{name}"
                for name, is_included in zip(sources, subset)
            ),
            " OR ".join(f"source = '{name}'" for name in compress(sources, subset)),
        )
        for subset in subsets
        if any(subset)
    ]
    progress_df = (
        _compute_index_date_variants(study.qualifying_claims(tables), variants)
        .transform(with_fill_days, study.reachable_fills(tables))
        .transform(study.with_birth_dates, tables)
        .select("*", F.inline("variants"))
        .withColumn("last_step", study.last_step())
    )
    groups_df = create_literal_df(
        spark, subsets, ", ".join(f"has_{name} boolean" for name in sources)
    )
    return count_steps_by(progress_df, groups_df)


def funnel_all_slots(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Compare the funnel with and without the skipped slots, counting patients gained and lost.

    Reading more slots can exclude a patient, because an earlier index date shifts their window.
    """
    tables = load_tables(spark, data)
    matches_df = filter_by_period(
        matching_slot_events(tables, study.with_all_slots().diagnosis), study.period
    )
    is_study_slot = ~F.col("slot").isin(list(study.diagnosis.skipped_slots))
    patients_df = matches_df.groupBy("patient_id").agg(
        F.bool_or(is_study_slot).alias("found"),
        F.min(F.when(is_study_slot, F.col("event_date"))).alias("index_date"),
        F.min("event_date").alias("index_all_slots"),
    )
    transitions_df = (
        study.with_birth_dates(
            with_fill_days(patients_df, study.reachable_fills(tables)), tables
        )
        .withColumn(
            "step_before", F.when(F.col("found"), study.last_step()).otherwise(0)
        )
        .withColumn("index_date", F.col("index_all_slots"))
        .withColumn("step_after", study.last_step())
    )
    step_counts_sql = ", ".join(
        f"""struct(
            {step} AS step,
            count_if(step_before >= {step}) AS patients,
            count_if(step_after >= {step}) AS patients_all_slots,
            count_if(step_before < {step} AND step_after >= {step}) AS gained,
            count_if(step_before >= {step} AND step_after < {step}) AS lost)"""
        for step, _ in enumerate(FUNNEL_STEPS, 1)
    )
    return transitions_df.selectExpr(f"array({step_counts_sql}) AS steps").select(
        F.inline("steps")
    )


def funnel_as_of(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    cutoffs: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Compute the funnel as of each cutoff date to show when late-arriving data stops changing it.

    The cutoffs default to the quarter ends of three years, starting with the study's first year.
    """
    tables = load_tables(spark, data)
    if cutoffs is None:
        years = range(study.years[0], study.years[0] + _DELIVERY_YEARS)
        cutoffs = [
            datetime.date(year, *quarter_end)
            for year in years
            for quarter_end in _QUARTER_ENDS
        ]
    date_literals = [
        f"DATE {literal(cutoff.isoformat())}" for cutoff in sorted(set(cutoffs))
    ]
    variants = [
        (f"{date_sql} AS as_of", f"load_date <= {date_sql}")
        for date_sql in date_literals
    ]

    fill_arrivals_df = (
        study.reachable_fills(tables)
        .groupBy("patient_id", "event_date")
        .agg(F.min("load_date").alias("known_since"))
        .groupBy("patient_id")
        .agg(F.collect_list(F.struct("event_date", "known_since")).alias("arrivals"))
    )
    progress_df = (
        _compute_index_date_variants(study.qualifying_claims(tables), variants)
        .transform(join_patients, fill_arrivals_df, "left")
        .transform(study.with_birth_dates, tables)
        .select("*", F.inline("variants"))
        .withColumn(
            "fill_days",
            F.expr("filter(arrivals, a -> a.known_since <= as_of).event_date"),
        )
        .withColumn("last_step", study.last_step())
    )
    return count_steps_by(
        progress_df, create_literal_df(spark, zip(cutoffs), "as_of date")
    )


def funnel_sensitivity(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    window_months: Sequence[int] = (3, 6, 12, 24),
    min_ages: Sequence[int] = (60, 65, 70),
) -> DataFrame:
    """Count steps 2 and 3 for every combination of window length, bounds, minimum age and age rule.

    Patients are pre-aggregated by which windows and age rules they satisfy. There are few distinct
    patterns, so only those aggregated rows are exploded onto the parameter grid.
    """
    tables = load_tables(spark, data)
    window_params = list(product(sorted(set(window_months)), (False, True)))
    age_params = list(
        product(sorted(set(min_ages)), ("calendar", "days365"), ("any", "last"))
    )
    window_conditions = [
        replace(study.followup, months=months, closed_ends=closed_ends).contains_any(
            "fill_days"
        )
        for months, closed_ends in window_params
    ]
    age_conditions = [
        AgeRule(*params).is_met(f"birth_{params[2]}") for params in age_params
    ]

    birth_date_aggs = [
        AgeRule(birth_row=rule).deciding_birth_date().alias(f"birth_{rule}")
        for rule in ("any", "last")
    ]
    birth_dates_df = (
        parse_beneficiaries(tables[BENEFICIARY])
        .groupBy("patient_id")
        .agg(*birth_date_aggs)
    )
    exposed_counts_df = (
        with_fill_days(study.cohort(tables), study.fills(tables))
        .where("fill_days IS NOT NULL")
        .transform(join_patients, birth_dates_df, "left")
        .groupBy(
            F.array(window_conditions).alias("in_window"),
            F.array(age_conditions).alias("old_enough"),
        )
        .agg(F.count("*").alias("patients"))
        .selectExpr("*", "posexplode(in_window) AS (window_no, is_exposed)")
        .where("is_exposed")
        .selectExpr(
            "patients", "window_no", "posexplode(old_enough) AS (age_no, is_aged)"
        )
    )
    grid_df = create_literal_df(
        spark,
        [
            (w, a, *window_params[w], *age_params[a])
            for w, a in product(range(len(window_params)), range(len(age_params)))
        ],
        "window_no int, age_no int, window_months int, closed_ends boolean,"
        " min_age int, age_method string, birth_rule string",
    )
    return (
        union_all([grid_df, exposed_counts_df])
        .groupBy("window_no", "age_no")
        .agg(
            *(F.max(name).alias(name) for name in grid_df.columns[2:]),
            F.expr("coalesce(sum(patients), 0) AS exposed"),
            F.expr("coalesce(sum(patients) FILTER (WHERE is_aged), 0) AS aged"),
        )
        .drop("window_no", "age_no")
    )
