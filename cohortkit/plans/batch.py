"""Batch evaluation of multiple studies, one per row of the ``studies`` table.

Study parameters are joined to the data rather than looped over, so each table is scanned once
regardless of the number of studies.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.code_lists import with_drug_lists, with_prefix_matches
from cohortkit.operators.cohorts import Followup, collect_fill_days, get_index_dates
from cohortkit.operators.demographics import AgeRule, parse_beneficiaries
from cohortkit.operators.events import fill_events, slot_events, union_all
from cohortkit.operators.funnel import FUNNEL_STEPS, count_steps_by, last_step
from cohortkit.operators.joins import join_patients, small_table_join
from cohortkit.plans.study import DIABETES_STUDY
from cohortkit.sources.layouts import BENEFICIARY, DIAGNOSIS_LISTS, DRUG_LISTS, STUDIES
from cohortkit.sources.tables import DataSource, Tables, load_tables

SKIPPED_SLOTS = DIABETES_STUDY.diagnosis.skipped_slots


def compute_batch_progress(
    tables: Tables, skipped_slots: tuple[str, ...] = SKIPPED_SLOTS
) -> DataFrame:
    """Return one row per study and diagnosed patient, with the ``last_step`` they complete."""
    studies = tables[STUDIES]
    prefixes = tables[DIAGNOSIS_LISTS].withColumnRenamed("list_name", "diagnosis_list")
    matches = with_prefix_matches(slot_events(tables, skipped_slots), prefixes)
    claims = small_table_join(matches, studies, "diagnosis_list")
    diagnosed = small_table_join(
        get_index_dates(
            claims.where("startswith(raw_date, period_prefix)"), "study_id"
        ),
        studies.withColumnRenamed("drug_list", "list_name"),
        "study_id",
    )
    fills = collect_fill_days(
        with_drug_lists(fill_events(tables), tables[DRUG_LISTS]), "list_name"
    )

    age_rule = AgeRule(F.col("min_age"))
    birth_dates = age_rule.birth_dates(parse_beneficiaries(tables[BENEFICIARY]))
    return (
        diagnosed.join(fills.hint("merge"), ["patient_id", "list_name"], "left")
        .withColumn(
            "exposed", Followup(F.col("window_months")).contains_any("fill_days")
        )
        .transform(join_patients, birth_dates, "left")
        .withColumn("last_step", last_step(F.col("exposed"), age_rule.is_met()))
        .select("study_id", "patient_id", "index_date", "last_step")
    )


def study_batch(
    spark: SparkSession,
    data: DataSource,
    skipped_slots: tuple[str, ...] = SKIPPED_SLOTS,
) -> DataFrame:
    """Compute the funnel for every study, including studies with no matching patients."""
    tables = load_tables(spark, data)
    return count_steps_by(
        compute_batch_progress(tables, skipped_slots),
        tables[STUDIES].select("study_id"),
    )


def study_overlap(
    spark: SparkSession,
    data: DataSource,
    skipped_slots: tuple[str, ...] = SKIPPED_SLOTS,
) -> DataFrame:
    """For each pair of studies, count the patients in both final cohorts and in only one.

    Patients are first grouped by the set of studies they qualify for, so pairs are generated per
    distinct set rather than per patient. A zero-count row for the set of all studies ensures that
    pairs with no overlap are included.
    """
    tables = load_tables(spark, data)
    study_set = F.sort_array(F.collect_list("study_id")).alias("studies")
    final_cohorts = compute_batch_progress(tables, skipped_slots).where(
        F.col("last_step") == len(FUNNEL_STEPS)
    )
    membership_counts = (
        final_cohorts.groupBy("patient_id").agg(study_set).groupBy("studies").count()
    )
    all_studies_row = tables[STUDIES].agg(study_set, F.lit(0).alias("count"))

    # Self-pairs give each study's cohort size; every other pair appears once in each order.
    pair_counts = (
        union_all([membership_counts, all_studies_row])
        .withColumn("own", F.explode("studies"))
        .withColumn("other", F.explode("studies"))
        .groupBy("own", "other")
        .agg(F.sum("count").alias("shared"))
        .withColumn("only_own", F.expr("max(shared) OVER (PARTITION BY own) - shared"))
        .where("own != other")
    )
    return pair_counts.groupBy(
        F.least("own", "other").alias("study_a"),
        F.greatest("own", "other").alias("study_b"),
    ).agg(
        F.max("shared").alias("in_both"),
        F.min_by("only_own", "own").alias("only_a"),
        F.max_by("only_own", "own").alias("only_b"),
    )
