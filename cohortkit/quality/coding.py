"""Checks on how well a study's diagnosis and drug codes match the raw data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.codes import strip_non_alphanumeric
from cohortkit.functions.parsing import PRODUCT_CODE_LENGTH
from cohortkit.functions.quoting import literal
from cohortkit.operators.code_lists import filter_by_code_set
from cohortkit.operators.events import (
    fill_events,
    filter_by_period,
    slot_events,
    matching_slot_events,
    union_all,
)
from cohortkit.operators.joins import small_table_join
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import CLAIM_TABLES, DRUG_LISTS
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.tables import DataSource, Tables, load_tables


def _find_missed_diagnoses(tables: Tables, study: Study) -> DataFrame:
    rule = study.diagnosis
    # Cleaning only removes characters, so this cheap prefilter lets most codes skip the regex.
    has_prefix_chars = " OR ".join(
        " AND ".join(f"contains(code, {literal(character)})" for character in prefix)
        for prefix in rule.prefixes
    )
    candidates_df = (
        slot_events(tables).where(~rule.matches_code("code")).where(has_prefix_chars)
    )
    return candidates_df.withColumn("cleaned", strip_non_alphanumeric("code")).where(
        rule.matches_code("cleaned")
    )


def _find_missed_drugs(tables: Tables, study: Study) -> DataFrame:
    drug_codes_df = study.drug_codes(tables)
    stripped_code = strip_non_alphanumeric("code")
    padding = F.repeat(F.lit("0"), PRODUCT_CODE_LENGTH - F.length(stripped_code))
    cleaned_df = fill_events(tables).withColumn(
        "cleaned", F.concat(padding, stripped_code)
    )
    # A code that is unchanged by cleaning cannot be a near miss.
    candidates_df = cleaned_df.where(
        ~F.col("code").rlike(rf"^[A-Za-z0-9]{{{PRODUCT_CODE_LENGTH},}}\z")
    )
    matched_df = small_table_join(
        candidates_df, drug_codes_df.toDF("cleaned"), "cleaned", "left_semi"
    )
    return small_table_join(matched_df, drug_codes_df, "code", "left_anti")


def code_near_misses(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Find raw codes that match the study only after cleaning.

    Cleaning removes everything except ASCII letters and digits, and left-pads drug codes to
    restore missing leading zeros.
    """
    tables = load_tables(spark, data)
    misses_by_kind = {
        "diagnosis": _find_missed_diagnoses(tables, study),
        "drug": _find_missed_drugs(tables, study),
    }
    near_misses_df = union_all(
        df.selectExpr(f"'{kind}' AS kind", "code AS raw_value", "cleaned", "patient_id")
        for kind, df in misses_by_kind.items()
    )
    return near_misses_df.groupBy("kind", "raw_value", "cleaned").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("patient_id").alias("patients"),
    )


def code_list_usage(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the fills for each distinct code in each drug list. Unused codes have a count of 0."""
    tables = load_tables(spark, data)
    drug_lists_df = tables[DRUG_LISTS].distinct()
    fill_counts_df = (
        filter_by_code_set(fill_events(tables), drug_lists_df).groupBy("code").count()
    )
    return drug_lists_df.join(fill_counts_df, "code", "left").selectExpr(
        "list_name", "code", "coalesce(count, 0) AS fills"
    )


def slot_yield(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Count each slot's matching claims, patients and exclusive patients, including skipped slots."""
    tables = load_tables(spark, data)
    match_counts_df = (
        filter_by_period(
            matching_slot_events(tables, study.with_all_slots().diagnosis), study.period
        )
        .groupBy("patient_id", "source", "slot")
        .count()
        .withColumn("finders", F.count("*").over(Window.partitionBy("patient_id")))
    )
    all_slots = [
        (table_schema.name, slot)
        for table_schema in CLAIM_TABLES
        for slot in table_schema.slots
    ]
    return (
        union_all(
            [
                match_counts_df,
                create_literal_df(spark, all_slots, "source string, slot string"),
            ]
        )
        .groupBy("source", "slot")
        .agg(
            F.expr("coalesce(sum(count), 0) AS hits"),
            F.expr("count(finders) AS patients"),
            F.expr("count_if(finders = 1) AS sole_patients"),
        )
    )
