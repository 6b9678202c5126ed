"""Drug utilization analyses: eras, adherence, concurrent use, pathways and prior diagnoses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import first_day_after
from cohortkit.operators.code_lists import filter_lists_by_name, with_drug_lists
from cohortkit.operators.events import diagnosis_claims, fill_events
from cohortkit.operators.joins import join_patients, lookup_join, small_table_join
from cohortkit.operators.timelines import (
    merge_intervals,
    asof_join_nearest_dates,
    interval_overlaps,
    collect_intervals,
)
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import DRUG_LISTS
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import materialize

PATHWAY_DRUG_LISTS = (
    "insulin",
    "lovastatin",
    "metformin",
    "other_statin",
    "sulfonylurea",
)


def build_supply_spans(fills: DataFrame) -> DataFrame:
    """Add the ``first_day`` and ``last_day`` of supply to fills, dropping null patient ids."""
    return fills.where("patient_id IS NOT NULL").selectExpr(
        "*",
        "event_date AS first_day",
        "date_add(event_date, supply_days - 1) AS last_day",
    )


def drug_eras(
    spark: SparkSession, data: DataSource, max_gap_days: int = 30
) -> DataFrame:
    """Build periods of continuous treatment (drug eras) for each patient and drug list.

    A fill covers its days of supply starting on the fill date. An era ends at a gap of more than
    ``max_gap_days`` uncovered days.
    """
    tables = load_tables(spark, data)
    supply_spans = build_supply_spans(
        with_drug_lists(fill_events(tables), tables[DRUG_LISTS])
    )
    return merge_intervals(
        supply_spans, ["patient_id", "list_name"], max_gap_days
    ).selectExpr(
        "patient_id",
        "list_name",
        "first_day AS era_start",
        "last_day AS era_end",
        "start_days AS fill_days",
        "covered_days",
    )


def drug_adherence(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Compute the study drug's proportion of days covered (PDC), from first fill to end of follow-up.

    Supply from early refills is carried over using a closed form rather than a daily simulation.
    Covered days are bounded by the total supply and, for each fill, by the prior supply plus the
    days remaining from that fill. The minimum of these bounds is exact, and is determined by the
    last fill made with no supply on hand.
    """
    tables = load_tables(spark, data)
    daily_supply = (
        study.reachable_fills(tables)
        .groupBy("patient_id", "event_date")
        .agg(F.max("supply_days").alias("supply"))
        .where("supply IS NOT NULL")
    )
    patient_window = Window.partitionBy("patient_id").orderBy("event_date")
    return (
        join_patients(daily_supply, study.cohort(tables))
        .where(study.followup.contains(F.col("event_date")))
        .withColumn("days_left", F.datediff(study.followup.end(), "event_date"))
        .withColumn(
            "supply_before", F.sum("supply").over(patient_window) - F.col("supply")
        )
        .groupBy("patient_id")
        .agg(
            F.expr("min(event_date) AS first_fill"),
            F.expr("max(days_left) AS period_days"),
            F.expr(
                "int(least(sum(supply), min(supply_before + days_left))) AS covered_days"
            ),
        )
        .withColumn("covered_share", F.expr("covered_days / period_days"))
    )


def concurrent_drug_use(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Summarise how often and for how long other products' supply overlaps the study drug's.

    An episode is a run of consecutive days covered by both a product and the study drug; supply is
    not carried over. Intervals are merged first, so each pairwise overlap is one episode and there
    is no need to explode them into days. ``user_share`` is the proportion of study drug users with
    at least one episode.
    """
    tables = load_tables(spark, data)
    study_intervals = merge_intervals(
        build_supply_spans(study.fills(tables)), ["patient_id"]
    )
    users = materialize(
        study_intervals.groupBy("patient_id").agg(collect_intervals().alias("covers"))
    )
    fills = build_supply_spans(fill_events(tables)).where("code IS NOT NULL")
    other_fills = small_table_join(fills, study.drug_codes(tables), "code", "left_anti")
    user_other_fills = lookup_join(
        other_fills, users.select("patient_id"), "patient_id", spread_by=["code"]
    )
    other_intervals = materialize(
        merge_intervals(user_other_fills, ["patient_id", "code"])
    )
    return (
        lookup_join(other_intervals, users, "patient_id", spread_by=["code"])
        .withColumn(
            "days", F.explode(interval_overlaps("covers", "first_day", "last_day"))
        )
        .groupBy("code")
        .agg(
            F.count_distinct("patient_id").alias("patients"),
            F.count("*").alias("episodes"),
            F.sum("days").alias("shared_days"),
            F.max("days").alias("longest_days"),
        )
        .withColumn("user_share", F.try_divide("patients", F.lit(users.count())))
    )


def treatment_pathways(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    lists: Sequence[str] = PATHWAY_DRUG_LISTS,
) -> DataFrame:
    """Count cohort patients by the order in which they start the listed drugs after the index date.

    In a pathway such as ``lovastatin+metformin>insulin``, ``+`` joins drugs started on the same day.
    """
    tables = load_tables(spark, data)
    lists = sorted(set(lists))
    days_by_list = [
        F.struct(
            F.lit(name).alias("name"),
            F.collect_set(
                F.when(F.col("list_name") == name, F.col("event_date"))
            ).alias("days"),
        )
        for name in lists
    ]
    fill_histories = (
        with_drug_lists(
            fill_events(tables), filter_lists_by_name(tables[DRUG_LISTS], lists)
        )
        .groupBy("patient_id")
        .agg(F.array(days_by_list).alias("drugs"))
    )
    drug_starts = F.transform(
        "drugs",
        lambda drug: F.struct(
            first_day_after(drug["days"], F.col("index_date")).alias("day"),
            drug["name"].alias("name"),
        ),
    )
    steps_sql = """transform(starts, (start, i) -> concat(
        CASE WHEN i = 0 THEN '' WHEN start.day = starts[i - 1].day THEN '+' ELSE '>' END,
        start.name))"""
    return (
        join_patients(study.cohort(tables), fill_histories, "left")
        .select(
            F.sort_array(F.filter(drug_starts, lambda s: s["day"].isNotNull())).alias(
                "starts"
            )
        )
        .groupBy(
            F.expr(
                f"IF(size(starts) > 0, array_join({steps_sql}, ''), 'none') AS pathway"
            )
        )
        .agg(F.count("*").alias("patients"))
        # The unpartitioned window is cheap: there is at most one row per ordering of the lists.
        .withColumn("cohort_share", F.expr("patients / sum(patients) OVER ()"))
    )


def fill_prior_diagnosis(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Find the nearest claims with the study diagnosis before and after each study drug fill date."""
    tables = load_tables(spark, data)
    nearest_dates = asof_join_nearest_dates(
        study.fills(tables), diagnosis_claims(tables, study.diagnosis)
    )
    return nearest_dates.withColumn(
        "days_since", F.datediff("event_date", "prior_date")
    )
