"""Patient-month panel of the cohort's follow-up, for longitudinal analyses."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.analyses.treatment import build_supply_spans
from cohortkit.analyses.utilization import hospital_stays
from cohortkit.operators.code_lists import with_prefix_matches
from cohortkit.operators.demographics import (
    parse_beneficiaries,
    with_latest_demographics,
)
from cohortkit.operators.events import filter_valid_events, slot_events
from cohortkit.operators.joins import join_patients
from cohortkit.operators.timelines import (
    count_covered_days,
    merge_intervals,
    collect_intervals,
)
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import BENEFICIARY, DIAGNOSIS_LISTS
from cohortkit.sources.store import SnapshotTable
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import new_scratch_path


def panel_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the table that :func:`patient_month_panel` writes to ``folder``."""
    return SnapshotTable(
        spark,
        folder,
        "patient_id string, panel_month date, index_date date, observed_days int, claim_days int,"
        " hospital_days int, covered_days int, prior_conditions int, died boolean",
    )


def _build_claim_histories(tables: Tables, study: Study) -> DataFrame:
    """Build the cohort with each patient's ``claim_dates`` and condition ``onsets`` in one scan."""
    event_date = F.col("event_date")
    in_observation_window = event_date.between(
        datetime.date(study.years[0], 1, 1), study.data_end
    )
    slots = filter_valid_events(slot_events(tables, every_claim=True))
    return (
        with_prefix_matches(slots, tables[DIAGNOSIS_LISTS], "left")
        .where(
            F.expr("slot_no = 0 OR list_name IS NOT NULL")
            | study.diagnosis.matches_slot()
        )
        .groupBy("patient_id", "list_name")
        .agg(
            study.index_date_of_slots(),
            F.min(event_date).alias("onset"),
            F.collect_set(F.when(in_observation_window, event_date)).alias("days"),
        )
        .groupBy("patient_id")
        .agg(
            F.expr("min(index_date) AS index_date"),
            F.expr(
                "collect_list(onset) FILTER (WHERE list_name IS NOT NULL) AS onsets"
            ),
            F.expr("array_distinct(flatten(collect_list(days))) AS claim_dates"),
        )
        .where("index_date IS NOT NULL")
    )


def patient_month_panel(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    folder: str | None = None,
) -> DataFrame:
    """Write one row per cohort patient and observed month, and return the written table.

    Patients are observed from their index date until death or the end of the data. Each row counts
    the month's observed days with a claim, in hospital, and covered by the study drug. It also
    counts the listed conditions diagnosed before the month and flags a death during the month.

    All inputs are aggregated to one row per patient before being exploded into months.
    """
    tables = load_tables(spark, data)
    stays = hospital_stays(spark, tables, study).withColumnsRenamed(
        {"admit_date": "first_day", "discharge_date": "last_day"}
    )
    coverage_intervals = merge_intervals(
        build_supply_spans(study.fills(tables)), ["patient_id"]
    )
    patients = with_latest_demographics(
        _build_claim_histories(tables, study),
        parse_beneficiaries(tables[BENEFICIARY]),
        "left",
    )
    for col_name, intervals in (("stays", stays), ("covers", coverage_intervals)):
        patient_intervals = intervals.groupBy("patient_id").agg(
            collect_intervals().alias(col_name)
        )
        patients = join_patients(patients, patient_intervals, "left")

    months_sql = "sequence(trunc(index_date, 'MM'), trunc(observed_until, 'MM'), INTERVAL 1 MONTH)"
    panel = (
        patients.withColumn(
            "observed_until", F.least("death_date", F.lit(study.data_end))
        )
        .where("observed_until >= index_date")
        .withColumn("panel_month", F.explode(F.expr(months_sql)))
        .withColumn("since", F.greatest("panel_month", "index_date"))
        .withColumn("until", F.least(F.last_day("panel_month"), "observed_until"))
        .withColumns(
            {
                "observed_days": F.datediff("until", "since") + 1,
                "claim_days": F.expr(
                    "size(filter(claim_dates, d -> d BETWEEN since AND until))"
                ),
                "hospital_days": count_covered_days("stays", "since", "until"),
                "covered_days": count_covered_days("covers", "since", "until"),
                "prior_conditions": F.expr(
                    "size(filter(onsets, d -> d < panel_month))"
                ),
                "died": F.expr("trunc(death_date, 'month') <=> panel_month"),
            }
        )
    )
    table = panel_table(spark, folder or new_scratch_path(spark, "panel"))
    table.write(panel)
    return table.read()
