"""Data quality audits for claims, fills and beneficiary rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.demographics import parse_beneficiaries
from cohortkit.operators.events import (
    all_events,
    to_events,
    union_all,
    filter_raw_date_between,
)
from cohortkit.operators.joins import lookup_join
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import (
    BENEFICIARY,
    DEMOGRAPHIC_COLUMNS,
    EVENT_TABLES,
    PATIENT_ID_COLUMN,
)
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize

LATE_AFTER_DAYS = 90


def _summarize_arrivals(tables: Tables) -> DataFrame:
    """Count ``copies`` per distinct claim or fill and load date; ``is_first`` flags the first load.

    Rows are keyed by source, patient, date and a 128-bit hash, so their raw text is never shuffled.
    """

    def build_row_hashes(columns: list[str]) -> list:
        # xxhash64 skips nulls, so hash a null indicator for each column along with the values.
        hash_inputs = [F.isnull(name) for name in columns] + columns
        return [
            F.xxhash64(F.lit(seed), *hash_inputs).alias(f"digest_{seed}")
            for seed in (0, 1)
        ]

    dedup_keys = ["digest_0", "digest_1", "source", "patient_id", "event_date"]
    events_df = union_all(
        to_events(tables[t], t, *build_row_hashes(t.text_columns)) for t in EVENT_TABLES
    )
    first_load_date = F.min("load_date").over(Window.partitionBy(*dedup_keys))
    return (
        events_df.groupBy(*dedup_keys, "load_date")
        .agg(F.count("*").alias("copies"))
        .withColumn("is_first", F.col("load_date") == first_load_date)
        .drop("digest_0", "digest_1")
    )


def event_audit(
    spark: SparkSession, data: DataSource, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count failed checks on claims and fills by source and load month. A row may fail several.

    A row is ``repeated`` if it duplicates one loaded on the same date or earlier. That covers every
    occurrence but the first, so the count is the month's rows minus the distinct rows first seen in
    that month, which avoids ranking the duplicates.
    """
    tables = load_tables(spark, data)
    load_month = F.trunc("load_date", "month").alias("load_month")
    death_dates_df = (
        parse_beneficiaries(tables[BENEFICIARY])
        .groupBy("patient_id")
        .agg(
            F.max_by("death_date", "row_seq").alias("death_date"),
            F.lit(True).alias("known"),
        )
    )
    failure_conditions = {
        "no_patient": "patient_id IS NULL",
        "unknown_patient": "patient_id IS NOT NULL AND known IS NULL",
        "bad_date": "event_date IS NULL",
        "after_death": "event_date > death_date",
        "future_date": "event_date > load_date",
        "late": f"datediff(load_date, event_date) > {late_after_days:d}",
    }
    arrivals_df = materialize(_summarize_arrivals(tables))
    return (
        lookup_join(
            arrivals_df, death_dates_df, "patient_id", "left", spread_by=["load_date"]
        )
        .groupBy("source", load_month)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies) - count_if(is_first) AS repeated"),
            *(
                F.expr(f"sum(IF({condition}, copies, 0)) AS {name}")
                for name, condition in failure_conditions.items()
            ),
        )
    )


def delivery_lag(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Measure each source's completeness by the lag in months from service date to load date.

    ``share_so_far`` is the cumulative share of records, and shows how long after a period its
    counts become reliable. Records are deduplicated to their first load, since resends and
    corrections do not improve completeness. The deduplication key is record ID and date, or
    patient, amount and date when the ID is null. Records dated outside the data's date range, or
    after their load date, are errors rather than delays, and are left to :func:`event_audit`.
    """
    event_date = F.col("event_date")
    lag_months = F.months_between(
        F.trunc("load_date", "month"), F.trunc(event_date, "month")
    ).cast("int")
    fallback_keys = [
        F.when(F.isnull("record_id"), F.col(name)) for name in ("patient_id", "paid")
    ]
    source_window = Window.partitionBy("source")
    cumulative_records = F.sum("records").over(source_window.orderBy("lag_months"))
    return (
        filter_raw_date_between(
            all_events(load_tables(spark, data)), study.data_start, study.data_end
        )
        .groupBy("source", "event_date", "record_id", *fallback_keys)
        .agg(F.min("load_date").alias("load_date"))
        .where(event_date <= F.col("load_date"))
        .groupBy("source", lag_months.alias("lag_months"))
        .agg(F.count("*").alias("records"))
        .withColumn(
            "share_so_far", cumulative_records / F.sum("records").over(source_window)
        )
    )


def beneficiary_conflicts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find the columns where a patient's beneficiary rows conflict. Null counts as a distinct value.

    Most patients have a single row, and are filtered out before the unpivot.
    """
    beneficiaries_df = load_tables(spark, data)[BENEFICIARY].withColumnRenamed(
        PATIENT_ID_COLUMN, "patient_id"
    )
    duplicate_ids_df = (
        beneficiaries_df.groupBy("patient_id").count().where("count > 1").drop("count")
    )
    return (
        lookup_join(
            beneficiaries_df,
            duplicate_ids_df,
            "patient_id",
            "left_semi",
            spread_by=["row_seq"],
        )
        .unpivot(["patient_id", "row_seq"], DEMOGRAPHIC_COLUMNS, "column_name", "value")
        .groupBy("patient_id", "column_name", "value")
        .agg(F.min("row_seq").alias("first_row"), F.max("row_seq").alias("last_row"))
        .groupBy("patient_id", "column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", "first_row").alias("earliest_value"),
            F.max_by("value", "last_row").alias("latest_value"),
        )
        .where("value_count > 1")
    )
