"""Approximate aggregations based on data sketches.

Each partition aggregates its rows into fixed-size sketches, so shuffle size does not grow with
the number of patients.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import diagnosis_category
from cohortkit.operators.code_lists import with_drug_lists, with_prefix_matches
from cohortkit.operators.events import (
    all_events,
    coded_records,
    filter_valid_events,
    fill_events,
    filter_by_period,
    slot_events,
    union_all,
)
from cohortkit.operators.joins import lookup_join
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import DIAGNOSIS_LISTS, DRUG_LISTS
from cohortkit.sources.store import SnapshotTable
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import new_scratch_path

# Sketch sizes. Distinct counts have standard errors of 1.2% (HyperLogLog) and 0.8% (theta),
# quantile rank error is at most 0.01 percentage points, and frequency error is at most 0.1% of
# the total.
_HLL_LG_CONFIG_K = 13
_THETA_LG_NOM_ENTRIES = 14
_QUANTILE_ACCURACY = 10_000
_MAX_ITEMS_TRACKED = 5_000


def _with_patient_hash(events: DataFrame) -> DataFrame:
    """Filter to valid events and hash the id into ``patient``, since sketches skip empty strings."""
    return filter_valid_events(events).withColumn("patient", F.xxhash64("patient_id"))


def feasibility_sketches_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the table of patient sketches by category and year, mergeable with ``hll_union_agg``."""
    return SnapshotTable(
        spark, folder, "category string, service_year int, sketch binary"
    )


def approx_feasibility_counts(
    spark: SparkSession, data: DataSource, folder: str | None = None
) -> DataFrame:
    """Estimate distinct patients per diagnosis category, by year and overall (null year).

    The yearly sketches are written to a table, and all estimates are computed from it.
    """
    diagnoses = _with_patient_hash(slot_events(load_tables(spark, data))).select(
        diagnosis_category("code").alias("category"),
        F.year("event_date").alias("service_year"),
        "patient",
    )
    sketch = F.hll_sketch_agg("patient", _HLL_LG_CONFIG_K).alias("sketch")
    sketch_table = feasibility_sketches_table(
        spark, folder or new_scratch_path(spark, "feasibility")
    )
    sketch_table.write(diagnoses.groupBy("category", "service_year").agg(sketch))
    return (
        sketch_table.read()
        .groupingSets(
            [["category", "service_year"], ["category"]], "category", "service_year"
        )
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"))
    )


def approx_list_overlap(
    spark: SparkSession, data: DataSource, period: str = "2009"
) -> DataFrame:
    """Estimate distinct patients in a period for each condition, drug and condition-drug pair.

    Builds one theta sketch per code list and intersects the sketches, avoiding a patient-level join.
    """
    tables = load_tables(spark, data)
    inputs_by_kind = {
        "conditions": (
            with_prefix_matches,
            slot_events(tables),
            tables[DIAGNOSIS_LISTS],
        ),
        "drugs": (with_drug_lists, fill_events(tables), tables[DRUG_LISTS]),
    }
    list_members = union_all(
        union_all(
            [
                match_fn(
                    _with_patient_hash(filter_by_period(events, period)), code_lists
                ),
                code_lists,
            ]
        ).select(F.lit(kind).alias("kind"), "list_name", "patient")
        for kind, (match_fn, events, code_lists) in inputs_by_kind.items()
    )
    sketches_by_kind = [
        F.expr(
            f"collect_list(struct(list_name, sketch)) FILTER (WHERE kind = '{kind}') AS {kind}"
        )
        for kind in inputs_by_kind
    ]
    return (
        list_members.groupBy("kind", "list_name")
        .agg(F.theta_sketch_agg("patient", _THETA_LG_NOM_ENTRIES).alias("sketch"))
        .agg(*sketches_by_kind)
        .selectExpr("inline(conditions) AS (diagnosis_list, condition)", "drugs")
        .selectExpr("diagnosis_list", "condition", "inline(drugs) AS (drug_list, drug)")
        .select(
            "diagnosis_list",
            "drug_list",
            F.theta_sketch_estimate("condition").alias("diagnosed"),
            F.theta_sketch_estimate("drug").alias("treated"),
            F.theta_sketch_estimate(F.theta_intersection("condition", "drug")).alias(
                "in_both"
            ),
        )
        .withColumn("in_both", F.least("in_both", "diagnosed", "treated"))
    )


def approx_cost_quantiles(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the amount paid per record, by source and cohort membership."""
    tables = load_tables(spark, data)
    cohort_members = study.cohort(tables).selectExpr("patient_id", "true AS member")
    paid_quantiles = F.percentile_approx(
        "paid", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lookup_join(
            all_events(tables), cohort_members, "patient_id", "left", spread_by=["paid"]
        )
        .groupBy("source", F.isnotnull("member").alias("in_cohort"))
        .agg(F.count("paid").alias("row_count"), paid_quantiles.alias("amounts"))
        .selectExpr("*", "posexplode(amounts) AS (position, amount)")
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "position"))
        .select("source", "in_cohort", "percentile", "row_count", "amount")
    )


def approx_heavy_keys(
    spark: SparkSession, data: DataSource, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among each table's patient ids and codes, such as placeholder ids.

    Every value accounting for at least ``share`` of a table's ids or codes is reported, and none
    below half of that. The threshold is midway between the two bounds, leaving a margin larger
    than the sketch's error on either side.
    """
    key_values = (
        coded_records(load_tables(spark, data))
        .selectExpr(
            "source", "posexplode(array(patient_id) || codes) AS (position, value)"
        )
        .withColumn("kind", F.expr("IF(position = 0, 'patient', 'code')"))
    )
    top_k = int(2 / share)
    max_items_tracked = max(_MAX_ITEMS_TRACKED, 10 * top_k)
    return (
        key_values.where("value IS NOT NULL")
        .groupBy("source", "kind")
        .agg(
            F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked}) AS top"),
            F.expr("count(*) AS total"),
        )
        .selectExpr(
            "source", "kind", "inline(top) AS (key_value, occurrences)", "total"
        )
        .where(F.col("occurrences") >= 0.75 * share * F.col("total"))
    )
