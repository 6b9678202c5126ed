"""Interval and as-of join operators for patient timelines.

Each operator first aggregates to one row per day, so the size of a patient's window partition is
bounded by the number of calendar days rather than by the number of records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.events import filter_valid_events, union_all


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap_days: int = 0,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Merge ``first_day`` to ``last_day`` intervals that are at most ``max_gap_days`` apart.

    Returns one row per merged interval, with its ``first_day`` and ``last_day``, the number of
    distinct ``start_days`` and ``covered_days``, and the logical OR of each column in ``flags``.
    Intervals with a null start or end are ignored.
    """
    flag_aggs = [F.bool_or(flag).alias(flag) for flag in flags]
    start_window = Window.partitionBy(*keys).orderBy("first_day")
    prior_max_end = F.max("last_day").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_interval = F.datediff("first_day", "reached") > max_gap_days + 1
    newly_covered_days = F.expr(
        "greatest(datediff(last_day, greatest(first_day - 1, reached)), 0)"
    )
    return (
        intervals.groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"), *flag_aggs)
        .where("last_day >= first_day")
        .withColumn("reached", prior_max_end)
        .withColumn("span_no", F.count_if(starts_new_interval).over(start_window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.count("*").cast("int").alias("start_days"),
            F.sum(newly_covered_days).cast("int").alias("covered_days"),
            *flag_aggs,
        )
        .drop("span_no")
    )


def collect_intervals() -> Column:
    """Return an aggregate expression that collects merged intervals into an array.

    Merged intervals do not overlap, so the array size is bounded by the number of calendar days.
    """
    return F.collect_list(F.struct("first_day", "last_day"))


def interval_overlaps(intervals_col: str, start_col: str, end_col: str) -> Column:
    """Return the overlap in days between a date range and each interval that intersects it.

    ``intervals_col`` names an array column built by :func:`collect_intervals`.
    """

    def overlap_days(interval: Column) -> Column:
        start = F.greatest(interval["first_day"], start_col)
        end = F.least(interval["last_day"], end_col)
        return F.datediff(end, start) + 1

    return F.filter(F.transform(intervals_col, overlap_days), lambda days: days > 0)


def count_covered_days(intervals_col: str, start_col: str, end_col: str) -> Column:
    """Count the days of an inclusive date range covered by a :func:`collect_intervals` array.

    Returns 0 if the array is null.
    """
    return F.zeroifnull(
        F.aggregate(
            interval_overlaps(intervals_col, start_col, end_col),
            F.lit(0),
            lambda acc, x: acc + x,
        )
    )


def asof_join_nearest_dates(
    events: DataFrame, reference_events: DataFrame
) -> DataFrame:
    """As-of join each patient's event dates to their reference dates, backward and forward.

    Returns one row per distinct patient and ``event_date`` in ``events``, with the latest reference
    date on or before it as ``prior_date`` and the earliest one after it as ``next_date``. The
    inputs are unioned and sorted together, which avoids a many-to-many join.
    """
    timeline = union_all(
        df.selectExpr("patient_id", "event_date", f"{is_event} AS is_event")
        for df, is_event in ((events, True), (reference_events, False))
    )
    patient_days = timeline.groupBy("patient_id", "event_date").agg(
        F.expr("bool_or(is_event) AS has_event"),
        F.expr("IF(bool_and(is_event), NULL, event_date) AS landmark"),
    )
    over_clause = "OVER (PARTITION BY patient_id ORDER BY event_date)"
    return (
        filter_valid_events(patient_days)
        .selectExpr(
            "*",
            f"max(landmark) {over_clause} AS prior_date",
            f"lead(landmark) IGNORE NULLS {over_clause} AS next_date",
        )
        .where("has_event")
        .drop("has_event", "landmark")
    )
