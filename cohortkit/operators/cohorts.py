"""Build cohorts (one row per patient) and join them to dated events.

Where possible, events are aggregated to one row per patient before joining. Partial aggregation
runs within each input partition, so even a placeholder id with a third of all rows reaches the
join as a single row and causes no skew. The size of a patient's set of distinct dates is bounded
by the date range, not by the row count.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import add_months_rolling_over
from cohortkit.operators.joins import join_patients, lookup_join


@dataclass(frozen=True)
class Followup:
    """A follow-up window of calendar months after a patient's ``index_date``.

    The index date and end date are excluded unless ``closed_ends`` is set. If the index date's day
    of month does not exist in the final month, ``leap_day`` either clamps the end date to that
    month's last day or rolls it over into the next month. ``months`` may be a column.
    """

    months: int | Column = 12
    closed_ends: bool = False
    leap_day: Literal["clamp", "rollover"] = "clamp"

    def __post_init__(self):
        if self.leap_day not in ("clamp", "rollover"):
            raise ValueError(f"Unknown leap day rule {self.leap_day!r}")

    def end(self, start: Column | str = "index_date") -> Column:
        """Return the end date of the window that begins at ``start``."""
        add_months = (
            F.add_months if self.leap_day == "clamp" else add_months_rolling_over
        )
        return add_months(start, self.months)

    def contains(self, date: Column) -> Column:
        """Check whether ``date`` is in the window. Null if it or the index date is null."""
        start = F.col("index_date")
        if self.closed_ends:
            return date.between(start, self.end())
        return (date > start) & (date < self.end())

    def contains_any(self, dates: Column | str) -> Column:
        """Check whether any date in the array is in the window. Never null."""
        return F.coalesce(F.exists(dates, self.contains), F.lit(False))


def patients(events: DataFrame) -> DataFrame:
    """Return the distinct ``patient_id`` values. Null ids count as a single patient."""
    return events.select("patient_id").distinct()


def get_index_dates(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the earliest ``event_date`` as ``index_date`` per patient and any ``group_cols``.

    A patient whose event dates are all null is kept, with a null index date.
    """
    return events.groupBy("patient_id", *group_cols).agg(
        F.expr("min(event_date) AS index_date")
    )


def collect_fill_days(fills: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Collect distinct fill dates into a ``fill_days`` array per patient and any ``group_cols``."""
    return fills.groupBy("patient_id", *group_cols).agg(
        F.expr("collect_set(event_date) AS fill_days")
    )


def with_fill_days(cohort: DataFrame, fills: DataFrame) -> DataFrame:
    """Add ``fill_days``: null for a patient without fills, empty if no fill has a valid date."""
    return join_patients(cohort, collect_fill_days(fills), "left")


def with_exposure(cohort: DataFrame, fills: DataFrame, followup: Followup) -> DataFrame:
    """Add ``fill_days`` and an ``exposed`` flag that is true if any fill is in the window."""
    return with_fill_days(cohort, fills).withColumn(
        "exposed", followup.contains_any("fill_days")
    )


def filter_exposed(
    cohort: DataFrame, fills: DataFrame, followup: Followup
) -> DataFrame:
    """Keep the rows of ``cohort`` whose patient has at least one fill in the window."""
    fill_days_df = collect_fill_days(fills).withColumnRenamed(
        "patient_id", "_filled_by"
    )
    join_condition = F.expr("patient_id = _filled_by") & followup.contains_any(
        "fill_days"
    )
    return cohort.join(fill_days_df.hint("merge"), join_condition, "left_semi")


def join_cohort_events(
    cohort: DataFrame, events: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Join events to the cohort and add ``day_offset``, the days since the index date.

    Events are not pre-aggregated here, so the join salts hot patient ids to avoid skew.
    """
    joined_df = lookup_join(
        events, cohort, "patient_id", spread_by=["event_date"], keys_like=keys_like
    )
    return joined_df.withColumn("day_offset", F.datediff("event_date", "index_date"))


def join_followup_events(
    cohort: DataFrame, events: DataFrame, followup: Followup
) -> DataFrame:
    """Apply :func:`join_cohort_events` and keep the events in each patient's follow-up window."""
    return join_cohort_events(cohort, events).where(
        followup.contains(F.col("event_date"))
    )
