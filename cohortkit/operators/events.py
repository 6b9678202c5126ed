"""Normalise raw claim and fill tables to a common event schema.

Events have more columns than any single job needs. Column pruning and predicate pushdown through
the projection ensure that each scan reads only what its job uses.
"""

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.codes import (
    any_starts_with,
    column_names_array,
    column_values_array,
)
from cohortkit.functions.ordering import sort_key
from cohortkit.functions.parsing import parse_amount, parse_date, parse_supply
from cohortkit.functions.quoting import literal
from cohortkit.sources.layouts import (
    CLAIM_TABLES,
    EVENT_TABLES,
    PATIENT_ID_COLUMN,
    PRESCRIPTION,
    EventTableSchema,
)
from cohortkit.sources.tables import Tables


@dataclass(frozen=True)
class DiagnosisRule:
    """Match claims where any non-skipped diagnosis slot starts with one of the prefixes."""

    prefixes: tuple[str, ...]
    skipped_slots: tuple[str, ...] = ()

    def __post_init__(self):
        if isinstance(self.prefixes, str) or isinstance(self.skipped_slots, str):
            raise TypeError("Give prefixes and skipped slots as tuples of text")
        if not self.prefixes or "" in self.prefixes:
            raise ValueError(
                "Give one or more prefixes; an empty one would match every diagnosis"
            )

    def slots(self, layout: EventTableSchema) -> list[str]:
        """Return the diagnosis columns of a claim table that the rule checks."""
        return layout.slots_except(self.skipped_slots)

    def matches_claim(self, layout: EventTableSchema) -> Column:
        """Return the rule as a predicate on a raw claim table."""
        return any_starts_with(self.slots(layout), self.prefixes)

    def matches_code(self, column: str) -> Column:
        """Return the rule as a predicate on a single code column."""
        return any_starts_with([column], self.prefixes)

    def matches_slot(self) -> Column:
        """Return the rule as a predicate on a slot event."""
        return self.matches_code("code") & ~F.col("slot").isin(list(self.skipped_slots))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_parsed_dates(df: DataFrame, **raw_columns: str) -> DataFrame:
    """Add a date column for each ``name="raw yyyyMMdd column"`` pair."""
    return df.withColumns(
        {name: parse_date(raw_col) for name, raw_col in raw_columns.items()}
    )


def filter_by_period(events: DataFrame, *prefixes: str) -> DataFrame:
    """Keep events whose ``raw_date`` starts with one of the prefixes, even if it is invalid."""
    return events.where(any_starts_with(["raw_date"], prefixes))


def filter_raw_date_between(
    events: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Keep events whose ``raw_date`` sorts between two dates, inclusive.

    Valid date strings sort chronologically, so a valid date is kept if and only if it is in range.
    Some invalid dates are also kept. Unlike a filter on the parsed date, this predicate is pushed
    down to the file scan.
    """
    lower_bound, upper_bound = (
        date.isoformat().replace("-", "") for date in (start_date, end_date)
    )
    return events.where(
        f"raw_date >= '{lower_bound}' AND raw_date < '{int(upper_bound) + 1:08d}'"
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``patient_id`` and ``event_date``."""
    return events.where("patient_id IS NOT NULL AND event_date IS NOT NULL")


def to_events(
    raw_df: DataFrame, layout: EventTableSchema, *extra_cols: Column | str
) -> DataFrame:
    """Project a raw claim or fill table to the event schema, followed by any ``extra_cols``.

    The event columns are ``source``, ``patient_id``, ``record_id``, ``raw_date``, ``event_date``,
    ``paid`` and ``load_date``.
    """
    return raw_df.select(
        F.expr(f"{literal(layout.name)} AS source"),
        F.expr(f"{PATIENT_ID_COLUMN} AS patient_id"),
        F.expr(f"{layout.record_id} AS record_id"),
        F.expr(f"{layout.date} AS raw_date"),
        parse_date(layout.date).alias("event_date"),
        parse_amount(layout.amount).alias("paid"),
        "load_date",
        *extra_cols,
    )


def all_events(tables: Tables) -> DataFrame:
    """Return the union of events from all claim and fill tables."""
    return union_all(to_events(tables[layout], layout) for layout in EVENT_TABLES)


def fill_events(tables: Tables) -> DataFrame:
    """Return one event per prescription fill, with its drug ``code`` and ``supply_days``."""
    code = F.expr("prod_srvc_id AS code")
    supply_days = parse_supply("days_suply_num").alias("supply_days")
    return to_events(tables[PRESCRIPTION], PRESCRIPTION, code, supply_days)


def claim_events(tables: Tables, rule: DiagnosisRule | None = None) -> DataFrame:
    """Return one event per claim in any claim table, with ``provider`` and diagnosis ``codes``.

    If ``rule`` is given, add a ``has_diagnosis`` column that is true for matching claims.
    """

    def to_claim_events(layout: EventTableSchema) -> DataFrame:
        extra_cols = [
            F.expr("prvdr_num AS provider"),
            column_values_array(layout.slots).alias("codes"),
        ]
        if rule is not None:
            extra_cols.append(rule.matches_claim(layout).alias("has_diagnosis"))
        return to_events(tables[layout], layout, *extra_cols)

    return union_all(map(to_claim_events, CLAIM_TABLES))


def diagnosis_claims(tables: Tables, rule: DiagnosisRule) -> DataFrame:
    """Return one event per claim that matches the rule, even if several of its slots match."""
    return claim_events(tables, rule).where("has_diagnosis")


def coded_records(tables: Tables) -> DataFrame:
    """Return one event per claim or fill, with its diagnosis codes or drug code as ``codes``."""
    return union_all(
        to_events(
            tables[layout], layout, column_values_array(layout.slots).alias("codes")
        )
        for layout in EVENT_TABLES
    )


def explode_codes(events: DataFrame) -> DataFrame:
    """Explode ``codes`` into one row per event and non-null ``code``."""
    return (
        events.withColumn("code", F.explode("codes"))
        .where("code IS NOT NULL")
        .drop("codes")
    )


def unpivot_diagnosis_slots(
    raw_df: DataFrame,
    layout: EventTableSchema,
    slots: Sequence[str],
    every_claim: bool = False,
) -> DataFrame:
    """Unpivot to one event per non-null slot, with a 0-based ``slot_no``, ``slot`` and ``code``.

    With ``every_claim``, the first slot is kept even if it is null, so no claim is dropped.
    """
    events = to_events(raw_df, layout, column_values_array(slots).alias("codes"))
    exploded_df = events.selectExpr(
        "* EXCEPT (codes)", "posexplode(codes) AS (slot_no, code)"
    )
    filtered_df = exploded_df.where(
        "code IS NOT NULL OR slot_no = 0" if every_claim else "code IS NOT NULL"
    )
    return filtered_df.withColumn("slot", F.get(column_names_array(slots), "slot_no"))


def slot_events(
    tables: Tables, skipped_slots: Sequence[str] = (), every_claim: bool = False
) -> DataFrame:
    """Return one event per non-null slot of any claim; see :func:`unpivot_diagnosis_slots`."""
    return union_all(
        unpivot_diagnosis_slots(
            tables[layout], layout, layout.slots_except(skipped_slots), every_claim
        )
        for layout in CLAIM_TABLES
    )


def matching_slot_events(tables: Tables, rule: DiagnosisRule) -> DataFrame:
    """Return one event per matching slot. Claims with no match are filtered out at the scan."""
    slots_df = union_all(
        unpivot_diagnosis_slots(
            tables[layout].where(rule.matches_claim(layout)), layout, rule.slots(layout)
        )
        for layout in CLAIM_TABLES
    )
    return slots_df.where(rule.matches_code("code"))


def get_earliest_events(events: DataFrame, *tie_breakers: Column | str) -> DataFrame:
    """Return each patient's earliest event row. Null dates and null tie-breakers sort last."""
    event_struct = F.struct(*(name for name in events.columns if name != "patient_id"))
    earliest_event = F.min_by(
        event_struct, sort_key("event_date", *tie_breakers)
    ).alias("first")
    return (
        events.groupBy("patient_id").agg(earliest_event).select("patient_id", "first.*")
    )
