"""The study definition and the cohorts derived from it."""

from __future__ import annotations

import datetime
import hashlib
import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.code_lists import filter_by_code_set, filter_lists_by_name
from cohortkit.operators.cohorts import (
    Followup,
    join_cohort_events,
    get_index_dates,
    with_exposure,
    with_fill_days,
)
from cohortkit.operators.demographics import AgeRule, parse_beneficiaries
from cohortkit.operators.events import (
    DiagnosisRule,
    diagnosis_claims,
    fill_events,
    filter_by_period,
    union_all,
    filter_raw_date_between,
)
from cohortkit.operators.funnel import last_step
from cohortkit.operators.joins import join_patients
from cohortkit.sources.layouts import (
    BENEFICIARY,
    DRUG_LISTS,
    PATIENT_ID_COLUMN,
    EventTableSchema,
    TableSchema,
)
from cohortkit.sources.tables import Tables


def _add_days(base_date: datetime.date, days: int) -> datetime.date:
    ordinal = min(max(base_date.toordinal() + days, 1), datetime.date.max.toordinal())
    return datetime.date.fromordinal(ordinal)


@dataclass(frozen=True)
class Study:
    """A three-step cohort definition.

    1. *Diagnosed*: has a claim that matches ``diagnosis`` and whose raw date starts with
       ``period``. The earliest parseable date of such a claim is the patient's index date.
    2. *Exposed*: also filled a drug in ``drug_list`` within ``followup`` of the index date.
    3. *Aged*: also met the ``age`` rule on the index date.

    ``condition`` labels the diagnosis in reports. Analyses look back ``baseline_days`` from the
    index date, and treat ``data_start`` to ``data_end`` as the date range covered by the data.
    """

    condition: str
    diagnosis: DiagnosisRule
    period: str
    drug_list: str
    followup: Followup = Followup()
    age: AgeRule = AgeRule()
    baseline_days: int = 365
    data_start: datetime.date = datetime.date(2008, 1, 1)
    data_end: datetime.date = datetime.date(2010, 12, 31)

    def __post_init__(self):
        if not re.fullmatch("[1-9][0-9]{0,7}", self.period):
            raise ValueError(
                f"The period must be the start of a yyyyMMdd date: {self.period!r}"
            )

    @property
    def years(self) -> range:
        """The calendar years in which an index date can fall."""
        first_year, last_year = (int(self.period[:4].ljust(4, digit)) for digit in "09")
        return range(first_year, last_year + 1)

    def folder_in(self, root: str) -> str:
        """Return a directory keyed by a hash of the settings, so stale results are never reused."""
        return f"{root}/study-{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"

    def needed_columns(self, table_schema: TableSchema) -> list[str]:
        """Return the raw columns of a table that the three funnel steps require."""
        if isinstance(table_schema, EventTableSchema):
            return [
                PATIENT_ID_COLUMN,
                table_schema.date,
                *self.diagnosis.slots(table_schema),
            ]
        return (
            [PATIENT_ID_COLUMN, "bene_birth_dt"]
            if table_schema is BENEFICIARY
            else table_schema.text_columns
        )

    def with_all_slots(self) -> Study:
        """This study reading every diagnosis slot."""
        return replace(self, diagnosis=replace(self.diagnosis, skipped_slots=()))

    def qualifying_claims(self, tables: Tables) -> DataFrame:
        """Return the claim events that match the diagnosis rule within the study period."""
        return filter_by_period(diagnosis_claims(tables, self.diagnosis), self.period)

    def drug_codes(self, tables: Tables) -> DataFrame:
        """Return the ``code`` column of the study's drug list."""
        return filter_lists_by_name(tables[DRUG_LISTS], [self.drug_list]).select("code")

    def fills(self, tables: Tables) -> DataFrame:
        """Return all fill events for the study drug, regardless of date."""
        return filter_by_code_set(fill_events(tables), self.drug_codes(tables))

    def diagnosed(self, tables: Tables) -> DataFrame:
        """Return the step 1 patients as ``patient_id`` and ``index_date``, both nullable."""
        return get_index_dates(self.qualifying_claims(tables))

    def cohort(self, tables: Tables) -> DataFrame:
        """Return the diagnosed patients eligible for follow-up: non-null ID and index date."""
        return self.diagnosed(tables).where(
            "patient_id IS NOT NULL AND index_date IS NOT NULL"
        )

    def index_date_of_slots(self) -> Column:
        """Return an aggregate expression for ``index_date`` over slot events of any date."""
        is_qualifying = self.diagnosis.matches_slot() & F.col("raw_date").startswith(
            self.period
        )
        return F.min(F.when(is_qualifying, F.col("event_date"))).alias("index_date")

    def cohort_with(self, slots_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Build the cohort and extra per-patient aggregates in a single scan of the slot events."""
        return (
            slots_df.groupBy("patient_id")
            .agg(self.index_date_of_slots(), *aggregates)
            .where("patient_id IS NOT NULL AND index_date IS NOT NULL")
        )

    def arms(self, tables: Tables, cohort_df: DataFrame | None = None) -> DataFrame:
        """Add an ``exposed`` flag to ``cohort_df``, which defaults to the study cohort."""
        cohort_df = self.cohort(tables) if cohort_df is None else cohort_df
        return with_exposure(
            cohort_df, self.reachable_fills(tables), self.followup
        ).drop("fill_days")

    def last_step(self) -> Column:
        """Return the last step reached, based on ``index_date``, ``fill_days`` and ``birth_date``."""
        return last_step(self.followup.contains_any("fill_days"), self.age.is_met())

    def with_birth_dates(self, patients_df: DataFrame, tables: Tables) -> DataFrame:
        """Add the ``birth_date`` used by the age step, or null if there is none."""
        birth_dates_df = self.age.birth_dates(parse_beneficiaries(tables[BENEFICIARY]))
        return join_patients(patients_df, birth_dates_df, "left")

    def with_last_step(self, patients_df: DataFrame, tables: Tables) -> DataFrame:
        """Add ``birth_date`` and ``last_step`` to diagnosed patients. Requires ``fill_days``."""
        return self.with_birth_dates(patients_df, tables).withColumn(
            "last_step", self.last_step()
        )

    def progress(self, tables: Tables) -> DataFrame:
        """Return every diagnosed patient with their ``last_step``, scanning each table once."""
        patients_df = with_fill_days(
            self.diagnosed(tables), self.reachable_fills(tables)
        )
        return self.with_last_step(patients_df, tables)

    def evidence(self, tables: Tables) -> DataFrame:
        """Aggregate claims and fills into one row of study state per patient.

        The columns are ``diagnosed``, ``index_date`` and ``fill_days``. Patients with only fills
        are kept, since their claim may arrive later. This is a single aggregation, so it also
        supports streaming inputs.
        """
        claims_df = self.qualifying_claims(tables).selectExpr(
            "patient_id", "true AS is_claim", "event_date AS claim_day"
        )
        fills_df = self.reachable_fills(tables).selectExpr(
            "patient_id", "false AS is_claim", "event_date AS fill_day"
        )
        return (
            union_all([claims_df, fills_df])
            .groupBy("patient_id")
            .agg(
                F.bool_or("is_claim").alias("diagnosed"),
                F.min("claim_day").alias("index_date"),
                F.sort_array(F.collect_set("fill_day")).alias("fill_days"),
            )
        )

    def reachable_fills(self, tables: Tables) -> DataFrame:
        """Return study drug fills that have a patient ID and could fall in a follow-up window."""
        fills_df = self.fills(tables).where("patient_id IS NOT NULL")
        return self.near_period(fills_df, 0, 31 * self.followup.months)

    def near_period(
        self, events_df: DataFrame, start_offset: int, end_offset: int
    ) -> DataFrame:
        """Prune, at scan time, events outside the day offset range of every possible index date."""
        return filter_raw_date_between(
            events_df,
            _add_days(datetime.date(self.years[0], 1, 1), start_offset),
            _add_days(datetime.date(self.years[-1], 12, 31), end_offset),
        )

    def around_index(
        self,
        cohort_df: DataFrame,
        events_df: DataFrame,
        start_offset: int,
        end_offset: int,
    ) -> DataFrame:
        """Return cohort events between two day offsets from the index date, inclusive."""
        joined_df = join_cohort_events(
            cohort_df, self.near_period(events_df, start_offset, end_offset)
        )
        return joined_df.where(F.col("day_offset").between(start_offset, end_offset))

    def baseline(self, cohort_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Return cohort events in the baseline period, which ends the day before the index date."""
        return self.around_index(cohort_df, events_df, -self.baseline_days, -1)


DIABETES_STUDY = Study(
    condition="diabetes",
    diagnosis=DiagnosisRule(prefixes=("250",), skipped_slots=("line_icd9_dgns_cd_12",)),
    period="2009",
    drug_list="lovastatin",
)
"""The default study for all jobs: diabetes in 2009, lovastatin within a year, age 65 or older.

The definition excludes the twelfth carrier line. ``funnel_all_slots`` reports the impact.
"""
