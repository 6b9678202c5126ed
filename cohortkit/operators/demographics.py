"""Beneficiary demographics and age criteria. A patient may have zero or more beneficiary rows."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import completed_years, years_of_365_days
from cohortkit.functions.parsing import parse_date
from cohortkit.operators.joins import join_patients, lookup_join
from cohortkit.sources.layouts import PATIENT_ID_COLUMN

_AGE_METHODS = {"calendar": completed_years, "days365": years_of_365_days}


def parse_beneficiaries(beneficiary: DataFrame) -> DataFrame:
    """Standardise the column names and parse the dates of raw beneficiary rows."""
    return beneficiary.select(
        F.expr(f"{PATIENT_ID_COLUMN} AS patient_id"),
        "row_seq",
        parse_date("bene_birth_dt").alias("birth_date"),
        parse_date("bene_death_dt").alias("death_date"),
        F.expr("bene_sex_ident_cd AS sex"),
        F.expr("bene_race_cd AS race"),
        F.expr("bene_esrd_ind AS esrd"),
    )


def latest_rows(people: DataFrame) -> DataFrame:
    """Return each patient's row with the highest ``row_seq``.

    Nulls in that row are not filled from earlier rows.
    """
    row_struct = F.struct(*(name for name in people.columns if name != "patient_id"))
    latest_df = people.groupBy("patient_id").agg(
        F.max_by(row_struct, "row_seq").alias("latest")
    )
    return latest_df.select("patient_id", "latest.*")


def with_demographics(cohort: DataFrame, people: DataFrame) -> DataFrame:
    """Join the cohort to all of its patients' beneficiary rows."""
    return lookup_join(people, cohort, "patient_id", spread_by=["row_seq"])


def with_latest_demographics(
    cohort: DataFrame, people: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the cohort to each patient's latest beneficiary row."""
    return join_patients(cohort, latest_rows(people), how)


@dataclass(frozen=True)
class AgeRule:
    """Require patients to be at least ``minimum`` years old on their ``index_date``.

    ``method`` counts completed calendar years or years of 365 days. With ``birth_row="any"`` one
    qualifying beneficiary row is enough; with ``"last"`` only the latest row is checked.
    ``minimum`` may be a column.
    """

    minimum: int | Column = 65
    method: Literal["calendar", "days365"] = "calendar"
    birth_row: Literal["any", "last"] = "any"

    def __post_init__(self):
        if self.method not in _AGE_METHODS:
            raise ValueError(f"Unknown age method {self.method!r}")
        if self.birth_row not in ("any", "last"):
            raise ValueError(f"Unknown birth row rule {self.birth_row!r}")

    def deciding_birth_date(self) -> Column:
        """Return the aggregate expression that selects which of a patient's birth dates to check.

        At least one row qualifies if and only if the earliest birth date does.
        """
        if self.birth_row == "any":
            return F.min("birth_date")
        return F.max_by("birth_date", "row_seq")

    def birth_dates(self, people: DataFrame) -> DataFrame:
        """Return one ``birth_date`` per patient, selected according to ``birth_row``."""
        return people.groupBy("patient_id").agg(
            self.deciding_birth_date().alias("birth_date")
        )

    def age(self, birth_date_col: str = "birth_date") -> Column:
        """Return the age on the index date."""
        return _AGE_METHODS[self.method](birth_date_col, "index_date")

    def is_met(self, birth_date_col: str = "birth_date") -> Column:
        """Check whether the patient is born and of minimum age by the index date. Never null."""
        is_eligible = F.expr(f"{birth_date_col} <= index_date") & (
            self.age(birth_date_col) >= self.minimum
        )
        return F.coalesce(is_eligible, F.lit(False))


def filter_by_age(cohort: DataFrame, people: DataFrame, rule: AgeRule) -> DataFrame:
    """Keep the rows of ``cohort`` that meet the age rule, adding the ``birth_date`` used."""
    return join_patients(cohort, rule.birth_dates(people)).where(rule.is_met())
