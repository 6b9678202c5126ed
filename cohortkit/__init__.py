"""Patient cohorts and drug studies from health insurance claims, on Apache Spark."""

from cohortkit.operators.cohorts import Followup
from cohortkit.operators.demographics import AgeRule
from cohortkit.operators.events import DiagnosisRule
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.session import build_session
from cohortkit.sources.raw_files import raw_tables
from cohortkit.sources.tables import Tables

__all__ = [
    "DIABETES_STUDY",
    "AgeRule",
    "DiagnosisRule",
    "Followup",
    "Study",
    "Tables",
    "build_session",
    "raw_tables",
]
