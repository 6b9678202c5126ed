"""Run a study under the *text rules*, which mimic a simple script that never parses claim dates.

Blank fields are empty strings, so the blank ID counts as a regular patient, and a blank drug code
matches an empty line in the drug list. The index date is the minimum raw claim date. The window
ends at the same string with the year incremented, and raw fill dates are compared with both bounds
lexicographically. Age is computed from the last beneficiary row, using 365-day years.

Running a study under both rule sets shows how sensitive its counts are to malformed date handling.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.parsing import parse_date
from cohortkit.operators.code_lists import filter_by_code_set
from cohortkit.operators.demographics import parse_beneficiaries
from cohortkit.operators.events import fill_events
from cohortkit.operators.funnel import last_step
from cohortkit.operators.joins import join_patients
from cohortkit.plans.study import Study
from cohortkit.sources.layouts import BENEFICIARY
from cohortkit.sources.tables import Tables


def _aggregate_by_patient(df: DataFrame, **aggregates: Column) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.fillna({"patient_id": ""}).groupBy("patient_id").agg(*agg_exprs)


def compare_steps_by_rule_set(study: Study, tables: Tables) -> DataFrame:
    """Return each diagnosed patient's ``text_step`` (text rules) and ``main_step`` (study rules).

    Both are computed from a single scan of each table. ``main_step`` is null for the blank ID,
    because the study rules do not treat it as a single patient.
    """
    if (
        len(study.period) < 4
        or study.followup.months != 12
        or study.followup.closed_ends
    ):
        raise ValueError(
            "The text rules need a period within one year and an open one-year window"
        )
    next_year = str(int(study.period[:4]) + 1)
    raw_date = F.col("raw_date")
    text_age_rule = replace(study.age, method="days365", birth_row="last")

    diagnosed_df = _aggregate_by_patient(
        study.qualifying_claims(tables),
        index_date=F.min("event_date"),
        raw_index=F.min(raw_date),
    )
    all_fills_df = (
        fill_events(tables)
        .withColumn("has_code", F.isnotnull("code"))
        .fillna({"code": ""})
    )
    # Every window spans the year boundary, so it contains a raw fill date if and only if it contains
    # the nearest one on either side of that boundary. Only those two dates are needed per patient.
    patient_fills_df = _aggregate_by_patient(
        filter_by_code_set(all_fills_df, study.drug_codes(tables)),
        fill_days=F.expr("collect_set(event_date) FILTER (WHERE has_code)"),
        last_before=F.max(F.when(raw_date < next_year, raw_date)),
        first_after=F.min(F.when(raw_date >= next_year, raw_date)),
    )
    birth_dates_df = _aggregate_by_patient(
        parse_beneficiaries(tables[BENEFICIARY]),
        birth_date=study.age.deciding_birth_date(),
        last_birth_date=text_age_rule.deciding_birth_date(),
    )

    raw_window_end = F.overlay("raw_index", F.lit(next_year), 1)
    is_exposed = F.expr("last_before > raw_index") | (
        F.col("first_after") < raw_window_end
    )
    return (
        join_patients(diagnosed_df, patient_fills_df, "left")
        .transform(join_patients, birth_dates_df, "left")
        .withColumn("main_step", F.when(F.col("patient_id") != "", study.last_step()))
        .withColumn("index_date", parse_date("raw_index"))
        .withColumn(
            "text_step", last_step(is_exposed, text_age_rule.is_met("last_birth_date"))
        )
        .select("patient_id", "main_step", "text_step")
    )


def progress_by_text_rules(study: Study, tables: Tables) -> DataFrame:
    """Return every diagnosed patient with their ``last_step`` under the text rules."""
    return compare_steps_by_rule_set(study, tables).selectExpr(
        "patient_id", "text_step AS last_step"
    )
