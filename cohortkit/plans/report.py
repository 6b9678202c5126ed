"""Build and print the attrition report from a folder of raw files."""

from collections.abc import Collection
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.funnel import FUNNEL_STEPS, step_count_aggs
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.plans.text_rules import progress_by_text_rules
from cohortkit.sources.layouts import TableSchema
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.raw_files import raw_tables
from cohortkit.sources.tables import Tables

RuleSetName = Literal["dates", "text"]
RULE_SETS = {"dates": Study.progress, "text": progress_by_text_rules}

# Report line format: a left-aligned label, then the value starting at column 22.
_LINE_FORMAT = "%-20s %s"


def build_report_lines(progress: DataFrame, study: Study) -> DataFrame:
    """Build the report as ``line_no`` and ``line`` rows: a header, then one count per step.

    The third label keeps the report's conventional ``Age >`` wording, but the minimum is inclusive.
    """
    labels = [
        f"Node 1 ({study.condition.capitalize()}):",
        f"Node 2 ({study.drug_list.capitalize()}):",
        f"Node 3 (Age > {study.age.minimum}):",
    ]
    lines = F.array(
        F.lit(_LINE_FORMAT % ("Section", "Count")),
        *(
            F.format_string(_LINE_FORMAT, F.lit(label), count_col)
            for label, count_col in zip(labels, FUNNEL_STEPS)
        ),
    )
    return progress.agg(*step_count_aggs()).select(
        F.posexplode(lines).alias("line_no", "line")
    )


def print_report(
    tables: Tables, study: Study, rules: RuleSetName = "dates"
) -> DataFrame:
    """Run a study, print the four lines of its report, and return them.

    See :mod:`cohortkit.plans.text_rules` for ``rules="text"``.
    """
    lines = sorted(build_report_lines(RULE_SETS[rules](study, tables), study).collect())
    for _, line in lines:
        print(line)
    return create_literal_df(tables.spark, lines, "line_no int, line string")


def run_report(
    spark: SparkSession,
    folder: str,
    study: Study = DIABETES_STUDY,
    rules: RuleSetName = "dates",
    multiline: bool | Collection[TableSchema] = False,
) -> DataFrame:
    """Print the report for a folder of raw files. Only the columns the study uses are required."""
    return print_report(
        raw_tables(spark, folder, study.needed_columns, multiline), study, rules
    )
