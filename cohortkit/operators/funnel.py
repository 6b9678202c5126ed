"""Count patients at each step of the study funnel: diagnosed, exposed and age-eligible.

Steps are cumulative, so a single ``last_step`` value per patient describes the whole funnel and
all counts come from one aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.events import union_all

FUNNEL_STEPS = ("diagnosed", "exposed", "aged")


def last_step(is_exposed: Column, is_age_eligible: Column) -> Column:
    """Return the highest step a diagnosed patient reaches. Null conditions count as false."""
    return F.when(is_exposed, F.when(is_age_eligible, 3).otherwise(2)).otherwise(1)


def step_count_aggs() -> list[Column]:
    """Return aggregate expressions that count the patients reaching each step."""
    return [
        F.expr(f"count_if(last_step >= {step}) AS {name}")
        for step, name in enumerate(FUNNEL_STEPS, 1)
    ]


def count_steps(patient_steps: DataFrame) -> DataFrame:
    """Return three rows of ``step`` and ``patients``, even if the input is empty."""
    stack_args = ", ".join(
        f"{step}, {name}" for step, name in enumerate(FUNNEL_STEPS, 1)
    )
    counts = patient_steps.agg(*step_count_aggs())
    return counts.selectExpr(
        f"stack({len(FUNNEL_STEPS)}, {stack_args}) AS (step, patients)"
    )


def count_steps_by(patient_steps: DataFrame, groups: DataFrame) -> DataFrame:
    """Count patients at each step by the columns of ``groups``, including empty groups."""
    steps = patient_steps.select(*groups.columns, "last_step")
    return union_all([steps, groups]).groupBy(*groups.columns).agg(*step_count_aggs())
