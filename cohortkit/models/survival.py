"""Cox proportional hazards regression."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.vectors import constant_vector, dot_product
from cohortkit.models.covariates import DEMOGRAPHIC_TERMS, build_demographic_covariates
from cohortkit.models.newton import (
    Likelihood,
    maximise_likelihood,
    symmetric_from_upper_triangle,
)
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.tables import DataSource, load_tables
from cohortkit.sources.workspace import materialize


def _compute_partial_likelihood(
    patterns: DataFrame, terms: Sequence[str], beta: np.ndarray
) -> Likelihood:
    """Compute the partial log-likelihood and its derivatives at ``beta`` in one pass.

    Spark sums the risk-weighted covariate moments for each follow-up time. A day's risk set is
    all subjects followed at least that long, so the driver accumulates the sums in reverse order.
    """
    factors = ["1", *terms]
    factor_pairs = combinations_with_replacement(factors, 2)
    moments_sql = ", ".join(
        f"sum(risk * {left} * {right})" for left, right in factor_pairs
    )
    event_sums_sql = ", ".join(f"double(sum(events * {factor}))" for factor in factors)
    risk = F.col("subjects") * F.exp(
        dot_product(F.array(*terms), constant_vector(beta))
    )
    daily_sums = (
        patterns.withColumn("risk", risk)
        .groupBy("days")
        .agg(
            F.expr(f"array({moments_sql}) AS moments"),
            F.expr(f"array({event_sums_sql}) AS of_events"),
        )
        .collect()
    )

    log_likelihood = 0.0
    gradient = np.zeros(len(terms))
    information = np.zeros((len(terms), len(terms)))
    risk_sums = np.zeros((len(factors), len(factors)))
    for row in sorted(daily_sums, reverse=True):
        risk_sums += symmetric_from_upper_triangle(row["moments"], len(factors))
        num_events, *covariate_sums = row["of_events"]
        mean = risk_sums[0, 1:] / risk_sums[0, 0]
        second_moments = risk_sums[1:, 1:] / risk_sums[0, 0]
        log_likelihood += beta @ covariate_sums - num_events * np.log(risk_sums[0, 0])
        gradient += covariate_sums - num_events * mean
        information += num_events * (second_moments - np.outer(mean, mean))
    return Likelihood(log_likelihood, gradient, information)


def fit_cox(
    subjects: DataFrame, terms: Sequence[str], penalty: float = 1.0
) -> dict[str, float]:
    """Fit ridge-penalised Cox coefficients by Newton's method, using Breslow's method for ties.

    ``subjects`` has integer ``days`` of follow-up, a boolean ``event`` indicator and a numeric
    column per term. Subjects with the same follow-up time and covariates are aggregated first.
    """
    patterns = materialize(
        subjects.groupBy("days", *terms).agg(
            F.count("*").alias("subjects"), F.count_if("event").alias("events")
        )
    )
    likelihood_fn = partial(_compute_partial_likelihood, patterns, terms)
    beta = maximise_likelihood(
        likelihood_fn, np.zeros(len(terms)), np.full(len(terms), penalty)
    )
    return dict(zip(terms, beta.tolist()))


def mortality_hazard_ratios(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY
) -> DataFrame:
    """Estimate mortality hazard ratios for exposure, age per decade, female sex and renal disease.

    Survival time starts at the end of the follow-up window, when exposure status is fixed.
    Starting at the index date would introduce immortal time bias, because patients must survive
    long enough to receive the drug.
    """
    terms = ("exposed", *DEMOGRAPHIC_TERMS)
    exit_date = F.least("death_date", F.lit(study.data_end))
    subjects = build_demographic_covariates(load_tables(spark, data), study).select(
        F.datediff(exit_date, study.followup.end()).alias("days"),
        F.col("death_date").eqNullSafe(exit_date).alias("event"),
        *(F.col(term).cast("double") for term in terms),
    )
    coefficients = fit_cox(subjects.where("days > 0"), terms)
    coefficients_df = create_literal_df(
        spark, coefficients.items(), "term string, coefficient double"
    )
    return coefficients_df.select("term", F.exp("coefficient").alias("hazard_ratio"))
