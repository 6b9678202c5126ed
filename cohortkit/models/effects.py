"""Estimate the study drug's effect on outcomes using a high-dimensional propensity score.

The method follows Schneeweiss et al. (2009). Candidate covariates are the diagnosis categories (per
claim source), drug products and drug lists observed during the baseline period. Candidates are
ranked by potential confounding bias, and the top ones enter a propensity model along with
demographics and healthcare utilization. The arms are then compared using overlap weights (Li,
Morgan and Zaslavsky, 2018), which stay between 0 and 1 even for extreme scores.

Each outcome is analysed among the patients still at risk of it, so covariate selection, weighting
and the balance check are all done per outcome.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.analyses.baseline import standardized_mean_difference
from cohortkit.analyses.outcomes import CARDIOVASCULAR_OUTCOMES, cohort_with_onsets
from cohortkit.functions.codes import diagnosis_category
from cohortkit.models.covariates import DEMOGRAPHIC_TERMS, build_demographic_covariates
from cohortkit.models.logistic import fit_sparse_logistic
from cohortkit.operators.code_lists import with_drug_lists
from cohortkit.operators.events import coded_records, explode_codes, union_all
from cohortkit.operators.joins import join_patients, lookup_join, small_table_join
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.session import run_concurrently
from cohortkit.sources.layouts import DRUG_LISTS, PRESCRIPTION
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize

DEATH_OUTCOME = "death"
_FIXED_COVARIATES = (
    *DEMOGRAPHIC_TERMS,
    "age * age",
    "log1p(coalesce(distinct_terms, 0))",
)


def _select_landmark_subjects(
    tables: Tables, study: Study, outcomes: Sequence[str]
) -> DataFrame:
    """Return patients still under observation at the ``landmark`` (end of the follow-up window)."""
    return (
        build_demographic_covariates(
            tables, study, cohort_with_onsets(tables, study, outcomes)
        )
        .withColumn("landmark", study.followup.end())
        .withColumn("observed_until", F.least("death_date", F.lit(study.data_end)))
        .where("observed_until > landmark")
    )


def _build_candidate_covariates(
    subjects: DataFrame, tables: Tables, study: Study
) -> DataFrame:
    """Return one row per patient and candidate covariate (``term``) in their baseline period."""
    records = study.baseline(
        subjects.select("patient_id", "index_date"), coded_records(tables)
    )
    terms = F.when(
        F.col("source") == PRESCRIPTION.name,
        F.expr("array('product:' || code, 'drug:' || list_name)"),
    ).otherwise(F.array(F.concat_ws(":", "source", diagnosis_category("code"))))
    codes = with_drug_lists(explode_codes(records), tables[DRUG_LISTS], "left")
    return (
        codes.select("patient_id", F.explode(terms).alias("term")).dropna().distinct()
    )


def _compute_time_at_risk(subjects: DataFrame, outcome: str) -> DataFrame:
    """Return patients who are outcome-free at the landmark, with ``days`` at risk and ``event``."""
    death_onset = f"struct('{DEATH_OUTCOME}' AS outcome, death_date AS outcome_date)"
    return (
        subjects.selectExpr("*", f"inline(onsets || array({death_onset}))")
        .where(F.col("outcome") == outcome)
        .selectExpr(
            "patient_id",
            "exposed",
            "outcome",
            *DEMOGRAPHIC_TERMS,
            "datediff(least(outcome_date, observed_until), landmark) AS days",
            "int(coalesce(outcome_date <= observed_until, false)) AS event",
        )
        .where("days > 0")
    )


def _select_covariates(
    candidates: DataFrame, at_risk: DataFrame, limit: int, min_patients: int
) -> list[str]:
    """Return up to ``limit`` candidate covariates with the largest potential confounding bias.

    Bias is estimated with the Bross formula; a 0.5 continuity correction keeps it finite.
    """
    patients = at_risk.selectExpr("patient_id", "exposed", "event = 1 AS ill")
    count_exprs = (
        "count(*) AS n",
        "count_if(exposed) AS n_exposed",
        "count_if(ill) AS n_ill",
    )
    total, total_exposed, total_cases = patients.selectExpr(*count_exprs).first()
    n = F.col("n")
    n_exposed = F.col("n_exposed")
    n_cases = F.col("n_ill")

    prevalence_exposed = (n_exposed + 0.5) / (total_exposed + 1)
    prevalence_unexposed = (n - n_exposed + 0.5) / (total - total_exposed + 1)
    risk_ratio = ((n_cases + 0.5) / (n + 1)) / (
        (total_cases - n_cases + 0.5) / (total - n + 1)
    )
    bias = (prevalence_exposed * (risk_ratio - 1) + 1) / (
        prevalence_unexposed * (risk_ratio - 1) + 1
    )
    ranked = (
        lookup_join(candidates, patients, "patient_id")
        .groupBy("term")
        .agg(*map(F.expr, count_exprs))
        .where(F.least(n, total - n) >= min_patients)
        .orderBy(F.abs(F.log(bias)).desc(), "term")
    )
    return [row["term"] for row in ranked.limit(limit).collect()]


def _with_overlap_weights(
    at_risk: DataFrame, candidates: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Fit the propensity model and add each patient's selected ``terms`` and overlap ``weight``."""
    num_fixed = len(_FIXED_COVARIATES)
    term_indices = create_literal_df(
        at_risk.sparkSession, enumerate(terms, num_fixed), "index int, term string"
    )
    patient_terms = (
        small_table_join(candidates, term_indices, "term", "left")
        .groupBy("patient_id")
        .agg(
            F.expr("collect_list(term) FILTER (WHERE index IS NOT NULL) AS terms"),
            F.expr("sort_array(collect_list(index)) AS indices"),
            F.expr("count(*) AS distinct_terms"),
        )
    )
    fixed_entries = (
        f"struct({i} AS index, double({expr}) AS value)"
        for i, expr in enumerate(_FIXED_COVARIATES)
    )
    indicator_entries = (
        "transform(coalesce(indices, array()), n -> struct(n AS index, 1D AS value))"
    )
    patients = materialize(
        join_patients(at_risk, patient_terms, "left").selectExpr(
            *at_risk.columns,
            "coalesce(terms, array()) AS terms",
            f"array({', '.join(fixed_entries)}) || {indicator_entries} AS features",
        )
    )
    score = fit_sparse_logistic(
        patients, num_fixed + len(terms), "exposed"
    ).probability()
    # The overlap weight is a patient's probability of being assigned to the opposite arm.
    weight = F.when(F.col("exposed"), 1 - score).otherwise(score)
    weighted = patients.withColumns({"weight": weight, "covariates": F.lit(len(terms))})
    return weighted.drop("features")


def compute_patient_weights(
    tables: Tables,
    study: Study = DIABETES_STUDY,
    outcomes: Sequence[str] = CARDIOVASCULAR_OUTCOMES,
    covariates: int = 300,
    min_patients: int = 10,
) -> DataFrame:
    """Return ``exposed, days, event, terms`` and ``weight`` per outcome and at-risk patient.

    Up to ``covariates`` terms are selected for each outcome. A term is eligible if it is present
    in at least ``min_patients`` at-risk patients and absent in at least as many.
    """
    subjects = materialize(_select_landmark_subjects(tables, study, outcomes))
    candidates = materialize(_build_candidate_covariates(subjects, tables, study))

    def compute_outcome_weights(outcome: str) -> DataFrame:
        at_risk = _compute_time_at_risk(subjects, outcome)
        terms = _select_covariates(candidates, at_risk, covariates, min_patients)
        return _with_overlap_weights(at_risk, candidates, terms)

    per_outcome = run_concurrently(
        tables.spark, compute_outcome_weights, dict.fromkeys([*outcomes, DEATH_OUTCOME])
    )
    return materialize(union_all(per_outcome))


def _compute_covariate_balance(weighted: DataFrame) -> DataFrame:
    """Return each outcome's covariate count and largest absolute standardized mean difference."""
    treated_weight, control_weight = (
        F.expr(f"sum(IF(exposed = {arm}, weight, 0))") for arm in (True, False)
    )
    arm_totals = weighted.groupBy("outcome", "covariates").agg(
        treated_weight.alias("all_treated"), control_weight.alias("all_controls")
    )
    term_totals = (
        weighted.withColumn("term", F.explode("terms"))
        .groupBy("outcome", "term")
        .agg(treated_weight.alias("treated"), control_weight.alias("controls"))
    )
    smd = standardized_mean_difference(
        F.try_divide("treated", "all_treated"), F.try_divide("controls", "all_controls")
    )
    return (
        arm_totals.join(term_totals, "outcome", "left")
        .groupBy("outcome", "covariates")
        .agg(F.max(F.abs(smd)).alias("worst_imbalance"))
    )


def _compute_rates(weighted: DataFrame) -> DataFrame:
    """Compute crude and weighted rates per outcome and arm, and the log weighted rate's variance.

    The variance is the sandwich estimate based on each patient's weighted residual
    ``event - rate * days``. The squared residual is expanded so that a single aggregation yields
    both the rate and its variance.
    """
    sums = weighted.groupBy("outcome", "exposed").agg(
        F.expr("count(*) AS patients"),
        F.expr("sum(event) AS events"),
        F.expr("sum(event) / sum(days) AS crude_rate"),
        F.expr("sum(weight * event) AS weighted_events"),
        F.expr("try_divide(sum(weight * event), sum(weight * days)) AS rate"),
        F.expr("sum(weight * weight * event) AS event_squares"),
        F.expr("sum(weight * weight * event * days) AS products"),
        F.expr("sum(weight * weight * days * days) AS day_squares"),
    )
    squared_residuals = F.expr(
        "event_squares - 2 * rate * products + rate * rate * day_squares"
    )
    variance = F.try_divide(
        F.greatest(squared_residuals, F.lit(0)), F.pow("weighted_events", 2)
    )
    return sums.withColumn("log_variance", variance)


def _compute_rate_ratios(rates: DataFrame, confidence: float) -> DataFrame:
    """Compute crude and weighted rate ratios, with a confidence interval for the weighted ratio."""
    arm_stats = "struct(patients, events, crude_rate, rate, log_variance)"
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    error_factor = f"exp({z} * sqrt(treated.log_variance + controls.log_variance))"
    ratio = "try_divide(treated.rate, controls.rate)"
    return (
        rates.groupBy("outcome")
        .agg(
            F.expr(f"max({arm_stats}) FILTER (WHERE exposed) AS treated"),
            F.expr(f"max({arm_stats}) FILTER (WHERE NOT exposed) AS controls"),
        )
        .selectExpr(
            "outcome",
            "coalesce(treated.patients, 0) AS exposed",
            "coalesce(controls.patients, 0) AS unexposed",
            "coalesce(treated.events, 0) AS exposed_events",
            "coalesce(controls.events, 0) AS unexposed_events",
            "try_divide(treated.crude_rate, controls.crude_rate) AS crude_rate_ratio",
            f"{ratio} AS rate_ratio",
            f"{ratio} / {error_factor} AS ci_low",
            f"{ratio} * {error_factor} AS ci_high",
        )
    )


def adjusted_drug_effect(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    outcomes: Sequence[str] = CARDIOVASCULAR_OUTCOMES,
    covariates: int = 300,
    confidence: float = 0.95,
    min_patients: int = 10,
) -> DataFrame:
    """Estimate crude and adjusted rate ratios (exposed vs. unexposed) for each outcome and death.

    Time at risk starts at the end of the follow-up window, for patients who are still outcome-free
    then; see :func:`compute_patient_weights`. The ``covariates`` column is the number of covariates
    selected for the outcome, and ``worst_imbalance`` is their largest absolute standardized mean
    difference after weighting. The confidence interval treats the weights as known, so it is
    somewhat conservative; it is null if either arm has no events.
    """
    weighted = compute_patient_weights(
        load_tables(spark, data), study, outcomes, covariates, min_patients
    )
    outcome_names = create_literal_df(
        spark, zip([*outcomes, DEATH_OUTCOME]), "outcome string"
    )
    ratios = _compute_rate_ratios(
        union_all([_compute_rates(weighted), outcome_names]), confidence
    )
    return ratios.join(_compute_covariate_balance(weighted), "outcome", "left").fillna(
        {"covariates": 0}
    )
