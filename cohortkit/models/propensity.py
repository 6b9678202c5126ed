"""Propensity score estimation and matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import column_names_array
from cohortkit.models.covariates import DEMOGRAPHIC_TERMS, build_demographic_covariates
from cohortkit.models.logistic import fit_logistic
from cohortkit.operators.code_lists import filter_lists_by_name, with_prefix_matches
from cohortkit.operators.events import slot_events
from cohortkit.operators.matching import match_within_caliper
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.sources.layouts import DIAGNOSIS_LISTS
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize

FEATURES = (*DEMOGRAPHIC_TERMS, "log_claim_days", "has_indication")


def build_propensity_features(
    tables: Tables, study: Study, indication: str
) -> DataFrame:
    """Return the cohort with ``exposed`` and the baseline (pre-index) :data:`FEATURES`."""
    prefixes = filter_lists_by_name(tables[DIAGNOSIS_LISTS], [indication])
    slots = study.near_period(
        slot_events(tables, every_claim=True), -study.baseline_days, 0
    )
    cohort_with_dates = study.cohort_with(
        with_prefix_matches(slots, prefixes, "left").where(
            F.expr("slot_no = 0 OR list_name IS NOT NULL")
            | study.diagnosis.matches_slot()
        ),
        F.expr("collect_set(event_date) AS claim_days"),
        F.expr(
            "collect_set(event_date) FILTER (WHERE list_name IS NOT NULL) AS indicated"
        ),
    )

    def count_in_baseline(dates_col: str) -> str:
        predicate = f"datediff(index_date, day) BETWEEN 1 AND {study.baseline_days:d}"
        return f"coalesce(array_size(filter({dates_col}, day -> {predicate})), 0)"

    return build_demographic_covariates(tables, study, cohort_with_dates).selectExpr(
        "patient_id",
        "exposed",
        *DEMOGRAPHIC_TERMS,
        f"log1p({count_in_baseline('claim_days')}) AS log_claim_days",
        f"double({count_in_baseline('indicated')} > 0) AS has_indication",
    )


def _with_propensity_scores(tables: Tables, study: Study, indication: str) -> DataFrame:
    """Return the cohort with ``exposed``, the ``features`` array and the fitted ``score``."""
    features = F.array(*FEATURES).alias("features")
    features_df = build_propensity_features(tables, study, indication)
    patients = materialize(features_df.select("patient_id", "exposed", features))
    return patients.withColumn(
        "score", fit_logistic(patients, FEATURES, "exposed").probability()
    )


def propensity_scores(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    indication: str = "lipid_disorder",
) -> DataFrame:
    """Estimate each cohort patient's probability of exposure with ridge logistic regression.

    The features are age, sex, renal disease, the number of baseline days with a claim, and whether
    any baseline claim matches the diagnosis list for the drug's ``indication``.
    """
    return _with_propensity_scores(load_tables(spark, data), study, indication).drop(
        "features"
    )


def propensity_matching(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    indication: str = "lipid_disorder",
    caliper: float = 0.01,
) -> DataFrame:
    """Return propensity scores with each patient's opposite-arm match within ``caliper``, if any."""
    return match_within_caliper(
        propensity_scores(spark, data, study, indication), caliper
    )


def matched_balance(
    spark: SparkSession,
    data: DataSource,
    study: Study = DIABETES_STUDY,
    indication: str = "lipid_disorder",
    caliper: float = 0.01,
) -> DataFrame:
    """Compute each feature's standardized mean difference (SMD) before and after matching.

    Both use the pooled standard deviation of the full cohort, so they are comparable. The matched
    arms are considered balanced if no absolute difference exceeds about 0.1.
    """
    matched = match_within_caliper(
        _with_propensity_scores(load_tables(spark, data), study, indication), caliper
    )
    value, exposed = F.col("value"), F.col("exposed")
    variances = [F.var_pop(F.when(arm, value)) for arm in (exposed, ~exposed)]

    def compute_smd(row_filter: Column) -> Column:
        mean_diff = F.avg(F.when(row_filter & exposed, value)) - F.avg(
            F.when(row_filter & ~exposed, value)
        )
        return F.try_divide(mean_diff, F.sqrt(sum(variances) / 2))

    return (
        matched.selectExpr("*", "posexplode(features) AS (feature_no, value)")
        .groupBy(F.get(column_names_array(FEATURES), "feature_no").alias("feature"))
        .agg(
            compute_smd(F.lit(True)).alias("difference_before"),
            compute_smd(F.isnotnull("partner_id")).alias("difference_after"),
        )
    )
