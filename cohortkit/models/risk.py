"""Risk models for hospital admission and for finding patients with no recorded diagnosis."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.codes import any_starts_with
from cohortkit.models.logistic import (
    LogisticModel,
    SparseLogisticModel,
    fit_logistic,
    fit_sparse_logistic,
)
from cohortkit.operators.code_lists import with_drug_lists
from cohortkit.operators.cohorts import patients
from cohortkit.operators.events import all_events, fill_events, filter_by_period
from cohortkit.operators.joins import join_patients, small_table_join
from cohortkit.operators.ranking import index_distinct_values
from cohortkit.plans.study import DIABETES_STUDY, Study
from cohortkit.session import run_concurrently
from cohortkit.sources.layouts import DRUG_LISTS, EVENT_TABLES, INPATIENT, PRESCRIPTION
from cohortkit.sources.tables import DataSource, Tables, load_tables
from cohortkit.sources.workspace import materialize, new_scratch_path

_SOURCES = [layout.name for layout in EVENT_TABLES]


def _log_event_days_sql(conditions: Iterable[str]) -> str:
    """Build aggregate SQL for an array of ``log1p(distinct event days)``, one per condition."""
    day_counts = (
        f"size(collect_set(event_date) FILTER (WHERE {condition}))"
        for condition in conditions
    )
    return f"array({', '.join(f'log1p({count})' for count in day_counts)})"


def _build_patient_years(tables: Tables, years: Sequence[int]) -> DataFrame:
    """Build one row per patient and year with a claim.

    Each row has the log event days per source as features and next-year admission as the label.
    """
    is_inpatient = f"source = '{INPATIENT.name}'"

    def year_summary_sql(year: int) -> str:
        features = _log_event_days_sql(
            f"year = {year} AND source = '{source}'" for source in _SOURCES
        )
        return f"""struct(
            {year} AS year,
            {features} AS features,
            count_if(year = {year} AND source != '{PRESCRIPTION.name}') > 0 AS has_claim,
            count_if(year = {year + 1} AND {is_inpatient}) > 0 AS admitted)"""

    in_years = any_starts_with(["raw_date"], [str(year) for year in years])
    return (
        all_events(tables)
        .where(F.isnotnull("patient_id") & (in_years | F.expr(is_inpatient)))
        .withColumn("year", F.year("event_date"))
        .groupBy("patient_id")
        .agg(F.expr(f"array({', '.join(map(year_summary_sql, years))}) AS years"))
        .select("patient_id", F.inline("years"))
        .where("has_claim")
    )


def admission_risk(
    spark: SparkSession, data: DataSource, year: int = 2009, folder: str | None = None
) -> DataFrame:
    """Return each patient's predicted risk and observed admission in the year after ``year``.

    The model is trained on the previous year, saved to ``folder`` and reloaded for scoring.
    No data dated after ``year`` leaks into the model.
    """
    patient_years = materialize(
        _build_patient_years(load_tables(spark, data), [year - 1, year])
    )
    training_df = patient_years.where(F.col("year") == year - 1)
    feature_names = [f"log_{source}_days" for source in _SOURCES]
    folder = folder or new_scratch_path(spark, "admission-model")
    fit_logistic(training_df, feature_names, "admitted").save(spark, folder)

    risk = LogisticModel.load(spark, folder).probability()
    scoring_df = patient_years.where(F.col("year") == year)
    return scoring_df.select("patient_id", risk.alias("risk"), "admitted")


def case_finding_scores(
    spark: SparkSession, data: DataSource, study: Study = DIABETES_STUDY, folds: int = 3
) -> DataFrame:
    """Predict each patient's probability of having the study's diagnosis from fills alone.

    A high score without the diagnosis suggests a case missing from the claims. The features are
    the log counts of fill days in the period, in total and per drug list. Scores are out-of-fold:
    each fold of patients is scored by a model fitted on the other folds.
    """
    tables = load_tables(spark, data)
    drug_lists = tables[DRUG_LISTS]
    list_indices = index_distinct_values(drug_lists, "list_name", "list_no")
    log_total_days = "log1p(size(array_distinct(flatten(collect_list(days)))))"
    list_feature = "IF(list_no IS NULL, NULL, struct(list_no + 1 AS index, log1p(size(days)) AS value))"
    total_feature = f"struct(0 AS index, {log_total_days} AS value)"
    features_sql = f"array({total_feature}) || sort_array(collect_list({list_feature}))"
    fill_days_df = (
        with_drug_lists(
            filter_by_period(fill_events(tables), study.period), drug_lists, "left"
        )
        .groupBy("patient_id", "list_name")
        .agg(F.collect_set("event_date").alias("days"))
        .where("patient_id IS NOT NULL AND size(days) > 0")
    )
    features_df = (
        small_table_join(fill_days_df, list_indices, "list_name", "left")
        .groupBy("patient_id")
        .agg(F.expr(features_sql).alias("features"))
    )
    cases_df = patients(study.qualifying_claims(tables)).withColumn(
        "diagnosed", F.lit(True)
    )
    labelled_df = materialize(
        join_patients(features_df, cases_df, "left")
        .fillna({"diagnosed": False})
        .withColumn("fold", F.pmod(F.xxhash64("patient_id"), F.lit(folds)).cast("int"))
    )

    num_features = 1 + list_indices.count()

    def fit_excluding_fold(fold: int) -> SparseLogisticModel:
        return fit_sparse_logistic(
            labelled_df.where(F.col("fold") != fold), num_features, "diagnosed"
        )

    models = run_concurrently(spark, fit_excluding_fold, range(folds))
    score = F.get(F.array([model.probability() for model in models]), "fold")
    return labelled_df.select("patient_id", "diagnosed", score.alias("score"))
