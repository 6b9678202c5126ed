"""Registry of the batch and streaming jobs exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortkit.analyses import (
    baseline,
    conditions,
    controls,
    estimates,
    outcomes,
    panel,
    safety,
    treatment,
    utilization,
)
from cohortkit.ingest import current_claims, deliveries, diagnoses, loads, patient_ids
from cohortkit.models import clusters, effects, propensity, risk, survival
from cohortkit.plans import (
    attrition,
    batch,
    cohorts,
    definitions,
    extracts,
    steps,
    stored,
    variants,
)
from cohortkit.quality import audits, coding, profiles
from cohortkit.streaming.base import StreamJob
from cohortkit.streaming.claims import ClaimsIngest, MonthlyDiagnoses
from cohortkit.streaming.cohorts import ExposureMonitor, FunnelMonitor, IndexDateMonitor
from cohortkit.streaming.refills import RefillGapMonitor

_BATCH_JOBS = (
    attrition.attrition_funnel,
    attrition.patient_disposition,
    attrition.rule_disagreements,
    attrition.funnel_by_strata,
    attrition.funnel_by_index_month,
    cohorts.cohort_diagnosed,
    cohorts.cohort_indexed,
    cohorts.drug_exposures,
    cohorts.cohort_exposed,
    cohorts.cohort_age_eligible,
    cohorts.union_claim_sources,
    cohorts.diagnosis_hits,
    cohorts.first_event_per_patient,
    cohorts.join_exposures,
    cohorts.join_demographics,
    cohorts.join_latest_demographics,
    cohorts.followup_end,
    definitions.cohort_incident,
    definitions.cohort_confirmed,
    definitions.cohort_new_users,
    definitions.cohort_reentry,
    variants.union_empty_source,
    variants.funnel_all_slots,
    variants.funnel_as_of,
    variants.funnel_sensitivity,
    batch.study_batch,
    batch.study_overlap,
    stored.cohort_refresh,
    extracts.cohort_extract,
    extracts.patient_sample,
    steps.project_events,
    steps.normalize_dates,
    steps.filter_study_period,
    steps.filter_code_prefix,
    steps.filter_any_diagnosis,
    steps.filter_code_set,
    steps.distinct_patients,
    steps.earliest_event_date,
    steps.followup_end_rollover,
    steps.filter_followup_window,
    steps.semi_join_exposed,
    steps.age_calendar,
    steps.age_days365,
    steps.filter_min_age,
    loads.load_claims,
    loads.load_prescriptions,
    loads.load_code_lists,
    deliveries.parse_deliveries,
    diagnoses.diagnosis_events,
    current_claims.claims_upsert,
    patient_ids.repair_patient_ids,
    profiles.count_patients,
    profiles.column_profile,
    audits.event_audit,
    audits.delivery_lag,
    audits.beneficiary_conflicts,
    coding.code_near_misses,
    coding.code_list_usage,
    coding.slot_yield,
    baseline.baseline_features,
    baseline.covariate_balance,
    conditions.condition_prevalence,
    conditions.comorbidity_sets,
    utilization.cost_before_after,
    utilization.exposure_by_provider,
    utilization.hospital_stays,
    treatment.drug_eras,
    treatment.drug_adherence,
    treatment.concurrent_drug_use,
    treatment.treatment_pathways,
    treatment.fill_prior_diagnosis,
    outcomes.time_to_first_fill,
    outcomes.outcome_rates,
    outcomes.sequence_symmetry,
    safety.case_series_screen,
    panel.patient_month_panel,
    controls.matched_controls,
    controls.similar_patients,
    controls.raking_weights,
    estimates.approx_feasibility_counts,
    estimates.approx_list_overlap,
    estimates.approx_cost_quantiles,
    estimates.approx_heavy_keys,
    propensity.propensity_scores,
    propensity.propensity_matching,
    propensity.matched_balance,
    survival.mortality_hazard_ratios,
    risk.admission_risk,
    risk.case_finding_scores,
    clusters.patient_clusters,
    effects.adjusted_drug_effect,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _BATCH_JOBS}
"""Batch jobs by name. Each takes a SparkSession and a ``data`` source and returns a DataFrame."""

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "claims_ingest": ClaimsIngest,
    "cohort_indexed": IndexDateMonitor,
    "join_exposures": ExposureMonitor,
    "attrition_funnel": FunnelMonitor,
    "monthly_diagnoses": MonthlyDiagnoses,
    "refill_gaps": RefillGapMonitor,
}
