"""Validate fitted models against reference solutions, held-out data and simulated ground truth."""

import random

import numpy as np
import pandas as pd
import pytest

from cohortkit import Tables
from cohortkit.models.clusters import patient_clusters
from cohortkit.models.effects import adjusted_drug_effect, compute_patient_weights
from cohortkit.models.logistic import LogisticModel, fit_logistic, fit_sparse_logistic
from cohortkit.models.propensity import propensity_scores
from cohortkit.models.risk import admission_risk, case_finding_scores
from cohortkit.models.survival import mortality_hazard_ratios
from cohortkit.sources.layouts import EVENT_TABLES
from cohortkit.sources.literals import create_literal_df
from tests.building import (
    generate_edge_case_rows,
    make_claim,
    condition,
    make_drug,
    make_fill,
    person,
)
from tests.comparing import fetch_sql_rows, collect_sorted_rows

parametrize_datasets = pytest.mark.parametrize(
    "data", ["large_sample", "awkward"], indirect=True
)
DEMOGRAPHIC_FEATURES_SQL = (
    "(age - 75) / 10, coalesce(sex = '2', false), coalesce(esrd = 'Y', false)"
)
MODEL_COHORT_SQL = "FROM cohort_ages c WHERE is_latest AND birth_date <= index_date"


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("data", ["sample", "large_sample", "awkward"], indirect=True)
def test_propensity_scores_match_newton_raphson_reference(spark, data):
    in_baseline = (
        "e.patient_id = c.patient_id AND index_date - event_date BETWEEN 1 AND 365"
    )
    rows = fetch_sql_rows(
        data,
        f"""SELECT patient_id, exposed, 1, {DEMOGRAPHIC_FEATURES_SQL},
            ln(1 + (SELECT count(DISTINCT event_date) FROM claims e WHERE {in_baseline})),
            EXISTS (FROM listed_diagnoses e WHERE {in_baseline} AND list_name = 'lipid_disorder')
        {MODEL_COHORT_SQL}""",
    )
    y = np.array([row[1] for row in rows])
    x = np.array([row[2:] for row in rows], dtype=float)
    ridge = np.diag([0.0, 1, 1, 1, 1, 1])
    beta = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(
            (x.T * p * (1 - p)) @ x + ridge, x.T @ (y - p) - ridge @ beta
        )

    actual = {
        row[:2]: row[2] for row in collect_sorted_rows(propensity_scores(spark, data))
    }
    assert actual == pytest.approx(
        {row[:2]: score for row, score in zip(rows, p)}, rel=1e-10
    )


def test_dense_and_sparse_solvers_agree_on_linearly_separable_data(spark):
    rng = random.Random(0)
    points = [[rng.gauss(0, 5), float(rng.random() < 0.1), 1.0] for _ in range(200)]
    rows = [(point, point[0] > 3) for point in points]
    training_df = create_literal_df(spark, rows, "features array<double>, high boolean")
    sparse_features_expr = (
        "transform(features, (value, index) -> struct(index, value)) AS features"
    )
    dense_model = fit_logistic(training_df, ["x", "y", "z"], "high")
    sparse_model = fit_sparse_logistic(
        training_df.selectExpr(sparse_features_expr, "high"), 23, "high"
    )
    assert sparse_model.intercept == pytest.approx(dense_model.intercept, abs=1e-4)
    assert sparse_model.slopes == pytest.approx(
        dense_model.slopes + [0.0] * 20, abs=1e-4
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_sparse_logistic(
            training_df.selectExpr(sparse_features_expr, "high"),
            3,
            "high",
            max_iterations=2,
        )


def test_case_finding_and_clustering_handle_many_code_lists(spark, tables_of):
    rng = random.Random(0)
    codes = [f"9{i:04d}" for i in range(1001)]
    rows = [
        row
        for code in codes
        for row in (make_drug(code, f"d{code}"), condition(f"c{code}", code))
    ]
    for i, patient_id in enumerate(map(str, range(120))):
        rows += [
            make_fill(patient_id, "20090601", code)
            for code in (codes[-1 - i % 2], rng.choice(codes))
        ]
        if i % 2:
            rows += [
                make_claim(patient_id, "20090101", code)
                for code in ("250", codes[-1 - i % 7])
            ]
    data = tables_of(*rows)
    _, diagnosed, scores = zip(*collect_sorted_rows(case_finding_scores(spark, data)))
    assert compute_roc_auc(scores, diagnosed) == 1
    assert {
        cluster for _, cluster, _ in collect_sorted_rows(patient_clusters(spark, data))
    } == set(range(5))


@pytest.mark.parametrize(
    ("fills", "score"), [([], 0.0), ([make_fill("A", "20090601")], 1.0)]
)
def test_single_arm_cohort_has_propensity_score_of_zero_or_one(
    spark, tables_of, fills, score
):
    data = tables_of(make_drug(), person("A"), make_claim("A", "20090101"), *fills)
    assert collect_sorted_rows(propensity_scores(spark, data)) == [
        ("A", bool(score), score)
    ]


@parametrize_datasets
def test_penalised_partial_likelihood_gradient_is_zero_at_fitted_hazard_ratios(
    spark, data
):
    rows = fetch_sql_rows(
        data,
        f"""SELECT least(death_date, DATE '2010-12-31') - window_end AS days,
            coalesce(death_date <= DATE '2010-12-31', false), exposed, {DEMOGRAPHIC_FEATURES_SQL}
        {MODEL_COHORT_SQL} AND days > 0""",
    )
    matrix = np.array(rows, dtype=float)
    followup_days = matrix[:, 0]
    death_indices = np.flatnonzero(matrix[:, 1])
    x = matrix[:, 2:]
    hazard_ratios = dict(mortality_hazard_ratios(spark, data).collect())
    beta = np.log(
        [hazard_ratios[term] for term in ("exposed", "age", "female", "esrd")]
    )

    gradient = -beta
    for i in death_indices:
        at_risk = x[followup_days >= followup_days[i]]
        gradient += x[i] - np.average(at_risk, axis=0, weights=np.exp(at_risk @ beta))
    assert len(death_indices) > 0 and np.abs(gradient).max() < 1e-7


def test_hazard_ratios_are_one_without_deaths(spark, tables_of):
    data = tables_of(person("A"), make_claim("A", "20090101"))
    assert [ratio for _, ratio in mortality_hazard_ratios(spark, data).collect()] == [
        1.0
    ] * 4


@pytest.mark.parametrize("data", ["sample", "large_sample"], indirect=True)
def test_admission_risk_is_calibrated_and_ranks_next_years_admissions(
    spark, data, tmp_path
):
    def fetch_patient_year_columns(year):
        rows = fetch_sql_rows(
            data,
            f"""SELECT patient_id,
                count(DISTINCT event_date) FILTER (year(event_date) = {year}) AS n,
                count(*) FILTER (source = 'inpatient' AND year(event_date) = {year + 1}) > 0
            FROM claims WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING n > 0""",
        )
        return zip(*sorted(rows))

    ids, claim_days, admitted = fetch_patient_year_columns(2009)
    scored_df = admission_risk(spark, data, folder=str(tmp_path))
    actual_ids, risks, actual_admitted = zip(*collect_sorted_rows(scored_df))
    assert (actual_ids, actual_admitted) == (ids, admitted)
    assert 0 <= min(risks) and max(risks) <= 1
    assert np.mean(risks) == pytest.approx(
        np.mean(list(fetch_patient_year_columns(2008))[2]), abs=0.05
    )
    assert (
        compute_roc_auc(risks, admitted) >= compute_roc_auc(claim_days, admitted) - 0.04
    )
    assert any(LogisticModel.load(spark, str(tmp_path)).slopes)


def test_admission_risk_has_no_temporal_leakage(spark, awkward_data):
    tables = Tables.from_parquet(spark, awkward_data)
    pre_2010_tables = tables.replace(
        **{t.name: tables[t].where(f"{t.date} < '2010'") for t in EVENT_TABLES}
    )
    full_risks, pre_2010_risks = (
        dict(admission_risk(spark, data).drop("admitted").collect())
        for data in (tables, pre_2010_tables)
    )
    assert pre_2010_risks == pytest.approx(full_risks, rel=1e-9)


@pytest.mark.parametrize("data", ["sample", "large_sample"], indirect=True)
def test_case_finding_auc_meets_fill_day_count_baseline(spark, data):
    rows = fetch_sql_rows(
        data,
        """SELECT patient_id, EXISTS (FROM progress p WHERE p.patient_id = f.patient_id),
            count(DISTINCT event_date)
        FROM fills f WHERE patient_id IS NOT NULL AND year(event_date) = 2009
        GROUP BY patient_id""",
    )
    ids, diagnosed, fill_days = zip(*sorted(rows))
    actual_ids, actual_diagnosed, scores = zip(
        *collect_sorted_rows(case_finding_scores(spark, data))
    )
    assert (actual_ids, actual_diagnosed) == (ids, diagnosed)
    assert np.mean(scores) == pytest.approx(np.mean(diagnosed), abs=0.05)
    assert compute_roc_auc(scores, diagnosed) >= compute_roc_auc(fill_days, diagnosed)


def test_case_finding_score_does_not_leak_patients_own_label(spark, tables_of):
    rows = [*generate_edge_case_rows(patients=60), make_fill("new", "20090101")]
    before, after = (
        {
            row[0]: row[1:]
            for row in case_finding_scores(
                spark, tables_of(*rows, *extra_rows)
            ).collect()
        }
        for extra_rows in ([], [make_claim("new", "20090101")])
    )
    assert (before["new"][0], after["new"][0]) == (False, True)
    assert after["new"][1] == pytest.approx(before["new"][1], rel=1e-9)
    assert any(
        abs(after[patient_id][1] - before[patient_id][1]) > 1e-4
        for patient_id in before
    )


@pytest.mark.parametrize("data", ["sample", "large_sample", "awkward"], indirect=True)
def test_clusters_converge_to_a_local_optimum_and_reduce_inertia(spark, data):
    rows = fetch_sql_rows(
        data,
        """SELECT patient_id, list(DISTINCT list_name)
        FROM cohort JOIN listed_diagnoses USING (patient_id)
        WHERE year(event_date) = 2009 GROUP BY patient_id""",
    )
    condition_names = sorted({name for _, conditions in rows for name in conditions})
    vectors = np.array(
        [
            [name in conditions for name in condition_names]
            for _, conditions in sorted(rows)
        ],
        float,
    )
    ids, clusters, distances = map(
        np.array, zip(*collect_sorted_rows(patient_clusters(spark, data)))
    )
    assert list(ids) == sorted(patient_id for patient_id, _ in rows)
    assert set(clusters) == set(range(5))

    centroids = np.array(
        [vectors[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(ids)), clusters], abs=1e-9
    )
    assert distances == pytest.approx(squared_distances.min(axis=1), abs=1e-9)
    assert distances.sum() <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_each_distinct_profile_gets_its_own_cluster_when_fewer_than_k(spark, tables_of):
    claims = [make_claim(patient_id, "20090101") for patient_id in "ABC"] + [
        make_claim("C", "20090101", "401")
    ]
    data = tables_of(condition("hypertension", "401"), *claims)
    assert collect_sorted_rows(patient_clusters(spark, data)) == [
        ("A", 0, 0.0),
        ("B", 0, 0.0),
        ("C", 1, 0.0),
    ]


def generate_confounded_cohort(num_patients=6000):
    """Simulate a cohort where code 777 confounds both outcomes and the drug halves only stroke risk."""
    rng = random.Random(0)
    rows = [make_drug(), condition("infarction", "410"), condition("stroke", "434")]
    for patient_id in map(str, range(num_patients)):
        frail = rng.random() < 0.4
        exposed = rng.random() < (0.75 if frail else 0.2)
        baseline_codes = [str(code) for code in rng.sample(range(500, 600), 3)] + [
            "777"
        ] * frail
        rows += [person(patient_id), make_claim(patient_id, "20090101")]
        rows += [make_claim(patient_id, "20081001", code) for code in baseline_codes]
        rows += [make_fill(patient_id, "20090601")] * exposed
        risk = 0.3 if frail else 0.05
        rows += [make_claim(patient_id, "20100701", "410")] * (rng.random() < risk)
        rows += [make_claim(patient_id, "20100701", "434")] * (
            rng.random() < risk / (1 + exposed)
        )
    return rows


def test_adjustment_removes_confounding_and_recovers_true_effect(spark, tables_of):
    effects_df = adjusted_drug_effect(
        spark, tables_of(*generate_confounded_cohort()), covariates=20
    )
    by_outcome = {row["outcome"]: row for row in effects_df.collect()}
    infarction = by_outcome["infarction"]
    stroke = by_outcome["stroke"]
    assert (
        infarction["ci_low"]
        < 1
        < infarction["ci_high"]
        < 1.5
        < infarction["crude_rate_ratio"]
    )
    assert stroke["ci_low"] < 0.5 < stroke["ci_high"] < 0.8 < stroke["crude_rate_ratio"]
    assert stroke["covariates"] == 20 and stroke["worst_imbalance"] < 0.02
    assert (
        by_outcome["death"]["exposed_events"] == 0
        and by_outcome["death"]["ci_low"] is None
    )


@parametrize_datasets
def test_effects_count_deaths_from_the_end_of_the_exposure_window(spark, data):
    rows = fetch_sql_rows(
        data,
        f"""SELECT count(*), count(*) FILTER (death_date <= DATE '2010-12-31'),
            sum(least(death_date, DATE '2010-12-31') - window_end)
        {MODEL_COHORT_SQL} AND least(death_date, DATE '2010-12-31') > window_end
        GROUP BY exposed ORDER BY exposed DESC""",
    )
    patient_counts, death_counts, person_days = zip(*rows)
    actual = adjusted_drug_effect(spark, data).where("outcome = 'death'").first()
    assert (actual["exposed"], actual["unexposed"]) == patient_counts
    assert (actual["exposed_events"], actual["unexposed_events"]) == death_counts
    crude_rate_ratio = (
        death_counts[0] * person_days[1] / death_counts[1] / person_days[0]
        if death_counts[1]
        else None
    )
    assert actual["crude_rate_ratio"] == pytest.approx(crude_rate_ratio)
    if all(death_counts):
        assert actual["ci_low"] < actual["rate_ratio"] < actual["ci_high"]
    else:
        assert actual["ci_low"] is actual["ci_high"] is None


def test_covariate_balance_is_computed_per_outcome_cohort(spark, sample_data):
    patients_pdf = compute_patient_weights(
        Tables.from_parquet(spark, sample_data)
    ).toPandas()
    expected = {}
    for outcome, outcome_pdf in patients_pdf.groupby("outcome"):
        terms = sorted(
            {term for patient_terms in outcome_pdf["terms"] for term in patient_terms}
        )
        indicators = np.array(
            [
                [term in set(patient_terms) for term in terms]
                for patient_terms in outcome_pdf["terms"]
            ],
            float,
        )
        arm_masks = (
            outcome_pdf["exposed"].to_numpy(),
            ~outcome_pdf["exposed"].to_numpy(),
        )
        p, q = (
            np.average(indicators[mask], axis=0, weights=outcome_pdf["weight"][mask])
            for mask in arm_masks
        )
        expected[outcome] = np.abs(
            (p - q) / np.sqrt((p * (1 - p) + q * (1 - q)) / 2)
        ).max()
    imbalance_df = adjusted_drug_effect(spark, sample_data).select(
        "outcome", "worst_imbalance"
    )
    assert dict(imbalance_df.collect()) == pytest.approx(expected, rel=1e-4)
    assert len(set(expected.values())) == 4
