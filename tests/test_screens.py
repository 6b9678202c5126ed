"""Tests for adverse event screens and delivery lag, on synthetic data with known ground truth."""

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.analyses.outcomes import sequence_symmetry
from cohortkit.analyses.safety import case_series_screen, two_sided_p_value
from cohortkit.quality.audits import delivery_lag
from tests.building import make_claim, condition, day, make_drug, make_fill
from tests.comparing import fetch_sql_rows, collect_sorted_rows


def format_day_offset(offset: float) -> str:
    return f"{day('2008-01-01') + datetime.timedelta(int(offset)):%Y%m%d}"


def test_sequence_symmetry_adjusts_for_trend_and_detects_true_effect(spark, tables_of):
    rng = random.Random(0)
    rows = [make_drug(), condition("fading", "111"), condition("caused", "222")]
    for patient_id in map(str, range(6000)):
        drug_start = rng.uniform(360, 600)
        is_drug_induced = rng.random() < 0.2
        onset = (
            drug_start + rng.uniform(2, 180)
            if is_drug_induced
            else rng.expovariate(1 / 250)
        )
        rows += [
            make_fill(patient_id, format_day_offset(drug_start)),
            make_claim(patient_id, format_day_offset(onset), "222"),
        ]
        rows += [
            make_claim(patient_id, format_day_offset(rng.expovariate(1 / 250)), "111")
        ]
    results = {
        row["list_name"]: row
        for row in sequence_symmetry(spark, tables_of(*rows)).collect()
    }
    assert results["fading"]["crude_ratio"] < 0.6 < results["fading"]["ci_low"] < 1
    assert 1 < results["fading"]["ci_high"] < 1.5 < results["caused"]["ci_low"]


def test_delivery_lag_ignores_resent_and_corrected_claims(spark, tables_of):
    original = [
        make_claim("A", "20090105", clm_id="1", load_date=day("2009-01-30")),
        make_claim("A", "20090105", clm_id="2", load_date=day("2009-03-06")),
        make_claim("B", "20090105", load_date=day("2009-01-30")),
        make_claim("C", "20090105", load_date=day("2009-01-30")),
    ]
    resent = [
        (table, row | {"load_date": day("2010-06-04")}) for table, row in original
    ]
    corrected = make_claim("Z", "20090105", clm_id="1", clm_pmt_amt="5")
    expected = [("carrier", 0, 3, 0.75), ("carrier", 2, 1, 1.0)]
    assert collect_sorted_rows(delivery_lag(spark, tables_of(*original))) == expected
    assert (
        collect_sorted_rows(
            delivery_lag(spark, tables_of(*original, *resent, corrected))
        )
        == expected
    )


def test_p_values_match_normal_distribution(spark):
    z_scores = [0.7, -1.96, 3.0, 8.0, 60.0]
    actual = (
        spark.range(1).select(*(two_sided_p_value(F.lit(z)) for z in z_scores)).first()
    )
    assert actual == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], rel=1e-8
    )


STRATA_SQL = """
WITH observed AS (
    SELECT patient_id, first_seen + CAST(unnest(range(
        least(death_date, DATE '2010-12-31') - first_seen + 1)) AS INTEGER) AS day
    FROM (SELECT patient_id, min(event_date) AS first_seen FROM records
          WHERE event_date >= DATE '2008-01-01' GROUP BY patient_id)
    LEFT JOIN latest_people USING (patient_id)),
covered AS (
    SELECT DISTINCT patient_id, list_name, true AS is_on,
           event_date + CAST(unnest(range(supply_days)) AS INTEGER) AS day FROM listed_fills),
days AS (
    SELECT *, count(is_on) OVER stratum AS t1, count(*) OVER stratum - t1 AS t0
    FROM observed JOIN (SELECT DISTINCT patient_id, list_name FROM covered) USING (patient_id)
    LEFT JOIN covered USING (patient_id, list_name, day)
    WINDOW stratum AS (PARTITION BY patient_id, list_name, year(day)))
SELECT list_name, category, is_on IS NOT NULL, t1 / t0
FROM days JOIN (SELECT DISTINCT patient_id, event_date AS day, left(code, 3) AS category FROM slots)
    USING (patient_id, day)
WHERE t1 > 0 AND t0 > 0"""


@pytest.mark.parametrize("data", ["sample", "awkward"], indirect=True)
def test_case_series_matches_day_level_reference_fit(spark, data):
    events_by_pair = defaultdict(list)
    for list_name, category, is_exposed, odds in fetch_sql_rows(data, STRATA_SQL):
        events_by_pair[list_name, category].append((is_exposed, odds))
    results = {
        row[:2]: row[2:] for row in collect_sorted_rows(case_series_screen(spark, data))
    }
    assert results.keys() == events_by_pair.keys()

    p_values = {}
    for pair, (n_exposed, n_unexposed, ratio, ci_low, ci_high, _) in results.items():
        is_exposed, odds = np.array(events_by_pair[pair]).T
        assert (n_exposed, n_unexposed) == (
            is_exposed.sum(),
            len(is_exposed) - is_exposed.sum(),
        )
        if not (n_exposed and n_unexposed):
            assert ratio is ci_low is ci_high is None
            continue
        probabilities = ratio * odds / (1 + ratio * odds)
        std_error = (probabilities * (1 - probabilities)).sum() ** -0.5
        assert probabilities.sum() == pytest.approx(n_exposed, rel=1e-10)
        assert [ci_low, ci_high] == pytest.approx(
            ratio * np.exp(np.array([-1, 1]) * 1.959964 * std_error)
        )
        p_values[pair] = math.erfc(abs(math.log(ratio)) / std_error / math.sqrt(2))
    ranked = enumerate(sorted(p_values.values()), 1)
    fdr_threshold = max(
        (p for rank, p in ranked if p <= 0.05 * rank / len(p_values)), default=-1
    )
    signals = {pair for pair, row in results.items() if row[-1]}
    assert signals == {pair for pair, p in p_values.items() if p <= fdr_threshold}


def test_case_series_flags_only_the_simulated_effect(spark, tables_of):
    rng = random.Random(0)
    rows = [make_drug()]
    for patient_id in map(str, range(300)):
        rows += [
            make_fill(patient_id, format_day_offset(0), "unlisted"),
            make_fill(patient_id, format_day_offset(100), supply="120"),
        ]
        for offset in range(366):
            rows += [make_claim(patient_id, format_day_offset(offset), "111")] * (
                rng.random() < 0.005
            )
            risk = 0.015 if 100 <= offset < 220 else 0.005
            rows += [make_claim(patient_id, format_day_offset(offset), "222")] * (
                rng.random() < risk
            )
    unrelated, drug_induced = sorted(
        case_series_screen(spark, tables_of(*rows)).collect()
    )
    assert unrelated["ci_low"] < 1 < unrelated["ci_high"] and not unrelated["signal"]
    assert (
        drug_induced["ci_low"] < 3 < drug_induced["ci_high"] and drug_induced["signal"]
    )
