"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cohortkit.analyses import estimates
from tests.building import make_claim, condition, make_drug, make_fill
from tests.comparing import fetch_sql_rows, collect_sorted_rows

parametrize_datasets = pytest.mark.parametrize(
    "data", ["large_sample", "awkward"], indirect=True
)


@parametrize_datasets
def test_feasibility_counts_are_within_tolerance_for_every_category_and_year(
    spark, data, tmp_path
):
    rows = fetch_sql_rows(
        data,
        """SELECT left(code, 3) AS category, year(event_date) AS year, count(DISTINCT patient_id)
        FROM slots WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
        GROUP BY GROUPING SETS ((category, year), (category))""",
    )
    exact = {row[:2]: row[2] for row in rows}
    actual = collect_sorted_rows(
        estimates.approx_feasibility_counts(spark, data, str(tmp_path))
    )
    assert len(actual) == len(exact)
    errors = [(abs(row[2] - exact[row[:2]]), exact[row[:2]]) for row in actual]
    assert all(error <= max(2, 0.05 * exact_count) for error, exact_count in errors)
    sketches_df = estimates.feasibility_sketches_table(spark, str(tmp_path)).read()
    assert sketches_df.count() == sum(year is not None for _, year in exact)


def assert_overlaps_are_close(spark, data):
    def fetch_patients_by_list(lists_table, events_table):
        query = f"""SELECT DISTINCT list_name, (
            SELECT list(patient_id) FROM {events_table} e
            WHERE e.list_name = l.list_name AND year(event_date) = 2009 AND patient_id IS NOT NULL)
            FROM {lists_table} l"""
        return {name: set(ids or ()) for name, ids in fetch_sql_rows(data, query)}

    patients_by_condition = fetch_patients_by_list(
        "diagnosis_lists", "listed_diagnoses"
    )
    patients_by_drug = fetch_patients_by_list("drug_lists", "listed_fills")
    actual = collect_sorted_rows(estimates.approx_list_overlap(spark, data))
    assert [row[:2] for row in actual] == [
        (c, d) for c in sorted(patients_by_condition) for d in sorted(patients_by_drug)
    ]
    for (
        condition_name,
        drug_name,
        diagnosed_count,
        treated_count,
        overlap_count,
    ) in actual:
        diagnosed_ids = patients_by_condition[condition_name]
        treated_ids = patients_by_drug[drug_name]
        assert diagnosed_count == pytest.approx(len(diagnosed_ids), rel=0.05)
        assert treated_count == pytest.approx(len(treated_ids), rel=0.05)
        assert abs(overlap_count - len(diagnosed_ids & treated_ids)) <= 0.03 * len(
            diagnosed_ids | treated_ids
        )
        assert 0 <= overlap_count <= min(diagnosed_count, treated_count)


@parametrize_datasets
def test_list_overlaps_are_within_tolerance_for_every_pair(spark, data):
    assert_overlaps_are_close(spark, data)


def test_list_overlaps_are_within_tolerance_when_sets_exceed_sketch_capacity(
    spark, tables_of
):
    claims = (make_claim(str(patient_id), "20090101") for patient_id in range(120_000))
    fills = (
        make_fill(str(patient_id), "20090101") for patient_id in range(70_000, 170_000)
    )
    data = tables_of(make_drug(), condition("diabetes", "250"), *claims, *fills)
    assert_overlaps_are_close(spark, data)


@parametrize_datasets
def test_cost_quantiles_are_observed_amounts_within_rank_error(spark, data):
    rows = fetch_sql_rows(
        data,
        """SELECT source, index_date IS NOT NULL, list(paid ORDER BY paid)
        FROM records LEFT JOIN cohort USING (patient_id) WHERE paid IS NOT NULL GROUP BY ALL""",
    )
    amounts_by_group = {row[:2]: row[2] for row in rows}
    actual = collect_sorted_rows(estimates.approx_cost_quantiles(spark, data))
    expected_keys = [
        (*group, percentile)
        for group in sorted(amounts_by_group)
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected_keys
    for source, in_cohort, percentile, group_size, amount in actual:
        amounts = amounts_by_group[source, in_cohort]
        lower_rank = bisect_left(amounts, amount)
        upper_rank = bisect_right(amounts, amount)
        assert group_size == len(amounts) and lower_rank < upper_rank
        assert lower_rank <= (percentile + 0.1) / 100 * group_size + 1
        assert upper_rank >= (percentile - 0.1) / 100 * group_size - 1


@parametrize_datasets
def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, data):
    rows = fetch_sql_rows(
        data,
        """SELECT *, count(*), sum(count(*)) OVER (PARTITION BY source, kind)
        FROM (SELECT source, 'patient' AS kind, patient_id AS value FROM records
              UNION ALL SELECT source, 'code', code FROM slots
              UNION ALL SELECT 'prescription', 'code', code FROM fills)
        WHERE value IS NOT NULL GROUP BY source, kind, value""",
    )
    exact = {row[:3]: row[3:] for row in rows}
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_heavy_keys(spark, data))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (estimate, estimated_total) in actual.items():
        count, total = exact[key]
        assert estimated_total == total and count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total
