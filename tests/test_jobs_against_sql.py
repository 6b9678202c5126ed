"""Compare every job that has an exact result with its reference SQL query."""

import pytest

from cohortkit.catalog import JOBS
from cohortkit.plain_sql import has_reference_sql, get_reference_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if has_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(
        JOBS[name](spark, sample_data), sample_data, get_reference_sql(JOBS[name])
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_case_data_with_shuffle_joins(
    spark, awkward_data, no_broadcast, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_data), awkward_data, get_reference_sql(JOBS[name])
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_data, name):
    result_df = JOBS[name](spark, empty_data)
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_sql(result_df, empty_data, get_reference_sql(JOBS[name]))
    else:
        expected_row_counts = {"mortality_hazard_ratios": 4, "adjusted_drug_effect": 4}
        assert len(result_df.collect()) == expected_row_counts.get(name, 0)
