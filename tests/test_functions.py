"""Tests comparing column expressions with plain Python reference implementations."""

import csv
import datetime
import io
import re
from decimal import Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions.codes import any_starts_with
from cohortkit.functions.dates import add_months_rolling_over, completed_years
from cohortkit.functions.delimited import has_valid_quoting, split_fields
from cohortkit.functions.parsing import (
    is_product_code,
    parse_amount,
    parse_date,
    parse_supply,
)
from cohortkit.session import session_settings
from cohortkit.sources.literals import create_literal_df
from tests.building import (
    AMOUNTS,
    BOUNDARY_DATES,
    MALFORMED_DATES,
    DAYS_SUPPLY_VALUES,
    day,
)

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=80)


def evaluate_expression(spark, expression, values):
    df = create_literal_df(spark, zip(values), "raw string")
    return [result for (result,) in df.select(expression).collect()]


def read_date(text):
    if not re.match("[0-9]{8}", text or ""):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
    except ValueError:
        return None


def test_parse_date_requires_valid_yyyymmdd_prefix(spark):
    candidate_dates = [
        f"{year}{n:04d}"
        for year in ("0000", "1900", "2008", "9999")
        for n in range(1400)
    ]
    # Synthetic dates, deliberately corrupted.
    corrupted_dates = [
        text[:position] + invalid_char + text[position + skip :]
        for text in ("20091111", "01010101")
        for position in range(9)
        for invalid_char in " +-.:T\t\n\x7f٣"
        for skip in (0, 1, 9)
    ]
    values = MALFORMED_DATES + BOUNDARY_DATES + candidate_dates + corrupted_dates
    assert evaluate_expression(spark, parse_date("raw"), values) == list(
        map(read_date, values)
    )


def test_parse_date_is_independent_of_session_config(spark):
    # Samoa skipped 30 December 2011.
    values = [*MALFORMED_DATES, "20111230"]
    config_overrides = {
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, config_overrides):
        assert evaluate_expression(spark, parse_date("raw"), values) == list(
            map(read_date, values)
        )


@hypothesis_settings
@given(batch_strategy(st.text("0123456789-.\n ", max_size=13)))
@example(
    [text for text in AMOUNTS + DAYS_SUPPLY_VALUES if text]
    + ["12\n", "1e3", "１２", "12345678901"]
)
def test_numeric_parsers_require_exact_format(spark, values):
    def parse_matching(pattern, convert):
        return [
            convert(text) if re.fullmatch(pattern, text) else None for text in values
        ]

    expected_amounts = parse_matching(r"-?[0-9]{1,9}(\.[0-9]{1,2})?", Decimal)
    expected_supplies = parse_matching("[0-9]{1,3}", lambda text: int(text) or None)
    expected_product_flags = [
        code is not None for code in parse_matching("[0-9]{11}", str)
    ]
    assert evaluate_expression(spark, parse_amount("raw"), values) == expected_amounts
    assert evaluate_expression(spark, parse_supply("raw"), values) == expected_supplies
    assert (
        evaluate_expression(spark, is_product_code("raw"), values)
        == expected_product_flags
    )


@hypothesis_settings
@given(batch_strategy(st.tuples(st.dates(), st.dates())))
@example(
    [(day("1944-02-29"), day(d)) for d in ("2009-02-28", "2009-03-01", "1943-03-01")]
)
def test_completed_years_handles_positive_and_negative_intervals(spark, date_pairs):
    def years_between(start, end):
        if start > end:
            return -years_between(end, start)
        return end.year - start.year - ((end.month, end.day) < (start.month, start.day))

    df = create_literal_df(spark, date_pairs, "birth date, at date")
    ages = [age for (age,) in df.select(completed_years("birth", "at")).collect()]
    assert ages == [years_between(*pair) for pair in date_pairs]


def test_add_months_rolls_nonexistent_day_into_next_month(spark):
    end_date = add_months_rolling_over(parse_date("raw"), 12)
    expected = [day("2009-03-01"), day("2009-02-28"), day("2009-12-31"), None]
    assert (
        evaluate_expression(spark, end_date, ["20080229", "20080228", "20081231", None])
        == expected
    )


def test_prefixes_are_matched_literally(spark):
    prefixes = ["a'b", "c\\", "%", "_", "${env:HOME}"]
    values = [*(prefix + "x" for prefix in prefixes), "ab", "cx", "x", None]
    matches = evaluate_expression(spark, any_starts_with(["raw"], prefixes), values)
    assert matches == [True] * len(prefixes) + [False, False, False, None]


@hypothesis_settings
@given(
    batch_strategy(st.lists(st.text('ab ,"\\é', max_size=4), min_size=2, max_size=5))
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert all(evaluate_expression(spark, has_valid_quoting(F.col("raw")), lines))
    assert evaluate_expression(spark, split_fields(F.col("raw")), lines) == records


def test_detects_malformed_quoting(spark):
    # Synthetic lines, deliberately malformed.
    lines = ['"a', 'a"', '"a"b', 'a,"b"" ', ' "a"', '"a" ,b', '"""']
    assert not any(evaluate_expression(spark, has_valid_quoting(F.col("raw")), lines))
