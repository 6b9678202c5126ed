"""Parse raw string columns into typed values. Invalid input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.quoting import identifier, literal

PRODUCT_CODE_LENGTH = 11

# Raw file formats for dates, amounts, days of supply and drug product codes.
_DATE_PATTERN = r"^(?!0000)[0-9]{8}"
_AMOUNT_PATTERN = r"^-?[0-9]{1,9}(\.[0-9]{1,2})?\z"
_SUPPLY_PATTERN = r"^(?!0+\z)[0-9]{1,3}\z"
_PRODUCT_CODE_PATTERN = rf"^[0-9]{{{PRODUCT_CODE_LENGTH}}}\z"


def _when_matches(column: str, pattern: str, value_sql: str) -> Column:
    return F.expr(
        f"CASE WHEN {identifier(column)} RLIKE {literal(pattern)} THEN {value_sql} END"
    )


def parse_date(column: str) -> Column:
    """Parse the first eight characters as a ``yyyyMMdd`` date, ignoring any trailing characters.

    A cast is used rather than a format pattern so that the result depends neither on the
    session's time zone nor on its time parser policy.
    """
    col = identifier(column)
    iso_date = f"concat(substr({col}, 1, 4), '-', substr({col}, 5, 2), '-', substr({col}, 7, 2))"
    return _when_matches(column, _DATE_PATTERN, f"try_cast({iso_date} AS DATE)")


def parse_amount(column: str) -> Column:
    """Parse an optionally negative amount with up to nine integer digits and two decimal places."""
    return _when_matches(
        column, _AMOUNT_PATTERN, f"try_cast({identifier(column)} AS DECIMAL(18, 2))"
    )


def parse_supply(column: str) -> Column:
    """Parse days of supply as a positive integer of one to three digits."""
    return _when_matches(
        column, _SUPPLY_PATTERN, f"try_cast({identifier(column)} AS INT)"
    )


def is_product_code(column: str) -> Column:
    """Check whether the value is exactly eleven ASCII digits. Returns false for null."""
    return F.expr(
        f"coalesce({identifier(column)} RLIKE {literal(_PRODUCT_CODE_PATTERN)}, false)"
    )
