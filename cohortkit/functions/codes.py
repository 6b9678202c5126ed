"""Expressions for diagnosis and drug codes. Codes are not trimmed or case-folded unless stated."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.quoting import identifier, literal

CATEGORY_LENGTH = 3


def any_starts_with(columns: Sequence[str], prefixes: Sequence[str]) -> Column:
    """Check whether any of the columns starts with any of the prefixes.

    A flat OR chain supports predicate pushdown and whole-stage codegen, unlike ``exists`` over
    an array. As in SQL, the result is null if nothing matches and a column is null.
    """
    predicates = [
        f"startswith({identifier(column)}, {literal(prefix)})"
        for column in columns
        for prefix in prefixes
    ]
    return F.expr(" OR ".join(predicates) or "false")


def column_values_array(columns: Sequence[str]) -> Column:
    """Return the column values as an array, including nulls."""
    return F.expr(f"array({', '.join(map(identifier, columns))})")


def column_names_array(columns: Sequence[str]) -> Column:
    """Return the column names as a literal array, aligned with :func:`column_values_array`."""
    return F.expr(f"CAST(array({', '.join(map(literal, columns))}) AS array<string>)")


def diagnosis_category(code: Column | str) -> Column:
    """Return the category (first three characters) of a diagnosis code."""
    return F.substring(code, 1, CATEGORY_LENGTH)


def strip_non_alphanumeric(code: Column | str) -> Column:
    """Remove all characters other than ASCII letters and digits from a code."""
    return F.regexp_replace(code, "[^A-Za-z0-9]+", "")
