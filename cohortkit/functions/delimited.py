"""Strict CSV line parsing.

A valid field either contains no double quotes or is fully quoted, with inner quotes escaped by
doubling. Spark's CSV reader parses malformed lines on a best-effort basis; these expressions
detect them instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"^(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"


def has_valid_quoting(line: Column) -> Column:
    """Check whether every field in the line has valid CSV quoting."""
    return ~line.contains('"') | line.rlike(_LINE_PATTERN)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into unquoted fields. Empty fields become empty strings."""
    tokens = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), F.transform(tokens, _unquote)).otherwise(
        F.split(line, ",")
    )
