"""Quoting helpers for building SQL expression strings.

A predicate over dozens of diagnosis slots is far cheaper to pass to Spark as one SQL string than
to build through the Column API, so this package writes its wide expressions as SQL.
"""

# Spark substitutes ${...} variables even inside quotes, so the dollar sign is escaped in octal.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return f"'{text.translate(_ESCAPES)}'"
