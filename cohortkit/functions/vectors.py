"""Vector operations on arrays of doubles, for scoring fitted models within the JVM."""

from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def constant_vector(values: Iterable[float]) -> Column:
    """Build a literal array of doubles from finite values, preserving full precision."""
    elements = ", ".join(f"{float(value)!r}D" for value in values)
    return F.expr(f"CAST(array({elements}) AS array<double>)")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two arrays."""
    return _array_sum(F.zip_with(left, right, lambda x, y: x * y))


def sparse_dot_product(entries: Column | str, dense: Column) -> Column:
    """Compute the dot product of sparse (``index``, ``value``) entries and a dense array."""
    return _array_sum(
        F.transform(entries, lambda entry: entry["value"] * dense[entry["index"]])
    )


def sparse_vector(entries: Column, size: int) -> Column:
    """Convert (``index``, ``value``) entries, already sorted by index, to an MLlib sparse vector.

    No SQL function constructs such a vector, but ``from_json`` can deserialize one from its
    underlying struct representation.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
