"""Decide whether to broadcast a DataFrame using its measured size rather than an estimate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortkit.sources.workspace import materialize

_FIELD_BYTES = 8


def _estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the tables ``df`` reads, or a huge value if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _resolve_broadcast_threshold(df: DataFrame, max_bytes: int | None) -> int:
    if max_bytes is not None:
        return max_bytes
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    """Return an expression for the size of a value, in bytes, within a Spark row."""
    zero = F.lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _value_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                zero,
            )
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                zero,
                lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
            )
        case MapType():
            payload_bytes = _value_size_bytes(
                F.map_keys(value), ArrayType(data_type.keyType)
            )
            payload_bytes += _value_size_bytes(
                F.map_values(value), ArrayType(data_type.valueType)
            )
        case _:
            payload_bytes = zero
    return F.coalesce(payload_bytes, zero) + _FIELD_BYTES


def _compute_decoded_bytes(df: DataFrame) -> int:
    row_sizes_df = df.select(_value_size_bytes(F.struct("*"), df.schema).alias("bytes"))
    return row_sizes_df.coalesce(1).agg(F.sum("bytes")).collect()[0][0] or 0


def is_broadcastable(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits within ``max_bytes``, which defaults to the broadcast threshold.

    Large input files are ruled out without a scan. A small file size is not conclusive, because
    repeated values compress very well, so the in-memory size of the rows is then measured.
    """
    max_bytes = _resolve_broadcast_threshold(df, max_bytes)
    return (
        _estimate_input_bytes(df) <= max_bytes
        and _compute_decoded_bytes(df) <= max_bytes
    )


def with_join_hint(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` :func:`is_broadcastable`, otherwise a sort-merge join hint."""
    return df.hint("broadcast" if is_broadcastable(df, max_bytes) else "merge")


def materialize_for_sizing(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize ``df`` if it is derived from large inputs but may itself be small."""
    is_leaf_relation = df._jdf.queryExecution().analyzed().children().isEmpty()
    if not is_leaf_relation and 0 < _resolve_broadcast_threshold(
        df, max_bytes
    ) < _estimate_input_bytes(df):
        return materialize(df)
    return df
