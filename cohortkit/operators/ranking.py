"""Distributed row numbering within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.sources.workspace import materialize


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``row_no``, by ``order_cols`` within ``group_cols``, and ``group_size``.

    A window function would sort each group in a single task. Range partitioning instead splits a
    large group into one segment per partition, and each segment is offset by the row count of the
    preceding ones. The number of segments is at most the number of groups plus partitions. Row
    positions are materialized, so recomputation after executor loss cannot change them.

    Group columns must not be null, and ``order_cols`` should leave no ties.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_stretch": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("length").over(group_window.orderBy("_stretch")) - F.col(
        "length"
    )
    segment_offsets = (
        sorted_df.groupBy(*group_cols, "_stretch")
        .agg(F.min("_at").alias("start"), F.count("*").alias("length"))
        .select(
            *group_cols,
            "_stretch",
            (preceding_rows - F.col("start") + 1).alias("_shift"),
            F.sum("length").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(segment_offsets, [*group_cols, "_stretch"]).select(
        *df.columns, F.expr("_at + _shift AS row_no"), "group_size"
    )


def index_distinct_values(df: DataFrame, value_col: str, index_col: str) -> DataFrame:
    """Return the distinct values of ``value_col`` with a 0-based ``index_col`` in sorted order."""
    distinct_df = df.select(value_col, F.lit(0).alias("_all")).distinct()
    ranked_df = add_row_numbers(distinct_df, ["_all"], [value_col])
    return materialize(
        ranked_df.select(value_col, F.expr("int(row_no - 1)").alias(index_col))
    )
