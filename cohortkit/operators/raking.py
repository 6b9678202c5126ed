"""Raking: weights that make a sample's margins match a population's (Deming and Stephan, 1940)."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.vectors import constant_vector
from cohortkit.operators.joins import small_table_join
from cohortkit.operators.ranking import index_distinct_values
from cohortkit.sources.workspace import materialize

# Stop once a sweep changes the factors only by rounding error; further sweeps would have no effect.
_CONVERGENCE_TOLERANCE = 1e-13


def rake(cells: DataFrame, margins: Sequence[str], sweeps: int) -> DataFrame:
    """Add ``weight`` to a contingency table with the counts ``sampled`` and ``population``.

    Uses iterative proportional fitting. Each sweep scales the weights to fit the ``margins`` in
    turn, skipping levels absent from the sample, so a weight is the product of one factor per
    margin. The cells are materialized up front, and each step runs one aggregation over them to
    update one margin's factors.
    """
    indexed_df = cells_df = materialize(cells)
    factors = {}
    for margin in margins:
        levels = index_distinct_values(cells_df, margin, f"{margin}_no")
        factors[f"{margin}_no"] = np.ones(levels.count())
        indexed_df = small_table_join(indexed_df, levels, margin)
    indexed_df = materialize(indexed_df)

    def weight_expr() -> Column:
        return math.prod(
            F.get(constant_vector(values), index_col)
            for index_col, values in factors.items()
        )

    for _ in range(sweeps):
        max_change = 0.0
        for index_col, values in factors.items():
            scale_expr = F.try_divide(
                F.sum("population"), F.sum(F.col("sampled") * weight_expr())
            )
            for index, scale in (
                indexed_df.groupBy(index_col)
                .agg(F.coalesce(scale_expr, F.lit(1.0)))
                .collect()
            ):
                values[index] *= scale
                max_change = max(max_change, abs(scale - 1))
        if max_change < _CONVERGENCE_TOLERANCE:
            break
    return indexed_df.select(*cells.columns, weight_expr().alias("weight"))
