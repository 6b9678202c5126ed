"""Match events to code lists: drugs by exact code, diagnoses by prefix."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import small_table_join

_MAX_INLINED_PREFIXES = 1000


def filter_lists_by_name(lists: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the rows of the named code lists. Unknown names match no rows."""
    return lists.where(F.col("list_name").isin(list(names)))


def filter_by_code_set(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Keep events whose ``code`` is in ``codes``. Duplicate codes do not duplicate events."""
    return small_table_join(events, codes.select("code"), "code", "left_semi")


def with_drug_lists(
    events: DataFrame, lists: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``list_name``, returning one row per event and drug list containing its ``code``."""
    return small_table_join(
        events, lists.select("list_name", "code").distinct(), "code", how
    )


def with_prefix_matches(
    events: DataFrame, prefixes: DataFrame, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join each event to every row of ``prefixes`` whose ``code_prefix`` starts its ``code``.

    Joining on ``startswith`` alone would compare every event with every prefix. Truncating both
    sides to the length of the shortest prefix gives an equi-join key, which allows a hash join.

    With ``how="left"`` every event appears at least once, with nulls where there is no match.
    """
    first_prefixes = [
        prefix
        for (prefix,) in prefixes.select("code_prefix").take(_MAX_INLINED_PREFIXES + 1)
    ]
    can_inline = len(first_prefixes) <= _MAX_INLINED_PREFIXES
    if can_inline:
        min_length = min(map(len, first_prefixes), default=0)
    else:
        min_length = prefixes.agg(F.min(F.length("code_prefix"))).first()[0]

    keyed_events = events.withColumn("_stem", F.substring("code", 1, min_length))
    if can_inline and how == "inner":
        # Unlike the join, a filter is pushed down to where each table's slots are exploded.
        keyed_events = keyed_events.where(
            F.col("_stem").isin(
                sorted({prefix[:min_length] for prefix in first_prefixes})
            )
        )
    keyed_prefixes = prefixes.withColumn(
        "_stem", F.substring("code_prefix", 1, min_length)
    )
    candidates = small_table_join(keyed_events, keyed_prefixes, "_stem", how)

    is_match = F.expr("startswith(code, code_prefix)")
    if how == "inner":
        matched_df = candidates.where(is_match)
    else:
        matched_df = candidates.withColumns(
            {c: F.when(is_match, F.col(c)) for c in prefixes.columns}
        )
    return matched_df.drop("_stem", "code_prefix")
