"""Helpers for selecting one row per group with an aggregate instead of a window function.

Taking the minimum of a sort key allows partial aggregation before the shuffle, so each input
partition emits one row per group regardless of the group's size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_key(*columns: Column | str) -> Column:
    """Build a struct that sorts by the given columns in order, each ascending with nulls last."""
    fields = []
    for column in columns:
        fields += [F.isnull(column), column]
    return F.struct(*fields)


def hash_prefixed_keys(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash of the grouping keys to the keys. The resulting groups are unchanged.

    Spark uses sort-based aggregation for structs, and the sort is fast only if the first eight
    bytes of the first key distinguish the rows. Record IDs mostly share that prefix.
    """
    return [F.hash(*keys), *keys]


def latest_version_agg(*tiebreakers: str) -> Column:
    """Build an aggregate that selects the latest version of a claim or fill.

    Selects the row with the latest ``load_date``. Ties are broken by highest amount, lowest
    patient ID and earliest service date (nulls last), then by the ``tiebreakers`` columns, so the
    result does not depend on row order. Returns a struct containing all of these columns.
    """
    fields = [
        "-unix_date(load_date)",
        "paid IS NULL, -paid",
        "patient_id IS NULL, patient_id",
        "event_date IS NULL, event_date",
        "load_date, paid",
        *tiebreakers,
    ]
    return F.expr(f"min(struct({', '.join(fields)}))")
