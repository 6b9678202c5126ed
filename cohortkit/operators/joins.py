"""The three skew-resistant joins used by the jobs.

Hot keys in claims data include placeholder patient ids, the null id and the most common drug.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.sizes import is_broadcastable, materialize_for_sizing

_SMALL_TABLE_BYTES = 8 << 20
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.02
_SALTS_PER_PARTITION = 4


def join_patients(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames that are already aggregated to a bounded number of rows per patient.

    The upstream aggregations partition both sides by patient, so the sort-merge join needs no
    extra shuffle. Both sides grow with the data, so neither is broadcast.
    """
    return left.join(right.hint("merge"), "patient_id", how)


def _salt_count_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return the salt count for each row's key (1 unless hot), or ``None`` if no key is hot.

    A key is hot if it has more than half the rows of an average partition, estimated from a top-k
    sketch of a sample. A wrong estimate affects performance only, never correctness.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*join_keys)
    sample_df = df.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    sample_size, top_keys = sample_df.selectExpr(
        "count(*)", f"approx_top_k(key, {_MAX_HOT_KEYS})"
    ).first()
    hot_keys = [
        key
        for key, count in top_keys
        if count > max(1, sample_size / num_partitions / 2)
    ]
    return (
        F.when(
            key_hash.isin(hot_keys), _SALTS_PER_PARTITION * num_partitions
        ).otherwise(1)
        if hot_keys
        else None
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    broadcast_limit: int | None = None,
    spread_by: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)`` for a skewed ``df`` and few lookup rows per key.

    The lookup is broadcast if its measured size is within ``broadcast_limit`` bytes, by default the
    session's threshold. Otherwise both sides are shuffled, with the hot keys salted.

    The salt is a hash of the row's ``spread_by`` columns and input partition id, so it distributes
    even exact duplicates and is reproducible on task retry. Lookup rows for a hot key are
    replicated for every salt. Hot keys are detected in ``keys_like`` if given: pass a plain scan
    when ``df`` is expensive to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df = materialize_for_sizing(lookup_df, broadcast_limit)
    if is_broadcastable(lookup_df, broadcast_limit):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    lookup_df = lookup_df.hint("merge")
    key_source_df = df if keys_like is None else keys_like
    num_salts = (
        None
        if key_source_df.isStreaming
        else _salt_count_per_key(key_source_df, join_keys)
    )
    if num_salts is None:
        return df.join(lookup_df, join_keys, how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *spread_by), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def small_table_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup_join` on a table that does not grow with the data, such as a code list.

    Its size is still checked, but against a fixed limit rather than the session's threshold.
    """
    return lookup_join(df, lookup_df, on, how, broadcast_limit=_SMALL_TABLE_BYTES)
