"""Approximate nearest neighbours by Jaccard similarity, using locality-sensitive hashing (LSH).

Items are sorted under many random permutations. For each permutation and depth, a set is assigned
to a bucket keyed by its first ``depth`` items. Similar sets are more likely to collide, and do so
at greater depths. Each bucket is aggregated to two candidates: the smallest set, for which shared
items contribute most to the similarity, and a pseudorandom one. Pairs within a bucket are never
enumerated, so each query is compared with a bounded number of candidates and the cost is linear
in the number of sets regardless of bucket skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import lookup_join
from cohortkit.session import get_shuffle_partitions

NUM_SORT_ORDERS = 48
# Each additional shared item shrinks a bucket about tenfold. Shallow buckets therefore suit small
# populations, while deep ones scale to a hundred million sets.
_BUCKET_DEPTHS = (1, 2, 3, 4, 6, 8)


def _assign_lsh_buckets(sets_df: DataFrame, key_col: str, orders: int) -> DataFrame:
    """Return ``key_col`` and ``bucket`` for each permutation and depth, plus two extra buckets.

    A fallback bucket contains all sets, so every query has a candidate. An exact-match bucket
    groups identical sets.
    """
    prefix_hashes = ", ".join(
        f"xxhash64(slice(ranks, 1, {depth}))" for depth in _BUCKET_DEPTHS
    )
    return (
        sets_df.repartition(get_shuffle_partitions(sets_df.sparkSession), key_col)
        .selectExpr(key_col, "items", f"explode(sequence(0, {orders - 1})) AS seed")
        .selectExpr(
            key_col,
            "seed",
            "sort_array(transform(items, i -> xxhash64(seed, i))) AS ranks",
        )
        .selectExpr(
            key_col,
            f"explode(IF(seed = 0, array(0L, xxhash64(ranks), {prefix_hashes}), array({prefix_hashes}))) AS bucket",
        )
    )


def _add_candidate_handles(candidates: DataFrame) -> DataFrame:
    """Pack the set size and id hash into a 64-bit ``handle``, so ``min`` picks the smallest set."""
    handle = F.expr(
        "shiftleft(bigint(least(size(items), 32767)), 48) | (xxhash64(id) >>> 16)"
    )
    return candidates.withColumn("handle", handle)


def generate_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, orders: int = NUM_SORT_ORDERS
) -> DataFrame:
    """Pair each query ``id`` with the ``handle`` of every candidate selected from its buckets."""
    # XOR with the bucket hash randomises the handle order; a second XOR recovers the chosen handle.
    bucket_candidates = (
        _assign_lsh_buckets(_add_candidate_handles(candidates), "handle", orders)
        .groupBy("bucket")
        .agg(F.expr("array(min(handle), min(handle ^ bucket) ^ bucket) AS handles"))
    )
    joined_df = lookup_join(
        _assign_lsh_buckets(queries, "id", orders),
        bucket_candidates,
        "bucket",
        broadcast_limit=0,
        spread_by=["id"],
        keys_like=_assign_lsh_buckets(queries.sample(0.1, seed=0), "id", orders),
    )
    return joined_df.select("id", F.explode("handles").alias("handle")).distinct()


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, orders: int = NUM_SORT_ORDERS
) -> DataFrame:
    """Return each query's ``id``, approximate nearest ``neighbour_id`` and exact ``similarity``.

    Both inputs have a unique ``id`` and an array of distinct ``items``, and are read several
    times. Increasing ``orders``, the number of permutations, improves recall at linear cost.
    """
    candidate_sets = _add_candidate_handles(candidates).selectExpr(
        "handle", "id neighbour_id", "items theirs"
    )
    intersection_size = F.size(F.array_intersect("items", "theirs"))
    similarity = F.zeroifnull(
        F.try_divide(
            intersection_size, F.size("items") + F.size("theirs") - intersection_size
        )
    )
    return (
        generate_candidate_pairs(queries, candidates, orders)
        .join(candidate_sets.hint("merge"), "handle")
        .join(queries.hint("merge"), "id")
        .groupBy("id")
        .agg(
            F.max(F.struct(similarity.alias("similarity"), "neighbour_id")).alias(
                "best"
            )
        )
        .select("id", "best.neighbour_id", "best.similarity")
    )
