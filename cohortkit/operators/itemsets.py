"""Exact frequent itemset mining with a maximum itemset size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.events import union_all
from cohortkit.operators.joins import small_table_join
from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.workspace import materialize


def _filter_frequent(
    occurrences: DataFrame, item_cols: list[str], min_count: int
) -> DataFrame:
    counts = occurrences.groupBy(*item_cols).agg(F.sum("copies").alias("count"))
    return counts.where(F.col("count") >= min_count)


def _deduplicate_baskets(baskets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Prune baskets to their sorted frequent ``items`` and deduplicate, counting ``copies``."""
    # Safe to collect: the number of frequent items is at most mean basket size / minimum support.
    frequent_items_array = frequent_items.agg(F.collect_list("item_1")).scalar()
    return (
        baskets.select(
            F.sort_array(F.array_intersect(frequent_items_array, "items")).alias(
                "items"
            )
        )
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
        .repartition(get_shuffle_partitions(baskets.sparkSession), F.xxhash64("items"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find itemsets of up to ``max_size`` items that occur in at least ``min_count`` baskets.

    ``baskets`` has an array ``items`` of distinct values, and is read twice. The result has each
    itemset's sorted ``items`` and its ``count``.

    Uses the Apriori algorithm (Agrawal and Srikant, 1994): within each basket, only frequent
    itemsets are extended, one later item at a time. The number of frequent itemsets depends on the
    support, not on the number of baskets, and counts are partially aggregated before the shuffle.
    MLlib's FP-growth has no size limit, so a single long frequent basket would make it enumerate
    all of that basket's subsets.
    """
    item_cols = ["item_1"]
    single_items = baskets.selectExpr("explode(items) AS item_1", "1 AS copies")
    levels = [materialize(_filter_frequent(single_items, item_cols, min_count))]
    occurrences = materialize(_deduplicate_baskets(baskets, levels[0])).selectExpr(
        "*", "posexplode(items) AS (at_1, item_1)"
    )

    for size in range(2, max_size + 1):
        frequent_df = levels[-1].drop("count")
        occurrences = (
            small_table_join(occurrences, frequent_df, item_cols, "left_semi")
            .selectExpr("*", f"posexplode(items) AS (at_{size}, item_{size})")
            .where(f"at_{size} > at_{size - 1}")
        )
        item_cols = [*item_cols, f"item_{size}"]
        # Apriori pruning: the subset without the first item must also be frequent.
        suffix_cols = item_cols[1:]
        occurrences = small_table_join(
            occurrences, frequent_df.toDF(*suffix_cols), suffix_cols, "left_semi"
        )
        level = _filter_frequent(occurrences, item_cols, min_count)
        levels.append(materialize(level) if size < max_size else level)

    return union_all(
        level.select(F.array(*level.columns[:-1]).alias("items"), "count")
        for level in levels
    )
