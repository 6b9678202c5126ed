"""Compare the operators that replace expensive joins or windows with brute-force results."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.code_lists import with_prefix_matches
from cohortkit.operators.itemsets import find_frequent_itemsets
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.raking import rake
from cohortkit.operators.ranking import add_row_numbers
from cohortkit.session import session_settings
from cohortkit.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles are partitioned like large ones."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_skewed_df(spark):
    """Return a DataFrame with a third of its rows on one hot key and a sixth on the null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 3001) END AS key"
    return spark.range(60_000, numPartitions=32).selectExpr(key_expr, "id")


def make_lookup_df(spark):
    rows = [("hot", -1), (None, -2), *((str(i), i) for i in range(2000))]
    return create_literal_df(spark, rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    skewed_df = make_skewed_df(spark)
    lookup_df = make_lookup_df(spark)
    salted_df = lookup_join(skewed_df, lookup_df, "key", how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.toArrow().sort_by("id").equals(unsalted_df.toArrow().sort_by("id"))


@pytest.mark.parametrize(("partitions", "spread_by"), [(32, []), (1, ["id"])])
def test_salted_join_distributes_hot_keys_across_partitions(
    spark, no_broadcast, uncoalesced, partitions, spread_by
):
    skewed_df = make_skewed_df(spark).coalesce(partitions)
    joined_df = lookup_join(
        skewed_df, make_lookup_df(spark), "key", "left", spread_by=spread_by
    )
    tasks_pdf = joined_df.select(
        "key", "value", F.spark_partition_id().alias("task")
    ).toPandas()
    assert tasks_pdf["task"].value_counts(normalize=True).max() < 0.25
    assert tasks_pdf[tasks_pdf["key"] == "hot"]["task"].nunique() >= 6
    assert tasks_pdf[tasks_pdf["key"].isna()]["task"].nunique() >= 6


@pytest.mark.parametrize(("kept_rows", "salted"), [(10, False), (50_000, True)])
def test_lookup_join_chooses_broadcast_or_salting_by_filtered_lookup_size(
    spark, no_broadcast, capsys, kept_rows, salted
):
    lookup_df = (
        spark.range(100_000).where(f"id < {kept_rows}").selectExpr("string(id) AS key")
    )
    lookup_join(
        make_skewed_df(spark), lookup_df, "key", broadcast_limit=20_000
    ).explain()
    plan = capsys.readouterr().out
    assert ("_salt" in plan, "Broadcast" in plan) == (salted, not salted)


@pytest.mark.parametrize(
    "prefixes",
    [["25", "2504", "V", "é%"], ["", "250"], [], [*map(str, range(1000, 3000)), "V"]],
)
def test_prefix_matching_finds_every_pair(spark, prefixes):
    codes = ["", "2", "25", "25040", "2505", "V45", "é%1", "éa", None]
    events_df = create_literal_df(spark, zip(codes), "code string")
    code_lists_df = create_literal_df(
        spark, zip(prefixes, prefixes), "name string, code_prefix string"
    )
    expected = [
        (c, p) for c, p in product(codes, prefixes) if c is not None and c.startswith(p)
    ]
    assert collect_sorted_rows(with_prefix_matches(events_df, code_lists_df)) == sorted(
        expected
    )


def test_rows_of_a_large_group_are_numbered_across_partitions(spark, uncoalesced):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaaaabc") if n else "d", n) for n in rng.sample(range(900), 900)
    ]
    numbered_df = add_row_numbers(
        create_literal_df(spark, rows, "g string, n int"), ["g"], ["n"]
    )
    groups = {g: sorted(n for row_group, n in rows if row_group == g) for g in "abcd"}
    expected = {(g, n, groups[g].index(n) + 1, len(groups[g])) for g, n in rows}
    assert sorted(collect_sorted_rows(numbered_df)) == sorted(expected)
    assert len(numbered_df.inputFiles()) > 4


@pytest.mark.parametrize("max_size", [1, 4])
def test_frequent_itemsets_match_brute_force_counts(spark, max_size):
    rng = random.Random(0)
    items = ["", "a", "B", "é", "+", *map(str, range(10))]
    baskets = [rng.sample(items, rng.randrange(9)) for _ in range(150)] + [
        items[:11]
    ] * 4
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, max_size + 1)
        for subset in combinations(sorted(basket), size)
    )
    baskets_df = create_literal_df(spark, zip(baskets), "items array<string>")
    itemsets_df = find_frequent_itemsets(baskets_df, 6, max_size)
    assert sorted(
        (tuple(row["items"]), row["count"]) for row in itemsets_df.collect()
    ) == sorted((subset, count) for subset, count in counts.items() if count >= 6)


def test_single_raking_sweep_fits_margins_sequentially_and_skips_unsampled_values(
    spark,
):
    cells = [("f", "x", 2, 30), ("f", "z", 0, 4), ("m", "x", 3, 11), ("m", "y", 1, 9)]
    cells_df = create_literal_df(
        spark, cells, "a string, b string, sampled bigint, population bigint"
    )
    raked_rows = collect_sorted_rows(rake(cells_df, ["a", "b"], sweeps=1))
    # Fitting the first margin gives weights of 17 and 5, so x totals 49 against a target of 41.
    assert [row[:-1] for row in raked_rows] == cells
    assert [row[-1] for row in raked_rows] == pytest.approx(
        [17 * 41 / 49, 17, 5 * 41 / 49, 9]
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path, capsys):
    headers_df = spark.range(600_000).selectExpr(
        "string(id % 3001) AS key", "repeat('x', 450) AS text"
    )
    headers_df.write.parquet(str(tmp_path / "headers"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 5 << 20
    lookup_join(
        make_skewed_df(spark), spark.read.parquet(str(tmp_path / "headers")), "key"
    ).explain()
    assert not re.search(r"BroadcastHashJoin.*BuildRight", capsys.readouterr().out)
