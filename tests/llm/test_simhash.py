import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortkit.llm.components import connected_components, local_stars
from cohortkit.llm.jobs import simhash_groups
from cohortkit.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cohortkit.llm.vantage import (
    ShardingConfig,
    find_near_pairs,
    assign_overlapping_shards,
)
from cohortkit.sources.literals import create_literal_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.making import (
    EDGE_CASE_ROWS,
    make_documents_df,
    hamming_distance,
    collect_doc_ids,
    generate_random_text,
    to_signed_int64,
    count_text_shuffles,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius=3):
    pairs = combinations(sorted(set(fingerprints), reverse=True), 2)
    return [(a, b) for a, b in pairs if hamming_distance(a, b) <= radius]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def generate_clustered_fingerprints():
    """Generate random fingerprints, chains of bit-flipped variants, and one dense cluster."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(
        {
            to_signed_int64(value)
            for value in fingerprints + [fingerprints[9] ^ mask for mask in range(256)]
        }
    )


@pytest.mark.parametrize(
    ("radius", "sharding"),
    [
        (3, ShardingConfig()),
        (3, ShardingConfig(100)),
        (5, ShardingConfig(200, max_sample=12)),
        (4, ShardingConfig(300, visitor_ratio=0.2)),
        (1, ShardingConfig(100)),
        (0, ShardingConfig(100)),
    ],
)
def test_vp_trees_find_each_near_pair_exactly_once(spark, radius, sharding):
    fingerprints = generate_clustered_fingerprints()
    pairs_df = find_near_pairs(
        create_literal_df(spark, zip(fingerprints), "fingerprint long"),
        radius,
        sharding,
    )
    assert sorted(collect_sorted_rows(pairs_df)) == sorted(
        find_pairs_within_radius(fingerprints, radius)
    )


@pytest.mark.parametrize("shift", [0, 27, 54])
def test_cluster_differing_in_few_bits_is_split_into_shards(spark, shift):
    fingerprints = [to_signed_int64(n << shift) for n in range(1024)]
    cluster_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    sharding = ShardingConfig(128)
    residents_df = assign_overlapping_shards(cluster_df, 2, sharding).where(
        "is_resident"
    )
    assert (
        residents_df.groupBy("half", "shard", "task")
        .count()
        .where("count > 256")
        .isEmpty()
    )
    assert sorted(
        collect_sorted_rows(find_near_pairs(cluster_df, 2, sharding))
    ) == sorted(find_pairs_within_radius(fingerprints, 2))


def test_replication_factor_stays_low_with_many_shards(spark):
    fingerprints_df = spark.range(1 << 16, numPartitions=2).selectExpr(
        "xxhash64(id) AS fingerprint"
    )
    assert (
        assign_overlapping_shards(fingerprints_df, 3, ShardingConfig(64)).count()
        < 20 * fingerprints_df.count()
    )


def test_spanning_mode_reduces_dense_cluster_to_spanning_tree(spark):
    cluster_df = create_literal_df(spark, zip(range(4096)), "fingerprint long")
    assert find_near_pairs(cluster_df, 3, spanning=True).count() == 4095


def test_connected_components_handles_chains_and_hubs(spark, no_broadcast):
    rng = random.Random(0)
    chain = rng.sample(range(-30, 30), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 400)),
        (900, 901),
        (900, 901),
    ]
    edges = [(max(edge), min(edge)) for edge in edges]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    result_df = connected_components(
        create_literal_df(spark, edges, "high long, low long")
    )
    assert (
        sorted(collect_sorted_rows(result_df))
        == list(zip(*local_stars(np.array(edges).T)))
        == expected
    )


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(1)
    texts = [generate_random_text(rng, 400) for _ in range(15)]
    for _ in range(120):
        texts.append(f"{rng.choice(texts)} {generate_random_text(rng, 2)}")
    texts += [
        "One",
        "oNE",
        "É x",
        "é x",
        "a\xa0b",
        "a b c d",
        "A\tb\r\nc\x0bd ",
        generate_random_text(rng, 100_000),
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (3, texts[3]),
        (None, texts[4]),
        (None, "only null"),
    ]


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(
    spark, no_broadcast, near_copies
):
    rows = [
        (doc_id, to_signed_int64(reference_simhash(text)))
        for doc_id, text in near_copies
    ]
    fingerprints = [fingerprint for _, fingerprint in rows]
    groups = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )

    def get_canonical_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    docs_df = make_documents_df(spark, near_copies)
    groups_df = find_near_duplicate_groups(
        docs_df, SimHashConfig(sharding=ShardingConfig(shard_size=20))
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        (doc_id, fingerprint, get_canonical_id(fingerprint))
        for doc_id, fingerprint in rows
    )
    assert max(map(len, groups.values())) > 5

    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_doc_ids(deduplicated_df) == [
        None,
        *sorted(set(map(get_canonical_id, fingerprints)) - {None}),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert count_text_shuffles(deduplicated_df, "row") == 1


def test_job_outputs_hex_fingerprints(spark, tiny_sample_data):
    docs_df = spark.read.parquet(f"{tiny_sample_data}/documents.parquet").select(
        "doc_id", "text"
    )
    result_df = simhash_groups(spark, tiny_sample_data).select("doc_id", "fingerprint")
    assert dict(result_df.collect()) == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in docs_df.collect()
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
