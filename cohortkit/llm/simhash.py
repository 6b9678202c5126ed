"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated before the search, so even a text that makes up a third of the corpus
is searched as a single point. Only ids and fingerprints are shuffled to find the groups.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortkit.llm.batches import batch_udf
from cohortkit.llm.components import connected_components
from cohortkit.llm.corpus import document_key, checkpoint_to_storage, text_or_empty
from cohortkit.llm.vantage import ShardingConfig, find_near_pairs
from cohortkit.operators.joins import lookup_join
from cohortkit.sources.sizes import with_join_hint

_SEED = 42
_SHINGLE_CHUNK_SIZE = (1 << 16) - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle length in words and maximum Hamming distance between matching fingerprints."""

    shingle_words: int = 3
    max_distance: int = 3
    sharding: ShardingConfig = ShardingConfig()


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, n, None) for n in range(shingle_length)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_udf = batch_udf(
        partial(_compute_fingerprint_batch, shingle_words), "long"
    )
    return docs.select(
        document_key(docs).alias("key"),
        fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )


def _find_group_representatives(
    fingerprints_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of its group's first document."""
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    distinct_df = checkpoint_to_storage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges_df = find_near_pairs(
        distinct_df, config.max_distance, config.sharding, spanning=True
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    components_df = checkpoint_to_storage(
        distinct_df.join(with_join_hint(roots_df), "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    joined_df = lookup_join(
        components_df, representatives_df, "root", spread_by=["fingerprint"]
    )
    return joined_df.select("fingerprint", "leader")


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if
    it is set in the XXH64 hash (seed 42) of more than half the shingles, counting duplicates; a tie
    leaves it unset. A text shorter than one shingle is treated as a single shingle, and a null or
    blank text has fingerprint 0.

    ``component_id`` is the smallest id in the row's connected component, including its own. It is
    null only if every id in the component is null.
    """
    fingerprints_df = checkpoint_to_storage(
        _fingerprint_documents(docs, config.shingle_words)
    )
    grouped_df = lookup_join(
        fingerprints_df,
        _find_group_representatives(fingerprints_df, config),
        "fingerprint",
        spread_by=["key"],
    )
    return grouped_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    If several texts or rows share that id, ties are broken by their hashes.
    """
    fingerprints_df = checkpoint_to_storage(
        _fingerprint_documents(docs, config.shingle_words)
    )
    representatives_df = checkpoint_to_storage(
        _find_group_representatives(fingerprints_df, config)
        .selectExpr("leader AS key")
        .distinct()
    )
    dedup_window = Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    return (
        docs.select(document_key(docs).alias("key"), F.struct("*").alias("row"))
        .withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
        .join(representatives_df.hint("merge"), "key", "left_semi")
        .select("row.*")
    )
