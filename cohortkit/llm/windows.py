"""What the scans for known passages share: words, shingles, segments and passes. All native."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.corpus import document_key, checkpoint_to_storage


def tokenize_words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def generate_array(count: Column, item: Callable[[Column], Column]) -> Column:
    """The array of ``item(0)`` to ``item(count - 1)``; empty unless ``count`` is positive."""
    return F.transform(
        F.array_repeat(F.lit(0), count.cast("int")), lambda _, at: item(at)
    )


def shingle_set(words: Column, length: int) -> Column:
    """The distinct runs of ``length`` words, each joined by spaces."""
    count = F.size(words) - (length - 1)
    return F.array_distinct(
        generate_array(
            count, lambda at: F.concat_ws(" ", F.slice(words, at + 1, length))
        )
    )


def split_into_segments(
    docs: DataFrame, words: Column, length: int, margin: int
) -> DataFrame:
    """Cut each document's words into stretches of ``length``, so that no later row is long.

    A row has the document's ``key``, the position of the stretch's ``first`` word, and its
    ``words`` with up to ``margin`` more on either side. ``lead`` of those come before it.
    """
    last = F.greatest(F.size("words") - 1, F.lit(0))
    firsts = F.explode(F.sequence(F.lit(0), last, F.lit(length)))
    lead = F.least("first", F.lit(margin))
    stretch = F.slice("words", F.col("first") - lead + 1, lead + (length + margin))
    return (
        docs.select(document_key(docs).alias("key"), words.alias("words"))
        .withColumn("first", firsts)
        .select("key", "first", lead.alias("lead"), stretch.alias("words"))
    )


def scan_in_blocks(
    patterns: DataFrame, max_bytes: int, scan: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``scan`` to blocks of the patterns that are each small enough to broadcast.

    ``patterns`` has a ``pattern`` key and the ``index_bytes`` that each will take. Few patterns
    make one block; more cost further passes over the corpus, but never a shuffle of it. A single
    pattern is never split, so the limit is at least twice the largest.
    """

    def block_of(blocks: int) -> Column:
        return F.pmod(F.xxhash64("pattern"), F.lit(blocks))

    def largest_block(blocks: int) -> int:
        sizes = patterns.groupBy(block_of(blocks)).agg(
            F.sum("index_bytes").alias("bytes")
        )
        return sizes.agg(F.max("bytes")).first()[0]

    total, largest = patterns.agg(F.sum("index_bytes"), F.max("index_bytes")).first()
    max_bytes = max(max_bytes, 2 * (largest or 0))
    blocks = max(1, math.ceil((total or 0) / max_bytes))
    while blocks > 1 and largest_block(blocks) > max_bytes:
        blocks = math.ceil(1.25 * blocks)
    passes = [
        checkpoint_to_storage(scan(patterns.where(block_of(blocks) == n)))
        for n in range(blocks)
    ]
    return reduce(DataFrame.unionByName, passes)
