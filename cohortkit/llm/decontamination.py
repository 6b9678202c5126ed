"""Detect benchmark contamination in documents using only DataFrame functions.

A document contains an item if some sliding window, as long as the item or truncated at the end of
the document, meets a cosine similarity threshold on weighted shingles. Candidates are found by
prefix filtering, which has no false negatives:

1. A window with a fraction ``s`` of the item's weight has a similarity of at most ``sqrt(s)``. The
   item's highest-weight shingles are its anchors, chosen so the rest cannot reach the threshold.
2. Every matching window therefore contains an anchor, however the item was edited. The shingle at
   every word position of every document is looked up among the anchors.
3. Every window that contains an anchor is compared with that anchor's item.

The search scans the corpus once and shuffles only the passages around anchors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.corpus import document_key, checkpoint_to_storage, text_or_empty
from cohortkit.llm.windows import (
    tokenize_words,
    scan_in_blocks,
    split_into_segments,
    shingle_set,
    generate_array,
)
from cohortkit.sources.sizes import with_join_hint

_SEGMENT_WORDS = 1536
_MIN_ITEM_WORDS = 3
_INDEX_ROW_BYTES = 48
_ROUND_DECIMALS = 6


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for matching benchmark items against documents.

    Items shorter than ``max(shingle_words, 3)`` words are too short to be evidence and never match.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    broadcast_bytes: int = 64 << 20


def _weight_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct items with their ``words`` and a map of shingle ``weights``.

    A shingle's weight is its character length divided by the number of distinct items containing
    it. This down-weights stop words and instructions that many items share.
    """
    items = (
        benchmark.select("item_id", tokenize_words(text_or_empty()).alias("words"))
        .distinct()
        .withColumn("pattern", F.xxhash64("item_id", "words"))
    )
    shingles = items.select(
        "pattern",
        F.xxhash64("words").alias("wording"),
        F.explode(shingle_set(F.col("words"), shingle_words)).alias("shingle"),
    )
    weight = F.length("shingle") / F.count_distinct("wording")
    weights = (
        shingles.join(
            shingles.groupBy("shingle").agg(weight.alias("weight")), "shingle"
        )
        .groupBy("pattern")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("weights")
        )
        .withColumn("weights", F.map_from_entries("weights"))
    )
    weighted = items.join(weights, "pattern").withColumn("item_words", F.size("words"))
    return weighted.where(F.col("item_words") >= _MIN_ITEM_WORDS)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _shingle_hash(words: Column, offset: Column, shingle_words: int) -> Column:
    return F.xxhash64(*(F.get(words, offset + n) for n in range(shingle_words)))


def _select_anchor_shingles(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return each item's ``anchor`` shingle hashes. Any match must contain at least one."""
    # Allow for a similarity just below the threshold being rounded up to it.
    min_weight_fraction = max(rule.min_similarity - 10**-_ROUND_DECIMALS, 0) ** 2
    item_window = Window.partitionBy("pattern")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "shingle"))
    anchor = _shingle_hash(F.split("shingle", " "), F.lit(0), rule.shingle_words)
    return (
        items.select(
            "pattern", "item_words", F.explode("weights").alias("shingle", "weight")
        )
        .withColumn("share", cumulative_weight / F.sum("weight").over(item_window))
        .where(F.col("share") >= min_weight_fraction)
        .select("pattern", "item_words", anchor.alias("anchor"))
    )


def _window_shingle_count(rule: ContaminationRule) -> Column:
    """Return the number of shingles in a window of ``item_words`` words, including duplicates."""
    return F.col("item_words") - (rule.shingle_words - 1)


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each ``passage`` with a window containing an anchor, and its ``first`` word's offset.

    A passage starts at a multiple of the item's span (its shingle count) and covers the windows
    starting within that span. Each anchor thus needs at most two passages, shared by nearby anchors.
    """
    max_item_words = items.agg(F.max("item_words")).first()[0] or 0
    words = F.col("words")
    lead = F.col("lead")
    offset = F.col("at")
    span = _window_shingle_count(rule)
    last_offset = F.least(
        F.size(words) - rule.shingle_words, lead + (_SEGMENT_WORDS - 1)
    )
    base_offset = F.col("first") - lead
    window_starts = (
        F.greatest(base_offset + offset - span + 1, F.lit(0)),
        base_offset + offset,
    )
    passage = F.slice(
        words, F.col("begin") - base_offset + 1, span + F.col("item_words") - 1
    )
    return (
        split_into_segments(
            docs, tokenize_words(text_or_empty()), _SEGMENT_WORDS, 2 * max_item_words
        )
        .withColumn(
            "at", F.explode(F.when(last_offset >= lead, F.sequence(lead, last_offset)))
        )
        .withColumn("anchor", _shingle_hash(words, offset, rule.shingle_words))
        .join(F.broadcast(_select_anchor_shingles(items, rule)), "anchor")
        .withColumn(
            "begin",
            F.explode(F.array(*(start - start % span for start in window_starts))),
        )
        .withColumns({"first": F.col("begin"), "passage": F.concat_ws(" ", passage)})
        .select("key", "pattern", "first", "passage")
        .distinct()
    )


def _compute_similarities(passages: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Compute the weighted cosine similarity between each window of a passage and its item.

    Shingles missing from the item's ``weights`` are weighted by character length. Weights are
    computed once per passage, and each shingle is identified by the index of its first occurrence
    so that it counts only once per window.
    """
    words = F.col("words")
    shingles = F.col("shingles")
    shingle_words = rule.shingle_words
    ordered_shingles = generate_array(
        F.size(words) - (shingle_words - 1),
        lambda i: F.concat_ws(" ", F.slice(words, i + 1, shingle_words)),
    )
    weighted = (
        passages.withColumn("words", F.split("passage", " "))
        .withColumn("shingles", ordered_shingles)
        .withColumns(
            {
                "places": F.transform(
                    shingles, lambda shingle: F.array_position(shingles, shingle) - 1
                ),
                "known": F.transform(
                    shingles, lambda shingle: F.try_element_at("weights", shingle)
                ),
                "lengths": F.transform(shingles, lambda shingle: F.length(shingle)),
                "item_weight": _array_sum(F.map_values("weights")),
            }
        )
    )
    offset = F.col("at")
    matched_weights = F.col("known")
    lengths = F.col("lengths")
    overlap_weight = _array_sum(
        F.transform("stretch", lambda n: F.coalesce(matched_weights[n], F.lit(0.0)))
    )
    window_weight = _array_sum(
        F.transform("stretch", lambda n: F.coalesce(matched_weights[n], lengths[n]))
    )
    similarity = F.round(
        overlap_weight / F.sqrt(window_weight * F.col("item_weight")), _ROUND_DECIMALS
    )
    window_starts = F.sequence(
        F.lit(0), F.least(F.size("places"), _window_shingle_count(rule)) - 1
    )
    return (
        weighted.withColumn("at", F.explode(window_starts))
        .withColumn(
            "stretch",
            F.array_distinct(
                F.slice("places", offset + 1, _window_shingle_count(rule))
            ),
        )
        .withColumns({"start_word": F.col("first") + offset, "similarity": similarity})
    )


def _scan(docs: DataFrame, items: DataFrame, rule: ContaminationRule) -> DataFrame:
    weights = items.select("pattern", "item_id", "item_words", "weights")
    passages = _find_candidate_passages(docs, items, rule).join(
        F.broadcast(weights), "pattern"
    )
    best_match = F.min(F.struct((-F.col("similarity")).alias("rank"), "start_word"))
    return (
        _compute_similarities(passages, rule)
        .groupBy("key", "item_id")
        .agg(
            best_match["start_word"].alias("start_word"),
            F.max("similarity").alias("similarity"),
        )
        .where(F.col("similarity") >= rule.min_similarity)
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = checkpoint_to_storage(
        _weight_benchmark_items(benchmark, rule.shingle_words)
    )
    shingle_bytes = F.octet_length(F.concat_ws(" ", "words")) * rule.shingle_words
    # Each shingle needs one entry in the weights and at most one in the anchors.
    index_rows = 2 * F.size("weights").cast("long")
    sized_items = items.withColumn(
        "index_bytes", index_rows * _INDEX_ROW_BYTES + shingle_bytes
    )
    return scan_in_blocks(
        sized_items, rule.broadcast_bytes, lambda block: _scan(docs, block, rule)
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id, item_id, start_word, similarity``.

    ``benchmark`` has ``item_id`` and ``text``. Case and punctuation are ignored, and word offsets
    are zero-based. If an item matches more than once, the most similar match is reported, with ties
    going to the earliest. Null and empty texts never match, duplicate rows in either table count
    once, and null is treated as a regular id.
    """
    return _match_benchmark_items(docs, benchmark, rule).select(
        "key.doc_id", "item_id", "start_word", "similarity"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the max ``similarity`` (0 if clean) per input row."""
    match_stats = (
        _match_benchmark_items(docs, benchmark, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    return (
        docs.select(document_key(docs).alias("key"))
        .join(with_join_hint(match_stats), "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("similarity").alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item."""
    contaminated_keys = _match_benchmark_items(docs, benchmark, rule).select("key")
    return docs.join(
        with_join_hint(contaminated_keys),
        document_key(docs) == contaminated_keys["key"],
        "left_anti",
    )
