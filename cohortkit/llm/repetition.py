"""Quality rules for repetition within a document, measured with suffix arrays.

Sorting a document's suffixes makes all occurrences of a phrase adjacent. An interval of suffixes
whose longest common prefixes (LCP) are all at least ``k`` words holds every occurrence of one
``k``-word phrase. The deepest LCP interval containing a suffix therefore gives the longest repeat
starting at that position, regardless of the distance between occurrences. No shuffle is required.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import batch_udf, flatten, struct_array
from cohortkit.llm.corpus import text_or_empty

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, covered_chars long, longest_repeat long,"
    " repeated_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds. The first three are the base rules; the rest apply to maximal repeats."""

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with the next, using prefix doubling.

    Each round sorts only the suffixes that are still tied. The LCPs are then computed bit by bit
    from the ranks saved in each round.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    unresolved = np.arange(size)
    keys = symbols[suffix_array]
    rank = np.full(size + 1, -1, np.int32)
    rank_history = []
    while len(unresolved):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffix_array[unresolved]
        keys = (
            rank[tied].astype(np.int64) * (size + 1)
            + rank[tied + (1 << len(rank_history))]
        )
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys = tied[sort_order], keys[sort_order]
        rank_history.append(rank.copy())

    lcp = np.zeros(max(size - 1, 0), np.int64)
    for power, ranks in reversed(list(enumerate(rank_history[:-1]))):
        lcp[ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]] += (
            1 << power
        )
    return suffix_array, lcp


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeats not contained in a longer one, in text order."""
    suffix_array, lcp = build_suffix_array(symbols)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _merge_overlapping_spans(
    starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping repeats of at least ``min_length`` words into disjoint spans."""
    starts, ends = (
        starts[lengths >= min_length],
        (starts + lengths)[lengths >= min_length],
    )
    is_span_start = starts >= np.append(0, ends[:-1])
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words, doc_index = flatten(pc.ascii_split_whitespace(texts))
    word_lengths = pc.utf8_length(words).to_numpy()
    word_ids = pc.dictionary_encode(words).indices.to_numpy()
    doc_index, word_ids, word_lengths = (
        doc_index[word_lengths > 0],
        word_ids[word_lengths > 0],
        word_lengths[word_lengths > 0],
    )

    def sum_by_document(
        positions: np.ndarray | slice, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_index[positions], values, len(texts)).astype(np.int64)

    # Encode the document index in each symbol so that one suffix array covers the whole batch.
    starts, lengths = find_maximal_repeats(doc_index * len(words) + word_ids)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_index[starts], lengths)
    window_starts, window_ends = _merge_overlapping_spans(
        starts, lengths, rules.window_words
    )
    span_starts, span_ends = _merge_overlapping_spans(
        starts, lengths, rules.min_repeat_words
    )
    char_offsets = np.append(0, np.cumsum(word_lengths))
    doc_starts = np.searchsorted(doc_index, doc_index[span_starts])
    return struct_array(
        n_words=sum_by_document(slice(None)),
        word_chars=sum_by_document(slice(None), word_lengths),
        n_repeat_words=sum_by_document(window_starts, window_ends - window_starts),
        covered_chars=sum_by_document(
            span_starts, char_offsets[span_ends] - char_offsets[span_starts]
        ),
        longest_repeat=longest_repeat,
        repeated_spans=pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sum_by_document(span_starts))),
            struct_array(start=span_starts - doc_starts, end=span_ends - doc_starts),
        ),
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, the metrics below and the ``base_failed`` and ``kept`` flags for each row.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their total
      length in code points.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in ``window_words``-word windows that occur at least twice.
    - ``repeated_spans``: union of the repeats of at least ``min_repeat_words`` words, including
      first occurrences, as zero-based, end-exclusive word positions.
    - ``covered_fraction``: fraction of ``word_chars`` covered by those spans.
    - ``longest_repeat``: length in words of the longest repeated phrase. Occurrences may overlap.

    A value equal to its threshold passes. Null and empty texts get zero for every metric and fail
    the base rules. Each row is evaluated independently and in full, regardless of its id or length.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    metrics_df = docs.select(
        "doc_id",
        batch_udf(partial(_compute_metrics, rules), _METRICS_SCHEMA)(text).alias(
            "measures"
        ),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    ).select("doc_id", "measures.*", "n_symbols", "lines")

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    covered_fraction = F.zeroifnull(F.try_divide("covered_chars", "word_chars"))
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_repeat_words
    )
    return metrics_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & within_limits).alias("kept"),
        covered_fraction.alias("covered_fraction"),
        "longest_repeat",
        "repeated_spans",
    )
