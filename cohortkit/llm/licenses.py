"""Detect license notices anywhere in a document with MinHash LSH, using only DataFrame functions.

1. Slide windows of word shingles over each document with 50% overlap. Narrow windows are used for
   short notices and wide windows for longer templates.
2. Join each window's MinHash bands to those of the templates. The number of bands is derived from
   the worst-case similarity between a template and the best window of a copy, which bounds the
   false negative rate at the configured miss probability.
3. Verify each candidate by checking that the text around the window contains enough of the
   template's shingles, compared as strings rather than hashes.

The search scans the corpus once and shuffles only the candidates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.corpus import document_key, text_or_empty
from cohortkit.llm.license_templates import (
    LICENSE_TEMPLATES,
    LICENSE_TERMS,
    LicenseTemplate,
)
from cohortkit.llm.windows import (
    tokenize_words,
    scan_in_blocks,
    split_into_segments,
    shingle_set,
    generate_array,
)
from cohortkit.sources.literals import create_literal_df
from cohortkit.sources.sizes import with_join_hint

# These words vary between copies of a notice and produce shingles common to any prose.
_STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "as",
    "in",
    "is",
    "it",
    "of",
    "or",
    "the",
    "this",
    "to",
)
# The shortest notices have three words and must still produce more than one shingle.
SHINGLE_WORDS = 2
NARROW_WINDOW, WIDE_WINDOW = 4, 12
_SEGMENT_WORDS = 100 * WIDE_WINDOW
_INDEX_ROW_BYTES = 32


@dataclass(frozen=True)
class LicenseScanRule:
    """Settings for LSH candidate retrieval and the containment threshold for a match."""

    min_containment: float = 0.85
    miss_probability: float = 1e-4
    rows_per_band: int = 2
    broadcast_bytes: int = 64 << 20

    def bands(self, similarity: float) -> int:
        """Return the band count needed to meet ``miss_probability`` at this Jaccard similarity."""
        band_collision_prob = min(
            similarity**self.rows_per_band, 1 - self.miss_probability
        )
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-band_collision_prob)
        )


def min_guaranteed_similarity(num_shingles: int, width: int) -> float:
    """Return a lower bound on the best window-to-template Jaccard similarity for any alignment."""
    overlap = min(num_shingles, width, (num_shingles + width // 2 + 1) // 2)
    return overlap / (min(num_shingles, width) + width - overlap)


def content_words(text: Column) -> Column:
    """Tokenize the text and remove stop words."""
    return F.filter(tokenize_words(text), lambda word: ~word.isin(*_STOP_WORDS))


def _shingle_hashes(start: Column) -> Column:
    words = F.col("words")
    return generate_array(
        F.size(words) - start - (SHINGLE_WORDS - 1),
        lambda offset: F.xxhash64(
            *(words[start + offset + i] for i in range(SHINGLE_WORDS))
        ),
    )


def _with_band_keys(
    windows_df: DataFrame, num_bands: int, rows_per_band: int
) -> DataFrame:
    """Explode each window into one row per LSH band, adding a ``band_key`` column.

    A window covers ``width`` shingles of ``hashes``, starting at offset ``at``. Windows that extend
    past the end are padded with the last shingle, which does not affect the MinHash.
    """
    shingle_cols = {
        f"member{i}": F.col("hashes")[F.least(F.col("at") + i, "last")]
        for i in range(WIDE_WINDOW)
    }

    def build_band_key(width: int) -> Column:
        def compute_minhash(row: int) -> Column:
            salted = (
                F.col(name).bitwiseXOR(F.col(f"seed{row}"))
                for name in [*shingle_cols][:width]
            )
            return F.least(*map(F.xxhash64, salted))

        return F.xxhash64(F.lit(width), *map(compute_minhash, range(rows_per_band)))

    def build_seeds(band: int) -> Column:
        rows = range(rows_per_band)
        return F.struct(
            *(F.xxhash64(F.lit(band), F.lit(row)).alias(f"seed{row}") for row in rows)
        )

    is_narrow = F.col("width") == NARROW_WINDOW
    band_key = F.when(is_narrow, build_band_key(NARROW_WINDOW)).otherwise(
        build_band_key(WIDE_WINDOW)
    )
    return (
        windows_df.withColumn("last", F.size("hashes") - 1)
        .withColumns(shingle_cols)
        .select("*", F.inline(F.array(*map(build_seeds, range(num_bands)))))
        .select(*windows_df.columns, band_key.alias("band_key"))
    )


def _scan(
    docs: DataFrame, templates_df: DataFrame, num_bands: int, rule: LicenseScanRule
) -> DataFrame:
    widths, max_template_words = templates_df.agg(
        F.collect_set("width"), F.max(F.size("words"))
    ).first()
    last_offset = F.greatest(F.size("hashes") - F.col("width"), F.lit(0))
    template_windows_df = templates_df.withColumn(
        "hashes", _shingle_hashes(F.lit(0))
    ).withColumn("at", F.explode(F.sequence(F.lit(0), last_offset)))
    index_df = (
        _with_band_keys(template_windows_df, num_bands, rule.rows_per_band)
        .select("band_key", "pattern", F.size("words").alias("reach"))
        .distinct()
    )

    margin = (max_template_words or 0) + WIDE_WINDOW
    last_start = F.least(F.size("hashes"), F.lit(_SEGMENT_WORDS)) - 1
    window_starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.shiftright("width", 1))
    )
    windows_df = (
        split_into_segments(
            docs, content_words(text_or_empty()), _SEGMENT_WORDS, margin
        )
        .withColumn("hashes", _shingle_hashes(F.col("lead")))
        .withColumn("width", F.explode(F.lit(sorted(widths) or [NARROW_WINDOW])))
        .withColumn("at", F.explode(window_starts))
    )
    context_start = F.expr("greatest(lead + at - reach, 0)")
    context_words = F.slice(
        "words", context_start + 1, F.expr("lead + at + width + reach") - context_start
    )
    candidates_df = (
        _with_band_keys(windows_df, num_bands, rule.rows_per_band)
        .join(F.broadcast(index_df), "band_key")
        .select("key", "pattern", F.concat_ws(" ", context_words).alias("passage"))
        .distinct()
    )

    matched_shingles = F.array_intersect(
        "shingles", shingle_set(F.col("words"), SHINGLE_WORDS)
    )
    template_shingles_df = templates_df.select(
        "pattern", "license", "terms", "shingles"
    )
    return (
        candidates_df.join(F.broadcast(template_shingles_df), "pattern")
        .withColumn("words", F.split("passage", " "))
        .groupBy("key", "license", "terms")
        .agg(F.max(F.size(matched_shingles) / F.size("shingles")).alias("containment"))
        .where(F.col("containment") >= rule.min_containment)
    )


def _match_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], rule: LicenseScanRule
) -> DataFrame:
    if unknown_terms := {template.terms for template in templates} - set(LICENSE_TERMS):
        raise ValueError(f"Unknown licence terms: {', '.join(sorted(unknown_terms))}")
    templates_df = create_literal_df(
        docs.sparkSession,
        [(template_id, *template) for template_id, template in enumerate(templates)],
        "pattern int, license string, terms string, text string",
    )
    width = F.when(2 * F.col("length") >= WIDE_WINDOW, WIDE_WINDOW).otherwise(
        NARROW_WINDOW
    )
    shingled_df = (
        templates_df.withColumn("words", content_words(text_or_empty()))
        .withColumn("shingles", shingle_set(F.col("words"), SHINGLE_WORDS))
        .withColumn("length", F.size("words") - (SHINGLE_WORDS - 1))
        .withColumn("width", width)
    )
    length_width_pairs = set(shingled_df.select("length", "width").collect())
    if any(length < 1 for length, _ in length_width_pairs):
        raise ValueError(
            f"A template needs at least {SHINGLE_WORDS} words that are not fillers"
        )
    num_bands = rule.bands(
        min(
            (min_guaranteed_similarity(*pair) for pair in length_width_pairs), default=1
        )
    )
    index_bytes = F.col("length").cast("long") * (num_bands * _INDEX_ROW_BYTES)
    sized_df = shingled_df.withColumn(
        "index_bytes", index_bytes + SHINGLE_WORDS * F.octet_length("text")
    )
    return scan_in_blocks(
        sized_df,
        rule.broadcast_bytes,
        lambda block_df: _scan(docs, block_df, num_bands, rule),
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    rule: LicenseScanRule = LicenseScanRule(),
) -> DataFrame:
    """Return one row per document and detected license: ``doc_id, license, terms, containment``.

    Matching ignores case, punctuation and line breaks. Null and empty texts produce no matches,
    duplicate rows and repeated notices are deduplicated, and a null ``doc_id`` is a valid key.
    """
    return _match_templates(docs, templates, rule).select(
        "key.doc_id", "license", "terms", "containment"
    )


def label_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    rule: LicenseScanRule = LicenseScanRule(),
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses`` and the most restrictive ``terms`` per input row.

    ``containment`` is the score of the best match. Documents with no match get an empty
    ``licenses`` array, ``terms`` of ``unknown`` and a containment of 0.
    """
    restrictiveness = F.array_position(F.lit(list(LICENSE_TERMS)), F.col("terms"))
    matches_df = (
        _match_templates(docs, templates, rule)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max_by("terms", restrictiveness).alias("terms"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs.select(document_key(docs).alias("key"))
        .join(with_join_hint(matches_df), "key", "left")
        .select(
            "key.doc_id",
            F.coalesce("licenses", F.array()).alias("licenses"),
            F.coalesce("terms", F.lit("unknown")).alias("terms"),
            F.zeroifnull("containment").alias("containment"),
        )
    )
