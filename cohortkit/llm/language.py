"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position (binding). A text profile is the sum of its
trigram vectors (bundling), and a language prototype is the sum of its text profiles. A text is
assigned the language whose prototype has the highest cosine similarity. Training shuffles one
vector per task and language; prediction needs no shuffle.
"""

import hashlib
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import batch_udf, split_batches, struct_array
from cohortkit.llm.corpus import text_or_empty

UNDETERMINED_LANGUAGE = "und"
_BATCH_ROWS = 512
_TRIGRAM_CHUNK_SIZE = 1024
# Weights are rounded to integers so that sums do not depend on how the texts are batched.
_WEIGHT_SCALE = 8
_NORMALIZED_LENGTH = 1024


@dataclass(frozen=True)
class LanguagePrototypes:
    """The trained languages in sorted order, with one unit-norm row vector per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of the prototype vectors."""
        return self.vectors.shape[1]

    @property
    def chance_cosine(self) -> float:
        """Two standard deviations of the cosine similarity between unrelated profiles."""
        return 2 / math.sqrt(self.dimensions)


class _Trigrams(NamedTuple):
    """The distinct trigrams of each text, encoded as integers in base ``len(alphabet)``."""

    alphabet: np.ndarray
    text: np.ndarray
    trigram: np.ndarray
    weight: np.ndarray


def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's +1/-1 vector, derived from a hash so no script needs a lookup table."""
    digest = hashlib.shake_128(int(code_point).to_bytes(4, "big")).digest(
        math.ceil(dimensions / 8)
    )
    return (
        2
        * np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions).astype(
            np.int8
        )
        - 1
    )


def _extract_trigrams(texts: pa.Array) -> _Trigrams:
    """Extract the trigram centered on each letter, treating every non-letter as a space.

    Each trigram is weighted by the square root of its count so that repeated lines cannot dominate.
    """
    lowercased = [text.lower() for text in texts.to_pylist()]
    code_points = np.frombuffer(
        f" {' '.join(lowercased)} ".encode("utf-32-le"), np.uint32
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    letters = [
        cp for cp in distinct_code_points if unicodedata.category(chr(cp))[0] in "LM"
    ]
    base = len(letters) + 1
    code_point_to_digit = np.zeros(distinct_code_points[-1] + 1, np.int64)
    code_point_to_digit[letters] = np.arange(1, base)

    digits = code_point_to_digit[code_points]
    keys = np.repeat(
        np.arange(len(lowercased)), [len(text) + 1 for text in lowercased]
    )[:-1]
    for shifted_digits in (digits[:-2], digits[1:-1], digits[2:]):
        keys *= base
        keys += shifted_digits
    keys, counts = np.unique(keys[digits[1:-1] > 0], return_counts=True)
    weights = np.rint(_WEIGHT_SCALE * np.sqrt(counts))
    return _Trigrams(np.array([ord(" "), *letters]), *np.divmod(keys, base**3), weights)


def _sum_trigram_vectors(
    trigrams: _Trigrams, num_profiles: int, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of trigram vectors, grouped by ``trigrams.text``."""
    letter_vectors = np.stack(
        [letter_vector(cp, dimensions) for cp in trigrams.alphabet]
    )
    first_vectors = np.roll(letter_vectors, 2, axis=1)
    second_vectors = np.roll(letter_vectors, 1, axis=1)
    distinct_trigrams, column_indices = np.unique(trigrams.trigram, return_inverse=True)
    profiles = np.zeros((num_profiles, dimensions))
    for start in range(0, len(distinct_trigrams), _TRIGRAM_CHUNK_SIZE):
        chunk = distinct_trigrams[start : start + _TRIGRAM_CHUNK_SIZE]
        a, b, c = np.unravel_index(chunk, (len(letter_vectors),) * 3)
        trigram_vectors = (
            first_vectors[a] * second_vectors[b] * letter_vectors[c]
        ).astype(np.float32)
        in_chunk = (column_indices >= start) & (column_indices < start + len(chunk))
        flat_indices = (
            trigrams.text[in_chunk] * len(chunk) + column_indices[in_chunk] - start
        )
        weights = np.bincount(
            flat_indices, trigrams.weight[in_chunk], num_profiles * len(chunk)
        )
        profiles += (
            weights.reshape(num_profiles, -1).astype(np.float32) @ trigram_vectors
        )
    return profiles


def _sum_vectors_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's text profiles by language, scaling each text to the same norm."""
    sums = defaultdict(int)
    for batch in split_batches(batches, max_rows=_BATCH_ROWS):
        languages = batch["lang"].dictionary_encode()
        trigrams = _extract_trigrams(batch["text"])
        norms = np.sqrt(np.bincount(trigrams.text, trigrams.weight**2))
        trigrams_by_language = trigrams._replace(
            text=languages.indices.to_numpy()[trigrams.text],
            weight=np.rint(_NORMALIZED_LENGTH * trigrams.weight / norms[trigrams.text]),
        )
        profiles = _sum_trigram_vectors(
            trigrams_by_language, len(languages.dictionary), dimensions
        )
        for language, profile in zip(languages.dictionary.to_pylist(), profiles):
            sums[language] += profile.astype(np.int64)
    if sums:
        yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})


def train_language_prototypes(
    examples: DataFrame, dimensions: int = 2048
) -> LanguagePrototypes:
    """Train one prototype per ``lang`` from ``text``, ignoring rows that lack either value."""
    totals = (
        examples.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(
            partial(_sum_vectors_by_language, dimensions),
            "lang string, vector array<long>",
        )
        .select("lang", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    languages = np.array(totals["lang"].to_pylist()[::dimensions], object)
    vectors = totals["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    is_nonzero = norms > 0
    return LanguagePrototypes(
        tuple(languages[is_nonzero]), vectors[is_nonzero] / norms[is_nonzero, None]
    )


def _find_nearest_prototypes(
    prototypes: LanguagePrototypes, texts: pa.Array
) -> pa.StructArray:
    profiles = _sum_trigram_vectors(
        _extract_trigrams(texts), len(texts), prototypes.dimensions
    )
    norms = np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
    similarities = np.round(profiles @ prototypes.vectors.T / norms, 9)
    return struct_array(
        lang_pred=pa.array(prototypes.languages).take(similarities.argmax(axis=1)),
        score=similarities.max(axis=1).clip(0, 1),
    )


def _predict_language(prototypes: LanguagePrototypes) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not prototypes.languages:
        return undetermined
    predict_udf = batch_udf(
        partial(_find_nearest_prototypes, prototypes),
        "lang_pred string, score double",
        max_rows=_BATCH_ROWS,
    )
    return F.when(
        F.col("text").rlike(r"\p{L}"), predict_udf(text_or_empty())
    ).otherwise(undetermined)


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return ``doc_id``, predicted language ``lang_pred`` and cosine similarity ``score`` per row.

    Ties resolve to the first language in sorted order, and negative similarities are clipped to 0.
    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages. Each row is scored independently of its ID and without truncation.
    """
    return docs.select("doc_id", _predict_language(prototypes).alias("best")).select(
        "doc_id", "best.*"
    )


def filter_known_languages(
    docs: DataFrame, prototypes: LanguagePrototypes, min_score: float | None = None
) -> DataFrame:
    """Keep the rows of ``docs`` whose similarity to a trained language exceeds ``min_score``.

    The default threshold is chance-level similarity, which drops texts with no letters or in
    unknown scripts but keeps even very short prose.
    """
    threshold = prototypes.chance_cosine if min_score is None else min_score
    return docs.where(_predict_language(prototypes)["score"] > threshold)
