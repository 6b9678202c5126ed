"""Score documents for toxicity using fuzzy lexicon matching and context features.

The lexicon is seeded with a few common insults and learns corpus-specific terms and stems from
labelled documents. Each hit is weighted by its context: lower in quotations or reported speech,
higher when it addresses the reader. A small logistic regression model converts a document's hits
into a score. Scoring requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import batch_udf, flatten, struct_array
from cohortkit.llm.corpus import checkpoint_to_storage, text_or_empty
from cohortkit.llm.lexicon import MAX_TERM_LETTERS, STEM_WILDCARD, Lexicon
from cohortkit.sources.sizes import with_join_hint

DEFAULT_THRESHOLD = 0.7

# Common English insults. Labelled data can extend or override this list.
SEED_TERMS = dict.fromkeys(
    "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron scum stupid".split(),
    1.0,
)
# Context cues: words before a term that signal reported speech, and nearby second-person words.
_REPORTED_SPEECH_WORDS = (
    "called calling insult phrase quote quoted said says slur term word wrote".split()
)
_SECOND_PERSON_WORDS = "u ur you your yours yourself".split()
_QUOTE_MARKS = '"“”„«»'

_TOKEN_PATTERN = rf"[@$]?[\p{{L}}\p{{M}}\p{{N}}]++(?:[@$*!]{{1,2}}[\p{{L}}\p{{N}}]++)*+|[{_QUOTE_MARKS}]"
# Window sizes in tokens for context cues, quotation marks and separately scored passages, followed
# by the text length used to normalise hit density.
_CUE_WORDS = 4
_QUOTATION_WORDS = 40
_PASSAGE_WORDS = 100
_DENSITY_WORDS = 200
_BATCH_BYTES = 6 << 20
_STEM_LENGTHS = range(4, 13)
_LABEL_ROW_BYTES = 32

# Default weights, used without labels. Fitting starts from them and stays close if labels are few.
_PRIOR_WEIGHTS = {
    "bias": -4.0,
    "abuse": 2.0,
    "misspelled": 1.5,
    "peak": 3.0,
    "quoted": 0.3,
    "brevity": 0.5,
}
_FEATURE_NAMES = list(_PRIOR_WEIGHTS)[1:]


@dataclass(frozen=True)
class TrainingConfig:
    """Training size limits and thresholds for adding a word to the lexicon.

    Up to ``examples_per_class`` documents per class (toxic and clean) are sampled by id hash. A
    term must be at least ``min_ratio`` times as frequent in toxic documents, with a log-likelihood
    ratio of at least ``min_evidence``. The model keeps the top ``max_terms`` terms and up to
    ``max_terms`` allowlisted words.
    """

    examples_per_class: int = 10_000
    min_ratio: float = 10.0
    min_evidence: float = 8.0
    max_terms: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of false-positive matches (``innocent``) and the feature weights."""

    lexicon: Lexicon = Lexicon(SEED_TERMS)
    innocent: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.values())


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_TOKEN_PATTERN), 0)


def _compute_feature_batch(
    model: ToxicityModel, token_lists: pa.ListArray
) -> pa.StructArray:
    """Compute each document's features from its lexicon hits and their context windows."""
    tokens, doc_index = flatten(token_lists)
    encoded = pc.dictionary_encode(tokens)
    vocabulary = encoded.dictionary
    token_ids = encoded.indices.to_numpy()

    def build_vocabulary_mask(words) -> np.ndarray:
        mask = pc.is_in(vocabulary, pa.array(list(words), pa.string()))
        return mask.to_numpy(zero_copy_only=False)

    term_weights, edit_distances = model.lexicon.match(
        vocabulary.to_numpy(zero_copy_only=False)
    )
    hits = np.flatnonzero(
        ((term_weights > 0) & ~build_vocabulary_mask(model.innocent))[token_ids]
    )
    doc_starts = np.searchsorted(doc_index, doc_index[hits])
    doc_ends = np.searchsorted(doc_index, doc_index[hits], "right")

    def count_in_window(positions: np.ndarray, before: int, after: int) -> np.ndarray:
        """Count the sorted ``positions`` in each hit's window, clipped to the hit's document."""
        window = np.maximum(hits - before, doc_starts), np.minimum(
            hits + after + 1, doc_ends
        )
        return np.searchsorted(positions, window[1]) - np.searchsorted(
            positions, window[0]
        )

    quote_marks, reported_speech_cues, second_person_cues = (
        np.flatnonzero(build_vocabulary_mask(words)[token_ids])
        for words in (_QUOTE_MARKS, _REPORTED_SPEECH_WORDS, _SECOND_PERSON_WORDS)
    )
    has_open_quote = count_in_window(quote_marks, len(tokens), 0) % 2 == 1
    is_between_quotes = (count_in_window(quote_marks, _QUOTATION_WORDS, 0) > 0) & (
        count_in_window(quote_marks, 0, _QUOTATION_WORDS) > 0
    )
    mention_discount = np.where(
        has_open_quote & is_between_quotes,
        0.9,
        0.6 * (count_in_window(reported_speech_cues, _CUE_WORDS, 0) > 0),
    )
    second_person_boost = np.where(
        count_in_window(second_person_cues, _CUE_WORDS, _CUE_WORDS) > 0, 1.5, 1.0
    )
    hit_weights = term_weights[token_ids[hits]]
    is_exact = edit_distances[token_ids[hits]] == 0
    abuse_scores = hit_weights * (1 - mention_discount) * second_person_boost

    cumulative_abuse = np.append(
        0, np.cumsum(np.where(is_exact, abuse_scores, abuse_scores / 2))
    )
    passage_ends = np.arange(len(hits)) + count_in_window(hits, 0, _PASSAGE_WORDS)
    peak_scores = np.zeros(len(token_lists))
    np.maximum.at(
        peak_scores,
        doc_index[hits],
        cumulative_abuse[passage_ends] - cumulative_abuse[:-1],
    )

    doc_lengths = token_lists.value_lengths().to_numpy()

    def compute_density(values: np.ndarray) -> np.ndarray:
        totals = np.bincount(doc_index[hits], values, len(token_lists))
        return np.log1p(totals / (1 + doc_lengths / _DENSITY_WORDS))

    return struct_array(
        abuse=compute_density(abuse_scores * is_exact),
        misspelled=compute_density(abuse_scores * ~is_exact),
        peak=np.log1p(peak_scores.round(6)),
        quoted=compute_density(hit_weights * mention_discount),
        brevity=1 / (1 + doc_lengths / _PASSAGE_WORDS),
    )


def _extract_features(model: ToxicityModel, tokens: Column) -> Column:
    schema = ", ".join(f"{name} double" for name in _FEATURE_NAMES)
    return batch_udf(partial(_compute_feature_batch, model), schema, _BATCH_BYTES)(
        tokens
    )


def _toxicity_score(model: ToxicityModel) -> Column:
    features = _extract_features(model, _tokenize())
    bias, *weights = model.weights
    logit = sum(
        (features[name] * weight for name, weight in zip(_FEATURE_NAMES, weights)),
        F.lit(bias),
    )
    return F.round(1 / (1 + F.exp(-logit)), 6)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for sampled documents. Conflicting labels resolve to toxic."""
    deduplicated_df = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean_df, toxic_df = (
        deduplicated_df.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    sampled_df = with_join_hint(
        checkpoint_to_storage(clean_df.union(toxic_df)),
        (1 << 20) + 2 * examples_per_class * _LABEL_ROW_BYTES,
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_df, "doc_id")
        .distinct()
        .drop("doc_id")
    )


def _count_word_contexts(examples_df: DataFrame) -> DataFrame:
    """Count each word's distinct (previous, next) word contexts in ``toxic`` and ``clean`` texts.

    Counting contexts rather than occurrences means a heavily duplicated passage counts only once.
    """
    previous_words = F.concat(F.array(F.lit("")), "word").alias("before")
    next_words = F.slice("word", 2, F.size("word")).alias("after")
    return (
        examples_df.select("toxic", _tokenize().alias("word"))
        .select("toxic", F.inline(F.arrays_zip("word", previous_words, next_words)))
        .where(F.length("word") <= MAX_TERM_LETTERS)
        .select("word", "toxic", F.hash("before", "after"))
        .distinct()
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )


def _count_stem_contexts(words_df: DataFrame) -> DataFrame:
    """Sum word context counts by stem, excluding each stem's most toxic next-letter group.

    A stem therefore needs evidence from words that diverge immediately after it, and cannot
    qualify through a single longer stem or word.
    """
    stem_length = F.explode(F.lit(list(_STEM_LENGTHS)))
    most_toxic_group = F.max(F.struct("toxic", "clean"))
    return (
        words_df.withColumn("letters", stem_length)
        .where("letters <= length(word)")
        .groupBy(
            F.expr("left(word, letters) AS stem"),
            F.expr("substr(word, letters + 1, 1)"),
        )
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .groupBy(F.concat("stem", F.lit(STEM_WILDCARD)).alias("word"))
        .agg(
            *(
                (F.sum(name) - most_toxic_group[name]).alias(name)
                for name in ("toxic", "clean")
            )
        )
    )


def _train_lexicon(
    examples_df: DataFrame, seed_terms: Mapping[str, float], config: TrainingConfig
) -> ToxicityModel:
    counts_df = checkpoint_to_storage(_count_word_contexts(examples_df))
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (toxic_total and clean_total):
        return ToxicityModel(Lexicon(seed_terms))

    def compute_llr_term(count_col: str, class_total: int) -> Column:
        expected = F.expr("toxic + clean") * (class_total / (toxic_total + clean_total))
        return F.zeroifnull(F.col(count_col) * F.log(F.try_divide(count_col, expected)))

    frequency_ratio = F.expr("toxic / (clean + 0.5D)") * (clean_total / toxic_total)
    log_likelihood_ratio = compute_llr_term("toxic", toxic_total) + compute_llr_term(
        "clean", clean_total
    )
    words_df = counts_df.where(F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
    terms_df = (
        words_df.unionByName(_count_stem_contexts(words_df))
        .where(
            (frequency_ratio >= config.min_ratio)
            & (log_likelihood_ratio >= config.min_evidence)
        )
        .orderBy(log_likelihood_ratio.desc(), "word")
        .limit(config.max_terms)
        .select("word", F.least(F.log10(frequency_ratio) / 2, F.lit(1.0)))
    )
    lexicon = Lexicon({**dict(terms_df.collect()), **seed_terms})

    def matches_lexicon(words: pa.Array) -> pa.Array:
        return pa.array(lexicon.match(words.to_numpy(zero_copy_only=False))[0] > 0)

    # Words seen only once are not allowlisted, so the fit reflects false positives on unseen words.
    allowlist_df = (
        counts_df.where(
            (F.col("clean") > 1) & (frequency_ratio < config.min_ratio**0.5)
        )
        .where(batch_udf(matches_lexicon, "boolean")("word"))
        .orderBy(F.desc("clean"), "word")
        .limit(config.max_terms)
    )
    return ToxicityModel(lexicon, tuple(row["word"] for row in allowlist_df.collect()))


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression using Newton's method.

    The prior is a unit-variance Gaussian centred on the default weights.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    weights = prior = np.array(list(_PRIOR_WEIGHTS.values()))

    def compute_loss(candidate_weights: np.ndarray) -> float:
        log_loss = np.logaddexp(
            0, (1 - 2 * labels) * (design_matrix @ candidate_weights)
        )
        return log_loss.sum() + ((candidate_weights - prior) ** 2).sum() / 2

    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + weights - prior
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            return tuple(weights.round(5).tolist())
    raise ArithmeticError("The toxicity weights did not converge")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Mapping[str, float] = SEED_TERMS,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Learn lexicon terms, an allowlist and feature weights from labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are
    ignored. If there are no labels, returns the default model with ``seed_terms``.
    """
    examples_df = checkpoint_to_storage(
        _sample_training_examples(docs, labels, config.examples_per_class)
    )
    model = _train_lexicon(examples_df, seed_terms, config)
    features_df = examples_df.select(
        "toxic", _extract_features(model, _tokenize()).alias("features")
    )
    table = features_df.select("toxic", "features.*").toArrow()
    features = np.column_stack([table[name].to_numpy() for name in _FEATURE_NAMES])
    return replace(model, weights=_fit_weights(features, table["toxic"].to_numpy()))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and a ``predicted`` label for each input row.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Null and empty texts
    have no hits and score low. Each row is scored independently and in full, regardless of its id
    or length, and a long text's score also reflects its most toxic passage.
    """
    scored_df = docs.select("doc_id", _toxicity_score(model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.where(_toxicity_score(model) < threshold)
