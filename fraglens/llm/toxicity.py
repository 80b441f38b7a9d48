"""Toxicity classification by multiple-instance learning: the model scores sentences using only document labels.

A sentence's toxicity probability is a logistic function of its cues, the words and stems selected as features.
A document is toxic if any sentence is, so its score is the noisy-or of the sentence probabilities. Fitting this
score to the labels gives high weights to the few cues that explain the toxic documents, which in turn identify
the toxic sentences.

The noisy-or is computed by summing hazards, defined as `-log(1 - probability)`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, log

from fraglens.llm.arrays import (
    RaggedArray,
    Spans,
    offsets_to_row_indices,
    find_runs,
    hash_spans,
)
from fraglens.llm.texts import (
    CHAR_CLASS_TABLE,
    LOWER_CASE_TABLE,
    CharClass,
    blocks,
    to_char_codes,
    is_any_of,
    map_texts,
    make_struct_array,
    to_utf8_bytes,
)
from fraglens.llm.training import MAX_TRAINING_DOCUMENTS, sample_labelled_documents
from fraglens.workspace import materialize, staging

TOXICITY_THRESHOLD = 0.3
STEM_LENGTHS = (4, 6)
MAX_CUES = 4096
# Cue selection thresholds: the number of toxic documents, and the ratio of toxic to clean document frequency.
MIN_CUE_DOCUMENTS = 2
MIN_CUE_LIFT = 3.0
# A word is a high-confidence cue if its counts favour this precision over the base rate by this log Bayes factor.
CUE_PRECISION = 0.98
PROOF_LOG_ODDS = 10.0
# Prior toxicity probability of a sentence with one high-confidence cue. Two such cues reach the threshold.
PROVEN_CHANCE = 0.2

SENTENCE_BIAS = -9.0
L1_PENALTY = 1.0
N_STEPS = 400
STEP_SIZE = 0.15

# A feature hash modulo this value identifies its form: 0 for a whole word, otherwise the stem number.
_FORMS = 4
_RESULT_SCHEMA = (
    "score double, sentences array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: hashed `cues`, their `weights`, and `leak`, the baseline hazard of every document."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


class _TokenizedTexts(NamedTuple):
    """Sentence spans for a block of texts, plus each word's sentence index and `features` (word and stem hashes)."""

    text_offsets: np.ndarray
    sentences: Spans
    sentence_of_word: np.ndarray
    features: np.ndarray

    def hits(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of each cue occurrence."""
        cue_idx = pd.Index(cues).get_indexer(self.features.ravel())
        match_idx = np.flatnonzero(cue_idx >= 0)
        return (
            self.sentence_of_word[match_idx // self.features.shape[1]],
            cue_idx[match_idx],
        )


def _read(texts: RaggedArray) -> _TokenizedTexts:
    """Tokenize into sentences and alphanumeric words. Sentences end at a newline, or `.`, `!` or `?` before whitespace."""
    char_codes = to_char_codes(texts)
    char_classes = CHAR_CLASS_TABLE.take(char_codes.values)
    tokens = find_runs(char_classes != CharClass.SPACE, char_codes.offsets)
    is_sentence_start = np.zeros(len(tokens.starts) + 1, bool)
    is_sentence_start[1:] = is_any_of(char_codes.values[tokens.ends - 1], ".!?")
    is_sentence_start[
        np.searchsorted(tokens.starts, np.flatnonzero(char_codes.values == ord("\n")))
    ] = True
    is_sentence_start[tokens.offsets] = True
    boundaries = np.flatnonzero(is_sentence_start)
    sentences = Spans(
        tokens.starts[boundaries[:-1]],
        tokens.ends[boundaries[1:] - 1],
        np.searchsorted(boundaries, tokens.offsets),
    )

    lowercased = LOWER_CASE_TABLE.take(char_codes.values)
    words = find_runs(char_classes <= CharClass.DIGIT, char_codes.offsets)
    ends = [
        words.ends,
        *(np.minimum(words.ends, words.starts + length) for length in STEM_LENGTHS),
    ]
    features = [
        hash_spans(lowercased, words.starts, end).view(np.int64) * _FORMS + form
        for form, end in enumerate(ends)
    ]
    word_offsets = np.append(
        np.searchsorted(words.starts, sentences.starts), len(words.starts)
    )
    return _TokenizedTexts(
        char_codes.offsets,
        sentences,
        offsets_to_row_indices(word_offsets),
        np.stack(features, axis=1),
    )


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Convert summed cue weights to sentence hazards. Zero without cues, so length alone never makes a document toxic."""
    return np.logaddexp(0, SENTENCE_BIAS + weight_sums) - np.logaddexp(0, SENTENCE_BIAS)


@staging()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Train on the full texts of at most `max_documents` labelled documents; see `sample_labelled_documents`.

    Cue selection and matching run in Spark. Only the sparse occurrences are collected to the driver for fitting.
    If there are no toxic examples, the model scores every document 0.
    """
    sample_df = sample_labelled_documents(
        documents, labels, label_column, max_documents
    )
    train_df = materialize(sample_df.withColumn("text", to_utf8_bytes("text")))
    n_toxic, n_clean = train_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not n_toxic:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0)

    toxic_count = col("toxic")
    clean_count = col("clean")
    lift = (toxic_count / n_toxic) / ((clean_count + 0.5) / (n_clean + 1))
    cue_stats = (
        train_df.mapInArrow(
            _count_features, "feature bigint, context bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(
            count_distinct("context").alias("toxic"), F.sum(clean_count).alias("clean")
        )
        .where((toxic_count >= MIN_CUE_DOCUMENTS) & (lift >= MIN_CUE_LIFT))
        .orderBy(desc(toxic_count * log(lift)), "feature")
        .limit(MAX_CUES)
        .toArrow()
        .to_pandas()
    )
    cues = cue_stats["feature"].to_numpy()
    matches_df = train_df.mapInArrow(
        partial(_find_cues, cues),
        "doc_id bigint, label int, sentence bigint, cue bigint",
    )
    weights, leak = _fit_noisy_or(
        matches_df.toArrow().to_pandas(), cue_stats, n_toxic, n_clean
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _TokenizedTexts]]:
    for batch in batches:
        for row_slice in blocks(RaggedArray.from_binary(batch["text"]).offsets):
            yield batch[row_slice], _read(
                RaggedArray.from_binary(batch["text"][row_slice])
            )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per block, each feature's `clean` document count and its first `context` in each toxic document.

    A context is a hash of the two neighbouring words. Duplicate documents share it, so they are counted once.
    """
    for examples, tokenized in _tokenize_batches(batches):
        n_forms = tokenized.features.shape[1]
        word_hashes = tokenized.features[:, 0]
        feature_idx, features = pd.factorize(tokenized.features.ravel())
        row_idx = np.repeat(
            offsets_to_row_indices(tokenized.sentences.offsets)[
                tokenized.sentence_of_word
            ],
            n_forms,
        )
        first_occurrences = np.flatnonzero(
            ~pd.Index(feature_idx * len(examples) + row_idx).duplicated()
        )
        is_toxic = examples["label"].to_numpy()[row_idx[first_occurrences]] == 1

        clean_counts = np.bincount(
            feature_idx[first_occurrences[~is_toxic]], minlength=len(features)
        )
        yield pa.record_batch(
            {
                "feature": features,
                "context": pa.nulls(len(features), pa.int64()),
                "clean": clean_counts,
            }
        )
        word_idx = first_occurrences[is_toxic] // n_forms
        toxic_features = features[feature_idx[first_occurrences[is_toxic]]]
        context = (
            3 * np.roll(word_hashes, 1)[word_idx] + np.roll(word_hashes, -1)[word_idx]
        )
        yield pa.record_batch(
            {
                "feature": toxic_features,
                "context": context,
                "clean": np.zeros_like(word_idx),
            }
        )


def _find_cues(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples, tokenized in _tokenize_batches(batches):
        sentence_idx, cue_idx = tokenized.hits(cues)
        row_idx = offsets_to_row_indices(tokenized.sentences.offsets)[sentence_idx]
        yield pa.record_batch(
            {
                "doc_id": examples["doc_id"].take(row_idx).cast(pa.int64()),
                "label": examples["label"].take(row_idx),
                "sentence": sentence_idx - tokenized.sentences.offsets[row_idx],
                "cue": cue_idx,
            }
        )


def _fit_noisy_or(
    matches: pd.DataFrame, cues: pd.DataFrame, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak by maximizing the L1-regularized likelihood with Adam.

    Each weight is initialized as if its cue were the only one, and the penalty shrinks redundant cues toward zero.
    High-confidence words are regularized toward a positive prior instead, because toxic words co-occur in varying
    combinations and would otherwise be explained away.
    """
    toxic_counts = cues["toxic"].to_numpy()
    clean_counts = cues["clean"].to_numpy()
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    initial_weights = (
        np.clip(np.log(toxic_counts / (clean_counts + 1)), SENTENCE_BIAS, 1.0)
        - SENTENCE_BIAS
    )
    log_bayes_factor = toxic_counts * np.log(
        CUE_PRECISION / base_rate
    ) + clean_counts * np.log((1 - CUE_PRECISION) / (1 - base_rate))
    is_high_confidence = (log_bayes_factor >= PROOF_LOG_ODDS) & (
        cues["feature"] % _FORMS == 0
    )
    prior_weights = np.where(
        is_high_confidence,
        np.log(PROVEN_CHANCE / (1 - PROVEN_CHANCE)) - SENTENCE_BIAS,
        0.0,
    )

    matches = matches.sort_values(["doc_id", "sentence", "cue"])
    cue_idx = matches["cue"].to_numpy()
    sentence_idx = matches.groupby(["doc_id", "sentence"]).ngroup().to_numpy()
    doc_idx = pd.factorize(matches.drop_duplicates(["doc_id", "sentence"])["doc_id"])[0]
    is_toxic = matches.drop_duplicates("doc_id")["label"].to_numpy() == 1
    toxic_without_cues = n_toxic - is_toxic.sum()
    clean_without_cues = n_clean - (~is_toxic).sum()

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        """Return the gradient of the loss with respect to the weights, followed by `log(leak)`."""
        weight_sums = np.bincount(sentence_idx, weights[cue_idx])
        hazard = leak + np.bincount(doc_idx, _compute_hazards(weight_sums))
        grad_hazard = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        grad_weight_sums = grad_hazard[doc_idx] / (
            1 + np.exp(-SENTENCE_BIAS - weight_sums)
        )
        grad_leak = (
            grad_hazard.sum() + clean_without_cues - toxic_without_cues / np.expm1(leak)
        )
        grad_penalty = L1_PENALTY * np.where(weights >= prior_weights, 1.0, -1.0)
        return np.append(
            np.bincount(cue_idx, grad_weight_sums[sentence_idx], len(weights))
            + grad_penalty,
            grad_leak * leak,
        )

    params = np.append(initial_weights, np.log(0.01))
    lower_bounds = np.append(
        np.zeros(len(initial_weights)), -np.log(10.0 * (n_toxic + n_clean))
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, N_STEPS + 1):
        grad = compute_gradient(params[:-1], np.exp(params[-1]))
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(
            params - STEP_SIZE * (1 - step / N_STEPS) * direction, lower_bounds
        )
        # Cap the leak below the threshold so that every rejected document has at least one flagged sentence.
        params[-1] = min(params[-1], np.log(TOXICITY_THRESHOLD / 2))
    return params[:-1], float(np.exp(params[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add or replace `toxicity`, a struct with a `score` from 0 to 1 for the full `text` and its flagged `sentences`.

    Sentences that reach `threshold` are flagged. If only the document score reaches it, the highest-scoring ones
    are flagged instead. Each has a `score` and zero-based `start` and `end` character offsets. Null or empty text
    gets the model's minimum score and no sentences. Scores depend only on each row's text, so duplicates score the
    same and empty input gives empty output. Other columns pass through unchanged.
    """
    return documents.withColumn(
        "toxicity",
        map_texts("text", partial(_score_texts, model, threshold), _RESULT_SCHEMA),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return documents.where(
        map_texts("text", partial(_score_texts, model, threshold), _RESULT_SCHEMA)[
            "score"
        ]
        < threshold
    )


def _score_texts(
    model: ToxicityModel, threshold: float, texts: RaggedArray
) -> pa.Array:
    tokenized = _read(texts)
    starts, ends, offsets = tokenized.sentences
    sentence_idx, cue_idx = tokenized.hits(model.cues)
    hazards = _compute_hazards(
        np.bincount(sentence_idx, model.weights[cue_idx], len(starts))
    )
    row_idx = offsets_to_row_indices(offsets)
    doc_scores = -np.expm1(-model.leak - RaggedArray(hazards, offsets).sums(float))
    sentence_scores = -np.expm1(-hazards)

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, row_idx, sentence_scores)
    flagged_idx = np.flatnonzero(
        (doc_scores[row_idx] >= threshold)
        & (sentence_scores >= np.minimum(max_scores[row_idx], threshold))
        & (sentence_scores > 0)
    )
    start, end = (
        (positions[flagged_idx] - tokenized.text_offsets[row_idx[flagged_idx]]).astype(
            np.int32
        )
        for positions in (starts, ends)
    )
    spans = make_struct_array(start=start, end=end, score=sentence_scores[flagged_idx])
    span_offsets = np.searchsorted(flagged_idx, offsets)
    return make_struct_array(
        score=doc_scores,
        sentences=pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
    )
