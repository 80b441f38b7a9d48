"""Document quality classification using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over transformed document-level statistics. High-quality text clusters tightly
while low-quality text is widely dispersed around it, so each class needs its own covariance. Covariances are
shrunk towards the pooled covariance and towards the identity. Their Cholesky factors are inverted once, so
computing a Mahalanobis distance takes a single matrix product.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fraglens.llm.arrays import (
    RaggedArray,
    mix64,
    offsets_to_row_indices,
    find_runs,
    hash_spans,
)
from fraglens.llm.texts import (
    CHAR_CLASS_TABLE,
    LOWER_CASE_TABLE,
    CharClass,
    to_char_codes,
    is_any_of,
    map_texts,
)
from fraglens.llm.training import MAX_TRAINING_DOCUMENTS, sample_labelled_documents
from fraglens.workspace import staging

QUALITY_THRESHOLD = 0.5
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case",
    "digits",
    "symbols",
    "sentence_ends",
    "short_words",
    "words_without_letters",
    "repeated_words",
    "stuttered_words",
    "repeated_trigrams",
)
# Smooth ratios with this pseudocount of neutral words, so that short texts don't produce extreme values.
PRIOR_WORDS = 10
CHARACTERS_PER_WORD = 6
SHORT_WORD_LENGTH = 3

# Cross-validation grids for shrinkage towards the pooled covariance and towards the identity, respectively.
POOLING_GRID = (0.0, 0.1, 0.5)
RIDGE_GRID = (0.01, 0.03, 0.1, 0.3)
N_FOLDS = 5


def compute_document_statistics(texts: RaggedArray) -> np.ndarray:
    """Compute one row of `STATISTICS` per text.

    Sizes are log-transformed, and ratios use the variance-stabilising arcsine square root transform.
    """
    chars = to_char_codes(texts)
    char_classes = CHAR_CLASS_TABLE.take(chars.values)
    words = find_runs(char_classes != CharClass.SPACE, chars.offsets)
    n_words = np.diff(words.offsets)
    word_lengths = words.ends - words.starts

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def arcsine_char_ratio(mask: np.ndarray) -> np.ndarray:
        return np.arcsin(
            np.sqrt(
                count_per_text(mask, chars.offsets)
                / (chars.lengths + PRIOR_WORDS * CHARACTERS_PER_WORD)
            )
        )

    def arcsine_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.arcsin(
            np.sqrt(count_per_text(mask, words.offsets) / (n_words + PRIOR_WORDS))
        )

    # Salt each hash with the row index so that words from different texts never count as duplicates.
    row_idx = offsets_to_row_indices(words.offsets)
    word_hashes = mix64(
        hash_spans(LOWER_CASE_TABLE.take(chars.values), words.starts, words.ends)
        + row_idx.view(np.uint64)
    )
    word_idx = np.arange(len(word_hashes)) - words.offsets[row_idx]
    lag1_hashes, lag2_hashes = (
        np.where(word_idx >= lag, np.roll(word_hashes, lag), 0) for lag in (1, 2)
    )
    letter_cumsum = np.append(
        0, np.cumsum(char_classes <= CharClass.UPPER, dtype=np.int32)
    )
    n_letters = letter_cumsum[words.ends] - letter_cumsum[words.starts]

    columns = {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log(
            (
                RaggedArray(word_lengths, words.offsets).sums()
                + PRIOR_WORDS * CHARACTERS_PER_WORD
            )
            / (n_words + PRIOR_WORDS)
        ),
        "log_words_per_line": np.log1p(
            n_words / (1 + count_per_text(chars.values == ord("\n"), chars.offsets))
        ),
        "upper_case": arcsine_char_ratio(char_classes == CharClass.UPPER),
        "digits": arcsine_char_ratio(char_classes == CharClass.DIGIT),
        "symbols": arcsine_char_ratio(
            (char_classes == CharClass.SYMBOL) & ~is_any_of(chars.values, ".,")
        ),
        "sentence_ends": arcsine_word_ratio(
            is_any_of(chars.values[words.ends - 1], ".!?")
        ),
        "short_words": arcsine_word_ratio(
            (n_letters > 0) & (word_lengths <= SHORT_WORD_LENGTH)
        ),
        "words_without_letters": arcsine_word_ratio(n_letters == 0),
        "repeated_words": arcsine_word_ratio(pd.Index(word_hashes).duplicated()),
        "stuttered_words": arcsine_word_ratio(word_hashes == lag1_hashes),
        "repeated_trigrams": arcsine_word_ratio(
            pd.Index(word_hashes + mix64(lag1_hashes + mix64(lag2_hashes))).duplicated()
        ),
    }
    return np.column_stack([columns[name] for name in STATISTICS])


class _Gaussian(NamedTuple):
    """`whitening` is the inverse of the covariance's Cholesky factor; `log_peak` includes the class prior."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return self.log_peak - 0.5 * (
            np.einsum("ij,kj->ik", features - self.mean, self.whitening) ** 2
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """A two-class QDA model, storing one Gaussian per class and the training range of each feature.

    Features are clipped to that range. Otherwise an extreme length alone would select the higher-variance class.
    """

    poor: _Gaussian
    good: _Gaussian
    lowest: np.ndarray | float = 0.0
    highest: np.ndarray | float = 0.0

    @classmethod
    def of(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, ridge: float
    ) -> Self:
        """Fit with the given shrinkage parameters. If either label is absent, the classes differ only in their priors."""
        n_rows, n_features = features.shape
        log_priors = np.log((np.bincount(labels, minlength=2) + 1) / (n_rows + 2))
        if len(set(labels)) < 2:
            return cls(
                *(
                    _Gaussian(
                        np.zeros(n_features), np.zeros((1, n_features)), log_prior
                    )
                    for log_prior in log_priors
                )
            )

        # The ridge target is the identity in standardized feature space. Constant features get unit variance.
        variances = features.var(axis=0)
        ridge_target = np.diag(np.where(variances > 1e-12, variances, 1.0))
        class_samples = [features[labels == label] for label in (0, 1)]
        covariances = [
            np.cov(samples, rowvar=False, bias=True) if len(samples) > 1 else 0
            for samples in class_samples
        ]
        pooled_cov = (
            sum(
                len(samples) * cov
                for samples, cov in zip(class_samples, covariances, strict=True)
            )
            / n_rows
        )

        gaussians = []
        for samples, cov, log_prior in zip(
            class_samples, covariances, log_priors, strict=True
        ):
            factor = np.linalg.cholesky(
                (1 - ridge) * ((1 - pooling) * cov + pooling * pooled_cov)
                + ridge * ridge_target
            )
            log_peak = log_prior - np.log(factor.diagonal()).sum()
            gaussians.append(
                _Gaussian(samples.mean(axis=0), np.linalg.inv(factor), log_peak)
            )
        return cls(*gaussians, features.min(axis=0), features.max(axis=0))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row."""
        clipped = np.clip(features, self.lowest, self.highest)
        return 0.5 + 0.5 * np.tanh(
            0.5 * (self.good.log_density(clipped) - self.poor.log_density(clipped))
        )


@staging()
def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit a quality model on at most `max_documents` labelled documents; see `sample_labelled_documents`.

    Shrinkage parameters are chosen to minimise the cross-validated squared error. If either label is absent, the
    model predicts the smoothed frequency of label 1 for every text, which is 0.5 when there are no labels.
    """
    features_col = map_texts("text", _statistics_as_lists, "array<double>").alias(
        "statistics"
    )
    sample = sample_labelled_documents(
        documents, labels, label_column, max_documents
    ).select("doc_id", "label", features_col)
    sample = sample.toArrow().sort_by("doc_id")
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    targets = sample["label"].to_numpy()
    folds = np.arange(len(sample)) % N_FOLDS

    def compute_cv_error(shrinkage_params: tuple[float, float]) -> float:
        scores = np.zeros(len(targets))
        for held_out in (folds == fold_idx for fold_idx in range(N_FOLDS)):
            model = QualityModel.of(
                features[~held_out], targets[~held_out], *shrinkage_params
            )
            scores[held_out] = model.scores(features[held_out])
        return ((scores - targets) ** 2).sum()

    return QualityModel.of(
        features, targets, *min(product(POOLING_GRID, RIDGE_GRID), key=compute_cv_error)
    )


def _statistics_as_lists(texts: RaggedArray) -> pa.Array:
    return RaggedArray(
        compute_document_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    ).to_lists()


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality_score`, the probability that the full `text` is high quality.

    Null texts and texts without words score 0. Each score depends only on the row's text, so duplicates get the
    same score. Empty input gives empty output, and other columns are preserved unchanged.
    """
    return documents.withColumn("quality_score", _quality_score_column(model))


def drop_poor_quality(
    documents: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows with a quality score of at least `threshold`, leaving their columns unchanged."""
    return documents.where(_quality_score_column(model) >= threshold)


def _quality_score_column(model: QualityModel) -> Column:
    return map_texts("text", partial(_score_texts, model), "double")


def _score_texts(model: QualityModel, texts: RaggedArray) -> pa.Array:
    features = compute_document_statistics(texts)
    return pa.array(
        np.where(
            features[:, STATISTICS.index("log_words")] > 0, model.scores(features), 0.0
        )
    )
