"""Classify document quality with regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over a few language-independent statistics. Prose forms a tight
cluster surrounded by low-quality text, so the decision boundary must be quadratic rather than
linear. Training aggregates per-class moments in Spark; scoring is a single pass with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gainsmith.llm.arrays import segment_sums, rebatch_by_text_size, slice_by_text_size
from gainsmith.llm.labels import sample_labelled_docs
from gainsmith.llm.words import Words, distinct_per_text, shingle_sets

STATISTIC_NAMES = (
    "words",
    "mean_word_bytes",
    "short_words",
    "capitals",
    "symbols",
    "stops",
    "exclamations",
    "words_without_letters",
    "stutters",
    "repeated_words",
    "repeated_triples",
)

_LOWER, _CAPITAL, _STOP, _EXCLAMATION, _SYMBOL = (1 << bit for bit in range(5))
_BYTE_CLASS_TABLE = np.zeros(256, np.uint8)
_BYTE_CLASS_TABLE[list(string.punctuation.encode())] = _SYMBOL
_BYTE_CLASS_TABLE[list(b".,;:?'\"-()")] = _STOP
_BYTE_CLASS_TABLE[list(b"!")] = _EXCLAMATION
_BYTE_CLASS_TABLE[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASS_TABLE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = _LOWER

# Smooth the statistics with a pseudocount of ordinary words so that short texts are not outliers.
_PRIOR_WORDS = 30
_PRIOR_WORD_BYTES = 5
_PRIOR_SHORT_WORD_SHARE = 0.35
_VARIANCE_FLOOR = 1e-6


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    offsets = words.offsets
    word_counts = words.counts
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_TABLE.tobytes()), np.uint8
    )
    smoothed_words = word_counts + _PRIOR_WORDS
    smoothed_bytes = (
        segment_sums(word_lengths, offsets) + _PRIOR_WORDS * _PRIOR_WORD_BYTES
    )

    special_positions = np.flatnonzero(byte_classes > _LOWER)
    special_classes = byte_classes[special_positions]
    special_offsets = np.searchsorted(special_positions, words.text_starts)
    repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    repeats_previous[offsets[:-1][word_counts > 0]] = False
    lacks_letters = (byte_classes[words.starts] | byte_classes[words.ends - 1]) & (
        _LOWER | _CAPITAL
    ) == 0
    distinct_trigrams = np.diff(shingle_sets(hashes, offsets, 3)[1])
    ratios = [
        (
            segment_sums(word_lengths <= 3, offsets)
            + _PRIOR_WORDS * _PRIOR_SHORT_WORD_SHARE
        )
        / smoothed_words,
        *(
            segment_sums(special_classes == byte_class, special_offsets)
            / smoothed_bytes
            for byte_class in (_CAPITAL, _SYMBOL, _STOP, _EXCLAMATION)
        ),
        segment_sums(lacks_letters, offsets) / smoothed_words,
        segment_sums(repeats_previous, offsets) / smoothed_words,
        (word_counts - np.diff(distinct_per_text(hashes, offsets)[1])) / smoothed_words,
        (np.maximum(word_counts - 2, word_counts > 0) - distinct_trigrams)
        / smoothed_words,
    ]
    return np.column_stack(
        [
            np.log(smoothed_words),
            np.log(smoothed_bytes / smoothed_words),
            *np.arcsin(np.sqrt(ratios)),
        ]
    )


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of features per full text, in the order of :data:`STATISTIC_NAMES`.

    To bring them closer to normal, sizes are log-transformed and ratios use the arcsine square root.
    """
    return np.vstack(
        [
            _compute_batch_statistics(texts[span])
            for span in slice_by_text_size(texts, 1 << 20)
        ]
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian, factorised once so a score costs one triangular product."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_prior: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Self:
        """Build a Gaussian from the Cholesky factorisation of its covariance matrix."""
        return cls(
            mean, np.linalg.inv(np.linalg.cholesky(covariance)), float(np.log(prior))
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_cholesky.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(np.diag(self.inverse_cholesky)).sum()
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary QDA classifier with one Gaussian per class."""

    junk: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> Self:
        """Fit the model from per-class sums of ``outer(z, z)``, where ``z = [1, *statistics]``.

        Following Friedman (1989), each class covariance is blended with the pooled covariance by
        ``pooling``, then shrunk towards a diagonal matrix by ``shrinkage``. That matrix holds the
        variances over all documents, so the result is invariant to feature scale.
        """
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        product_sums = moments[:, 1:, 1:]
        safe_counts = np.maximum(counts, 1)
        total_count = max(counts.sum(), 1)
        global_mean = sums.sum(axis=0) / total_count
        diagonal_cov = np.diag(
            np.diag(product_sums.sum(axis=0)) / total_count
            - global_mean**2
            + _VARIANCE_FLOOR
        )
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            return cls(
                *(Gaussian.of(global_mean, diagonal_cov, prior) for prior in priors)
            )
        means = sums / safe_counts[:, None]
        scatters = product_sums - means[:, :, None] * sums[:, None, :]
        class_covs = scatters / safe_counts[:, None, None]
        pooled_cov = scatters.sum(axis=0) / total_count
        regularised_covs = (1 - shrinkage) * (
            (1 - pooling) * class_covs + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        return cls(*map(Gaussian.of, means, regularised_covs, priors))

    @property
    def discriminates(self) -> bool:
        """Whether the class means differ, which requires both classes in the training data."""
        return not np.array_equal(self.junk.mean, self.good.mean)

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of statistics."""
        log_odds = self.good.log_density(statistics) - self.junk.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    pooling: float = 0.05,
    shrinkage: float = 0.15,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality``, using at most ``max_training_rows`` documents.

    Null labels and labels with no matching document are ignored. If either class is missing, the
    model scores every text as the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    moment_dim = len(STATISTIC_NAMES) + 1

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((2, moment_dim, moment_dim))
        for batch in rebatch_by_text_size(batches):
            features = np.column_stack(
                (np.ones(len(batch)), compute_document_statistics(batch["text"]))
            )
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                moments[label] += class_features.T @ class_features
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    training_docs = sample_labelled_docs(docs, labels, "quality", max_training_rows)
    partial_moments = training_docs.mapInArrow(
        compute_partial_moments, "cell long, value double"
    )
    moments = np.zeros((2, moment_dim, moment_dim))
    for flat_index, value in partial_moments.groupBy("cell").sum("value").collect():
        moments.flat[flat_index] = value
    return QualityModel.from_moments(moments, pooling, shrinkage)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return a column with the probability, from 0 to 1, that a text is of good quality.

    The score depends only on the text, so identical texts score the same regardless of ids or other
    columns. Null text is scored as an empty string, and texts are never truncated.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_document_statistics(texts)))

    return F.arrow_udf(score, "double")(text)
