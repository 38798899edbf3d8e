"""Classify documents as prose or junk using regularised quadratic discriminant analysis on document-level features.

Each class is modelled as a Gaussian with its own covariance, because prose forms a tight cluster in feature space
while junk is scattered around it in every direction (Friedman, "Regularized discriminant analysis", 1989).
"""

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.llm.documents import sample_labelled_docs, sanitize_text
from pledgelake.sources.task_files import ship_library

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 100_000

_CHARACTER_KINDS = _SPACE, _CAPITAL, _LETTER, _DIGIT, _STOP, _SYMBOL = range(6)
# Punctuation that separates clauses and sentences.
_PUNCTUATION = ".,;:?。、，"
# Prevents a singular covariance matrix when a feature is constant in the training data.
_MIN_VARIANCE = 1e-4


def text_statistics(text: str) -> list[float]:
    """Compute a text's features, transforming sizes (log) and ratios (arcsine square root) to be closer to normal."""
    char_kinds = _character_kinds()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    char_counts = np.bincount(char_kinds, minlength=len(_CHARACTER_KINDS)).tolist()
    n_visible = len(text) - char_counts[_SPACE]
    words = text.lower().split()
    lines = [line for line in text.split("\n") if line]
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    sizes = {
        "words": (len(words), 1),
        "word length": (n_visible, len(words)),
        "line length": (len(words), len(lines)),
    }
    ratios = {
        "capitals": (
            char_counts[_CAPITAL],
            char_counts[_CAPITAL] + char_counts[_LETTER],
        ),
        "digits": (char_counts[_DIGIT], n_visible),
        "symbols": (char_counts[_SYMBOL], n_visible),
        "stops": (min(char_counts[_STOP], len(words)), len(words)),
        "distinct words": (len(word_counts), len(words)),
        "repeats of the commonest word": (
            max(word_counts.values(), default=1) - 1,
            len(words),
        ),
        "doubled words": (sum(map(eq, words, words[1:])), len(words)),
        "repeated triples": (
            n_trigrams - len(set(map(hash, zip(words, words[1:], words[2:])))),
            n_trigrams,
        ),
        "short words": (
            sum(
                n
                for word, n in word_counts.items()
                if len(word) <= 3 and word.isalpha()
            ),
            len(words),
        ),
        "repeated lines": (len(lines) - len(set(lines)), len(lines)),
    }
    return [
        *(math.log1p(total / max(count, 1)) for total, count in sizes.values()),
        *(
            math.asin(math.sqrt(count / max(total, 1)))
            for count, total in ratios.values()
        ),
    ]


@dataclass(frozen=True)
class Gaussian:
    """The parameters of one class: its prior, its mean, and the lower Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.cholesky).T

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, omitting the constant common to all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self._whitening).sum(
            axis=1
        )
        return (
            math.log(self.prior)
            - np.log(np.diag(self.cholesky)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The junk and prose distributions, with covariances factorised once at training time."""

    junk: Gaussian
    prose: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of prose for each row of features."""
        return np.exp(
            -np.logaddexp(
                0, self.junk.log_density(features) - self.prose.log_density(features)
            )
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the model to the documents whose ``doc_id`` has a ``quality`` in ``labels``: 0 for junk, 1 for prose.

    At most ``max_training_rows`` labelled ids are used. Each class covariance is blended with the pooled within-class
    covariance (weight ``pooling``), then shrunk towards the diagonal of overall feature variances (weight
    ``shrinkage``). A class with no examples uses the other's mean and covariance, so predictions depend only on the
    priors. With no labels at all, every score is 0.5.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling and shrinkage are shares, and shrinkage must be above 0"
        )
    ship_library(docs.sparkSession)
    moments = _class_moments(
        sample_labelled_docs(docs, labels, "quality", max_training_rows)
    )
    n_examples, _, total_cov = _summarize_moments(moments.sum(axis=0))
    class_stats = [
        _summarize_moments(matrix if matrix[0, 0] else moments.sum(axis=0))
        for matrix in moments
    ]
    priors = (moments[:, 0, 0] + 1) / (n_examples + 2)
    pooled_cov = sum(prior * cov for prior, (_, _, cov) in zip(priors, class_stats))
    diagonal_cov = np.diag(np.diag(total_cov) + _MIN_VARIANCE)

    def factorize(cov: np.ndarray) -> np.ndarray:
        blended_cov = (1 - pooling) * cov + pooling * pooled_cov
        return np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        )

    return QualityModel(
        *(
            Gaussian(prior, mean, factorize(cov))
            for prior, (_, mean, cov) in zip(priors, class_stats)
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (probability of prose) and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts are scored normally, with all features equal to 0.
    """
    scored = docs.select("doc_id", _quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows that ``score_quality`` classifies as prose."""
    return docs.filter(_quality_score(docs, model) >= threshold)


def _quality_score(docs: DataFrame, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def quality_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(_batch_text_statistics(texts)))

    ship_library(docs.sparkSession)
    return quality_udf(sanitize_text())


def _batch_text_statistics(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(text.as_py()) for text in texts])


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of ``[1, *features]`` per class, giving the count, sums and sums of products."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = np.insert(
                _batch_text_statistics(batch["text"]), 0, 1.0, axis=1
            )
            is_prose = batch["label"].to_numpy() > 0
            sums = np.ravel(
                [
                    rows.T @ rows
                    for rows in (design_matrix[~is_prose], design_matrix[is_prose])
                ]
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums})

    n_columns = len(text_statistics("")) + 1
    moments = np.zeros((2, n_columns, n_columns))
    partial_moments = examples.mapInArrow(
        compute_partial_moments, "cell bigint, value double"
    )
    for cell, total in partial_moments.groupBy("cell").sum("value").collect():
        moments.flat[cell] = total
    return moments


def _summarize_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Derive the count, mean and covariance from a moment matrix."""
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return moments[0, 0], mean, averages[1:, 1:] - np.outer(mean, mean)


@cache
def _character_kinds() -> np.ndarray:
    """Build a lookup table from Unicode code point to character kind."""

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return _CAPITAL if category == "Lu" else _LETTER
        if category[0] == "N":
            return _DIGIT
        return (
            _SPACE
            if character.isspace()
            else _STOP if character in _PUNCTUATION else _SYMBOL
        )

    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8)
