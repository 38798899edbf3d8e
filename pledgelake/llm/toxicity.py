"""Grade the toxicity of a text using ordinal regression on its words and word stems.

Features are binary and not normalised by text length, because an insult is no less severe in a long document. An
*insult* is a term that occurs almost exclusively in toxic examples. An extra indicator feature marks texts with any
insult, which lets the first insult carry more weight than subsequent ones.

Training *examples* are rows of ``text`` and an integer ``label``, as returned by ``sample_labelled_docs``, where 0 is
non-toxic and higher is more severe. Training scans them several times, so materialize them first.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.choices import constant_array
from pledgelake.llm.documents import split_batch, sanitize_text
from pledgelake.llm.ordinal import Examples, fit_cumulative_link
from pledgelake.sources.task_files import ship_library

MAX_TRAINING_ROWS = 50_000
MAX_TERMS = 4096
# Critical value of the likelihood-ratio test for selecting a term, at a p-value of about 1e-5.
MIN_EVIDENCE = 19.5
INSULT_SHARE = 0.9
STEM_LENGTHS = (5, 7)

_WORD = re.compile(r"\w+")
_STEM_MARKER = "-"
_SLICE_BYTES = 4 << 20


def extract_terms(text: str) -> set[str]:
    """Return a text's distinct lowercased words and their prefix stems, which let inflected forms share a feature."""
    words = set(_WORD.findall(text.lower()))
    return words.union(
        word[:length] + _STEM_MARKER
        for length in STEM_LENGTHS
        for word in words
        if len(word) > length
    )


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model over the ``terms`` returned by ``select_terms``.

    ``weights`` has one entry per term, followed by one for the insult indicator. ``grades`` is in ascending order, and
    ``thresholds`` holds the score cutoffs between consecutive grades.
    """

    terms: Mapping[str, float]
    weights: Sequence[float]
    grades: Sequence[int]
    thresholds: Sequence[float]


def select_terms(
    examples: DataFrame, max_terms: int = MAX_TERMS, min_evidence: float = MIN_EVIDENCE
) -> dict[str, float]:
    """Select the terms most significantly overrepresented in toxic examples, using a likelihood-ratio test.

    Each term maps to the fraction of the examples containing it that are toxic.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, "text", _SLICE_BYTES):
                terms = pa.array(
                    (list(extract_terms(text.as_py())) for text in part["text"]),
                    pa.list_(pa.string()),
                )
                exploded = pa.table(
                    {
                        "term": terms.values,
                        "toxic": part["toxic"].take(pc.list_parent_indices(terms)),
                    }
                )
                totals = exploded.group_by("term", use_threads=False).aggregate(
                    [("toxic", "sum"), ("toxic", "count")]
                )
                yield from totals.to_batches()

    ship_library(examples.sparkSession)
    flagged = examples.select(
        "text", (F.col("label") > 0).cast("bigint").alias("toxic")
    )
    n_docs, n_toxic = flagged.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_docs:
        return {}
    counts = flagged.mapInArrow(
        count_terms, "term string, toxic_sum bigint, toxic_count bigint"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("toxic_sum").alias("toxic"), F.sum("toxic_count").alias("uses")
    )

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0.0)
            for n in (positives, total - positives)
        )

    toxic_freq = F.col("toxic")
    doc_freq = F.col("uses")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_docs - doc_freq
    )
    lr_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_docs))
    )
    significant = counts.filter(
        (toxic_freq / doc_freq > n_toxic / n_docs) & (lr_statistic >= min_evidence)
    )
    return {
        row.term: row.toxic / row.uses
        for row in significant.orderBy(lr_statistic.desc(), "term").take(max_terms)
    }


def grade_by_variety(
    examples: DataFrame, terms: Mapping[str, float], cuts: Sequence[int] = (4, 7)
) -> DataFrame:
    """Derive severity grades from binary toxicity labels, for use when graded labels are unavailable.

    A toxic example gets grade 1, plus 1 for each threshold in ``cuts`` that its count of distinct insults reaches.
    """
    ship_library(examples.sparkSession)
    insults = {
        term: rate
        for term, rate in terms.items()
        if rate >= INSULT_SHARE and not term.endswith(_STEM_MARKER)
    }
    features = _extract_features(
        F.when(F.col("label") > 0, F.col("text")).otherwise(""), insults
    )
    n_insults = F.size(F.array_remove(features, len(insults)))
    grade = sum((F.col("variety") >= cutoff).cast("int") for cutoff in cuts) + (
        F.col("label") > 0
    ).cast("int")
    return examples.withColumn("variety", n_insults).select(
        "text", grade.alias("label")
    )


def train_severity_model(
    examples: DataFrame,
    terms: Mapping[str, float],
    penalty: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> SeverityModel:
    """Fit a weight for each of the ``terms`` and a threshold between each pair of consecutive grades in the examples.

    The examples are converted to feature indices and fitted on the driver, so more than ``max_training_rows`` raises
    ``ValueError``. With a single grade the model always predicts that grade, and with no examples it predicts 0.
    """
    if examples.count() > max_training_rows:
        raise ValueError(
            f"there are over {max_training_rows} examples; draw a sample or raise max_training_rows"
        )
    ship_library(examples.sparkSession)
    example_counts = examples.groupBy(
        _extract_features(F.col("text"), terms).alias("terms"), "label"
    ).count()
    table = (
        example_counts.withColumn("hash", F.xxhash64("terms", "label"))
        .toArrow()
        .sort_by("hash")
    )
    grades, grade_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    row_indices, features = (
        func(table["terms"]).to_numpy()
        for func in (pc.list_parent_indices, pc.list_flatten)
    )
    weights, thresholds = fit_cumulative_link(
        Examples(row_indices, features, grade_indices, table["count"].to_numpy()),
        len(terms) + 1,
        penalty,
    )
    return SeverityModel(
        terms, weights.tolist(), grades.tolist() or [0], thresholds.tolist()
    )


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``expected_severity``, median ``grade``, ``toxic_probability`` and ``toxic``.

    ``toxic_probability`` is the probability of a grade above 0, and ``toxic`` is true if the median grade is above 0.
    Null and empty texts get the same score as any other text with no known terms.
    """
    ship_library(docs.sparkSession)
    weights = constant_array(model.weights, float)
    featurized = docs.select(
        "doc_id", _extract_features(sanitize_text(), model.terms).alias("terms")
    )
    scored = featurized.withColumn(
        "score",
        F.aggregate("terms", F.lit(0.0), lambda acc, index: acc + weights[index]),
    )

    margins = [F.col("score") - threshold for threshold in model.thresholds]
    tail_probs = [F.lit(1.0), *(1 / (1 + F.exp(-margin)) for margin in margins)]
    grade_steps = np.diff(model.grades, prepend=0).tolist()
    grade = sum(
        step * (prob >= 0.5).cast("int") for step, prob in zip(grade_steps, tail_probs)
    )
    toxic_prob = next(
        (prob for level, prob in zip(model.grades, tail_probs) if level > 0), F.lit(0.0)
    )
    return scored.select(
        "doc_id",
        sum(step * prob for step, prob in zip(grade_steps, tail_probs)).alias(
            "expected_severity"
        ),
        grade.alias("grade"),
        toxic_prob.alias("toxic_probability"),
        (grade > 0).alias("toxic"),
    )


def _extract_features(text: Column, terms: Mapping[str, float]) -> Column:
    """Return the sorted indices of the ``terms`` found in a text, followed by ``len(terms)`` if any is an insult."""
    term_to_index = {term: index for index, term in enumerate(terms)}

    def get_feature_indices(content: str) -> list[int]:
        matched_terms = extract_terms(content) & term_to_index.keys()
        has_insult = any(terms[term] >= INSULT_SHARE for term in matched_terms)
        return sorted(map(term_to_index.get, matched_terms)) + [len(terms)] * has_insult

    @F.arrow_udf("array<int>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_feature_indices(value.as_py()) for value in texts],
            pa.list_(pa.int32()),
        )

    return features_udf(text)
