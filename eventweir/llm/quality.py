"""Rank documents by quality with a Bradley-Terry model, and reject those below a quantile.

A document's strength is a weighted sum of its text features. The probability that one document is preferred
to another is the logistic function of the difference of their strengths, so the weights are learned by
logistic regression on the feature differences of preference pairs.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, floor, xxhash64

from eventweir.llm.batches import map_column, map_slices, whole_text
from eventweir.llm.corpus import Corpus
from eventweir.llm.ragged import Ragged, code_points
from eventweir.llm.words import ngrams, word_hashes
from eventweir.workspace import materialize

# The features are vocabulary-independent, so the model works for any language with space-delimited words.
FEATURES = (
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "punctuation_share",
    "line_break_share",
    "shortness",
    "stutter_share",
    "repeated_trigram_share",
    "is_empty",
)

_LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _PUNCTUATION, _EXCLAMATION, _SYMBOL = _KINDS = (
    range(8)
)
_PAIRS_PER_EXAMPLE = 8
_RIDGE = 1e-3
# Number of histogram bins between the minimum and maximum strength, used to approximate the quantile.
_BINS = 2**16


@dataclass(frozen=True)
class QualityModel:
    """Weights for `FEATURES`, plus a linear calibration from strength to the log odds of a good label."""

    weights: tuple[float, ...]
    slope: float
    intercept: float

    def strengths(self, texts: pa.Array) -> np.ndarray:
        return sum(
            feature * weight
            for feature, weight in zip(text_features(texts), self.weights)
        )


def train_ranking(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train a model to rank documents labelled good above those labelled bad.

    If either class has no examples, the model accepts every document with a score of 0.5.

    Args:
        labels: `doc_id` and `quality`, 1 for good and 0 for bad. Nulls and ids with conflicting labels are ignored.
        max_examples: Maximum number of labelled documents, sampled by hash, to collect to the driver for training.
    """
    texts = Corpus(docs).texts
    labels_by_key = labels.where("quality IN (0, 1)").groupBy(
        col("doc_id").cast("bigint").alias("key")
    )
    consistent_labels = labels_by_key.agg(avg("quality").alias("quality")).where(
        "quality IN (0, 1)"
    )
    sample = (
        consistent_labels.join(texts, "key", "left_semi")
        .orderBy(xxhash64("key"))
        .limit(max_examples)
    )
    examples = _collect_examples(texts, sample)
    return fit(
        _feature_matrix(examples),
        is_good=np.array([example.quality == 1 for example in examples], bool),
    )


def train_on_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 20_000
) -> QualityModel:
    """Train on up to `max_pairs` (`better_id`, `worse_id`) preference pairs, such as rater judgements.

    Pairs with a null or unknown id are ignored, and duplicate pairs count each time. Preferences do not indicate how
    many documents are bad, so the model rejects only the `reject_share` passed at scoring time.
    """
    pairs = preferences.selectExpr(
        "bigint(better_id) AS better", "bigint(worse_id) AS worse"
    ).dropna()
    sample = materialize(pairs.orderBy(xxhash64("better", "worse")).limit(max_pairs))
    examples = _collect_examples(
        Corpus(docs).texts,
        sample.selectExpr("explode(array(better, worse)) AS key").distinct(),
    )
    features = dict(
        zip([example.key for example in examples], _feature_matrix(examples))
    )
    differences = [
        features[a] - features[b]
        for a, b in sorted(sample.collect())
        if a in features and b in features
    ]
    weights = (
        _fit_ranking_weights(np.array(differences), _feature_matrix(examples))
        if differences
        else np.zeros(len(FEATURES))
    )
    return QualityModel(tuple(weights.tolist()), 0.0, 0.0)


def _collect_examples(texts: DataFrame, sample: DataFrame) -> list[Row]:
    """Collect and sort the rows of `sample` with their text `FEATURES`. `sample` must be small, with unique keys."""
    columns = sample.columns

    def extract_features(batch: pa.RecordBatch) -> list:
        return [*batch.select(columns).columns, *text_features(batch["text"])]

    schema = ", ".join(
        [*map(" ".join, sample.dtypes), *[f"{name} double" for name in FEATURES]]
    )
    return sorted(
        map_slices(
            texts.join(broadcast(sample), "key"), extract_features, schema
        ).collect()
    )


def _feature_matrix(examples: list[Row]) -> np.ndarray:
    return np.array([example[-len(FEATURES) :] for example in examples]).reshape(
        -1, len(FEATURES)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Return `doc_id`, `strength`, `score` and `accepted` for every row, including empty and null texts.

    `score` is the probability of being preferred to a document exactly at the threshold, so scores of 0.5 or
    higher are accepted. Identical texts get identical results.

    Args:
        reject_share: The quantile of document strength to use as the threshold. Defaults to the fraction
            of documents that are more likely bad than good, so nothing is rejected from a clean corpus.
    """
    corpus = Corpus(docs)
    strengths, threshold = _rank(corpus, model, reject_share)
    scored = strengths.withColumn("score", _logistic(col("strength") - threshold))
    return corpus.report(scored.withColumn("accepted", col("score") >= 0.5))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` accepts, preserving all columns.

    One scan computes the threshold and a second applies it, so no text is shuffled however many rows are rejected.
    """
    _, threshold = _rank(Corpus(docs), model, reject_share)
    strength = map_column(
        whole_text(), lambda texts: pa.array(model.strengths(texts)), "double"
    )
    return docs.where(_logistic(strength - threshold) >= 0.5)


def _rank(
    corpus: Corpus, model: QualityModel, reject_share: float | None
) -> tuple[DataFrame, float]:
    """Return the `strength` of each `key` and the acceptance threshold."""
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")

    def compute_strengths(batch: pa.RecordBatch) -> list:
        return [batch["key"], model.strengths(batch["text"])]

    strengths = materialize(
        map_slices(corpus.texts, compute_strengths, "key bigint, strength double")
    )
    return strengths, _find_threshold(strengths, model, reject_share)


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute `FEATURES` over each full text, returning one array per feature."""
    char_counts = _character_counts(code_points(texts.to_pylist()))
    words = word_hashes(texts)
    n_chars = char_counts.sum(axis=0)
    n_words = words.lengths
    trigrams = ngrams(words, 3)
    rows = words.row_numbers()
    repeated_word_rows = rows[1:][
        (words.values[1:] == words.values[:-1]) & (rows[1:] == rows[:-1])
    ]

    def ratio(count: np.ndarray, total: np.ndarray, prior: int) -> np.ndarray:
        """Return a smoothed ratio. The prior damps extremes on short texts; the square root amplifies small ratios."""
        return np.sqrt(count / (total + prior) + 0.01)

    return [
        ratio(char_counts[_UPPER], char_counts[_UPPER] + char_counts[_LOWER], 10),
        *[
            ratio(char_counts[kind], n_chars, 10)
            for kind in (_DIGIT, _SYMBOL, _EXCLAMATION, _PUNCTUATION, _BREAK)
        ],
        1 / np.sqrt(1 + n_words),
        ratio(np.bincount(repeated_word_rows, minlength=len(words)), n_words, 2),
        ratio(trigrams.lengths - trigrams.distinct()[0].lengths, trigrams.lengths, 2),
        (n_words == 0).astype(float),
    ]


def _character_counts(chars: Ragged) -> np.ndarray:
    """Return character counts, indexed by character class and then by text."""
    histogram = np.bincount(chars.values)
    char_classes = np.zeros(len(histogram), np.uint8)
    char_classes[histogram > 0] = [
        _classify_char(chr(code_point)) for code_point in np.flatnonzero(histogram)
    ]
    flat_indices = (
        np.repeat(np.arange(len(chars)) * len(_KINDS), chars.lengths)
        + char_classes[chars.values]
    )
    return (
        np.bincount(flat_indices, minlength=len(chars) * len(_KINDS))
        .reshape(len(chars), len(_KINDS))
        .T
    )


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if char.isspace():
        return _BREAK if char == "\n" else _SPACE
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if char in "!¡！":
        return _EXCLAMATION
    return (
        _PUNCTUATION
        if char in ".,;:?¿'\"。、，？" or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
        else _SYMBOL
    )


def fit(features: np.ndarray, is_good: np.ndarray) -> QualityModel:
    """Fit a model on (good, bad) preference pairs, sampling a few per document instead of using every pair."""
    good, bad = features[is_good], features[~is_good]
    if not len(good) or not len(bad):
        return QualityModel((0.0,) * features.shape[1], 0.0, 0.0)
    pair_indices = np.arange(_PAIRS_PER_EXAMPLE * max(len(good), len(bad)))
    differences = (
        good[pair_indices % len(good)]
        - bad[np.random.default_rng(0).permutation(pair_indices) % len(bad)]
    )
    weights = _fit_ranking_weights(differences, features)

    # Preferences only determine relative strength, so calibrate against the labels to find which strengths are bad.
    design = np.column_stack([features @ weights, np.ones(len(features))])
    slope, intercept = _minimize_logistic_loss(
        np.where(is_good[:, None], design, -design), _RIDGE / len(design)
    )
    return QualityModel(tuple(weights.tolist()), float(slope), float(intercept))


def _fit_ranking_weights(differences: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Fit weights on (better - worse) feature differences, scaling the penalty to each feature's standard deviation."""
    std = np.maximum(features.std(axis=0), 0.01)
    return _minimize_logistic_loss(differences / std, _RIDGE) / std


def _minimize_logistic_loss(rows: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize the L2-regularized logistic loss of the margins `rows @ weights` by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -rows @ weights).mean() + ridge * (weights @ weights) / 2

    weights = np.zeros(rows.shape[1])
    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, rows @ weights))
        gradient = ridge * weights - error_prob @ rows / len(rows)
        hessian = (rows.T * (error_prob * (1 - error_prob))) @ rows / len(
            rows
        ) + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _find_threshold(
    strengths: DataFrame, model: QualityModel, reject_share: float | None
) -> float:
    """Return the strength at the `reject_share` quantile, as closely as ties allow, using midpoints between bins."""
    is_likely_bad = col("strength") * model.slope + model.intercept < 0
    low, high, bad_share = strengths.agg(
        F.min("strength"), F.max("strength"), avg(is_likely_bad.cast("int"))
    ).first()
    if low is None:
        return 0.0
    by_bin = strengths.groupBy(
        floor((col("strength") - low) / (high - low or 1) * _BINS)
    )
    bins = by_bin.agg(F.count("*"), F.min("strength"), F.max("strength")).collect()
    _, counts, bin_min, bin_max = np.array(sorted(bins)).T
    thresholds = np.concatenate([[low], (bin_max[:-1] + bin_min[1:]) / 2, [high + 1]])
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    return float(
        thresholds[
            np.argmin(
                np.abs(cdf - (bad_share if reject_share is None else reject_share))
            )
        ]
    )


def _logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))
