"""A quality classifier: a linear support vector machine over naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: word 1-2-grams and *word shape* 1-3-grams. Each binary feature is
scaled by its log-count ratio between the two classes, and the vector is L2-normalized so that long and
short texts are comparable. The hinge loss is minimized by dual coordinate descent (Hsieh et al., 2008).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import bounded_sample, to_utf8_bytes, with_computed_columns
from millrace.llm.ragged import Ragged, splitmix64_hash
from millrace.llm.texts import ngram_hashes, split_words, word_hashes
from millrace.sources.storage import materialize

_FEATURE_HASH_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
_MAX_EPOCHS = 50
_TOLERANCE = 0.05

# The score is a sigmoid of the decision value. This slope maps the two SVM margins to 0.02 and 0.98.
_SCORE_SLOPE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """NBSVM model. ``weights`` are premultiplied by the log-count ``ratios``, so they apply to raw binary features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def decision_values(self, features: Ragged) -> np.ndarray:
        dot_products = Ragged(self.weights[features.values], features.offsets).sums(
            np.float64
        )
        return dot_products * _inverse_norms(features, self.ratios) + self.bias


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = 12_000,
    max_indicators: int = 12_000_000,
    cost: float = 2.0,
) -> QualityModel:
    """Fit a model on a reproducible random sample of the documents labelled 1 (good) or 0 in ``labels``.

    Only the sample is collected to the driver. It holds at most ``max_examples`` whole documents, or fewer
    if their distinct n-gram counts sum to more than ``max_indicators`` (four bytes per n-gram).
    ``cost`` is the penalty on a margin violation.

    Null labels, invalid labels and documents with conflicting labels are ignored. Both tables are deduplicated,
    and only one text is used per id. With no examples every text scores 0.5, and with only one
    class every text is assigned to that class.
    """
    raw_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).try_cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    valid_labels = materialize(
        mean_labels.where(F.col("label").isin(0, 1)).join(texts, "id", "semi")
    )
    sample = bounded_sample(valid_labels, "id", max_examples, valid_labels.count())

    sampled_docs = texts.join(F.broadcast(sample), "id")
    featurized = with_computed_columns(
        sampled_docs,
        to_utf8_bytes("text"),
        "ngrams binary",
        lambda chunk: [_ngram_sets(chunk).to_bytes()],
    )
    deduplicated = featurized.groupBy(F.xxhash64("id").alias("draw"), "label").agg(
        F.max("ngrams").alias("ngrams")
    )
    table = (
        _sample_within_budget(deduplicated, max_indicators).toArrow().sort_by("draw")
    )
    return fit(
        Ragged.from_arrow(table["ngrams"]).view(np.int32),
        table["label"].to_numpy() == 1,
        cost,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where 0.5 is the decision boundary. Requires no shuffle.

    The score depends only on the text, so identical texts and duplicate rows get the same score. Null, empty and
    blank texts have no n-grams and are scored by the bias term alone.
    """

    def score_chunk(texts: Ragged) -> list[np.ndarray]:
        return [
            0.5
            + 0.5
            * np.tanh(0.5 * _SCORE_SLOPE * model.decision_values(_ngram_sets(texts)))
        ]

    return with_computed_columns(docs, to_utf8_bytes(text), "score double", score_chunk)


def fit(features: Ragged, is_good: np.ndarray, cost: float) -> QualityModel:
    """Fit by dual coordinate descent. Each step solves exactly for one example's dual variable in [0, ``cost``]."""
    ratios = _log_count_ratios(features, is_good)
    squared_ratios = ratios**2
    scales = _inverse_norms(features, ratios)
    rows = np.split(features.values, features.offsets[1:-1])
    signs = np.where(is_good, 1.0, -1.0)
    alphas = np.zeros(len(features))
    weights = np.zeros(_NUM_FEATURES, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(features)):
            row = rows[i].astype(np.intp)
            sign = signs[i]
            scale = scales[i]
            gradient = sign * (weights.take(row).sum() * scale + bias) - 1
            # The bias is the weight of a constant feature, which adds 1 to an example's squared norm.
            new_alpha = min(max(alphas[i] - gradient / (2 if scale else 1), 0), cost)
            if step := new_alpha - alphas[i]:
                alphas[i] = new_alpha
                weights[row] += np.float32(step * sign * scale) * squared_ratios.take(
                    row
                )
                bias += step * sign
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return QualityModel(ratios, weights, float(bias))


def _log_count_ratios(features: Ragged, is_good: np.ndarray) -> np.ndarray:
    """Return smoothed log-count ratios. Unseen n-grams get 0, as do all n-grams if either class is missing."""
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for i, label in enumerate(is_good):
        counts[int(label), features.slice(i, i + 1).values] += 1
    bad_probs, good_probs = (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
    is_informative = counts.any(axis=0) & is_good.any() & ~is_good.all()
    return np.where(is_informative, np.log(good_probs / bad_probs), 0).astype(
        np.float32
    )


def _inverse_norms(features: Ragged, ratios: np.ndarray) -> np.ndarray:
    norms = np.sqrt(
        Ragged(np.square(ratios)[features.values], features.offsets).sums(np.float32),
        dtype=np.float64,
    )
    return np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)


def _sample_within_budget(examples: DataFrame, max_indicators: int) -> DataFrame:
    """Keep the examples with the lowest ``draw`` hashes, up to a total of ``max_indicators`` n-grams."""
    sized_examples = materialize(examples.withColumn("size", F.length("ngrams") / 4))
    sizes = (
        sized_examples.groupBy("draw")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_indicators
    ]
    return (
        sized_examples.where(F.col("draw") < int(over_budget[0]))
        if len(over_budget)
        else sized_examples
    )


def _ngram_sets(texts: Ragged) -> Ragged:
    words, text_offsets = split_words(texts)
    hashes = Ragged(word_hashes(words), text_offsets)
    shapes = Ragged(
        _word_shape_features(words, is_repeat=~hashes.run_starts()), text_offsets
    )
    ngrams = [*ngram_hashes(hashes, 2), *ngram_hashes(shapes, 3)]
    features = np.stack(
        [(ngram >> (64 - _FEATURE_HASH_BITS)).astype(np.int32) for ngram in ngrams],
        axis=1,
    )
    return Ragged(features.ravel(), text_offsets * len(ngrams)).as_sets()


def _word_shape_features(words: Ragged, is_repeat: np.ndarray) -> np.ndarray:
    """Hash features that generalize to unseen words: first and last character class, and a consecutive-repeat flag."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[0x80:] = ord("a")
    first = char_classes[words.values[words.offsets[:-1]]]
    last = char_classes[words.values[words.offsets[1:] - 1]]
    return splitmix64_hash(first << 16 | last << 8 | is_repeat)
