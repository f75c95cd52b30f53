"""Quality rules learned from labels: two fixed thresholds followed by boosted trees over text statistics.

The features are ratios and means rather than words, so the trees generalize to any vocabulary. Monotonic constraints
encode prior knowledge: more symbols or more repetition never increase a document's score.
"""

from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.llm.boosted_trees import BoostingSettings, Forest, fit_forest
from millrace.llm.frames import bounded_sample, with_computed_columns
from millrace.llm.ragged import Ragged
from millrace.llm.text_statistics import STATISTICS
from millrace.sources.batch_table import Journal
from millrace.sources.storage import Folder, materialize, scratch_scope

# Each feature is a ratio of two statistics: (numerator, denominator).
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
}

# The score is monotonically non-increasing in these features.
DEFAULT_MONOTONIC_CONSTRAINTS = MappingProxyType(
    dict.fromkeys(
        [
            "symbol_share",
            "dup_line_share",
            "repeat_word_share",
            "top_word_share",
            "doubled_word_share",
        ],
        -1,
    )
)

# Reasons for dropping a document, in addition to the feature names.
TOO_SHORT = "too_short"
TOO_REPETITIVE = "too_repetitive"
NO_FEATURE = "no_feature"


def train_quality_rules(
    doc_stats: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    monotonic: Mapping[str, int] = DEFAULT_MONOTONIC_CONSTRAINTS,
    max_examples: int = 50_000,
    settings: BoostingSettings | None = None,
) -> Forest:
    """Fit boosted trees on the text statistics in ``doc_stats`` for documents labelled 1 (good) or 0 in ``labels``.

    ``monotonic`` maps feature names to a non-decreasing (1) or non-increasing (-1) constraint. Only a reproducible
    random sample of at most ``max_examples`` rows of statistics is collected to the driver.

    Null labels, invalid labels and documents with conflicting labels are ignored. Both tables are deduplicated.
    With no examples every text scores 0.5, and with only one class every text is assigned to that class.
    """
    if monotonic.keys() - FEATURES.keys() or not set(monotonic.values()) <= {-1, 0, 1}:
        raise SettingsError(
            f"a constraint is 1, -1 or 0, on one of the features {', '.join(FEATURES)}"
        )
    raw_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).try_cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    counts = doc_stats.select(
        F.col(doc_id).alias("id"), F.array(*STATISTICS).alias("counts")
    )
    with scratch_scope():
        deduplicated = counts.groupBy("id").agg(F.max("counts").alias("counts"))
        examples = materialize(
            deduplicated.join(mean_labels.where(F.col("label").isin(0, 1)), "id")
        )
        sample = (
            bounded_sample(examples, "id", max_examples, examples.count())
            .toArrow()
            .sort_by("id")
        )
    features = _build_feature_matrix(Ragged.from_arrow(sample["counts"]))
    constraints = [monotonic.get(name, 0) for name in FEATURES]
    return fit_forest(
        features,
        sample["label"].to_numpy() == 1,
        constraints,
        settings or BoostingSettings(),
    )


def apply_quality_rules(
    doc_stats: DataFrame,
    rules: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``reason``, ``base_failed`` and ``kept`` columns to ``doc_stats``. Requires no shuffle.

    A document fails the base checks if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated windows. It is kept if it passes both and scores at least ``min_score``; boundary values pass.
    Null or empty text has no words and fails. Only the statistics are used, so duplicate rows get the same result.

    ``reason`` is null for kept documents. Otherwise it is the first failed base check, or else the feature with the
    most negative contribution (the first on ties), or "no_feature" if the class prior alone caused the low score.
    """
    feature_names = np.array(list(FEATURES))

    def score_chunk(counts: Ragged) -> list[np.ndarray]:
        features = _build_feature_matrix(counts)
        scores = rules.probabilities(features)
        reasons = np.full(len(features), None)
        contributions = rules.contributions(features[scores < min_score])
        reasons[scores < min_score] = np.where(
            contributions.min(axis=1) < 0,
            feature_names[contributions.argmin(axis=1)],
            NO_FEATURE,
        )
        return [scores, reasons]

    scored = with_computed_columns(
        doc_stats, F.array(*STATISTICS), "score double, reason string", score_chunk
    )
    word_count = F.col("n_words")
    is_short = word_count < min_words
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    reason = (
        F.when(is_short, TOO_SHORT)
        .when(is_repetitive, TOO_REPETITIVE)
        .otherwise(F.col("reason"))
    )
    return scored.withColumns(
        {
            "reason": reason,
            "base_failed": is_short | is_repetitive,
            "kept": reason.isNull(),
        }
    )


def save_quality_rules(rules: Forest, folder: Folder) -> None:
    """Save the rules as a new version in ``folder``, so later crawls can be scored consistently without labels."""
    forest = {name: np.asarray(value).tolist() for name, value in vars(rules).items()}
    Journal(folder).write({"features": list(FEATURES), "forest": forest})


def load_quality_rules(folder: Folder) -> Forest:
    """Load the latest saved version of the rules."""
    saved = Journal(folder).latest()
    if saved is None or saved["features"] != list(FEATURES):
        raise SettingsError(
            f"{folder.path} holds no quality rules over the features {', '.join(FEATURES)}"
        )
    fields = saved["forest"].items()
    return Forest(
        **{
            name: np.array(value) if isinstance(value, list) else value
            for name, value in fields
        }
    )


def _build_feature_matrix(counts: Ragged) -> np.ndarray:
    stats = dict(
        zip(STATISTICS, counts.values.reshape(-1, len(STATISTICS)).T, strict=True)
    )
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator in FEATURES.values()
        ]
    )
