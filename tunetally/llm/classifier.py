"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Its normal equations are sums over rows, so each partition computes a partial sum and
all labelled documents are used. Only the summed equations and a score histogram are collected to
the driver.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, stddev_pop

from tunetally.llm.arrays import (
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    split_batches,
)
from tunetally.llm.shingles import shingle_sets, word_hashes
from tunetally.llm.tables import document_texts, materialize, materialize_with_metric

# Byte classes whose relative frequencies in a text are used as statistics.
BYTE_CLASSES = {
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "lower": bytes(range(ord("a"), ord("z") + 1)),
    "digit": b"0123456789",
    "space": b" \t",
    "line_break": b"\n",
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&<>=_~^{}[]\\",
    "bar": b"|",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = [
    *BYTE_CLASSES,
    "words",
    "word_length",
    "distinct_words",
    "distinct_triples",
    "packed",
]

_ROWS_PER_BLOCK = 4096
_ROWS_PER_TASK = 20_000
_SCORE_DIGITS = 3
_MAX_DEVIATIONS = 6


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose inner products approximate a Gaussian kernel."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        size: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        """Sample `size` random features. The kernel `bandwidth` is in standard deviations."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(0, 1 / bandwidth, (len(mean), size))
        return cls(mean, stddev, frequencies, rng.uniform(0, 2 * np.pi, size))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the feature matrix, with a trailing intercept column of ones."""
        z_scores = (statistics - self.mean) / self.deviation
        z_scores = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS)
        cosines = np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` (probability of label 1) for `document_statistics` rows."""
        return statistics.mapInArrow(self._score_batches, "doc_id long, score double")

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block, feature_matrix in _iter_feature_blocks(batches, self.features):
            scores = np.interp(
                feature_matrix @ self.weights, self.knots, self.probabilities
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores.round(9)})


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of each full text, materialized to read texts only once.

    Input follows the document rule described in `tables`. An empty text has finite statistics, so
    it is scored like any other. Empty input returns no rows.
    """
    stats_df = document_texts(docs).mapInArrow(
        _compute_statistics, "doc_id long, statistics array<float>"
    )
    return materialize(stats_df)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on every document that has a `label` of 0 or 1 in `labels`.

    Calibration uses each document's leave-one-out score, which has a closed form for ridge
    regression, so no holdout set is needed. Null labels are ignored, and multiple labels for a
    document are averaged. If there are no labels, every score is 0.5.
    """
    labels_by_doc = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    examples = statistics.join(labels_by_doc.agg(avg("label").alias("label")), "doc_id")
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = array(count("*"), *map(avg, columns), *map(stddev_pop, columns))
    examples, (n_examples, *moments) = materialize_with_metric(examples, moments)
    mean, stddev = np.nan_to_num(np.array(moments, float)).round(9).reshape(2, -1)
    features = FourierFeatures.draw(
        mean, np.maximum(stddev, 1e-2), n_features, bandwidth, seed
    )
    size = n_features + 1
    if not n_examples:
        return QualityModel(features, np.zeros(size), np.zeros(1), np.full(1, 0.5))

    # A task's partial sums are as large as a few thousand rows, so give each task many more rows.
    examples = examples.coalesce(-(-int(n_examples) // _ROWS_PER_TASK))
    sums = (
        examples.mapInArrow(
            partial(_normal_equations, features=features), "cell long, sum double"
        )
        .groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    equations = sums["sum"].to_numpy().reshape(size, size + 1)
    # Avoid `inv`: threaded LU in OpenBLAS can deadlock in a process that has forked, as PySpark's has.
    inverse = np.linalg.pinv(equations[:, :size] + ridge * np.eye(size), hermitian=True)
    weights = inverse @ equations[:, size]

    loo_scorer = partial(
        _leave_one_out_scores, features=features, inverse=inverse, weights=weights
    )
    histogram = (
        examples.mapInArrow(loo_scorer, "score double, label double")
        .groupBy("score")
        .agg(F.sum("label"), count("*"))
        .collect()
    )
    return QualityModel(
        features, weights, *isotonic_curve(*np.array(sorted(histogram)).T)
    )


def isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending scores; return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.array(pools).T
    return score_sums / counts, positives / counts


def _compute_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1)
    for class_index, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_index
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        n_bytes = np.diff(offsets)
        bins = (
            np.repeat(np.arange(len(batch)) * n_classes, n_bytes) + byte_to_class[data]
        )
        class_counts = np.bincount(bins, minlength=len(batch) * n_classes).reshape(
            -1, n_classes
        )
        hashes, n_words = word_hashes(batch["text"])
        compressed_sizes = [
            len(zlib.compress(text, 1)) for text in np.split(data, offsets[1:-1])
        ]
        statistics = np.column_stack(
            [
                np.sqrt(class_counts[:, :-1] / np.maximum(n_bytes, 1)[:, None]),
                np.log1p(n_words),
                np.log1p(n_bytes / np.maximum(n_words, 1)),
                np.diff(shingle_sets(hashes, n_words, 1)[1]) / np.maximum(n_words, 1),
                np.diff(shingle_sets(hashes, n_words, 3)[1])
                / np.maximum(n_words - 2, 1),
                np.minimum(compressed_sizes / np.maximum(n_bytes, 1), 1),
            ]
        ).astype(np.float32)
        rows = list_array(
            statistics.ravel(), lengths_to_offsets(np.full(len(batch), len(STATISTICS)))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": rows})


def _iter_feature_blocks(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            block = batch.slice(start, _ROWS_PER_BLOCK)
            yield block, features(
                block["statistics"].flatten().to_numpy().reshape(len(block), -1)
            )


def _normal_equations(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of Z'[Z y], with one row per matrix cell."""
    size = len(features.phases) + 1
    total = np.zeros((size, size + 1))
    for block, feature_matrix in _iter_feature_blocks(batches, features):
        total += feature_matrix.T @ np.column_stack(
            [feature_matrix, block["label"].to_numpy()]
        )
    yield pa.record_batch({"cell": np.arange(total.size), "sum": total.ravel()})


def _leave_one_out_scores(
    batches: Iterator[pa.RecordBatch],
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each example's leave-one-out score, quantized to a few thousand possible values."""
    for block, feature_matrix in _iter_feature_blocks(batches, features):
        leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
        scores = (feature_matrix @ weights - leverage * block["label"].to_numpy()) / (
            1 - leverage
        )
        quantized = scores.clip(-1, 2).round(_SCORE_DIGITS)
        yield pa.record_batch({"score": quantized, "label": block["label"]})
