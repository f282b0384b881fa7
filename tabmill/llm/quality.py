"""Document quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel, so training needs only the
normal equations, which each partition accumulates over its own rows. They are accumulated per fold, so one pass
yields the cross-validated penalty, the final weights and the out-of-fold scores for isotonic calibration.
All labelled rows are used, and the data collected to the driver does not grow with the row count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.llm.tasks import map_texts, ship_package
from tabmill.llm.text_statistics import (
    STATISTICS,
    compute_batch_statistics,
    text_statistics,
)
from tabmill.operators.lookup import Lookup
from tabmill.settings import task_rows
from tabmill.workspace import materialize_to_parquet

THRESHOLD = 0.3
"""Minimum score for a high-quality document. It is below 0.5 because dropping a good text is the costlier error."""

_FOLDS = 5
_PENALTIES = (0.003, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0)
_STRIPES = 16
_SCORE_DECIMALS = 3
# Floor the standard deviation so that a near-constant training statistic does not make other texts outliers.
_MIN_STD = 0.1


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Features whose dot products approximate ``exp(-gamma * d**2)`` on standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    components: int
    gamma: float
    seed: int

    @cached_property
    def _frequencies(self) -> np.ndarray:
        shape = (len(self.means), self.components // 2)
        return np.random.RandomState(self.seed).normal(
            scale=math.sqrt(2 * self.gamma), size=shape
        )

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return the features of each row, with a trailing 1 for the intercept."""
        standardised = (
            statistics.flatten().to_numpy().reshape(-1, len(self.means)) - self.means
        ) / self.deviations
        projections = standardised @ self._frequencies
        features = np.hstack([np.cos(projections), np.sin(projections)]) / math.sqrt(
            projections.shape[1]
        )
        return np.column_stack([features, np.ones(len(standardised))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on Fourier ``features``, with the points of the isotonic calibration curve."""

    features: RandomFourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        labels: DataFrame,
        components: int = 256,
        gamma: float = 0.01,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the ``statistics`` of documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

        Multiple labels for a document are averaged. If only one class is present, every score equals that class.
        With no training examples, every score is 0.5.
        """
        if components < 2 or components % 2:
            raise ValueError("components must be a positive even number.")
        ship_package(doc_stats.sparkSession)
        examples = materialize_to_parquet(
            _build_training_examples(doc_stats, labels), "quality_examples"
        )
        stat_columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
        moments = [
            F.array(*map(agg_func, stat_columns)) for agg_func in (F.avg, F.stddev_pop)
        ]
        count, means, stddevs = examples.agg(F.count("*"), *moments).first()
        if not count:
            default_features = RandomFourierFeatures(
                np.zeros(len(stat_columns)),
                np.ones(len(stat_columns)),
                components,
                gamma,
                seed,
            )
            return cls(
                default_features, np.zeros(components + 1), np.zeros(1), np.full(1, 0.5)
            )

        features = RandomFourierFeatures(
            np.array(means), np.maximum(stddevs, _MIN_STD), components, gamma, seed
        )
        # Each task emits fixed-size matrices, so coalesce to amortise that cost over many rows.
        examples = examples.coalesce(
            math.ceil(count / max(task_rows(doc_stats.sparkSession), 1))
        )
        fold_grams = _normal_equations(examples, features)
        total_gram = fold_grams.sum(axis=0)
        penalty = min(
            _PENALTIES,
            key=lambda p: sum(
                _squared_error(gram, _solve_ridge(total_gram - gram, p))
                for gram in fold_grams
            ),
        )
        out_of_fold_weights = np.array(
            [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
        )
        return cls(
            features,
            _solve_ridge(total_gram, penalty),
            *_fit_calibration(examples, features, out_of_fold_weights)
        )

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Return the probability that a text with these statistics is high quality."""
        return F.arrow_udf(self._probability, "double")(statistics)

    def score_text(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality.

        Computing its statistics in the same UDF saves one Python worker per task.
        """
        return map_texts(
            lambda texts: self._probability(compute_batch_statistics(texts)),
            "double",
            text,
        )

    def _probability(self, statistics: pa.Array) -> pa.Array:
        # Round off floating-point noise: a matrix product can vary slightly with a row's position in the batch.
        raw_scores = np.round(self.features(statistics) @ self.weights, 9)
        return pa.array(
            np.interp(raw_scores, self.raw_scores, self.probabilities).clip(0, 1)
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and text ``statistics`` of every row."""
    return docs.select("doc_id", text_statistics().alias("statistics"))


def score_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on the labelled documents and return the ``doc_id``, ``score`` and ``predicted`` class of every row.

    Texts are read once. Scores depend only on the text, so duplicate texts and rows get the same score. A null
    text is scored as empty, and a row with a null ``doc_id`` is scored but excluded from training.
    """
    doc_stats = materialize_to_parquet(
        compute_document_statistics(docs), "text_statistics"
    )
    scored = doc_stats.select(
        "doc_id", QualityModel.fit(doc_stats, labels).score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged and without a shuffle."""
    return docs.filter(model.score_text() >= threshold)


def fit_isotonic_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted x and the closest non-decreasing fit to y, using the pool adjacent violators algorithm."""
    order = np.argsort(x)
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(y[order], weights[order]):
        count = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_count = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, count = weight + prev_weight, count + prev_count
        pools.append((mean, weight, count))
    return x[order], np.repeat(
        [mean for mean, _, _ in pools], [count for _, _, count in pools]
    )


def _build_training_examples(doc_stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels and assign folds by hashing the statistics, so duplicate texts cannot leak across folds."""
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    labelled = Lookup.of(targets).attach(
        doc_stats.select("doc_id", "statistics"), {"doc_id": F.col("doc_id")}, "inner"
    )
    return labelled.select(
        "statistics", "target", F.pmod(F.xxhash64("statistics"), _FOLDS).alias("fold")
    )


def _normal_equations(
    examples: DataFrame, features: RandomFourierFeatures
) -> np.ndarray:
    """Compute the Gram matrix ``Z'Z`` for each fold, where a row of Z holds the features, intercept and target.

    Per-partition sums are split into stripes, which are aggregated in parallel.
    """
    shape = (_FOLDS, features.components + 2, features.components + 2)
    schema = "stripe bigint, sums binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold_grams = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack([features(batch["statistics"]), batch["target"]])
            for fold, gram in enumerate(fold_grams):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows
        stripes = [
            stripe.tobytes() for stripe in np.array_split(fold_grams.ravel(), _STRIPES)
        ]
        yield pa.record_batch({"stripe": np.arange(_STRIPES), "sums": stripes})

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(partial_sum.as_py())
            for batch in batches
            for partial_sum in batch["sums"]
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "sums": [total.tobytes()]})

    stripes = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("stripe")
        .applyInArrow(sum_stripe, schema)
    )
    return np.concatenate(
        [np.frombuffer(sums) for _, sums in sorted(stripes.collect())]
    ).reshape(shape)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the normal equations for the ridge weights.

    The intercept is almost unpenalised, so out-of-distribution texts score near the training mean rather than 0.
    """
    penalties = np.append(np.full(len(gram) - 2, penalty), 1e-9)
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _squared_error(gram: np.ndarray, weights: np.ndarray) -> float:
    """Return the sum of squared errors of ``weights`` on the rows summarised by the Gram matrix."""
    residual_coefficients = np.append(weights, -1)
    return residual_coefficients @ gram @ residual_coefficients


def _fit_calibration(
    examples: DataFrame,
    features: RandomFourierFeatures,
    out_of_fold_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic calibration curve to out-of-fold scores, grouped into at most 3,001 bins."""

    @F.arrow_udf("double")
    def compute_binned_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        raw_scores = (features(statistics) * out_of_fold_weights[folds.to_numpy()]).sum(
            axis=1
        )
        return pa.array(raw_scores.clip(-1, 2).round(_SCORE_DECIMALS))

    scored = examples.select(
        compute_binned_score("statistics", "fold").alias("raw"), "target"
    )
    return fit_isotonic_regression(
        *np.array(scored.groupBy("raw").agg(F.avg("target"), F.count("*")).collect()).T
    )
