"""Regularized linear models, stored as coefficients and applied as a column expression.

Spark sums the pairwise products of each row's sparse entries, which are sufficient statistics for the fit.
One-hot indicators are nearly collinear with the intercept, so gradient descent converges slowly. Each iteration
instead solves for all of a category's indicators at once. They are mutually exclusive, so no matrix is needed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, get, lit, when

from wavefold.functions.expressions import projection_barrier, constant
from wavefold.functions.moments import has_multiple_values, weighted_mean
from wavefold.ml.cells import get_row_weight
from wavefold.ml.encoding import INPUTS_COLUMN, Encoding, sparse_entry

# Each iteration ends with a subspace search over this many previous steps, to converge faster on correlated columns.
_ACCELERATION_HISTORY_SIZE = 10


@dataclass(frozen=True)
class FittedLinearModel:
    """A linear model with an intercept and one coefficient per scaled feature."""

    intercept: float
    coefficients: Sequence[float]

    def predict(
        self, encoded_df: DataFrame, encoding: Encoding, output_column: str
    ) -> DataFrame:
        """Add predictions as ``output_column`` to a DataFrame returned by ``Encoding.with_inputs``.

        Categorical coefficients are looked up by label rank, so no feature vector is built.
        """
        effects = {column: [] for column in encoding.columns}
        for feature, coefficient in zip(
            encoding.features, self.coefficients, strict=True
        ):
            effects[feature.column].append(coefficient * feature.scale)
        prediction = lit(self.intercept)
        for index, column in enumerate(encoding.columns):
            value = get(INPUTS_COLUMN, index)
            if column in encoding.labels:
                prediction += get(
                    constant([*effects[column], 0.0], "array<double>"),
                    value.cast("int"),
                )
            else:
                prediction += value * effects[column][0]
        return encoded_df.withColumn(output_column, prediction)


@dataclass(frozen=True)
class Moments:
    """The means and covariances of the scaled features, followed by the label.

    Only products that occur in the data are stored, so size is linear rather than quadratic in category cardinality.
    Numeric values are centred before multiplying, to preserve precision for a small variance around a large mean.
    """

    blocks: Sequence[slice]
    centres: np.ndarray
    """The offset subtracted from each term."""
    means: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    mean_products: np.ndarray

    @classmethod
    def of(cls, train_df: DataFrame, encoding: Encoding, label: str) -> Moments:
        """Compute the moments of rows or cells. The input must be non-empty and have no unseen category labels."""
        n_features = len(encoding.features)
        weight = get_row_weight(train_df)
        indices = {
            name: block.start
            for name, block in encoding.blocks.items()
            if name not in encoding.labels
        }
        indices[label] = n_features
        values = [col(name).cast("double") for name in indices]
        offsets = train_df.agg(
            *(
                when(has_multiple_values(x), weighted_mean(x, weight)).otherwise(
                    F.min(x)
                )
                for x in values
            )
        ).first()
        centred_df = train_df.withColumns(
            {
                name: col(name) - offset
                for name, offset in zip(indices, offsets, strict=True)
            }
        )

        # Append a constant term of 1, so that products with it give the plain sums.
        extra_terms = array(
            sparse_entry(lit(n_features), col(label)),
            sparse_entry(lit(n_features + 1), lit(1.0)),
        )
        sums_df = (
            encoding.with_ranks(centred_df)
            .select(
                weight.alias("weight"),
                projection_barrier(
                    concat(encoding.sparse_terms(), extra_terms).alias("terms")
                ),
            )
            .select("weight", "terms", explode("terms").alias("a"))
            .select("weight", "a", explode("terms").alias("b"))
            .groupBy(col("a.place").alias("row"), col("b.place").alias("column"))
            .agg(F.sum(col("weight") * col("a.value") * col("b.value")))
        )
        rows, columns, totals = (
            values.to_numpy() for values in sums_df.toArrow().columns
        )
        scales = np.array([*(feature.scale for feature in encoding.features), 1, 1])
        is_sum = rows > n_features
        is_product = np.maximum(rows, columns) <= n_features
        products = (
            totals * scales[rows] * scales[columns] / totals[is_sum & (rows == columns)]
        )
        centres = np.bincount(list(indices.values()), offsets, len(scales)) * scales
        means = np.bincount(columns[is_sum], products[is_sum], len(scales))
        blocks = list(encoding.blocks.values())
        return cls(
            blocks,
            centres[:-1],
            means[:-1],
            rows[is_product],
            columns[is_product],
            products[is_product],
        )

    def covariances(self, coefficients: np.ndarray, label_weight: float) -> np.ndarray:
        """Return each term's covariance with a weighted sum of the features and the label."""
        weights = np.append(coefficients, label_weight)
        products = np.bincount(
            self.rows, self.mean_products * weights[self.columns], len(weights)
        )
        return products - self.means * (self.means @ weights)

    def squared_error(self, coefficients: np.ndarray) -> float:
        """Return the mean squared error for the given coefficients, assuming the optimal intercept."""
        return max(
            float(np.append(coefficients, -1) @ self.covariances(coefficients, -1)), 0.0
        )

    @property
    def label_deviation(self) -> float:
        """The label's population standard deviation."""
        return self.squared_error(np.zeros(len(self.means) - 1)) ** 0.5


@dataclass(frozen=True)
class ElasticNet:
    """Hyperparameters for least squares with an intercept and mixed L1 and L2 penalties on the scaled features."""

    penalty: float = 0.3
    l1_share: float = 0.8
    max_iterations: int = 10
    tolerance: float = 1e-6

    def fit(self, moments: Moments) -> FittedLinearModel:
        """Minimize ``objective`` by block coordinate descent, regardless of the number of features."""
        coefficients = (
            self._minimize(moments)
            if moments.label_deviation
            else np.zeros(len(moments.means) - 1)
        )
        means = moments.centres + moments.means
        return FittedLinearModel(
            float(means[-1] - means[:-1] @ coefficients), coefficients.tolist()
        )

    def objective(self, coefficients: Sequence[float], moments: Moments) -> float:
        """Return half the mean squared error plus the penalties, as in MLlib. The label must not be constant."""
        beta = np.asarray(coefficients)
        l1, l2 = self._penalties(moments)
        return float(
            moments.squared_error(beta) / 2
            + l1 * np.abs(beta).sum()
            + l2 * (beta @ beta) / 2
        )

    def _penalties(self, moments: Moments) -> tuple[float, float]:
        return (
            self.penalty * self.l1_share,
            self.penalty * (1 - self.l1_share) / moments.label_deviation,
        )

    def _minimize(self, moments: Moments) -> np.ndarray:
        l1, l2 = self._penalties(moments)
        diagonal = (
            np.bincount(
                moments.rows, moments.mean_products * (moments.rows == moments.columns)
            )
            + l2
        )
        best = np.zeros(len(moments.means) - 1)
        steps = deque(maxlen=_ACCELERATION_HISTORY_SIZE)
        for _ in range(self.max_iterations):
            previous, updated = best, best.copy()
            for block in moments.blocks:
                updated[block] = 0
                residual_cov = -moments.covariances(updated, -1)[block]
                updated[block] = _solve_block(
                    residual_cov, diagonal[block], moments.means[block], l1
                )

            directions = np.array([*steps, updated - previous]) * (updated != 0)
            hessian = (
                directions
                @ np.array(
                    [
                        moments.covariances(step, 0)[:-1] + l2 * step
                        for step in directions
                    ]
                ).T
            )
            gradient = directions @ (
                moments.covariances(updated, -1)[:-1]
                + l2 * updated
                + l1 * np.sign(updated)
            )
            newton_step = (
                np.linalg.lstsq(hessian, -gradient, rcond=None)[0] @ directions
            )
            best = min(
                (updated + step_size * newton_step for step_size in (0, 1, 0.5, 0.1)),
                key=lambda x: self.objective(x, moments),
            )
            steps.append(best - previous)
            if self.objective(best, moments) >= (1 - self.tolerance) * self.objective(
                previous, moments
            ):
                break
        return best


def _solve_block(
    residual_cov: np.ndarray, diagonal: np.ndarray, means: np.ndarray, l1: float
) -> np.ndarray:
    """Solve for the coefficients of one numeric feature or one category's indicators, holding the others fixed."""

    def soft_threshold(values: np.ndarray) -> np.ndarray:
        return values - values.clip(-l1, l1)

    if len(residual_cov) <= 1:
        variances = diagonal - means**2
        return np.divide(
            soft_threshold(residual_cov),
            variances,
            out=np.zeros_like(residual_cov),
            where=variances > 0,
        )

    # Indicators interact only through their mean effect, which the intercept absorbs. Given that offset,
    # each coefficient has a closed form, and the mean effect is piecewise linear in the offset.
    def compute_coefficients(offset: float) -> np.ndarray:
        return soft_threshold(residual_cov + means * offset) / diagonal

    breakpoints = np.sort(
        np.concatenate([(l1 - residual_cov) / means, (-l1 - residual_cov) / means])
    )
    segment = bisect_left(
        breakpoints, 0, key=lambda offset: offset - means @ compute_coefficients(offset)
    )
    bound = 2 * np.abs(breakpoints).max() + 1
    signs = np.sign(
        compute_coefficients(
            np.concatenate([[-bound], breakpoints, [bound]])[
                segment : segment + 2
            ].mean()
        )
    )
    slopes = np.abs(signs) * means / diagonal
    return compute_coefficients(
        slopes @ (residual_cov - l1 * signs) / max(1 - slopes @ means, 1e-15)
    )
