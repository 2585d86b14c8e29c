"""Cross-fit linear models in a single pass over the data.

Ridge regression and linear discriminant analysis need only the Gram matrix (sums of column products). Spark
aggregates it per fold, and each fold's model is solved from the sum over all other folds. Fitting each model
separately would scan the data once per fold, and an iterative solver would need many more scans.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lodgebook.functions.text import columns, literal
from lodgebook.operators.grouping import aggregate

# L2 regularization strength, expressed as a number of pseudo-observations in which the features carry no signal.
_PENALTY_ROWS = 10.0


@dataclass(frozen=True)
class Features:
    """Non-null SQL feature expressions. Each entry in ``bit_sets`` is a bigint that packs 64 binary features."""

    numbers: Sequence[str]
    bit_sets: Sequence[str] = ()

    def __len__(self) -> int:
        return len(self.numbers) + 64 * len(self.bit_sets)

    def arrays(self) -> list[Column]:
        """Return two array columns: the numeric features with a leading 1 for the intercept, and the bit sets."""
        numbers = ", ".join(f"CAST({expr} AS DOUBLE)" for expr in ("1", *self.numbers))
        return columns(
            f"array({numbers})",
            f"CAST(array({', '.join(self.bit_sets)}) AS ARRAY<BIGINT>)",
        )


def _build_design_matrix(numbers: pa.Array, bit_sets: pa.Array) -> np.ndarray:
    """Unpack the ``Features.arrays`` columns into a design matrix with rows of (1, features)."""
    bits = np.unpackbits(
        bit_sets.flatten().to_numpy().view(np.uint8), bitorder="little"
    )
    return np.hstack(
        [
            numbers.flatten().to_numpy().reshape(len(numbers), -1),
            bits.reshape(len(numbers), -1),
        ]
    )


def assign_fold(key: str, n_folds: int) -> str:
    """Return a SQL expression that deterministically assigns a row to a fold by hashing its key."""
    return f"CAST(pmod(xxhash64({key}), {int(n_folds)}) AS INT)"


def compute_fold_moments(
    df: DataFrame, features: Features, target: str, n_folds: int
) -> np.ndarray:
    """Compute the Gram matrix of (1, features, target) per ``fold``. Its size is independent of the row count."""
    shape = n_folds, len(features) + 2, len(features) + 2

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for folds, targets, *arrays in (batch.columns for batch in batches):
            values = np.column_stack([_build_design_matrix(*arrays), targets])
            for fold in range(n_folds):
                fold_values = values[folds.to_numpy() == fold]
                sums[fold] += fold_values.T @ fold_values
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            [nonzero_indices, sums.ravel()[nonzero_indices]], names=["cell", "total"]
        )

    vectors = df.select(
        *columns("fold", f"CAST({target} AS DOUBLE)"), *features.arrays()
    )
    partial_sums = vectors.toDF("fold", "target", "numbers", "bit_sets").mapInArrow(
        accumulate_moments, "cell BIGINT, total DOUBLE"
    )
    totals = aggregate(partial_sums, ["cell"], total="sum(total)").toArrow()
    moments = np.zeros(shape)
    moments.put(totals["cell"].to_numpy(), totals["total"].to_numpy())
    return moments


def ridge(moments: np.ndarray) -> np.ndarray:
    """Return the intercept and weights of a ridge fit on standardized features. Constant features get weight 0."""
    n_rows = max(moments[0, 0], 1.0)
    means = moments[0, 1:] / n_rows
    scatter = moments[1:, 1:] - n_rows * np.outer(means, means)
    variances = np.diag(scatter)[:-1] / n_rows
    non_constant = np.flatnonzero(variances > 1e-9)
    weights = np.zeros(len(variances))
    regularized = scatter[np.ix_(non_constant, non_constant)] + _PENALTY_ROWS * np.diag(
        variances[non_constant]
    )
    weights[non_constant] = np.linalg.solve(regularized, scatter[non_constant, -1])
    return np.concatenate([[means[-1] - means[:-1] @ weights], weights])


def discriminant(moments: np.ndarray) -> np.ndarray:
    """Return the log-odds intercept and weights for a 0/1 target, using linear discriminant analysis.

    The discriminant has the same direction as a regression on the label, so the ridge coefficients are just rescaled.
    """
    n_rows, n_pos = moments[0, 0], moments[0, -1]
    prior = np.zeros(len(moments) - 1)
    prior[0] = np.log((n_pos + 1) / (n_rows - n_pos + 1))
    if n_pos in (0, n_rows):
        return prior
    coefs = ridge(moments)
    mean_pos = coefs @ moments[:-1, -1] / n_pos
    mean_neg = coefs @ (moments[:-1, 0] - moments[:-1, -1]) / (n_rows - n_pos)
    within_scatter = (
        coefs @ moments[:-1, :-1] @ coefs
        - n_pos * mean_pos**2
        - (n_rows - n_pos) * mean_neg**2
    )
    coefs[0] -= (mean_pos + mean_neg) / 2
    return prior + coefs * (mean_pos - mean_neg) / max(within_scatter / n_rows, 1e-4)


@dataclass(frozen=True)
class FoldModels:
    """The intercept and ``weights`` of one model per fold, each trained with that fold held out."""

    features: Features
    weights: np.ndarray

    def score(self, df: DataFrame, model_expr: str = "fold") -> DataFrame:
        """Add a ``model`` index from ``model_expr`` (SQL that may explode to several rows) and that model's ``score``.

        Weights come from a lookup table instead of being inlined in the sum, so all models share one short expression.
        """
        numbers, bit_sets = self.features.arrays()
        feature_exprs = [
            f"numbers[{pos}]" for pos in range(len(self.features.numbers) + 1)
        ]
        for pos in range(len(self.features.bit_sets)):
            feature_exprs += [
                f"double(getbit(bit_sets[{pos}], {bit}))" for bit in range(64)
            ]
        nonzero_indices = np.flatnonzero(self.weights.any(axis=0))
        weights_json = literal(json.dumps(self.weights[:, nonzero_indices].tolist()))
        score = _build_balanced_sum(
            [
                f"weights[{i}] * {feature_exprs[pos]}"
                for i, pos in enumerate(nonzero_indices)
            ]
        )
        return (
            df.withColumns({"numbers": numbers, "bit_sets": bit_sets})
            .selectExpr("*", f"{model_expr} AS model")
            .selectExpr(
                "*",
                f"from_json({weights_json}, 'ARRAY<ARRAY<DOUBLE>>')[model] AS weights",
            )
            .selectExpr("* EXCEPT (numbers, bit_sets, weights)", f"{score} AS score")
        )


def _build_balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, so the expression stays shallow even with many terms."""
    mid = len(terms) // 2
    return (
        f"({_build_balanced_sum(terms[:mid])} + {_build_balanced_sum(terms[mid:])})"
        if mid
        else next(iter(terms), "0D")
    )


def cross_fit(
    df: DataFrame,
    features: Features,
    target: str,
    n_folds: int,
    solver: Callable[[np.ndarray], np.ndarray],
) -> FoldModels:
    """Fit a model for each ``fold`` on all other folds, scanning the data once."""
    moments = compute_fold_moments(df, features, target, n_folds)
    weights = [
        solver(np.delete(moments, fold, axis=0).sum(axis=0)) for fold in range(n_folds)
    ]
    return FoldModels(features, np.array(weights))
