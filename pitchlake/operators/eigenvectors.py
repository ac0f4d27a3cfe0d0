"""Leading eigenvectors of a sparse symmetric matrix, with both the matrix and the vectors distributed.

Uses subspace iteration (Halko, Martinsson and Tropp, 2011). Each iteration multiplies the matrix by a few vectors
with a join and a per-row sum. Only their Gram matrix is collected, to orthonormalize them for the next iteration.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.sources.scratch import materialize_with_metrics

# Oversampling by a few vectors makes the requested ones converge much faster.
_OVERSAMPLING_VECTORS = 3
_RANK_TOLERANCE = 1e-12


def principal_coordinates(
    entries: DataFrame, num_components: int, num_iterations: int = 5
) -> DataFrame:
    """Return the leading eigenvectors scaled by eigenvalue magnitude, as ``axis_1``, ``axis_2``, ... per ``row``.

    ``entries`` has ``row``, ``column``, ``value`` and ``excluded``, the row's component of a unit vector to project
    out. It is scanned once per iteration, so it should be materialized. Axes beyond the matrix rank are zero.
    """
    axes = [
        f"axis_{dim}" for dim in range(1, num_components + _OVERSAMPLING_VECTORS + 1)
    ]
    vector_cols = ["excluded", *axes]
    col_pairs = list(combinations_with_replacement(vector_cols, 2))
    inner_products = F.expr(
        f"array({', '.join(f'nvl(sum({a} * {b}), 0)' for a, b in col_pairs)}) AS products"
    )

    weighted = entries.selectExpr(
        "*", *(f"xxhash64(column, '{axis}') / 1e19D AS {axis}" for axis in axes)
    )
    for _ in range(num_iterations):
        sum_exprs = (F.expr(f"sum(value * {axis}) AS {axis}") for axis in axes)
        product, metrics = materialize_with_metrics(
            weighted.groupBy("row", "excluded").agg(*sum_exprs), inner_products
        )
        gram = np.zeros((len(vector_cols), len(vector_cols)))
        gram[np.triu_indices(len(vector_cols))] = metrics["products"]
        transform, norms = _compute_orthogonalization(gram + np.triu(gram, 1).T)
        vectors = _apply_linear_transform(
            product, vector_cols, transform / norms, axes
        ).withColumnRenamed("row", "column")
        weighted = entries.join(vectors, "column")
    return _apply_linear_transform(
        product, vector_cols, transform, axes[:num_components]
    )


def _compute_orthogonalization(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a transform that projects out the first vector and orthogonalizes the rest, and their descending norms."""
    projections = gram[0, 1:]
    eigenvalues, rotation = np.linalg.eigh(
        gram[1:, 1:] - np.outer(projections, projections)
    )
    eigenvalues = eigenvalues[::-1]
    rotation = rotation[:, ::-1]
    # Eigenvector signs are arbitrary. Normalize them to keep refits comparable.
    rotation = rotation * np.sign(
        rotation[np.abs(rotation).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    is_nonzero = eigenvalues > _RANK_TOLERANCE * gram[1:, 1:].trace()
    return np.vstack((-projections @ rotation, rotation)) * is_nonzero, np.sqrt(
        np.where(is_nonzero, eigenvalues, 1)
    )


def _apply_linear_transform(
    vectors: DataFrame,
    input_cols: list[str],
    transform: np.ndarray,
    output_cols: list[str],
) -> DataFrame:
    sum_exprs = (
        " + ".join(f"{weight}D * {name}" for weight, name in zip(weights, input_cols))
        for weights in transform.T.tolist()
    )
    return vectors.selectExpr(
        "row", *(f"{expr} AS {axis}" for expr, axis in zip(sum_exprs, output_cols))
    )
