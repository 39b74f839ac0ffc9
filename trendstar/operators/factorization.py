"""Non-negative matrix factorisation (NMF) of sparse rows using alternating least squares.

Uses the hierarchical ALS (HALS) updates of Cichocki and Phan (2009). Each iteration is a single
aggregation over all rows, whose output size depends on the model rather than the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOLVER_ITERATIONS = 10
EPSILON = 1e-12


def fit_basis(
    df: DataFrame, n_features: int, n_components: int, n_iter: int, seed: int
) -> np.ndarray:
    """Fit `n_components` unit-norm basis columns whose non-negative combinations approximate `df`.

    `df` must be materialized and have a `cells` array of (feature, weight) entries, with feature
    indices below `n_features`.
    """
    basis = np.random.default_rng(seed).exponential(size=(n_features, n_components))
    update_factor = _make_least_squares_step()
    for _ in range(n_iter):
        products, gram = np.split(
            _compute_sufficient_statistics(df, basis), [n_features]
        )
        basis = update_factor(basis, products, gram) + EPSILON
        basis /= np.linalg.norm(basis, axis=0)
    return basis


def compute_component_shares(cells: Column, basis: np.ndarray) -> Column:
    """Return each component's share of a row's weight, or equal shares if none explains the row."""
    solve = _make_batch_solver(basis)

    @F.arrow_udf("array<double>")
    def component_shares_udf(cells: pa.Array) -> pa.Array:
        explained = solve(cells)[0] * basis.sum(axis=0) + EPSILON
        return pa.array(list(explained / explained.sum(axis=1, keepdims=True)))

    return component_shares_udf(cells)


def _compute_sufficient_statistics(df: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Return X'H stacked on top of H'H, where X holds the input rows and H their coefficients."""
    (n_features, n_components), solve = basis.shape, _make_batch_solver(basis)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features + n_components, n_components))
        for batch in batches:
            coefs, row_indices, features, weights = solve(batch["cells"])
            sums[n_features:] += coefs.T @ coefs
            for component, coef in enumerate(coefs.T):
                sums[:n_features, component] += np.bincount(
                    features, weights * coef[row_indices], n_features
                )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"line": nonzero_rows} | dict(zip(component_cols, sums[nonzero_rows].T))
        )

    component_cols = [f"part_{component}" for component in range(n_components)]
    schema = ", ".join(["line long", *(f"{name} double" for name in component_cols)])
    totals = (
        df.select("cells")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("line")
        .sum(*component_cols)
        .toArrow()
    )
    sums = np.zeros((n_features + n_components, n_components))
    sums[totals["line"].to_numpy()] = np.column_stack(totals.columns[1:])
    return sums


def _make_batch_solver(
    basis: np.ndarray,
) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """Build a solver returning a batch's coefficients and each entry's row, feature and weight."""
    update_factor = _make_least_squares_step()
    gram = basis.T @ basis

    def solve(cells: pa.Array) -> tuple[np.ndarray, ...]:
        row_indices = cells.value_parent_indices().to_numpy()
        features, weights = (column.to_numpy() for column in cells.flatten().flatten())
        products = np.column_stack(
            [
                np.bincount(row_indices, weights * component[features], len(cells))
                for component in basis.T
            ]
        )
        return (
            update_factor(np.zeros(products.shape), products, gram),
            row_indices,
            features,
            weights,
        )

    return solve


def _make_least_squares_step() -> (
    Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
):
    """Return the least-squares update as a closure, so executors need not import this module."""

    def update_factor(
        factor: np.ndarray, products: np.ndarray, gram: np.ndarray
    ) -> np.ndarray:
        active_rows = np.flatnonzero(products.any(axis=1))
        columns = factor[active_rows].T.copy()
        targets = products[active_rows].T
        for _ in range(SOLVER_ITERATIONS):
            for component, gram_row in enumerate(gram):
                step = (targets[component] - gram_row @ columns) / (
                    gram_row[component] + EPSILON
                )
                columns[component] = np.maximum(columns[component] + step, 0)
        updated = np.zeros_like(factor)
        updated[active_rows] = columns.T
        return updated

    return update_factor
