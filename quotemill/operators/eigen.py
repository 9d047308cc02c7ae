"""Leading singular vector of a tall sparse matrix with one row per series and one column per day.

Uses restarted block Lanczos iteration. The matrix stays distributed, and each pass multiplies it by one thin block
of vectors. Only these blocks, whose size is bounded by the number of days, are broadcast and collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.text import to_ddl

BLOCK_WIDTH = 24
MAX_BLOCK_CELLS = 4_000_000
MAX_RETAINED_BLOCKS = 4
MAX_PASSES = 200
# Converged once either the estimated angle to the true vector or the relative residual is within its tolerance.
ANGLE_TOLERANCE = 1e-5
RESIDUAL_TOLERANCE = 1e-11


def leading_singular_vector(
    series_df: DataFrame, days: np.ndarray, guess: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the leading right singular vector, aligned with the sorted ``days``, and the squared singular value.

    Each row of ``series_df`` stores its entries in ``points``, an array of (``day``, ``value``) structs.
    """
    width = min(len(days), BLOCK_WIDTH, max(2, MAX_BLOCK_CELLS // len(days)))
    block = np.column_stack(
        [guess, np.random.default_rng(0).normal(size=(len(days), width - 1))]
    )

    basis, gram_basis = np.empty((2, len(days), 0))
    for _ in range(MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, _gram_product(series_df, days, block)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_basis)
        eigenvalues = eigenvalues[::-1]
        eigenvectors = eigenvectors[:, ::-1][:, : MAX_RETAINED_BLOCKS * width]
        basis = basis @ eigenvectors
        gram_basis = gram_basis @ eigenvectors
        block = gram_basis[:, :width] - basis[:, :width] * eigenvalues[:width]
        residuals = np.linalg.norm(block, axis=0)
        spectral_gap = (
            eigenvalues[0] - eigenvalues[1] - residuals[1] if width > 1 else 0
        )
        if residuals[0] <= max(
            ANGLE_TOLERANCE * spectral_gap, RESIDUAL_TOLERANCE * eigenvalues[0]
        ):
            return basis[:, 0], float(eigenvalues[0])
    raise ArithmeticError(
        f"The leading singular vector did not settle in {MAX_PASSES} passes."
    )


def _gram_product(
    series_df: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ block`` as one partial product per partition, then sum the partial products by day."""
    broadcast_inputs = series_df.sparkSession.sparkContext.broadcast((days, block))
    vector_columns = {f"vector_{i}": "double" for i in range(block.shape[1])}

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        calendar, vectors = broadcast_inputs.value
        product = np.zeros(vectors.shape)
        for batch in batches:
            for points in batch["points"]:
                day_idx = np.searchsorted(
                    calendar, points.values.field("day").to_numpy()
                )
                values = points.values.field("value").to_numpy()
                product[day_idx] += np.outer(values, values @ vectors[day_idx])
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, **dict(zip(vector_columns, product[nonzero_rows].T))}
        )

    partials_df = series_df.select("points").mapInArrow(
        compute_partial_product, to_ddl({"row": "bigint", **vector_columns})
    )
    sums = partials_df.groupBy("row").sum(*vector_columns).toArrow()
    broadcast_inputs.unpersist()
    result = np.zeros(block.shape)
    result[sums["row"].to_numpy()] = np.column_stack(sums.columns[1:])
    return result
