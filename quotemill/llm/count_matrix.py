"""Aggregate corpus-wide counts into a fixed-shape matrix without holding the full matrix in any task."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.llm.arrays import to_binary_array, iter_slices

MIN_STRIPES = 512
STRIPE_CELLS = 1 << 16


def build_count_matrix(
    df: DataFrame,
    extract_indices: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    shape: tuple[int, int],
    reduce_rows: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Count the (row, column) pairs that ``extract_indices`` returns for each slice of a single-column DataFrame.

    Tasks pre-aggregate their slices and shuffle only the non-zero cells, packed by stripe. Rows are assigned to stripes
    round-robin to spread out frequent rows, and each stripe is summed in a streaming pass. ``reduce_rows`` is applied
    to the totals before they are collected, and the size of the collected result is bounded by ``shape``.
    """
    height, width = shape
    num_stripes = max(MIN_STRIPES, -(-height // (STRIPE_CELLS // width)))
    rows_per_stripe = -(-height // num_stripes)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch[0], 4 << 20)
        ):
            rows, columns = extract_indices(chunk)
            local_row, stripe = np.divmod(rows, num_stripes)
            cells = stripe.astype(np.int64) * STRIPE_CELLS + local_row * width + columns
            cells, counts = np.unique(cells, return_counts=True)
            stripe_ids, stripe_starts = np.unique(
                cells // STRIPE_CELLS, return_index=True
            )
            offsets = np.append(stripe_starts, len(cells))
            yield pa.record_batch(
                {
                    "stripe": stripe_ids,
                    "cells": to_binary_array(
                        (cells % STRIPE_CELLS).astype("<u2"), offsets
                    ),
                    "counts": to_binary_array(counts.astype("<u4"), offsets),
                }
            )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for stripe, stripe_records in groupby(records, itemgetter(0)):
            sums = np.zeros(rows_per_stripe * width, np.int64)
            for _, cells, counts in stripe_records:
                sums[np.frombuffer(cells, "<u2")] += np.frombuffer(counts, "<u4")
            yield pa.record_batch(
                {
                    "stripe": [stripe],
                    "rows": [
                        reduce_rows(sums.reshape(rows_per_stripe, width)).tobytes()
                    ],
                }
            )

    partial_counts = df.mapInArrow(
        count_cells, "stripe long, cells binary, counts binary"
    )
    stripe_totals = (
        partial_counts.repartition("stripe")
        .sortWithinPartitions("stripe")
        .mapInArrow(sum_stripes, "stripe long, rows binary")
    )
    empty_stripe = reduce_rows(np.zeros((rows_per_stripe, width), np.int64))
    result = np.repeat(empty_stripe, num_stripes, axis=0)
    for stripe, rows in stripe_totals.collect():
        result[stripe::num_stripes] = np.frombuffer(rows, empty_stripe.dtype).reshape(
            empty_stripe.shape
        )
    return result[:height]
