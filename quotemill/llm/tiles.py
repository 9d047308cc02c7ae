"""Helpers shared by both near-duplicate searches: bounded-size tiling and union-find over matched pairs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.operators.skew import skew_safe_join

# Number of tile rows compared at a time, chosen so that the result matrix fits in the CPU cache.
STRIP_ROWS = 64


def assign_tiles(nodes: DataFrame, keys: Sequence[str], tile_rows: int) -> DataFrame:
    """Hash-partition each key's rows by their unique ``node`` into ``parts`` tiles of about ``tile_rows`` or fewer.

    Adds ``parts``, the row's ``part``, and the key's minimum node as ``family``. Hot keys are split into more tiles.
    """
    key_stats = nodes.groupBy(*keys).agg(
        *aliased_columns(family="min(node)", parts=f"ceil(count(*) / {tile_rows:d})")
    )
    return skew_safe_join(nodes, key_stats, keys).selectExpr(
        "*", "pmod(xxhash64(node), parts) AS part"
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets joined by each edge, in place. ``roots`` maps each index to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
