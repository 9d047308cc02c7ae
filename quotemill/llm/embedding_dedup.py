"""Exact near-duplicate detection for embeddings using tiled int8 matrix products.

A unit vector u is stored as int8 codes and a scale, which reconstruct to u', plus the quantisation error e = |u - u'|.
By Cauchy-Schwarz, dot(u, v) <= dot(u', v') + (1 + e_u)(1 + e_v) - 1, so pairs whose upper bound is below the threshold
can be pruned. Only the quantised records are shuffled to every tile pair. Full vectors are joined in afterwards to
verify the remaining candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.llm.tiles import STRIP_ROWS, assign_tiles, union_sets
from quotemill.operators.components import connected_components
from quotemill.operators.skew import skew_safe_join
from quotemill.session import materialize

IS_VALID_EMBEDDING = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
# Well above the rounding error of evaluating the bound in single precision.
ROUNDING_TOLERANCE = 1e-5
MAX_EXACT_CELLS = 1 << 20


def group_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, tile_rows: int = 2048
) -> DataFrame:
    """Group ``embeddings`` (vec_id, embedding, label) whose float64 cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (the number of matching vectors), ``component_id`` (the minimum id
    in its connected component) and ``kept`` (whether it has that id). Every match is found, but matching pairs are
    never materialized as rows: each tile pair emits at most one row per vector. The cost is quadratic in the number of
    distinct vectors per label, but is spread over as many tasks as the label has tiles.

    Only vectors with the same label and dimension are compared. Rows with a null label, or with a vector that is null,
    empty, zero or has a null or non-finite component, match nothing. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the maximum (label, embedding). Empty input returns no rows.
    """
    vectors = (
        embeddings.selectExpr("CAST(vec_id AS long) AS vec_id", "label", "embedding")
        .filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(*aliased_columns(row="max(struct(label, embedding))"))
        .select("vec_id", "row.*")
    )
    duplicate_groups = vectors.filter(IS_VALID_EMBEDDING).groupBy("label", "embedding")
    distinct_vectors = materialize(
        duplicate_groups.agg(*aliased_columns(node="min(vec_id)", copies="count(*)")),
        "vectors",
    )
    matches = materialize(
        _verify_candidates(
            _find_candidate_nodes(_build_tiles(distinct_vectors, tile_rows), threshold),
            distinct_vectors,
            threshold,
        ),
        "vector-links",
    )
    degrees = matches.groupBy("node").agg(*aliased_columns(links="sum(links)"))
    roots = connected_components(matches.filter("node <> root").select("node", "root"))
    node_results = distinct_vectors.join(degrees, "node", "left").join(
        roots, "node", "left"
    )
    return (
        skew_safe_join(vectors, node_results, ["label", "embedding"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )


def normalise_vectors(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of equal dimension into a matrix and L2-normalise each row, avoiding overflow."""
    matrix = (
        embeddings.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def quantise(nodes: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
    """Quantise each unit vector into a record of node id, int8 codes, scale and L2 quantisation error."""
    tile = np.empty(len(unit_vectors), _record_dtype(unit_vectors.shape[1]))
    tile["node"], tile["scale"] = nodes, abs(unit_vectors).max(axis=1) / 127
    scales = tile["scale"].astype(np.float64)[:, None]
    tile["codes"] = np.rint(unit_vectors / scales)
    tile["error"] = np.linalg.norm(unit_vectors - scales * tile["codes"], axis=1)
    return tile


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs from two tiles whose cosine similarity may reach the threshold.

    When a tile is compared with itself, each pair is yielded once.
    """
    same_tile = left["node"][0] == right["node"][0]
    # NumPy has no fast integer matmul. These dot products are small enough to be exact in floating point.
    exact_dtype = (
        np.float32 if 127 * 127 * left["codes"].shape[1] < 1 << 24 else np.float64
    )
    codes = right["codes"].astype(exact_dtype).T
    scales = right["scale"].copy()
    error_factors = 1 + right["error"]
    for start in range(0, len(left), STRIP_ROWS):
        strip = left[start : start + STRIP_ROWS]
        bounds = strip["codes"].astype(exact_dtype) @ codes
        bounds *= np.outer(strip["scale"], scales)
        bounds += np.outer(1 + strip["error"], error_factors)
        rows, columns = np.divmod(
            np.flatnonzero(bounds >= 1 + threshold - ROUNDING_TOLERANCE), len(right)
        )
        rows += start
        selection = rows < columns if same_tile else slice(None)
        yield rows[selection], columns[selection]


def _record_dtype(dimensions: int) -> np.dtype:
    return np.dtype(
        [
            ("node", "<i8"),
            ("scale", "<f4"),
            ("error", "<f4"),
            ("codes", "i1", (dimensions,)),
        ]
    )


def _build_tiles(distinct_vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per tile, with its quantised vectors packed into ``records``."""
    keys = ["family", "part", "parts", "dimensions"]

    def pack_tile(tile: pa.Table) -> pa.Table:
        records = quantise(
            tile["node"].to_numpy(), normalise_vectors(tile["embedding"])
        )
        return tile.select(keys)[:1].append_column(
            "records", pa.array([records.tobytes()])
        )

    with_dimensions = distinct_vectors.selectExpr(
        "node", "label", "embedding", "size(embedding) AS dimensions"
    )
    tile_groups = (
        assign_tiles(with_dimensions, ["label", "dimensions"], tile_rows)
        .drop("label")
        .groupBy(*keys)
    )
    packed = tile_groups.applyInArrow(
        pack_tile, "family long, part long, parts long, dimensions int, records binary"
    )
    return materialize(packed, "vector-tiles")


def _find_candidate_nodes(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes that may have a match in each tile pair. Each tile is identified by its first node id."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, *blobs in zip(*batch.columns):
                left, right = (
                    np.frombuffer(blob.as_py(), _record_dtype(dimensions.as_py()))
                    for blob in blobs
                )
                is_candidate = np.zeros(len(left) + len(right), bool)
                right_offset = 0 if left["node"][0] == right["node"][0] else len(left)
                for rows, columns in find_candidate_pairs(left, right, threshold):
                    is_candidate[rows] = is_candidate[right_offset + columns] = True
                indices = np.flatnonzero(is_candidate)
                yield pa.record_batch(
                    {
                        "left_tile": np.full(len(indices), left["node"][0]),
                        "right_tile": np.full(len(indices), right["node"][0]),
                        "node": np.concatenate([left["node"], right["node"]])[indices],
                        "on_right": indices >= len(left),
                    }
                )

    replicated_tiles = tiles.selectExpr(
        "family", "explode(sequence(part, parts - 1)) AS part", "records AS visitors"
    )
    tile_pairs = replicated_tiles.join(tiles.hint("merge"), ["family", "part"]).select(
        "dimensions", "visitors", "records"
    )
    return tile_pairs.mapInArrow(
        find_candidates, "left_tile long, right_tile long, node long, on_right boolean"
    )


def _verify_candidates(
    candidates: DataFrame, distinct_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates at full precision, returning one row per tile pair and matched node.

    ``links`` is the node's match count within the tile pair, and ``root`` is a node connected to it by those matches.
    """

    def verify_tile_pair(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by("node")
        nodes, copies, on_right = (
            tile_pair[name].to_numpy() for name in ("node", "copies", "on_right")
        )
        unit_vectors = normalise_vectors(tile_pair["embedding"])
        records = quantise(nodes, unit_vectors)
        left = np.flatnonzero(~on_right)
        right = np.flatnonzero(on_right) if on_right.any() else left
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        chunk_size = MAX_EXACT_CELLS // unit_vectors.shape[1] + 1
        for rows, columns in find_candidate_pairs(
            records[left], records[right], threshold
        ):
            for start in range(0, len(rows), chunk_size):
                left_idx = left[rows[start : start + chunk_size]]
                right_idx = right[columns[start : start + chunk_size]]
                is_match = (
                    np.einsum(
                        "ij,ij->i", unit_vectors[left_idx], unit_vectors[right_idx]
                    )
                    >= threshold
                )
                left_idx = left_idx[is_match]
                right_idx = right_idx[is_match]
                np.add.at(link_counts, left_idx, copies[right_idx])
                np.add.at(link_counts, right_idx, copies[left_idx])
                union_sets(roots, left_idx, right_idx)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    candidate_vectors = candidates.join(
        distinct_vectors.select("node", "embedding", "copies"), "node"
    )
    return candidate_vectors.groupBy("left_tile", "right_tile").applyInArrow(
        verify_tile_pair, "node long, links long, root long"
    )
