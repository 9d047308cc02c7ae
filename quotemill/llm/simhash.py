"""Near-duplicate text detection with SimHash, using exact comparisons between pairs of tiles.

Each differing bit changes the popcount by one, so two tiles whose popcounts differ by more than the Hamming radius
cannot contain a match and are never joined. Popcounts are computed per fingerprint segment and their differences
summed. Like a single popcount this misses no matches, but it prunes far more: nearly 99% of pairs with four segments.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotemill.functions.text import comma_separated, aliased_columns
from quotemill.llm.arrays import map_texts
from quotemill.llm.tiles import STRIP_ROWS, assign_tiles, union_sets
from quotemill.operators.components import connected_components
from quotemill.operators.ordering import top_n_per_key
from quotemill.operators.skew import skew_safe_join
from quotemill.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_SEGMENTS = 12


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash, setting each bit that is set in more than half of its shingles' XXH64 hashes.

    Shingles are n-grams of ``shingle_words`` words, ASCII-lowercased and not deduplicated. A shorter text forms a
    single shingle. Null text and text without words have fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def process_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, encoded)), np.int64)
        )

    return map_texts(text, lambda: process_batch, "long")


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 2048
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of each row of ``docs`` (doc_id, text).

    Null and blank texts all have fingerprint 0 and are matched like any other text. See ``group_fingerprints``.
    """
    fingerprints = docs.select(
        docs["doc_id"].cast("long"), simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints, "simhashes"), radius, tile_rows)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum ``doc_id`` in each SimHash group and all its columns.

    Rows with the same id count as one document, and the row whose text sorts first is kept. Null ids are dropped.
    """
    representative_ids = (
        group_by_simhash(docs, shingle_words, radius)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    representatives = docs.selectExpr("doc_id", "struct(*) AS row").join(
        representative_ids, "doc_id", "left_semi"
    )
    return top_n_per_key(representatives, ["doc_id"], "row.text", 1).select("row.*")


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 2, tile_rows: int = 2048
) -> DataFrame:
    """Label each (doc_id, fingerprint) row with ``component_id``, the minimum id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``radius``. Fingerprints are deduplicated first,
    so large groups of exact duplicates add no comparisons. Duplicate rows are preserved. A row with a null id takes the
    component of an identical fingerprint, if any, and creates no edges. Empty input returns no rows. ``tile_rows`` does
    not affect the result.
    """
    rows_with_id = fingerprints.filter("doc_id IS NOT NULL")
    distinct_fingerprints = materialize(
        rows_with_id.groupBy("fingerprint").agg(*aliased_columns(node="min(doc_id)")),
        "fingerprints",
    )
    roots = connected_components(_find_edges(distinct_fingerprints, radius, tile_rows))
    components = distinct_fingerprints.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS component_id"
    )
    return skew_safe_join(fingerprints, components, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def build_segment_masks(num_fingerprints: int, tile_rows: int) -> list[int]:
    """Return bit masks for the fewest segments such that random fingerprints with equal popcounts fit in one tile."""
    for num_segments in range(1, MAX_SEGMENTS + 1):
        boundaries = [
            FINGERPRINT_BITS * segment // num_segments
            for segment in range(num_segments + 1)
        ]
        masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        if (
            num_fingerprints
            * prod(
                comb(2 * width, width) / 4**width for width in map(int.bit_count, masks)
            )
            <= tile_rows
        ):
            break
    return masks


def _find_edges(
    distinct_fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return edges that produce the same connected components as the full set of pairs within ``radius``."""
    masks = build_segment_masks(distinct_fingerprints.count(), tile_rows)
    # Encode the segment popcounts as the digits of one join key. A carry can add a tile pair but never drop one.
    place_values = [
        (max(map(int.bit_count, masks)) + 1) ** position
        for position in range(len(masks))
    ]
    popcount_key_expr = " + ".join(
        f"bit_count(fingerprint & {np.uint64(mask).astype(np.int64)}L) * {place_value}L"
        for mask, place_value in zip(masks, place_values)
    )
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * place_value
            for offset in offsets
            for place_value in place_values
            for sign in (-1, 1)
        }
    forward_offsets = comma_separated(
        f"{offset}L" for offset in sorted(offsets) if offset >= 0
    )

    tiled_fingerprints = assign_tiles(
        distinct_fingerprints.selectExpr("*", f"{popcount_key_expr} AS counts"),
        ["counts"],
        tile_rows,
    )
    aggregations = aliased_columns(
        tile="min(node)", members="collect_list(struct(node, fingerprint))"
    )
    tiles = materialize(
        tiled_fingerprints.groupBy("counts", "part").agg(*aggregations), "simhash-tiles"
    )
    tile_pairs = (
        tiles.selectExpr(
            "tile AS visitor", "counts", f"explode(array({forward_offsets})) AS step"
        )
        .withColumn("counts", F.expr("counts + step"))
        .join(tiles.select("counts", "tile"), "counts")
        .filter("step > 0 OR visitor <= tile")
        .join(tiles.selectExpr("tile AS visitor", "members AS visitors"), "visitor")
        .join(tiles.select("tile", "members").hint("merge"), "tile")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            forests = [
                _build_spanning_forest(left.values, right.values, radius)
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(np.concatenate(forests, axis=1)), names=["node", "root"]
            )

    return tile_pairs.select("visitors", "members").mapInArrow(
        compare_tiles, "node long, root long"
    )


def _build_spanning_forest(
    left: pa.StructArray, right: pa.StructArray, radius: int
) -> np.ndarray:
    """Compare all pairs across two tiles and return at most one edge per member, however many pairs match."""
    (left_nodes, left_bits), (right_nodes, right_bits) = (
        (field.to_numpy() for field in tile.flatten()) for tile in (left, right)
    )
    nodes = np.concatenate([left_nodes, right_nodes])
    roots = np.arange(len(nodes))
    for start in range(0, len(left), STRIP_ROWS):
        differing_bits = (
            left_bits[start : start + STRIP_ROWS, None] ^ right_bits
        ).view(np.uint64)
        rows, columns = np.divmod(
            np.flatnonzero(np.bitwise_count(differing_bits) <= radius), len(right)
        )
        union_sets(roots, start + rows, len(left) + columns)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    return np.stack([nodes, min_nodes[roots]])[:, nodes != min_nodes[roots]]
