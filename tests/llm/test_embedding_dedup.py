"""Test near-duplicate embedding detection against a brute-force, double-precision comparison of all pairs."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.embedding_dedup import (
    group_similar_embeddings,
    find_candidate_pairs,
    quantise,
)
from quotemill.llm.queries import embedding_duplicates
from quotemill.llm.sql import EMBEDDING_DUPLICATES
from tests.llm.support import (
    find_connected_components,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_tables_equal, make_df, collect_sorted_rows


def generate_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate unit vectors around a few centroids, with many cosine similarities close to the threshold."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(8, dimensions))[rng.integers(8, size=count)]
    vectors += rng.normal(0, 0.3, vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_candidate_filter_keeps_all_matches_and_prunes_dissimilar_pairs(dimensions):
    unit_vectors = generate_clustered_vectors(dimensions, 400, dimensions)
    tile = quantise(np.arange(400), unit_vectors)
    is_candidate = np.zeros((200, 200), bool)
    for rows, columns in find_candidate_pairs(tile[:200], tile[200:], 0.92):
        is_candidate[rows, columns] = True
    similarities = unit_vectors[:200] @ unit_vectors[200:].T
    assert (similarities >= 0.92).any() and is_candidate[similarities >= 0.92].all()
    assert not is_candidate[similarities < 0.88].any()


def test_groups_across_tiles_with_duplicates_and_invalid_rows(spark):
    unit_vectors = generate_clustered_vectors(1, 240, 16)
    # A third of the rows duplicate one vector. The last two are just above and just below the similarity threshold
    # relative to the row before them.
    angles = [0, np.arccos(0.93 + 1e-9), -np.arccos(0.93 - 1e-9)]
    boundary_vectors = [[np.cos(angle), np.sin(angle), *[0] * 14] for angle in angles]
    unit_vectors = np.vstack(
        [unit_vectors, np.tile(unit_vectors[3], (120, 1)), boundary_vectors]
    )
    labels = [*(i % 3 // 2 for i in range(240)), *[0] * 120, 5, 5, 5]
    scales = [
        10.0 ** (100 * (i % 5 - 2)) if i < 200 else 1 for i in range(len(unit_vectors))
    ]
    rows = [
        (i, (unit_vectors[i] * scales[i]).tolist(), label)
        for i, label in enumerate(labels)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *unit_vectors[0, 1:]],
        [np.nan] * 16,
        [np.inf] * 16,
    ] * 2
    edge_case_rows = [
        *((1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors)),
        (-1, [1.0, 2.0], 0),
    ]
    edge_case_rows += [(2000, rows[3][1], None), (2001, rows[3][1], None)]

    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(unit_vectors)), list(zip(*np.nonzero(adjacency)))
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    input_rows = [*rows, *edge_case_rows, rows[7], (None, rows[3][1], 0)]
    embeddings_df = add_conflicting_columns(
        make_df(
            spark, input_rows, vec_id="bigint", embedding="array<double>", label="int"
        )
    )
    actual = collect_sorted_rows(group_similar_embeddings(embeddings_df, tile_rows=30))
    assert actual == sorted(
        [*expected, *((row[0], 0, row[0], True) for row in edge_case_rows)]
    )
    assert [row[1] for row in expected[-3:]] == [1, 1, 0]


def test_job_matches_reference_sql(spark, tmp_path):
    rows = [
        (i, vector.tolist(), i % 2)
        for i, vector in enumerate(generate_clustered_vectors(2, 150, 12))
    ]
    corpus_dir = write_corpus(
        tmp_path,
        embeddings=[
            *rows,
            (200, None, 0),
            (201, [0.0] * 12, 0),
            (202, rows[0][1], None),
        ],
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(EMBEDDING_DUPLICATES))
    assert_tables_equal(embedding_duplicates(spark, corpus_dir).toArrow(), expected)
