"""Test SimHash against a reference implementation, and its clusters against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from quotemill.llm.queries import simhash_duplicates
from quotemill.llm.simhash import group_fingerprints, build_segment_masks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    generate_text,
    write_corpus,
)
from tests.support import make_df, collect_sorted_rows


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= radius],
    )


def test_job_matches_reference_implementation(spark, tmp_path):
    rng = random.Random(1)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        f"{long_text} tail",
        "a b c d",
        "a a a a b",
    ]
    texts += [generate_text(rng, 40) for _ in range(20)]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    cluster_ids = reference_clusters(fingerprints, 2)
    actual = collect_sorted_rows(
        simhash_duplicates(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    )
    assert actual == [
        (doc_id, f"{fingerprint:016x}", cluster_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert [cluster_ids[doc_id] for doc_id in (1, 2, 9, 10, 11)] == [0, 0, 8, 8, 11]


@pytest.mark.parametrize(("radius", "tile_rows"), [(2, 3), (3, 2048)])
def test_clusters_are_independent_of_tile_size(spark, radius, tile_rows):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values += [values[50]] * 220
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    rows = [
        (doc_id, fingerprint - (fingerprint >> 63 << 64))
        for doc_id, fingerprint in fingerprints.items()
    ]
    cluster_ids = reference_clusters(fingerprints, radius)

    fingerprints_df = make_df(
        spark,
        [*rows, rows[0], (None, 0), (None, 0x5A5A5A5A)],
        doc_id="bigint",
        fingerprint="bigint",
    )
    actual = collect_sorted_rows(
        group_fingerprints(fingerprints_df, radius, tile_rows), "doc_id", "component_id"
    )
    zero_hash_id = rows[0][0]
    assert actual == [
        (None, None),
        (None, cluster_ids[zero_hash_id]),
        *sorted([*cluster_ids.items(), (zero_hash_id, cluster_ids[zero_hash_id])]),
    ]


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**12])
def test_segment_masks_cover_every_bit_once(count):
    masks = build_segment_masks(count, 2048)
    assert sum(masks) == 2**64 - 1 and sum(map(int.bit_count, masks)) == 64
