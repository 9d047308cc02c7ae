"""Test token IDs against the reference tokenizer, and packing via round trips and a brute-force search."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import arrays, recipe, repeats
from quotemill.llm.packing import (
    assemble_sequences,
    attention_cost,
    pack_balanced,
    pack_documents,
)
from quotemill.llm.queries import packed_pieces
from quotemill.llm.tokens import token_ids, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows


def load_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        recipe.EOS_TOKEN_ID,
    ]


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "by_word"), [(recipe.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, tokenizer_dir, name, by_word):
    rng = random.Random(1)
    fragments = [
        *"aZéÉßÿ×µ's.,!?%)=<|7 \n ̸́漢Σ",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "Word",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    path = get_tokenizer_path(name, tokenizer_dir)
    tokenized_df = documents(spark, enumerate(texts)).select(
        "doc_id", token_ids("text", path, recipe.EOS_TOKEN_ID, by_word)
    )
    assert [
        unpack_token_ids(ids) for _, ids in collect_sorted_rows(tokenized_df)
    ] == list(map(load_encoder(path), texts))


def test_word_cache_lookups_are_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(arrays, "CACHE_BYTES", 20)
    cache = arrays.WordCache(pa.compute.utf8_upper)
    for words in (["a", "b", "a"], ["b", "cc", "dd", "a"], [], ["a", "e"]):
        indices, cached_values = cache.look_up(pa.array(words, pa.string()))
        assert cached_values.take(indices).to_pylist() == [
            word.upper() for word in words
        ]


@given(st.lists(st.integers(1, 16), max_size=30))
def test_assigns_each_item_to_lowest_cost_sequence_with_capacity(lengths):
    used_tokens = [0] * -(-sum(lengths) // 16)
    costs = [0.0] * len(used_tokens)
    remaining = list(lengths)
    for placement in pack_balanced(lengths, 16, model_width=1):
        assert (
            remaining[placement.item]
            == max(remaining)
            == lengths[placement.item] - placement.skipped
        )
        assert placement.offset == used_tokens[placement.sequence]
        if candidate_costs := [
            costs[sequence]
            for sequence, used in enumerate(used_tokens)
            if used + max(remaining) <= 16
        ]:
            assert (placement.length, costs[placement.sequence]) == (
                max(remaining),
                min(candidate_costs),
            )
        else:
            assert placement.offset == min(used_tokens) == 16 - placement.length
        used_tokens[placement.sequence] += placement.length
        costs[placement.sequence] += attention_cost(placement.length, 1)
        remaining[placement.item] -= placement.length
    assert not any(remaining) and max(used_tokens, default=0) <= 16


def test_balances_by_attention_cost_not_length():
    # The first sequence has fewer tokens than the second (50 vs. 52) but a higher attention cost.
    assert [
        placement.sequence
        for placement in pack_balanced([50, 26, 26, 5], 60, model_width=1)
    ] == [0, 1, 1, 1]


def test_packed_pieces_reconstruct_every_document(spark, tokenizer_dir):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (9, texts[9]), (9, texts[9]), (None, "no id")]
    path = get_tokenizer_path(recipe.TOKENIZER_FILE, tokenizer_dir)

    def pack_rows(input_rows):
        return pack_documents(
            documents(spark, input_rows),
            token_ids("text", path, 2, True),
            128,
            8,
            pool_bytes=20_000,
        )

    pieces = pack_rows(rows).toArrow()
    reconstructed = defaultdict(list)
    sequences = defaultdict(list)
    for piece in pieces.sort_by("start").to_pylist():
        assert piece["start"] == len(reconstructed[piece["doc_id"], piece["copy"]])
        reconstructed[piece["doc_id"], piece["copy"]] += unpack_token_ids(piece["ids"])
    for piece in pieces.sort_by("offset").to_pylist():
        assert piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += unpack_token_ids(piece["ids"])
    encode = load_encoder(path)
    assert reconstructed == {
        (doc_id, 0): encode(text) for doc_id, text in rows
    } | dict.fromkeys([(9, 1), (9, 2)], encode(texts[9]))
    assert sum(map(len, sequences.values())) > 0.97 * 128 * len(sequences)

    assembled = collect_sorted_rows(
        assemble_sequences(pack_rows(rows[::-1]), 128, pad_id=7), "sequence_id", "ids"
    )
    assert {sequence_id: unpack_token_ids(ids) for sequence_id, ids in assembled} == {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_rows_with_duplicate_ids_stay_separate_and_are_balanced_across_pools(
    spark, tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(repeats, "SALTS", 5)
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 64)
    rng = random.Random(3)
    skewed_rows = [
        *((None, generate_text(rng, 20)) for _ in range(300)),
        *[(1, generate_text(rng, 20))] * 300,
        (1, None),
    ]
    # These rows have the same length, but their first and second chunks sort in opposite orders.
    swapped_chunk_rows = [(2, "a " * 32 + "b " * 32), (2, "b " * 32 + "a " * 32)]
    rows = [*skewed_rows, *swapped_chunk_rows]
    path = get_tokenizer_path(recipe.TOKENIZER_FILE, tokenizer_dir)
    pieces = pack_documents(
        documents(spark, rows), token_ids("text", path, 2, True), 32, pool_bytes=5000
    ).toArrow()

    reconstructed = defaultdict(tuple)
    pool_sizes = Counter()
    for piece in pieces.sort_by("start").to_pylist():
        reconstructed[piece["doc_id"], piece["copy"]] += tuple(
            unpack_token_ids(piece["ids"])
        )
        pool_sizes[piece["sequence_id"] >> 32] += piece["length"]
    encode = load_encoder(path)
    id_counts = Counter(doc_id for doc_id, _ in rows)
    assert reconstructed.keys() == {
        (doc_id, copy) for doc_id in id_counts for copy in range(id_counts[doc_id])
    }
    expected = Counter((doc_id, tuple(encode(text))) for doc_id, text in rows)
    assert (
        Counter((doc_id, ids) for (doc_id, _), ids in reconstructed.items()) == expected
    )
    assert len(pool_sizes) > 10 and max(
        pool_sizes.values()
    ) < 2 * pool_sizes.total() / len(pool_sizes)


def test_piece_checksums_match_on_sample_corpus(spark, sample_dir, tokenizer_dir):
    encode = load_encoder(get_tokenizer_path(recipe.TOKENIZER_FILE, tokenizer_dir))
    ids_by_doc = {
        row.doc_id: encode(row.text)
        for row in recipe.read_table(spark, sample_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(expected_ids),
            zlib.crc32(expected_ids[piece.start :][: piece.length]),
        )
