"""Cost-balanced packing of documents into training sequences.

Attention makes one long document more expensive than several short ones of the same total length, and a training step
waits for its slowest sequence. Documents are therefore assigned, longest first, to the lowest-cost sequence they fit in.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.llm.repeats import salt_skewed_ids
from quotemill.llm.tokens import ID_BYTES

# Ids with up to this many rows are numbered within a pool. Ids with more are salted first to spread them across pools.
SKEW_THRESHOLD = 16
PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (
                "doc_id",
                "copy",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
            ),
            pa.int64(),
        ),
        "cost": pa.float64(),
        "ids": pa.binary(),
    }
)
PIECES_DDL = (
    "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


class Placement(NamedTuple):
    """A slice of ``length`` tokens of ``item``, starting at ``skipped``, placed at ``offset`` in ``sequence``."""

    item: int
    skipped: int
    length: int
    sequence: int
    offset: int


def attention_cost(length: int, model_width: int) -> float:
    """Estimate the compute cost of one document, in token equivalents.

    For model width w and length n, a layer costs 24 w^2 FLOPs per token plus 2 w n^2 for causal attention.
    """
    return length + length * length / (12 * model_width)


def pack_balanced(
    lengths: Sequence[int], capacity: int, model_width: int
) -> Iterator[Placement]:
    """Pack items, longest first, into the minimum number of sequences that can hold their tokens.

    Each item goes to the lowest-cost sequence it fits in. If it fits in none, it is split to fill the sequence with the
    most free space, and the remainder is requeued by length. Ties are broken by lowest item and sequence index.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapify(pending)
    # Item lengths never increase, so a sequence that fits one item fits all later ones until it is assigned an item.
    space_heap = [
        (-capacity, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    cost_heap: list[tuple[float, int, int]] = []
    while pending:
        neg_length, item, skipped = heappop(pending)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, cost, sequence = heappop(space_heap)
            heappush(cost_heap, (cost, sequence, -neg_free_space))
        cost, sequence, free_space = heappop(cost_heap)
        length = min(-neg_length, free_space)
        yield Placement(item, skipped, length, sequence, capacity - free_space)
        if length < -neg_length:
            heappush(pending, (neg_length + length, item, skipped + length))
        if length < free_space:
            heappush(
                space_heap,
                (
                    length - free_space,
                    cost + attention_cost(length, model_width),
                    sequence,
                ),
            )


def pack_documents(
    docs: DataFrame,
    ids_col: Column,
    capacity: int = 4096,
    model_width: int = 1024,
    pool_bytes: int = 2 << 20,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences and return one row per piece.

    ``ids_col`` computes the tokens in the format of ``token_ids``. A piece contains ``length`` token ``ids``, starting
    at index ``start`` of a document with ``doc_tokens`` tokens. It is placed at ``offset`` in ``sequence_id`` and adds
    ``cost`` to that sequence. Every token belongs to exactly one piece.

    Documents are split at multiples of ``capacity`` and hash-partitioned into pools of about ``pool_bytes`` of text,
    which are balanced independently. As a result, tokens are shuffled once, huge documents and skewed ids are spread
    across pools, the output is independent of input order, and each pool has less than one sequence of padding.

    Null or empty text produces only the EOS token. Null ids are packed like any other id. Rows with duplicate ids are
    all packed, with ``copy`` numbering them from 0. Empty input produces no pieces.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    id_stats = docs.groupBy("doc_id").agg(
        *aliased_columns(
            times="count(*)", volume="sum(coalesce(octet_length(text), 0) + 8L)"
        )
    )
    total_bytes, max_rows_per_id = id_stats.selectExpr(
        "coalesce(sum(volume), 0)", "coalesce(max(times), 0)"
    ).first()
    num_pools = total_bytes // pool_bytes + 1
    salted = (
        salt_skewed_ids(docs, SKEW_THRESHOLD)
        if max_rows_per_id > SKEW_THRESHOLD
        else docs.selectExpr("*", "0L AS copy")
    )
    chunks = (
        salted.select("doc_id", "copy", ids_col.alias("ids"))
        .selectExpr(
            "*", f"length(ids) DIV {ID_BYTES} AS doc_tokens", "xxhash64(ids) AS digest"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, doc_tokens - 1, {capacity:d})) AS start"
        )
        .selectExpr(
            "doc_id",
            "copy",
            "digest",
            "start",
            "doc_tokens",
            f"substring(ids, CAST({ID_BYTES} * start + 1 AS int), {ID_BYTES * capacity:d}) AS ids",
            f"pmod(xxhash64(doc_id, copy, start), {num_pools}) AS pool",
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        # Rows sharing an id sort the same way in every pool (longest first), so a row's chunks get the same copy number.
        sort_keys = [
            ("doc_tokens", "descending"),
            *((name, "ascending") for name in ("doc_id", "copy", "digest", "start")),
        ]
        return pa.Table.from_pylist(
            list(_pieces(pool.sort_by(sort_keys).to_pylist(), capacity, model_width)),
            PIECES_SCHEMA,
        )

    return chunks.groupBy("pool").applyInArrow(pack_pool, PIECES_DDL)


def _pieces(chunks: list[dict], capacity: int, model_width: int) -> Iterator[dict]:
    key_counts: Counter = Counter()
    for chunk in chunks:
        key = chunk["doc_id"], chunk["copy"], chunk["start"]
        chunk["copy"] += key_counts[key]
        key_counts[key] += 1
    for placement in pack_balanced(
        [len(chunk["ids"]) // ID_BYTES for chunk in chunks], capacity, model_width
    ):
        chunk = chunks[placement.item]
        yield chunk | {
            "start": chunk["start"] + placement.skipped,
            "length": placement.length,
            "sequence_id": chunk["pool"] << 32 | placement.sequence,
            "offset": placement.offset,
            "cost": attention_cost(placement.length, model_width),
            "ids": chunk["ids"][
                ID_BYTES
                * placement.skipped : ID_BYTES
                * (placement.skipped + placement.length)
            ],
        }


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Build one row per training sequence, with its padded ``ids``, piece ``lengths`` and total ``cost``."""
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    aggregations = aliased_columns(
        pieces="sort_array(collect_list(struct(offset, length, ids)))", cost="sum(cost)"
    )
    concat_ids_expr = "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*aggregations)
        .selectExpr(
            "sequence_id",
            f"rpad({concat_ids_expr}, {ID_BYTES * capacity:d}, X'{pad_hex}') AS ids",
            "pieces.length AS lengths",
            "cost",
        )
    )
