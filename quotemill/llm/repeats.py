"""Skew-safe numbering of rows that share a ``doc_id``, even when one id (or null) covers much of the corpus."""

from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.operators.skew import skew_safe_join
from quotemill.session import materialize

SALTS = 1 << 18
BLOCK_ROWS = 4096


def salt_skewed_ids(docs: DataFrame, skew_threshold: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``copy``, which numbers the rows of skewed ids and is 0 for all other rows.

    An id is skewed if it has more than ``skew_threshold`` rows. Identical rows are collapsed to counts before the
    shuffle and expanded again afterwards in blocks. Distinct texts are numbered within hash salts, offset by the total
    size of the preceding salts. No task therefore processes all rows of an id, and the numbering is independent of
    input order. Null is treated as a regular id.
    """
    # Wrap the id in a struct to get a null-safe join key.
    keyed_docs = docs.selectExpr("struct(doc_id) AS key", "text")
    skewed_keys = materialize(
        keyed_docs.groupBy("key")
        .count()
        .filter(f"count > {skew_threshold:d}")
        .select("key"),
        "crowded-ids",
    )
    text_counts = (
        keyed_docs.join(skewed_keys, "key", "semi")
        .groupBy("key", "text")
        .agg(*aliased_columns(times="count(*)"))
    )
    salted_texts = materialize(
        text_counts.selectExpr("*", f"pmod(xxhash64(text), {SALTS}) AS salt"),
        "crowded-texts",
    )
    salt_offsets = (
        salted_texts.groupBy("key", "salt")
        .agg(*aliased_columns(size="sum(times)"))
        .selectExpr(
            "key",
            "salt",
            "sum(size) OVER (PARTITION BY key ORDER BY salt) - size AS before",
        )
    )
    numbered = (
        skew_safe_join(salted_texts, salt_offsets, ["key", "salt"])
        .selectExpr(
            "*",
            "before + sum(times) OVER (PARTITION BY key, salt ORDER BY text) AS stop",
        )
        .selectExpr(
            "key",
            "text",
            "stop",
            f"explode(sequence(stop - times, stop - 1, {BLOCK_ROWS})) AS first",
        )
        .repartition("key", "first")
        .selectExpr(
            "key.doc_id",
            "text",
            f"explode(sequence(first, least(first + {BLOCK_ROWS}, stop) - 1)) AS copy",
        )
    )
    return (
        keyed_docs.join(skewed_keys, "key", "anti")
        .selectExpr("key.doc_id", "text", "0L AS copy")
        .unionByName(numbered)
    )
