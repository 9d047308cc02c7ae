"""Deterministic document sampling and fold assignment based on id hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.ordering import top_n_per_key
from quotemill.session import create_small_df

MAX_LABELS = 1024


def fold_id(num_folds: int) -> Column:
    """Return a document's fold for held-out evaluation: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.expr(f"crc32(CAST(doc_id AS string)) % {num_folds:d}")


def sample_per_label(labeled_docs: DataFrame, limit: int) -> tuple[DataFrame, dict]:
    """Return the rows with the ``limit`` smallest ``doc_id`` hashes per ``label``, and each label's total row count.

    Rows with a null label are dropped. Hashes are uniformly distributed, so a label's count gives an approximate cutoff
    that retains about twice the limit. Only those rows are shuffled to find the exact cutoff, which is then used to
    filter the input.
    """
    hashed_docs = labeled_docs.filter("label IS NOT NULL").withColumn(
        "_rank", F.xxhash64("doc_id")
    )
    label_counts = dict(hashed_docs.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier takes at most {MAX_LABELS} different labels.")

    def filter_by_cutoffs(cutoffs: list) -> DataFrame:
        cutoffs_df = create_small_df(
            hashed_docs.sparkSession,
            cutoffs,
            {"label": dict(hashed_docs.dtypes)["label"], "_cutoff": "bigint"},
        )
        return hashed_docs.join(F.broadcast(cutoffs_df), "label").filter(
            "_rank <= _cutoff"
        )

    approx_cutoffs = [
        (label, min(2**64 * (2 * limit + 64) // count, 2**64 - 1) - 2**63)
        for label, count in label_counts.items()
    ]
    smallest_hashes = top_n_per_key(
        filter_by_cutoffs(approx_cutoffs).select("label", "_rank"),
        ["label"],
        "_rank",
        limit,
    )
    return (
        filter_by_cutoffs(
            smallest_hashes.groupBy("label").max("_rank").collect()
        ).select(*labeled_docs.columns),
        label_counts,
    )
