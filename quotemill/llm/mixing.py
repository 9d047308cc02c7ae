"""Mix data sources to target weights using hash thresholds, without sorting the documents.

Each source contributes a number of full passes over its documents, plus the documents whose id hash is below a
threshold. The threshold is found from a histogram of sizes per hash bucket, refining only the boundary bucket.
Hashes are deterministic, so the mix for a smaller budget is a subset of the mix for any larger budget.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import aliased_columns
from quotemill.operators.ordering import with_global_row_number
from quotemill.session import materialize

RANK_BITS = 60
BUCKET_BITS = 10
RANK = f"shiftrightunsigned(xxhash64('mix', doc_id), {64 - RANK_BITS})"
# Wrap the source in a struct to get a null-safe join key.
SOURCE_KEY = "struct(source) AS origin"


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and word count ``size`` (0 for null text), materialized to scan the text once."""
    word_count_expr = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"
    return materialize(
        docs.selectExpr("doc_id", "source", f"{word_count_expr} AS size"), "sizes"
    )


def assign_round_robin_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    numbered_sources = with_global_row_number(
        doc_sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return numbered_sources.select(
        "source", weights[(F.col("position") - 1) % len(weight_cycle)].alias("weight")
    )


def compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_passes: float,
) -> DataFrame:
    """Compute ``source_size`` and ``target``, in words, for each ``source`` and ``budget``.

    A budget is a fraction of the total corpus size and is allocated by weight. Targets are capped at ``max_passes``
    times the source size, and the excess is redistributed until none exceeds its cap. Sources without a positive
    weight get a target of 0. Only sums over the sources are collected, so this scales to one source per crawled host.
    """
    sizes = doc_sizes.selectExpr("source", "size", "0D AS weight")
    combined = sizes.unionByName(
        weights.selectExpr(
            "source", "0L AS size", "greatest(double(weight), 0) AS weight"
        )
    )
    sources = materialize(
        combined.groupBy("source").agg(
            *aliased_columns(source_size="sum(size)", weight="max(weight)")
        ),
        "mix",
    )
    levels = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.lit(_level(sources, budget, max_passes)).alias("level"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    target_expr = f"least({float(max_passes)}D * source_size, weight * level) AS target"
    return sources.select("*", F.inline(F.array(*levels))).selectExpr(
        "source", "budget", "source_size", target_expr
    )


def _level(sources: DataFrame, budget: float, max_passes: float) -> float:
    """Compute the words per unit of weight for uncapped sources by water-filling.

    Each iteration redistributes the budget that the capped sources leave unused.
    """
    level = 0.0
    while True:
        is_capped = F.col("source_size") * float(max_passes) <= F.col("weight") * level
        remaining = budget * F.sum("source_size") - max_passes * F.sum(
            F.when(is_capped, F.col("source_size")).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 3.0,
) -> DataFrame:
    """Extend ``compute_source_targets`` with the full ``passes`` and hash ``threshold`` that meet each target.

    ``doc_sizes`` comes from ``compute_document_sizes``, and ``weights`` has columns (source, weight). Documents are
    never split, so a source misses its target by at most half a document. Rows with the same id, including null, have
    the same hash and are sampled together. Null is treated as a regular source, a source with no words contributes
    nothing, and empty input produces an empty plan.
    """
    targets = compute_source_targets(doc_sizes, weights, budgets, max_passes)
    state = materialize(
        targets.selectExpr(
            "*",
            SOURCE_KEY,
            "coalesce(floor(try_divide(target, source_size)), 0) AS passes",
        )
        .selectExpr("*", "0L AS threshold", "target - passes * source_size AS wanted")
        .selectExpr("*", "wanted > 0 AS is_open"),
        "mix",
    )
    hashed_docs = doc_sizes.filter("size > 0").selectExpr(
        SOURCE_KEY, "size", f"{RANK} AS rank"
    )
    for shift in range(RANK_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        if state.filter("is_open").isEmpty():
            break
        refined = _refine_thresholds(state.filter("is_open"), hashed_docs, shift)
        state = materialize(state.filter("NOT is_open").unionByName(refined), "mix")
    return state.select(*targets.columns, "passes", "threshold")


def _refine_thresholds(
    state: DataFrame, hashed_docs: DataFrame, shift: int
) -> DataFrame:
    """Bucket the hash range above each threshold and advance the threshold to the bucket that reaches the target."""
    passthrough_cols = [
        name for name in state.columns if name not in ("threshold", "wanted", "is_open")
    ]
    histogram = (
        hashed_docs.join(state, "origin")
        .withColumn("bucket", F.expr(f"shiftright(rank - threshold, {shift})"))
        .filter(f"bucket BETWEEN 0 AND {(1 << BUCKET_BITS) - 1}")
        .groupBy(*state.columns, "bucket")
        .agg(*aliased_columns(words="sum(size)", is_mixed="min(rank) < max(rank)"))
        .selectExpr(
            "*",
            "sum(words) OVER (PARTITION BY origin, budget ORDER BY bucket) - words AS before",
        )
    )
    include_bucket = "NOT is_mixed AND 2 * (wanted - before) >= words"
    return histogram.filter("before <= wanted AND wanted < before + words").selectExpr(
        *passthrough_cols,
        f"threshold + shiftleft(bucket + int({include_bucket}), {shift}) AS threshold",
        "wanted - before AS wanted",
        "is_mixed AS is_open",
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` (doc_id, source, ...) as a ``row`` struct with its number of ``copies`` per budget."""
    hashed_docs = docs.selectExpr("struct(*) AS row", SOURCE_KEY, f"{RANK} AS rank")
    joined = hashed_docs.join(plan.selectExpr("*", SOURCE_KEY), "origin")
    return joined.selectExpr(
        "row",
        "budget",
        "source_size",
        "target",
        "passes + int(rank < threshold) AS copies",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Resample ``docs`` according to the plan for ``budget``, repeating rows as needed and preserving all columns."""
    copy_counts = with_copies(docs, plan.filter(F.col("budget") == float(budget)))
    return copy_counts.selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    ).select("row.*")
