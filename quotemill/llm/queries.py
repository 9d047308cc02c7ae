"""Predefined jobs over a directory containing ``documents``, ``embeddings`` and ``labels`` as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import recipe
from quotemill.llm.class_ngrams import fit_class_model
from quotemill.llm.embedding_dedup import group_similar_embeddings
from quotemill.llm.identifiers import PII_KINDS
from quotemill.llm.language import fit_language_model
from quotemill.llm.mixing import compute_document_sizes, with_copies
from quotemill.llm.pii import find_personal_data
from quotemill.llm.sampling import fold_id
from quotemill.llm.simhash import group_by_simhash
from quotemill.llm.tokens import get_tokenizer_path
from quotemill.llm.toxicity import fit_toxicity


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the cost-balanced sequences, with a checksum instead of its token ids."""
    return recipe.pack_with_checksums(
        recipe.read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is the representative."""
    return group_similar_embeddings(
        recipe.read_table(spark, data_dir, "embeddings"), recipe.MIN_COSINE
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = group_by_simhash(
        recipe.read_table(spark, data_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.HAMMING_RADIUS,
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's most likely language and its probability, holding out 25% from training."""
    docs = recipe.read_table(spark, data_dir, "documents")
    is_held_out = fold_id(4) == 2
    model = fit_language_model(
        docs.filter(~is_held_out),
        get_tokenizer_path(recipe.PIECE_VOCABULARY_FILE, tokenizer_dir),
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the words it adds to the mix across all copies."""
    doc_sizes = compute_document_sizes(recipe.read_table(spark, data_dir, "documents"))
    return with_copies(doc_sizes, recipe.plan_source_mix(doc_sizes)).selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "row.size * copies AS taken",
        "row.source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 25% of the labels from training."""
    docs = recipe.read_table(spark, data_dir, "documents")
    is_held_out = fold_id(4) == 2
    model = fit_toxicity(
        docs, recipe.read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and class trigram models, holding out 10% from training."""
    docs = recipe.read_table(spark, data_dir, "documents")
    is_held_out = fold_id(10) == 0
    model = fit_class_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the rule-based PII spans, plus all spans as ``kind:start:end``."""

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detections = find_personal_data(
        recipe.read_table(spark, data_dir, "documents"), carry=["doc_id"]
    )
    return detections.selectExpr(
        "row.doc_id", "spans", "filter(spans, span -> span.by_rule) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_learned",
    )
