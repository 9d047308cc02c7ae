"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
only the columns of the ``documents`` table. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import recipe
from quotemill.llm.language import fit_language_model, filter_by_language
from quotemill.llm.mixing import compute_document_sizes, apply_mix_plan
from quotemill.llm.pii import find_personal_data, redact_spans
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.llm.tokens import get_tokenizer_path
from quotemill.session import configure, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop texts that are null, have no letters or are ambiguous.

    Filtering ignores a row's own label. If no row is labelled, no language can be identified and all rows are dropped.
    """
    docs = _select_document_columns(spark, docs)
    return filter_by_language(
        docs, fit_language_model(docs, get_tokenizer_path(recipe.PIECE_VOCABULARY_FILE))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Null and blank texts form one cluster; null ids are dropped."""
    return drop_near_duplicates(
        _select_document_columns(spark, docs),
        recipe.SHINGLE_WORDS,
        recipe.HAMMING_RADIUS,
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` for changed texts. All rows are kept; null texts stay null."""
    with_spans = find_personal_data(_select_document_columns(spark, docs)).select(
        "row.*", "spans"
    )
    redacted = with_spans.withColumn(
        "text", redact_spans(F.col("text"), F.col("spans"))
    )
    return redacted.withColumn(
        "n_chars", F.expr("if(size(spans) > 0, length(text), n_chars)")
    ).drop("spans")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole rows so each source, including null, meets its target word share. Duplicates keep their id."""
    docs = _select_document_columns(spark, docs)
    return apply_mix_plan(docs, recipe.plan_source_mix(compute_document_sizes(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return chunks with ids and positions. Null text counts as empty."""
    return recipe.pack_with_checksums(_select_document_columns(spark, docs))


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``, storing each result under ``spark.checkpoint.dir``."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return docs.select(*DOCUMENT_COLUMNS)
