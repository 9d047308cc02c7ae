"""Configuration and helpers shared by the predefined jobs and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.mixing import assign_round_robin_weights, plan_mix
from quotemill.llm.packing import pack_documents
from quotemill.llm.tokens import token_ids, get_tokenizer_path
from quotemill.session import configure

PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
MIN_COSINE = 0.93
SOURCE_WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def plan_source_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a source mix whose budget equals the total word count of the corpus."""
    return plan_mix(
        doc_sizes,
        assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        max_passes=MAX_PASSES,
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` and add a CRC-32 checksum of each piece's token ids."""
    ids_col = token_ids(
        "text",
        get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        by_word=True,
    )
    placement_cols = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pack_documents(docs, ids_col, SEQUENCE_TOKENS).selectExpr(
        *placement_cols, "copy", "cost", "ids"
    )
