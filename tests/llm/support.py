"""Synthetic documents and pure-Python reference implementations for the operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row ids start pool fingerprint component_id node position size rank origin copies budget spans document "
    "word count serial score body first _rank"
).split()
SYLLABLES = {
    "north": "sk str th ing er an ow ld".split(),
    "south": "ma lo ri ta que ción ña es".split(),
    "east": "пр ов ст на ий ко ль".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "12 34 !!",
    "İÉ ẞΣ é   😀\x1c漢字",
    "\x0bA\x0cB\rC D\x00",
]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate sentences of random words in a synthetic language."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", "."]) for word in words)


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame in up to two partitions, with extra columns that collide with internal names."""
    return add_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).coalesce(2)
    )


def write_corpus(output_dir, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def find_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
