"""Test each corpus pipeline stage, and run every job on empty tables. All personal data is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm import queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import discover_jobs, get_physical_plan, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tokenizer_dir):
    rng = random.Random(1)
    languages = ["north", "south"] * 30
    clean_rows = [
        (doc_id, generate_text(rng, 80, lang), lang, "abc"[doc_id % 3], 1)
        for doc_id, lang in enumerate(languages)
    ]
    long_text = generate_text(rng, 20_000)
    retained_rows = [
        *clean_rows,
        (60, long_text, None, None, None),
        (61, f"{generate_text(rng, 80)} a@example.org", "north", "a", 1),
    ]
    dropped_by_dedup = [
        clean_rows[0],
        (70, clean_rows[2][1].upper(), "north"),
        (71, f"{long_text} an", "north"),
        (None, generate_text(rng, 9)),
    ]
    unknown_language_rows = [
        (80, None, "north", "a"),
        (81, "", None, None),
        (82, "12 34 !!", "south", "b"),
    ]

    docs_df = documents(
        spark, [*retained_rows, *dropped_by_dedup, *unknown_language_rows]
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        table = stage(spark, docs_df, "unused").toArrow()
        stage_outputs.append(table.to_pylist())
        docs_df = add_conflicting_columns(spark.createDataFrame(table).coalesce(2))
    language_filtered, deduplicated, redacted, mixed, pieces = stage_outputs

    def count_doc_ids(rows) -> Counter:
        return Counter(row["doc_id"] for row in rows)

    assert all(list(rows[0]) == DOCUMENTS_SCHEMA.names for rows in stage_outputs[:-1])
    assert count_doc_ids(language_filtered) == Counter(
        row[0] for row in [*retained_rows, *dropped_by_dedup]
    )
    assert sorted(tuple(row.values()) for row in deduplicated) == retained_rows
    redacted_text = retained_rows[-1][1].replace("a@example.org", "[EMAIL]")
    assert sorted(tuple(row.values()) for row in redacted) == [
        *retained_rows[:-1],
        (61, redacted_text, "north", "a", len(redacted_text)),
    ]
    # Of the 24,881-word budget, sources a and b are upsampled 3x, leaving 2,506 for c and 12,532 for the long text.
    assert Counter(row["source"] for row in mixed) == {
        "a": 3 * 21,
        "b": 3 * 20,
        "c": 31,
        None: 1,
    }
    assert count_doc_ids(
        piece for piece in pieces if piece["start"] == 0
    ) == count_doc_ids(mixed)


def test_null_and_blank_texts_are_deduplicated_together(spark):
    docs_df = documents(spark, [(3, None), (2, " "), (4, ""), (5, "some words")])
    assert collect_sorted_rows(
        corpus_pipeline.remove_near_duplicates(spark, docs_df, "unused"), "doc_id"
    ) == [(2,), (5,)]


@pytest.mark.parametrize("job", [*discover_jobs(queries).values(), corpus_pipeline.run])
def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path, tokenizer_dir, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_python_udfs_run_once_and_filtering_does_not_shuffle(spark, tokenizer_dir):
    docs_df = documents(spark, [(1, "some words", "north", "a")])
    filter_plan, packing_plan = (
        get_physical_plan(corpus_pipeline.STAGES[index][1](spark, docs_df, "unused"))
        for index in (0, -1)
    )
    assert (filter_plan.count("apply("), filter_plan.count("Exchange")) == (1, 0)
    assert (packing_plan.count("apply("), packing_plan.count("Exchange")) == (1, 1)
