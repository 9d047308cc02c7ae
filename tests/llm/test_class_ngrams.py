"""Test exchange clustering against brute force, and scores against Python and SQL reference implementations."""

import random
import re
import zlib
from collections import Counter
from math import log10

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import recipe
from quotemill.llm.class_ngrams import (
    BACKOFF_WEIGHT,
    END,
    RARE,
    RESERVED,
    fit_class_model,
)
from quotemill.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    log_likelihood,
)
from quotemill.llm.queries import language_model_scores
from quotemill.llm.sql import UNIGRAM_SCORES
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, collect_sorted_rows

ROLES = ("subject", "verb", "object")


def tokenize(text: str | None) -> list[str]:
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        " ",
    ]


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = (
        np.random.default_rng(1)
        .poisson(np.random.default_rng(2).exponential(3, (20, 20)))
        .astype(float)
    )
    classes = run_exchange_clustering(bigrams, 6, reserved=2, max_sweeps=100)
    assert list(classes[:2]) == [0, 1] and classes[2:].min() == 2
    converged_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 6))
    for word in range(2, 20):
        for target_class in range(2, 6):
            reassigned = np.where(np.arange(20) == word, target_class, classes)
            assert (
                log_likelihood(count_class_bigrams(bigrams, reassigned, 6))
                <= converged_log_likelihood + 1e-9
            )


def test_classes_match_grammatical_roles_and_scores_match_reference(spark):
    rng = random.Random(1)

    def generate_clauses(count: int, roles=ROLES) -> str:
        return " ".join(
            f"{role}{int(rng.expovariate(0.2))}" for _ in range(count) for role in roles
        )

    training_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_clauses(5000),
        *(generate_clauses(4) for _ in range(200)),
    ]
    model = fit_class_model(
        documents(spark, enumerate(training_texts)),
        class_count=5,
        core_words=18,
        lexicon_words=60,
    )
    classes = {
        " ": END,
        **dict(zip(model.lexicon.to_pylist(), model.classes[RESERVED:])),
    }
    classes_by_role = [
        {class_id for word, class_id in classes.items() if word.startswith(role)}
        for role in ROLES
    ]
    assert 50 < len(model.lexicon) <= 60 and sorted(map(sorted, classes_by_role)) == [
        [2],
        [3],
        [4],
    ]

    def get_class_trigrams(text: str | None) -> list[tuple]:
        class_ids = [END, END, *(classes.get(token, RARE) for token in tokenize(text))]
        return list(zip(class_ids, class_ids[1:], class_ids[2:]))

    token_counts = Counter(token for text in training_texts for token in tokenize(text))
    class_masses = Counter({RARE: 0.1})
    for word, count in token_counts.items():
        class_masses[classes.get(word, RARE)] += count + 0.1
    ngram_counts = Counter(
        ngram[skip:]
        for text in training_texts
        for ngram in get_class_trigrams(text)
        for skip in (0, 1)
    )

    def reference_score(text: str | None) -> float:
        total = 0
        for token, ngram in zip(tokenize(text), get_class_trigrams(text)):
            likelihood = class_masses[ngram[-1]] / class_masses.total()
            for suffix in (ngram[1:], ngram):
                context_count = sum(
                    ngram_counts[*suffix[:-1], next_class] for next_class in range(5)
                )
                likelihood = (ngram_counts[suffix] + BACKOFF_WEIGHT * likelihood) / (
                    context_count + BACKOFF_WEIGHT
                )
            total += log10(
                likelihood * (token_counts[token] + 0.1) / class_masses[ngram[-1]]
            )
        return total

    texts = [
        generate_clauses(200),
        generate_clauses(200, ROLES[::-1]),
        "SUBJECT1 never seen",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = model.score(
        documents(spark, [(None, texts[0]), (0, texts[0]), *enumerate(texts)])
    )
    actual = collect_sorted_rows(
        scored_df, "doc_id", "n_tokens", "n_known", "score", "perplexity"
    )
    in_vocabulary = [
        [token in token_counts for token in tokenize(text)] for text in texts
    ]
    expected = list(
        zip(
            map(len, in_vocabulary),
            map(sum, in_vocabulary),
            map(reference_score, texts),
        )
    )
    assert_rows_equal(
        [row[1:4] for row in actual], [expected[0], expected[0], *expected]
    )
    assert actual[3][4] > 10 * actual[2][4]


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    table = recipe.read_table(spark, sample_dir, "documents").toArrow()
    is_training = [
        zlib.crc32(str(doc_id).encode()) % 10 != 0
        for doc_id in table["doc_id"].to_pylist()
    ]
    with duckdb.connect() as connection:
        connection.register(
            "documents", table.append_column("is_training", pa.array(is_training))
        )
        expected = pa.table(connection.sql(UNIGRAM_SCORES))
    actual = language_model_scores(spark, sample_dir).toArrow()
    assert_rows_equal(
        collect_sorted_rows(actual.select(expected.column_names)),
        collect_sorted_rows(expected),
    )
    held_out = actual.filter(actual["held_out"]).to_pandas()
    assert len(held_out) == is_training.count(False)
    assert (held_out.score > held_out.base_score).mean() == pytest.approx(1, abs=0.15)
