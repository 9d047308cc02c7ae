"""A naive Bayes classifier that predicts the vendor's sentiment label from the words of a headline.

The model is a table with one row per word and label, so training is an aggregation and inference is a join,
regardless of vocabulary size.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import aliased_columns
from quotemill.session import materialize
from quotemill.sources.warehouse import Layer, Table

# Feature selection: the minimum chi-square per degree of freedom of a word's label distribution against the priors.
# Company names and stop words score about 1 and would only add noise.
MIN_CHI_SQUARE = 3
# Pseudo-count, in stories, that smooths each word's label distribution towards the priors.
SMOOTHING_STORIES = 5
# Weights are stored as fixed-point integers so that their sums do not depend on row order.
WEIGHT_SCALE = 1_000_000
# Sentinel token added to every title in training. It cannot occur as a real word, and its weight is the log prior.
PRIOR_TOKEN = "<any>"

WORD_WEIGHTS = Table(
    "headline_word_evidence",
    {"word": "string", "label": "string", "evidence": "bigint"},
)

_WORD_WINDOW = "OVER (PARTITION BY word)"
_TITLE_WORDS = r"array_distinct(regexp_extract_all(lower(title), r'[\p{L}\p{N}]+', 0))"


def fit_word_weights(labelled: DataFrame) -> DataFrame:
    """Fit a log-odds weight for each informative word in ``title`` and each ``label`` it co-occurs with."""
    words = labelled.selectExpr(
        "label", f"explode({_TITLE_WORDS} || array('{PRIOR_TOKEN}')) AS word"
    )
    counts = words.groupBy("word", "label").agg(*aliased_columns(seen="count(*)"))
    totals = labelled.selectExpr(
        "struct(count(*) AS stories, count(DISTINCT label) AS labels)"
    ).scalar()
    priors = (
        labelled.groupBy("label")
        .agg(*aliased_columns(stories="count(*)"))
        .withColumn("totals", totals)
        .selectExpr(
            "label", "stories / totals.stories AS prior", "totals.labels - 1 AS freedom"
        )
    )
    chi_square = f"sum(seen * seen / prior) {_WORD_WINDOW} / sum(seen) {_WORD_WINDOW} - sum(seen) {_WORD_WINDOW}"
    log_weight = f"if(word = '{PRIOR_TOKEN}', ln(prior), log1p(seen / ({SMOOTHING_STORIES} * prior)))"
    return (
        counts.join(priors, "label")
        .selectExpr("*", f"{chi_square} AS chi_square")
        .filter(f"word = '{PRIOR_TOKEN}' OR chi_square >= {MIN_CHI_SQUARE} * freedom")
        .selectExpr(
            "word", "label", f"bigint({WEIGHT_SCALE} * {log_weight}) AS evidence"
        )
    )


def predict_labels(titles: DataFrame, word_weights: DataFrame) -> DataFrame:
    """Predict the highest-scoring label for each ``url`` from its ``title``. Out-of-vocabulary words are ignored.

    The per-label priors are unioned in after the join to avoid skew, since every title would share their join key.
    """
    priors = (
        word_weights.filter(F.col("word") == PRIOR_TOKEN)
        .selectExpr("collect_list(struct(label, evidence))")
        .scalar()
    )
    return (
        titles.selectExpr("url", f"explode({_TITLE_WORDS}) AS word")
        .join(word_weights, "word")
        .drop("word")
        .unionByName(
            titles.select("url", priors.alias("priors")).selectExpr(
                "url", "inline(priors)"
            )
        )
        .groupBy("url", "label")
        .agg(*aliased_columns(evidence="sum(evidence)"))
        .groupBy("url")
        .agg(*aliased_columns(predicted_label="max(struct(evidence, label)).label"))
    )


def classify_headline_sentiment(
    stories: DataFrame, layer: Layer, cutoff: date
) -> DataFrame:
    """Train on stories before ``cutoff``, save the model, and classify the later stories with the reloaded model."""
    headlines = stories.filter(
        "title IS NOT NULL AND article_published_at IS NOT NULL"
    ).selectExpr(
        "url",
        "title",
        "overall_sentiment_label AS label",
        f"date(article_published_at) < DATE '{cutoff}' AS is_past",
    )
    headlines = materialize(headlines, "headlines")
    word_weights = layer.save(
        WORD_WEIGHTS,
        fit_word_weights(headlines.filter("is_past AND label IS NOT NULL")),
    )
    holdout = headlines.filter("NOT is_past")
    return holdout.selectExpr("url", "label AS vendor_label").join(
        predict_labels(holdout, word_weights), "url", "left"
    )
