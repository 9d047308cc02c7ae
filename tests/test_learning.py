"""Tests for the ML models, using NumPy reference results, held-out articles and injected anomalies."""

import numpy as np
import pytest

from quotemill.learning import (
    bad_ticks,
    clusters,
    factor,
    headlines,
    queries,
    volatility,
)
from quotemill.models.catalog import Models
from tests.support import (
    at,
    bar,
    make_closes_df,
    day,
    make_df,
    make_inputs,
    collect_sorted_rows,
    weekdays,
)


def prices_from_log_returns(returns: np.ndarray) -> dict[str, np.ndarray]:
    return {
        f"S{i:03d}": 50 * np.exp(np.r_[0, row].cumsum())
        for i, row in enumerate(returns)
    }


@pytest.mark.parametrize(("symbols", "market_strength"), [(1, 0), (40, -1), (150, 0)])
def test_factor_loadings_match_numpy_svd(spark, symbols, market_strength):
    rng = np.random.default_rng(symbols)
    returns = 0.01 * (
        rng.normal(size=(symbols, 200)) + market_strength * rng.normal(size=200)
    )
    lengths = rng.integers(60, 201, symbols)
    closes = {
        symbol: prices[: length + 1]
        for (symbol, prices), length in zip(
            prices_from_log_returns(returns).items(), lengths
        )
    }
    standardized = np.zeros_like(returns)
    for i, observed in enumerate(row[:length] for row, length in zip(returns, lengths)):
        standardized[i, : len(observed)] = (observed - observed.mean()) / observed.std()
    left_vectors, singular_values, _ = np.linalg.svd(standardized)

    factor_df = factor.fit_market_factor(
        make_closes_df(spark, **closes, FLAT=[3] * 99, SHORT=range(1, 61))
    )
    fitted_symbols, observation_counts, loadings, variance_ratios = zip(
        *collect_sorted_rows(factor_df)
    )
    assert (list(fitted_symbols), list(observation_counts)) == (
        list(closes),
        lengths.tolist(),
    )
    assert (
        np.linalg.norm(
            loadings - left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())
        )
        < 1e-4
    )
    assert variance_ratios == pytest.approx(
        [singular_values[0] ** 2 / lengths.sum()] * symbols
    )


def test_clusters_are_converged_ordered_and_deterministic(spark, warehouse):
    rng = np.random.default_rng(6)
    closes_df = make_closes_df(
        spark,
        **prices_from_log_returns(
            rng.normal(size=(300, 30)) * rng.lognormal(-4, 0.8, (300, 1))
        ),
    )
    clusters_df = clusters.fit_risk_clusters(closes_df, warehouse.layer("learned"))
    assignments = np.array(
        collect_sorted_rows(clusters_df, "cluster", "volatility", "max_drawdown")
    )
    labels = assignments[:, 0].astype(int)
    features = (assignments[:, 1:] - assignments[:, 1:].mean(0)) / assignments[
        :, 1:
    ].std(0)
    centroids = np.array([features[labels == label].mean(0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)

    assert set(labels) == {0, 1, 2, 3} and all(np.diff(centroids[:, 0]) > 0)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.99
    assert ((features - centroids[labels]) ** 2).sum() < 0.3 * (features**2).sum()
    assert warehouse.layer("learned").read(clusters.CENTROIDS).count() == 4
    refit_df = clusters.fit_risk_clusters(
        closes_df.repartition(5), warehouse.layer("learned")
    )
    assert collect_sorted_rows(refit_df, "symbol", "cluster") == collect_sorted_rows(
        clusters_df, "symbol", "cluster"
    )


@pytest.mark.parametrize(
    ("swings", "expected"),
    [
        ([0.1, 0.1], [0, 0]),
        ([0.1, 0.5, 0.1], [0, 1, 0]),
        ([0.1, 0.1001, 0.1002, 9], [0, 1, 2, 3]),
    ],
)
def test_at_most_k_distinct_profiles_get_one_cluster_each(
    spark, warehouse, swings, expected
):
    closes_df = make_closes_df(
        spark, **{f"S{i}": [1, 1 + swing] * 11 for i, swing in enumerate(swings)}
    )
    assignments = collect_sorted_rows(
        clusters.fit_risk_clusters(closes_df, warehouse.layer("learned")),
        "symbol",
        "cluster",
    )
    assert [cluster for _, cluster in assignments] == expected


def test_volatility_model_matches_least_squares_without_lookahead(spark, warehouse):
    returns = (
        np.random.default_rng(7).normal(size=(5, 160))
        * np.linspace(0.01, 0.05, 5)[:, None]
    )
    cutoff = weekdays("2024-01-01", 121)[-1]
    layer = warehouse.layer("learned")
    training_rows = np.array(
        [
            [
                1,
                *(
                    symbol_returns[as_of + start : as_of + stop].std(ddof=1)
                    for start, stop in ((-20, 0), (-60, 0), (0, 20))
                ),
            ]
            for symbol_returns in returns
            for as_of in range(60, 100)
        ]
    )
    volatility.forecast_volatility(
        make_closes_df(spark, **prices_from_log_returns(returns)), layer, cutoff
    )
    training_count, *coefficients = layer.read(volatility.COEFFICIENTS).first()
    assert training_count == len(training_rows)
    assert coefficients == pytest.approx(
        np.linalg.lstsq(training_rows[:, :3], training_rows[:, 3])[0]
    )


def test_forecast_is_null_when_regression_is_rank_deficient(spark, warehouse):
    closes_df = make_closes_df(spark, FLAT=[5] * 140, SWINGING=[5, 6] * 70)
    forecasts_df = volatility.forecast_volatility(
        closes_df, warehouse.layer("learned"), day("2024-07-01")
    )
    assert set(collect_sorted_rows(forecasts_df, "forecast")) == {(None,)}


def test_predictions_ignore_case_whitespace_and_held_out_labels(spark, warehouse):
    # Synthetic headlines.
    train_examples = [("Profit soars", "up")] * 30 + [("Profit sinks", "down")] * 20
    holdout_examples = [
        ("PROFIT SINKS", "up"),
        (" profit sinks\t", None),
        ("", "new"),
        ("全新", "new"),
        ("word " * 5000 + "sinks", None),
    ]
    rows = [
        (f"u{i}", *example, at("2024-12-31" if i < 50 else "2025-01-01"))
        for i, example in enumerate(train_examples + holdout_examples)
    ]
    string_columns = dict.fromkeys(
        ("url", "title", "overall_sentiment_label"), "string"
    )
    articles_df = make_df(
        spark, rows, **string_columns, article_published_at="timestamp"
    )

    def predict_labels(cutoff: str) -> list:
        return [
            row[2]
            for row in collect_sorted_rows(
                headlines.classify_headline_sentiment(
                    articles_df, warehouse.layer("learned"), day(cutoff)
                )
            )
        ]

    assert predict_labels("2025-01-01") == ["down", "down", "up", "up", "down"]
    assert predict_labels("2020-01-01") == [None] * 55


def test_flags_injected_bad_ticks_but_not_splits_or_earnings_moves(spark, warehouse):
    rng = np.random.default_rng(8)
    dates = weekdays("2024-01-01", 300)
    close = 50 * np.exp(rng.normal(0, 0.01, 300).cumsum())
    volume = rng.lognormal(12, 0.2, 300)
    split = np.ones(300)
    close[50:], volume[50:], split[50] = close[50:] / 4, volume[50:] * 4, 4
    close[100:], volume[100] = close[100:] * 1.4, volume[100] * 50
    close[150], volume[200] = close[150] * 10, volume[200] * 1000
    close[250:] /= 2
    bar_values = np.column_stack(
        [close, close * 1.005, close * 0.995, close, volume, split]
    )
    bar_values[220, 1] *= 2
    bar_values[281] = bar_values[280]
    double_columns = dict.fromkeys(
        ("open", "high", "low", "close", "volume", "split_coefficient"), "double"
    )
    rows = [
        ("A", trade_date, *values)
        for trade_date, values in zip(dates, bar_values.tolist())
    ]
    prices_df = make_df(
        spark,
        [*rows, ("B", dates[0], *[None] * 6)],
        symbol="string",
        date="date",
        **double_columns,
    )
    earnings_df = make_df(
        spark, [("A", dates[100])], symbol="string", reported_date="date"
    )

    flagged = collect_sorted_rows(
        bad_ticks.detect_bad_ticks(prices_df, earnings_df, warehouse.layer("learned")),
        "date",
        "reason",
    )
    assert [(dates.index(trade_date), reason) for trade_date, reason in flagged] == [
        (150, "price_spike"),
        (200, "volume_spike"),
        (220, "stray_high_or_low"),
        (250, "unexplained_jump"),
        (281, "repeated_bar"),
    ]


def test_short_history_falls_back_to_pooled_baseline_or_static_rules(spark, warehouse):
    def collect_bad_ticks(*bars: dict) -> list[tuple]:
        models = Models(make_inputs(spark, raw_prices=bars))
        flagged_df = bad_ticks.detect_bad_ticks(
            models.stage_prices, models.reported_earnings, warehouse.layer("learned")
        )
        return collect_sorted_rows(flagged_df, "symbol", "day(date)", "reason")

    dates = weekdays("2024-01-01", 30)
    long_history = [
        bar("LONG", trade_date, 100 + i % 3) for i, trade_date in enumerate(dates)
    ]
    short_history = [
        bar("SHORT", trade_date, 500 if i == 9 else 50 + i % 2)
        for i, trade_date in enumerate(dates[:19])
    ]
    short_history[2] = bar("SHORT", dates[2], 50, **{"5. volume": "-1"})
    assert collect_bad_ticks(*short_history) == [("SHORT", 3, "negative_volume")]
    assert collect_bad_ticks(*short_history, *long_history) == [
        ("SHORT", 3, "negative_volume"),
        ("SHORT", 12, "price_spike"),
    ]
