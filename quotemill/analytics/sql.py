"""DuckDB reference SQL for the analytics queries that have exact results."""

from quotemill.models.sql import (
    SYMBOL_DATE_WINDOW,
    DAILY_EQUITY_METRICS,
    DAILY_RETURNS,
    DIM_SECURITY,
    IS_ACTIVE,
    REPORTED_EARNINGS,
)
from quotemill.sql import with_ctes, text
from quotemill.staging.sql import (
    MENTIONS,
    STAGE_PRICES,
    STAGE_TECHNICALS,
    LATEST_ARTICLES,
)

POSITIVE_BARS = f"SELECT *, row_number() OVER w AS bar FROM ({STAGE_PRICES}) WHERE close > 0 {SYMBOL_DATE_WINDOW}"

BOLLINGER_FROM_PRICES = f"""
SELECT symbol, date, close, avg(close) OVER w + 2 * stddev_pop(close) OVER w AS bb_upper,
       avg(close) OVER w AS bb_middle, avg(close) OVER w - 2 * stddev_pop(close) OVER w AS bb_lower
FROM ({POSITIVE_BARS}) WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING) QUALIFY bar >= 20"""


def _recursive_average(value: str, period: int, update_expr: str) -> str:
    """Build SQL that reduces a symbol's values up to the current row, seeded with the mean of the first ``period``."""
    history = f"list({value}) FILTER ({value} IS NOT NULL) OVER w"
    reduce_expr = f"list_reduce(({history})[{period + 1}:], lambda level, x: {update_expr}, list_avg(({history})[:{period}]))"
    return f"CASE WHEN count({value}) OVER w >= {period} THEN {reduce_expr} END"


def _wilder_average(value: str) -> str:
    return _recursive_average(value, 14, "(13 * level + x) / 14")


def _ema(value: str, period: int) -> str:
    return _recursive_average(value, period, f"level + (x - level) * 2 / {period + 1}")


def _snap_to_zero(value: str, tolerance: str) -> str:
    return f"CASE WHEN abs({value}) <= {tolerance} THEN 0 ELSE {value} END"


RSI_FROM_PRICES = with_ctes(
    "SELECT symbol, date, 100 * gain / nullif(gain + loss, 0) AS rsi FROM averages WHERE gain IS NOT NULL",
    changes=f"SELECT *, close - lag(close) OVER w AS change FROM ({POSITIVE_BARS}) {SYMBOL_DATE_WINDOW} QUALIFY bar > 1",
    averages=f"""
    SELECT symbol, date, {_wilder_average("greatest(change, 0)")} AS gain, {_wilder_average("greatest(-change, 0)")} AS loss
    FROM changes {SYMBOL_DATE_WINDOW}""",
)

MACD_FROM_PRICES = with_ctes(
    f"""
    SELECT symbol, date, {_snap_to_zero("gap", "1e-9")} AS macd, {_snap_to_zero("signal", "1e-9")} AS macd_signal,
           {_snap_to_zero("gap - signal", "1e-9")} AS macd_hist
    FROM signals""",
    gaps=f"SELECT *, {_ema('close', 12)} - {_ema('close', 26)} AS gap FROM ({POSITIVE_BARS}) {SYMBOL_DATE_WINDOW}",
    signals=f"SELECT *, {_ema('gap', 9)} AS signal FROM gaps WHERE gap IS NOT NULL {SYMBOL_DATE_WINDOW}",
)

ADX_FROM_PRICES = with_ctes(
    f"""
    SELECT *, {_wilder_average("coalesce(100 * abs(plus_di - minus_di) / nullif(plus_di + minus_di, 0), 0)")} AS adx
    FROM directions {SYMBOL_DATE_WINDOW}""",
    moves=f"""
    SELECT symbol, date, high - lag(high) OVER w AS up, lag(low) OVER w - low AS down,
           greatest(high, lag(close) OVER w) - least(low, lag(close) OVER w) AS span
    FROM ({STAGE_PRICES}) WHERE 0 < low AND close BETWEEN low AND high {SYMBOL_DATE_WINDOW} QUALIFY up IS NOT NULL""",
    averages=f"""
    SELECT symbol, date, {_wilder_average("span")} AS span,
           {_wilder_average("if(round(up, 6) > round(down, 6) AND up > 0, up, 0)")} AS plus,
           {_wilder_average("if(round(down, 6) > round(up, 6) AND down > 0, down, 0)")} AS minus
    FROM moves {SYMBOL_DATE_WINDOW}""",
    directions="""
    SELECT symbol, date, coalesce(100 * plus / nullif(span, 0), 0) AS plus_di,
           coalesce(100 * minus / nullif(span, 0), 0) AS minus_di
    FROM averages WHERE span IS NOT NULL""",
)

INDICATOR_RECONCILIATION = with_ctes(
    f"""
    SELECT symbol, indicator, count(*) AS days, avg(value - own) AS bias, avg(abs(value - own)) AS mean_gap,
           max(abs(value - own)) AS max_gap
    FROM ({STAGE_TECHNICALS}) JOIN computed USING (symbol, date, indicator) WHERE value IS NOT NULL GROUP BY 1, 2""",
    stacked=" UNION ALL BY NAME ".join(
        f"SELECT * FROM ({query})"
        for query in (
            RSI_FROM_PRICES,
            MACD_FROM_PRICES,
            ADX_FROM_PRICES,
            BOLLINGER_FROM_PRICES,
        )
    ),
    computed="UNPIVOT stacked ON COLUMNS(* EXCLUDE (symbol, date)) INTO NAME indicator VALUE own",
)

SPLIT_ADJUSTED_PRICES = with_ctes(
    f"""
    SELECT symbol, date, split_factor, open / split_factor AS adj_open, high / split_factor AS adj_high,
           low / split_factor AS adj_low, close / split_factor AS adj_close, volume * split_factor AS adj_volume,
           {_snap_to_zero("adj_close / nullif(lag(adj_close) OVER w, 0) - 1", "1e-12")} AS adj_return
    FROM factors {SYMBOL_DATE_WINDOW}""",
    factors=f"""
    SELECT *, coalesce(product(split_coefficient) FILTER (split_coefficient > 0)
                       OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS split_factor
    FROM ({STAGE_PRICES}) {SYMBOL_DATE_WINDOW}""",
)

TOTAL_RETURNS = with_ctes(
    f"SELECT *, exp(coalesce(sum(ln(1 + total_return)) OVER w, 0)) AS growth FROM changes {SYMBOL_DATE_WINDOW}",
    holdings=f"""
    SELECT *, coalesce(product(split_coefficient) FILTER (split_coefficient > 0) OVER w, 1) AS shares,
           min(date) FILTER (close > 0) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS priced_on
    FROM ({STAGE_PRICES}) {SYMBOL_DATE_WINDOW}""",
    changes=f"""
    SELECT symbol, date, (worth + payout) / lag(worth) OVER w - 1 AS total_return
    FROM (
        SELECT symbol, priced_on AS date, arg_max(close * shares, holdings.date) AS worth,
               coalesce(sum(dividend_amount * shares) FILTER (dividend_amount > 0), 0) AS payout
        FROM holdings WHERE priced_on IS NOT NULL GROUP BY 1, 2
    ) {SYMBOL_DATE_WINDOW}""",
)

PERIOD_BARS = f"""
SELECT symbol, period, CAST(date_trunc(period, date) AS DATE) AS period_start, count(*) AS bars,
       any_value(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
       any_value(close ORDER BY date DESC) AS close, sum(volume) AS volume
FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM ({STAGE_PRICES})) GROUP BY 1, 2, 3"""

DRAWDOWN_EPISODES = with_ctes(
    """
    SELECT p.symbol, p.date AS peak_date, first(b.date ORDER BY b.close, b.date) AS trough_date, recovery_date,
           min(b.close) / p.close - 1 AS depth, count(*) AS bars
    FROM peaks p JOIN bars b ON b.symbol = p.symbol AND b.date > p.date AND b.date < coalesce(recovery_date, 'infinity')
    GROUP BY p.symbol, p.date, p.close, recovery_date""",
    bars=f"SELECT symbol, date, close FROM ({POSITIVE_BARS}) WHERE {IS_ACTIVE}",
    peaks=f"""
    SELECT *, lead(date) OVER w AS recovery_date
    FROM (SELECT * FROM bars {SYMBOL_DATE_WINDOW} QUALIFY close = max(close) OVER w) {SYMBOL_DATE_WINDOW}""",
)

ROLLING_BETA = with_ctes(
    """
    SELECT symbol, date, CAST(count(*) OVER w AS INT) AS pairs,
           CASE WHEN pairs >= 20 AND min(market) OVER w < max(market) OVER w
                THEN covar_samp(own, market) OVER w / var_samp(market) OVER w END AS beta,
           CASE WHEN beta IS NOT NULL AND min(own) OVER w < max(own) OVER w
                THEN corr(own, market) OVER w END AS correlation
    FROM changes JOIN (SELECT date, own AS market FROM changes WHERE symbol = 'IXBROAD') USING (date)
    WHERE symbol IN (SELECT symbol FROM watchlist WHERE is_active)
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)""",
    changes=f"SELECT symbol, date, daily_return AS own FROM ({DAILY_RETURNS}) WHERE daily_return IS NOT NULL",
)

EARNINGS_REACTION = with_ctes(
    f"""
    SELECT e.symbol, fiscal_date_ending, reported_date, base.date AS base_date, surprise_percentage,
           next.close / base.close - 1 AS return_1d, fifth.close / base.close - 1 AS return_5d,
           market_fifth.close / market_base.close - 1 AS market_return_5d
    FROM ({REPORTED_EARNINGS}) e
    ASOF JOIN bars base ON base.symbol = e.symbol AND reported_date > base.date
    LEFT JOIN bars next ON next.symbol = e.symbol AND next.bar = base.bar + 1
    LEFT JOIN bars fifth ON fifth.symbol = e.symbol AND fifth.bar = base.bar + 5
    LEFT JOIN market market_base ON market_base.date = base.date
    LEFT JOIN market market_fifth ON market_fifth.date = fifth.date""",
    bars=POSITIVE_BARS,
    market="SELECT date, close FROM bars WHERE symbol = 'IXBROAD'",
)


def _correlation(x: str, y: str, min_pairs: int) -> str:
    has_variance = f"count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1 AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1"
    return f"CASE WHEN count({x} + {y}) >= {min_pairs} AND {has_variance} THEN corr({x}, {y}) END"


SENTIMENT_RETURN_CORRELATION = f"""
SELECT symbol, count(mood + same_day) AS same_day_pairs, {_correlation("mood", "same_day", 10)} AS same_day_corr,
       count(mood + next_day) AS next_day_pairs, {_correlation("mood", "next_day", 10)} AS next_day_corr
FROM (
    SELECT symbol, avg_ticker_sentiment AS mood, daily_return AS same_day, lead(daily_return) OVER w AS next_day
    FROM ({DAILY_EQUITY_METRICS}) {SYMBOL_DATE_WINDOW}
) GROUP BY 1"""

SIGNAL_BACKTEST = with_ctes(
    f"""
    SELECT signal, rebalance_date, quintile, count(*) AS members, {_snap_to_zero("avg(gain)", "1e-9")} AS mean_return,
           {_snap_to_zero("any_value(universe)", "1e-9")} AS universe_return,
           product(1 + mean_return) OVER (PARTITION BY signal, quintile ORDER BY rebalance_date) AS growth
    FROM ranked GROUP BY 1, 2, 3""",
    fact=DAILY_EQUITY_METRICS,
    prices=f"SELECT symbol, date, adj_close FROM ({SPLIT_ADJUSTED_PRICES}) WHERE adj_close > 0",
    ends="SELECT max(date) AS date FROM fact GROUP BY date_trunc('month', date)",
    held="""
    SELECT f.* EXCLUDE (date), f.date AS rebalance_date, sold.adj_close / bought.adj_close - 1 AS gain
    FROM fact f JOIN (SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM ends) e USING (date)
    JOIN prices bought ON bought.symbol = f.symbol AND bought.date = f.date
    ASOF JOIN prices sold ON sold.symbol = f.symbol AND sold.date <= next_date""",
    ranked="""
    SELECT signal, rebalance_date, gain, avg(gain) OVER w AS universe,
           CAST(1 + 5 * (rank() OVER (w ORDER BY round(value, 9)) - 1) // count(*) OVER w AS INT) AS quintile
    FROM (UNPIVOT held ON return_60d, volatility_20d, pe_ratio, earnings_surprise_pct, avg_ticker_sentiment
          INTO NAME signal VALUE value)
    WHERE isfinite(value) WINDOW w AS (PARTITION BY signal, rebalance_date)""",
)

WATCHLIST_INDEX = with_ctes(
    f"""
    SELECT date, sector, members, {_snap_to_zero("weight", "1e-12")} AS weight,
           {_snap_to_zero("contribution", "1e-12")} AS contribution, {_snap_to_zero("index_return", "1e-12")} AS index_return,
           {_snap_to_zero("index_level", "1e-12")} AS index_level, {_snap_to_zero("daily_return", "1e-12")} AS market_return
    FROM sectors JOIN days USING (date) LEFT JOIN (FROM ({DAILY_RETURNS}) WHERE symbol = 'IXBROAD') USING (date)""",
    members=f"""
    SELECT symbol, date, sector, lag(market_cap) OVER w AS worth FROM ({DAILY_EQUITY_METRICS}) {SYMBOL_DATE_WINDOW}
    QUALIFY close > 0 AND lag(close) OVER w > 0 AND worth > 0 AND isfinite(worth)""",
    sectors=f"""
    SELECT date, sector, count(*) AS members, sum(share) AS weight, sum(share * adj_return) AS contribution
    FROM (SELECT *, worth / sum(worth) OVER (PARTITION BY date) AS share FROM members)
    JOIN ({SPLIT_ADJUSTED_PRICES}) USING (symbol, date) GROUP BY 1, 2""",
    days="""
    SELECT date, sum(contribution) AS index_return, 100 * product(1 + index_return) OVER (ORDER BY date) AS index_level
    FROM sectors GROUP BY date""",
)

PEER_CORRELATIONS = with_ctes(
    """
    SELECT symbol, peer, industry,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS INT) AS position,
           common_days, correlation
    FROM pairs WHERE correlation IS NOT NULL QUALIFY position <= 3""",
    members=f"""
    SELECT symbol, industry, date, daily_return FROM ({DAILY_RETURNS}) JOIN ({DIM_SECURITY}) USING (symbol)
    WHERE is_active AND daily_return IS NOT NULL""",
    pairs=f"""
    SELECT a.symbol, b.symbol AS peer, industry, count(*) AS common_days,
           {_correlation("a.daily_return", "b.daily_return", 60)} AS correlation
    FROM members a JOIN members b USING (industry, date) WHERE a.symbol <> b.symbol GROUP BY 1, 2, 3""",
)

CO_MENTION_GROUPS = with_ctes(
    """
    SELECT ticker, stories, min(other) AS group_id, count(*) AS group_size
    FROM totals JOIN reach USING (ticker) GROUP BY 1, 2""",
    namings=f"""
    SELECT DISTINCT url, {text("ticker", "entry")} AS ticker
    FROM (SELECT url, unnest({MENTIONS}) AS entry FROM ({LATEST_ARTICLES})) WHERE ticker IS NOT NULL""",
    totals="SELECT ticker, count(*) AS stories FROM namings GROUP BY 1",
    counted="SELECT * FROM namings JOIN totals USING (ticker)",
    links="""
    SELECT a.ticker AS near, b.ticker AS far FROM counted a JOIN counted b USING (url)
    GROUP BY 1, 2, a.stories, b.stories HAVING count(*) >= 3 AND 50 * count(*) >= a.stories + b.stories - count(*)""",
    reach="""
    WITH RECURSIVE walk AS (
        SELECT ticker, ticker AS other FROM totals UNION SELECT ticker, far FROM walk JOIN links ON near = other
    ) SELECT * FROM walk""",
)
