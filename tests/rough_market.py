"""Generate a small market dataset with many malformed records, ties and edge cases. All data is synthetic."""

import json
import random
from datetime import timedelta

from tests.support import at, landed, response, weekdays

COMPANIES = [
    "QUVOXA",
    "0070",
    "70",
    "aa.b",
    "AA.B",
    "O'X",
    "É Z",
    "A/B=C",
    "FLAT",
    "TWIN",
    "NEW",
]
SECTOR_FUNDS = {"MINING": "FDMINE", "TRADE": "FDMINE", "POWER": "FDNONE"}
TRADING_DAYS = weekdays("2023-12-18", 318)
EDGE_CASE_NUMBERS = [
    "None",
    "-",
    ".",
    "",
    "N/A",
    "12d",
    "1,2",
    "NaN",
    " 7.5 ",
    "+.5e1",
    "5.",
    "0",
    "-3",
    4.25,
    None,
    True,
]
EDGE_CASE_DATES = ["2024-02-30", "None", "", "2024-1-5", "2024-01-05 ", "2025-04-01"]
MALFORMED_RECORDS = ["{}", "null", "[]", '"unavailable"', "7"]
INDICATOR_KEYS = {
    "rsi": ["RSI"],
    "macd": ["MACD", "MACD_Signal", "MACD_Hist"],
    "adx": ["ADX", "RSI"],
    "bbands": ["Real Upper Band", "Real Middle Band", "Real Lower Band"],
}
API_NOTICES = [
    {"Note": "Too high a CALL VOLUME."},
    {"Information": "Only 25 requests."},
    {"Error Message": "Maximum number of symbols."},
    {"Error Message": 7, "Note": "Ask for a higher API call plan."},
    {"Information": None},
    {"Note": "Rate-limit."},
]


def generate_dirty_market_data(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all ten input tables, enforcing only the key and required-column constraints."""
    generator = _MarketDataGenerator(seed)
    names = [
        "Plain",
        'Quoted "Co.", Ltd',
        " padded ",
        "a\nb\r\nc\rd",
        "",
        "Société",
        "back\\slash\\",
        "null",
        '#""',
    ]
    return {
        "responses": generator.with_copies(generator.responses()),
        "raw_prices": [
            row
            for symbol in [*COMPANIES, "FDMINE", "IXBROAD"]
            for row in generator.prices(symbol)
        ],
        "raw_technicals": generator.technicals(),
        "raw_overview": [
            generator.landed(generator.overview(), symbol=symbol)
            for symbol in COMPANIES[:-1]
        ],
        "raw_earnings": generator.earnings(),
        "raw_news": generator.with_copies(generator.news()),
        "raw_macro": generator.macro(),
        "fundamental_versions": generator.with_copies(generator.versions()),
        "watchlist": [
            {
                "symbol": symbol,
                "company_name": names[index % len(names)],
                "is_active": symbol != "70",
            }
            for index, symbol in enumerate([*COMPANIES[:4], *COMPANIES[5:], "NODATA"])
        ],
        "sector_etfs": [
            {"sector": sector, "etf_symbol": etf_symbol}
            for sector, etf_symbol in SECTOR_FUNDS.items()
        ],
    }


class _MarketDataGenerator(random.Random):
    def rarely(self, edge_cases: list, default, probability: float = 0.03):
        return self.choice(edge_cases) if self.random() < probability else default

    def number(self, value: float, edge_case_probability: float = 0.03):
        return self.rarely(EDGE_CASE_NUMBERS, f"{value:.2f}", edge_case_probability)

    def landed(self, record, **keys) -> dict:
        loaded_at = at("2024-12-01 06:00") + timedelta(self.randrange(0, 70, 2))
        return landed(self.rarely(MALFORMED_RECORDS, record, 0.02), loaded_at, **keys)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = [
            *rows,
            *self.sample(rows, len(rows) // 10),
            *rows[:1] * (len(rows) // 3),
        ]
        return self.sample(rows, len(rows))

    def bar(self, close: float) -> dict:
        prices = {
            "1. open": close + self.uniform(-1, 1),
            "2. high": close + 1,
            "3. low": close - 1,
            "4. close": close,
        }
        adjusted_fields = {
            "6. volume": self.uniform(1e9, 9e9),
            "7. dividend amount": self.rarely([0.5], 0),
        }
        extra_fields = self.choice(
            [
                {"5. volume": 500},
                {
                    **adjusted_fields,
                    "8. split coefficient": self.rarely([2, 0.5], 1, 0.01),
                },
            ]
        )
        return {
            key: self.number(value, 0.01)
            for key, value in {**prices, **extra_fields}.items()
        }

    def prices(self, symbol: str) -> list[dict]:
        if symbol in ("FLAT", "TWIN", "NEW"):
            closes = {
                "FLAT": [10] * 90,
                "TWIN": [10 + index % 7 for index in range(150)],
                "NEW": [3],
            }[symbol]
            days = (
                TRADING_DAYS[-len(closes) :] if symbol == "NEW" else TRADING_DAYS[160:]
            )
            return [
                landed({"4. close": close}, symbol=symbol, trade_date=str(day))
                for day, close in zip(days, closes)
            ]
        dates = [
            str(day)
            for day in TRADING_DAYS[self.randrange(40) :]
            if self.random() > 0.04
        ]
        close = 60.0
        rows = []
        for trade_date in [
            *dates,
            *self.sample(EDGE_CASE_DATES[: 6 if symbol == "70" else 5], 3),
        ]:
            close *= self.lognormvariate(0, 0.02)
            rows.append(
                self.landed(self.bar(close), symbol=symbol, trade_date=trade_date)
            )
        return rows

    def reading(self, endpoint: str) -> dict:
        return {
            key: self.number(self.uniform(-2, 102))
            for key in INDICATOR_KEYS[endpoint.lower()]
        }

    def technicals(self) -> list[dict]:
        return [
            self.landed(
                self.reading(endpoint),
                symbol=symbol,
                trade_date=str(trade_date),
                endpoint=endpoint,
            )
            for symbol in COMPANIES[:5]
            for endpoint in [*INDICATOR_KEYS, "RSI"]
            for trade_date in self.sample([*TRADING_DAYS[-40:], *EDGE_CASE_DATES], 20)
        ]

    def overview(self) -> dict:
        return {
            "Symbol": "ANY",
            "Name": self.choice(["Old Name", "New Name", 12, None]),
            "Sector": self.choice(
                ["MINING", "MINING", "TRADE", "POWER", "mining", "None", None]
            ),
            "MarketCapitalization": self.choice(["100", "1e2", "250", "None"]),
            "Beta": self.number(1, 0.2),
        }

    def report(self, period: str) -> dict:
        reported_date = self.rarely(
            EDGE_CASE_DATES,
            str(TRADING_DAYS[0] + timedelta(self.randrange(-40, 480, 40))),
            0.15,
        )
        metrics = {
            key: str(self.number(self.random(), 0.1))
            for key in ("reportedEPS", "surprise", "surprisePercentage")
        }
        return {"fiscalDateEnding": period, "reportedDate": reported_date, **metrics}

    def periods(self) -> list[str]:
        return [*(f"2024-{month:02d}-01" for month in range(1, 13)), *EDGE_CASE_DATES]

    def earnings(self) -> list[dict]:
        return [
            self.landed(
                self.report(period),
                symbol=symbol,
                fiscal_date_ending=period,
                report_type=report_type,
            )
            for symbol in COMPANIES[:7]
            for report_type, count in (
                ("quarterly", 10),
                ("annual", 2),
                ("Quarterly", 1),
            )
            for period in self.sample(self.periods(), count)
        ]

    def article(self) -> dict:
        published_at = at("2024-12-20") + timedelta(hours=self.randrange(0, 1100, 3))
        mentions = [
            {
                "ticker": self.rarely([None, "quvoxa", ""], self.choice(COMPANIES[:5])),
                "relevance_score": self.choice(["0.5", "0.50", "9", "10", "", None]),
                "ticker_sentiment_score": self.number(self.randrange(-4, 5) / 4, 0.1),
            }
            for _ in range(self.randrange(5))
        ]
        return {
            "url": f"https://news.example/{self.choice('aAé')}{self.randrange(150)}",
            "ticker_sentiment": self.rarely(
                [None, "none", {}, [7, None, *mentions], [[], *mentions]], mentions, 0.1
            ),
            "time_published": self.rarely(
                ["", None, "20240230T000000", "20250101T240000"],
                f"{published_at:%Y%m%dT%H%M%S}",
            ),
            "title": self.choice(
                ["Shares soar", " SHARES SOAR ", "Shares sink", "", None]
            ),
            "source": self.choice(["Wire", "wire", "", None]),
            "overall_sentiment_score": self.rarely(
                EDGE_CASE_NUMBERS, self.randrange(-4, 5) / 4
            ),
            "overall_sentiment_label": self.choice(["positive", "negative", None]),
        }

    def news(self) -> list[dict]:
        articles = (self.article() for _ in range(1200))
        return [
            self.landed(
                article,
                delivery_id=delivery_id,
                symbol=self.choice(["QUVOXA", *COMPANIES[:5]]),
                url=article["url"],
            )
            for delivery_id, article in enumerate(articles)
        ]

    def macro(self) -> list[dict]:
        return [
            self.landed(
                {"value": self.rarely([".", "None"], self.random(), 0.2)},
                endpoint=endpoint,
                period_date=period,
            )
            for endpoint in ("real_gdp", "unemployment", "quotes")
            for period in self.sample(self.periods()[:12], 6)
        ]

    def versions(self) -> list[dict]:
        rows = []
        for symbol in COMPANIES[:-1]:
            has_clean_history = symbol in ("FLAT", "TWIN")
            for offset_hours in self.sample(
                range(0, 10500, 9), 1 if has_clean_history else 40
            ):
                valid_from = at("2023-12-01") + timedelta(hours=offset_hours)
                duration_hours = (
                    None
                    if has_clean_history
                    else self.rarely([None], self.choice([-30, 0, 9, 27, 270, 2700]))
                )
                rows.append(
                    {
                        "symbol": symbol,
                        "sector": self.choice(["MINING", None]),
                        "industry": "ORE" if symbol != "0070" else None,
                        "market_cap": self.choice([100.0, 250.0, -1.0, None]),
                        "dividend_yield": (
                            0.0 if has_clean_history else self.rarely([-0.1], 0.02)
                        ),
                        "beta": self.random(),
                        "valid_from": valid_from,
                        "valid_to": (
                            None
                            if duration_hours is None
                            else valid_from + timedelta(hours=duration_hours)
                        ),
                    }
                )
        return rows

    def payload(self, endpoint: str) -> dict:
        dates = [
            str(day)
            for day in self.sample(
                [*TRADING_DAYS[-6:], *EDGE_CASE_DATES[:3]], self.randrange(6)
            )
        ]
        if endpoint == "daily_prices":
            return {
                "Meta Data": {},
                "Time Series (Daily)": {
                    day: self.bar(self.choice([50, 51])) for day in dates
                },
            }
        if endpoint in INDICATOR_KEYS:
            series = {
                day: self.rarely([None, "none", [1], 3], self.reading(endpoint), 0.2)
                for day in dates
            }
            return {f"Technical Analysis: {endpoint.upper()}": series}
        if endpoint == "earnings":
            annual, quarterly = (
                [*map(self.report, self.choices(self.periods(), k=count))]
                for count in (1, 8)
            )
            return {
                "symbol": "ANY",
                "annualEarnings": self.rarely([[], [{}], {}], annual, 0.3),
                "quarterlyEarnings": quarterly,
            }
        if endpoint == "news_sentiment":
            return {
                "items": "any",
                "feed": [
                    self.rarely([{"url": 1}, 1], self.article(), 0.01)
                    for _ in dates * 8
                ],
            }
        if endpoint == "overview":
            return self.overview()
        return {
            "data": [
                {"date": period, "value": str(self.random())}
                for period in self.choices(self.periods(), k=8)
            ]
        }

    def responses(self) -> list[dict]:
        endpoints = [
            *["daily_prices", "overview"] * 4,
            *INDICATOR_KEYS,
            "earnings",
            "news_sentiment",
            "inflation",
            "quotes",
        ]
        rows = []
        for response_id in self.sample(range(400), 400):
            endpoint = self.choice(endpoints)
            body = json.dumps(
                {**self.payload(endpoint), **self.rarely(API_NOTICES, {}, 0.1)},
                indent=self.choice([None, 1]),
            )
            body = self.rarely(
                [
                    None,
                    "",
                    "[]",
                    "{}",
                    body[:-2],
                    f"{body} x",
                    f"{body}{body}",
                    f"\n{body} ",
                ],
                body,
                0.1,
            )
            fetched_at = f"2025-03-0{self.randrange(3, 7)} 06:0{self.randrange(3)}:0{self.randrange(3)}"
            row = response(
                response_id,
                endpoint,
                self.rarely([None, ""], self.choice(COMPANIES[:8])),
                body,
                fetched_at,
            )
            rows.append(
                {
                    **row,
                    "run_date": row["run_date"]
                    - timedelta(self.rarely([1, 9], 0, 0.2)),
                }
            )
        return rows
