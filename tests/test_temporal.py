"""Tests for as-of joins, interval joins and overlap detection against brute-force results."""

import random
from datetime import date, timedelta
from itertools import permutations

import pytest

from quotemill.operators.temporal import (
    as_of_join,
    interval_timeline,
    overlapping_pairs,
)
from tests.support import at, day, make_df, collect_sorted_rows


def test_as_of_join_takes_the_latest_value_even_if_null(spark):
    events = [
        ("A", day("2024-01-02"), 1),
        ("A", day("2024-01-02"), 2),
        ("A", day("2024-01-04"), None),
        ("C", date.min, 3),
    ]
    left_rows = [
        (key, date(2024, 1, day_of_month))
        for key, day_of_month in [
            ("A", 1),
            ("A", 2),
            ("A", 3),
            ("A", 3),
            ("A", 5),
            ("B", 3),
        ]
    ]
    timelines = {
        "value": make_df(spark, events, key="string", date="date", value="int")
    }
    joined_df = as_of_join(
        make_df(spark, left_rows, key="string", date="date"), timelines, ["key"], "date"
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, value) for row, value in zip(left_rows, [None, 2, 2, 2, None, None])
    ]


@pytest.mark.parametrize("origin", [day("1969-10-01"), day("2024-01-01")])
def test_interval_join_matches_latest_interval_covering_each_date(spark, origin):
    rng = random.Random(origin.year)
    intervals = []
    for key in range(30):
        for rank, offset in enumerate(sorted(rng.choices(range(200), k=key))):
            start = origin + timedelta(offset)
            candidate_ends = [
                None,
                date.max,
                *(start + timedelta(length) for length in [-3, 0, *range(1, 40), 130]),
            ]
            intervals.append((key, start, rng.choice(candidate_ends), rank))
    left_rows = [
        (key, as_of)
        for key in range(30)
        for as_of in [date.max, *(origin + timedelta(step) for step in range(-2, 340))]
    ]

    def get_expected_rank(key: int, as_of: date):
        matching_ranks = (
            rank
            for interval_key, start, end, rank in intervals
            if interval_key == key and start <= as_of and (not end or as_of < end)
        )
        return max(matching_ranks, default=None)

    intervals_df = make_df(
        spark, intervals, key="int", start="date", stop="date", rank="int"
    )
    timeline_df = interval_timeline(
        intervals_df, ["key"], "start", "stop", "rank", "date"
    )
    joined_df = as_of_join(
        make_df(spark, left_rows, key="int", date="date"),
        {"rank": timeline_df},
        ["key"],
        "date",
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, get_expected_rank(*row)) for row in sorted(left_rows)
    ]


def test_every_overlapping_pair_is_found_once(spark):
    rng = random.Random(3)
    intervals = []
    for key, unit in enumerate(
        [timedelta(microseconds=1), timedelta(seconds=7), timedelta(days=90)]
    ):
        for offset in rng.sample(range(-150, 150), 80):
            start = at("1970-01-01") + offset * unit
            candidate_ends = [
                at("9999-12-31"),
                *(start + length * unit for length in range(-5, 25)),
            ]
            intervals.append((key, start, rng.choice(candidate_ends)))
    expected = [
        (key, start, other_start)
        for (key, start, end), (other_key, other_start, other_end) in permutations(
            intervals, 2
        )
        if key == other_key and start < other_start < end and start < other_end
    ]
    overlaps_df = overlapping_pairs(
        make_df(spark, intervals, key="int", start="timestamp", stop="timestamp"),
        ["key"],
        "start",
        "stop",
    )
    assert collect_sorted_rows(overlaps_df) == sorted(expected)
