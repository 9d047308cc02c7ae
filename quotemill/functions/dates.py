"""Date and calendar expressions."""

import datetime

# Day and month names are right-padded with spaces to the length of the longest name.
NAME_WIDTH = 9
PARTITION_QUARTER_BOUNDS = ("1999Q4", "2050Q1")


def date_literal(day: datetime.date) -> str:
    """Return a SQL date literal. Unlike ``lit``, this supports years before 1000."""
    return f"DATE '{day.isoformat()}'"


def period_start(date: str, unit: str) -> str:
    """Truncate a date to the first day of its ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return f"trunc({date}, '{unit}')"


def month_label(timestamp: str) -> str:
    """Format a date or timestamp as ``YYYY-MM``."""
    return f"date_format({timestamp}, 'yyyy-MM')"


def quarter_label(timestamp: str) -> str:
    """Return the quarter partition label of a date or timestamp, e.g. ``2025Q1``. Labels sort chronologically.

    Labels are clamped to :data:`PARTITION_QUARTER_BOUNDS`, so outlier dates cannot create unbounded partitions.
    """
    min_quarter, max_quarter = PARTITION_QUARTER_BOUNDS
    label = f"concat(lpad(year({timestamp}), 4, '0'), 'Q', quarter({timestamp}))"
    # Keep the label outside conditional branches so that Spark's subexpression elimination applies.
    return f"concat(least(greatest({label}, '{min_quarter}'), '{max_quarter}'), if({timestamp} IS NULL, NULL, ''))"


def date_spine(start_date: str, end_date: str) -> str:
    """Return a generator expression with one row per day from ``start_date`` to ``end_date``, inclusive."""
    return f"explode(sequence({start_date}, {end_date}))"


def date_parts(date: str) -> dict[str, str]:
    """Return a date's calendar attribute expressions, keyed by column name. Weekdays and weeks follow ISO 8601."""
    return {
        "day_of_week": f"weekday({date}) + 1",
        "day_name": f"rpad(date_format({date}, 'EEEE'), {NAME_WIDTH})",
        "is_trading_day": f"weekday({date}) < 5",
        "week_of_year": f"weekofyear({date})",
        "month_number": f"month({date})",
        "month_name": f"rpad(date_format({date}, 'MMMM'), {NAME_WIDTH})",
        "quarter": f"quarter({date})",
        "year_number": f"year({date})",
        "is_month_end": f"{date} = last_day({date})",
    }
