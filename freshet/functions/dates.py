"""Date and timestamp helpers that are independent of the session time zone."""

import datetime as dt
from collections.abc import Iterable

# Lead times, in hours from midnight on the issue date, at which a full forecast has all members.
FORECAST_HOURS = [*range(0, 144, 3), *range(144, 361, 6)]
FORECAST_DAYS = FORECAST_HOURS[-1] // 24 + 1

LEAD_DAYS = "datediff(flow_date, issue_date)"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_issue_date(value: dt.date | str | None) -> dt.date:
    """Parse a date, ``yyyyMMdd`` or ``yyyy-MM-dd``. None defaults to the current UTC date."""
    if value is None:
        return dt.datetime.now(dt.UTC).date()
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    return dt.date(value.year, value.month, value.day)


def date_literal(day: dt.date) -> str:
    """Format a Python date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def date_array(dates: Iterable[dt.date]) -> str:
    """Format Python dates as a SQL array, which may be empty."""
    return f"CAST(array({', '.join(map(date_literal, dates))}) AS ARRAY<DATE>)"


def in_dates(day: str, dates: Iterable[dt.date]) -> str:
    """Build an ``IN`` predicate that Spark can push down to the scan."""
    literals = ", ".join(map(date_literal, dates))
    return f"{day} IN ({literals})" if literals else "false"


def in_month(ts: str, month: dt.date) -> str:
    """Check whether ``ts`` is in the month starting on ``month``, using a range for pushdown."""
    start = date_literal(month)
    return (
        f"({ts} >= {midnight(start)} AND {ts} < {midnight(f'add_months({start}, 1)')})"
    )


def utc_day(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"CAST({ts} AS DATE)"


def month_start(day: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc({utc_day(day)}, 'MM')"


def midnight(day: str) -> str:
    """Return the start-of-day UTC timestamp for a date."""
    return f"CAST({day} AS TIMESTAMP_NTZ)"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which applies daylight saving."""
    return f"({midnight(utc_day(ts))} + make_dt_interval(0, hour({ts})))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds from ``start`` to ``end``."""
    return f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"


def instant_to_utc(instant: str) -> str:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"({_EPOCH} + unix_micros({instant}) * INTERVAL '0.000001' SECOND)"


def by_end_of_issue_date(ts: str) -> str:
    """Check whether a timestamp falls on or before the row's issue date in UTC."""
    return f"({utc_day(ts)} <= issue_date)"


def timesteps_for_lead_day(lead_days: str) -> str:
    """Return a full forecast's timestep count for a lead day, or null outside the horizon."""
    counts = [
        sum(hour // 24 == lead for hour in FORECAST_HOURS)
        for lead in range(FORECAST_DAYS)
    ]
    return f"get(array({', '.join(map(str, counts))}), {lead_days})"
