"""Helpers for calendar months as job parameters. A month is represented by its first day."""

from datetime import date, datetime


def parse_month(text: str) -> date:
    """Parse a ``YYYY-MM`` string."""
    return datetime.strptime(text, "%Y-%m").date()


def add_months(month: date, count: int) -> date:
    """Return the month ``count`` months later, or earlier if ``count`` is negative."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + count, 12)
    return date(year, month_index + 1, 1)


def next_month(month: date) -> date:
    """Return the following month; December rolls over into the new year."""
    return add_months(month, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return every month from ``start`` to ``end``, inclusive."""
    month_diff = (end.year - start.year) * 12 + end.month - start.month
    return [add_months(start, offset) for offset in range(month_diff + 1)]
