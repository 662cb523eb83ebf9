"""SQL expressions for dates."""

from datetime import date

LATE_AFTER_DAYS = 7


def month_start(column: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({column} AS DATE), 'month')"


def month_index(column: str) -> str:
    """Compute a sequential calendar month index for use in range window frames."""
    return f"(year({column}) * 12 + month({column}))"


def is_before(column: str, cutoff_date: date) -> str:
    """Check whether a date or timestamp falls before `cutoff_date`."""
    return f"(CAST({column} AS DATE) < DATE '{cutoff_date.isoformat()}')"


def is_late_arrival(
    max_delay_days: int = LATE_AFTER_DAYS, date_column: str = "review_date"
) -> str:
    """Check whether a review arrived more than `max_delay_days` days after `date_column`."""
    return f"(datediff(CAST(arrived_at AS DATE), {date_column}) > {max_delay_days:d})"
