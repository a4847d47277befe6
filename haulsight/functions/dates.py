"""Date arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve-month contract review period.
REVIEW_START = date(2025, 7, 1)
REVIEW_END = date(2026, 6, 30)

MICROS_PER_HOUR = 3_600_000_000


def month_start(date_col: Column | str = "order_date") -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the month label."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str = "order_date") -> Column:
    """Format the month as `YYYY-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format the calendar quarter as `YYYY-Qn`."""
    return F.format_string("%04d-Q%d", F.year(date_col), F.quarter(date_col))


def month_index(
    date_col: Column | str = "order_date", anchor: date = REVIEW_START
) -> Column:
    """Return the offset in calendar months from the month of `anchor`, negative for earlier months."""
    return (F.year(date_col) - anchor.year) * 12 + F.month(date_col) - anchor.month


def shift_date(date_col: Column | str, offset_days: Column | str) -> Column:
    """Add a signed number of days to a date, treating a null offset as zero."""
    return F.date_add(date_col, F.coalesce(offset_days, F.lit(0)).cast("int"))


def utc_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column, interpreted as UTC, to microseconds since the epoch."""
    elapsed = F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(instant) / (24 * MICROS_PER_HOUR))
    )
