"""Calendar arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({column})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )


def format_utc_date(column: str, pattern: str) -> Column:
    """Format the UTC date of a timestamp column using a pattern such as `yyyy-MM`."""
    return F.date_format(utc_date(column), pattern)


def in_utc_date_range(column: str, start_date: str, end_date: str) -> Column:
    """Check whether a timestamp is within an inclusive range of ISO dates. Supports Parquet predicate pushdown."""
    return F.expr(
        f"{column} BETWEEN TIMESTAMP '{start_date} 00:00:00Z' AND TIMESTAMP '{end_date} 23:59:59.999999Z'"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the elapsed microseconds between two timestamp columns."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")
