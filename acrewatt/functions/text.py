"""Parse numbers, ranges and dates from manually entered text, and format numbers for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = (
    r"\A[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*\z"
)

# Range separators used by editors: hyphen, non-breaking hyphen, figure dash, en dash, em dash, bar and minus sign.
DASHES = "‐‑‒–—―−"


def quoted_name(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(column: str) -> Column:
    """Check whether the text is null, empty or all spaces."""
    return F.expr(f"coalesce(trim({column}), '') = ''")


def number(text: Column) -> Column:
    """Parse a finite decimal string as a double, returning null for anything else.

    A plain cast would also accept `NaN`, `Infinity`, `1d` and hexadecimal floats.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_grouped_number(column: str) -> Column:
    """Parse a number that may use commas as thousands separators."""
    return number(F.translate(column, ",", ""))


def parse_number_range(column: str) -> tuple[Column, Column]:
    """Parse the bounds of a range such as `1,200-2,400`. A single number sets both; an invalid bound is null."""
    bounds = F.split(F.translate(column, DASHES + ",", "-" * len(DASHES)), "-")
    first = F.get(bounds, 0)
    return number(first), number(F.coalesce(F.get(bounds, 1), first))


def title_case(column: str) -> Column:
    """Trim surrounding spaces and convert the text to title case."""
    return F.initcap(F.trim(column))


def parse_date(column: str) -> Column:
    """Parse a valid date in strict YYYY-MM-DD or MM/DD/YYYY format, returning null for anything else."""
    iso = F.regexp_replace(column, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(
        iso.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date")
    )


def format_display_number(value: Column | str) -> Column:
    """Format a number with thousands separators and up to three decimals, rounding half away from zero."""
    return F.call_function("format_number", F.round(value, 3), F.lit("#,##0.###"))


def split_for_exact_sum(column: str) -> tuple[Column, Column]:
    """Split doubles into a decimal column for exact, order-independent sums and a fallback double column.

    Values that could overflow the decimal stay doubles. In each row, the unused column is null.
    """
    fits_decimal = F.abs(column) < 1e9
    return F.when(fits_decimal, F.col(column)).cast("decimal(28, 18)"), F.when(
        ~fits_decimal, F.col(column)
    )


def round_split_sum(decimal_sum: Column, double_sum: Column) -> Column:
    """Add the sums of both `split_for_exact_sum` columns and round once, half to even, to one decimal place."""
    rounded = F.bround(decimal_sum, 1).cast("double")
    return F.coalesce(
        F.bround(double_sum + F.coalesce(decimal_sum, F.lit(0)), 1), rounded, F.lit(0.0)
    )
