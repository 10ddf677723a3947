"""Shared column helpers built on native Spark functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.operators.keyed import broadcast_if_small


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with the replacement character."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_lookup_column(
    df: DataFrame, name: str, key: Column | str, lookup_df: DataFrame
) -> DataFrame:
    """Add column `name` by left joining a two-column (unique key, value) lookup table. Unmatched rows get null.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled,
    which lets adaptive query execution split skewed partitions.
    """
    key_column = unique_column_name(df, "found")
    value_column = unique_column_name(df, "value")
    join_condition = (F.col(key) if isinstance(key, str) else key) == F.col(key_column)
    joined_df = df.join(
        broadcast_if_small(lookup_df.toDF(key_column, value_column)),
        join_condition,
        "left",
    )
    return joined_df.withColumn(name, F.col(value_column)).drop(
        key_column, value_column
    )


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal of the given type. Unlike `lit`, the number of JVM calls does not grow with its length."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative numbers.

    Each pass doubles the window an element covers (a Hillis-Steele scan), so the cost is O(n log n)
    rather than the O(n^2) of repeatedly appending to an array.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr) + 1))), arr, scan_step
        ),
    )
