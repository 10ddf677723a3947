"""An optimizer barrier that prevents expensive expressions from being evaluated more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but for expensive expressions (regexes, series expansions) used in filters or joins.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot
    push such a filter through a generator, so the values are wrapped in a single-element array and exploded.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    exploded_df = df.select("*", F.explode(F.array(values)).alias("_costly"))
    return exploded_df.withColumns(
        {name: F.expr(f"_costly.{name}") for name in columns}
    ).drop("_costly")
