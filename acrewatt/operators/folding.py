"""Incremental ingestion that deduplicates overlapping batches so each row is counted exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from acrewatt.operators.keyed import broadcast_if_small, first_row_per_key, lookup_join
from acrewatt.sources.change_log import ChangeLog
from acrewatt.sources.workspace import checkpoint_with_metrics


def time_slice(df: DataFrame, timestamp_col: str, num_slices: int) -> Column:
    """Return a zero-based batch index that splits a backlog into `num_slices` equal time intervals."""
    min_micros, max_micros = df.selectExpr(
        f"unix_micros(min({timestamp_col}))", f"unix_micros(max({timestamp_col}))"
    ).first()
    if min_micros is None:
        return F.lit(0)
    return F.expr(
        f"int((unix_micros({timestamp_col}) - {min_micros}) div {(max_micros - min_micros) // num_slices + 1})"
    )


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, id_col: str, rising: str
) -> DataFrame:
    """Return the distinct batch rows whose ID is not already stored. Rows sharing an ID must be identical.

    `rising` names a numeric or timestamp column that tends to increase between batches. Only stored rows within
    the batch's range of that column can be duplicates, so cost scales with the batch rather than the full history.
    """
    is_timestamp = isinstance(batch.schema[rising].dataType, TimestampType)
    value = F.unix_micros(rising) if is_timestamp else F.col(rising)
    deduplicated, metrics = checkpoint_with_metrics(
        batch.distinct(), first=F.min(value), last=F.max(value)
    )
    bounds = [F.lit(bound).cast("bigint") for bound in (metrics.first, metrics.last)]
    overlapping = stored.filter(
        F.col(rising).between(
            *(map(F.timestamp_micros, bounds) if is_timestamp else bounds)
        )
    )
    return deduplicated.join(overlapping, id_col, "anti")


def get_first_row_changes(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the changes a batch makes to the first row per key.

    A new first row has `change` = 1, and the stored row it replaces has `change` = -1. Stored rows for keys
    absent from the batch are filtered at the scan. A duplicate of the stored first row produces no change.
    """
    candidates, metrics = checkpoint_with_metrics(
        first_row_per_key(batch, keys, *order)
    )
    existing = lookup_join(
        stored,
        broadcast_if_small(candidates.select(*keys), metrics.bytes),
        keys,
        "semi",
    )
    combined = candidates.withColumn("change", F.lit(1)).unionByName(
        existing.withColumn("change", F.lit(-1))
    )
    window = Window.partitionBy(*keys).orderBy(*order, "change")
    ranked = combined.withColumns(
        {"_ahead": F.lag("change").over(window), "_place": F.row_number().over(window)}
    )
    return ranked.filter("_place = 1 AND change = 1 OR _place = 2 AND _ahead = 1").drop(
        "_ahead", "_place"
    )


class RunningAggregate:
    """A persisted aggregate that counts each row exactly once, even if it is redelivered.

    `combine` aggregates rows and must accept its own output as part of its input.
    New rows are appended to a ledger first, then their aggregate is appended to the table under the same
    sequence number. A failure between the two writes loses no data: the next call applies any pending entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: StructType,
        id_col: str,
        rising: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.row_id = id_col
        self.rising = rising
        self.ledger = ChangeLog(spark, f"{base_path}/ledger", schema)
        self.table = ChangeLog(
            spark,
            f"{base_path}/table",
            combine(self.ledger.changes(before=0)).schema,
            combine,
        )

    def rows(self) -> DataFrame:
        """Return the aggregate as of the last completed batch."""
        return self.table.rows()

    def add(self, batch: DataFrame) -> None:
        """Merge a batch's new rows (see `filter_new_rows`) into the aggregate."""
        batch_number = self.ledger.next_number()
        self.ledger.append(
            batch_number,
            filter_new_rows(
                batch, self.ledger.changes(batch_number), self.row_id, self.rising
            ),
        )
        for entry_number in range(self.table.next_number(), batch_number + 1):
            self.table.append(
                entry_number, self.table.merge(self.ledger.entry(entry_number))
            )
