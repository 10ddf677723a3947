"""Streaming jobs that process inventory export rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.text import split_for_exact_sum, round_split_sum
from acrewatt.functions.times import MICROS_PER_DAY, micros_between
from acrewatt.operators.folding import get_first_row_changes, filter_new_rows
from acrewatt.operators.keyed import broadcast_if_small, first_row_per_key, lookup_join
from acrewatt.plans.inventory.cleaning import (
    HAS_PLACEHOLDER_COORDS,
    HAS_COORDS,
    clean,
    parse_inventory,
)
from acrewatt.plans.inventory.terms import FACILITY_KEY, status_group
from acrewatt.plans.proximity.bands import with_nearby_population
from acrewatt.session import run_concurrently
from acrewatt.sources.tables import SCHEMAS
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics
from acrewatt.streaming.jobs import StreamJob

ALERT_POPULATION = 10_000


class CleanExports(StreamJob):
    """Appends each export row exactly once, either to the `clean` table or, with its raw values, to `quarantine`."""

    inputs = ("facility_exports",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['facility_exports']}, reason string"
        )
        self.clean = self.table(
            "clean",
            """export_row bigint, exported_at timestamp, is_late boolean, facility_name string, state string,
            status string, location_confidence string, community_pushback string, lat double, long double,
            mw_min double, mw_max double, is_emerging boolean""",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        clean_df, quarantine_df = (
            table.changes(before=batch_id) for table in (self.clean, self.quarantine)
        )
        existing_keys_df = clean_df.select("export_row").union(
            quarantine_df.select("export_row")
        )
        parsed_df = parse_inventory(
            filter_new_rows(
                batch_df, existing_keys_df, "export_row", rising="export_row"
            ).withColumn("raw", F.struct("*"))
        )
        is_late = micros_between("exported_at", "received_at") > MICROS_PER_DAY
        valid_df = (
            parsed_df.filter(HAS_COORDS)
            .withColumn("is_late", is_late)
            .select(*clean_df.columns)
        )
        reason_expr = f"if({HAS_PLACEHOLDER_COORDS}, 'placeholder_coordinate', 'missing_coordinate') AS reason"
        invalid_df = parsed_df.filter(f"NOT {HAS_COORDS}").selectExpr(
            "raw.*", reason_expr
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.clean.append(batch_id, valid_df),
            lambda: self.quarantine.append(batch_id, invalid_df),
        )

    def result(self) -> DataFrame:
        return self.clean.rows()


class StateCounts(StreamJob):
    """Maintains facility counts and capacity by state and status group, using each facility's latest record.

    A late-arriving row from an older export never overwrites a newer record. Each batch writes only the
    changed records and the resulting deltas to their groups' totals.
    """

    inputs = ("facility_exports",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.latest_first = F.desc("exported_at"), "export_row"
        self.entries = self.table(
            "entries",
            """facility_name string, state string, exported_at timestamp, export_row bigint,
            status_group string, mw_min double""",
            lambda df: first_row_per_key(df, FACILITY_KEY, *self.latest_first),
        )
        self.summary = self.table(
            "summary",
            "state string, status_group string, huge_mw double, facilities bigint, exact_mw decimal(38, 18)",
            self._add_up,
        )

    @staticmethod
    def _add_up(deltas_df: DataFrame) -> DataFrame:
        """Sum deltas per group. Capacities too large to sum exactly are counted by value so they can be retracted."""
        sums = (F.sum(name).alias(name) for name in ("facilities", "exact_mw"))
        return (
            deltas_df.groupBy("state", "status_group", "huge_mw")
            .agg(*sums)
            .filter("facilities <> 0 OR exact_mw <> 0")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.entries.changes(before=batch_id)
        incoming_df = (
            clean(batch_df)
            .filter("state IS NOT NULL")
            .withColumn("status_group", status_group())
        )
        changes_df = checkpoint(
            get_first_row_changes(
                incoming_df.select(*existing_df.columns),
                existing_df,
                FACILITY_KEY,
                *self.latest_first,
            )
        )
        exact_mw, overflow_mw = split_for_exact_sum("mw_min")
        signed_mw = F.when(F.col("change") > 0, exact_mw).otherwise(-exact_mw)
        deltas_df = changes_df.withColumns(
            {
                "huge_mw": overflow_mw,
                "facilities": F.col("change"),
                "exact_mw": signed_mw,
            }
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.entries.append(
                batch_id, changes_df.filter("change > 0").drop("change")
            ),
            lambda: self.summary.append(batch_id, self._add_up(deltas_df)),
        )

    def result(self) -> DataFrame:
        reported_mw = round_split_sum(
            F.sum("exact_mw"), F.expr("sum(facilities * huge_mw)")
        ).alias("reported_mw")
        grouped = self.summary.rows().groupBy("state", "status_group")
        return grouped.agg(F.sum("facilities").alias("facilities"), reported_mw)


class ProposalAlerts(StreamJob):
    """Emits one alert when a planned or expanding facility first meets the threshold for population within 3 miles."""

    inputs = ("facility_exports",)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        neighbours: DataFrame,
        min_population: int = ALERT_POPULATION,
    ):
        super().__init__(spark, job_dir)
        self.neighbours = checkpoint(neighbours)
        self.residents = min_population
        self.alerts = self.table(
            "alerts",
            """export_row bigint, facility_name string, state string, status string, exported_at timestamp,
            received_at timestamp, population_within_3mi bigint""",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.alerts.changes(before=batch_id)
        enriched_df = with_nearby_population(
            clean(batch_df).filter("is_emerging"), self.neighbours, [3], "export_row"
        )
        qualifying_df = enriched_df.filter(
            f"population_within_3mi >= {self.residents}"
        ).select(*existing_df.columns)
        earliest_df, metrics = checkpoint_with_metrics(
            first_row_per_key(qualifying_df, FACILITY_KEY, "received_at", "export_row")
        )
        already_alerted_df = lookup_join(
            existing_df,
            broadcast_if_small(earliest_df.select(*FACILITY_KEY), metrics.bytes),
            FACILITY_KEY,
            "semi",
        )
        self.alerts.append(
            batch_id, lookup_join(earliest_df, already_alerted_df, FACILITY_KEY, "anti")
        )

    def result(self) -> DataFrame:
        return self.alerts.rows()
