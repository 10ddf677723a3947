"""Streaming jobs that incrementally process the scene catalog and its fetched tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
)
from acrewatt.operators.folding import RunningAggregate, get_first_row_changes
from acrewatt.operators.keyed import broadcast_if_small, first_row_per_key, lookup_join
from acrewatt.operators.tiles import (
    TILE_IN_SCENE,
    TILE_KEY,
    TILES_IN_SCENE,
    IS_TRUE_COLOUR,
)
from acrewatt.plans.imagery.crops import SITE_PERIOD_KEY
from acrewatt.plans.imagery.search import scene_preference_order, best_scenes
from acrewatt.plans.scenes.terms import HAS_LOW_CLOUD_COVER
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics
from acrewatt.streaming.jobs import StreamJob

LATE_AFTER_DAYS = 7


class BestScenes(StreamJob):
    """Maintains the least cloudy scene per framed site and period, with no cutoff for late-arriving scenes."""

    inputs = ("scenes",)

    def __init__(self, spark: SparkSession, folder: str, sites_df: DataFrame):
        super().__init__(spark, folder)
        self.sites = checkpoint(sites_df)
        self.best = self.table(
            "best",
            "source_row bigint, period string, scene_id string, acquired_at timestamp, cloud_cover double",
            lambda df: first_row_per_key(
                df, SITE_PERIOD_KEY, *scene_preference_order()
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.best.changes(before=batch_id)
        candidates_df = best_scenes(self.sites, batch_df, count=1).select(
            *existing_df.columns
        )
        changes_df = get_first_row_changes(
            candidates_df, existing_df, SITE_PERIOD_KEY, *scene_preference_order()
        )
        self.best.append(batch_id, changes_df.filter("change > 0").drop("change"))

    def result(self) -> DataFrame:
        return self.best.rows()


class MonthlyScenes(StreamJob):
    """Counts scenes by product and acquisition month, updating past months when late scenes arrive."""

    inputs = ("scenes",)
    _SUMS = ("scenes", "clear_scenes", "late_scenes", "rated_scenes", "cloud_total")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """scene_id string, published_at timestamp, product string, month_start date, scenes bigint,
            clear_scenes bigint, late_scenes bigint, rated_scenes bigint, cloud_total double"""
        self.months = RunningAggregate(
            spark, folder, schema, "scene_id", "published_at", self._add_up
        )

    @classmethod
    def _add_up(cls, df: DataFrame) -> DataFrame:
        return df.groupBy("product", "month_start").agg(
            *(F.sum(name).alias(name) for name in cls._SUMS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = (
            micros_between("acquired_at", "published_at")
            > LATE_AFTER_DAYS * MICROS_PER_DAY
        )
        scene_metrics_df = batch_df.filter("acquired_at IS NOT NULL").select(
            "scene_id",
            "published_at",
            "product",
            F.trunc(utc_date("acquired_at"), "month").alias("month_start"),
            F.expr("1L AS scenes"),
            F.expr(f"if({HAS_LOW_CLOUD_COVER}, 1L, 0L) AS clear_scenes"),
            is_late.cast("bigint").alias("late_scenes"),
            F.expr("bigint(nanvl(cloud_cover, NULL) IS NOT NULL) AS rated_scenes"),
            F.expr("nanvl(cloud_cover, NULL) AS cloud_total"),
        )
        self.months.add(scene_metrics_df)

    def result(self) -> DataFrame:
        return self.months.rows().selectExpr(
            "* EXCEPT (rated_scenes, cloud_total)",
            "try_divide(cloud_total, rated_scenes) AS mean_cloud_cover",
        )


class SceneReadiness(StreamJob):
    """Marks a scene as ready once its catalog entry and all its true-colour tiles have arrived, in any order.

    Arrival events are appended to a state table, and each micro-batch checks only the scenes it has events for.
    Events for scenes already marked ready are dropped when that table is compacted.
    """

    inputs = ("scenes", "scene_tiles")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.waiting = self.table(
            "waiting",
            """scene_id string, arrived_at timestamp, grid_code string, width int, height int,
            band string, tile_row int, tile_col int""",
            lambda df: lookup_join(
                df.distinct(), self.ready.changes(), ["scene_id"], "anti"
            ),
        )
        self.ready = self.table(
            "ready",
            "scene_id string, grid_code string, tiles bigint, ready_at timestamp, wait_seconds bigint",
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Union catalog entries and true-colour tiles into one stream of arrival events, without reading pixels."""
        scenes_df, tiles_df = streams
        catalog_df = scenes_df.selectExpr(
            "scene_id", "published_at AS arrived_at", "grid_code", "width", "height"
        )
        tile_events_df = tiles_df.filter(IS_TRUE_COLOUR).selectExpr(
            *TILE_KEY, "band", "fetched_at AS arrived_at"
        )
        return catalog_df.unionByName(tile_events_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.waiting.append(batch_id, batch_df.distinct())
        affected_ids_df, metrics = checkpoint_with_metrics(
            self.waiting.entry(batch_id).select("scene_id").distinct()
        )
        events_df, already_ready_df = (
            df.join(
                broadcast_if_small(affected_ids_df, metrics.bytes), "scene_id", "semi"
            )
            for df in (
                self.waiting.changes(before=batch_id + 1),
                self.ready.changes(before=batch_id),
            )
        )
        deduped_df = events_df.distinct()
        catalog_df = deduped_df.filter("band IS NULL").selectExpr(
            "scene_id",
            "grid_code",
            "width",
            "height",
            "arrived_at AS published_at",
            f"{TILES_IN_SCENE} AS tiles",
        )
        tile_events_df = deduped_df.filter("band IS NOT NULL").select(
            "scene_id", "tile_row", "tile_col", "arrived_at"
        )
        newly_ready_df = (
            lookup_join(tile_events_df, catalog_df, ["scene_id"], "inner")
            .filter(TILE_IN_SCENE)
            .groupBy("scene_id", "grid_code", "tiles", "published_at")
            .agg(
                F.expr("count(*) AS arrived"),
                F.expr("greatest(published_at, max(arrived_at)) AS ready_at"),
            )
            .filter("arrived = tiles")
            .join(already_ready_df, "scene_id", "anti")
        )
        wait_expr = f"(unix_micros(ready_at) - unix_micros(published_at)) div {MICROS_PER_SECOND} AS wait_seconds"
        self.ready.append(
            batch_id,
            newly_ready_df.selectExpr(
                "scene_id", "grid_code", "tiles", "ready_at", wait_expr
            ),
        )

    def result(self) -> DataFrame:
        return self.ready.rows()
