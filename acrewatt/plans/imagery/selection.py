"""Select the first acceptable crop per site and period, retrying with smaller buffers to reduce nodata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import (
    MIN_BAND_STD,
    MAX_NODATA_FRACTION,
    band_stddevs,
    count_nodata_pixels,
    apply_image_udf,
    quality_flags,
)
from acrewatt.operators.cropping import Patch, with_patches
from acrewatt.operators.keyed import broadcast_if_small, first_row_per_key
from acrewatt.plans.imagery.crops import CROP_SIZE, SITE_PERIOD_KEY, with_readability
from acrewatt.plans.imagery.sites import imagery_sites
from acrewatt.plans.imagery.windows import retry_buffers_sql, build_candidate_frames
from acrewatt.plans.scenes.terms import PERIODS
from acrewatt.sources.tables import read_table
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

STATUS_NO_SCENE = "no_scene_found"
STATUS_UNREADABLE = "error: unreadable scene"

# Matches `ok` as well as partial crops with a status such as `ok_partial_nodata_37%`.
HAS_CROP = "startswith(status, 'ok')"

# Estimated size of one (site, period) key row.
_SEARCH_BYTES = 32


def _final_attempt(patch: dict, buffers: Sequence[float], size: int) -> tuple | None:
    """Return the first attempt below the nodata threshold, or else the last, with its quality metrics.

    Attempts that extend too far beyond the tiles cannot pass, so all but the last are skipped without resampling.
    """
    source_patch = Patch(patch)
    for attempt_no, buffer_m in enumerate(buffers, 1):
        is_last = attempt_no == len(buffers)
        if (
            is_last
            or source_patch.pixels_off_patch(buffer_m, size) / size**2
            < MAX_NODATA_FRACTION
        ):
            image = source_patch.crop(buffer_m, size)
            nodata_count = count_nodata_pixels(image)
            if is_last or nodata_count / size**2 < MAX_NODATA_FRACTION:
                return attempt_no, buffer_m, nodata_count, *band_stddevs(image)
    return None


def _final_attempts(size: int) -> Column:
    """Return a column with each readable frame's `_final_attempt` result or `failure`, or null if skipped.

    A frame cannot be selected if a better-ranked frame for the same site and period is acceptable. When
    the input is sorted by rank, such frames are skipped without resampling.
    """
    last_accepted = {}

    def evaluate(
        source_row: int, period: str, rank: int, patch: dict, buffers: Sequence[float]
    ) -> tuple | None:
        if last_accepted.get((source_row, period), rank) < rank or not len(buffers):
            return None
        try:
            attempt = _final_attempt(patch, buffers, size)
        except (ArithmeticError, LookupError, ValueError) as error:
            return *[None] * 6, f"error: cannot crop ({type(error).__name__})"
        _, _, nodata_count, *stddevs = attempt
        if (
            nodata_count / size**2 < MAX_NODATA_FRACTION
            and min(stddevs) >= MIN_BAND_STD
        ):
            last_accepted.clear()
            last_accepted[source_row, period] = rank
        return *attempt, None

    schema = "attempt_no int, used_buffer_m double, missing int, red_std double, green_std double, blue_std double"
    buffers = F.expr(f"if(readable, {retry_buffers_sql()}, array())")
    return apply_image_udf(
        evaluate,
        f"{schema}, failure string",
        *SITE_PERIOD_KEY,
        "scene_rank",
        "patch",
        buffers,
    )


def _evaluate_frames(frames: DataFrame, tiles: DataFrame, size: int) -> DataFrame:
    """Add each frame's `patch`, the `status` it would have if selected, and an `ends_search` flag."""
    status = f"""CASE WHEN NOT readable THEN '{STATUS_UNREADABLE}' WHEN failure IS NOT NULL THEN failure
        WHEN nodata_fraction < {MAX_NODATA_FRACTION}D THEN 'ok'
        ELSE 'ok_partial_nodata_' || int(rint(100D * missing / {size**2})) || '%' END AS status"""
    ends_search = "coalesce(scene_rank = last_rank OR failure IS NOT NULL OR acceptable, false) AS ends_search"
    return (
        with_patches(frames, tiles, SITE_PERIOD_KEY, size, retry_buffers_sql())
        .sortWithinPartitions(*SITE_PERIOD_KEY, "scene_rank")
        .withColumn("final", _final_attempts(size))
        .selectExpr(
            "* EXCEPT (final)",
            "final.*",
            f"final.missing / {size**2} AS nodata_fraction",
        )
        .withColumns(quality_flags())
        .selectExpr("* EXCEPT (failure)", status, ends_search)
    )


def _filter_reachable_frames(frames: DataFrame) -> DataFrame:
    """Keep frames from `first_rank` to `last_rank` (the first unreadable scene, or the last) per site and period."""
    window = f"OVER (PARTITION BY {', '.join(SITE_PERIOD_KEY)})"
    ranked = frames.selectExpr(
        "*",
        f"min(scene_rank) {window} AS first_rank",
        f"coalesce(min(if(readable, NULL, scene_rank)) {window}, max(scene_rank) {window}) AS last_rank",
    )
    return ranked.filter("scene_rank <= last_rank")


def _select_final_frames(evaluated_frames: DataFrame) -> DataFrame:
    return first_row_per_key(
        evaluated_frames, SITE_PERIOD_KEY, F.desc("ends_search"), "scene_rank"
    )


def choose_crops_at_once(frames: DataFrame, tiles: DataFrame, size: int) -> DataFrame:
    """Return the same result as `choose_crops` in a single pass, which is faster for a small number of sites."""
    return _select_final_frames(
        _evaluate_frames(_filter_reachable_frames(frames), tiles, size)
    )


def choose_crops(
    frames: DataFrame, tiles: DataFrame, size: int = CROP_SIZE, patches: bool = True
) -> DataFrame:
    """Select one frame for each site and period with candidates, including its `status` and optionally its `patch`.

    `frames` must have a `readable` column. The search stops at the best-ranked scene that is acceptable, is
    unreadable or fails to crop, and falls back to the last scene. Most searches stop at the top-ranked scene,
    so the first pass reads only that one. A second pass reads the remaining scenes for unresolved searches.
    """
    reachable = checkpoint(_filter_reachable_frames(frames))
    drop_cols = [] if patches else ["patch"]
    first_pass, metrics = checkpoint_with_metrics(
        _evaluate_frames(reachable.filter("scene_rank = first_rank"), tiles, size).drop(
            *drop_cols
        ),
        open=F.expr("count_if(NOT ends_search)"),
    )
    if not metrics.open:
        return first_pass
    pending_keys = broadcast_if_small(
        first_pass.filter("NOT ends_search").select(*SITE_PERIOD_KEY),
        metrics.open * _SEARCH_BYTES,
    )
    remaining = reachable.filter("scene_rank > first_rank").join(
        pending_keys, list(SITE_PERIOD_KEY), "semi"
    )
    return first_pass.filter("ends_search").unionByName(
        _select_final_frames(_evaluate_frames(remaining, tiles, size).drop(*drop_cols))
    )


def load_chosen_crops(
    spark: SparkSession, data_dir: str, patches: bool = True
) -> DataFrame:
    """Run `choose_crops` for all eligible sites in `data_dir`."""
    frames = build_candidate_frames(
        imagery_sites(spark, data_dir), read_table(spark, data_dir, "scenes")
    )
    tiles = read_table(spark, data_dir, "scene_tiles")
    return choose_crops(with_readability(frames, tiles), tiles, patches=patches)


def crop_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search status and the selected crop, if any, for every site and period."""
    detail_cols = (
        "scene_id",
        "scene_rank",
        "attempt_no",
        "used_buffer_m",
        "nodata_fraction",
        "flat",
    )
    site_periods = imagery_sites(spark, data_dir).selectExpr(
        "source_row", f"explode(array{tuple(PERIODS)}) AS period"
    )
    return site_periods.join(
        load_chosen_crops(spark, data_dir, patches=False), list(SITE_PERIOD_KEY), "left"
    ).selectExpr(
        *SITE_PERIOD_KEY,
        f"coalesce(status, '{STATUS_NO_SCENE}') AS status",
        *(f"if(readable, {name}, NULL) AS {name}" for name in detail_cols),
    )
