"""Detect construction from a site's before and after imagery.

Few sites are inspected, so inventory statuses serve as noisy labels: most sites listed as built or under
construction are, and most others are not. Statuses that clearly conflict with the imagery are flagged for
editor review. Predictions are out-of-fold, so no site is scored by a model trained on its own label.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import apply_image_udf
from acrewatt.plans.imagery.change import align_crops, pair_crops
from acrewatt.plans.imagery.crops import CROP_SIZE, with_readability
from acrewatt.plans.imagery.selection import choose_crops
from acrewatt.plans.imagery.sites import frame_sites, filter_eligible_sites
from acrewatt.plans.imagery.windows import build_candidate_frames
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import (
    BUILT_STATUSES,
    FACILITY_KEY,
    KNOWN_STATUSES,
    has_status,
)
from acrewatt.plans.models.learning import FeatureSpec, fit_predict_out_of_fold
from acrewatt.plans.scenes.composites import BRIGHTENING
from acrewatt.sources.tables import read_table
from acrewatt.sources.workspace import resolve_output_dir

# A listed status is flagged as doubtful when its predicted probability is below this threshold.
DOUBTFUL_STATUS_THRESHOLD = 0.2

# Roofs and concrete are brighter than fields in every band, and darker than cloud.
ROOF_BRIGHTNESS_RANGE = (3000, 6000)

# Concentric square zones around the site, given as half-widths in crop pixels.
_ZONES = {"centre": CROP_SIZE // 15, "plot": CROP_SIZE // 4, "frame": CROP_SIZE // 2}
_FEATURE_NAMES = [
    f"{zone}_{feature}"
    for zone in _ZONES
    for feature in ("roofed", "newly_roofed", "gain", "unseen")
]


def _extract_construction_features(
    before_patch: dict, after_patch: dict, buffer_m: float
) -> tuple:
    """Compute each zone's roofed and newly roofed pixel fractions, mean brightness gain and no-valid-pixels flag."""
    before, after, valid_mask = align_crops(before_patch, after_patch, buffer_m)
    roof_mask = (after.min(axis=0) >= ROOF_BRIGHTNESS_RANGE[0]) & (
        after.max(axis=0) <= ROOF_BRIGHTNESS_RANGE[1]
    )
    gain = (after - before).sum(axis=0) / BRIGHTENING
    layers = (roof_mask, roof_mask & (gain >= 1), np.tanh(gain))
    features = []
    for half_width in _ZONES.values():
        zone = (slice(CROP_SIZE // 2 - half_width, CROP_SIZE // 2 + half_width),) * 2
        zone_mask = valid_mask[zone]
        features += [
            *(
                layer[zone][zone_mask].sum() / max(zone_mask.sum(), 1)
                for layer in layers
            ),
            float(not zone_mask.any()),
        ]
    return tuple(features)


def construction_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each large site with both images was built, and flag doubtful statuses.

    Unlike in the manifest, unreadable scenes are skipped rather than ending the crop search.
    """
    sites = frame_sites(
        filter_eligible_sites(load_facilities(spark, data_dir), KNOWN_STATUSES),
        "status",
    )
    tiles = read_table(spark, data_dir, "scene_tiles")
    frames = with_readability(
        build_candidate_frames(sites, read_table(spark, data_dir, "scenes")), tiles
    )
    pairs = pair_crops(choose_crops(frames.filter("readable"), tiles))
    schema = ", ".join(f"{name} double" for name in _FEATURE_NAMES)
    features = apply_image_udf(
        _extract_construction_features,
        schema,
        "before_patch",
        "after_patch",
        "common_buffer_m",
    )
    site_features = pairs.select("source_row", F.inline(F.array(features)))
    predictions = fit_predict_out_of_fold(
        site_features.join(sites, "source_row"),
        "source_row",
        has_status(BUILT_STATUSES),
        FeatureSpec({name: F.col(name) for name in _FEATURE_NAMES}),
        keep=["source_row", *FACILITY_KEY, "status"],
        model_dir=resolve_output_dir(spark, output, "construction-model"),
    )
    return predictions.selectExpr(
        "* EXCEPT (label, probability)",
        "label AS listed_as_built",
        "probability AS built_probability",
        f"if(label, probability, 1 - probability) < {DOUBTFUL_STATUS_THRESHOLD} AS status_doubtful",
    )
