"""Models for facility capacity, community pushback and proposal cancellation risk.

Each model is saved to `output`, which must not already exist.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.operators.keyed import lookup_join
from acrewatt.plans.history.exports import entries, list_export_times, filter_by_export
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import (
    FACILITY_KEY,
    KNOWN_STATUSES,
    STALLED_STATUSES,
    acreage,
    has_status,
    status_group,
)
from acrewatt.plans.models.learning import (
    FeatureSpec,
    apply_regression,
    normalise_category,
    fit_predict_classifier,
    one_hot_encode,
    log_features,
    fit_predict_regressor,
)
from acrewatt.plans.proximity.bands import load_scored_facilities
from acrewatt.sources.tables import read_table
from acrewatt.sources.workspace import checkpoint_with_metrics, resolve_output_dir

_POPULATION_RADII_MI = (1, 3)


def _size() -> dict[str, Column]:
    return {**log_features("acres", acreage()), **log_features("mw", F.col("mw_min"))}


def _capacity_features() -> FeatureSpec:
    return FeatureSpec(
        numbers={
            **log_features("acres", acreage()),
            **one_hot_encode("status", KNOWN_STATUSES),
        },
        categories={
            "owner": normalise_category("operator_name"),
            "place": normalise_category("state"),
        },
    )


def estimate_capacity(facilities: DataFrame, model_dir: str) -> DataFrame:
    """Return `source_row` and `predicted_mw` for cleaned facilities, using a model saved by `capacity_imputation`."""
    predictions = apply_regression(
        facilities, _capacity_features(), ["source_row"], model_dir
    )
    return predictions.selectExpr("source_row", "exp(prediction) AS predicted_mw")


def capacity_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each facility's capacity in megawatts from its acreage, status, operator and state.

    Predictions are returned in `predicted_mw`; the disclosed `mw_min` is left unchanged.
    """
    predictions = fit_predict_regressor(
        load_facilities(spark, data_dir),
        "source_row",
        F.log("mw_min"),
        _capacity_features(),
        keep=["source_row", "mw_min"],
        model_dir=resolve_output_dir(spark, output, "capacity-model"),
    )
    return predictions.selectExpr(
        "source_row", "split", "mw_min", "exp(prediction) AS predicted_mw"
    )


def capacity_outlook(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return disclosed and estimated undisclosed megawatts per state and status group.

    Back-transformed predictions from a log-scale model underestimate totals. To correct this bias, they are
    scaled by the ratio of actual to predicted total capacity among the facilities that disclose it.
    """
    predictions, metrics = checkpoint_with_metrics(
        capacity_imputation(spark, data_dir, output).withColumn(
            "is_disclosed", F.expr("split <> 'unlabeled'")
        ),
        scale=F.expr(
            "try_divide(sum(if(is_disclosed, mw_min, 0)), sum(if(is_disclosed, predicted_mw, 0)))"
        ),
    )
    facilities = load_facilities(spark, data_dir).select(
        "source_row", "state", status_group().alias("status_group")
    )
    return (
        facilities.join(predictions, "source_row")
        .groupBy("state", "status_group")
        .agg(
            F.expr("count(*) AS facilities"),
            F.expr("count_if(is_disclosed) AS disclosing"),
            F.expr("sum(if(is_disclosed, mw_min, 0)) AS disclosed_mw"),
            (
                F.expr("sum(if(is_disclosed, 0, predicted_mw))") * F.lit(metrics.scale)
            ).alias("undisclosed_mw"),
        )
    )


def pushback_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each facility's probability of documented pushback from its size, status and nearby population.

    Columns that record pushback, such as petitions and notes, are excluded to prevent target leakage.
    """
    population_features = {
        f"log_thousands_{miles}mi": F.expr(f"log1p(population_within_{miles}mi / 1000)")
        for miles in _POPULATION_RADII_MI
    }
    return fit_predict_classifier(
        load_scored_facilities(spark, data_dir, _POPULATION_RADII_MI),
        "source_row",
        F.expr(
            "CASE community_pushback WHEN 'Yes' THEN true WHEN 'Unknown' THEN false END"
        ),
        FeatureSpec(
            {
                **_size(),
                **population_features,
                **one_hot_encode("status", KNOWN_STATUSES),
            }
        ),
        keep=["source_row"],
        model_dir=resolve_output_dir(spark, output, "pushback-model"),
    )


def cancellation_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each proposal in the earliest export is cancelled or suspended in the latest.

    Features come only from the earliest export.
    """
    exports = read_table(spark, data_dir, "facility_exports")
    export_times = list_export_times(exports) or [0]
    proposals = entries(filter_by_export(exports, export_times[0])).filter(
        "status = 'Proposed'"
    )
    outcomes = entries(filter_by_export(exports, export_times[-1])).select(
        *FACILITY_KEY,
        F.coalesce(has_status(STALLED_STATUSES), F.lit(False)).alias("has_stalled"),
    )
    pushback_features = {
        **one_hot_encode("community_pushback", ("Yes", "No")),
        "is_resisted": F.expr("double(resistance_status IS NOT NULL)"),
        "has_petition": F.expr("double(petition_url IS NOT NULL)"),
    }
    return fit_predict_classifier(
        lookup_join(proposals, outcomes, FACILITY_KEY),
        "export_row",
        F.col("has_stalled"),
        FeatureSpec({**_size(), **pushback_features}),
        keep=["export_row", *FACILITY_KEY],
        model_dir=resolve_output_dir(spark, output, "cancellation-model"),
    )
