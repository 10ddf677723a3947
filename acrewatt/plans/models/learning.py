"""Train, save and evaluate regularised linear models.

The solvers aggregate small matrices over the rows, so training takes one pass for a regression and a
few for a classifier, regardless of table size.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.operators.keyed import broadcast_if_small, lookup_join, union_all
from acrewatt.session import run_concurrently
from acrewatt.sources import files
from acrewatt.sources.workspace import CheckpointMetrics, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Number of cross-validation folds. A train/test split holds out 1 / NUM_FOLDS of the labelled rows.
NUM_FOLDS = 5

# Maximum solver iterations. A classifier usually converges within ten; reaching the limit logs a warning.
MOST_PASSES = 100

# Ridge penalty strength as a pseudo-count of rows, which shrinks rare categories towards the mean.
PRIOR_ROWS = 5.0


@dataclass(frozen=True)
class FeatureSpec:
    """Model inputs: non-null numeric features and, for regression only, nullable categorical features."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column] = field(default_factory=dict)


def log_features(name: str, value: Column) -> dict[str, Column]:
    """Encode a nullable positive value as two features: its logarithm (0 if missing) and a presence indicator."""
    log_value = F.log(value)
    return {
        f"log_{name}": F.coalesce(log_value, F.lit(0.0)),
        f"has_{name}": F.isnotnull(log_value).cast("double"),
    }


def normalise_category(column: str) -> Column:
    """Trim and lowercase a string column."""
    return F.lower(F.trim(column))


def one_hot_encode(column: str, values: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a string column against the given values, ignoring case."""
    return {
        f"{column}_{index}": normalise_category(column)
        .eqNullSafe(value.lower())
        .cast("double")
        for index, value in enumerate(values)
    }


def fit_predict_classifier(
    df: DataFrame,
    id_col: str,
    label: Column,
    features: FeatureSpec,
    keep: list[str],
    model_dir: str,
) -> DataFrame:
    """Fit a binary classifier and return `keep`, `split`, `label` and the positive-class `probability` for all rows.

    Logs the area under the ROC curve on the test set.
    """
    examples, metrics = _prepare_examples(
        df, id_col, label.cast("double"), features, keep
    )
    _fit_classifier(
        examples.filter("split = 'train'"), metrics.train, features, model_dir
    )
    scored = _score(examples, model_dir, uninformed=0.5)
    if 0 < (metrics.test_mean or 0) < 1:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
        auc = evaluator.evaluate(scored.filter("split = 'test'"))
        log.info(
            "%s: area under the ROC curve %.3f on %d test rows",
            model_dir,
            auc,
            metrics.test,
        )
    else:
        log.warning(
            "%s: the %d test rows do not include both labels", model_dir, metrics.test
        )
    return scored.selectExpr(
        *keep, "split", "label = 1 AS label", "prediction AS probability"
    )


def fit_predict_out_of_fold(
    df: DataFrame,
    id_col: str,
    label: Column,
    features: FeatureSpec,
    keep: list[str],
    model_dir: str,
) -> DataFrame:
    """Return `keep`, `label` and an out-of-fold `probability` for each row, for auditing label quality.

    Rows are hashed into `NUM_FOLDS` folds, and each `fold` is scored by a model trained on the others.
    """
    fold = F.pmod(F.xxhash64(id_col), F.lit(NUM_FOLDS)).cast("int")
    examples, metrics = checkpoint_with_metrics(
        _select_features(
            df, features, *keep, fold.alias("fold"), label.cast("double").alias("label")
        ),
        **{
            f"outside_{fold_id}": F.expr(f"count(if(fold <> {fold_id}, label, NULL))")
            for fold_id in range(NUM_FOLDS)
        },
    )

    def score_fold(fold_id: int) -> DataFrame:
        train_df = examples.filter(f"label IS NOT NULL AND fold <> {fold_id}")
        fold_dir = f"{model_dir}/fold-{fold_id}"
        _fit_classifier(
            train_df, getattr(metrics, f"outside_{fold_id}"), features, fold_dir
        )
        return _score(examples.filter(f"fold = {fold_id}"), fold_dir, uninformed=0.5)

    scored_folds = run_concurrently(
        df.sparkSession, *(partial(score_fold, fold_id) for fold_id in range(NUM_FOLDS))
    )
    return union_all(scored_folds).selectExpr(
        *keep, "fold", "label = 1 AS label", "prediction AS probability"
    )


def fit_predict_regressor(
    df: DataFrame,
    id_col: str,
    label: Column,
    features: FeatureSpec,
    keep: list[str],
    model_dir: str,
) -> DataFrame:
    """Fit a regressor and return `keep`, `split` and a `prediction` clipped to the training label range for all rows.

    Fits a linear model on the numeric features. Then, for each categorical feature in turn, a category's effect
    is its mean residual, shrunk towards 0. Effects are stored as lookup tables, so cardinality is not limited.
    Logs the test RMSE alongside that of a baseline that always predicts the training mean.
    """
    examples, metrics = _prepare_examples(df, id_col, label, features, keep)
    label_min, label_mean, label_max = (
        stat or 0.0
        for stat in (metrics.train_least, metrics.train_mean, metrics.train_most)
    )
    train_df = examples.filter("split = 'train'")
    estimator = LinearRegression(
        solver="normal", regParam=_reg_param(metrics.train), standardization=False
    )
    _fit_pipeline(train_df, metrics.train, features, estimator, f"{model_dir}/numbers")
    train_df = _score(train_df, f"{model_dir}/numbers", uninformed=0.0)
    for name in features.categories:
        effect = F.expr(
            f"sum(label - prediction) / (count(*) + {PRIOR_ROWS}D) AS effect"
        )
        train_df.groupBy(name).agg(effect).write.parquet(f"{model_dir}/effects/{name}")
        train_df = _add_category_effect(train_df, name, model_dir)
    files.write_json_record(
        df.sparkSession,
        f"{model_dir}/range.json",
        {"least": label_min, "most": label_max},
    )

    scored = _predict_regression(examples, features, model_dir)
    rmse_exprs = (
        F.expr(f"sqrt(avg(pow(label - {prediction}, 2)))")
        for prediction in ("prediction", f"{label_mean}D")
    )
    rmse, baseline_rmse = scored.filter("split = 'test'").agg(*rmse_exprs).first()
    log.info(
        "%s: test error %s against a baseline of %s on %d rows",
        model_dir,
        rmse,
        baseline_rmse,
        metrics.test,
    )
    return scored.select(*keep, "split", "prediction")


def apply_regression(
    df: DataFrame, features: FeatureSpec, keep: list[str], model_dir: str
) -> DataFrame:
    """Return `keep` and the `prediction` of a model saved by `fit_predict_regressor` with the same features."""
    return _predict_regression(
        _select_features(df, features, *keep), features, model_dir
    ).select(*keep, "prediction")


def _predict_regression(
    examples: DataFrame, features: FeatureSpec, model_dir: str
) -> DataFrame:
    if not (
        label_range := files.read_json_record(
            examples.sparkSession, f"{model_dir}/range.json"
        )
    ):
        raise FileNotFoundError(f"There is no finished model in {model_dir}")
    scored = _score(examples, f"{model_dir}/numbers", uninformed=0.0)
    for name in features.categories:
        scored = _add_category_effect(scored, name, model_dir)
    return scored.withColumn(
        "prediction",
        F.expr("least({most}D, greatest({least}D, prediction))".format(**label_range)),
    )


def _add_category_effect(scored: DataFrame, name: str, model_dir: str) -> DataFrame:
    effects = scored.sparkSession.read.schema(f"{name} string, effect double").parquet(
        f"{model_dir}/effects/{name}"
    )
    joined = lookup_join(scored, broadcast_if_small(effects), [name])
    return joined.withColumn(
        "prediction", F.expr("prediction + coalesce(effect, 0)")
    ).drop("effect")


def _select_features(
    df: DataFrame, features: FeatureSpec, *keep: Column | str
) -> DataFrame:
    return df.select(
        *keep,
        *(
            value.alias(name)
            for name, value in {**features.numbers, **features.categories}.items()
        ),
    )


def _prepare_examples(
    df: DataFrame, id_col: str, label: Column, features: FeatureSpec, keep: list[str]
) -> tuple[DataFrame, CheckpointMetrics]:
    split_expr = f"CASE WHEN label IS NULL THEN 'unlabeled' WHEN {id_col} % {NUM_FOLDS} = 0 THEN 'test' ELSE 'train' END"
    return checkpoint_with_metrics(
        _select_features(df, features, *keep, label.alias("label")).withColumn(
            "split", F.expr(split_expr)
        ),
        train=F.expr("count_if(split = 'train')"),
        train_least=F.expr("min(if(split = 'train', label, NULL))"),
        train_mean=F.expr("avg(if(split = 'train', label, NULL))"),
        train_most=F.expr("max(if(split = 'train', label, NULL))"),
        test=F.expr("count_if(split = 'test')"),
        test_mean=F.expr("avg(if(split = 'test', label, NULL))"),
    )


def _reg_param(train_count: int) -> float:
    return PRIOR_ROWS / max(train_count, 1)


def _fit_classifier(
    train_df: DataFrame, train_count: int, features: FeatureSpec, model_dir: str
) -> None:
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_reg_param(train_count), maxIter=MOST_PASSES
    )
    model = _fit_pipeline(train_df, train_count, features, estimator, model_dir)
    if model and model.stages[-1].summary.numIterations >= MOST_PASSES:
        log.warning(
            "%s: the fit has not converged after %d passes", model_dir, MOST_PASSES
        )


def _fit_pipeline(
    train_df: DataFrame,
    train_count: int,
    features: FeatureSpec,
    estimator: Estimator,
    model_dir: str,
) -> PipelineModel | None:
    """Fit a pipeline on the numeric features and save it. Return None if the training set is empty."""
    if not train_count:
        log.warning(
            "%s: there is nothing to learn from, so no model is saved", model_dir
        )
        return None
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features.numbers), outputCol="features"),
            estimator,
        ]
    ).fit(train_df)
    model.save(model_dir)
    return model


def _score(examples: DataFrame, model_dir: str, uninformed: float) -> DataFrame:
    """Add the saved model's `prediction`, falling back to the constant `uninformed` if no model was saved."""
    if not files.exists(examples.sparkSession, model_dir):
        return examples.withColumn("prediction", F.lit(uninformed))
    return PipelineModel.load(model_dir).transform(examples).drop("features")
