"""Fare and duration regressors: split, scaling, boosted trees, metrics and scoring.

Features are assembled, centred and scaled by Spark ML and fed to
gradient-boosted trees, which are fitted from histograms and stored as Spark
ML's own model; scoring runs inside the JVM. It accepts any
fitted ``Transformer`` that adds the label's prediction column, so the same
what-if plans run with the trained trees or with a fixed formula.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_FLOORS, DEFAULT_MODEL, FEATURES, Floors, ModelParams
from tripflow.functions.columns import floor_at
from tripflow.operators.boosting import HistogramGBTRegressor, fit_together

TRAIN = "train"
TEST = "test"


def prediction_column(label: str) -> str:
    """Name of the column a model for ``label`` writes its prediction to."""
    return f"pred__{label}"


def with_split(df: DataFrame, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Add ``side``: each row, repeated rows each time, goes to ``train`` with probability ``train_ratio``.

    Equal rows are counted and numbered; a seeded hash of the values and that
    number is the draw. So the sides do not depend on how the table is
    partitioned, and equal rows fall on both sides like any others.
    """
    numbered = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = numbered.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    draw = F.pmod(F.xxhash64(F.lit(params.seed), "_copy", *df.columns), F.lit(1_000_000)) / 1_000_000
    side = F.when(draw < F.lit(params.train_ratio), F.lit(TRAIN)).otherwise(F.lit(TEST))
    return numbered.select(*df.columns, side.alias("side"))


def split_train_test(df: DataFrame, params: ModelParams = DEFAULT_MODEL) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Persist ``df`` with its side and return (the persisted table, train side, test side)."""
    split = with_split(df, params).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.filter(F.col("side") == TRAIN).drop("side")
    test = split.filter(F.col("side") == TEST).drop("side")
    return split, train, test


def scaler_stages(features=FEATURES, tag: str = "x") -> list:
    """Assemble the features into a vector and centre and scale it by the sample standard deviation.

    A constant feature (standard deviation 0) is scaled to 0.0.
    """
    raw, scaled = f"_{tag}_raw", f"_{tag}_scaled"
    return [
        VectorAssembler(inputCols=list(features), outputCol=raw),
        StandardScaler(inputCol=raw, outputCol=scaled, withMean=True, withStd=True),
    ]


def standardized_features(df: DataFrame, features=FEATURES) -> DataFrame:
    """Add ``z_<feature>`` = (x − mean) / sample stddev for each feature, over the whole table."""
    model = Pipeline(stages=scaler_stages(features, "z")).fit(df)
    arr = vector_to_array(F.col("_z_scaled"))
    return (
        model.transform(df)
        .withColumn("_z_arr", arr)
        .select(*df.columns, *[F.col("_z_arr")[i].alias(f"z_{f}") for i, f in enumerate(features)])
    )


def regressor_pipeline(label: str, params: ModelParams = DEFAULT_MODEL, features=FEATURES) -> Pipeline:
    """Assembler, scaler and squared-error boosted trees for one label."""
    stages = scaler_stages(features, label)
    gbt = HistogramGBTRegressor(
        featuresCol=f"_{label}_scaled",
        labelCol=label,
        predictionCol=prediction_column(label),
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        subsamplingRate=params.subsampling_rate,
        stepSize=params.step_size,
        lossType="squared",
        seed=params.seed,
        checkpointInterval=params.checkpoint_interval,
        minInstancesPerNode=params.min_leaf_rows,
    )
    return Pipeline(stages=[*stages, gbt])


def fit_regressor(train: DataFrame, label: str, params: ModelParams = DEFAULT_MODEL) -> PipelineModel:
    return fit_regressors(train, [label], params)[label]


def fit_regressors(train: DataFrame, labels, params: ModelParams = DEFAULT_MODEL) -> dict[str, PipelineModel]:
    """The fitted pipeline of each label; the rows are scaled and binned once for all of them."""
    pipelines = [regressor_pipeline(label, params).getStages() for label in labels]
    assembler, scaler, _ = pipelines[0]
    scaling = scaler.fit(assembler.transform(train))
    # The same values as the scaler's vectors, as plain columns.
    scaled = [
        ((F.col(name).cast("double") - F.lit(float(mean))) * F.lit(1 / float(std) if std else 0.0)).alias(f"_scaled_{name}")
        for name, mean, std in zip(assembler.getInputCols(), scaling.mean, scaling.std)
    ]
    trees = fit_together([stages[-1] for stages in pipelines], train.select(*scaled, *labels))
    return {
        label: PipelineModel([assembler, scaling.copy().setInputCol(scaler.getInputCol()).setOutputCol(scaler.getOutputCol()), model])
        for label, (assembler, scaler, _), model in zip(labels, pipelines, trees)
    }


def regression_metrics(scored: DataFrame, label: str, prediction: str | None = None) -> DataFrame:
    """RMSE, MAE and R² of raw predictions in one pass, rounded to 4 decimals.

    R² = 1 − residual sum of squares / total sum of squares, the total being
    the population variance of the label times the row count.
    """
    pred = F.col(prediction or prediction_column(label))
    y = F.col(label)
    err = pred - y
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("ss_res"),
        (F.var_pop(y) * F.count(y)).alias("ss_tot"),
    )
    return stats.select(
        F.round(F.sqrt("mse"), 4).alias("rmse"),
        F.round("mae", 4).alias("mae"),
        F.round(1 - F.try_divide(F.col("ss_res"), F.col("ss_tot")), 4).alias("r2"),
    )


def persist_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline, scaling included, replacing an earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict(df: DataFrame, model: Transformer, label: str, out: str) -> DataFrame:
    """Add the model's raw prediction for ``label`` as ``out``, keeping only ``df``'s columns besides it."""
    scored = model.transform(df)
    return scored.select(*df.columns, F.col(prediction_column(label)).alias(out))


def score_trips(
    df: DataFrame,
    fare_model: Transformer,
    duration_model: Transformer | None = None,
    floors: Floors = DEFAULT_FLOORS,
) -> DataFrame:
    """Add ``pred_fare`` (floored at 3.0) and optionally ``pred_duration`` (floored at 1.0).

    A null prediction stays null instead of taking the floor.
    """
    out = predict(df, fare_model, "fare_amount", "pred_fare")
    out = out.withColumn("pred_fare", floor_at("pred_fare", floors.fare_usd))
    if duration_model is not None:
        out = predict(out, duration_model, "duration_min", "pred_duration")
        out = out.withColumn("pred_duration", floor_at("pred_duration", floors.duration_min))
    return out


def error_by_hour(holdout: DataFrame, fare_model: Transformer, duration_model: Transformer) -> DataFrame:
    """Held-out fare and duration errors of the raw predictions per fleet and pickup hour.

    Both models score the held-out rows in one pass; one aggregation per
    (fleet, hour) gives the count, MAE and RMSE of each label.
    """
    scored = predict(predict(holdout, fare_model, "fare_amount", "_pf"), duration_model, "duration_min", "_pd")
    fare_err = F.col("_pf") - F.col("fare_amount")
    dur_err = F.col("_pd") - F.col("duration_min")
    fleet = F.when(F.col("fleet_int") == 1, F.lit("yellow")).otherwise(F.lit("green"))
    return scored.groupBy(fleet.alias("fleet"), "hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg(F.abs(fare_err)).alias("fare_mae"),
        F.sqrt(F.avg(fare_err * fare_err)).alias("fare_rmse"),
        F.avg(F.abs(dur_err)).alias("duration_mae"),
        F.sqrt(F.avg(dur_err * dur_err)).alias("duration_rmse"),
    )


def feature_importance(spark, models: dict, features=FEATURES) -> DataFrame:
    """Each fitted pipeline's boosted-tree importance per feature, ranked within its label.

    Importances come from the fitted trees (each label's sum to 1); the
    table has one row per label and feature.
    """
    rows = []
    for label, model in models.items():
        weights = model.stages[-1].featureImportances.toArray()
        rows += [(label, name, float(w)) for name, w in zip(features, weights)]
    table = spark.createDataFrame(rows, "label string, feature string, importance double")
    order = Window.partitionBy("label").orderBy(F.col("importance").desc(), F.col("feature").asc())
    return table.withColumn("rank", F.row_number().over(order))
