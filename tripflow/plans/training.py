"""The training job: fit, evaluate and store one boosted-tree model per label."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_MODEL, LABELS, ModelParams
from tripflow.operators.features import trip_features, training_table
from tripflow.operators.models import (
    TEST,
    TRAIN,
    fit_regressors,
    load_model,
    persist_model,
    regression_metrics,
    split_train_test,
)
from tripflow.operators.sizing import at_least_parallelism
from tripflow.plans import batch
from tripflow.workspace import Lakehouse, work_root

METRICS_SCHEMA = "label string, n_train bigint, n_test bigint, rmse double, mae double, r2 double"


def train_models(spark: SparkSession, lake: Lakehouse, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Fit fare and duration models on the Gold training table and store them with their metrics.

    The table is persisted once with each row's side, so both labels share
    one split and the boosting rounds re-read memory, not storage. Long fits
    checkpoint their lineage every ``checkpoint_interval`` rounds into the
    shared checkpoint folder. The held-out rows are stored beside the
    models so later evaluations use exactly the rows the models never saw.
    Models, held-out rows and metrics form a new set, which takes the place of
    the last one only once it is complete.
    Returns the metrics table read back.
    """
    work_root(spark)
    version = str(time.time_ns())
    table = at_least_parallelism(batch.gold(spark, lake, batch.GOLD_FEATURES))
    split, train, test = split_train_test(table, params)
    try:
        sides = {r["side"]: r["n"] for r in split.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
        test.write.parquet(lake.model_path("holdout", version))

        fitted = fit_regressors(train, LABELS, params)

        def scored(label: str) -> DataFrame:
            model = fitted[label]
            persist_model(model, lake.model_path(label, version))
            return regression_metrics(model.transform(test), label).select(
                F.lit(label).alias("label"),
                F.lit(sides.get(TRAIN, 0)).cast("long").alias("n_train"),
                F.lit(sides.get(TEST, 0)).cast("long").alias("n_test"),
                "rmse",
                "mae",
                "r2",
            )

        with ThreadPoolExecutor(max_workers=len(LABELS)) as pool:
            metrics = reduce(DataFrame.unionByName, pool.map(scored, LABELS))
        metrics.coalesce(1).write.parquet(lake.model_path("metrics", version))
    finally:
        split.unpersist()
    put_into_production(lake, version)
    return spark.read.schema(METRICS_SCHEMA).parquet(lake.model_path("metrics", version))


def backtest(silver: DataFrame, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Refit both models on a growing range of months and test each on the month that follows.

    One row per label and month label but the first: counts of the rows fitted
    (all earlier months) and tested (that month), and the errors of unfloored
    predictions. Scaling is fitted with the model, so nothing of the tested month
    or a later one enters it. Nothing is stored.
    """
    spark = silver.sparkSession
    work_root(spark)
    table = at_least_parallelism(training_table(trip_features(silver), "month")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r["month"]: r["count"] for r in table.groupBy("month").count().collect()}
        months = sorted(counts)

        def tested(month: str) -> list[tuple]:
            fitted = fit_regressors(table.filter(F.col("month") < month).drop("month"), LABELS, params)
            n_train, rows = sum(n for m, n in counts.items() if m < month), table.filter(F.col("month") == month)
            return [(month, label, n_train, counts[month], *regression_metrics(fitted[label].transform(rows), label).first()) for label in LABELS]

        # Each fit is a chain of small jobs; several chains fill each other's gaps.
        with ThreadPoolExecutor(max_workers=2) as pool:
            rows = [row for tests in pool.map(tested, months[1:]) for row in tests]
    finally:
        table.unpersist()
    return spark.createDataFrame(rows, f"month string, {METRICS_SCHEMA}")


def put_into_production(lake: Lakehouse, version: str) -> None:
    """Make a stored version of the models the one that is loaded; earlier versions stay and can be restored the same way."""
    with lake.lock:
        lake.record("models", complete=True, version=version)
        lake.loaded.clear()


def retrain(spark: SparkSession, lake: Lakehouse, known: DataFrame, month: DataFrame, params: ModelParams = DEFAULT_MODEL) -> DataFrame:
    """Refit both models with a new month of training rows and put them into production.

    They learn from all ``known`` rows and the month's training side, and are
    compared with their predecessors in ``lake`` on its test side, which neither
    has seen. The new models take over whatever their errors; the version before
    stays stored.
    """
    work_root(spark)
    old = {label: load_model(lake.model_path(label)) for label in LABELS}
    version = str(time.time_ns())
    split, train_side, test = split_train_test(month.select(*known.columns), params)
    train = at_least_parallelism(known.unionByName(train_side)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = train.count(), test.count()
        test.write.parquet(lake.model_path("holdout", version))

        fitted = fit_regressors(train, LABELS, params)

        def compared(label: str) -> tuple:
            model = fitted[label]
            persist_model(model, lake.model_path(label, version))
            errors = [regression_metrics(m.transform(test), label).first() for m in (old[label], model)]
            return label, n_train, n_test, errors[0]["rmse"], *errors[1]

        with ThreadPoolExecutor(max_workers=len(LABELS)) as pool:
            rows = list(pool.map(compared, LABELS))
    finally:
        train.unpersist()
        split.unpersist()
    found = spark.createDataFrame(rows, "label string, n_train bigint, n_test bigint, old_rmse double, rmse double, mae double, r2 double")
    found.drop("old_rmse").coalesce(1).write.parquet(lake.model_path("metrics", version))
    put_into_production(lake, version)
    return found.select("label", "n_train", "n_test", "old_rmse", F.col("rmse").alias("new_rmse"))


def copy_models(spark: SparkSession, source: Lakehouse, target: Lakehouse) -> None:
    """Store the production models of one lakehouse in another, with their held-out rows and errors, and use them there."""
    ensure_models(spark, source)
    version = source.version("models")
    for label in LABELS:
        persist_model(load_model(source.model_path(label)), target.model_path(label, version))
    for part in ("holdout", "metrics"):
        spark.read.parquet(source.model_path(part)).write.mode("overwrite").parquet(target.model_path(part, version))
    put_into_production(target, version)


def stored_metrics(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Held-out errors of the stored models (trained first if this lakehouse has none)."""
    ensure_models(spark, lake)
    return spark.read.schema(METRICS_SCHEMA).parquet(lake.model_path("metrics"))


def ensure_models(spark: SparkSession, lake: Lakehouse) -> None:
    with lake.lock:
        if not all(map(lake.is_current, ("silver", "gold", "models"))):
            train_models(spark, lake)


def stored_models(spark: SparkSession, lake: Lakehouse) -> tuple[PipelineModel, PipelineModel]:
    """The stored fare and duration models, loaded by path (trained first if this lakehouse has none).

    Loaded pipelines are kept for the session and dropped whenever the
    training job stores new ones.
    """
    ensure_models(spark, lake)
    with lake.lock:
        for label in ("fare_amount", "duration_min"):
            path = lake.model_path(label)
            if path not in lake.loaded:
                lake.loaded[path] = load_model(path)
        return lake.loaded[lake.model_path("fare_amount")], lake.loaded[lake.model_path("duration_min")]


def holdout(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The held-out rows of the stored models (trained first if this lakehouse has none)."""
    ensure_models(spark, lake)
    return spark.read.parquet(lake.model_path("holdout"))
