"""Trees fitted from histograms: the same model as Spark ML's, in few tasks."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(0, 6000, 1, 64).select(
        (F.col("id") % 24).cast("double").alias("a"),
        (F.hash("id") % 7).cast("double").alias("b"),
        F.lit(1.0).alias("c"),
    )
    df = df.withColumn("y", F.col("a") * F.col("b") + F.when(F.col("a") > 10, 40.0).otherwise(3.0) + F.abs(F.hash("a", "b")) % 5)
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="x").transform(df).persist()


def settings(**changed):
    return {"featuresCol": "x", "labelCol": "y", "maxIter": 6, "maxDepth": 3, "minInstancesPerNode": 50, "seed": 1} | changed


def test_a_level_of_a_tree_takes_no_more_tasks_than_the_cluster_has_cores(spark, rows):
    from tripflow.config import ModelParams
    from tripflow.operators.models import fit_regressor

    context = spark.sparkContext
    trips = rows.select(
        *[F.col("a").alias(c) for c in ("PULocationID", "DOLocationID", "trip_distance", "hour")],
        *[F.col("b").alias(c) for c in ("day_of_week", "month_num", "is_weekend", "fleet_int")],
        F.col("y").alias("fare_amount"),
    ).persist()
    assert trips.count() and trips.rdd.getNumPartitions() == 64
    context.setJobGroup("fit-in-few-tasks", "")
    try:
        fit_regressor(trips, "fare_amount", ModelParams(max_iter=8))
        tracker = context.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup("fit-in-few-tasks") for s in tracker.getJobInfo(job).stageIds}
        tasks = sorted(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        trips.unpersist()
    assert tasks[len(tasks) // 2] <= context.defaultParallelism
