"""Keeping Gold up to date from sums per dataset, so that a new monthly file costs no scan of the other months.

Beside the Gold tables lie the sums and counts that their averages are made of, one
partition per (fleet, month). A new file replaces its own partition there, and the
averages come from all partitions again, which are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_ROUTES, DEFAULT_RULES, CleaningRules, RouteParams
from tripflow.functions.columns import per_km, pickup_hour
from tripflow.operators.cleaning import normalize_dataset
from tripflow.operators.features import trip_features, training_table
from tripflow.plans import batch
from tripflow.sources.schemas import DATASET_SCHEMA, SILVER_PARTITIONS
from tripflow.sources.tables import read_silver, read_trips, silver_partition_path, write_gold
from tripflow.workspace import Lakehouse

ROUTE_SUMS = "route_sums"
HOUR_SUMS = "hour_sums"
MEASURES = {"distance": "trip_distance", "fare": "fare_amount", "duration": "duration_min"}
SUM_SCHEMA = "n bigint, distance double, fare double, duration double"
PARTITION_SCHEMA = "fleet string, month string"


def _sums() -> list:
    return [F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(name) for name, c in MEASURES.items()]]


def route_sums(silver: DataFrame) -> DataFrame:
    """Trips and summed distance, fare and duration per dataset and route."""
    return silver.groupBy(*SILVER_PARTITIONS, "PULocationID", "DOLocationID").agg(*_sums())


def hour_sums(silver: DataFrame) -> DataFrame:
    """Trips and sums of the hourly KPIs per dataset and pickup hour."""
    return silver.groupBy(*SILVER_PARTITIONS, pickup_hour("pickup_datetime").alias("hour")).agg(*_sums(), F.sum(per_km("fare_amount", "trip_distance")).alias("usd_per_km"))


def routes_from_sums(sums: DataFrame, params: RouteParams = DEFAULT_ROUTES) -> DataFrame:
    """Route statistics of all datasets together, for routes with enough trips among them."""
    whole = sums.groupBy("PULocationID", "DOLocationID").agg(*[F.sum(c).alias(c) for c in ("n", *MEASURES)])
    names = {"distance": "dist_media_miles", "fare": "fare_media", "duration": "duration_media_min"}
    means = [(F.col(c) / F.col("n")).alias(name) for c, name in names.items()]
    return whole.filter(F.col("n") >= params.min_trips).select("PULocationID", "DOLocationID", *means, F.col("n").alias("n_trips"))


def hourly_from_sums(sums: DataFrame) -> DataFrame:
    """Hourly KPIs of all datasets together."""
    whole = sums.groupBy("fleet", "hour").agg(*[F.sum(c).alias(c) for c in ("n", *MEASURES, "usd_per_km")])
    names = {"fare": "avg_fare", "duration": "avg_duration_min", "distance": "avg_distance_miles", "usd_per_km": "avg_usd_per_km"}
    return whole.select("fleet", "hour", *[(F.col(c) / F.col("n")).alias(name) for c, name in names.items()], F.col("n").alias("n_trips")).orderBy("fleet", "hour")


def _training_rows(silver: DataFrame) -> DataFrame:
    return training_table(trip_features(silver), *SILVER_PARTITIONS)


def _tables(silver: DataFrame) -> dict[str, DataFrame]:
    return {ROUTE_SUMS: route_sums(silver), HOUR_SUMS: hour_sums(silver), batch.GOLD_FEATURES: _training_rows(silver)}


def _publish(spark: SparkSession, lake: Lakehouse) -> None:
    """Write the route statistics and the hourly KPIs anew from the stored sums."""
    routes = spark.read.schema(f"PULocationID int, DOLocationID int, {SUM_SCHEMA}, {PARTITION_SCHEMA}").parquet(lake.gold_path(ROUTE_SUMS))
    hours = spark.read.schema(f"hour int, {SUM_SCHEMA}, usd_per_km double, {PARTITION_SCHEMA}").parquet(lake.gold_path(HOUR_SUMS))
    write_gold(routes_from_sums(routes), lake.gold_path(batch.GOLD_ROUTES))
    write_gold(hourly_from_sums(hours), lake.gold_path(batch.GOLD_HOURLY), 1)


def start(spark: SparkSession, lake: Lakehouse) -> None:
    """Build Gold and its sums from the whole stored Silver table, once; the training table is kept per dataset too."""
    with lake.lock:
        lake.record("gold", complete=False)
        for name, table in _tables(read_silver(spark, lake.silver_path)).items():
            table.hint("rebalance", *SILVER_PARTITIONS).write.mode("overwrite").partitionBy(*SILVER_PARTITIONS).parquet(lake.gold_path(name))
        _publish(spark, lake)
        lake.record("gold", complete=True)


def add_file(spark: SparkSession, lake: Lakehouse, fleet: str, month: str, path: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Make a monthly file its Silver partition and bring Gold up to date with it; returns the route statistics.

    Only the file's own trips are read. A file that is delivered again for its
    fleet and month takes the place of the earlier one.
    """
    raw = normalize_dataset(read_trips(spark, path).withColumn("month", F.lit(month)), fleet)
    with lake.lock:
        batch.replace_partition(spark, lake, raw, spark.createDataFrame([(fleet, month)], DATASET_SCHEMA), fleet, month, rules)
        lake.record("gold", complete=False)
        own = read_silver(spark, lake.silver_path).filter((F.col("fleet") == fleet) & (F.col("month") == month))
        for name, table in _tables(own).items():
            table.drop(*SILVER_PARTITIONS).write.mode("overwrite").parquet(silver_partition_path(lake.gold_path(name), fleet, month))
        _publish(spark, lake)
        lake.record("gold", complete=True)
    return batch.gold(spark, lake, batch.GOLD_ROUTES, build=False)
