"""Batch jobs: Bronze -> Silver -> Gold.

Each job reads its inputs by path, writes whole tables with Spark and
returns small result tables (counts, metrics) as DataFrames read back from
storage, so nothing but a row count ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_RULES, FLEETS, CleaningRules
from tripflow.operators.aggregates import hourly_kpis, layer_row_counts, route_stats
from tripflow.operators.cleaning import normalized_raw_trips, valid_trips
from tripflow.operators.enrich import silver_trips
from tripflow.operators.features import trip_features, training_table
from tripflow.operators.quality import cleaning_metrics, stored_cleaning_metrics
from tripflow.sources.tables import (
    path_exists,
    read_datasets,
    read_layer,
    read_silver,
    read_trips,
    read_zones,
    silver_partition_path,
    write_gold,
    write_silver,
    write_silver_partition,
)
from tripflow.workspace import Lakehouse

# Gold table names.
GOLD_FEATURES = "features"
GOLD_ROUTES = "dist_media"
GOLD_HOURLY = "agg_hourly"


def bronze_inputs(spark: SparkSession, lake: Lakehouse) -> dict[str, DataFrame]:
    """Each fleet's raw trip table, read with its own schema."""
    return {fleet: read_trips(spark, lake.input(f"{fleet}_trips")) for fleet in FLEETS}


def raw_trips(spark: SparkSession, lake: Lakehouse, datasets: DataFrame | None = None) -> DataFrame:
    """Normalised raw trips of the listed datasets (all of them unless ``datasets`` is given)."""
    ds = read_datasets(spark, lake.input("datasets")) if datasets is None else datasets
    return normalized_raw_trips(ds, bronze_inputs(spark, lake))


def clean_silver(spark: SparkSession, lake: Lakehouse, raw: DataFrame, rules: CleaningRules) -> DataFrame:
    return silver_trips(valid_trips(raw, rules), read_zones(spark, lake.input("zone_lookup")))


def _write_metrics(metrics: DataFrame, path: str, fleet: str | None = None, month: str | None = None) -> None:
    """Cleaning metrics are stored partitioned like Silver so a refresh replaces only its dataset."""
    if fleet is None:
        metrics.write.mode("overwrite").partitionBy("fleet", "month").parquet(path)
    else:
        metrics.drop("fleet", "month").write.mode("overwrite").parquet(f"{path}/fleet={fleet}/month={month}")


def read_cleaning_metrics(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    schema = "raw_count bigint, clean_count bigint, removed_pct double, fleet string, month string"
    return read_layer(spark, lake.metrics_path, schema).select(
        "fleet", "month", "raw_count", "clean_count", "removed_pct"
    )


def bronze_to_silver(
    spark: SparkSession, lake: Lakehouse, rules: CleaningRules = DEFAULT_RULES
) -> tuple[DataFrame, int]:
    """Clean every listed dataset, write Silver (replacing it) and record per-dataset counts.

    The trips are read once, for Silver. The counts come from the stored Silver
    table and from a scan of the month labels alone.

    Returns the cleaning metrics read back from storage and the number of
    Silver rows, counted while the table is written.
    """
    datasets = read_datasets(spark, lake.input("datasets"))
    raw = raw_trips(spark, lake, datasets)
    written = Observation("silver")
    silver = clean_silver(spark, lake, raw, rules).observe(written, F.count(F.lit(1)).alias("rows"))
    with lake.lock:
        lake.record("silver", complete=False)
        write_silver(silver, lake.silver_path)
        _write_metrics(stored_cleaning_metrics(raw, read_silver(spark, lake.silver_path), datasets), lake.metrics_path)
        lake.record("silver", complete=True)
    return read_cleaning_metrics(spark, lake), int(written.get["rows"])


def refresh_silver_partition(
    spark: SparkSession, lake: Lakehouse, fleet: str, month: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild one (fleet, month) dataset and replace only its Silver partition and metrics.

    Returns the dataset's new cleaning metrics. A dataset that is not listed is
    an error. One without clean rows gets no partition; if it had one, that is
    left without rows.
    """
    datasets = read_datasets(spark, lake.input("datasets")).filter(
        (F.col("fleet") == fleet) & (F.col("month") == month)
    )
    if datasets.isEmpty():
        raise ValueError(f"{fleet} {month} is not a listed dataset")
    replace_partition(spark, lake, raw_trips(spark, lake, datasets), datasets, fleet, month, rules)
    return read_cleaning_metrics(spark, lake).filter((F.col("fleet") == fleet) & (F.col("month") == month))


def replace_partition(
    spark: SparkSession, lake: Lakehouse, raw: DataFrame, datasets: DataFrame, fleet: str, month: str, rules: CleaningRules
) -> None:
    """Make the clean rows of one dataset's normalised ``raw`` trips its Silver partition, and record its counts."""
    clean = clean_silver(spark, lake, raw, rules)
    with lake.lock:
        lake.record("silver", complete=False)
        if path_exists(spark, silver_partition_path(lake.silver_path, fleet, month)) or not clean.isEmpty():
            write_silver_partition(clean, lake.silver_path, fleet, month)
        _write_metrics(cleaning_metrics(raw, datasets, rules), lake.metrics_path, fleet, month)
        lake.record("silver", complete=True)


def ensure_silver(spark: SparkSession, lake: Lakehouse) -> None:
    with lake.lock:
        if not lake.is_current("silver"):
            bronze_to_silver(spark, lake)


def silver(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The lakehouse's Silver table read back from storage, built first if needed."""
    ensure_silver(spark, lake)
    return read_silver(spark, lake.silver_path)


def silver_to_gold(spark: SparkSession, lake: Lakehouse, feature_files: int | None = None) -> DataFrame:
    """Write the three Gold tables from Silver and report each layer's row count.

    Each write scans Silver for its own columns only; the counts are taken
    from the tables read back. The training table's file count follows the
    data unless ``feature_files`` fixes it; the two aggregates are small
    enough for one file each.
    """
    s = silver(spark, lake)
    features = trip_features(s)
    lake.record("gold", complete=False)
    write_gold(training_table(features), lake.gold_path(GOLD_FEATURES), feature_files)
    write_gold(route_stats(s), lake.gold_path(GOLD_ROUTES))
    write_gold(hourly_kpis(s), lake.gold_path(GOLD_HOURLY), 1)
    lake.record("gold", complete=True)
    return layer_row_counts(
        {
            "silver": read_silver(spark, lake.silver_path),
            GOLD_FEATURES: gold(spark, lake, GOLD_FEATURES, build=False),
            GOLD_ROUTES: gold(spark, lake, GOLD_ROUTES, build=False),
            GOLD_HOURLY: gold(spark, lake, GOLD_HOURLY, build=False),
        }
    )


def ensure_gold(spark: SparkSession, lake: Lakehouse) -> None:
    with lake.lock:
        if not (lake.is_current("silver") and lake.is_current("gold")):
            silver_to_gold(spark, lake)


def gold(spark: SparkSession, lake: Lakehouse, name: str, build: bool = True) -> DataFrame:
    """A Gold table read back from storage, built first if needed."""
    if build:
        ensure_gold(spark, lake)
    return spark.read.parquet(lake.gold_path(name))
