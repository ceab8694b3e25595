"""Named queries over a folder of input tables.

Every query takes ``(spark, data_dir)``: ``data_dir`` holds the raw tables
(``yellow_trips``, ``green_trips``, ``datasets``, ``zone_lookup``,
``zone_points``, ``quote_requests``) as ``<name>.parquet``. Queries over
clean trips read the session's Silver table, which is written once per
session and input folder by the Bronze-to-Silver job; Gold tables and the
fare and duration models are built the same way on first use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import percent
from tripflow.operators import aggregates as agg
from tripflow.operators import forecast, geo, models, quality, quantiles, tracking, whatif
from tripflow.operators.cleaning import normalize_fleet, trip_duration
from tripflow.operators.cleaning import rejected_trips as _rejected
from tripflow.operators.cleaning import valid_trips as _valid
from tripflow.operators.features import trip_features as _features
from tripflow.operators.features import training_table
from tripflow.plans import batch, increments, refresh, training
from tripflow.sources.tables import (
    late_files,
    read_datasets,
    read_quote_requests,
    read_silver,
    read_trips,
    read_zone_points,
    read_zones,
)
from tripflow.workspace import lakehouse


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.silver(spark, lakehouse(spark, data_dir))


def _trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(_silver(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, lakehouse(spark, data_dir).input("zone_lookup"))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zone_points(spark, lakehouse(spark, data_dir).input("zone_points"))


def _datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_datasets(spark, lakehouse(spark, data_dir).input("datasets"))


# ---------------------------------------------------------------- Bronze and cleaning


def normalized_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed dataset of both fleets in one schema, with trip duration."""
    return batch.raw_trips(spark, lakehouse(spark, data_dir))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips that pass the nine cleaning rules."""
    return _valid(normalized_raw_trips(spark, data_dir))


def silver_schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type of every source column of each batch dataset and monthly file, beside its type in Silver."""
    listed = [(*row, f"{row['fleet']}_trips") for row in _datasets(spark, data_dir).distinct().collect()]
    lake = lakehouse(spark, data_dir)
    schemas = {name: read_trips(spark, lake.input(name)).drop("file_month").schema for name in {name for *_, name in listed}}
    stored = [(fleet, month, schemas[name]) for fleet, month, name in listed]
    stored += [(fleet, month, read_trips(spark, path).schema) for fleet, month, path in late_files(spark, data_dir)]
    return quality.schema_drift(stored, spark)


def cleaning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean counts per listed dataset and the share removed."""
    return quality.cleaning_metrics(normalized_raw_trips(spark, data_dir), _datasets(spark, data_dir))


def rule_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of each cleaning rule per listed dataset."""
    return quality.rule_rejection_counts(normalized_raw_trips(spark, data_dir), _datasets(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw trips that fail cleaning, naming each broken rule; returns the quarantine table."""
    lake = lakehouse(spark, data_dir)
    (
        _rejected(batch.raw_trips(spark, lake))
        .hint("rebalance", "fleet", "month")
        .write.mode("overwrite")
        .partitionBy("fleet", "month")
        .parquet(lake.quarantine_path)
    )
    cols = [
        "fleet", "month", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
        "trip_distance", "fare_amount", "total_amount", "passenger_count", "payment_type", "duration_min",
        "failed_rules",
    ]
    schema = (
        "VendorID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, "
        "DOLocationID int, trip_distance double, fare_amount double, total_amount double, "
        "passenger_count double, payment_type int, duration_min double, failed_rules array<string>, "
        "fleet string, month string"
    )
    return spark.read.schema(schema).parquet(lake.quarantine_path).select(*cols)


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated raw rows per listed dataset."""
    lake = lakehouse(spark, data_dir)
    return quality.duplicate_trip_report(_datasets(spark, data_dir), batch.bronze_inputs(spark, lake))


def vendor_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean counts and removal share per fleet and vendor."""
    return quality.vendor_rejection_rates(normalized_raw_trips(spark, data_dir))


# ---------------------------------------------------------------- Silver


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze-to-Silver job and return Silver as read back from storage."""
    lake = lakehouse(spark, data_dir)
    batch.bronze_to_silver(spark, lake)
    return read_silver(spark, lake.silver_path)


def silver_partition_refresh(spark: SparkSession, data_dir: str, fleet: str = "yellow", month: str = "2024-03") -> DataFrame:
    """Rebuild one dataset's Silver partition in place and return the whole Silver table."""
    lake = lakehouse(spark, data_dir)
    batch.ensure_silver(spark, lake)
    batch.refresh_silver_partition(spark, lake, fleet, month)
    return read_silver(spark, lake.silver_path)


def silver_partition_readback(spark: SparkSession, data_dir: str, fleet: str | None = None, month: str | None = None) -> DataFrame:
    """Rows per Silver partition, read from storage alone; a fleet or month filter prunes folders."""
    lake = lakehouse(spark, data_dir)
    batch.ensure_silver(spark, lake)
    s = read_silver(spark, lake.silver_path)
    if fleet is not None:
        s = s.filter(F.col("fleet") == fleet)
    if month is not None:
        s = s.filter(F.col("month") == month)
    return s.groupBy("fleet", "month").agg(F.count(F.lit(1)).alias("n_rows"))


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension with its fixed schema, text kept exactly."""
    return _zones(spark, data_dir)


def fleet_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per fleet and month label."""
    return agg.fleet_month_counts(_silver(spark, data_dir))


# ---------------------------------------------------------------- Gold


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver-to-Gold job and report each layer's row count."""
    lake = lakehouse(spark, data_dir)
    batch.ensure_silver(spark, lake)
    return batch.silver_to_gold(spark, lake)


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip with calendar features, fleet flag and per-km ratios."""
    return _trip_features(spark, data_dir)


def gold_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model training table: eight features and two labels per trip."""
    return training_table(_trip_features(spark, data_dir))


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance, fare and duration per frequent ordered zone pair."""
    return agg.route_stats(_silver(spark, data_dir))


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare, duration, distance and cost-per-km KPIs per fleet and pickup hour."""
    return agg.hourly_kpis(_silver(spark, data_dir))


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of fare, duration and distance."""
    return agg.profile_columns(_silver(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten frequent routes with the most trips."""
    return agg.busiest_routes(route_stats(spark, data_dir))


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and hour with the zone's share of the hour."""
    return agg.zone_hourly_demand(_trip_features(spark, data_dir))


def route_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed mean fare and duration per route and pickup hour."""
    return agg.route_hourly_stats(_trip_features(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and averages between pickup and drop-off boroughs."""
    return agg.borough_flow_matrix(_silver(spark, data_dir))


def zone_pickup_dropoff_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, drop-offs and net outflow per zone id."""
    return agg.zone_pickup_dropoff_balance(_silver(spark, data_dir))


def daily_fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and revenue per fleet and pickup date."""
    return agg.daily_fleet_kpis(_silver(spark, data_dir))


def weekday_hour_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare, duration and cost per km per fleet, weekday and hour."""
    return agg.weekday_hour_kpis(_trip_features(spark, data_dir))


def route_fare_per_km_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten frequent routes with the highest mean cost per km."""
    return agg.route_fare_per_km_leaders(_trip_features(spark, data_dir))


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids used by clean trips that the zone dimension lacks."""
    return agg.unmatched_zone_trips(_silver(spark, data_dir), _zones(spark, data_dir))


def month_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose pickup month differs from their file's month label."""
    return agg.month_label_mismatch(_silver(spark, data_dir))


def zone_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone and pickup month."""
    return agg.zone_monthly_revenue(_silver(spark, data_dir))


def arrival_kpi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly yellow KPIs of the arrived trips (trip_arrivals, cleaned as the stream cleans them) beside Silver's."""
    arrivals = read_trips(spark, lakehouse(spark, data_dir).input("trip_arrivals"))
    arriving = _valid(trip_duration(normalize_fleet(arrivals, "yellow")))
    return agg.kpi_drift(_silver(spark, data_dir), arriving, "yellow")


def fleet_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips under way per fleet and minute."""
    return tracking.trips_under_way(_silver(spark, data_dir))


def trips_reported_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of clean trips that look like one trip reported more than once, with small differences."""
    return tracking.reported_twice(_silver(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Expected and actual pickups per zone and hour of the month that begins with ``first_day``."""
    return forecast.zone_demand_forecast(_silver(spark, data_dir), first_day)


def zone_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names the dimension gives to several ids."""
    return quality.zone_name_collisions(_zones(spark, data_dir))


def distinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs a destination search can be limited to."""
    return quality.distinct_boroughs(_zones(spark, data_dir))


# ---------------------------------------------------------------- Geography


def zone_pair_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle miles between every ordered pair of distinct zones."""
    return geo.zone_pair_great_circle(_points(spark, data_dir))


def route_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A driving distance for every ordered pair of zones: known, joined from known routes, or the fallback."""
    return geo.route_distance_matrix(_zones(spark, data_dir), _routes(spark, data_dir))


def trip_great_circle_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line zone-to-zone miles of every clean trip."""
    return geo.trip_great_circle_miles(_silver(spark, data_dir), _points(spark, data_dir))


def route_detour_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driven against straight-line miles per frequent route."""
    return geo.route_detour_ratio(route_stats(spark, data_dir), _points(spark, data_dir))


# ---------------------------------------------------------------- Approximate quantiles


def approx_route_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of fare and duration per frequent route."""
    return quantiles.route_fare_quantiles(_silver(spark, data_dir))


def approx_fleet_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of fare, duration and distance per fleet."""
    return quantiles.fleet_deciles(_silver(spark, data_dir))



# ---------------------------------------------------------------- Models


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on the training and the test side of the seeded 80/20 split."""
    table = training_table(_trip_features(spark, data_dir))
    return models.with_split(table).groupBy("side").agg(F.count(F.lit(1)).alias("n_rows"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with each feature centred and scaled by the table's mean and sample stddev."""
    return models.standardized_features(training_table(_trip_features(spark, data_dir)))


def train_trip_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, evaluate and store the fare and duration models; one metrics row per label."""
    return training.train_models(spark, lakehouse(spark, data_dir))


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature contributes to the stored fare and duration models, ranked per label."""
    fare_model, duration_model = training.stored_models(spark, lakehouse(spark, data_dir))
    return models.feature_importance(spark, {"fare_amount": fare_model, "duration_min": duration_model})


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch cleaning, Gold build and model training in order; one status row per stage."""
    return refresh.full_refresh(spark, lakehouse(spark, data_dir))


# ---------------------------------------------------------------- What-if requests


def _checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lakehouse(spark, data_dir)
    zones = _zones(spark, data_dir)
    requests = read_quote_requests(spark, lake.input("quote_requests"))
    return whatif.validate_requests(whatif.resolve_request_zones(requests, zones), zones)


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.gold(spark, lakehouse(spark, data_dir), batch.GOLD_ROUTES)


def _valid_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = whatif.valid_requests(_checked_requests(spark, data_dir))
    return whatif.spread_by_request(whatif.with_route_distance(valid, _routes(spark, data_dir)))


def _quarantine_requests(spark: SparkSession, data_dir: str, checked: DataFrame) -> DataFrame:
    lake = lakehouse(spark, data_dir)
    whatif.invalid_requests(checked).write.mode("overwrite").parquet(lake.request_quarantine_path)
    return spark.read.schema("request_id bigint, reasons array<string>").parquet(lake.request_quarantine_path)


def resolve_request_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids and boroughs of every request's origin and destination names."""
    lake = lakehouse(spark, data_dir)
    requests = read_quote_requests(spark, lake.input("quote_requests"))
    return whatif.resolve_request_zones(requests, _zones(spark, data_dir)).select(
        "request_id", "PULocationID", "PUBorough", "DOLocationID", "DOBorough"
    )


def invalid_quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine requests that cannot be answered, with every reason; returns the quarantine table."""
    return _quarantine_requests(spark, data_dir, _checked_requests(spark, data_dir))


def request_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's trip distance from route means, or the five-mile fallback."""
    return _valid_with_distance(spark, data_dir).select(
        "request_id", "PULocationID", "DOLocationID", "trip_distance", "dist_est", "dist_km"
    )


def request_distance_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's trip distance from the trips that had ended when it was made."""
    valid = whatif.valid_requests(_checked_requests(spark, data_dir))
    return tracking.distance_as_known(valid, _silver(spark, data_dir)).select(
        "request_id", "PULocationID", "DOLocationID", "known_trips", "trip_distance", "dist_est"
    )


def request_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin borough, valid requests with a known route distance and with the fallback."""
    return (
        _valid_with_distance(spark, data_dir)
        .groupBy("PUBorough")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if("dist_est").alias("n_fallback"))
        .withColumn("fallback_pct", percent("n_fallback", "n_requests"))
    )


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = whatif.spread_by_request(whatif.valid_requests(_checked_requests(spark, data_dir)))
    return whatif.destination_candidates(valid, _zones(spark, data_dir), _routes(spark, data_dir))


def destination_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible destination of each valid request, within its borough filter, with route distance."""
    return _candidates(spark, data_dir).select(
        "request_id", "DOLocationID", "Zone", "Borough", "trip_distance", "dist_est"
    )


def _models(spark: SparkSession, data_dir: str):
    return training.stored_models(spark, lakehouse(spark, data_dir))


def hourly_fare_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's predicted fare and duration at every hour of the day."""
    fare_model, duration_model = _models(spark, data_dir)
    scen = whatif.scenarios(_valid_with_distance(spark, data_dir))
    return whatif.hourly_sweep(scen, fare_model, duration_model).select(
        "request_id", "hour", "pred_fare", "pred_duration"
    )


def weekday_fare_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's predicted fare and duration on every weekday at its own hour."""
    fare_model, duration_model = _models(spark, data_dir)
    scen = whatif.scenarios(_valid_with_distance(spark, data_dir))
    return whatif.weekday_sweep(scen, fare_model, duration_model).select(
        "request_id", "day_order", "day_of_week", "is_weekend", "pred_fare", "pred_duration"
    )


def _daily_quotes(spark: SparkSession, data_dir: str, keys) -> DataFrame:
    fare_model, duration_model = _models(spark, data_dir)
    req = _valid_with_distance(spark, data_dir)
    sweep = whatif.hourly_sweep(req.select(*dict.fromkeys((*whatif.SCENARIO_COLUMNS, *keys))), fare_model, duration_model)
    return whatif.daily_quotes(sweep, keys)


def trip_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's fare and duration at its hour, cost per km and average speed."""
    quotes = whatif.trip_quote(_daily_quotes(spark, data_dir, ("request_id", "dist_km")))
    return quotes.select("request_id", "fare", "duration_min", "dist_km", "usd_per_km", "speed_kmh")


def quote_vs_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote against the request's 24-hour mean, labelled good, bad or neutral."""
    return whatif.compare_with_daily_average(_daily_quotes(spark, data_dir, ("request_id",)))


def route_whatif_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The what-if job: quarantine invalid requests, then quote every valid one and compare it with its day."""
    checked = _checked_requests(spark, data_dir)
    _quarantine_requests(spark, data_dir, checked)
    keys = ("request_id", "PULocationID", "PUBorough", "DOLocationID", "DOBorough", "trip_distance", "dist_km", "dist_est")
    fare_model, duration_model = _models(spark, data_dir)
    req = whatif.spread_by_request(whatif.with_route_distance(whatif.valid_requests(checked), _routes(spark, data_dir)))
    sweep = whatif.hourly_sweep(req.select(*dict.fromkeys((*whatif.SCENARIO_COLUMNS, *keys))), fare_model, duration_model)
    quotes = whatif.trip_quote(whatif.daily_quotes(sweep, keys))
    return quotes.select(
        *keys[:-3],
        "trip_distance",
        "dist_km",
        "dist_est",
        "fare",
        "duration_min",
        "usd_per_km",
        "speed_kmh",
        whatif.signal(F.col("fare") - F.col("ref_fare"), F.col("ref_fare")).alias("fare_signal"),
        whatif.signal(F.col("duration_min") - F.col("ref_duration"), F.col("ref_duration")).alias("duration_signal"),
    )


def destination_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cheapest and five priciest destinations of each valid request."""
    fare_model, _ = _models(spark, data_dir)
    questions, asked = whatif.distinct_questions(whatif.valid_requests(_checked_requests(spark, data_dir)))
    candidates = whatif.destination_candidates(whatif.spread_by_request(questions), _zones(spark, data_dir), _routes(spark, data_dir))
    ranked = whatif.rank_destinations(candidates, fare_model).withColumnRenamed("request_id", "question_id")
    return asked.join(ranked, "question_id").select("request_id", *ranked.columns[1:])


def best_time_to_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's cheapest hour of the day and cheapest weekday."""
    fare_model, duration_model = _models(spark, data_dir)
    scen = whatif.scenarios(_valid_with_distance(spark, data_dir))
    hours = whatif.score_scenarios(whatif.hourly_scenarios(scen), fare_model, None)
    days = whatif.score_scenarios(whatif.weekday_scenarios(scen), fare_model, None)
    return whatif.cheapest_times(hours, days)
