"""Gold aggregates and reports over Silver trips.

Every aggregate here is an exact partial-plus-final aggregation: each task
combines its rows per key before the shuffle, so a hot key (one pickup zone
can hold a tenth of all trips) sends one partial row per task, not its trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_ROUTES, RouteParams
from tripflow.functions.columns import per_km, pickup_hour, year_month


def route_stats(silver: DataFrame, params: RouteParams = DEFAULT_ROUTES) -> DataFrame:
    """Per ordered (pickup, drop-off) zone pair: mean distance, fare and duration, for pairs with enough trips."""
    return (
        silver.groupBy("PULocationID", "DOLocationID")
        .agg(
            F.avg("trip_distance").alias("dist_media_miles"),
            F.avg("fare_amount").alias("fare_media"),
            F.avg("duration_min").alias("duration_media_min"),
            F.count(F.lit(1)).alias("n_trips"),
        )
        .filter(F.col("n_trips") >= params.min_trips)
    )


def hourly_kpis(trips: DataFrame) -> DataFrame:
    """Per (fleet, pickup hour): mean fare, duration, distance and cost per km (a mean of ratios), trip count."""
    return (
        trips.groupBy("fleet", pickup_hour("pickup_datetime").alias("hour"))
        .agg(
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("duration_min").alias("avg_duration_min"),
            F.avg("trip_distance").alias("avg_distance_miles"),
            F.avg(per_km("fare_amount", "trip_distance")).alias("avg_usd_per_km"),
            F.count(F.lit(1)).alias("n_trips"),
        )
        .orderBy("fleet", "hour")
    )


def fleet_month_counts(silver: DataFrame) -> DataFrame:
    """Trips per (fleet, month label), ordered by both."""
    return silver.groupBy("fleet", "month").agg(F.count(F.lit(1)).alias("n_trips")).orderBy("fleet", "month")


def profile_columns(df: DataFrame, columns=("fare_amount", "duration_min", "trip_distance")) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, as numbers.

    One aggregation computes all statistics of all columns in a single pass;
    the wide row is then turned into one row per column.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def top_routes(routes: DataFrame, k: int = 10, by: str = "n_trips", ascending: bool = False) -> DataFrame:
    """The k routes with the largest (or smallest) ``by``; ties by pickup then drop-off id; ``rank`` from 1.

    A global top-k: Spark keeps k rows per task and merges them, never sorting the whole table.
    """
    order = F.col(by).asc() if ascending else F.col(by).desc()
    top = routes.orderBy(order, F.col("PULocationID").asc(), F.col("DOLocationID").asc()).limit(k)
    w = Window.orderBy(order, F.col("PULocationID").asc(), F.col("DOLocationID").asc())
    return top.withColumn("rank", F.row_number().over(w))


def busiest_routes(routes: DataFrame, k: int = 10) -> DataFrame:
    """The k frequent routes with the most trips."""
    return top_routes(routes, k).select(
        "rank", "PULocationID", "DOLocationID", "n_trips", "dist_media_miles", "fare_media", "duration_media_min"
    )


def route_fare_per_km_leaders(features: DataFrame, k: int = 10, params: RouteParams = DEFAULT_ROUTES) -> DataFrame:
    """The k frequent routes with the highest mean cost per km."""
    routes = (
        features.groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("n_trips"), F.avg("usd_per_km").alias("avg_usd_per_km"))
        .filter(F.col("n_trips") >= params.min_trips)
    )
    return top_routes(routes, k, by="avg_usd_per_km").select(
        "rank", "PULocationID", "DOLocationID", "n_trips", "avg_usd_per_km"
    )


def zone_hourly_demand(features: DataFrame) -> DataFrame:
    """Pickups per (zone, hour) and the zone's share of that hour's pickups.

    The share's denominator is a window over at most a few hundred
    aggregated rows per hour, after the trips have been reduced.
    """
    counts = features.groupBy("PULocationID", "hour").agg(F.count(F.lit(1)).alias("pickups"))
    hour_total = F.sum("pickups").over(Window.partitionBy("hour"))
    return counts.withColumn("hour_share", F.col("pickups") / hour_total)


def route_hourly_stats(features: DataFrame, params: RouteParams = DEFAULT_ROUTES) -> DataFrame:
    """Mean fare and duration per (route, pickup hour), for groups with enough trips."""
    return (
        features.groupBy("PULocationID", "DOLocationID", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("duration_min").alias("avg_duration_min"),
        )
        .filter(F.col("n_trips") >= params.min_trips)
    )


def borough_flow_matrix(silver: DataFrame) -> DataFrame:
    """Trips and averages per (pickup borough, drop-off borough); a null borough is its own group."""
    return silver.groupBy("PUBorough", "DOBorough").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("trip_distance").alias("avg_distance_miles"),
    )


def zone_pickup_dropoff_balance(silver: DataFrame) -> DataFrame:
    """Per zone id: pickups, drop-offs and their difference.

    Each trip contributes a pickup and a drop-off row to a single
    aggregation; no join between the two sides is needed.
    """
    ends = silver.select(
        F.inline(
            F.array(
                F.struct(F.col("PULocationID").alias("LocationID"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
                F.struct(F.col("DOLocationID").alias("LocationID"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
            )
        )
    )
    return (
        ends.groupBy("LocationID")
        .agg(F.sum("pu").cast("long").alias("pickups"), F.sum("do").cast("long").alias("dropoffs"))
        .withColumn("net_outflow", F.col("pickups") - F.col("dropoffs"))
    )


def unmatched_zone_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips that have no row in the zone dimension, with pickups and drop-offs."""
    known = zones.select("LocationID")
    return (
        zone_pickup_dropoff_balance(silver)
        .join(known, "LocationID", "left_anti")
        .select("LocationID", "pickups", "dropoffs")
    )


def daily_fleet_kpis(silver: DataFrame) -> DataFrame:
    """Per (fleet, pickup date): trips, mean fare and total revenue."""
    return silver.groupBy("fleet", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
    )


def weekday_hour_kpis(features: DataFrame) -> DataFrame:
    """Per (fleet, weekday, hour): trips, mean fare, duration and cost per km."""
    return features.groupBy("fleet", "day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("duration_min").alias("avg_duration_min"),
        F.avg("usd_per_km").alias("avg_usd_per_km"),
    )


def month_label_mismatch(silver: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from their file's month label, per (fleet, month, pickup month)."""
    return (
        silver.withColumn("pickup_month", year_month("pickup_datetime"))
        .filter(F.col("pickup_month") != F.col("month"))
        .groupBy("fleet", "month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def zone_monthly_revenue(silver: DataFrame) -> DataFrame:
    """Per (pickup zone, pickup month): trips, fare revenue and total revenue."""
    return silver.groupBy("PULocationID", year_month("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("fare_amount").alias("fare_revenue"),
        F.sum("total_amount").alias("total_revenue"),
    )


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_drift(batch: DataFrame, arriving: DataFrame, fleet: str = "yellow") -> DataFrame:
    """Per pickup hour, one fleet's trip count, mean fare and mean duration in the batch layers beside the arriving trips.

    Both sides are reduced to at most 24 rows before they meet, so the join is
    between two tiny tables. Changes are percentages of the batch mean, null
    when an hour has no batch trips.
    """

    def per_hour(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.filter(F.col("fleet") == fleet)
            .groupBy(pickup_hour("pickup_datetime").alias("hour"))
            .agg(
                F.count(F.lit(1)).alias(f"{tag}_trips"),
                F.avg("fare_amount").alias(f"{tag}_avg_fare"),
                F.avg("duration_min").alias(f"{tag}_avg_duration_min"),
            )
        )

    def change(new: str, old: str):
        return F.try_divide(F.col(new) - F.col(old), F.col(old)) * 100

    joined = per_hour(batch, "batch").join(per_hour(arriving, "arriving"), "hour", "full")
    return joined.select(
        F.lit(fleet).alias("fleet"),
        "hour",
        F.coalesce("batch_trips", F.lit(0)).alias("batch_trips"),
        F.coalesce("arriving_trips", F.lit(0)).alias("arriving_trips"),
        "batch_avg_fare",
        "arriving_avg_fare",
        change("arriving_avg_fare", "batch_avg_fare").alias("fare_change_pct"),
        "batch_avg_duration_min",
        "arriving_avg_duration_min",
        change("arriving_avg_duration_min", "batch_avg_duration_min").alias("duration_change_pct"),
    )
