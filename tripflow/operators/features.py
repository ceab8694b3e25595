"""Trip features: calendar fields, the fleet flag, per-km ratios and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.config import FEATURES, LABELS
from tripflow.functions.columns import day_of_week, per_km, pickup_hour, weekend_flag


def calendar_features(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """``hour`` 0-23, ``day_of_week`` (1 = Sunday), ``month_num`` 1-12 and ``is_weekend`` from the wall clock.

    ``month_num`` comes from the time, not from the file's month label.
    """
    return df.withColumns(
        {
            "hour": pickup_hour(ts),
            "day_of_week": day_of_week(ts),
            "month_num": F.month(F.col(ts)),
            "is_weekend": weekend_flag(day_of_week(ts)),
        }
    )


def fleet_indicator(df: DataFrame) -> DataFrame:
    """``fleet_int``: 1 for ``yellow``, 0 for any other fleet, null for a null fleet."""
    return df.withColumn("fleet_int", (F.col("fleet") == F.lit("yellow")).cast("int"))


def per_km_ratios(df: DataFrame) -> DataFrame:
    """``usd_per_km`` and ``min_per_km``; null when the distance is zero or null."""
    return df.withColumns(
        {
            "usd_per_km": per_km("fare_amount", "trip_distance"),
            "min_per_km": per_km("duration_min", "trip_distance"),
        }
    )


TRIP_FEATURE_COLUMNS = (
    "fleet", "month", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "PUBorough", "DOBorough", "PUZone", "DOZone", "trip_distance", "fare_amount", "total_amount",
    "passenger_count", "payment_type", "duration_min", "hour", "day_of_week", "month_num", "is_weekend",
    "fleet_int", "usd_per_km", "min_per_km",
)


def trip_features(silver: DataFrame) -> DataFrame:
    """Every Silver row with calendar features, the fleet flag and both ratios."""
    return per_km_ratios(fleet_indicator(calendar_features(silver))).select(*TRIP_FEATURE_COLUMNS)


def training_table(features: DataFrame, *carried: str) -> DataFrame:
    """The eight features and two labels; a row with any of them null or NaN is dropped. ``carried`` columns stay."""
    cols = list(FEATURES) + list(LABELS)
    return features.select(*carried, *cols).dropna(how="any", subset=cols)
