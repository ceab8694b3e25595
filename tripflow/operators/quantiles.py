"""Approximate quantiles of fares, durations and distances.

``percentile_approx`` keeps a mergeable Greenwald-Khanna sketch per group:
tasks build partial sketches and merge them after the shuffle, so a hot
route or fleet never has its trips gathered in one place. With accuracy
``A`` the rank error is at most ``n / A``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_ROUTES, RouteParams

DEFAULT_ACCURACY = 10_000


def route_fare_quantiles(
    silver: DataFrame, params: RouteParams = DEFAULT_ROUTES, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per frequent route: exact trip count and approximate median and 90th percentile of fare and duration."""
    qs = F.array(F.lit(0.5), F.lit(0.9))
    return (
        silver.groupBy("PULocationID", "DOLocationID")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.percentile_approx("fare_amount", qs, accuracy).alias("_fare"),
            F.percentile_approx("duration_min", qs, accuracy).alias("_dur"),
        )
        .filter(F.col("n_trips") >= params.min_trips)
        .select(
            "PULocationID",
            "DOLocationID",
            "n_trips",
            F.col("_fare")[0].alias("fare_p50"),
            F.col("_fare")[1].alias("fare_p90"),
            F.col("_dur")[0].alias("duration_p50"),
            F.col("_dur")[1].alias("duration_p90"),
        )
    )


def fleet_deciles(
    silver: DataFrame,
    measures=("fare_amount", "duration_min", "trip_distance"),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per fleet and measure, approximate deciles 1-9, one row per decile."""
    qs = F.array(*[F.lit(d / 10) for d in range(1, 10)])
    wide = silver.groupBy("fleet").agg(
        *[F.percentile_approx(m, qs, accuracy).alias(m) for m in measures]
    )
    rows = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("values")) for m in measures]
    )
    per_measure = wide.select("fleet", F.inline(rows))
    return per_measure.select(
        "fleet", "measure", F.posexplode("values").alias("pos", "value")
    ).select("fleet", "measure", (F.col("pos") + 1).cast("int").alias("decile"), "value")
