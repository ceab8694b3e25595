"""Forecast of hourly demand per zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.columns import day_of_week, pickup_hour


def _hour_of(ts: str) -> Column:
    """The full wall-clock hour in which a time lies."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def _days(first: Column, end: Column) -> Column:
    """One row per day from ``first`` up to the day before ``end``."""
    return F.explode(F.sequence(first, F.date_sub(end, 1))).alias("date")


def zone_demand_forecast(silver: DataFrame, first_day: dt.date, months: int = 2, trust: float = 30.0) -> DataFrame:
    """Expected and actual pickups per zone for every hour of the month that begins with ``first_day``.

    The forecast learns from the ``months`` before: a zone's mean pickups per hour,
    times how busy that hour of the week is in the whole city. A zone's own count
    in that hour of the week counts as much as its number of weeks allows beside
    ``trust`` weeks of the expected value, so that zones with a rhythm of their own
    get it once they have the data. Zones are those with any earlier trip; those
    without recent ones are expected to stay at 0.
    """
    start = F.lit(first_day.isoformat()).cast("timestamp_ntz")
    earlier = silver.where(F.col("pickup_datetime") < start)
    recent = earlier.where(F.col("pickup_datetime") >= F.add_months(start.cast("date"), -months).cast("timestamp_ntz"))
    hour_of_week = [day_of_week("hour_start").alias("day"), pickup_hour("hour_start").alias("hour")]

    one = silver.sparkSession.range(1)
    until = F.add_months(start.cast("date"), 1)
    past = one.select(_days(F.add_months(start.cast("date"), -months), start.cast("date")))
    weeks = past.groupBy(F.dayofweek("date").alias("day")).agg(F.count(F.lit(1)).alias("weeks"))
    n_hours = past.count() * 24

    own = recent.withColumnRenamed("pickup_datetime", "hour_start").groupBy("PULocationID", *hour_of_week).agg(F.count(F.lit(1)).alias("own"))
    own = own.persist()
    city = own.groupBy("day", "hour").agg(F.sum("own").alias("city")).join(weeks, "day")
    total = own.agg(F.sum("own")).first()[0] or 0
    rhythm = city.select("day", "hour", (F.col("city") / F.col("weeks") / F.lit(max(total, 1) / n_hours)).alias("busy"))
    level = own.groupBy("PULocationID").agg((F.sum("own") / F.lit(n_hours)).alias("level"))

    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.col("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h))
    wanted = earlier.select("PULocationID").distinct().select("PULocationID", _days(start.cast("date"), until)).select("PULocationID", F.explode(hours).alias("hour_start"))
    happened = silver.where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < until.cast("timestamp_ntz")))
    happened = happened.groupBy("PULocationID", _hour_of("pickup_datetime").alias("hour_start")).agg(F.count(F.lit(1)).alias("actual"))
    joined = (
        wanted.join(happened, ["PULocationID", "hour_start"], "left")
        .select("*", *hour_of_week)
        .join(weeks, "day")
        .join(rhythm, ["day", "hour"], "left")
        .join(level, "PULocationID", "left")
        .join(own, ["PULocationID", "day", "hour"], "left")
    )
    zero = F.lit(0.0)
    expected = F.coalesce(F.col("level") * F.col("busy"), zero)
    forecast = (F.coalesce("own", zero) + F.lit(trust) * expected) / (F.col("weeks") + F.lit(trust))
    return joined.select("PULocationID", "hour_start", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"), forecast.alias("forecast"))
