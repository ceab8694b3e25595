"""Where trips stand in time: how many are under way, what was known when, and which were reported twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_ROUTES, RouteParams
from tripflow.operators.components import connected_components

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MINUTES_PER_DAY = 1440


def _next_full_minute(ts: str) -> Column:
    """Number of the first full minute at or after a wall-clock time."""
    return F.expr(f"bigint(ceil(timestampdiff(MICROSECOND, {EPOCH}, {ts}) / 60000000D))")


def trips_under_way(silver: DataFrame) -> DataFrame:
    """Per fleet and full minute, how many trips have begun and not yet ended; minutes without any have no row.

    Departures and arrivals are netted per minute before the shuffle. The running
    sum is split by day: what is still under way at midnight comes from the
    daily sums, so that no task sorts a whole fleet.
    """
    spans = silver.select("fleet", _next_full_minute("pickup_datetime").alias("first"), _next_full_minute("dropoff_datetime").alias("end"))
    changes = F.array(F.struct(F.col("first").alias("minute"), F.lit(1).alias("change")), F.struct(F.col("end").alias("minute"), F.lit(-1).alias("change")))
    net = spans.where("first < end").select("fleet", F.inline(changes)).groupBy("fleet", "minute").agg(F.sum("change").alias("change"))
    day = F.expr(f"minute div {MINUTES_PER_DAY}")
    # A day can begin with trips of the day before and no change of its own.
    midnights = net.select("fleet", F.explode(F.array(day, day + 1)).alias("day")).distinct()
    midnights = midnights.select("fleet", (F.col("day") * MINUTES_PER_DAY).alias("minute"), F.lit(0).cast("long").alias("change"))
    steps = net.unionByName(midnights).groupBy("fleet", "minute").agg(F.sum("change").alias("change")).withColumn("day", day)

    earlier_days = Window.partitionBy("fleet").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("fleet", "day").agg(F.sum("change").alias("sum")).select("fleet", "day", F.coalesce(F.sum("sum").over(earlier_days), F.lit(0)).alias("carried"))
    in_day = Window.partitionBy("fleet", "day").orderBy("minute")
    running = steps.join(carried, ["fleet", "day"]).select(
        "fleet",
        "minute",
        (F.col("carried") + F.sum("change").over(in_day)).alias("n_trips"),
        F.coalesce(F.lead("minute").over(in_day), (F.col("day") + 1) * MINUTES_PER_DAY).alias("next"),
    )
    minutes = running.where("n_trips > 0").select("fleet", F.explode(F.sequence("minute", F.col("next") - 1)).alias("minute"), "n_trips")
    return minutes.select("fleet", F.expr(f"{EPOCH} + make_dt_interval(0, 0, int(minute))").alias("minute_start"), "n_trips")


def distance_as_known(requests: DataFrame, silver: DataFrame, params: RouteParams = DEFAULT_ROUTES) -> DataFrame:
    """Add ``known_trips``, ``trip_distance`` and ``dist_est`` to requests, from trips that had ended by ``requested_at``.

    With fewer than ``min_trips`` such trips of the route, the distance is the
    fallback and ``dist_est`` true. Whole days before a request count by their
    daily sums; only trips of the request's own day are put in order with it.
    """
    route, day = ["PULocationID", "DOLocationID"], F.to_date("at").alias("day")
    trips = silver.select(*route, F.col("dropoff_datetime").alias("at"), "trip_distance").select("*", day)
    asked = requests.select(*route, F.col("requested_at").alias("at")).select("*", day).distinct()
    days = asked.select(*route, "day").distinct()

    nothing = [F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("miles")]
    daily = trips.join(asked.select(*route).distinct(), route, "left_semi").groupBy(*route, "day").agg(F.count("trip_distance").alias("n"), F.sum("trip_distance").alias("miles"))
    by_day = daily.unionByName(days.select(*route, "day", *nothing)).groupBy(*route, "day").agg(F.sum("n").alias("n"), F.sum("miles").alias("miles"))
    earlier = Window.partitionBy(*route).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = by_day.select(*route, "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "miles")])

    same_day = trips.join(days, [*route, "day"], "left_semi").select(*route, "day", "at", F.lit(1).cast("long").alias("n"), F.col("trip_distance").alias("miles"), F.lit(False).alias("asked"))
    until = Window.partitionBy(*route, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)  # trips that end at that moment count
    events = same_day.unionByName(asked.select(*route, "day", "at", *nothing, F.lit(True).alias("asked")))
    events = events.select(*route, "day", "at", "asked", F.sum("n").over(until).alias("n"), F.sum("miles").over(until).alias("miles")).where("asked")
    known = events.join(before, [*route, "day"]).select(
        *route, F.col("at").alias("requested_at"), (F.col("n") + F.col("n_before")).alias("known_trips"), (F.col("miles") + F.col("miles_before")).alias("_miles")
    )
    enough = F.col("known_trips") >= params.min_trips
    return requests.join(known, [*route, "requested_at"]).select(
        *requests.columns,
        "known_trips",
        F.when(enough, F.col("_miles") / F.col("known_trips")).otherwise(F.lit(params.fallback_miles)).alias("trip_distance"),
        (~enough).alias("dist_est"),
    )


def reported_twice(silver: DataFrame, pickup_seconds: int = 60, dropoff_seconds: int = 60, fare_cents: int = 50) -> DataFrame:
    """Groups of reports of one fleet and route that differ by no more than the limits, directly or through others.

    Equal reports are counted first. The rest are joined by route and stretch of
    ``pickup_seconds``, each with its own and the next stretch, so a task compares
    what began at about the same time on one route and nothing else.
    """
    route = ["fleet", "PULocationID", "DOLocationID"]
    micros = [F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, {c})").alias(n) for c, n in (("pickup_datetime", "begun"), ("dropoff_datetime", "ended"))]
    cents = F.round(F.col("fare_amount") * 100).cast("long").alias("cents")
    reports = silver.select(*route, "pickup_datetime", "fare_amount", *micros, cents)
    alike = reports.groupBy(*route, "pickup_datetime", "begun", "ended", "cents").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("total"), F.max("fare_amount").alias("highest")
    )
    # Numbers stay the same only in a stored table.
    alike = alike.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    stretch = F.expr(f"begun div {max(pickup_seconds, 1) * 1_000_000}")
    first = alike.select(*route, F.explode(F.array(stretch, stretch + 1)).alias("stretch"), F.col("node").alias("a"), *[F.col(c).alias(f"{c}_a") for c in ("begun", "ended", "cents")])
    second = alike.select(*route, stretch.alias("stretch"), F.col("node").alias("b"), "begun", "ended", "cents")
    close = (
        (F.col("a") != F.col("b"))
        & (F.abs(F.col("begun") - F.col("begun_a")) <= pickup_seconds * 1_000_000)
        & (F.abs(F.col("ended") - F.col("ended_a")) <= dropoff_seconds * 1_000_000)
        & (F.abs(F.col("cents") - F.col("cents_a")) <= fare_cents)
    )
    groups = connected_components(first.join(second, [*route, "stretch"]).where(close).select("a", "b"))
    grouped = alike.join(groups, "node", "left").groupBy(*route, F.coalesce("component", "node").alias("_group"))
    found = grouped.agg(F.min("pickup_datetime").alias("first_pickup"), F.sum("n").alias("n_reports"), F.sum("total").alias("total_fare"), F.max("highest").alias("max_fare"))
    return found.where("n_reports > 1").drop("_group")
