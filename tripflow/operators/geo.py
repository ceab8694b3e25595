"""Straight-line distances between zone points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_ROUTES, RouteParams
from tripflow.functions.columns import haversine_miles, safe_ratio
from tripflow.operators.enrich import with_both_ends


def zone_pair_great_circle(points: DataFrame) -> DataFrame:
    """Great-circle miles for every ordered pair of distinct zone ids.

    The pair table is the square of the zone-point dimension by definition.
    """
    a = points.select(
        F.col("LocationID").alias("from_id"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1")
    )
    b = points.select(
        F.col("LocationID").alias("to_id"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")
    )
    return a.join(b, F.col("from_id") != F.col("to_id"), "inner").select(
        "from_id", "to_id", haversine_miles("lat1", "lon1", "lat2", "lon2").alias("miles")
    )


def route_distance_matrix(zones: DataFrame, routes: DataFrame, params: RouteParams = DEFAULT_ROUTES) -> DataFrame:
    """A driving distance for every ordered pair of distinct zones, and where it comes from.

    ``known`` routes keep their own length. A pair without one gets the shortest
    chain of known routes (``chained``), and without any chain the fallback
    (``default``). Each round joins the chains found so far with themselves, so the
    rounds grow with the logarithm of the longest chain; the table never has more
    rows than there are pairs of zones.
    """
    ids = zones.select("LocationID").distinct()
    known = routes.select("PULocationID", "DOLocationID", F.col("dist_media_miles").alias("miles"))
    for end in ("PULocationID", "DOLocationID"):
        known = known.join(ids.withColumnRenamed("LocationID", end), end, "left_semi")
    known = known.where("PULocationID <> DOLocationID").checkpoint()
    chains, shorter = known, True
    while shorter:
        onward = chains.select(F.col("PULocationID").alias("via"), F.col("DOLocationID").alias("end"), F.col("miles").alias("more"))
        joined = chains.join(onward, F.col("DOLocationID") == F.col("via")).where("PULocationID <> end")
        joined = joined.groupBy("PULocationID", F.col("end").alias("DOLocationID")).agg(F.min(F.col("miles") + F.col("more")).alias("other"))
        # The last bits of a sum depend on the order of its terms and are no improvement.
        better = F.coalesce(F.col("other") < F.col("miles") * (1 - 1e-12), F.col("miles").isNull())
        found = chains.join(joined, ["PULocationID", "DOLocationID"], "full").select(
            "PULocationID", "DOLocationID", F.when(better, F.col("other")).otherwise(F.col("miles")).alias("miles"), better.alias("better")
        ).checkpoint()
        shorter, chains = not found.where("better").isEmpty(), found.drop("better")
    pairs = ids.select(F.col("LocationID").alias("PULocationID")).join(ids.select(F.col("LocationID").alias("DOLocationID")), F.col("PULocationID") != F.col("DOLocationID"))
    own = known.withColumnRenamed("miles", "own")
    every = pairs.join(own, ["PULocationID", "DOLocationID"], "left").join(chains, ["PULocationID", "DOLocationID"], "left")
    source = F.when(F.col("own").isNotNull(), "known").when(F.col("miles").isNotNull(), "chained").otherwise("default")
    return every.select("PULocationID", "DOLocationID", F.coalesce("own", "miles", F.lit(params.fallback_miles)).alias("trip_distance"), source.alias("source"))


def with_zone_points(df: DataFrame, points: DataFrame, pu: str = "PULocationID", do: str = "DOLocationID") -> DataFrame:
    """Attach both ends' coordinates as ``_lat1``, ``_lon1`` and ``_lat2``, ``_lon2``."""
    return with_both_ends(df, points, {"latitude": ("_lat1", "_lat2"), "longitude": ("_lon1", "_lon2")}, (pu, do))


def great_circle_between(df: DataFrame, points: DataFrame, out: str = "great_circle_miles") -> DataFrame:
    """Add the miles between the pickup and drop-off zone points; null when a point or coordinate is missing."""
    return (
        with_zone_points(df, points)
        .withColumn(out, haversine_miles("_lat1", "_lon1", "_lat2", "_lon2"))
        .drop("_lat1", "_lon1", "_lat2", "_lon2")
    )


def trip_great_circle_miles(silver: DataFrame, points: DataFrame) -> DataFrame:
    """Every trip's straight-line zone-to-zone miles beside its recorded distance."""
    trips = silver.select("fleet", "month", "pickup_datetime", "PULocationID", "DOLocationID", "trip_distance")
    return great_circle_between(trips, points).select(
        "fleet", "month", "pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "great_circle_miles"
    )


def route_detour_ratio(routes: DataFrame, points: DataFrame) -> DataFrame:
    """Per frequent route: mean driven miles against straight-line miles, and their ratio."""
    r = routes.select("PULocationID", "DOLocationID", "n_trips", "dist_media_miles")
    gc = great_circle_between(r, points)
    return gc.select(
        "PULocationID",
        "DOLocationID",
        "n_trips",
        "dist_media_miles",
        "great_circle_miles",
        safe_ratio("dist_media_miles", "great_circle_miles").alias("detour_ratio"),
    )
