"""Route statistics, top-k lists, geography and quantiles on hand-written rows."""

import math

from pyspark.sql import functions as F

from tripflow.operators.aggregates import busiest_routes, route_stats, zone_pickup_dropoff_balance
from tripflow.operators.geo import zone_pair_great_circle
from tripflow.operators.quantiles import fleet_deciles, route_fare_quantiles

SILVER_MIN = "PULocationID int, DOLocationID int, trip_distance double, fare_amount double, duration_min double"


def test_route_needs_five_trips_and_pairs_are_ordered(spark):
    rows = [(1, 2, 1.0, 10.0, 5.0)] * 5 + [(2, 1, 1.0, 10.0, 5.0)] * 4
    out = {(r["PULocationID"], r["DOLocationID"]): r for r in route_stats(spark.createDataFrame(rows, SILVER_MIN)).collect()}
    assert set(out) == {(1, 2)} and out[(1, 2)]["n_trips"] == 5


def test_busiest_routes_break_ties_by_ids(spark):
    routes = spark.createDataFrame(
        [(3, 1, 1.0, 1.0, 1.0, 7), (1, 9, 1.0, 1.0, 1.0, 7), (1, 2, 1.0, 1.0, 1.0, 9)],
        "PULocationID int, DOLocationID int, dist_media_miles double, fare_media double, duration_media_min double, n_trips long",
    )
    got = [(r["rank"], r["PULocationID"], r["DOLocationID"]) for r in busiest_routes(routes).orderBy("rank").collect()]
    assert got == [(1, 1, 2), (2, 1, 9), (3, 3, 1)]


def test_balance_counts_both_ends(spark):
    df = spark.createDataFrame([(1, 2, 1.0, 1.0, 1.0), (1, 3, 1.0, 1.0, 1.0), (3, 1, 1.0, 1.0, 1.0)], SILVER_MIN)
    got = {r["LocationID"]: (r["pickups"], r["dropoffs"], r["net_outflow"]) for r in zone_pickup_dropoff_balance(df).collect()}
    assert got == {1: (2, 1, 1), 2: (0, 1, -1), 3: (1, 1, 0)}


def test_great_circle_identities(spark):
    points = spark.createDataFrame(
        [(1, 10.0, 20.0), (2, 10.0, 20.0), (3, -10.0, -160.0), (4, None, 5.0)],
        "LocationID int, latitude double, longitude double",
    )
    got = {(r["from_id"], r["to_id"]): r["miles"] for r in zone_pair_great_circle(points).collect()}
    assert len(got) == 12
    assert got[(1, 2)] == 0.0
    # atan2 near the antipode loses a few digits of the double
    assert math.isclose(got[(1, 3)], 3958.8 * math.pi, rel_tol=1e-7)
    assert got[(1, 4)] is None and got[(4, 1)] is None
    assert math.isclose(got[(2, 3)], got[(3, 2)])


def test_route_quantiles_are_observed_values_within_error(spark):
    rows = [(1, 2, 1.0, float(f), float(100 - f)) for f in range(1, 101)]
    out = route_fare_quantiles(spark.createDataFrame(rows, SILVER_MIN)).first()
    assert abs(out["fare_p50"] - 50) <= 2 and abs(out["fare_p90"] - 90) <= 2
    assert out["fare_p50"] <= out["fare_p90"] and out["duration_p50"] <= out["duration_p90"]


def test_deciles_do_not_decrease(spark):
    df = spark.range(1000).select(
        F.lit("yellow").alias("fleet"),
        (F.col("id") % 97).cast("double").alias("fare_amount"),
        (F.col("id") % 13).cast("double").alias("duration_min"),
        F.col("id").cast("double").alias("trip_distance"),
    )
    rows = fleet_deciles(df).orderBy("measure", "decile").collect()
    assert len(rows) == 27
    for m in ("fare_amount", "duration_min", "trip_distance"):
        vals = [r["value"] for r in rows if r["measure"] == m]
        assert vals == sorted(vals)
