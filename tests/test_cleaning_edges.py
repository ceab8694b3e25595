"""Cleaning rules, durations, calendar features and enrichment on hand-written rows."""

import datetime as dt

from pyspark.sql import functions as F

from tripflow.operators.cleaning import (
    normalize_fleet,
    rejected_trips,
    to_common_types,
    trip_duration,
    union_fleets,
    valid_trips,
)
from tripflow.operators.enrich import enrich_zones
from tripflow.operators.features import calendar_features, per_km_ratios
from tripflow.operators.quality import cleaning_metrics
from tripflow.sources.schemas import NORMALIZED_SCHEMA

T0 = dt.datetime(2024, 1, 10, 12, 0, 0)


def trip(distance=2.0, fare=10.0, seconds=600, pu=10, do=20, pickup=T0, dropoff=None):
    """A made-up trip row in the normalised schema."""
    drop = dropoff if dropoff is not None else (pickup + dt.timedelta(seconds=seconds) if pickup else None)
    dur = None if pickup is None or drop is None else (int(drop.timestamp()) - int(pickup.timestamp())) / 60.0
    return ("yellow", "2024-01", 1, pickup, drop, pu, do, distance, fare, fare + 1, 1.0, 1, dur)


def frame(spark, rows):
    return spark.createDataFrame(rows, NORMALIZED_SCHEMA)


def test_bounds_are_inclusive_and_kept(spark):
    rows = [
        trip(distance=0.18), trip(distance=100.0), trip(fare=3.0), trip(fare=600.0),
        trip(seconds=60), trip(seconds=18_000), trip(pu=263), trip(pu=0), trip(do=263),
    ]
    assert valid_trips(frame(spark, rows)).count() == len(rows)


def test_out_of_bounds_and_broken_rows_are_dropped(spark):
    rows = [
        trip(distance=0.17), trip(distance=100.01), trip(fare=2.99), trip(fare=600.01),
        trip(seconds=59), trip(seconds=18_001), trip(pu=264), trip(do=265), trip(pu=7, do=7),
        trip(distance=None), trip(distance=float("nan")), trip(fare=float("nan")), trip(pickup=None),
        trip(dropoff=T0 - dt.timedelta(minutes=5)),
    ]
    df = frame(spark, rows)
    assert valid_trips(df).count() == 0
    rejected = rejected_trips(df).collect()
    assert len(rejected) == len(rows)
    assert all(r["failed_rules"] for r in rejected)


def test_failed_rules_are_named_in_rule_order(spark):
    df = frame(spark, [trip(distance=0.1, fare=1.0, pu=300, do=300)])
    (row,) = rejected_trips(df).collect()
    assert row["failed_rules"] == ["distance", "fare", "pickup_zone", "dropoff_zone", "distinct_zones"]


def test_duration_truncates_each_end_to_whole_seconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900_000), dt.datetime(2024, 1, 1, 0, 1, 0, 100_000))],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    out = trip_duration(normalize_fleet(df, "yellow")).first()
    assert out["duration_min"] == 1.0


def test_calendar_features_and_month_from_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 6, 8),), (dt.datetime(2024, 1, 7, 8),), (dt.datetime(2024, 1, 8, 8),),
         (dt.datetime(2023, 12, 31, 23),)],
        "pickup_datetime timestamp_ntz",
    )
    rows = calendar_features(df).orderBy("pickup_datetime").collect()
    assert [(r["day_of_week"], r["is_weekend"]) for r in rows[1:]] == [(7, 1), (1, 1), (2, 0)]
    assert rows[0]["month_num"] == 12 and rows[0]["hour"] == 23


def test_zero_distance_ratio_is_null_not_an_error(spark):
    df = spark.createDataFrame([(10.0, 5.0, 0.0)], "fare_amount double, duration_min double, trip_distance double")
    r = per_km_ratios(df).first()
    assert r["usd_per_km"] is None and r["min_per_km"] is None


def test_missing_zone_keeps_trip_with_null_names(spark):
    trips = frame(spark, [trip(pu=10, do=26)])
    zones = spark.createDataFrame([(10, "North", "Ten", "Boro Zone")], "LocationID int, Borough string, Zone string, service_zone string")
    r = enrich_zones(trips, zones).first()
    assert r["PUZone"] == "Ten" and r["DOZone"] is None and r["DOBorough"] is None


def test_union_keeps_duplicates_and_widens_passenger_count(spark):
    yellow = spark.createDataFrame(
        [(1, T0, T0 + dt.timedelta(minutes=9), 2, 1.5, 10, 20, 1, 9.0, 10.0, "2024-01")] * 2,
        "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count bigint, trip_distance double, PULocationID int, DOLocationID int, payment_type bigint, "
        "fare_amount double, total_amount double, month string",
    )
    green = spark.createDataFrame(
        [(2, T0, T0 + dt.timedelta(minutes=9), 1.0, 1.5, 10, 20, 2.0, 9.0, 10.0, "2024-01")],
        "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, payment_type double, "
        "fare_amount double, total_amount double, month string",
    )
    out = union_fleets(
        to_common_types(trip_duration(normalize_fleet(df, fleet))) for fleet, df in (("yellow", yellow), ("green", green))
    )
    assert out.count() == 3
    assert dict(out.dtypes)["passenger_count"] == "double" and dict(out.dtypes)["payment_type"] == "int"


def test_empty_dataset_reports_zero(spark):
    raw = frame(spark, [trip(), trip(fare=1.0)])
    datasets = spark.createDataFrame([("yellow", "2024-01"), ("green", "2024-04")], "fleet string, month string")
    rows = {(r["fleet"], r["month"]): r for r in cleaning_metrics(raw, datasets).collect()}
    assert rows[("green", "2024-04")]["raw_count"] == 0 and rows[("green", "2024-04")]["removed_pct"] == 0.0
    assert rows[("yellow", "2024-01")]["removed_pct"] == 50.0


def test_unknown_fleet_is_rejected(spark):
    df = spark.createDataFrame([(1,)], "VendorID int")
    try:
        normalize_fleet(df, "purple")
    except ValueError:
        return
    raise AssertionError("an unknown fleet must be rejected")


def test_spark_orders_nan_above_numbers(spark):
    df = spark.createDataFrame([(float("nan"),)], "x double")
    assert df.filter(F.col("x") <= 100).count() == 0


def test_wall_clock_features_ignore_the_session_time_zone(spark):
    from tripflow.functions.columns import event_time, wall_clock

    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = calendar_features(trip_duration(normalize_fleet(df, "yellow")))
        out = out.withColumn("back", wall_clock(event_time("pickup_datetime"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    # Two wall-clock hours apart, although only one hour passes across the clock change there.
    assert out["duration_min"] == 120.0
    assert out["hour"] == 1 and out["back"] == dt.datetime(2024, 3, 10, 1, 30)


def test_zone_csv_keeps_text_exactly(spark):
    import os
    import tempfile

    from tripflow.sources.tables import read_zones

    folder = tempfile.mkdtemp(prefix="tripflow-zones-")
    path = os.path.join(folder, "zones.csv")
    # A made-up zone file: quoted fields, a comma inside a name, placeholder text and a trailing space.
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"East","Harbor, North","Boro Zone"\n')
        f.write('2,"Unknown","N/A","N/A"\n')
        f.write('3,"West","Mill ","Yellow Zone"\n')
    rows = {r["LocationID"]: r for r in read_zones(spark, path).collect()}
    assert rows[1]["Zone"] == "Harbor, North"
    assert rows[2]["Zone"] == "N/A" and rows[2]["service_zone"] == "N/A"
    assert rows[3]["Zone"] == "Mill "
    assert dict(read_zones(spark, path).dtypes)["LocationID"] == "int"
