"""Stream jobs: equal to the batch result, restart adds nothing, a re-sent file is ingested again."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from tripflow.operators.aggregates import hourly_kpis
from tripflow.operators.cleaning import normalize_fleet, trip_duration, valid_trips
from tripflow.operators.features import calendar_features, fleet_indicator
from tripflow.sources.schemas import YELLOW_SCHEMA
from tripflow.streaming import jobs

T0 = dt.datetime(2024, 4, 2, 8, 0, 0)


def yellow_rows(n, start, late=False):
    """Made-up yellow trips; every third one fails a rule."""
    rows = []
    for i in range(n):
        pick = start + dt.timedelta(minutes=7 * i) - (dt.timedelta(days=3) if late else dt.timedelta(0))
        rows.append(
            {
                "VendorID": 1 + i % 2, "tpep_pickup_datetime": pick,
                "tpep_dropoff_datetime": pick + dt.timedelta(minutes=5 + i % 9), "passenger_count": 1,
                "trip_distance": 0.1 if i % 3 == 0 else 1.0 + i % 5, "RatecodeID": 1, "store_and_fwd_flag": "N",
                "PULocationID": 10 + i % 4, "DOLocationID": 20 + i % 3, "payment_type": 1,
                "fare_amount": 5.0 + i % 11, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0,
                "improvement_surcharge": 0.3, "total_amount": 6.0 + i % 11, "congestion_surcharge": None,
                "Airport_fee": None,
            }
        )
    return rows


def land(folder, name, rows):
    schema = pa.schema(
        [(f.name, {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "string": pa.string(),
                   "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()]) for f in YELLOW_SCHEMA.fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="tripflow-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return root, landing


def run_features(spark, landing, out, ck):
    q = jobs.start_feature_sink(jobs.stream_features(jobs.stream_source(spark, landing)), out, ck, available_now=True)
    q.awaitTermination()
    return spark.read.parquet(out)


def test_stream_equals_batch_and_restart_adds_nothing(spark, folders):
    root, landing = folders
    land(landing, "f1.parquet", yellow_rows(30, T0))
    land(landing, "f2.parquet", yellow_rows(30, T0 + dt.timedelta(days=1)))
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    first = run_features(spark, landing, out, ck)
    batch = valid_trips(trip_duration(normalize_fleet(spark.read.schema(YELLOW_SCHEMA).parquet(landing), "yellow")))
    assert first.count() == batch.count() == 40
    cols = ["PULocationID", "DOLocationID", "trip_distance", "fare_amount", "duration_min", "pickup_datetime"]
    assert first.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert first.filter(F.col("ingested_at").isNull()).count() == 0
    again = run_features(spark, landing, out, ck)
    assert again.count() == 40
    land(landing, "f2_resend.parquet", yellow_rows(30, T0 + dt.timedelta(days=1)))
    assert run_features(spark, landing, out, ck).count() == 60


def test_dedup_stream_drops_resent_rows(spark, folders):
    root, landing = folders
    land(landing, "a.parquet", yellow_rows(30, T0) * 2)
    land(landing, "a_resend.parquet", yellow_rows(30, T0))
    jobs.use_rocksdb_state(spark)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    q = jobs.start_dedup_sink(jobs.stream_source(spark, landing), out, ck, available_now=True)
    q.awaitTermination()
    assert spark.read.parquet(out).count() == 20


def test_running_hourly_kpis_equal_batch_and_resume(spark, folders):
    root, landing = folders
    land(landing, "f1.parquet", yellow_rows(30, T0))
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")

    def run():
        feats = jobs.stream_features(jobs.stream_source(spark, landing))
        jobs.start_running_aggregate(jobs.hourly_kpi_aggregate(feats), out, ck, available_now=True).awaitTermination()
        return spark.read.parquet(out)

    run()
    land(landing, "f2.parquet", yellow_rows(30, T0 + dt.timedelta(hours=5)))
    streamed = run()
    source = trip_duration(normalize_fleet(spark.read.schema(YELLOW_SCHEMA).parquet(landing), "yellow"))
    expected = hourly_kpis(valid_trips(source))
    cols = ["fleet", "hour", "n_trips"]
    assert sorted(streamed.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_late_report_counts_trips_older_than_seen(spark, folders):
    root, landing = folders
    land(landing, "f1.parquet", yellow_rows(30, T0))
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    jobs.start_late_arrival_report(jobs.stream_source(spark, landing), out, ck, available_now=True).awaitTermination()
    land(landing, "f2.parquet", yellow_rows(30, T0, late=True))
    jobs.start_late_arrival_report(jobs.stream_source(spark, landing), out, ck, available_now=True).awaitTermination()
    rows = {r["arrival_file"]: r for r in spark.read.schema(jobs.LATE_REPORT_SCHEMA).parquet(out).collect()}
    assert rows["f1.parquet"]["late_trips"] == 0
    assert rows["f2.parquet"]["late_trips"] == rows["f2.parquet"]["clean_trips"] == 20


def test_processing_time_trigger_picks_up_new_files(spark, folders):
    root, landing = folders
    land(landing, "f1.parquet", yellow_rows(30, T0))
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    feats = jobs.stream_features(jobs.stream_source(spark, landing))
    q = jobs.start_feature_sink(feats, out, ck, trigger="1 second")
    try:
        q.processAllAvailable()
        assert spark.read.parquet(out).count() == 20
        land(landing, "f2.parquet", yellow_rows(30, T0 + dt.timedelta(days=2)))
        q.processAllAvailable()
        assert spark.read.parquet(out).count() == 40
    finally:
        q.stop()


def test_dedup_restart_neither_repeats_nor_loses_rows(spark, folders):
    root, landing = folders
    jobs.use_rocksdb_state(spark)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")

    def run():
        jobs.start_dedup_sink(jobs.stream_source(spark, landing), out, ck, available_now=True).awaitTermination()
        return spark.read.parquet(out).count()

    land(landing, "a.parquet", yellow_rows(30, T0))
    assert run() == 20
    assert run() == 20
    # The second file repeats the first ten trips of the first and adds thirty new ones.
    land(landing, "b.parquet", yellow_rows(10, T0) + yellow_rows(30, T0 + dt.timedelta(days=5)))
    assert run() == 40


def test_route_reaching_five_trips_in_a_later_file_appears(spark, folders):
    root, landing = folders
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")

    def trips(n, start):
        rows = yellow_rows(n, start)
        for r in rows:
            r.update(trip_distance=2.0, PULocationID=50, DOLocationID=60)
        return rows

    def run():
        feats = jobs.stream_features(jobs.stream_source(spark, landing))
        jobs.start_running_aggregate(
            jobs.route_stats_aggregate(feats), out, ck, F.col("n_trips") >= 5, available_now=True
        ).awaitTermination()
        return {(r["PULocationID"], r["DOLocationID"]): r["n_trips"] for r in spark.read.parquet(out).collect()}

    land(landing, "a.parquet", trips(3, T0))
    assert (50, 60) not in run()
    land(landing, "b.parquet", trips(2, T0 + dt.timedelta(days=1)))
    assert run()[(50, 60)] == 5


def test_fare_check_of_a_stream_equals_the_table_and_resumes(spark, folders):
    root, landing = folders
    model = Pipeline(stages=[SQLTransformer(statement="SELECT *, trip_distance * 3 AS pred__fare_amount FROM __THIS__")]).fit(spark.range(1))
    out, ck = os.path.join(root, "fares"), os.path.join(root, "fares-ck")
    for name, start in (("a.parquet", T0), ("b.parquet", T0 + dt.timedelta(days=1))):
        land(landing, name, yellow_rows(40, start))
        for _ in range(2):  # the second run finds nothing new
            features = jobs.stream_features(jobs.stream_source(spark, landing))
            jobs.start_fare_check(features, model, 4.0, out, ck, available_now=True).awaitTermination()
    rows = trip_duration(normalize_fleet(spark.read.parquet(landing), "yellow"))
    expected = jobs.fare_check(fleet_indicator(calendar_features(valid_trips(rows))), model, 4.0)
    got = spark.read.parquet(out)
    assert got.count() == expected.count() > 0 and got.exceptAll(expected).count() == 0
    assert {r["suspicious"] for r in got.collect()} == {True, False}
    assert got.filter("suspicious <> (abs(fare_amount - greatest(trip_distance * 3, 3.0)) > 4)").count() == 0


def batches(checkpoint):
    return len([name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()])


def test_a_backlog_is_one_micro_batch_and_late_trips_count_file_by_file(spark, folders):
    root, landing = folders
    land(landing, "f1.parquet", yellow_rows(30, T0))
    land(landing, "f2.parquet", yellow_rows(30, T0, late=True))
    land(landing, "f3.parquet", yellow_rows(30, T0 + dt.timedelta(days=1)))
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    jobs.start_late_arrival_report(jobs.stream_source(spark, landing), out, ck, available_now=True).awaitTermination()
    rows = {r["arrival_file"]: r for r in spark.read.schema(jobs.LATE_REPORT_SCHEMA).parquet(out).collect()}
    assert batches(ck) == 1
    assert {name: r["late_trips"] for name, r in rows.items()} == {"f1.parquet": 0, "f2.parquet": 20, "f3.parquet": 0}
    assert rows["f1.parquet"]["newest_seen_before"] is None
    assert rows["f3.parquet"]["newest_seen_before"] == rows["f2.parquet"]["newest_seen_before"] == rows["f1.parquet"]["newest_in_file"]


def test_windows_of_a_backlog_close_file_by_file_and_resume(spark, folders):
    root, landing = folders
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")

    def run():
        jobs.start_zone_pickup_windows(jobs.stream_source(spark, landing), out, ck, available_now=True).awaitTermination()
        return spark.read.schema(jobs.WINDOW_SCHEMA).parquet(out)

    day = dt.timedelta(days=1)
    for name, start in (("f1", T0), ("f2", T0 + day), ("f3", T0 + 2 * day), ("f4", T0)):  # f4 comes after its windows have closed
        land(landing, f"{name}.parquet", yellow_rows(30, start))
    first = run()
    per_day = {r["d"]: r["n"] for r in first.groupBy(F.to_date("window_start").alias("d")).agg(F.sum("pickups").alias("n")).collect()}
    assert per_day[T0.date()] == per_day[T0.date() + day] == 20 > per_day[T0.date() + 2 * day] > 0
    land(landing, "f5.parquet", yellow_rows(30, T0 + 3 * day) + yellow_rows(30, T0 + day))
    again = run()
    keys = again.groupBy("window_start", "PULocationID").count()
    assert batches(ck) == 2 and keys.filter("count > 1").isEmpty()
    assert again.filter(F.col("window_start") < T0 + 3 * day).agg(F.sum("pickups")).first()[0] == 60
