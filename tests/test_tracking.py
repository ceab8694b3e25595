"""Trips reported twice, demand forecasts, deliveries and month closing on small made-up rows and the test tables."""

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tripflow.operators.geo import route_distance_matrix
from tripflow.operators.tracking import reported_twice
from tripflow.plans import batch, queries, training
from tripflow.workspace import lakehouse

T0 = dt.datetime(2024, 1, 31, 23, 58)


def reports(seed, n=500):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        begun = T0 + dt.timedelta(seconds=rng.randint(0, 2500), microseconds=rng.choice([0, 0, 500_000]))
        ended = begun + dt.timedelta(seconds=rng.choice([300, 330, 400, 3000]))
        out.append((rng.choice(["yellow", "green"]), rng.randint(1, 2), rng.randint(3, 4), begun, ended, rng.choice([10.0, 10.5, 10.51, 11.0, 30.1])))
    return out + out[:20] + [out[0]] * 5


def plain_groups(rows):
    """All pairs compared, and groups joined until nothing changes."""
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a[:3] == b[:3] and abs((a[3] - b[3]).total_seconds()) <= 60 and abs((a[4] - b[4]).total_seconds()) <= 60 and abs(round(a[5] * 100) - round(b[5] * 100)) <= 50:
                root[max(find(i), find(j))] = min(find(i), find(j))
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(rows[i])
    return Counter((*g[0][:3], min(r[3] for r in g), len(g), round(sum(r[5] for r in g), 2), max(r[5] for r in g)) for g in groups.values() if len(g) > 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_of_one_trip_are_grouped_as_by_comparing_all_pairs(spark, seed):
    rows = reports(seed)
    schema = "fleet string, PULocationID int, DOLocationID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, fare_amount double"
    got = reported_twice(spark.createDataFrame(rows, schema)).collect()
    assert Counter((*r[:5], round(r["total_fare"], 2), r["max_fare"]) for r in got) == plain_groups(rows)
    assert reported_twice(spark.createDataFrame([], schema)).count() == 0


def test_forecast_beats_the_recent_mean_and_counts_every_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    silver = queries._silver(spark, data_dir)
    rows = queries.zone_demand_forecast(spark, data_dir).persist()
    earlier = silver.filter("pickup_datetime < '2024-03-01'")
    assert rows.count() == 744 * earlier.select("PULocationID").distinct().count()
    assert rows.filter("forecast is null or forecast < 0").count() == 0
    march = silver.filter("pickup_datetime >= '2024-03-01' and pickup_datetime < '2024-04-01'")
    assert rows.agg(F.sum("actual")).first()[0] == march.join(earlier.select("PULocationID").distinct(), "PULocationID", "left_semi").count()
    mean = earlier.filter("pickup_datetime >= '2024-01-01'").groupBy("PULocationID").agg((F.count("*") / (60 * 24)).alias("mean"))
    errors = rows.join(mean, "PULocationID", "left").fillna(0.0, ["mean"]).agg(F.sum(F.expr("pow(forecast - actual, 2)")), F.sum(F.expr("pow(mean - actual, 2)"))).first()
    assert errors[0] < errors[1]
    rows.unpersist()


def test_backtest_fits_on_earlier_months_only(spark, data_root):
    silver = queries._silver(spark, f"{data_root}/sf0.001")
    rows = sorted(training.backtest(silver).collect())
    counts = {r["month"]: r["count"] for r in batch.training_table(batch.trip_features(silver), "month").groupBy("month").count().collect()}
    assert [(r["month"], r["label"], r["n_train"], r["n_test"]) for r in rows] == [
        (m, label, sum(n for other, n in counts.items() if other < m), counts[m]) for m in sorted(counts)[1:] for label in ("duration_min", "fare_amount")
    ]
    assert all(r["mae"] <= r["rmse"] for r in rows)


def test_distance_matrix_joins_known_routes(spark):
    rng = random.Random(4)
    zones = list(range(1, 26))
    known = {(a, b): round(rng.uniform(0.5, 20), 2) for a, b in zip(zones, zones[1:18], strict=False)} | {(a, b): 3.0 + a for a, b in zip(rng.choices(zones[:20], k=25), rng.choices(zones[:20], k=25), strict=True) if a != b}
    best = dict(known)
    for via in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), 1e9), best[a, via] + best[via, b])
    routes = spark.createDataFrame([(*k, v) for k, v in known.items()] + [(1, 0, 0.1), (0, 25, 0.1)], "PULocationID int, DOLocationID int, dist_media_miles double")
    got = {(r[0], r[1]): (round(r[2], 6), r[3]) for r in route_distance_matrix(spark.createDataFrame([(z,) for z in zones], "LocationID int"), routes).collect()}
    assert got == {(a, b): (known[a, b], "known") if (a, b) in known else (round(best[a, b], 6), "chained") if (a, b) in best else (5.0, "default") for a in zones for b in zones if a != b}
