"""Queries without reference SQL, checked against brute force and their laws on the test tables."""

import bisect
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripflow.plans import queries
from tripflow.plans.refresh import full_refresh
from tripflow.workspace import lakehouse


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/odd"


def rank_ok(sorted_values, value, q, n, tol):
    """Some 1-based rank r of ``value`` in the sorted list satisfies |r - q n| <= tol."""
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(round(target), lo), hi)
    return abs(nearest - target) <= tol


def test_route_quantiles_are_within_rank_error(spark, data_dir):
    silver = queries._silver(spark, data_dir).select("PULocationID", "DOLocationID", "fare_amount", "duration_min")
    groups = defaultdict(lambda: ([], []))
    for r in silver.collect():
        g = groups[(r[0], r[1])]
        g[0].append(r[2])
        g[1].append(r[3])
    got = queries.approx_route_fare_quantiles(spark, data_dir).collect()
    assert {(r["PULocationID"], r["DOLocationID"]) for r in got} == {k for k, v in groups.items() if len(v[0]) >= 5}
    for r in got:
        fares, durs = (sorted(x) for x in groups[(r["PULocationID"], r["DOLocationID"])])
        n = len(fares)
        assert r["n_trips"] == n
        tol = 0.01 * n + 1
        assert rank_ok(fares, r["fare_p50"], 0.5, n, tol) and rank_ok(fares, r["fare_p90"], 0.9, n, tol)
        assert rank_ok(durs, r["duration_p50"], 0.5, n, tol) and rank_ok(durs, r["duration_p90"], 0.9, n, tol)


def test_fleet_deciles_are_within_rank_error(spark, data_dir):
    silver = queries._silver(spark, data_dir)
    got = queries.approx_fleet_deciles(spark, data_dir).collect()
    assert len(got) == 2 * 3 * 9
    for fleet in ("yellow", "green"):
        rows = silver.filter(F.col("fleet") == fleet)
        for measure in ("fare_amount", "duration_min", "trip_distance"):
            values = sorted(r[0] for r in rows.select(measure).collect())
            n = len(values)
            mine = sorted((r["decile"], r["value"]) for r in got if r["fleet"] == fleet and r["measure"] == measure)
            assert [v for _, v in mine] == sorted(v for _, v in mine)
            for d, v in mine:
                assert rank_ok(values, v, d / 10, n, 0.001 * n + 1)


def test_whatif_laws_with_trained_models(spark, data_dir):
    valid = {r["request_id"] for r in queries.request_route_distance(spark, data_dir).collect()}
    hourly = queries.hourly_fare_sweep(spark, data_dir)
    per = {r["request_id"]: r["n"] for r in hourly.groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    assert set(per) == valid and set(per.values()) == {24}
    assert hourly.filter((F.col("pred_fare") < 3.0) | (F.col("pred_duration") < 1.0)).count() == 0
    quote = {r["request_id"]: r for r in queries.trip_quote(spark, data_dir).collect()}
    best = queries.best_time_to_travel(spark, data_dir).collect()
    assert {r["request_id"] for r in best} == valid
    for r in best:
        assert 3.0 <= r["cheapest_hour_fare"] <= quote[r["request_id"]]["fare"] + 1e-9
        assert 3.0 <= r["cheapest_day_fare"] <= quote[r["request_id"]]["fare"] + 1e-9
    compared = queries.quote_vs_daily_average(spark, data_dir)
    assert compared.count() == 2 * len(valid)
    assert compared.filter(~F.col("signal").isin("good", "bad", "neutral")).count() == 0
    whole = queries.route_whatif_quotes(spark, data_dir)
    assert whole.count() == len(valid)
    ranks = queries.destination_rankings(spark, data_dir)
    assert ranks.filter((F.col("rank") < 1) | (F.col("rank") > 5) | (F.col("fare") < 3.0)).count() == 0
    assert ranks.groupBy("request_id", "list", "rank").count().filter("count > 1").count() == 0


def test_full_refresh_stops_at_the_first_failure(spark):
    empty = tempfile.mkdtemp(prefix="tripflow-no-inputs-")
    rows = full_refresh(spark, lakehouse(spark, empty)).orderBy("stage_order").collect()
    assert [r["status"] for r in rows] == ["failed", "skipped", "skipped"]
    assert rows[0]["detail"]


def test_feature_importances_sum_to_one_per_label(spark, data_dir):
    rows = queries.model_feature_importance(spark, data_dir).collect()
    assert len(rows) == 16
    for label in ("fare_amount", "duration_min"):
        mine = sorted((r["rank"], r["importance"]) for r in rows if r["label"] == label)
        assert [k for k, _ in mine] == list(range(1, 9))
        assert abs(sum(w for _, w in mine) - 1.0) < 1e-9 and all(w >= 0 for _, w in mine)
        assert [w for _, w in mine] == sorted((w for _, w in mine), reverse=True)
