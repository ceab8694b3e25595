"""What-if operators with a fixed scoring formula standing in for the trees."""

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from tripflow.operators import whatif
from tripflow.operators.models import score_trips

ZONES = "LocationID int, Borough string, Zone string, service_zone string"
REQ = (
    "request_id bigint, origin_zone string, destination_zone string, hour int, day_of_week int, "
    "month_num int, fleet string, borough_filter string"
)

FARE_SQL = (
    "SELECT *, 2.5 * trip_distance + 0.05 * hour + 0.1 * day_of_week + 0.75 * is_weekend "
    "+ 0.5 * fleet_int AS pred__fare_amount FROM __THIS__"
)
DURATION_SQL = "SELECT *, 2.75 * trip_distance + 0.125 * hour - 1.5 * is_weekend AS pred__duration_min FROM __THIS__"


@pytest.fixture(scope="module")
def models(spark):
    """Fixed formulas standing in for the fare and duration trees."""
    return SQLTransformer(statement=FARE_SQL), SQLTransformer(statement=DURATION_SQL)


@pytest.fixture(scope="module")
def zones(spark):
    # Made-up zone dimension with a repeated name, a placeholder and a one-zone borough.
    return spark.createDataFrame(
        [
            (1, "East", "Harbor", "Boro Zone"),
            (2, "West", "Harbor", "Boro Zone"),
            (3, "East", "Mill", "Boro Zone"),
            (4, "Solo", "Lone Pier", "Boro Zone"),
            (5, "N/A", "Outside", "N/A"),
            (6, "Unknown", "N/A", "N/A"),
        ],
        ZONES,
    )


@pytest.fixture(scope="module")
def routes(spark):
    return spark.createDataFrame(
        [(2, 3, 4.0, 12.0, 10.0, 5)],
        "PULocationID int, DOLocationID int, dist_media_miles double, fare_media double, duration_media_min double, n_trips long",
    )


@pytest.fixture(scope="module")
def requests(spark):
    # Made-up requests: valid ones and one of each kind of fault.
    return spark.createDataFrame(
        [
            (1, "Harbor", "Mill", 8, 2, 1, "yellow", None),
            (2, "Mill", "Lone Pier", 23, 7, 5, " Green ", "Solo"),
            (3, "harbor", "Mill", 24, 0, 13, "Blue", "east"),
            (4, "N/A", None, None, 1, 1, None, None),
            (5, "Outside", "Harbor", 3, 1, 1, "yellow", None),
        ],
        REQ,
    )


def checked(requests, zones):
    return whatif.validate_requests(whatif.resolve_request_zones(requests, zones), zones)


def test_repeated_name_takes_highest_id_and_lowest_ids_borough(requests, zones):
    rows = {r["request_id"]: r for r in whatif.resolve_request_zones(requests, zones).collect()}
    assert rows[1]["PULocationID"] == 2 and rows[1]["PUBorough"] == "East"
    assert rows[3]["PULocationID"] is None and rows[3]["PUBorough"] == "–"
    assert rows[4]["PULocationID"] is None and rows[4]["DOBorough"] == "–"
    assert rows[5]["PULocationID"] == 5 and rows[5]["PUBorough"] == "–"


def test_invalid_requests_list_every_reason_in_order(requests, zones):
    bad = {r["request_id"]: r["reasons"] for r in whatif.invalid_requests(checked(requests, zones)).collect()}
    assert set(bad) == {3, 4}
    assert bad[3] == ["unknown_origin", "bad_hour", "bad_day", "bad_month", "bad_fleet", "bad_borough_filter"]
    assert bad[4] == ["unknown_origin", "unknown_destination", "bad_hour", "bad_fleet"]
    ok = {r["request_id"]: r["fleet_int"] for r in whatif.valid_requests(checked(requests, zones)).collect()}
    assert ok == {1: 1, 2: 0, 5: 1}


def test_route_distance_falls_back_to_five_miles(requests, zones, routes):
    out = {r["request_id"]: r for r in whatif.with_route_distance(whatif.valid_requests(checked(requests, zones)), routes).collect()}
    assert out[1]["trip_distance"] == 4.0 and out[1]["dist_est"] is False
    assert out[2]["trip_distance"] == 5.0 and out[2]["dist_est"] is True
    assert abs(out[2]["dist_km"] - 5 * 1.60934) < 1e-12


def test_candidates_respect_borough_filter_and_skip_origin(requests, zones, routes):
    cands = whatif.destination_candidates(whatif.valid_requests(checked(requests, zones)), zones, routes)
    by_req = {}
    for r in cands.collect():
        by_req.setdefault(r["request_id"], set()).add(r["DOLocationID"])
    assert by_req[1] == {1, 3, 4, 5, 6}
    assert by_req[2] == {4}


def test_sweeps_cover_every_hour_and_weekday(requests, zones, routes, models):
    FARE, DURATION = models
    req = whatif.with_route_distance(whatif.valid_requests(checked(requests, zones)), routes)
    scen = whatif.scenarios(req)
    hourly = whatif.hourly_sweep(scen, FARE, DURATION)
    counts = {r["request_id"]: r["n"] for r in hourly.groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    assert set(counts.values()) == {24}
    assert hourly.filter((F.col("pred_fare") < 3.0) | (F.col("pred_duration") < 1.0)).count() == 0
    weekly = whatif.weekday_sweep(scen, FARE, DURATION).filter(F.col("request_id") == 1).orderBy("day_order").collect()
    assert [r["day_of_week"] for r in weekly] == [2, 3, 4, 5, 6, 7, 1]
    assert [r["is_weekend"] for r in weekly] == [0, 0, 0, 0, 0, 1, 1]
    best = whatif.cheapest_times(
        whatif.score_scenarios(whatif.hourly_scenarios(scen), FARE, None),
        whatif.score_scenarios(whatif.weekday_scenarios(scen), FARE, None),
    )
    quotes = whatif.daily_quotes(whatif.hourly_sweep(scen, FARE, DURATION))
    joined = best.join(quotes, "request_id").collect()
    assert all(r["cheapest_hour_fare"] <= r["fare"] + 1e-12 for r in joined)
    assert all(r["cheapest_hour"] == 0 for r in joined)


def test_signal_against_daily_mean(spark):
    quotes = spark.createDataFrame(
        [(1, 100.5, 100.0, 100.0, 100.0), (2, 102.0, 98.0, 100.0, 100.0)],
        "request_id bigint, fare double, duration_min double, ref_fare double, ref_duration double",
    )
    got = {(r["request_id"], r["measure"]): r["signal"] for r in whatif.compare_with_daily_average(quotes).collect()}
    assert got == {(1, "fare"): "neutral", (1, "duration"): "neutral", (2, "fare"): "bad", (2, "duration"): "good"}


def test_rankings_break_ties_by_zone_and_overlap(requests, zones, routes):
    flat = SQLTransformer(statement="SELECT *, 10.0 AS pred__fare_amount FROM __THIS__")
    cands = whatif.destination_candidates(whatif.valid_requests(checked(requests, zones)), zones, routes)
    rows = whatif.rank_destinations(cands, flat).collect()
    r1 = sorted((r["list"], r["rank"], r["DOLocationID"]) for r in rows if r["request_id"] == 1)
    assert [x for x in r1 if x[0] == "cheapest"] == [("cheapest", i + 1, z) for i, z in enumerate([1, 3, 4, 5, 6])]
    assert [x for x in r1 if x[0] == "priciest"] == [("priciest", i + 1, z) for i, z in enumerate([1, 3, 4, 5, 6])]
    r2 = sorted((r["list"], r["DOLocationID"]) for r in rows if r["request_id"] == 2)
    assert r2 == [("cheapest", 4), ("priciest", 4)]


def test_a_repeated_destination_search_is_one_question_and_answered_for_every_request(requests, zones, routes, models):
    valid = whatif.valid_requests(whatif.validate_requests(whatif.resolve_request_zones(requests, zones), zones)).persist()
    many = valid.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(9)))).withColumn("request_id", F.col("request_id") + 1000 * F.col("copy")).drop("copy")
    questions, asked = whatif.distinct_questions(many)
    assert questions.count() == valid.count() and asked.count() == 10 * valid.count()
    ranked = whatif.rank_destinations(whatif.destination_candidates(questions, zones, routes), models[0])
    answers = asked.join(ranked.withColumnRenamed("request_id", "question_id"), "question_id").drop("question_id")
    one_by_one = whatif.rank_destinations(whatif.destination_candidates(many, zones, routes), models[0])
    assert sorted(answers.select(*one_by_one.columns).collect()) == sorted(one_by_one.collect())


def test_floors_apply_but_null_stays_null(spark):
    raw = SQLTransformer(
        statement="SELECT *, CASE WHEN k = 1 THEN 2.0 ELSE NULL END AS pred__fare_amount, "
        "-1.0 AS pred__duration_min FROM __THIS__"
    )
    df = spark.createDataFrame([(1,), (2,)], "k int")
    got = {r["k"]: (r["pred_fare"], r["pred_duration"]) for r in score_trips(df, raw, raw).collect()}
    assert got == {1: (3.0, 1.0), 2: (None, 1.0)}
