"""What-if fare questions, answered for a whole table of requests at once.

A request names an origin and a destination zone, an hour, a weekday, a
month and a fleet. Zone names are resolved against the zone dimension,
distances come from the route table, and the fare and duration models score
every scenario in one distributed pass. Each request's rows stay keyed by
``request_id``; per-request windows and aggregates cover at most a few
hundred rows (24 hours, 7 days or one row per zone), so no group grows
with the data.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_FLOORS, DEFAULT_ROUTES, Floors, RouteParams
from tripflow.functions.columns import floor_at, miles_to_km, ratio_or_zero, trimmed_lower, weekend_flag
from tripflow.operators.models import predict
from tripflow.operators.quality import MISSING_TEXT, distinct_boroughs, quarantine_reasons

# Shown in place of a borough that is missing or unknown.
MISSING_BOROUGH = "–"

# Weekdays Monday first, as Spark day numbers (1 = Sunday).
WEEK_FROM_MONDAY = (2, 3, 4, 5, 6, 7, 1)

SCENARIO_COLUMNS = (
    "request_id",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "hour",
    "day_of_week",
    "month_num",
    "is_weekend",
    "fleet_int",
)


# What a search for destinations depends on.
QUESTION_COLUMNS = ("PULocationID", "hour", "day_of_week", "month_num", "is_weekend", "fleet_int", "borough_filter")


def zone_name_index(zones: DataFrame) -> DataFrame:
    """One row per zone name: the highest id holding it and the borough of the lowest.

    The text ``N/A`` counts as a missing name and is left out.
    """
    z = F.col("Zone")
    return (
        zones.filter(z.isNotNull() & (z != F.lit(MISSING_TEXT)))
        .groupBy("Zone")
        .agg(F.max("LocationID").alias("zone_id"), F.min_by("Borough", "LocationID").alias("zone_borough"))
    )


def _display_borough(c: Column) -> Column:
    return F.when(c.isNull() | (c == F.lit(MISSING_TEXT)), F.lit(MISSING_BOROUGH)).otherwise(c)


def resolve_request_zones(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``PULocationID``/``PUBorough`` from the origin name and ``DOLocationID``/``DOBorough`` from the destination.

    Names match exactly (nothing trimmed). An unmatched or null name gives a
    null id and the borough ``–``. Two broadcast left joins on the name index.
    """
    idx = zone_name_index(zones)
    origin = idx.select(
        F.col("Zone").alias("origin_zone"), F.col("zone_id").alias("PULocationID"), F.col("zone_borough").alias("_pub")
    )
    dest = idx.select(
        F.col("Zone").alias("destination_zone"),
        F.col("zone_id").alias("DOLocationID"),
        F.col("zone_borough").alias("_dob"),
    )
    return (
        requests.join(origin, "origin_zone", "left")
        .join(dest, "destination_zone", "left")
        .withColumn("PUBorough", _display_borough(F.col("_pub")))
        .withColumn("DOBorough", _display_borough(F.col("_dob")))
        .drop("_pub", "_dob")
    )


def validate_requests(resolved: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed checks in order; empty when valid), ``fleet_int`` and ``is_weekend``.

    A borough filter must equal a borough of the dimension exactly; a null
    filter means every borough. Null fails every other check.
    """
    boroughs = distinct_boroughs(zones).select(F.col("Borough").alias("borough_filter"), F.lit(True).alias("_bf_ok"))
    df = resolved.join(boroughs, "borough_filter", "left")
    fleet = trimmed_lower("fleet")

    def ok(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    checks = [
        ("unknown_origin", ok(F.col("PULocationID").isNotNull())),
        ("unknown_destination", ok(F.col("DOLocationID").isNotNull())),
        ("bad_hour", ok(F.col("hour").between(0, 23))),
        ("bad_day", ok(F.col("day_of_week").between(1, 7))),
        ("bad_month", ok(F.col("month_num").between(1, 12))),
        ("bad_fleet", ok(fleet.isin("yellow", "green"))),
        ("bad_borough_filter", F.col("borough_filter").isNull() | F.col("_bf_ok").isNotNull()),
    ]
    return (
        df.withColumn("reasons", quarantine_reasons(checks))
        .withColumn("fleet_int", F.when(fleet == F.lit("yellow"), 1).when(fleet == F.lit("green"), 0).cast("int"))
        .withColumn("is_weekend", weekend_flag("day_of_week"))
        .drop("_bf_ok")
    )


def invalid_requests(checked: DataFrame) -> DataFrame:
    """Requests that cannot be answered, with every reason."""
    return checked.filter(F.size("reasons") > 0).select("request_id", "reasons")


def valid_requests(checked: DataFrame) -> DataFrame:
    """Requests that pass every check."""
    return checked.filter(F.size("reasons") == 0).drop("reasons")


def spread_by_request(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition requests by ``request_id`` before they are expanded into scenarios.

    Each request becomes 7, 24 or a few hundred scored rows, so the
    expansion must not inherit the partitioning of a small request file.
    An explicit partition count keeps adaptive execution from merging the
    (small) request shuffle back into one task, and the later per-request
    windows and aggregations reuse this partitioning without another shuffle.
    """
    spark = df.sparkSession
    if partitions is None:
        conf = spark.conf.get("spark.sql.shuffle.partitions")
        configured = int(conf) if conf and conf.isdigit() else 0
        partitions = max(configured, spark.sparkContext.defaultParallelism)
    return df.repartition(partitions, "request_id")


def _route_lookup(routes: DataFrame) -> DataFrame:
    return routes.select("PULocationID", "DOLocationID", F.col("dist_media_miles").alias("_route_miles"))


def with_route_distance(df: DataFrame, routes: DataFrame, params: RouteParams = DEFAULT_ROUTES) -> DataFrame:
    """Add ``trip_distance`` from the route table, else the fallback miles with ``dist_est`` true, and ``dist_km``."""
    return (
        df.join(_route_lookup(routes), ["PULocationID", "DOLocationID"], "left")
        .withColumn("dist_est", F.col("_route_miles").isNull())
        .withColumn("trip_distance", F.coalesce(F.col("_route_miles"), F.lit(params.fallback_miles)))
        .withColumn("dist_km", miles_to_km("trip_distance"))
        .drop("_route_miles")
    )


def destination_candidates(
    valid: DataFrame, zones: DataFrame, routes: DataFrame, params: RouteParams = DEFAULT_ROUTES
) -> DataFrame:
    """Pair each valid request with every zone but its origin, within its borough filter if any.

    The zone table is listed twice, once keyed by its borough and once with
    a null key, so one broadcast hash join on ``borough_filter <=> scope``
    yields every zone for an unfiltered request and the borough's zones
    for a filtered one, without a nested-loop join.
    """
    z = zones.select(F.col("LocationID").alias("DOLocationID"), "Zone", "Borough")
    scoped = z.withColumn("_scope", F.col("Borough")).unionByName(
        z.withColumn("_scope", F.lit(None).cast("string"))
    )
    req = valid.drop("DOLocationID", "DOBorough", "trip_distance", "dist_est", "dist_km")
    # Two rows per zone: the zones are sent to the requests, which keep their partitioning.
    pairs = req.join(
        F.broadcast(scoped), req["borough_filter"].eqNullSafe(scoped["_scope"]), "inner"
    ).filter(F.col("DOLocationID") != F.col("PULocationID"))
    return with_route_distance(pairs.drop("_scope"), routes, params)


def distinct_questions(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The different destination searches among the requests, and which request asks which (``question_id``).

    A search depends on the origin, hour, weekday, month, fleet and borough
    filter alone. However many requests there are, these have a limited number of
    combinations, each of which needs to be scored only once. A question has the
    lowest ``request_id`` that asks it.
    """
    questions = valid.groupBy(*QUESTION_COLUMNS).agg(F.min("request_id").alias("request_id"))
    keys = questions.select(F.col("request_id").alias("question_id"), *[F.col(c).alias(f"_{c}") for c in QUESTION_COLUMNS])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in QUESTION_COLUMNS])
    return questions, valid.join(keys, same).select("request_id", "question_id")


def scenarios(requests_with_distance: DataFrame) -> DataFrame:
    """The eight model features of each request, keyed by ``request_id``."""
    return requests_with_distance.select(*SCENARIO_COLUMNS)


def score_scenarios(
    df: DataFrame, fare_model: Transformer, duration_model: Transformer | None, floors: Floors = DEFAULT_FLOORS
) -> DataFrame:
    """Add floored ``pred_fare`` and, with a duration model, floored ``pred_duration``."""
    out = predict(df, fare_model, "fare_amount", "pred_fare").withColumn(
        "pred_fare", floor_at("pred_fare", floors.fare_usd)
    )
    if duration_model is not None:
        out = predict(out, duration_model, "duration_min", "pred_duration").withColumn(
            "pred_duration", floor_at("pred_duration", floors.duration_min)
        )
    return out


def hourly_scenarios(scen: DataFrame) -> DataFrame:
    """Each scenario at hours 0-23, keeping the requested hour as ``req_hour``."""
    return scen.withColumn("req_hour", F.col("hour")).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))


def weekday_scenarios(scen: DataFrame) -> DataFrame:
    """Each scenario on every weekday at its own hour; ``day_order`` 1 = Monday .. 7 = Sunday."""
    days = F.array(*[F.lit(d) for d in WEEK_FROM_MONDAY])
    out = scen.drop("day_of_week", "is_weekend").select("*", F.posexplode(days).alias("_pos", "day_of_week"))
    return (
        out.withColumn("day_order", (F.col("_pos") + 1).cast("int"))
        .withColumn("is_weekend", F.col("day_order").isin(6, 7).cast("int"))
        .drop("_pos")
    )


def hourly_sweep(scen: DataFrame, fare_model: Transformer, duration_model: Transformer) -> DataFrame:
    """Predicted fare and duration of each scenario at every hour of the day."""
    return score_scenarios(hourly_scenarios(scen), fare_model, duration_model)


def weekday_sweep(scen: DataFrame, fare_model: Transformer, duration_model: Transformer) -> DataFrame:
    """Predicted fare and duration of each scenario on every weekday."""
    return score_scenarios(weekday_scenarios(scen), fare_model, duration_model)


def daily_quotes(sweep: DataFrame, keys=("request_id",)) -> DataFrame:
    """Per request, the quote at its own hour and the mean over all 24 hours, in one aggregation.

    The 24 rows of a request come from one input row, so partial
    aggregation folds them before the shuffle.
    """
    own = F.col("hour") == F.col("req_hour")
    return sweep.groupBy(*keys).agg(
        F.max(F.when(own, F.col("pred_fare"))).alias("fare"),
        F.max(F.when(own, F.col("pred_duration"))).alias("duration_min"),
        F.avg("pred_fare").alias("ref_fare"),
        F.avg("pred_duration").alias("ref_duration"),
    )


def trip_quote(quotes: DataFrame) -> DataFrame:
    """Add ``usd_per_km`` and ``speed_kmh``, each 0.0 unless its divisor is positive."""
    return quotes.withColumn("usd_per_km", ratio_or_zero("fare", "dist_km")).withColumn(
        "speed_kmh", ratio_or_zero("dist_km", F.col("duration_min") / 60)
    )


def signal(diff: Column, ref: Column, lower_better: bool = True) -> Column:
    """``neutral`` for a change under 1% of the daily mean ``ref`` (at least 0.01); otherwise ``good`` or ``bad``.

    With ``lower_better`` a decrease is good and an increase bad; without it
    the labels swap.
    """
    neutral = F.abs(diff) < F.lit(0.01) * F.greatest(F.abs(ref), F.lit(0.01))
    down, up = ("good", "bad") if lower_better else ("bad", "good")
    return F.when(neutral, F.lit("neutral")).when(diff < 0, F.lit(down)).when(diff > 0, F.lit(up))


def compare_with_daily_average(quotes: DataFrame) -> DataFrame:
    """Two rows per request (fare, duration): value, daily mean, difference, percentage and signal."""
    rows = F.array(
        F.struct(F.lit("fare").alias("measure"), F.col("fare").alias("value"), F.col("ref_fare").alias("ref")),
        F.struct(
            F.lit("duration").alias("measure"), F.col("duration_min").alias("value"), F.col("ref_duration").alias("ref")
        ),
    )
    out = quotes.select("request_id", F.inline(rows)).withColumn("diff", F.col("value") - F.col("ref"))
    return out.withColumn("pct", F.try_divide(F.col("diff"), F.col("ref")) * 100).withColumn(
        "signal", signal(F.col("diff"), F.col("ref"))
    )


def rank_destinations(
    candidates: DataFrame, fare_model: Transformer, k: int = 5, floors: Floors = DEFAULT_FLOORS
) -> DataFrame:
    """The k cheapest and k priciest candidates of each request by floored, rounded fare.

    Ties go to the lower zone id in both lists. Each request's window holds
    one row per candidate zone, at most the size of the zone dimension.
    """
    scored = score_scenarios(candidates, fare_model, None, floors).withColumn(
        "fare", F.round("pred_fare", 2)
    ).withColumn("dist_mi", F.round("trip_distance", 2))
    by_req = Window.partitionBy("request_id")
    cheap = by_req.orderBy(F.col("fare").asc(), F.col("DOLocationID").asc())
    dear = by_req.orderBy(F.col("fare").desc(), F.col("DOLocationID").asc())
    ranked = scored.withColumn("_rc", F.row_number().over(cheap)).withColumn("_rp", F.row_number().over(dear))
    ranked = ranked.filter((F.col("_rc") <= k) | (F.col("_rp") <= k))
    lists = F.filter(
        F.array(
            F.struct(F.lit("cheapest").alias("list"), F.col("_rc").alias("rank")),
            F.struct(F.lit("priciest").alias("list"), F.col("_rp").alias("rank")),
        ),
        lambda x: x["rank"] <= k,
    )
    return ranked.select(
        "request_id", F.inline(lists), "DOLocationID", "Zone", "Borough", "dist_mi", "fare"
    ).withColumn("rank", F.col("rank").cast("int"))


def cheapest_times(hourly: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per request, the hour and the weekday with the lowest predicted fare (ties to the earlier one).

    Both sweeps are unioned and folded by one aggregation on ``request_id``.
    """
    h = hourly.select(
        "request_id",
        F.struct("pred_fare", "hour").alias("_h"),
        F.lit(None).cast("struct<pred_fare:double,day_order:int,day_of_week:int>").alias("_d"),
    )
    d = weekly.select(
        "request_id",
        F.lit(None).cast("struct<pred_fare:double,hour:int>").alias("_h"),
        F.struct("pred_fare", "day_order", "day_of_week").alias("_d"),
    )
    best = h.unionByName(d).groupBy("request_id").agg(F.min("_h").alias("_h"), F.min("_d").alias("_d"))
    return best.select(
        "request_id",
        F.col("_h.hour").alias("cheapest_hour"),
        F.col("_h.pred_fare").alias("cheapest_hour_fare"),
        F.col("_d.day_of_week").alias("cheapest_day_of_week"),
        F.col("_d.pred_fare").alias("cheapest_day_fare"),
    )
