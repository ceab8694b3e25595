"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states what one query returns over the raw input tables,
registered as views under their own names (``yellow_trips``,
``green_trips``, ``datasets``, ``zone_lookup``, ``zone_points``,
``quote_requests``). They are independent restatements used to test the
Spark plans, not part of them. DuckDB numbers weekdays from 0 = Sunday, so
``dayofweek`` is shifted by one to match Spark's 1 = Sunday.
"""

from __future__ import annotations

from tripflow.sources.schemas import YELLOW_SCHEMA

# Both fleets' listed datasets in one schema, with duration from whole seconds.
_RAW = """
raw AS (
    SELECT 'yellow' AS fleet, y.file_month AS month, CAST(y.VendorID AS INTEGER) AS VendorID,
           y.tpep_pickup_datetime AS pickup_datetime, y.tpep_dropoff_datetime AS dropoff_datetime,
           CAST(y.PULocationID AS INTEGER) AS PULocationID, CAST(y.DOLocationID AS INTEGER) AS DOLocationID,
           CAST(y.trip_distance AS DOUBLE) AS trip_distance, CAST(y.fare_amount AS DOUBLE) AS fare_amount,
           CAST(y.total_amount AS DOUBLE) AS total_amount, CAST(y.passenger_count AS DOUBLE) AS passenger_count,
           TRY_CAST(y.payment_type AS INTEGER) AS payment_type,
           (floor(epoch_us(y.tpep_dropoff_datetime) / 1e6) - floor(epoch_us(y.tpep_pickup_datetime) / 1e6)) / 60.0
               AS duration_min
    FROM yellow_trips y
    WHERE y.file_month IN (SELECT month FROM datasets WHERE fleet = 'yellow')
    UNION ALL
    SELECT 'green', g.file_month, CAST(g.VendorID AS INTEGER),
           g.lpep_pickup_datetime, g.lpep_dropoff_datetime,
           CAST(g.PULocationID AS INTEGER), CAST(g.DOLocationID AS INTEGER),
           CAST(g.trip_distance AS DOUBLE), CAST(g.fare_amount AS DOUBLE),
           CAST(g.total_amount AS DOUBLE), CAST(g.passenger_count AS DOUBLE),
           TRY_CAST(g.payment_type AS INTEGER),
           (floor(epoch_us(g.lpep_dropoff_datetime) / 1e6) - floor(epoch_us(g.lpep_pickup_datetime) / 1e6)) / 60.0
    FROM green_trips g
    WHERE g.file_month IN (SELECT month FROM datasets WHERE fleet = 'green')
)"""

# One flag per cleaning rule; true means the row passes it.
_FLAGS = """
flags AS (
    SELECT *,
        coalesce(trip_distance BETWEEN 0.18 AND 100 AND NOT isnan(trip_distance), false) AS ok_distance,
        coalesce(fare_amount BETWEEN 3 AND 600 AND NOT isnan(fare_amount), false) AS ok_fare,
        coalesce(duration_min BETWEEN 1 AND 300, false) AS ok_duration,
        coalesce(PULocationID <= 263, false) AS ok_pickup_zone,
        coalesce(DOLocationID <= 263, false) AS ok_dropoff_zone,
        coalesce(PULocationID <> DOLocationID, false) AS ok_distinct_zones,
        pickup_datetime IS NOT NULL AS ok_pickup_time,
        dropoff_datetime IS NOT NULL AS ok_dropoff_time,
        coalesce(pickup_datetime < dropoff_datetime, false) AS ok_time_order
    FROM raw
),
checked AS (
    SELECT *, ok_distance AND ok_fare AND ok_duration AND ok_pickup_zone AND ok_dropoff_zone
              AND ok_distinct_zones AND ok_pickup_time AND ok_dropoff_time AND ok_time_order AS is_valid
    FROM flags
)"""

# The rule flags over any CTE named ``raw`` in the normalised schema.
RULE_FLAGS_CTE = _FLAGS

_RAW_COLUMNS = """fleet, month, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
    trip_distance, fare_amount, total_amount, passenger_count, payment_type, duration_min"""

_SILVER = f"""
{_RAW},
{_FLAGS},
silver AS (
    SELECT c.fleet, c.VendorID, c.pickup_datetime, c.dropoff_datetime, c.PULocationID, c.DOLocationID,
           pu.Borough AS PUBorough, dz.Borough AS DOBorough, pu.Zone AS PUZone, dz.Zone AS DOZone,
           c.trip_distance, c.fare_amount, c.total_amount, c.passenger_count, c.payment_type, c.duration_min,
           c.month
    FROM checked c
    LEFT JOIN zone_lookup pu ON c.PULocationID = pu.LocationID
    LEFT JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
    WHERE c.is_valid
)"""

_FEATURES = f"""
{_SILVER},
features AS (
    SELECT *,
        CAST(hour(pickup_datetime) AS INTEGER) AS hour,
        CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
        CAST(month(pickup_datetime) AS INTEGER) AS month_num,
        CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
        CAST(fleet = 'yellow' AS INTEGER) AS fleet_int,
        fare_amount / nullif(trip_distance * 1.60934, 0) AS usd_per_km,
        duration_min / nullif(trip_distance * 1.60934, 0) AS min_per_km
    FROM silver
)"""

_TRAINING = f"""
{_FEATURES},
training AS (
    SELECT PULocationID, DOLocationID, trip_distance, hour, day_of_week, month_num, is_weekend, fleet_int,
           fare_amount, duration_min
    FROM features
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND trip_distance IS NOT NULL
      AND NOT isnan(trip_distance) AND hour IS NOT NULL AND day_of_week IS NOT NULL AND month_num IS NOT NULL
      AND is_weekend IS NOT NULL AND fleet_int IS NOT NULL AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
      AND duration_min IS NOT NULL AND NOT isnan(duration_min)
)"""

_ROUTES = f"""
{_SILVER},
routes AS (
    SELECT PULocationID, DOLocationID, avg(trip_distance) AS dist_media_miles, avg(fare_amount) AS fare_media,
           avg(duration_min) AS duration_media_min, count(*) AS n_trips
    FROM silver
    GROUP BY PULocationID, DOLocationID
    HAVING count(*) >= 5
)"""

# Great-circle miles between two points in degrees, with a capped at 1.
_HAVERSINE_A = """(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
    + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"""


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    raw = _HAVERSINE_A.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)
    a = f"(CASE WHEN {raw} > 1 THEN 1.0 ELSE {raw} END)"
    return f"3958.8 * 2 * atan2(sqrt({a}), sqrt(1 - {a}))"


NORMALIZED_RAW_TRIPS = f"WITH {_RAW} SELECT {_RAW_COLUMNS} FROM raw"

VALID_TRIPS = f"WITH {_RAW}, {_FLAGS} SELECT {_RAW_COLUMNS} FROM checked WHERE is_valid"

BRONZE_TO_SILVER = f"WITH {_SILVER} SELECT * FROM silver"

SILVER_PARTITION_REFRESH = BRONZE_TO_SILVER

CLEANING_METRICS = f"""
WITH {_RAW}, {_FLAGS},
counts AS (SELECT fleet, month, count(*) AS raw_count, count(*) FILTER (WHERE is_valid) AS clean_count
           FROM checked GROUP BY fleet, month)
SELECT d.fleet, d.month, coalesce(c.raw_count, 0) AS raw_count, coalesce(c.clean_count, 0) AS clean_count,
       CASE WHEN coalesce(c.raw_count, 0) > 0
            THEN round((c.raw_count - c.clean_count)::DOUBLE * 100.0 / c.raw_count, 2) ELSE 0.0 END AS removed_pct
FROM datasets d LEFT JOIN counts c ON d.fleet = c.fleet AND d.month = c.month
"""

SILVER_PARTITION_READBACK = f"""
WITH {_SILVER}
SELECT fleet, month, count(*) AS n_rows FROM silver GROUP BY fleet, month
"""

FLEET_MONTH_COUNTS = f"""
WITH {_SILVER}
SELECT fleet, month, count(*) AS n_trips FROM silver GROUP BY fleet, month ORDER BY fleet, month
"""

READ_ZONE_LOOKUP = "SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup"

TRIP_FEATURES = f"""
WITH {_FEATURES}
SELECT fleet, month, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, PUBorough,
       DOBorough, PUZone, DOZone, trip_distance, fare_amount, total_amount, passenger_count, payment_type,
       duration_min, hour, day_of_week, month_num, is_weekend, fleet_int, usd_per_km, min_per_km
FROM features
"""

GOLD_TRAINING_TABLE = f"WITH {_TRAINING} SELECT * FROM training"

STANDARDIZED_FEATURES = f"""
WITH {_TRAINING},
stats AS (
    SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in (
        "PULocationID", "DOLocationID", "trip_distance", "hour", "day_of_week", "month_num", "is_weekend",
        "fleet_int"))}
    FROM training
)
SELECT t.*, {", ".join(
    f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE (t.{c} - m_{c}) / s_{c} END AS z_{c}" for c in (
        "PULocationID", "DOLocationID", "trip_distance", "hour", "day_of_week", "month_num", "is_weekend",
        "fleet_int"))}
FROM training t CROSS JOIN stats
"""

ROUTE_STATS = f"WITH {_ROUTES} SELECT * FROM routes"

HOURLY_KPIS = f"""
WITH {_FEATURES}
SELECT fleet, hour, avg(fare_amount) AS avg_fare, avg(duration_min) AS avg_duration_min,
       avg(trip_distance) AS avg_distance_miles, avg(usd_per_km) AS avg_usd_per_km, count(*) AS n_trips
FROM features GROUP BY fleet, hour ORDER BY fleet, hour
"""

SILVER_TO_GOLD = f"""
WITH {_TRAINING},
routes AS (SELECT PULocationID, DOLocationID FROM silver GROUP BY 1, 2 HAVING count(*) >= 5),
hourly AS (SELECT fleet, hour FROM features GROUP BY 1, 2)
SELECT 'silver' AS table_name, (SELECT count(*) FROM silver) AS row_count
UNION ALL SELECT 'features', (SELECT count(*) FROM training)
UNION ALL SELECT 'dist_media', (SELECT count(*) FROM routes)
UNION ALL SELECT 'agg_hourly', (SELECT count(*) FROM hourly)
"""

ZONE_HOURLY_DEMAND = f"""
WITH {_FEATURES},
counts AS (SELECT PULocationID, hour, count(*) AS pickups FROM features GROUP BY 1, 2)
SELECT PULocationID, hour, pickups, pickups * 1.0 / sum(pickups) OVER (PARTITION BY hour) AS hour_share
FROM counts
"""

ROUTE_HOURLY_STATS = f"""
WITH {_FEATURES}
SELECT PULocationID, DOLocationID, hour, count(*) AS n_trips, avg(fare_amount) AS avg_fare,
       avg(duration_min) AS avg_duration_min
FROM features GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

BOROUGH_FLOW_MATRIX = f"""
WITH {_SILVER}
SELECT PUBorough, DOBorough, count(*) AS n_trips, avg(fare_amount) AS avg_fare,
       avg(duration_min) AS avg_duration_min, avg(trip_distance) AS avg_distance_miles
FROM silver GROUP BY 1, 2
"""

_BALANCE = """
ends AS (SELECT PULocationID AS LocationID, 1 AS pu, 0 AS dn FROM silver
         UNION ALL SELECT DOLocationID, 0, 1 FROM silver),
balance AS (SELECT LocationID, sum(pu) AS pickups, sum(dn) AS dropoffs, sum(pu) - sum(dn) AS net_outflow
            FROM ends GROUP BY LocationID)"""

ZONE_PICKUP_DROPOFF_BALANCE = f"WITH {_SILVER}, {_BALANCE} SELECT * FROM balance"

UNMATCHED_ZONE_TRIPS = f"""
WITH {_SILVER}, {_BALANCE}
SELECT LocationID, pickups, dropoffs FROM balance
WHERE LocationID NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
"""

DAILY_FLEET_KPIS = f"""
WITH {_SILVER}
SELECT fleet, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips, avg(fare_amount) AS avg_fare,
       sum(total_amount) AS total_revenue
FROM silver GROUP BY 1, 2
"""

WEEKDAY_HOUR_KPIS = f"""
WITH {_FEATURES}
SELECT fleet, day_of_week, hour, count(*) AS n_trips, avg(fare_amount) AS avg_fare,
       avg(duration_min) AS avg_duration_min, avg(usd_per_km) AS avg_usd_per_km
FROM features GROUP BY 1, 2, 3
"""

ZONE_PAIR_GREAT_CIRCLE = f"""
SELECT a.LocationID AS from_id, b.LocationID AS to_id,
       {_haversine("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS miles
FROM zone_points a JOIN zone_points b ON a.LocationID <> b.LocationID
"""

TRIP_GREAT_CIRCLE_MILES = f"""
WITH {_SILVER}
SELECT s.fleet, s.month, s.pickup_datetime, s.PULocationID, s.DOLocationID, s.trip_distance,
       {_haversine("p.latitude", "p.longitude", "q.latitude", "q.longitude")} AS great_circle_miles
FROM silver s
LEFT JOIN zone_points p ON s.PULocationID = p.LocationID
LEFT JOIN zone_points q ON s.DOLocationID = q.LocationID
"""

ROUTE_DETOUR_RATIO = f"""
WITH {_ROUTES},
gc AS (
    SELECT r.PULocationID, r.DOLocationID, r.n_trips, r.dist_media_miles,
           {_haversine("p.latitude", "p.longitude", "q.latitude", "q.longitude")} AS great_circle_miles
    FROM routes r
    LEFT JOIN zone_points p ON r.PULocationID = p.LocationID
    LEFT JOIN zone_points q ON r.DOLocationID = q.LocationID
)
SELECT *, dist_media_miles / nullif(great_circle_miles, 0) AS detour_ratio FROM gc
"""

ROUTE_FARE_PER_KM_LEADERS = f"""
WITH {_FEATURES},
routes AS (SELECT PULocationID, DOLocationID, count(*) AS n_trips, avg(usd_per_km) AS avg_usd_per_km
           FROM features GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY avg_usd_per_km DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, n_trips, avg_usd_per_km
FROM routes ORDER BY rank LIMIT 10
"""

PROFILE_TRIP_COLUMNS = f"""
WITH {_SILVER}
SELECT 'fare_amount' AS column_name, count(fare_amount) AS n, avg(fare_amount) AS mean,
       stddev_samp(fare_amount) AS stddev, min(fare_amount) AS min_value, max(fare_amount) AS max_value FROM silver
UNION ALL
SELECT 'duration_min', count(duration_min), avg(duration_min), stddev_samp(duration_min), min(duration_min),
       max(duration_min) FROM silver
UNION ALL
SELECT 'trip_distance', count(trip_distance), avg(trip_distance), stddev_samp(trip_distance), min(trip_distance),
       max(trip_distance) FROM silver
"""

BUSIEST_ROUTES = f"""
WITH {_ROUTES}
SELECT CAST(row_number() OVER (ORDER BY n_trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, n_trips, dist_media_miles, fare_media, duration_media_min
FROM routes ORDER BY rank LIMIT 10
"""

DISTINCT_BOROUGHS = """
SELECT DISTINCT Borough FROM zone_lookup WHERE Borough IS NOT NULL AND Borough <> 'N/A' ORDER BY Borough
"""

_RULES = ("distance", "fare", "duration", "pickup_zone", "dropoff_zone", "distinct_zones", "pickup_time",
          "dropoff_time", "time_order")

RULE_REJECTION_COUNTS = f"""
WITH {_RAW}, {_FLAGS},
counts AS (
    SELECT fleet, month, {", ".join(f"count(*) FILTER (WHERE NOT ok_{r}) AS f_{r}" for r in _RULES)}
    FROM checked GROUP BY fleet, month
),
rules(rule, pos) AS (VALUES {", ".join(f"('{r}', {i})" for i, r in enumerate(_RULES))})
SELECT d.fleet, d.month, rules.rule,
       coalesce(CASE rules.rule {" ".join(f"WHEN '{r}' THEN c.f_{r}" for r in _RULES)} END, 0) AS failed
FROM datasets d CROSS JOIN rules LEFT JOIN counts c ON d.fleet = c.fleet AND d.month = c.month
"""

REJECTED_TRIPS = f"""
WITH {_RAW}, {_FLAGS}
SELECT {_RAW_COLUMNS},
       list_filter([{", ".join(f"CASE WHEN NOT ok_{r} THEN '{r}' END" for r in _RULES)}], lambda x: x IS NOT NULL)
           AS failed_rules
FROM checked WHERE NOT is_valid
"""

MONTH_LABEL_MISMATCH = f"""
WITH {_SILVER}
SELECT fleet, month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_trips
FROM silver WHERE strftime(pickup_datetime, '%Y-%m') <> month GROUP BY 1, 2, 3
"""

DUPLICATE_TRIP_REPORT = """
WITH y AS (SELECT file_month, count(*) AS raw_rows FROM yellow_trips GROUP BY 1),
     yd AS (SELECT file_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY 1),
     g AS (SELECT file_month, count(*) AS raw_rows FROM green_trips GROUP BY 1),
     gd AS (SELECT file_month, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM green_trips) GROUP BY 1),
     counts AS (
        SELECT 'yellow' AS fleet, y.file_month AS month, raw_rows, distinct_rows FROM y JOIN yd USING (file_month)
        UNION ALL
        SELECT 'green', g.file_month, raw_rows, distinct_rows FROM g JOIN gd USING (file_month)
     )
SELECT d.fleet, d.month, coalesce(raw_rows, 0) AS raw_rows, coalesce(distinct_rows, 0) AS distinct_rows,
       coalesce(raw_rows, 0) - coalesce(distinct_rows, 0) AS repeated_rows
FROM datasets d LEFT JOIN counts c ON d.fleet = c.fleet AND d.month = c.month
"""

VENDOR_REJECTION_RATES = f"""
WITH {_RAW}, {_FLAGS}
SELECT fleet, VendorID, count(*) AS raw_count, count(*) FILTER (WHERE is_valid) AS clean_count,
       round((count(*) - count(*) FILTER (WHERE is_valid))::DOUBLE * 100.0 / count(*), 2) AS removed_pct
FROM checked GROUP BY fleet, VendorID
"""

ZONE_NAME_COLLISIONS = """
SELECT Zone, count(DISTINCT LocationID) AS n_ids, min(LocationID) AS min_id, max(LocationID) AS max_id
FROM zone_lookup GROUP BY Zone HAVING count(DISTINCT LocationID) >= 2
"""

ZONE_MONTHLY_REVENUE = f"""
WITH {_SILVER}
SELECT PULocationID, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_trips,
       sum(fare_amount) AS fare_revenue, sum(total_amount) AS total_revenue
FROM silver GROUP BY 1, 2
"""

# Zone names resolve to the highest id and the borough of the lowest; 'N/A' never matches.
_RESOLVED = """
names AS (
    SELECT Zone, max(LocationID) AS zone_id, arg_min(Borough, LocationID) AS zone_borough
    FROM zone_lookup WHERE Zone IS NOT NULL AND Zone <> 'N/A' GROUP BY Zone
),
resolved AS (
    SELECT r.*, o.zone_id AS PULocationID,
           CASE WHEN o.zone_borough IS NULL OR o.zone_borough = 'N/A' THEN '–' ELSE o.zone_borough END AS PUBorough,
           t.zone_id AS DOLocationID,
           CASE WHEN t.zone_borough IS NULL OR t.zone_borough = 'N/A' THEN '–' ELSE t.zone_borough END AS DOBorough
    FROM quote_requests r
    LEFT JOIN names o ON r.origin_zone = o.Zone
    LEFT JOIN names t ON r.destination_zone = t.Zone
),
boroughs AS (SELECT DISTINCT Borough FROM zone_lookup WHERE Borough IS NOT NULL AND Borough <> 'N/A'),
checked_requests AS (
    SELECT r.*,
        list_filter([
            CASE WHEN PULocationID IS NULL THEN 'unknown_origin' END,
            CASE WHEN DOLocationID IS NULL THEN 'unknown_destination' END,
            CASE WHEN NOT coalesce(hour BETWEEN 0 AND 23, false) THEN 'bad_hour' END,
            CASE WHEN NOT coalesce(day_of_week BETWEEN 1 AND 7, false) THEN 'bad_day' END,
            CASE WHEN NOT coalesce(month_num BETWEEN 1 AND 12, false) THEN 'bad_month' END,
            CASE WHEN NOT coalesce(lower(regexp_replace(fleet, '^\\s+|\\s+$', '', 'g')) IN ('yellow', 'green'), false)
                 THEN 'bad_fleet' END,
            CASE WHEN borough_filter IS NOT NULL AND borough_filter NOT IN (SELECT Borough FROM boroughs)
                 THEN 'bad_borough_filter' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM resolved r
),
valid_requests AS (SELECT * FROM checked_requests WHERE len(reasons) = 0)"""

RESOLVE_REQUEST_ZONES = f"""
WITH {_RESOLVED}
SELECT request_id, PULocationID, PUBorough, DOLocationID, DOBorough FROM resolved
"""

INVALID_QUOTE_REQUESTS = f"""
WITH {_RESOLVED}
SELECT request_id, reasons FROM checked_requests WHERE len(reasons) > 0
"""

_REQUEST_DISTANCE = f"""
{_ROUTES},
{_RESOLVED},
distance AS (
    SELECT v.*, coalesce(r.dist_media_miles, 5.0) AS trip_distance, r.dist_media_miles IS NULL AS dist_est,
           coalesce(r.dist_media_miles, 5.0) * 1.60934 AS dist_km
    FROM valid_requests v
    LEFT JOIN routes r ON v.PULocationID = r.PULocationID AND v.DOLocationID = r.DOLocationID
)"""

REQUEST_ROUTE_DISTANCE = f"""
WITH {_REQUEST_DISTANCE}
SELECT request_id, PULocationID, DOLocationID, trip_distance, dist_est, dist_km FROM distance
"""

REQUEST_ROUTE_COVERAGE = f"""
WITH {_REQUEST_DISTANCE}
SELECT PUBorough, count(*) AS n_requests, count(*) FILTER (WHERE dist_est) AS n_fallback,
       round((count(*) FILTER (WHERE dist_est))::DOUBLE * 100.0 / count(*), 2) AS fallback_pct
FROM distance GROUP BY PUBorough
"""

DESTINATION_CANDIDATES = f"""
WITH {_ROUTES}, {_RESOLVED}
SELECT v.request_id, z.LocationID AS DOLocationID, z.Zone, z.Borough,
       coalesce(r.dist_media_miles, 5.0) AS trip_distance, r.dist_media_miles IS NULL AS dist_est
FROM valid_requests v
JOIN zone_lookup z ON z.LocationID <> v.PULocationID
                  AND (v.borough_filter IS NULL OR z.Borough = v.borough_filter)
LEFT JOIN routes r ON v.PULocationID = r.PULocationID AND z.LocationID = r.DOLocationID
"""

ARRIVAL_KPI_DRIFT = f"""
WITH {_SILVER},
arr_raw AS (
    SELECT 'yellow' AS fleet, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           PULocationID, DOLocationID, trip_distance, fare_amount,
           (floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60.0
               AS duration_min
    FROM trip_arrivals
),
arr_valid AS (
    SELECT * FROM arr_raw
    WHERE coalesce(trip_distance BETWEEN 0.18 AND 100 AND NOT isnan(trip_distance), false)
      AND coalesce(fare_amount BETWEEN 3 AND 600 AND NOT isnan(fare_amount), false)
      AND coalesce(duration_min BETWEEN 1 AND 300, false)
      AND coalesce(PULocationID <= 263, false) AND coalesce(DOLocationID <= 263, false)
      AND coalesce(PULocationID <> DOLocationID, false)
      AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND coalesce(pickup_datetime < dropoff_datetime, false)
),
b AS (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n, avg(fare_amount) AS fare,
             avg(duration_min) AS dur FROM silver WHERE fleet = 'yellow' GROUP BY 1),
a AS (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n, avg(fare_amount) AS fare,
             avg(duration_min) AS dur FROM arr_valid GROUP BY 1)
SELECT 'yellow' AS fleet, coalesce(b.hour, a.hour) AS hour, coalesce(b.n, 0) AS batch_trips,
       coalesce(a.n, 0) AS arriving_trips, b.fare AS batch_avg_fare, a.fare AS arriving_avg_fare,
       (a.fare - b.fare) / nullif(b.fare, 0) * 100 AS fare_change_pct,
       b.dur AS batch_avg_duration_min, a.dur AS arriving_avg_duration_min,
       (a.dur - b.dur) / nullif(b.dur, 0) * 100 AS duration_change_pct
FROM b FULL JOIN a ON a.hour = b.hour
"""

FLEET_TRIPS_UNDER_WAY = f"""
WITH {_SILVER},
minutes AS (
    SELECT fleet, dropoff_datetime,
           unnest(generate_series(date_trunc('minute', pickup_datetime + INTERVAL 59999999 MICROSECOND),
                                  dropoff_datetime, INTERVAL 1 MINUTE)) AS minute_start
    FROM silver
)
SELECT fleet, minute_start, count(*) AS n_trips FROM minutes WHERE minute_start < dropoff_datetime
GROUP BY fleet, minute_start
"""

REQUEST_DISTANCE_AS_KNOWN = f"""
WITH {_SILVER}, {_RESOLVED}
SELECT v.request_id, v.PULocationID, v.DOLocationID, count(s.fleet) AS known_trips,
       CASE WHEN count(s.fleet) >= 5 THEN avg(s.trip_distance) ELSE 5.0 END AS trip_distance,
       count(s.fleet) < 5 AS dist_est
FROM valid_requests v
LEFT JOIN silver s ON s.PULocationID = v.PULocationID AND s.DOLocationID = v.DOLocationID
                  AND s.dropoff_datetime <= v.requested_at
GROUP BY v.request_id, v.PULocationID, v.DOLocationID
"""

# Files are compared by the sorted list of their rows.
CLOSE_STREAMED_MONTH = f"""
WITH files AS (
    SELECT arrival_file, md5(string_agg(row_hash, ',' ORDER BY row_hash)) AS content
    FROM (SELECT arrival_file, md5(CAST(row({", ".join(YELLOW_SCHEMA.fieldNames())}) AS VARCHAR)) AS row_hash
          FROM trip_arrivals)
    GROUP BY arrival_file
),
raw AS (
    SELECT 'yellow' AS fleet, '2024-04' AS month, VendorID, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount,
           total_amount, CAST(passenger_count AS DOUBLE) AS passenger_count,
           TRY_CAST(payment_type AS INTEGER) AS payment_type,
           (floor(epoch_us(tpep_dropoff_datetime) / 1e6) - floor(epoch_us(tpep_pickup_datetime) / 1e6)) / 60.0
               AS duration_min
    FROM trip_arrivals
    WHERE arrival_file IN (SELECT min(arrival_file) FROM files GROUP BY content)
),
{_FLAGS}
SELECT c.fleet, c.VendorID, c.pickup_datetime, c.dropoff_datetime, c.PULocationID, c.DOLocationID,
       pu.Borough AS PUBorough, dz.Borough AS DOBorough, pu.Zone AS PUZone, dz.Zone AS DOZone,
       c.trip_distance, c.fare_amount, c.total_amount, c.passenger_count, c.payment_type, c.duration_min, c.month
FROM checked c
LEFT JOIN zone_lookup pu ON c.PULocationID = pu.LocationID
LEFT JOIN zone_lookup dz ON c.DOLocationID = dz.LocationID
WHERE c.is_valid
"""

# Query name -> reference SQL, for the queries whose result SQL can state.
REFERENCE_SQL = {
    "normalized_raw_trips": NORMALIZED_RAW_TRIPS,
    "valid_trips": VALID_TRIPS,
    "bronze_to_silver": BRONZE_TO_SILVER,
    "silver_partition_refresh": SILVER_PARTITION_REFRESH,
    "cleaning_metrics": CLEANING_METRICS,
    "silver_partition_readback": SILVER_PARTITION_READBACK,
    "fleet_month_counts": FLEET_MONTH_COUNTS,
    "read_zone_lookup": READ_ZONE_LOOKUP,
    "trip_features": TRIP_FEATURES,
    "gold_training_table": GOLD_TRAINING_TABLE,
    "standardized_features": STANDARDIZED_FEATURES,
    "route_stats": ROUTE_STATS,
    "hourly_kpis": HOURLY_KPIS,
    "silver_to_gold": SILVER_TO_GOLD,
    "zone_hourly_demand": ZONE_HOURLY_DEMAND,
    "route_hourly_stats": ROUTE_HOURLY_STATS,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX,
    "zone_pickup_dropoff_balance": ZONE_PICKUP_DROPOFF_BALANCE,
    "unmatched_zone_trips": UNMATCHED_ZONE_TRIPS,
    "daily_fleet_kpis": DAILY_FLEET_KPIS,
    "weekday_hour_kpis": WEEKDAY_HOUR_KPIS,
    "zone_pair_great_circle": ZONE_PAIR_GREAT_CIRCLE,
    "trip_great_circle_miles": TRIP_GREAT_CIRCLE_MILES,
    "route_detour_ratio": ROUTE_DETOUR_RATIO,
    "route_fare_per_km_leaders": ROUTE_FARE_PER_KM_LEADERS,
    "profile_trip_columns": PROFILE_TRIP_COLUMNS,
    "busiest_routes": BUSIEST_ROUTES,
    "distinct_boroughs": DISTINCT_BOROUGHS,
    "rule_rejection_counts": RULE_REJECTION_COUNTS,
    "rejected_trips": REJECTED_TRIPS,
    "month_label_mismatch": MONTH_LABEL_MISMATCH,
    "duplicate_trip_report": DUPLICATE_TRIP_REPORT,
    "vendor_rejection_rates": VENDOR_REJECTION_RATES,
    "zone_name_collisions": ZONE_NAME_COLLISIONS,
    "zone_monthly_revenue": ZONE_MONTHLY_REVENUE,
    "resolve_request_zones": RESOLVE_REQUEST_ZONES,
    "invalid_quote_requests": INVALID_QUOTE_REQUESTS,
    "request_route_distance": REQUEST_ROUTE_DISTANCE,
    "request_route_coverage": REQUEST_ROUTE_COVERAGE,
    "destination_candidates": DESTINATION_CANDIDATES,
    "arrival_kpi_drift": ARRIVAL_KPI_DRIFT,
    "fleet_trips_under_way": FLEET_TRIPS_UNDER_WAY,
    "request_distance_as_known": REQUEST_DISTANCE_AS_KNOWN,
}
