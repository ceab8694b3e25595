"""Fixed schemas of the lakehouse's inputs and layers."""

from __future__ import annotations

from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

# The yellow fleet's 19 trip columns, as delivered. The stream is read with it.
YELLOW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", _NTZ),
        T.StructField("tpep_dropoff_datetime", _NTZ),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)

# The zone dimension: id, borough, zone name, service zone.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# One representative point per zone, in degrees.
ZONE_POINT_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# The batch datasets a run processes.
DATASET_SCHEMA = T.StructType(
    [
        T.StructField("fleet", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)

# What-if fare questions.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", _NTZ),
        T.StructField("origin_zone", T.StringType()),
        T.StructField("destination_zone", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("fleet", T.StringType()),
        T.StructField("borough_filter", T.StringType()),
    ]
)

# Both fleets after normalisation: one set of columns and types.
NORMALIZED_COLUMNS = (
    ("fleet", T.StringType()),
    ("month", T.StringType()),
    ("VendorID", T.IntegerType()),
    ("pickup_datetime", _NTZ),
    ("dropoff_datetime", _NTZ),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("passenger_count", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("duration_min", T.DoubleType()),
)

# Silver trips, in stored column order; fleet and month are partition folders.
SILVER_COLUMNS = (
    ("fleet", T.StringType()),
    ("VendorID", T.IntegerType()),
    ("pickup_datetime", _NTZ),
    ("dropoff_datetime", _NTZ),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("PUBorough", T.StringType()),
    ("DOBorough", T.StringType()),
    ("PUZone", T.StringType()),
    ("DOZone", T.StringType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("passenger_count", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("duration_min", T.DoubleType()),
    ("month", T.StringType()),
)

SILVER_PARTITIONS = ("fleet", "month")


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in columns])


SILVER_SCHEMA = struct_of(SILVER_COLUMNS)
NORMALIZED_SCHEMA = struct_of(NORMALIZED_COLUMNS)

# Silver's stored file columns: every column but the two partition folders.
SILVER_FILE_SCHEMA = struct_of(c for c in SILVER_COLUMNS if c[0] not in SILVER_PARTITIONS)
