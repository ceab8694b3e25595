"""Monthly trip files whose column types drift between vintages."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tripflow.operators.cleaning import normalize_dataset
from tripflow.sources.tables import monthly_trip_path, read_monthly_trips


def write_month(root, month, wide):
    """A made-up two-row yellow file; ``wide`` stores the codes as int64, else as double."""
    t0 = dt.datetime(2024, int(month[-2:]), 3, 9, 0)
    code = pa.int64() if wide else pa.float64()
    table = pa.table(
        {
            "VendorID": pa.array([1, 2], pa.int32()),
            "tpep_pickup_datetime": pa.array([t0, t0], pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([t0 + dt.timedelta(minutes=12)] * 2, pa.timestamp("us")),
            "passenger_count": pa.array([1, None], code),
            "trip_distance": pa.array([1.5, 2.5], pa.float64()),
            "PULocationID": pa.array([10, 11], pa.int32() if wide else pa.int64()),
            "DOLocationID": pa.array([20, 21], pa.int32()),
            "payment_type": pa.array([1, 2], code),
            "fare_amount": pa.array([9.0, 12.0], pa.float64()),
            "total_amount": pa.array([10.0, 13.0], pa.float64()),
        }
    )
    pq.write_table(table, monthly_trip_path(root, "yellow", month))


def test_each_file_keeps_its_schema_and_types_widen(spark):
    root = tempfile.mkdtemp(prefix="tripflow-monthly-")
    write_month(root, "2024-01", wide=True)
    write_month(root, "2024-02", wide=False)
    raw = read_monthly_trips(spark, root, "yellow", ["2024-01", "2024-02", "2024-03"])
    assert raw.count() == 4
    out = normalize_dataset(raw.withColumn("month", raw["file_month"]), "yellow")
    types = dict(out.dtypes)
    assert types["passenger_count"] == "double" and types["payment_type"] == "int" and types["PULocationID"] == "int"
    rows = sorted((r["month"], r["PULocationID"], r["payment_type"], r["passenger_count"]) for r in out.collect())
    assert rows == [("2024-01", 10, 1, 1.0), ("2024-01", 11, 2, None), ("2024-02", 10, 1, 1.0), ("2024-02", 11, 2, None)]
    assert all(r["duration_min"] == 12.0 for r in out.collect())
    assert read_monthly_trips(spark, root, "green", ["2024-01"]) is None
    assert os.path.exists(monthly_trip_path(root, "yellow", "2024-01"))
