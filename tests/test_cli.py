"""The command-line entry point runs a named query and writes its result."""

import tempfile

import pytest

from tripflow.__main__ import available, main
from tripflow.operators.cleaning import is_valid, normalize_fleet, trip_duration
from tripflow.plans import queries


def test_every_query_is_runnable_by_name():
    names = available()
    assert "bronze_to_silver" in names and "route_whatif_quotes" in names
    assert all(callable(getattr(queries, n)) for n in names)


def test_main_writes_the_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="tripflow-cli-") + "/kpis"
    assert main(["hourly_kpis", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 48


def test_feature_stream_processes_what_has_arrived_once(spark, data_root):
    folder = tempfile.mkdtemp(prefix="tripflow-cli-")
    trips = spark.read.parquet(f"{data_root}/sf0.001/trip_arrivals.parquet").drop("arrival_file")
    trips.coalesce(1).write.parquet(f"{folder}/landing")
    command = ["feature_stream", f"{folder}/landing", "--output", f"{folder}/out", "--checkpoint", f"{folder}/progress", "--available-now"]
    clean = trip_duration(normalize_fleet(trips, "yellow")).filter(is_valid()).count()
    for _ in range(2):  # a restart reads no file again
        assert main(command) == 0
        assert spark.read.parquet(f"{folder}/out").count() == clean > 0


def test_feature_stream_needs_its_folders():
    with pytest.raises(SystemExit):
        main(["feature_stream", "/landing"])
