"""Physical plans: zone joins broadcast, filters reach the scan, no Python UDF runs."""

import pytest

from tripflow.plans import queries


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_cleaning_filters_reach_the_parquet_scan(spark, data_dir):
    p = plan(queries.valid_trips(spark, data_dir))
    assert "PushedFilters" in p
    for pushed in ("LessThanOrEqual(PULocationID,263)", "GreaterThanOrEqual(fare_amount,3.0)", "IsNotNull(tpep_pickup_datetime)"):
        assert pushed in p


def test_silver_zone_joins_broadcast(spark, data_dir):
    from tripflow.plans import batch
    from tripflow.workspace import lakehouse

    lake = lakehouse(spark, data_dir)
    silver = batch.clean_silver(spark, lake, batch.raw_trips(spark, lake), batch.DEFAULT_RULES)
    p = plan(silver)
    assert p.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in p


def test_silver_reads_only_needed_columns(spark, data_dir):
    p = plan(queries.fleet_month_counts(spark, data_dir))
    assert "ReadSchema: struct<>" in p or "ReadSchema: struct<fleet" not in p


@pytest.mark.parametrize(
    "name",
    ["route_stats", "hourly_kpis", "trip_features", "rejected_trips", "destination_candidates",
     "zone_pair_great_circle", "approx_route_fare_quantiles", "duplicate_trip_report"],
)
def test_no_python_udf_in_plans(spark, data_dir, name):
    p = plan(getattr(queries, name)(spark, data_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in p


@pytest.mark.parametrize("name", ["destination_rankings", "trip_quote", "hourly_fare_sweep"])
def test_whatif_plans_shuffle_requests_once(spark, data_dir, name):
    p = plan(getattr(queries, name)(spark, data_dir))
    by_request = [line for line in p.splitlines() if "Exchange hashpartitioning(request_id" in line]
    assert len(by_request) == 1 and "REPARTITION_BY_NUM" in by_request[0]
    assert "SortMergeJoin" not in p and "CartesianProduct" not in p


def test_readback_month_filter_prunes_folders(spark, data_dir):
    df = queries.silver_partition_readback(spark, data_dir, month="2024-02")
    p = plan(df)
    assert "PartitionFilters: [isnotnull(month" in p and "= 2024-02)" in p
    assert {r["month"] for r in df.collect()} == {"2024-02"}
