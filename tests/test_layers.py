"""Silver and Gold layers: reruns, partition refresh and partition pruning."""

import os

import pytest
from pyspark.sql import functions as F

from tripflow.plans import batch, queries
from tripflow.sources.tables import read_silver
from tripflow.workspace import lakehouse


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


@pytest.fixture(scope="module")
def lake(spark, data_root):
    lake = lakehouse(spark, f"{data_root}/odd")
    batch.ensure_silver(spark, lake)
    return lake


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_rerun_gives_the_same_silver(spark, lake):
    before = read_silver(spark, lake.silver_path).collect()
    metrics, rows = batch.bronze_to_silver(spark, lake)
    after = read_silver(spark, lake.silver_path)
    assert rows == len(before) == after.count()
    assert ordered(after.collect()) == ordered(before)
    per = {(r["fleet"], r["month"]): r["clean_count"] for r in metrics.collect()}
    counts = {(r["fleet"], r["month"]): r["n"] for r in after.groupBy("fleet", "month").agg(F.count("*").alias("n")).collect()}
    assert {k: v for k, v in per.items() if v} == counts


def test_refresh_replaces_only_its_partition(spark, lake):
    root = local(lake.silver_path)
    before = files_under(root)
    whole = read_silver(spark, lake.silver_path).collect()
    batch.refresh_silver_partition(spark, lake, "yellow", "2024-03")
    after = files_under(root)
    target = os.path.join(root, "fleet=yellow", "month=2024-03")
    untouched = {p: t for p, t in before.items() if not p.startswith(target)}
    assert all(after.get(p) == t for p, t in untouched.items())
    assert any(p.startswith(target) for p in after) and not any(
        p in before for p in after if p.startswith(target)
    )
    assert ordered(read_silver(spark, lake.silver_path).collect()) == ordered(whole)


def test_refresh_twice_holds_rows_once(spark, lake):
    batch.refresh_silver_partition(spark, lake, "green", "2024-02")
    batch.refresh_silver_partition(spark, lake, "green", "2024-02")
    got = read_silver(spark, lake.silver_path).filter("fleet = 'green' AND month = '2024-02'").count()
    raw = batch.raw_trips(spark, lake).filter("fleet = 'green' AND month = '2024-02'")
    from tripflow.operators.cleaning import valid_trips

    assert got == valid_trips(raw).count()


def test_readback_filter_prunes_partition_folders(spark, data_root):
    df = queries.silver_partition_readback(spark, f"{data_root}/odd", fleet="green")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fleet" in plan and "= green)" in plan
    assert {r["fleet"] for r in df.collect()} == {"green"}


def test_gold_tables_read_back_equal_their_queries(spark, data_root):
    data_dir = f"{data_root}/odd"
    counts = {r["table_name"]: r["row_count"] for r in queries.silver_to_gold(spark, data_dir).collect()}
    lake = lakehouse(spark, data_dir)
    routes = batch.gold(spark, lake, batch.GOLD_ROUTES)
    assert counts["dist_media"] == routes.count()
    assert routes.exceptAll(queries.route_stats(spark, data_dir)).count() == 0
    hourly = batch.gold(spark, lake, batch.GOLD_HOURLY)
    assert hourly.exceptAll(queries.hourly_kpis(spark, data_dir)).count() == 0
    assert counts["features"] == queries.gold_training_table(spark, data_dir).count()
