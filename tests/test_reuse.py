"""What one application has completed in a fixed folder, another one reads."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tripflow import workspace
from tripflow.functions.columns import percent
from tripflow.plans import batch, queries


def test_another_application_reads_the_stored_silver(spark, data_root, tmp_path, monkeypatch):
    data_dir, root = f"{data_root}/sf0.001", str(tmp_path / "lake")
    command = [sys.executable, "-m", "tripflow", "fleet_month_counts", data_dir, "--lakehouse", root]
    subprocess.run(command, check=True, timeout=300, env={**os.environ, "PYTHONPATH": ":".join(sys.path)})

    monkeypatch.setattr(workspace, "_LAKES", {})
    monkeypatch.setattr(batch, "bronze_to_silver", lambda *a, **k: pytest.fail("Silver was built again"))
    spark.conf.set(workspace.SHARED_ROOT, root)
    try:
        assert queries.fleet_month_counts(spark, data_dir).count() > 0
        lake = workspace.lakehouse(spark, data_dir)
        batch.silver_to_gold(spark, lake)
        assert lake.is_current("gold")
        batch.refresh_silver_partition(spark, lake, "yellow", "2024-03")
        assert lake.is_current("silver") and not lake.is_current("gold")
        with pytest.raises(ValueError, match="not a listed dataset"):
            batch.refresh_silver_partition(spark, lake, "green", "1999-01")
    finally:
        spark.conf.unset(workspace.SHARED_ROOT)


def test_percentages_round_halves_away_from_zero(spark):
    assert spark.range(1).select(percent(F.lit(23), F.lit(160))).first()[0] == 14.38
