"""The end-to-end refresh: Bronze -> Silver, Silver -> Gold, then model training."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import batch, training
from tripflow.workspace import Lakehouse

REPORT_SCHEMA = "stage_order int, stage string, status string, seconds double, detail string"


def full_refresh(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Run the three stages in order and stop at the first that fails.

    Returns one row per stage: ``ok``, ``failed`` (with the error) or
    ``skipped`` after a failure, the stage's wall time and a short detail.
    """

    def silver_stage() -> str:
        _, rows = batch.bronze_to_silver(spark, lake)
        return f"silver rows={rows}"

    def gold_stage() -> str:
        counts = {r["table_name"]: r["row_count"] for r in batch.silver_to_gold(spark, lake).collect()}
        return " ".join(f"{k}={v}" for k, v in counts.items())

    def train_stage() -> str:
        rows = training.train_models(spark, lake).collect()
        return " ".join(f"{r['label']}:r2={r['r2']}" for r in rows)

    stages = [("bronze_to_silver", silver_stage), ("silver_to_gold", gold_stage), ("train_models", train_stage)]
    report = []
    failed = False
    for order, (name, run) in enumerate(stages, start=1):
        if failed:
            report.append((order, name, "skipped", 0.0, None))
            continue
        start = time.monotonic()
        try:
            detail = run()
            report.append((order, name, "ok", time.monotonic() - start, detail))
        except Exception as exc:  # a failed stage is reported, and later stages are skipped
            failed = True
            report.append((order, name, "failed", time.monotonic() - start, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, REPORT_SCHEMA)
