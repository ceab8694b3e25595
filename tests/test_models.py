"""Model invariants with real boosted trees."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from tripflow.config import FEATURES
from tripflow.operators.models import (
    fit_regressor,
    load_model,
    persist_model,
    prediction_column,
    regression_metrics,
    split_train_test,
    standardized_features,
    with_split,
)
from tripflow.plans import queries
from tripflow.workspace import lakehouse


@pytest.fixture(scope="module")
def table(spark, data_root):
    return queries.gold_training_table(spark, f"{data_root}/sf0.001")


def test_split_is_complete_disjoint_and_near_80_20(table):
    counts = {r["side"]: r["n"] for r in with_split(table).groupBy("side").agg(F.count("*").alias("n")).collect()}
    n = table.count()
    assert counts["train"] + counts["test"] == n
    assert abs(counts["test"] - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    split, train, test = split_train_test(table)
    try:
        assert train.count() + test.count() == n
        assert train.exceptAll(table).count() == 0 and test.exceptAll(table).count() == 0
    finally:
        split.unpersist()


def test_standardized_features_have_zero_mean_and_constant_is_zero(spark, table):
    z = standardized_features(table.withColumn("fleet_int", F.lit(1)))
    stats = z.agg(*[F.avg(f"z_{f}").alias(f) for f in FEATURES], F.stddev_samp("z_hour").alias("sd")).first()
    assert all(abs(stats[f]) < 1e-9 for f in FEATURES)
    assert abs(stats["sd"] - 1) < 1e-9
    assert z.filter(F.col("z_fleet_int") != 0.0).count() == 0


def test_trees_beat_a_constant_and_reload_identically(spark, table):
    split, train, test = split_train_test(table)
    try:
        model = fit_regressor(train, "fare_amount")
        scored = model.transform(test)
        m = regression_metrics(scored, "fare_amount").first()
        assert m["r2"] > 0 and m["mae"] <= m["rmse"]
        ev = RegressionEvaluator(labelCol="fare_amount", predictionCol=prediction_column("fare_amount"))
        assert abs(round(ev.setMetricName("rmse").evaluate(scored), 4) - m["rmse"]) < 1e-9
        assert abs(round(ev.setMetricName("mae").evaluate(scored), 4) - m["mae"]) < 1e-9
        assert abs(round(ev.setMetricName("r2").evaluate(scored), 4) - m["r2"]) < 1e-9
        path = lakehouse(spark, "/models-under-test").model_path("fare_amount", "trial")
        persist_model(model, path)
        again = load_model(path).transform(test)
        col = prediction_column("fare_amount")
        diff = scored.select("*", F.monotonically_increasing_id().alias("i")).join(
            again.select(F.col(col).alias("p2"), F.monotonically_increasing_id().alias("i")), "i"
        ).filter(F.col(col) != F.col("p2"))
        assert diff.count() == 0
    finally:
        split.unpersist()


def test_error_by_hour_matches_a_brute_force_count(spark):
    from pyspark.ml.feature import SQLTransformer

    from tripflow.operators.models import error_by_hour

    # Made-up held-out rows; the fixed formulas stand in for the two models.
    rows = [(h % 3, 1 if h % 2 else 0, float(h), float(h) + (h % 4), float(2 * h), float(2 * h) - 1.5) for h in range(40)]
    df = spark.createDataFrame(rows, "hour int, fleet_int int, x double, fare_amount double, y double, duration_min double")
    fare = SQLTransformer(statement="SELECT *, x AS pred__fare_amount FROM __THIS__")
    dur = SQLTransformer(statement="SELECT *, y AS pred__duration_min FROM __THIS__")
    got = {(r["fleet"], r["hour"]): r for r in error_by_hour(df, fare, dur).collect()}
    groups = {}
    for hour, fleet_int, x, f, y, d in rows:
        groups.setdefault(("yellow" if fleet_int == 1 else "green", hour), []).append((x - f, y - d))
    assert set(got) == set(groups)
    for key, errs in groups.items():
        n = len(errs)
        assert got[key]["n_trips"] == n
        assert abs(got[key]["fare_mae"] - sum(abs(a) for a, _ in errs) / n) < 1e-12
        assert abs(got[key]["fare_rmse"] - (sum(a * a for a, _ in errs) / n) ** 0.5) < 1e-12
        assert abs(got[key]["duration_mae"] - 1.5) < 1e-12
