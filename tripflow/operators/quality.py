"""Data-quality reports: cleaning counts, rule failures, repeats and zone-dimension checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.config import DEFAULT_RULES, CleaningRules
from tripflow.functions.columns import percent
from tripflow.operators.cleaning import FLEET_TIME_COLUMNS, is_valid, rule_checks, select_datasets
from tripflow.sources.schemas import SILVER_FILE_SCHEMA

MISSING_TEXT = "N/A"
SCHEMA_DRIFT = "fleet string, month string, column_name string, stored_type string, common_type string, needs_cast boolean"


def _per_dataset(datasets: DataFrame, counts: DataFrame, fill: list[str]) -> DataFrame:
    """Left-join per-dataset counts onto the dataset list so empty datasets get zeros."""
    joined = datasets.select("fleet", "month").join(counts, ["fleet", "month"], "left")
    return joined.fillna(0, subset=fill)


def cleaning_metrics(raw: DataFrame, datasets: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per listed dataset: raw and clean counts and the percentage removed (0.0 for an empty dataset)."""
    counts = raw.groupBy("fleet", "month").agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(is_valid(rules)).alias("clean_count"),
    )
    return _with_share_removed(datasets, counts)


def stored_cleaning_metrics(raw: DataFrame, silver: DataFrame, datasets: DataFrame) -> DataFrame:
    """The same metrics from a Silver table that has been made of ``raw``, of which only the month labels are read."""
    before = raw.groupBy("fleet", "month").agg(F.count(F.lit(1)).alias("raw_count"))
    after = silver.groupBy("fleet", "month").agg(F.count(F.lit(1)).alias("clean_count"))
    return _with_share_removed(datasets, before.join(after, ["fleet", "month"], "left"))


def _with_share_removed(datasets: DataFrame, counts: DataFrame) -> DataFrame:
    out = _per_dataset(datasets, counts, ["raw_count", "clean_count"])
    return out.select(
        "fleet",
        "month",
        F.col("raw_count").cast("long").alias("raw_count"),
        F.col("clean_count").cast("long").alias("clean_count"),
        percent(F.col("raw_count") - F.col("clean_count"), "raw_count").alias("removed_pct"),
    )


def rule_rejection_counts(raw: DataFrame, datasets: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per listed dataset and rule, how many raw rows fail the rule (a row can fail several).

    All nine counts come from one aggregation pass; the wide row per dataset
    is then turned into one row per rule.
    """
    checks = rule_checks(rules)
    counts = raw.groupBy("fleet", "month").agg(
        *[F.count_if(~pred).alias(f"failed__{name}") for name, pred in checks]
    )
    wide = _per_dataset(datasets, counts, [f"failed__{name}" for name, _ in checks])
    per_rule = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(f"failed__{name}").cast("long").alias("failed"))
            for name, _ in checks
        ]
    )
    return wide.select("fleet", "month", F.inline(per_rule))


def duplicate_trip_report(datasets: DataFrame, trips_by_fleet: Mapping[str, DataFrame]) -> DataFrame:
    """Per listed dataset: raw rows, distinct rows over all columns, and repeats.

    Grouping on every column treats null as equal to null and NaN as equal
    to NaN. Map-side partial aggregation collapses repeats before the
    shuffle, so a heavily repeated row costs one shuffled row per task.
    """
    parts = []
    for fleet, trips in trips_by_fleet.items():
        chosen = select_datasets(trips, datasets, fleet).drop("month")
        groups = chosen.groupBy(*chosen.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            groups.groupBy(F.col("file_month").alias("month"))
            .agg(F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("fleet", F.lit(fleet))
        )
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    out = _per_dataset(datasets, counts, ["raw_rows", "distinct_rows"])
    return out.select(
        "fleet",
        "month",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


def vendor_rejection_rates(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per (fleet, vendor): raw and clean counts and the percentage removed; a null vendor is its own group."""
    return raw.groupBy("fleet", "VendorID").agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(is_valid(rules)).alias("clean_count"),
    ).withColumn("removed_pct", percent(F.col("raw_count") - F.col("clean_count"), "raw_count"))


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names held by two or more ids, compared exactly, with how many and the lowest and highest id."""
    return (
        zones.groupBy("Zone")
        .agg(
            F.count_distinct("LocationID").alias("n_ids"),
            F.min("LocationID").alias("min_id"),
            F.max("LocationID").alias("max_id"),
        )
        .filter(F.col("n_ids") >= 2)
    )


def distinct_boroughs(zones: DataFrame) -> DataFrame:
    """Sorted distinct boroughs, leaving out null and the text ``N/A``, compared exactly."""
    b = F.col("Borough")
    return zones.select(b).filter(b.isNotNull() & (b != F.lit(MISSING_TEXT))).distinct().orderBy(b)


def quarantine_reasons(checks: list[tuple[str, object]]):
    """Names of the failed checks, in order, from ``(name, passes)`` pairs."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))


__all__ = [
    "cleaning_metrics",
    "distinct_boroughs",
    "duplicate_trip_report",
    "quarantine_reasons",
    "rule_rejection_counts",
    "vendor_rejection_rates",
    "zone_name_collisions",
]


def schema_drift(stored: Iterable[tuple[str, str, StructType]], spark: SparkSession) -> DataFrame:
    """One row per dataset and stored column: its stored type beside the type it has in Silver.

    ``stored`` gives fleet, month and schema of each dataset. Columns that
    Silver does not take have no common type and need no cast.
    """
    common = {c.name: c.dataType.simpleString() for c in SILVER_FILE_SCHEMA}
    rows = []
    for fleet, month, schema in stored:
        times = dict(zip(FLEET_TIME_COLUMNS[fleet], ("pickup_datetime", "dropoff_datetime"), strict=True))
        for column in schema:
            kind, wanted = column.dataType.simpleString(), common.get(times.get(column.name, column.name))
            rows.append((fleet, month, column.name, kind, wanted, wanted is not None and wanted != kind))
    return spark.createDataFrame(rows, SCHEMA_DRIFT)
