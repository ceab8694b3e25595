"""Bronze cleaning: normalise both fleets to one schema and apply the validity rules.

The same transforms run on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.config import DEFAULT_RULES, CleaningRules
from tripflow.functions.columns import duration_minutes
from tripflow.sources.schemas import NORMALIZED_COLUMNS

# Pickup and drop-off column names of each fleet's files.
FLEET_TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

def normalize_fleet(df: DataFrame, fleet: str) -> DataFrame:
    """Add the ``fleet`` literal and rename the fleet's times to ``pickup_datetime``/``dropoff_datetime``."""
    if fleet not in FLEET_TIME_COLUMNS:
        raise ValueError(f"unknown fleet {fleet!r}; expected one of {sorted(FLEET_TIME_COLUMNS)}")
    pickup, dropoff = FLEET_TIME_COLUMNS[fleet]
    return df.withColumnsRenamed(
        {pickup: "pickup_datetime", dropoff: "dropoff_datetime"}
    ).withColumn("fleet", F.lit(fleet))


def trip_duration(df: DataFrame) -> DataFrame:
    """Add ``duration_min`` from the pickup and drop-off times."""
    return df.withColumn("duration_min", duration_minutes("pickup_datetime", "dropoff_datetime"))


def to_common_types(df: DataFrame) -> DataFrame:
    """Keep the normalised columns and cast each to its common type.

    A value that does not fit its common type, such as a NaN code, becomes null.
    """
    cols = []
    for name, dtype in NORMALIZED_COLUMNS:
        c = F.col(name)
        if df.schema[name].dataType != dtype:
            c = c.try_cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def select_datasets(trips: DataFrame, datasets: DataFrame, fleet: str) -> DataFrame:
    """The fleet's rows whose ``file_month`` is a listed month of that fleet, with ``month`` added.

    The dataset list is a small control table. Its months become a literal ``IN`` filter, which Parquet evaluates
    against row-group statistics (monthly files hold one label each, so
    unlisted months are skipped without being read) and which prunes
    folders when trips are partitioned by ``file_month``.
    """
    months = datasets.filter(F.col("fleet") == fleet).select(F.col("month").alias("file_month")).distinct()
    listed = [r["file_month"] for r in months.collect()]
    return trips.filter(F.col("file_month").isin(listed)).withColumn("month", F.col("file_month"))


def normalize_dataset(trips: DataFrame, fleet: str) -> DataFrame:
    """One fleet's selected raw rows in the common schema, with ``duration_min``."""
    return to_common_types(trip_duration(normalize_fleet(trips, fleet)))


def union_fleets(frames) -> DataFrame:
    """``UNION ALL`` by name of already normalised frames; duplicates are kept."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def normalized_raw_trips(datasets: DataFrame, trips_by_fleet: Mapping[str, DataFrame]) -> DataFrame:
    """Every listed dataset of every fleet, read with its own schema and brought to the common one."""
    return union_fleets(
        normalize_dataset(select_datasets(trips, datasets, fleet), fleet)
        for fleet, trips in trips_by_fleet.items()
    )


def rule_predicates(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """Each rule's name and the predicate a valid row satisfies; null when an operand is null.

    Bounds are inclusive and a NaN distance or fare fails explicitly. Kept
    as plain comparisons so the optimizer can push the column bounds into
    the Parquet scan.
    """
    dist = F.col("trip_distance")
    fare = F.col("fare_amount")
    dur = F.col("duration_min")
    pu = F.col("PULocationID")
    do = F.col("DOLocationID")
    pick = F.col("pickup_datetime")
    drop = F.col("dropoff_datetime")
    return [
        ("distance", dist.between(rules.min_distance_miles, rules.max_distance_miles) & ~F.isnan(dist)),
        ("fare", fare.between(rules.min_fare_usd, rules.max_fare_usd) & ~F.isnan(fare)),
        ("duration", dur.between(rules.min_duration_min, rules.max_duration_min)),
        ("pickup_zone", pu <= rules.max_zone_id),
        ("dropoff_zone", do <= rules.max_zone_id),
        ("distinct_zones", pu != do),
        ("pickup_time", pick.isNotNull()),
        ("dropoff_time", drop.isNotNull()),
        ("time_order", pick < drop),
    ]


def rule_checks(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """Each rule's name and a never-null flag: true when the row passes, false otherwise (also for null operands)."""
    return [(name, F.coalesce(pred, F.lit(False))) for name, pred in rule_predicates(rules)]


def is_valid(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True when a row passes all nine rules; false or null otherwise.

    Use it as a filter (where null drops the row) or inside ``count_if``;
    use :func:`valid_flag` where a never-null boolean is needed.
    """
    out = None
    for _, pred in rule_predicates(rules):
        out = pred if out is None else out & pred
    return out


def valid_flag(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Never-null validity flag."""
    return F.coalesce(is_valid(rules), F.lit(False))


def valid_trips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows that pass all nine rules, each repeated row judged alone."""
    return df.filter(is_valid(rules))


def failed_rules(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Names of the rules a row fails, in rule order; empty for a valid row."""
    return F.array_compact(
        F.array(*[F.when(~pred, F.lit(name)) for name, pred in rule_checks(rules)])
    )


def rejected_trips(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows that fail at least one rule, with ``failed_rules`` naming each broken rule."""
    return df.filter(~valid_flag(rules)).withColumn("failed_rules", failed_rules(rules))
