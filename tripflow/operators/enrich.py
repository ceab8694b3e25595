"""Zone enrichment and the Silver projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.schemas import SILVER_SCHEMA


def with_both_ends(
    trips: DataFrame, zones: DataFrame, names: dict[str, tuple[str, str]], ends: tuple[str, str] = ("PULocationID", "DOLocationID")
) -> DataFrame:
    """Attach columns of a zone table to both ends of every trip.

    ``names`` gives each zone column its name at the pickup and at the drop-off.
    A trip whose zone has no row there keeps nulls.
    """
    for end, zone_id in enumerate(ends):
        own = [F.col(column).alias(new[end]) for column, new in names.items()]
        trips = trips.join(zones.select(F.col("LocationID").alias(zone_id), *own), zone_id, "left")
    return trips


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the borough and the zone name of both ends."""
    return with_both_ends(trips, zones, {"Borough": ("PUBorough", "DOBorough"), "Zone": ("PUZone", "DOZone")})


def silver_projection(df: DataFrame) -> DataFrame:
    """Keep Silver's columns, in Silver's order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields])


def silver_trips(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips with zone names, shaped as Silver."""
    return silver_projection(enrich_zones(valid, zones))
